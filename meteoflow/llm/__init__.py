"""Preparation of text corpora: filters, deduplication, search and packing.

Each module holds one operator that takes and returns DataFrames; `queries`
applies them to the tables of a folder. Nothing else in the library imports
this package. Tasks run Python from these modules, so on a cluster the
package has to be on the executors too (`--py-files`).
"""
