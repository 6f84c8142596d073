"""meteoflow: weather-observation analytics on Apache Spark.

The package turns nested JSON weather observations into a star schema of
cities, conditions and readings, and computes per-city statistics, current
conditions, alerts and data-quality reports as DataFrame and Structured
Streaming jobs.

Layout:

* ``functions``  column expressions (JSON leaves, casts, rounding, labels, rules)
* ``sources``    table readers, the versioned table store, the HTTP fetcher
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      jobs that read tables from a folder and return results
* ``streaming``  Structured Streaming forms of the loaders and alerting
"""

__version__ = "0.1.0"
