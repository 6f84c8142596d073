"""Exact Jaccard join of documents by a partition of the token universe.

Similar sets share a signature (see `shingles`). Candidates come from the
groups of sets behind each signature. In a group, all sets are first compared
with one of them; only sets that this leaves in different components are then
compared with each other, so a large group of near copies costs one
comparison a copy. A bound on the difference, from a bit per element, drops
most candidates; the rest is verified on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.bytestrings import mix, parts
from meteoflow.llm.components import connected_components
from meteoflow.llm.shingles import shingle_sets, signatures
from meteoflow.llm.steps import finished

PERCENT = 80
#: Shingles in so many documents count as frequent; at most so many of them, the most frequent, are told apart.
FREQUENT_FROM, FREQUENT_SHINGLES = 60, 50_000
#: A batch of documents reports shingles that so many of them hold.
_REPORTED_FROM = 4
#: Signatures of a set that a comparison looks back on, to tell whether it was made before.
_EARLIER = 8
#: 64-bit words of the bitmap that bounds how much two sets differ.
_WORDS = 16


def _print(elements: np.ndarray) -> int:
    """A 64-bit name of a whole set."""
    return int(mix(np.array([mix(elements ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(elements))], np.uint64)).view(np.int64)[0])


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values, np.uint64).view(np.int64))


def _often(elements: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur at least so many times, and how often. Sorts `elements` in place."""
    elements.sort()
    found = np.unique(elements[least - 1:][elements[least - 1:] == elements[:max(len(elements) - least + 1, 0)]])
    return found, np.searchsorted(elements, found, side="right") - np.searchsorted(elements, found)


def describe_sets(documents: DataFrame) -> DataFrame:
    """A row for every document (doc_id, key, size and name of its set), and rows of frequent shingles (counted true)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text")))
            yield pa.RecordBatch.from_pydict({
                "counted": pa.array(np.zeros(len(sets), bool)), "doc_id": batch.column("doc_id"), "key": batch.column("key"),
                "n": pa.array([len(s) for s in sets], pa.int64()), "name": pa.array([_print(s) for s in sets], pa.int64())})
            elements = np.concatenate([np.empty(0, np.uint64), *sets])
            del sets
            found, counts = _often(elements, _REPORTED_FROM)
            yield pa.RecordBatch.from_pydict({
                "counted": pa.array(np.ones(len(found), bool)), "doc_id": pa.nulls(len(found), pa.int64()),
                "key": pa.nulls(len(found), pa.int64()), "n": pa.array(counts), "name": _long(found)})

    return documents.mapInArrow(describe, "counted boolean, doc_id long, key long, n long, name long")


def _signature_rows(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(signature, name) of every set; a batch gives equal sets once."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for part in parts([batch]):
                found, names = [], []
                for elements in shingle_sets(part.column("text")):
                    name = _print(elements)
                    if name not in seen and len(elements):
                        seen.add(name)
                        found.append(signatures(elements, PERCENT, shared.value))
                        names.append(name)
                if found:
                    yield pa.RecordBatch.from_pydict({
                        "signature": _long(np.concatenate(found)), "name": pa.array(np.repeat(names, [len(f) for f in found]), pa.int64())})

    return documents.select("text").mapInArrow(sign, "signature long, name long")


def _bitmap(elements: np.ndarray) -> np.ndarray:
    """One bit for each residue that an odd number of elements has."""
    odd = np.bincount((elements >> np.uint64(8)).astype(np.int64) % (64 * _WORDS), minlength=64 * _WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _whole_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(name, n, bitmap words, elements) of the documents that `wanted` (key, name) lists."""
    kind = f"name long, n long, {', '.join(f'w{i} long' for i in range(_WORDS))}, elements binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sets = list(shingle_sets(batch.column("text")))
            maps = np.stack([_bitmap(s) for s in sets]) if sets else np.empty((0, _WORDS), np.int64)
            yield pa.RecordBatch.from_pydict({
                "name": pa.array([_print(s) for s in sets], pa.int64()), "n": pa.array([len(s) for s in sets], pa.int64()),
                **{f"w{i}": pa.array(np.ascontiguousarray(maps[:, i])) for i in range(_WORDS)},
                "elements": pa.array([s.tobytes() for s in sets], pa.binary())})

    # Repeated rows go here, where they already lie together; a name that comes twice for another reason does no harm.
    texts = (documents.join(wanted.select("key"), "key", "left_semi")
             .groupBy("key", F.xxhash64("text")).agg(F.first("text").alias("text")).select("text"))
    return texts.mapInArrow(read, kind)


def _near(a: str, b: str) -> Column:
    """Whether two sets can be similar, by their sizes and bitmaps."""
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    differ = reduce(lambda x, y: x + y, [F.bit_count(F.col(f"{a}.w{i}").bitwiseXOR(F.col(f"{b}.w{i}"))) for i in range(_WORDS)])
    return (100 * small >= PERCENT * large) & ((100 + PERCENT) * differ <= (100 - PERCENT) * (small + large))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of names whose whole sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            x, y = (batch.column(i).to_pylist() for i in (2, 3))
            links = []
            for one, other in zip(x, y):
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                both = len(np.intersect1d(one, other, assume_unique=True))
                links.append(100 * both >= PERCENT * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    whole = sets.select("name", "elements")
    return (pairs.join(whole.toDF("a", "x"), "a").join(whole.toDF("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(verify, "a long, b long"))


def _groups_to_compare(rows: DataFrame) -> DataFrame:
    """The rows (signature, name, root) of groups that hold several components, with each set's `earlier` signatures.

    Sets that resemble each other share hundreds of signatures. Of groups with
    the same sets one is kept; and where two sets meet again, their earlier
    signatures have one in common, so that the pair can be left out.
    """
    behind = Window.partitionBy("signature")
    mixed = rows.select("*", F.min("root").over(behind).alias("low"), F.max("root").over(behind).alias("high")).where("low < high")
    mixed = finished(mixed.select("signature", "name", "root"))
    members = mixed.groupBy("signature").agg(F.sum(F.xxhash64("name").cast("decimal(38,0)")).alias("all"), F.count("*").alias("n"))
    kept = members.groupBy("all", "n").agg(F.min("signature").alias("signature"))
    before = Window.partitionBy("name").orderBy("signature").rowsBetween(-_EARLIER, -1)
    return mixed.join(kept.select("signature"), "signature", "left_semi").withColumn("earlier", F.collect_list("signature").over(before))


def similar_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of `documents` (doc_id, text).

    Two documents link if their shingle sets have a Jaccard similarity of 0.8
    or more; component_id is the smallest doc_id that links reach. A null text
    or one without words has an empty set and links with nothing. Rows that
    share a doc_id are one node. A row without doc_id takes part and gets the
    component of what it links with, if anything.
    """
    # Texts are read again by key, which rows without doc_id have too.
    documents = (documents.select(F.col("doc_id").cast("long"), "text")
                 .withColumn("key", F.coalesce("doc_id", F.xxhash64("text"))))
    described = finished(describe_sets(documents))
    sets = described.where(~F.col("counted")).select("doc_id", "n", "name")
    often = (described.where("counted").groupBy("name").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT_FROM)
             .orderBy(F.desc("n"), "name").limit(FREQUENT_SHINGLES).select("name").toPandas())
    frequent = np.sort(often["name"].to_numpy(np.int64).view(np.uint64))

    behind = Window.partitionBy("signature")
    groups = finished(_signature_rows(documents, frequent).select(
        "signature", "name", F.min("name").over(behind).alias("hub"), F.max("name").over(behind).alias("last"))
        .where("hub < last").select("signature", "name", "hub"))
    keys = described.where(~F.col("counted") & (F.col("n") > 0)).groupBy("name").agg(F.coalesce(F.min("doc_id"), F.min("key")).alias("key"))
    wanted = keys.join(groups.select("name"), "name", "left_semi")
    whole = finished(_whole_sets(documents, wanted))
    outline = whole.drop("elements")

    spokes = groups.where("name <> hub").select(F.col("hub").alias("a"), F.col("name").alias("b")).distinct()
    spokes = (spokes.join(outline.alias("x"), F.col("a") == F.col("x.name")).join(outline.alias("y"), F.col("b") == F.col("y.name"))
              .where(_near("x", "y")).select("a", "b"))
    linked = finished(_verified(spokes, whole))
    roots = connected_components(linked)

    rows = (groups.select("signature", "name").distinct().join(roots.withColumnRenamed("node", "name"), "name", "left")
            .select("signature", "name", F.coalesce("root", "name").alias("root")))
    mixed = finished(_groups_to_compare(rows).join(outline, "name"))
    pairs = (mixed.alias("x").join(mixed.alias("y"), (F.col("x.signature") == F.col("y.signature"))
                                   & (F.col("x.root") < F.col("y.root")) & _near("x", "y") & ~F.arrays_overlap("x.earlier", "y.earlier"))
             .select(F.col("x.name").alias("a"), F.col("y.name").alias("b")).distinct())
    links = linked.union(_verified(pairs, whole))
    copies = sets.where("n > 0").select("doc_id", "name")
    # Rows that share a doc_id join their sets; every set keeps its name as a node.
    same = copies.groupBy("doc_id").agg(F.min("name").alias("a"), F.max("name").alias("b")).where("doc_id IS NOT NULL AND a < b")
    same = copies.join(same, "doc_id").select("a", F.col("name").alias("b"))
    roots = connected_components(links.union(same)).withColumnRenamed("node", "name")
    named = finished(sets.join(roots, "name", "left").select("doc_id", "n", F.when(F.col("n") > 0, F.coalesce("root", "name")).alias("root")))
    least = named.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of every group of near copies, with all columns.

    Of rows that share a doc_id one stays; all rows without a doc_id stay.
    """
    first = similar_documents(documents).where("doc_id = component_id").select("doc_id").distinct()
    kept = documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(documents.where("doc_id IS NULL"))
