"""Removal of long byte strings that occur more than once in a corpus.

Positions fall into buckets by a q-gram, and buckets are refined as in a
suffix array built by bucket pointers: positions are sorted on the buckets of
the positions a fixed distance after them, and the finer buckets serve the
next, twice as long, distance until they stand for strings of full length.

Only positions that can matter are sorted. Each window of full length goes to
the bucket of its smallest 64-byte gram, and a run of neighbouring windows
with the same one is a single entry. A bucket with one entry is done, one
whose entries agree in all their bytes is done as well, and only mixed
buckets are refined down to single windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.bytestrings import PIECE_BYTES, Hashes, mix, parts, pieces
from meteoflow.llm.steps import finished

LENGTH, GRAM = 200, 64
#: Length of the strings that the first buckets stand for; doubled with each refinement up to LENGTH.
FIRST_DEPTH = 25
#: A mixed bucket with more distinct entries is refined across tasks instead of inside one.
LARGEST_BUCKET = 20_000
_PLACE = np.uint64((1 << 31) - 1)
_RUN_SCHEMA = "key long, start int, n int, gram long, entry long, others array<struct<key: long, start: int>>"


def window_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start, windows, gram, entry) of each run of windows with the same smallest q-gram.

    `gram` names the q-gram, `entry` all bytes of the run and where the q-gram lies in them.
    """
    hashes = Hashes(data)
    grams = hashes.grams(GRAM)
    if len(data) < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, span = LENGTH - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    place = (least & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(place)]
    inside = np.arange(len(place)) + LENGTH <= offsets[text + 1]
    first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])])
    last = np.r_[first[1:], len(place)] - 1
    first, last = first[inside[first]], last[inside[first]]
    gram = place[first]
    shape = ((gram - first) * LENGTH + last - first).astype(np.uint64)
    return (text[first], first - offsets[text[first]], last - first + 1, grams[gram].view(np.int64),
            mix(hashes.of(first, last + LENGTH) + mix(shape)).view(np.int64))


def _runs(documents: DataFrame) -> DataFrame:
    """The runs of every text; `key` names the text.

    Runs of one batch with the same entry are one row: the first with its
    place, the rest in `others`, which is null for a single run.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            found = [(row + text, *rest) for row, data, offsets in pieces(batch.column("text"))
                     for text, *rest in [window_runs(data, offsets)]]
            if not found:
                continue
            row, start, n, gram, entry = map(np.concatenate, zip(*found))
            del found
            order = np.lexsort((entry, gram))
            key, start, n, gram, entry = keys[row[order]], start[order].astype(np.int32), n[order].astype(np.int32), gram[order], entry[order]
            new = np.r_[True, (gram[1:] != gram[:-1]) | (entry[1:] != entry[:-1])][:len(gram)]
            first = np.flatnonzero(new)
            sizes = np.diff(np.r_[first, len(new)]) - 1
            places = pa.StructArray.from_arrays([pa.array(key[~new]), pa.array(start[~new])], ["key", "start"])
            others = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), places, mask=pa.array(sizes == 0))
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(key[first]), "start": pa.array(start[first]), "n": pa.array(n[first]),
                "gram": pa.array(gram[first]), "entry": pa.array(entry[first]), "others": others})

    return documents.mapInArrow(cut, _RUN_SCHEMA)


def _with_bytes(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """The entries (key, start, n, gram, copies) with the bytes that their windows cover. Equal texts are read once."""
    listed = entries.groupBy("key").agg(F.collect_list(F.struct("start", "n", "gram", "copies")).alias("found"))
    return documents.dropDuplicates(["key"]).join(listed, "key").select("key", F.col("text").cast("binary").alias("text"), F.explode("found").alias("f")).select(
        "key", "f.start", "f.n", "f.gram", "f.copies", F.substring("text", F.col("f.start") + 1, F.col("f.n") + LENGTH - 1).alias("bytes"))


def window_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, bucket) of every string of full length that lies inside one text; equal strings share a bucket.

    A bucket is named by the place of its first member in the order of all
    positions, so the parts of a refined bucket get names of their own.
    """
    left = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))
    left -= np.arange(len(data), dtype=np.int32)
    at, depth = np.flatnonzero(left >= FIRST_DEPTH).astype(np.int32), FIRST_DEPTH
    bucket = np.zeros(len(data), np.int32)
    grams = np.concatenate([np.empty(0, np.uint64), *[Hashes(data[a:a + PIECE_BYTES + FIRST_DEPTH - 1]).grams(FIRST_DEPTH)
                                                     for a in range(0, len(data), PIECE_BYTES)]])[at]
    order = np.argsort(grams)
    grams = grams[order]
    bucket[at[order]] = _firsts(grams)
    del grams, order
    while depth < LENGTH:
        at = at[left[at] >= 2 * depth]
        several = np.bincount(bucket[at], minlength=1) > 1
        mixed = at[several[bucket[at]]]
        pairs = bucket[mixed].astype(np.int64) << 32 | bucket[mixed + depth]
        order = np.argsort(pairs)
        pairs = pairs[order]
        bucket[mixed[order]] = (pairs >> 32) + _firsts(pairs) - _firsts(pairs >> 32)
        depth *= 2
    return at, bucket[at]


def _firsts(values: np.ndarray) -> np.ndarray:
    """For each of the sorted values, the place of the first one equal to it."""
    place = np.arange(len(values), dtype=np.int32)
    place[1:][values[1:] == values[:-1]] = 0
    return np.maximum.accumulate(place, out=place)


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by `gram`, cut anew so that no gram is spread over two batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        grams = batch.column("gram").to_numpy()
        if not len(grams):
            continue
        last = int(np.searchsorted(grams, grams[-1]))
        if last or held and held[-1].column("gram")[-1].as_py() != grams[0]:
            yield from pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks().to_batches()
            held = []
        held.append(batch.slice(last))
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def bucket_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows sorted by `gram`, in parts of about PIECE_BYTES of `bytes` that hold whole buckets, which bounds a task's memory."""
    grams = batch.column("gram").to_numpy()
    begins = np.r_[0, np.cumsum(pc.binary_length(batch.column("bytes")).to_numpy(), dtype=np.int64)]
    firsts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    piece = begins[firsts] // PIECE_BYTES
    firsts = firsts[np.r_[True, piece[1:] != piece[:-1]]]
    for first, end in zip(firsts, np.r_[firsts[1:], len(grams)]):
        yield batch.slice(first, end - first)


def _repeated_in_buckets(entries: DataFrame) -> DataFrame:
    """(key, start, n) of the windows of single entries that another entry of their bucket holds too."""

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in _whole_buckets(batches) for part in bucket_parts(whole)):
            strings = batch.column("bytes").to_pylist()
            offsets = np.r_[0, np.cumsum([len(b) for b in strings])]
            at, bucket = window_buckets(np.frombuffer(b"".join(strings), np.uint8), offsets)
            row = np.searchsorted(offsets, at, side="right") - 1
            again = np.bincount(bucket, minlength=1)[bucket] > 1
            use = again & (batch.column("copies").to_numpy()[row] == 1)
            row, at = row[use], at[use]
            first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)][:len(at)])
            start = batch.column("start").to_numpy()[row[first]] + at[first] - offsets[row[first]]
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(batch.column("key").to_numpy()[row[first]]), "start": pa.array(start.astype(np.int32)),
                "n": pa.array(np.diff(np.r_[first, len(at)]).astype(np.int32))})

    return entries.repartition("gram").sortWithinPartitions("gram").mapInArrow(refine, "key long, start int, n int")


def _repeated_across_tasks(entries: DataFrame) -> DataFrame:
    """The same for buckets of any size: every window is a row, in the bucket of its first half, split by that of its second."""
    half = LENGTH // 2

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, starts, copies = (batch.column(c).to_numpy() for c in ("key", "start", "copies"))
            for row, data, offsets in pieces(batch.column("bytes")):
                own = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                at = np.flatnonzero(offsets[own + 1] - np.arange(len(data)) >= LENGTH)
                own, buckets = own[at], Hashes(data).grams(half).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(buckets[at]), "later": pa.array(buckets[at + half]), "key": pa.array(keys[row + own]),
                    "start": pa.array((starts[row + own] + at - offsets[own]).astype(np.int32)), "single": pa.array(copies[row + own] == 1)})

    windows = entries.mapInArrow(spread, "bucket long, later long, key long, start int, single boolean")
    often = windows.groupBy("bucket", "later").agg(F.count("*").alias("c")).where("c > 1").select("bucket", "later")
    return windows.where("single").join(often, ["bucket", "later"]).select("key", "start", F.lit(1).alias("n"))


def repeated_windows(documents: DataFrame) -> DataFrame:
    """(key, start, n): runs of windows of `documents` (key, text) that occur elsewhere too."""
    runs = _runs(documents)
    size = F.sum(F.when(F.col("others").isNull(), 1).otherwise(1 + F.size("others")))
    buckets = (runs.groupBy("gram").agg(size.alias("size"), F.min("entry").alias("low"), F.max("entry").alias("high"))
               .where("size > 1").select("gram", (F.col("low") == F.col("high")).alias("alike")))
    found = finished(runs.join(buckets, "gram"))
    entries = (found.where("NOT alike").groupBy("gram", "entry")
               .agg(size.alias("copies"), F.min(F.struct("key", "start", "n")).alias("one")))
    entries = finished(entries.select("gram", "entry", "copies", "one.*"))
    # An entry that one batch holds twice is known to be repeated; only the others have to look for their copies.
    single = found.where("NOT alike AND others IS NULL").join(entries.where("copies > 1").select("gram", "entry"), ["gram", "entry"])
    several = found.where("others IS NOT NULL").select("n", F.explode("others").alias("other")).select("other.key", "other.start", "n")
    whole = (found.where("alike OR others IS NOT NULL").select("key", "start", "n")
             .union(several).union(single.select("key", "start", "n")))
    large = entries.groupBy("gram").agg(F.count("*").alias("c")).where(F.col("c") > LARGEST_BUCKET).select("gram", F.lit(True).alias("large"))
    texts = finished(_with_bytes(documents, entries).join(large, "gram", "left"))
    return (whole.union(_repeated_in_buckets(texts.where("large IS NULL")))
            .union(_repeated_across_tasks(texts.where("large"))))


def covered_bytes(length: int, found: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the maximal runs of bytes that repeated windows cover."""
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    change = np.zeros(length + 1, np.int64)
    starts, counts = np.array([f["start"] for f in found]), np.array([f["n"] for f in found])
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts - 1 + LENGTH, -1)
    inside = np.r_[False, np.cumsum(change)[:length] > 0, False]
    return np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])


def keep_rest(text: bytes, found: list[dict] | None) -> tuple[bytes, int]:
    """The bytes that no repeated window covers, and the number of runs taken out."""
    starts, ends = covered_bytes(len(text), found)
    return b"".join([text[a:b] for a, b in zip(np.r_[0, ends], np.r_[starts, len(text)])]), len(starts)


def with_repeats(documents: DataFrame) -> DataFrame:
    """The documents with a column `repeats`: the runs of windows that occur elsewhere, null if there are none.

    A null text is empty. Rows with the same text have the same repeats.
    """
    keyed = documents.withColumn("repeats_key", F.xxhash64("text"))
    texts = keyed.select(F.col("repeats_key").alias("key"), "text").where(F.octet_length("text") >= LENGTH)
    found = repeated_windows(texts).groupBy("key").agg(F.collect_set(F.struct("start", "n")).alias("repeats"))
    return keyed.join(found.withColumnRenamed("key", "repeats_key"), "repeats_key", "left").drop("repeats_key")


def repeats_digest(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every row of `documents` (doc_id, text)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("repeats")):
                raw = (text.as_py() or "").encode()
                kept, spans = keep_rest(raw, found.as_py())
                rows.append((len(raw), len(raw) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_repeats(documents.select(F.col("doc_id").cast("long"), "text")).select("doc_id", "text", "repeats").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """The documents without the repeated bytes of their texts; all other columns stay as they are.

    A cut can fall inside a character; what is left of it is dropped.
    """
    names = documents.columns
    place = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            texts = [text if not found else keep_rest(text.encode(), found)[0].decode(errors="ignore")
                     for text, found in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist())]
            columns = [batch.column(f"column_{i}") if i != place else pa.array(texts, pa.string()) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays(columns, names)

    # Under plain names no column of the caller's can clash with those added here.
    plain = documents.toDF(*["text" if i == place else f"column_{i}" for i in range(len(names))])
    return with_repeats(plain).mapInArrow(cut, documents.schema)
