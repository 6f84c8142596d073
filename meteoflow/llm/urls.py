"""URL filters: rules by host and path, and a blocklist as a cascade of Bloom filters.

The cascade knows every key that the corpus holds. Its first filter encodes
the listed keys; the next encodes the unlisted keys that the first lets
through, the next the listed keys that this one lets through, and so on until
none is left. The level at which a key drops out then tells exactly whether
it is listed, and looking it up needs no join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.bytestrings import mix
from meteoflow.sources.tables import materialize

#: Bits for each key that a filter encodes, and hash functions of a filter.
BITS_PER_KEY, HASHES = 10, 4
#: The whole cascade may take so many bytes; tasks hold a copy.
LARGEST_CASCADE = 16 << 20


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; empty if there is no ://."""
    rest = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the next ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(verdict, text) of the longest rule that fits, or null. Among equals the first given wins."""
    found = F.lit(None).cast("struct<verdict: string, text: string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.text).alias("text"))).otherwise(found)
    return found


def listed_name(host: Column, names: list[str]) -> Column:
    """Whether a part of the host, between dots, is one of the names."""
    return F.arrays_overlap(F.split(host, "[.]"), F.array(*map(F.lit, names)).cast("array<string>"))


def _places(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits of each key in the filter of a level, one row a hash function."""
    numbers = np.arange(HASHES, dtype=np.uint64)[:, None] + np.uint64(level * HASHES + 1)
    return (mix(hashes.view(np.uint64) + numbers * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(bits)).astype(np.int64)


@dataclass(frozen=True)
class Cascade:
    """Filters as arrays of 64-bit words; even levels, counted from 0, encode listed keys, odd ones unlisted keys."""

    levels: tuple[np.ndarray, ...] = ()

    def depth(self, hashes: np.ndarray) -> np.ndarray:
        """How many filters in a row let each key through."""
        passed, through = np.zeros(len(hashes), np.int64), np.ones(len(hashes), bool)
        for level, table in enumerate(self.levels):
            places = _places(hashes, level, len(table) * 64)
            through &= ((table[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1)).all(axis=0)
            passed += through
        return passed

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for every key of the universe."""
        return self.depth(hashes) % 2 == 1


def build_cascade(universe: DataFrame, bits_per_key: int = BITS_PER_KEY) -> Cascade:
    """Encode `universe` (key string, listed boolean): each key once and never null.

    Every level is an OR over all keys that it encodes, done where they lie;
    only the words of the filters come to the driver, at most
    `LARGEST_CASCADE` bytes. An empty universe, or one without listed keys,
    gives an empty cascade.
    """
    keys = materialize(universe.select(F.xxhash64("key").alias("hash"), "listed"))
    cascade, size = Cascade(), 0
    while True:
        level = len(cascade.levels)

        def reached(batches: Iterator[pa.RecordBatch], known: Cascade = cascade, level: int = level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                mask = (known.depth(batch.column("hash").to_numpy()) == level) & (
                    batch.column("listed").to_numpy(zero_copy_only=False) == (level % 2 == 0))
                yield batch.filter(pa.array(mask))

        encoded = keys.mapInArrow(reached, keys.schema)
        n = encoded.count()
        if not n:
            return cascade
        n_words = -(-n * bits_per_key // 64)
        size += 8 * n_words
        if size > LARGEST_CASCADE:
            raise ValueError(f"the filters need more than {LARGEST_CASCADE} bytes; list coarser keys or raise the bound")

        def words_of(batches: Iterator[pa.RecordBatch], level: int = level, n_words: int = n_words) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = _places(batch.column("hash").to_numpy(), level, n_words * 64).ravel()
                values = (np.uint64(1) << (places & 63).astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_pydict({"word": pa.array(places >> 6), "value": pa.array(values)})

        table = np.zeros(n_words, np.uint64)
        for row in encoded.mapInArrow(words_of, "word long, value long").groupBy("word").agg(F.bit_or("value").alias("value")).collect():
            table[row["word"]] = row["value"] & 0xFFFFFFFFFFFFFFFF
        cascade = Cascade((*cascade.levels, table))


def judge_urls(pages: DataFrame, rules: list[Rule], blocked_names: list[str]) -> DataFrame:
    """(page_id, host, path, rule, verdict, listed) of every row of `pages` (page_id, url).

    The longest rule that fits decides. Without one, a url is blocked if a
    part of its host, between dots, is among `blocked_names`, and allowed
    otherwise. A null url, or one without ://, has an empty host and path and
    is allowed. Repeated rows are judged each.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = parts.select(F.col("host").alias("key")).distinct().withColumn("listed", listed_name(F.col("key"), blocked_names))
    cascade = build_cascade(hosts)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(cascade.holds(batch.column("hash").to_numpy()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], found], ["page_id", "host", "path", "listed"])

    judged = parts.withColumn("hash", F.xxhash64("host")).mapInArrow(look_up, "page_id long, host string, path string, listed boolean")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return judged.withColumn("found", rule).select(
        "page_id", "host", "path", F.col("found.text").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")
