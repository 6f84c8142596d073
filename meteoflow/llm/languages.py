"""Language of a text by rank-order profiles.

A profile is a language's most frequent runs of one to three characters, in
order of frequency. A text's own most frequent runs are compared with every
profile: each run counts by how far it is out of place, or as much as the
profile is long where the profile lacks it. The nearest profile names the
language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Runs in a profile, and in what is compared with it.
PROFILE = 400
#: Texts that a profile is learned from, at most, and the most frequent languages that get one.
TEXTS_PER_LANGUAGE, LANGUAGES = 2_000, 500
UNDETERMINED = "und"
#: Characters of a text that are counted at once, about; longer words are not cut.
_BLOCK = 1 << 20
#: What stands for the edge of a word: no letter's code point.
_EDGE = 1
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter; built once a process."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def _blocks(text: str) -> Iterator[str]:
    at = 0
    while at < len(text):
        end = at + _BLOCK
        while end < len(text) and text[end].isalpha():
            end += 1
        yield text[at:end]
        at = end


def _runs(text: str) -> np.ndarray:
    """Every run of up to three characters within a word, its edges included, as one number each."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate([[_EDGE], np.where(_is_letter()[codes], codes, _EDGE), [_EDGE]]).astype(np.int64)
    letters = codes != _EDGE
    kept = np.concatenate([[True], letters[1:] | letters[:-1]])  # one edge between words
    codes, letters = codes[kept], letters[kept]
    pairs = codes[:-1] << 21 | codes[1:]
    triples = (pairs[:-1] << 21 | codes[2:])[letters[1:-1]]
    return np.concatenate([codes[letters], pairs, triples])


def run_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(runs, counts) of a whole text; none without a letter."""
    runs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for block in _blocks(text or ""):
        new, n = np.unique(_runs(block), return_counts=True)
        if len(runs):
            new, place = np.unique(np.concatenate([runs, new]), return_inverse=True)
            n = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
        runs, counts = new, n
    return runs, counts


def ranked(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent runs, most frequent first, equals by their numbers."""
    return runs[np.lexsort((runs, -counts))[:PROFILE]]


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages in order of their names, all runs of their profiles in order, and each run's rank in each."""

    names: list[str]
    runs: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float]:
        """(language, closeness from 0 to 1) of a text; `und` and 0 without a letter or a profile."""
        own = ranked(*run_counts(text))
        if not len(own) or not self.names:
            return UNDETERMINED, 0.0
        place = np.minimum(np.searchsorted(self.runs, own), len(self.runs) - 1)
        out_of_place = np.abs(self.ranks[place] - np.arange(len(own))[:, None])
        out_of_place[(self.runs[place] != own)[:, None] | (self.ranks[place] == PROFILE)] = PROFILE
        distances = out_of_place.sum(axis=0)
        best = int(distances.argmin())
        return self.names[best], 1 - float(distances[best]) / (PROFILE * len(own))


def fit_profiles(documents: DataFrame, learnable: Column, texts: int = TEXTS_PER_LANGUAGE) -> LanguageProfiles:
    """Learn a profile for each language from rows that meet the condition `learnable` on doc_id.

    A language is learned from at most `texts` ids, those with the smallest
    hashes; rows with a null doc_id, text or lang are left out.
    """
    rows = documents.select("doc_id", "text", "lang").where(
        F.col("doc_id").isNotNull() & F.col("text").isNotNull() & F.col("lang").isNotNull() & learnable)
    frequent = rows.groupBy("lang").agg(F.count("*").alias("_rows")).orderBy(F.desc("_rows"), "lang").limit(LANGUAGES)
    # Hashes are even: of a language's rows, twice the wanted share has the smallest ones.
    share = (F.xxhash64("doc_id") / F.lit(2.0 ** 63) + 1) / 2
    few = rows.select("lang", "doc_id").join(F.broadcast(frequent), "lang").where(share * F.col("_rows") <= 2 * texts + 100)
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = few.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= texts).select("lang", "doc_id").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                runs, counts = run_counts(text)
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(runs), pa.string()), "run": runs, "n": counts})

    counts = (rows.join(F.broadcast(chosen), ["lang", "doc_id"]).select("lang", "text")
              .mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "run"))
    table = counts.withColumn("rank", rank - 1).where(F.col("rank") < PROFILE).select("lang", "run", "rank").toPandas()
    names = sorted(table["lang"].unique())
    runs = np.unique(table["run"].to_numpy(np.int64))
    ranks = np.full((len(runs), len(names)), PROFILE, np.int64)
    ranks[np.searchsorted(runs, table["run"]), np.searchsorted(names, table["lang"])] = table["rank"]
    return LanguageProfiles(names, runs, ranks)


def detect_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """(doc_id, lang_pred, score) of every row, repeated rows and rows without doc_id included.

    A null text, and one without a letter, is undetermined (`und`, score 0).
    A tie goes to the language whose name comes first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(profiles)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.nearest(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "lang_pred": pa.array([f[0] for f in found], pa.string()),
                "score": pa.array([f[1] for f in found], pa.float64())})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        detect, "doc_id long, lang_pred string, score double")
