"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors over the terms that tell toxic from
other examples: words and the first five bytes of words. The nearest examples
by cosine come from an inverted index whose posting lists keep the largest
weight of every block of examples, so blocks that cannot hold a nearer
example are skipped and the neighbours are exact. Their votes, weighted by
similarity, give the score and are its evidence.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.bytestrings import NO_LETTERS, Hashes, mix, pieces, words
from meteoflow.llm.labels import labelled_sample

#: Labelled documents kept as examples, at most.
EXAMPLES = 12_000
#: Terms kept, at most. Each must be tied to toxicity by more than chance: chi-squared of so much, and so much more for each example.
TERMS, LEAST_CHI_SQUARED, CHI_SQUARED_PER_EXAMPLE = 2_048, 11.0, 0.005
NEIGHBOURS = 15
#: Similarity that the share of toxic examples without any term weighs in each vote.
PRIOR_WEIGHT = 0.3
BLOCK = 64
SCORE_SCHEMA = "doc_id long, score double, neighbours array<long>, similarities array<double>"


def term_hashes(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Hashes of the terms of each text, repeats included; A-Z count as a-z."""
    for _, data, offsets in pieces(texts):
        hashes = Hashes(data, fold_case=True)
        starts, ends, firsts = words(data, offsets, NO_LETTERS)
        whole, stems = hashes.of(starts, ends), mix(hashes.of(starts, np.minimum(starts + 5, ends)) + np.uint64(1))
        for a, b in zip(firsts[:-1], firsts[1:]):
            yield np.concatenate([whole[a:b], stems[a:b]])


def choose_terms(examples: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The sorted term hashes that are most unevenly spread over toxic and other examples."""
    if not len(examples):
        return np.empty(0, np.uint64)
    terms, inverse = np.unique(np.concatenate(examples), return_inverse=True)
    hit = np.repeat(toxic > 0, [len(e) for e in examples])
    a, b = np.bincount(inverse[hit], minlength=len(terms)), np.bincount(inverse[~hit], minlength=len(terms))
    pos, neg = max(int(np.sum(toxic > 0)), 1), max(int(np.sum(toxic <= 0)), 1)
    n, both = pos + neg, a + b
    chi = n * (a * (neg - b) - b * (pos - a)) ** 2.0 / np.maximum(pos * neg * both.astype(float) * (n - both), 1)
    order = np.lexsort((terms, -chi))[:TERMS]
    return np.sort(terms[order[(chi[order] >= LEAST_CHI_SQUARED + CHI_SQUARED_PER_EXAMPLE * n) & (a[order] * neg > b[order] * pos)]])


@dataclass(frozen=True)
class ExampleIndex:
    """Examples as a block-max inverted index over chosen terms."""

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    prior: float
    #: weights[t, e]: the weight of term t in example e; rows are the posting lists, as dense blocks.
    weights: np.ndarray
    largest: np.ndarray

    @classmethod
    def build(cls, terms: np.ndarray, idf: np.ndarray, ids: np.ndarray, toxic: np.ndarray,
              examples: list[np.ndarray]) -> ExampleIndex:
        self = cls(terms, idf, ids, toxic, 0.0, np.empty(0), np.empty(0))
        vectors = [self.vector(e) for e in examples]
        used = np.array([i for i, (t, _) in enumerate(vectors) if len(t)], int)
        bare = np.setdiff1d(np.arange(len(examples)), used)
        prior = (float(toxic[bare].sum()) + 0.01) / (len(bare) + 1)
        used = used[np.argsort([vectors[i][0][vectors[i][1].argmax()] for i in used], kind="stable")]
        weights = np.zeros((len(terms), -(-max(len(used), 1) // BLOCK) * BLOCK), np.float32)
        for column, i in enumerate(used):
            weights[vectors[i][0], column] = vectors[i][1]
        largest = weights.reshape(len(terms), -1, BLOCK).max(axis=2) if len(terms) else np.zeros((0, 1), np.float32)
        return cls(terms, idf, ids[used], toxic[used], prior, weights, largest)

    def vector(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(terms, weights) of a text; the weights have length 1."""
        if not len(self.terms):
            return np.empty(0, int), np.empty(0)
        at = np.searchsorted(self.terms, hashes)
        at[at == len(self.terms)] = 0
        found, counts = np.unique(at[self.terms[at] == hashes], return_counts=True)
        weights = (1 + np.log(counts)) * self.idf[found]
        return found, weights / max(np.sqrt(weights @ weights), 1e-12)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """(examples, similarities) of the k nearest by cosine, ties to the smaller position; none with similarity 0."""
        bounds = weights @ self.largest[terms]
        order = np.argsort(-bounds, kind="stable")
        found, scores = np.empty(0, int), np.empty(0)
        for step in range(0, len(order), 4):
            blocks = order[step:step + 4]
            if len(scores) == k and bounds[blocks[0]] < scores[-1] - 1e-6:
                break
            columns = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            found = np.concatenate([found, columns])
            scores = np.concatenate([scores, weights @ self.weights[terms[:, None], columns]])
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
        return found[scores > 0], scores[scores > 0]

    def judge(self, hashes: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """(score, ids of the nearest examples, their similarities) of a text."""
        terms, weights = self.vector(hashes)
        if not len(terms):
            return self.prior, np.empty(0, np.int64), np.empty(0)
        found, similar = self.nearest(terms, weights)
        score = (similar @ self.toxic[found] + PRIOR_WEIGHT * self.prior) / (similar.sum() + PRIOR_WEIGHT)
        return float(score), self.ids[found], similar


def _document_frequencies(documents: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """(documents that hold each term, documents) over all documents; one row a task is summed up."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        totals = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for hashes in term_hashes(batch.column("text")):
                at = np.searchsorted(known, hashes)
                at[at == len(known)] = 0
                if len(known):
                    totals[np.unique(at[known[at] == hashes])] += 1
                totals[-1] += 1
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"term": pa.array(used, pa.int32()), "n": pa.array(totals[used])})

    rows = documents.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(len(terms) + 1)
    for row in rows:
        totals[row["term"]] = row["n"]
    return totals[:-1], int(totals[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, learnable: Column, rows: int = EXAMPLES) -> ExampleIndex:
    """Index at most `rows` labelled documents that meet the condition `learnable` on doc_id.

    Document frequencies come from all documents.
    """

    def choose(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        toxic = table.column("label").to_numpy()
        examples = list(term_hashes(table.column("text")))
        terms = choose_terms([np.unique(e) for e in examples], toxic)
        kept = [e[np.isin(e, terms)] for e in examples]
        found = pickle.dumps((terms, table.column("doc_id").to_numpy(), toxic, kept))
        return pa.table({"sample": pa.array([found], pa.binary())})

    sample = labelled_sample(documents, labels, "toxic", learnable, rows)
    found = sample.groupBy().applyInArrow(choose, "sample binary").collect()
    empty = (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), [])
    terms, ids, toxic, examples = pickle.loads(found[0]["sample"]) if found else empty
    holding, total = _document_frequencies(documents, terms)
    return ExampleIndex.build(terms, np.log((total + 1) / (holding + 1)) + 1, ids, toxic, examples)


def toxicity_scores(documents: DataFrame, index: ExampleIndex) -> DataFrame:
    """(doc_id, score, neighbours, similarities) of every row.

    A text without any indexed term, null and empty ones included, has no
    neighbours; its score is the share of toxic examples among those without.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.judge(hashes) for hashes in term_hashes(batch.column("text"))]
            scores, ids, similar = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64()),
                "neighbours": pa.array(ids, pa.list_(pa.int64())), "similarities": pa.array(similar, pa.list_(pa.float64()))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORE_SCHEMA)
