"""Document quality by Naive Bayes support vectors.

A document is the set of its n-grams: words, runs of two and three words and
the last two bytes of words. Each n-gram present counts as the logarithm of
the ratio of its frequencies in good and in bad documents; a linear
hinge-loss model over these values is fitted by dual coordinate descent.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.bytestrings import Hashes, mix, parts, pieces, words
from meteoflow.llm.labels import labelled_sample

#: N-grams are hashed to this many features.
FEATURES = 1 << 18
#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 8_000


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, and the slope and intercept that turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        margins = np.array([self.weights[f].sum() / max(len(f), 1) ** 0.5 for f in features]) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.intercept, -40, 40)))


def ngram_features(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The distinct feature numbers of each text; none for a null or blank text.

    A run that repeats one word is the same feature for every word.
    """
    out: list[np.ndarray] = []
    for _, data, offsets in pieces(texts):
        hashes = Hashes(data)
        starts, ends, firsts = words(data, offsets)
        own = hashes.of(starts, ends)
        steps = own[1:] - own[:-1]
        pairs = mix(steps + np.uint64(1))
        triples = mix(steps[1:] * np.uint64(3) + steps[:-1] + np.uint64(3))
        tails = mix(hashes.of(np.maximum(ends - 2, starts), ends) + np.uint64(2))
        shift = np.uint64(64 - FEATURES.bit_length() + 1)
        own, pairs, triples, tails = ((x >> shift).astype(np.int32) for x in (own, pairs, triples, tails))
        for a, b in zip(firsts[:-1], firsts[1:]):
            out.append(np.unique(np.concatenate(
                [own[a:b], tails[a:b], pairs[a:max(b - 1, a)], triples[a:max(b - 2, a)]])))
    return out


def dual_coordinate_descent(rows: list[np.ndarray], values: np.ndarray, y: np.ndarray, cost: float = 1.0,
                            epochs: int = 6) -> tuple[np.ndarray, float]:
    """(weights, bias) of a linear model with squared hinge loss over rows of feature numbers.

    Row i has the value values[f] / sqrt(number of its features) at each of
    its features f. y is 1 or -1; cost weighs the loss against the size of the weights.
    """
    rng = np.random.default_rng(0)
    weights, bias = np.zeros(len(values)), 0.0
    alpha = np.zeros(len(rows))

    def scaled(f: np.ndarray) -> np.ndarray:
        return values[f] / max(len(f), 1) ** 0.5

    diagonal = np.array([x @ x + 1 for x in map(scaled, rows)]) + 0.5 / cost
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            x = scaled(rows[i])
            gradient = y[i] * (weights[rows[i]] @ x + bias) - 1 + alpha[i] * 0.5 / cost
            new = max(alpha[i] - gradient / diagonal[i], 0.0)
            step = (new - alpha[i]) * y[i]
            if step:
                alpha[i] = new
                weights[rows[i]] += step * x
                bias += step
    return weights, bias


def _logistic(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the probability of y = 1 given a margin, by Newton's method."""
    slope, intercept = 1.0, 0.0
    target = np.where(y > 0, (np.sum(y > 0) + 1) / (np.sum(y > 0) + 2), 1 / (np.sum(y < 0) + 2))
    x = np.stack([margins, np.ones(len(margins))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + intercept, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 1e-3 * np.eye(2), x @ (target - p))
        slope, intercept = slope + np.clip(step[0], -5, 5), intercept + np.clip(step[1], -5, 5)
    return float(slope), float(intercept)


def fit(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit on feature sets and labels (1: good). A fifth of the rows sets the probabilities."""
    y = np.where(labels > 0, 1.0, -1.0)
    counts = np.ones((2, FEATURES))
    for f, good in zip(rows, y > 0):
        counts[int(good), f] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    train = np.arange(len(rows)) % 5 > 0
    held = ~train
    if len(set(y[train])) < 2:
        share = (np.sum(y > 0) + 1) / (len(y) + 2)
        return QualityModel(np.zeros(FEATURES), 0.0, 1.0, float(np.log(share / (1 - share))))
    weights, bias = dual_coordinate_descent([f for f, t in zip(rows, train) if t], ratios, y[train])
    model = QualityModel(weights * ratios, bias, 1.0, 0.0)
    margins = np.array([model.weights[f].sum() / max(len(f), 1) ** 0.5 for f in rows]) + bias
    use = held if len(set(y[held])) == 2 else train
    return QualityModel(model.weights, bias, *_logistic(margins[use], y[use]))


def fit_quality(documents: DataFrame, labels: DataFrame, learnable: Column, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most `rows` labelled documents that meet the condition `learnable` on doc_id."""

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        model = fit(ngram_features(table.column("text")), table.column("label").to_numpy())
        return pa.table({"model": pa.array([pickle.dumps(model)], pa.binary())})

    sample = labelled_sample(documents, labels, "quality", learnable, rows)
    found = sample.groupBy().applyInArrow(train, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else fit([], np.empty(0))


def quality_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row: the probability that a document is good.

    A null, empty or blank text has no n-grams and takes the score of none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            scores = shared.value.scores(ngram_features(batch.column("text")))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64())})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def good_documents(documents: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows whose score is `least` or more, with all of their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index("text")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            yield batch.filter(pa.array(shared.value.scores(ngram_features(batch.column(place))) >= least))

    return documents.mapInArrow(choose, documents.schema)
