"""Whitening of vectors by shifted Cholesky QR.

The centred vectors X are never held together. Each pass over them adds up
the Gram matrix of X solved by the triangular factors found so far, and its
Cholesky factor is the next one; a small shift lets the first factor exist
however close to dependent the dimensions are. When the solved rows are
orthonormal, the product R of all factors has the singular values and right
singular vectors of X, which give the components and their variances.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

#: Components returned, at most.
COMPONENTS = 32
#: Passes over the vectors, at most, and how close to orthonormal is enough.
_PASSES, _CLOSE = 8, 1e-12
#: A direction has no variance if its deviation is less than this share of the greatest.
_NOTHING = 1e-9
#: Partial sums are added in so many groups before they come to the driver.
_GROUPS = 32
#: Rows whose results are built at once.
_ROWS = 4_096
RESULT = StructType([StructField("vec_id", LongType()), StructField("component", IntegerType()), StructField("n", LongType()),
                     StructField("deviation", LongType()), StructField("whitened", DoubleType()),
                     StructField("explained", DoubleType()), StructField("identity_error", DoubleType())])


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _added(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum of part(rows) over all batches of rows; every part has the same shape.

    Tasks add their own batches first, then groups of tasks; a bounded number
    of sums comes to the driver.
    """

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_rows(batch))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId() % _GROUPS], pa.int32()),
                                              "total": pa.array([total.astype(kind).tobytes()], pa.binary())})

    def add_parts(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(value.as_py(), kind) for value in table.column("total"))
        return pa.table({"total": pa.array([total.tobytes()], pa.binary())})

    parts = vectors.select("x").mapInArrow(add_rows, "part int, total binary").groupBy("part").applyInArrow(add_parts, "total binary")
    return np.sum([np.frombuffer(row["total"], kind) for row in parts.collect()], axis=0)


def _factor(gram: np.ndarray, shift: float) -> tuple[np.ndarray, bool]:
    """(upper triangular R with R'R = gram + shift, whether more shift was needed for it to exist)."""
    more = False
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T, more
        except np.linalg.LinAlgError:
            shift, more = max(10 * shift, 1e-15 * float(np.trace(gram))), True


def triangular_factor(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R of the QR decomposition of the centred vectors."""
    d = len(sums)
    total = np.eye(d)
    for number in range(_PASSES):
        solve = np.linalg.inv(total)

        def gram(rows: np.ndarray) -> np.ndarray:
            own = (n * rows - sums) / n @ solve
            return (own.T @ own).ravel()

        found = _added(vectors, gram, np.float64).reshape(d, d)
        if number == 0:
            if not found.any():
                return found
            bound = 11 * (n * d + d * (d + 1)) * np.finfo(float).eps / 2
            total, _ = _factor(found, min(bound, 1e-8) * np.linalg.norm(found, 2))
            continue
        if np.abs(found - np.eye(d)).max() < _CLOSE:
            break
        factor, dependent = _factor(found, 0.0)
        total = factor @ total
        if dependent:  # some direction has no variance: another pass would only solve for its rounding errors
            break
    return total


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of (vec_id, x array<long>): one row for each vector and component.

    Components are unit eigenvectors of the covariance of all vectors
    (divisor n), numbered from 1 by falling variance. `whitened` is the
    centred vector along the component over its standard deviation,
    `explained` the component's share of the whole variance, `identity_error` the
    largest difference between the covariance of `whitened` and the identity,
    and `deviation` the exact sum over dimensions of (n x - sum of x)^2, null
    where it does not fit a long.

    Null vectors take no part, nor do those of another length than most have
    (of equally common lengths the greater counts). Repeated rows count as
    often as they occur. Directions without variance are no components, so
    that equal vectors, one vector and an empty table give no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), "x").where("x is not null")
    common = vectors.groupBy(F.size("x").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("d")).first()
    if common is None or common["d"] == 0:
        return spark.createDataFrame([], RESULT)
    d, n = common["d"], common["n"]
    vectors = vectors.where(F.size("x") == d)
    sums = _added(vectors, lambda rows: rows.sum(axis=0), np.int64)
    _, spread, directions = np.linalg.svd(triangular_factor(vectors, n, sums))
    kept = int(np.sum(spread[:components] > spread[0] * _NOTHING)) if spread[0] > 0 else 0
    if not kept:
        return spark.createDataFrame([], RESULT)
    project = directions[:kept].T / (spread[:kept] / np.sqrt(n))
    explained = spread[:kept] ** 2 / np.sum(spread ** 2)

    def covariance(rows: np.ndarray) -> np.ndarray:
        own = (n * rows - sums) / n @ project
        return (own.T @ own).ravel() / n

    error = float(np.abs(_added(vectors, covariance, np.float64).reshape(kept, kept) - np.eye(kept)).max())

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                away = n * _rows(batch) - sums
                fits = (away.astype(float) ** 2).sum(axis=1) < 9.2e18
                squares = (np.where(fits[:, None], away, 0) ** 2).sum(axis=1)
                m = batch.num_rows
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(m), kept))),
                    "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), m), "n": np.full(m * kept, n),
                    "deviation": pa.array(np.repeat(squares, kept), mask=np.repeat(~fits, kept)),
                    "whitened": (away / n @ project).ravel(), "explained": np.tile(explained, m),
                    "identity_error": np.full(m * kept, error)})

    return vectors.mapInArrow(results, RESULT)
