"""Exact nearest vectors by inner product, by term-at-a-time accumulation.

A vector is a sparse row of integer weights; its terms are its components
other than 0. Queries and candidates are dealt out over a grid of cells. In a
cell each term in turn scatters its postings, times the queries' weights,
into a dense array of scores; a partition step then selects each query's best
candidates, and the cells' selections are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries of one cell of the grid, about.
CELL_CANDIDATES, CELL_QUERIES = 100_000, 20_000
#: Cells along the candidates at least, so that small tables use several tasks.
LEAST_CELLS = 12
#: Queries whose scores are held at once.
_ROWS = 32
RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantized(vector: Column, steps: int) -> Column:
    """floor(steps * x) of each component; null where a component is null or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long")))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(ids, weights) with one row an id, in order of ids; vectors are padded with 0 to one length."""
    table = table.combine_chunks()
    ids, weights = table.column("id").to_numpy(), table.column("weights").combine_chunks()
    lengths = weights.value_lengths().to_numpy()
    out = np.zeros((len(ids), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = weights.flatten().to_numpy()
    order = np.lexsort((*out.T[::-1], ids))
    ids, out = ids[order], out[order]
    first = np.r_[True, ids[1:] != ids[:-1]][:len(ids)]
    return ids[first], out[first]


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all queries with all candidates, one term after the other."""
    terms = min(queries.shape[1], candidates.shape[1])
    bound = int(np.abs(queries).max(initial=0)) * int(np.abs(candidates).max(initial=0)) * max(terms, 1)
    kind = np.int32 if bound < 1 << 31 else np.int64
    scores = np.zeros((len(queries), len(candidates)), kind)
    queries, postings = queries.astype(kind), np.ascontiguousarray(candidates.T.astype(kind))
    for term in range(terms):
        holders = np.flatnonzero(postings[term])
        if 4 * len(holders) < len(candidates):
            scores[:, holders] += queries[:, term, None] * postings[term, holders]
        else:  # nearly every candidate has the term: its list is the whole row
            for row in np.flatnonzero(queries[:, term]):
                scores[row] += queries[row, term] * postings[term]
    return scores


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def _search(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and candidates.num_rows:
            query_ids, query_rows = _matrix(queries)
            ids, rows = _matrix(candidates)
            for at in range(0, len(query_ids), _ROWS):
                own = query_ids[at:at + _ROWS]
                for query, scores in zip(own, accumulate(query_rows[at:at + _ROWS], rows)):
                    others = len(ids) > k + 1
                    least = np.partition(scores, len(ids) - k - 1)[len(ids) - k - 1] if others else None
                    best = np.flatnonzero(scores >= least) if others else np.arange(len(ids))
                    best = best[ids[best] != query]
                    best = best[np.lexsort((ids[best], -scores[best].astype(np.int64)))[:k]]
                    found.append((np.full(len(best), query), ids[best], scores[best].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k best candidates of each query as (query_id, rank, vec_id, score).

    `vectors` has (vec_id long, weights array<long>); `is_query` is a
    condition on vec_id. Every row is a candidate of every query but its own.
    Equal scores go to the smaller vec_id. Rows with a null id or null
    weights take no part; of rows that share an id, the one with the smallest
    weights counts.
    """
    vectors = vectors.select("vec_id", "weights").where(F.col("vec_id").isNotNull() & F.col("weights").isNotNull())
    sizes = vectors.agg(F.count("*").alias("n"), F.count_if(is_query).alias("q")).first()
    across, down = max(LEAST_CELLS, -(-sizes["n"] // CELL_CANDIDATES)), max(1, -(-sizes["q"] // CELL_QUERIES))
    part = F.xxhash64("vec_id")
    row = [F.col("vec_id").alias("id"), "weights"]
    candidates = vectors.select(*row, F.pmod(part, F.lit(across)).alias("x"),
                                F.explode(_numbers(down)).alias("y"))
    queries = vectors.where(is_query).select(*row, F.explode(_numbers(across)).alias("x"),
                                             F.pmod(part, F.lit(down)).alias("y"))
    best = queries.groupBy("x", "y").cogroup(candidates.groupBy("x", "y")).applyInArrow(_search(k), RESULT_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
