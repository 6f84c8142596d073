"""Whitening against an eigendecomposition of the whole covariance, on vectors made up for the tests."""

import numpy as np
import pytest

from meteoflow.llm import whitening

SCHEMA = "vec_id long, x array<long>, n long, component string"


def frame(spark, rows):
    return spark.createDataFrame([(i, None if x is None else [int(v) for v in x], 3, "c") for i, x in rows], SCHEMA)


def vectors(n, d, seed=2):
    """Integer vectors far from 0 whose dimensions depend on each other."""
    rng = np.random.default_rng(seed)
    return np.floor(rng.normal(size=(n, d)) @ rng.normal(size=(d, d)) * 50).astype(np.int64) + 1_000_000


def by_row(found, kept):
    found = sorted(found.collect(), key=lambda r: (r["vec_id"], r["component"]))
    return np.array([r["whitened"] for r in found]).reshape(-1, kept), found


@pytest.mark.parametrize("d, constant", [(5, False), (40, False), (6, True)])
def test_components_equal_an_eigendecomposition(spark, d, constant):
    x = vectors(200, d)
    if constant:  # no variance in one direction, and one dimension that repeats another
        x[:, 0], x[:, 1] = 7, x[:, 2]
    x[5] = x[6]
    kept = min(whitening.COMPONENTS, d - 2 * constant)
    got, found = by_row(whitening.whiten(frame(spark, enumerate(x)).repartition(5)), kept)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:kept], directions[:, ::-1][:, :kept]
    expected = centred @ directions / np.sqrt(values)
    expected *= np.sign((expected * got).sum(axis=0))
    assert np.abs(expected - got).max() < 1e-6
    assert np.allclose([r["explained"] for r in found[:kept]], values / np.trace(centred.T @ centred / len(x)), rtol=1e-9)
    sums = x.sum(axis=0)
    assert [r["deviation"] for r in found[::kept]] == [sum(int(v) ** 2 for v in len(x) * row - sums) for row in x]
    assert {r["n"] for r in found} == {len(x)} and max(r["identity_error"] for r in found) < 1e-6


def test_odd_vectors(spark):
    x = vectors(20, 3)
    rows = [*enumerate(x), (97, None), (98, x[0][:2]), (None, x[1]), (3, x[3])]
    _, found = by_row(whitening.whiten(frame(spark, [r for r in rows if r[0] is not None])), 3)
    assert {r["vec_id"] for r in found} == set(range(20)) and {r["n"] for r in found} == {21}
    assert whitening.whiten(frame(spark, rows)).where("vec_id is null").count() == 3
    for few in ([], [(1, [5, 6])], [(1, [5, 6]), (2, [5, 6])], [(1, [])], [(1, None)]):
        assert whitening.whiten(frame(spark, few)).count() == 0


def test_a_deviation_beyond_a_long_is_null(spark):
    found = whitening.whiten(frame(spark, [(1, [0, 0]), (2, [4 * 10**9, 100]), (3, [0, 100])])).collect()
    assert len(found) == 6 and {r["deviation"] for r in found} == {None}
