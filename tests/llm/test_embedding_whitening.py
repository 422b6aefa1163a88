"""Whitening against numpy on small made-up vectors."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm.embedding_whitening import leading_components, whiten


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({"x": F.lit("clash"), "a.b": F.lit(0), "n": F.lit(None)})


def made_up_rows(length=6):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(80, length)) @ rng.normal(size=(length, length))
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(base.astype("float32"))]
    rows += [(1000 + i, rows[3][1]) for i in range(60)]      # one vector in very many rows
    return rows + [rows[5], (None, rows[6][1])]


@pytest.mark.parametrize("by_rows", [False, True])
def test_whitening_matches_numpy(spark, by_rows):
    rows = made_up_rows()
    odd = [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [float("nan")] * 6), (2003, [float("-inf")] * 6)]
    got = whiten(table(spark, rows + odd).repartition(5), components=4, weigh_by_rows=by_rows).collect()
    x = np.array([[int(np.floor(64 * float(c))) + 1_000_000 for c in np.float32(v).astype(float)] for _, v in rows])
    fit = x if by_rows else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, directions = leading_components(covariance, 4)
    white = (x - sums / n) @ directions / np.sqrt(values)
    want = collections.defaultdict(list)
    for (vec_id, _), own, w in zip(rows, x, white):
        for k in range(4):
            want[vec_id, k + 1].append((sum((n * int(c) - int(s)) ** 2 for c, s in zip(own, sums)), abs(w[k])))
    assert len(got) == 4 * len(rows)
    for r in got:
        deviation, component = want[r.vec_id, r.component][0]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(component, abs=1e-8)
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(covariance))
        assert r.identity_error < 1e-9
    assert collections.Counter((r.vec_id, r.component) for r in got) == {key: len(v) for key, v in want.items()}


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, None)], [(1, [])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]):
        got = whiten(table(spark, rows))
        assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
        assert got.count() == 0


def test_flat_directions_and_short_vectors(spark):
    got = whiten(table(spark, [(1, [1.0, 0.0, 5.0]), (2, [2.0]), (3, [3.0, 0.0, 5.0]), (4, [])])).collect()
    assert {r.component for r in got} == {1, 2} and len(got) == 8


def test_a_deviation_beyond_64_bits_is_null(spark):
    got = whiten(table(spark, [(1, [1e9, 0.0]), (2, [-1e9, 0.0]), (3, [0.0, 1.0])])).collect()
    assert {r.vec_id: r.deviation is None for r in got} == {1: True, 2: True, 3: False}
