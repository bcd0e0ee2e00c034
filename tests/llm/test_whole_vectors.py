"""Exact search and whitening of made-up vectors against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfstar.llm import exact_search, whitening
from shelfstar.llm.whole_vectors import fixed_point

ODD = [(5000, None), (5010, [1]), (5020, [None] + [1] * 7), (None, [1] * 8)]


def table_of(spark, vectors, odd=()):
    rows = [(i, [int(x) for x in v], "n") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(*r, "n") for r in odd],
                                 "vec_id long, vector array<long>, length string").repartition(3)


def best_partners(table, query, k):
    scores = table @ table[query]
    others = np.flatnonzero(np.arange(len(table)) != query)
    best = others[np.lexsort((others, -scores[others]))[:k]]
    return [(query, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]


@pytest.mark.parametrize("spread", [0.1, 1.5])
def test_best_partners(spark, spread, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK", 200)
    monkeypatch.setattr(exact_search, "STEP", 40)
    random = np.random.default_rng(4)
    table = random.normal(size=(900, 8)) * np.exp(random.normal(size=(900, 1)) * spread)
    table = np.floor(table * [200, 90, 40, 20, 9, 5, 3, 2]).astype(np.int64)
    table[300:500], table[20] = table[300], 0  # many ties, and a query whose scores are all 0
    found = exact_search.largest_products(table_of(spark, table, ODD), F.col("vec_id") % 10 == 0)
    want = [row for q in range(0, 900, 10) for row in best_partners(table, q, 5)]
    assert sorted(map(tuple, found.collect())) == want


def test_few_partners(spark):
    few = table_of(spark, [[3, -1], [-2, 0]])
    found = exact_search.largest_products(few, F.lit(True)).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, -6), (1, 1, 0, -6)]
    assert exact_search.largest_products(few.where("vec_id > 5"), F.lit(True)).count() == 0
    assert exact_search.largest_products(few, F.lit(None).cast("boolean")).count() == 0
    with pytest.raises(ValueError):
        exact_search.largest_products(table_of(spark, [[1 << 40, 0]]), F.lit(True))


def test_fixed_point(spark):
    rows = [([0.5, -0.3],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(fixed_point(F.col("v"), 10)).collect()
    assert [r[0] for r in found] == [[5, -4], None, None, None, None, []]


@pytest.mark.parametrize("size, products", [(12, 20), (150, 120)])
def test_leading_eigenvectors(size, products):
    rows = np.random.default_rng(6).normal(size=(4 * size, size))
    matrix, asked = rows.T @ rows / len(rows), []
    values, vectors = whitening.leading_eigenvectors(
        lambda block: asked.append(block) or matrix @ block, size, 6)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:6], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
    assert len(asked) < products


def test_whitened_vectors(spark):
    random = np.random.default_rng(8)
    table = np.floor(random.normal(size=(400, 8)) @ random.normal(size=(8, 8)) * 50) + 10 ** 6
    table[:, 7], table[100:300] = 5, table[100]  # no spread in one dimension; one frequent vector
    table = table.astype(np.int64)
    got = whitening.whitened(table_of(spark, table, ODD), 16).orderBy("vec_id", "component").collect()
    distinct = np.unique(table, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[:0:-1], axes[:, :0:-1]
    assert len(got) == 400 * 7 and {r["n"] for r in got} == {n}
    assert [int(r["deviation"]) for r in got[::7]] == ((n * table - sums) ** 2).sum(axis=1).tolist()
    white = np.array([r["whitened"] for r in got]).reshape(400, 7)
    want = (table - sums / n) @ axes / np.sqrt(values)
    assert np.allclose(white, want * np.sign((white * want).sum(axis=0)), atol=1e-7)
    assert np.allclose([r["explained"] for r in got[:7]], values / values.sum())
    assert max(r["identity_error"] for r in got) < 1e-9


def test_vectors_without_spread(spark):
    same = table_of(spark, [[4, 4]] * 3)
    assert whitening.whitened(same).count() == 0
    assert whitening.whitened(same.where("vec_id > 5")).count() == 0


def test_squares_beyond_64_bits():
    rows = np.array([[3 * 10 ** 9 + 1, -4 * 10 ** 9], [1, 0]])
    assert [int(x.as_py()) for x in whitening.exact_squares(rows)] == [
        (3 * 10 ** 9 + 1) ** 2 + 16 * 10 ** 18, 1]
