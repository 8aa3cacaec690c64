"""Vector search and links against all pairs."""

import numpy as np
from pyspark.sql import functions as F

from rotor.llm.binary_codes import linked_vectors
from rotor.llm.cross_polytope import nearest_neighbours

NAN = float("nan")


def invented(unit, seed=3, count=1500, size=24):
    """Random vectors, groups of near copies and exact copies, and odd rows, made up for the test."""
    draw = np.random.default_rng(seed)
    rows = draw.normal(size=(count, size))
    rows[200:260] = rows[200] + draw.normal(size=(60, size)) * 0.05
    rows[300:340] = rows[300]
    if unit:
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    odd = [None, [0.0] * size, [NAN] * size, [None] + [1.0] * (size - 1), [float("inf")] * size, []]
    return rows, [(i, r.tolist()) for i, r in enumerate(rows)] + [(5000 + i, r) for i, r in enumerate(odd)]


def test_neighbours(spark):
    for unit in (True, False):
        rows, table = invented(unit)
        df = spark.createDataFrame(table, "vec_id long, embedding array<double>")
        got = {}
        for r in nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert set(got) == set(range(0, 1500, 20))
        hits = 0
        for query, found in got.items():
            scores = rows @ rows[query]
            assert len(found) == 10 and query not in dict(found)
            assert all(abs(scores[i] - s) < 1e-9 for i, s in found)
            assert found == sorted(found, key=lambda x: (-x[1], x[0]))
            scores[query] = -np.inf
            limit = np.sort(scores)[-10] - 1e-9
            hits += sum(s >= limit for _, s in found)
        assert hits / (10 * len(got)) >= 0.9
        assert [i for i, _ in got[320]] == list(range(300, 310))  # ties go to the smaller id


def recall(spark, rows, queries, k=20):
    """The share of true neighbours found, once each query has all its k rows."""
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(df, F.col("vec_id").isin(queries), k=k).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query in queries:
        scores = rows @ rows[query]
        scores[query] = -np.inf
        assert len(got[query]) == min(k, len(rows) - 1)
        hits += len(got[query] & set(np.argsort(-scores)[:k].tolist()))
    return hits / (k * len(queries))


def test_neighbours_of_widely_differing_lengths(spark):
    draw = np.random.default_rng(9)
    rows = draw.normal(size=(10_000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[6000:] *= draw.lognormal(size=(4000, 1))
    rows[17] *= 10
    assert recall(spark, rows, list(range(0, 10_000, 100))) >= 0.9


def test_every_query_gets_all_its_rows(spark):
    draw = np.random.default_rng(10)
    assert recall(spark, draw.normal(size=(21, 64)), list(range(21))) == 1
    rows = draw.normal(size=64) + draw.normal(size=(5000, 64)) * 0.01
    rows[:3] = -rows[:3]  # all others lie on the far side
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    assert recall(spark, rows, [0, 1, 2]) == 1


def test_links(spark):
    rows, table = invented(False)
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    expected = near.sum(1) - 1
    assert len(got) == len(table)
    assert all(got[i].n_links <= expected[i] for i in range(len(rows)))
    assert sum(got[i].n_links for i in range(len(rows))) >= 0.95 * expected.sum()
    assert {got[i].component_id for i in range(300, 340)} == {300}
    assert all(got[i].component_id == 200 for i in range(200, 260) if expected[i] > 3)
    assert all(got[5000 + i].n_links == 0 and got[5000 + i].kept for i in range(6))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(empty, F.col("vec_id") % 2 == 0).collect() == []
    assert linked_vectors(empty).collect() == []
