"""Clusters against plain rounds over all vectors."""

import hashlib

import numpy as np
import pytest

from rotor.llm.bounded_clusters import clustered


def expected(rows, size, clusters, rounds):
    kept = [(i, [int(np.floor(64 * float(x))) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    drawn = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in drawn[:clusters]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (square(v, centroids[c]), c))
    for _ in range(rounds):
        of = [nearest(v) for _, v in kept]
        for c in range(len(centroids)):
            mine = [v for (_, v), o in zip(kept, of) if o == c]
            if mine:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted((i, nearest(v), square(v, centroids[nearest(v)])) for i, v in kept), centroids


@pytest.mark.parametrize("coarse, rounds", [(True, 3), (False, 8)])
def test_same_as_plain_rounds(spark, coarse, rounds):
    draw = np.random.default_rng(8)
    rows = draw.normal(size=(900, 8)) + draw.integers(0, 3, size=(900, 1)) * 2
    if coarse:
        rows = np.round(rows) / 64  # invented so that many distances are equal
    rows[100:160] = rows[100]
    nan = float("nan")
    odd = [None, [], [1.0] * 7, [None] + [1.0] * 7, [nan] * 8, [float("inf")] * 8, [0.0] * 8]
    table = [(i, v.tolist()) for i, v in enumerate(rows)] + [(2000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame([(*r, 1) for r in table], "vec_id long, embedding array<double>, cluster int").repartition(5)
    found, centroids = clustered(df, size=8, clusters=7, rounds=rounds)
    assert (sorted(map(tuple, found.collect())), centroids) == expected(table, 8, 7, rounds)


def test_few_and_extreme_vectors(spark):
    rows = [(1, [1e300, -1e300]), (2, [0.5, 0.25]), (2, [0.5, 0.25]), (None, [3.0, 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found, centroids = clustered(df, size=2, clusters=9, rounds=2)
    assert sorted(r.vec_id or 0 for r in found.collect()) == [0, 1, 2, 2]
    assert all(r.distance == 0 for r in found.collect()) and len(centroids) == 4
    found, centroids = clustered(df.where("vec_id > 5"), size=2, clusters=9, rounds=2)
    assert found.count() == 0 and centroids == []
    found, centroids = clustered(df.where("vec_id = 2").limit(1), size=2, clusters=1, rounds=2)
    assert [tuple(r) for r in found.collect()] == [(2, 0, 0)] and centroids == [[32, 16]]
