from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from reelstat.llm.vector_clusters import Cells, _possible, cluster_vectors


def plain_clusters(rows, k=40, rounds=5, dimensions=64):
    """Every distance in every round."""
    whole = [(i, v) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    whole.sort(key=lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest())
    x = np.array([[math.floor(256 * c) for c in v] for _, v in whole], np.int64)
    centroids = x[:k].copy()
    for step in range(rounds + 1):
        distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        for c in set(cluster) if step < rounds else ():
            centroids[c] = x[cluster == c].sum(axis=0) // (cluster == c).sum()
    nearest = distances.min(axis=1)
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    return sorted((i, int(c), int(d), int(nearest[cluster == c].sum()), int(nearest.sum()), digest(c)) for (i, _), c, d in zip(whole, cluster, nearest))


@pytest.mark.parametrize("bits", [3, 8])
def test_clusters_equal_all_distances(spark, tables, bits):
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    found = sorted(map(tuple, cluster_vectors(vectors, bits=bits).collect()))
    assert found == plain_clusters(vectors.select("vec_id", "embedding").collect())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0]), (2, None), (3, [1.0]), (4, [nan, 0.0]), (5, [0.0, inf]), (6, [None, 0.0]), (7, [0.5, 1.0]), (7, [0.5, 1.0]), (8, [-900.0, 3.0]), (9, [])]
    vectors = spark.createDataFrame([(*r, 0, "clash") for r in rows], "vec_id long, embedding array<double>, cluster int, cells string")
    found = cluster_vectors(vectors, dimensions=2, clusters=3)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 3, dimensions=2)
    assert cluster_vectors(vectors.where("vec_id = 2")).count() == cluster_vectors(vectors.limit(0)).count() == 0


def test_cells_never_rule_out_the_nearest():
    rng = np.random.default_rng(1)
    x = rng.integers(-40, 40, (500, 6)) * rng.integers(1, 50, (500, 1))
    cells = Cells.over(x[:50], 4)
    possible = _possible(cells.unpack(cells.of(x)), cells.bounds(x[:9]))
    distances = ((x[:, None] - x[:9]) ** 2).sum(axis=2)
    assert possible[distances == distances.min(axis=1, keepdims=True)].all() and possible.mean() < 0.9
