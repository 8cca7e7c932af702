"""The vector index against brute force, on small random vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pubtrace.llm import vector_index

SCHEMA = "vec_id long, embedding array<double>, id string"


def _search(spark, vectors, every=20, **options):
    rows = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA)
    found = {}
    for r in vector_index.nearest_vectors(rows, "vec_id", "embedding", F.col("id") % every == 0, **options).orderBy("query_id", "rank").collect():
        near = found.setdefault(r["query_id"], [])
        near.append((r["id"], r["score"]))
        assert r["rank"] == len(near)
    return found


def _exact(vectors, query, k):
    q = np.array(vectors[query])
    return sorted(((-float(q @ np.array(v)), i) for i, v in vectors.items() if i != query))[:k]


@pytest.mark.parametrize("region", [100, 8192])
def test_recall_order_and_copies(spark, monkeypatch, region):
    monkeypatch.setattr(vector_index, "REGION", region)
    rng = np.random.default_rng(region)
    centers = rng.normal(size=(12, 17))
    data = centers[rng.integers(12, size=1500)] + rng.normal(size=(1500, 17)) * 0.4
    data[rng.choice(1500, 500, replace=False)] = data[0]  # a third of all vectors are equal
    data[0] = data[rng.integers(1, 1500)]
    vectors = {i: v.tolist() for i, v in enumerate(data)}
    found = _search(spark, vectors)
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for q, near in found.items():
        exact = _exact(vectors, q, 20)
        assert len(near) == 20 and q not in dict(near)
        assert near == sorted(near, key=lambda n: (-n[1], n[0]))
        assert all(abs(score - float(np.dot(vectors[q], vectors[i]))) < 1e-9 for i, score in near)
        hits += sum(score >= -exact[-1][0] - 1e-9 for _, score in near)
    assert hits >= 0.9 * 20 * len(found)


def test_few_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = {0: [1.0, 0.0, 2.0], 20: [1.0, 0.0, 2.0], 3: [0.0, 1.0, 0.0], 4: [-1.0, 0.0, 0.0], 40: None, 60: [0.0] * 3, 80: [1.0, None, 0.0],
               100: [nan, 1.0, 1.0], 120: [inf, 0.0, 0.0], 140: [1.0, 1.0], 160: []}
    assert _search(spark, vectors) == {0: [(20, 5.0), (3, 0.0), (4, -1.0)], 20: [(0, 5.0), (3, 0.0), (4, -1.0)]}
    assert _search(spark, {0: [1.0]}) == {}
    assert _search(spark, {0: None}) == {}
    assert vector_index.nearest_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "embedding", F.col("id") % 20 == 0).count() == 0


def test_cells_open_in_order_of_their_sums():
    rng = np.random.default_rng(3)
    one, two, sizes = rng.normal(size=7), rng.normal(size=5), rng.integers(0, 4, 35)
    order = [c for c in np.argsort(-(one[:, None] + two).ravel()).tolist() if sizes[c]]
    assert vector_index.opened_cells(one, two, sizes.tolist(), 1e9) == order
    part = vector_index.opened_cells(one, two, sizes.tolist(), 10)
    assert part == order[:len(part)] and sizes[part].sum() >= 10 > sizes[part[:-1]].sum()
