"""Clusters and searches of vectors against plain arithmetic on every pair."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellgraph.llm import clustering, queries, vector_search

SCHEMA = "vec_id long, embedding array<float>, id string, vector string, cluster string"


def table(spark, rows):
    """Rows of embeddings, with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, v, "x", "y", "z") for i, v in rows], SCHEMA)


def made_up(count: int, width: int, seed: int) -> list[tuple[int, list[float]]]:
    """Vectors near a few centres, with ids beyond the whole numbers of a double, copies and a constant vector."""
    random.seed(seed)
    centres = [[random.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = [(2**60 + i, [float(np.float32(c + random.gauss(0, 0.2))) for c in random.choice(centres)]) for i in range(count)]
    return rows + [(2**61 + i, rows[0][1]) for i in range(40)] + [(2**61 + 100, [0.0] * width)]


def unusable(width: int) -> list[tuple[int | None, list | None]]:
    return [(1, None), (2, [math.nan] * width), (3, [math.inf] + [0.0] * (width - 1)), (4, [None] + [1.0] * (width - 1))]


def whole(vector: list[float]) -> list[int]:
    return [math.floor(256 * x) for x in vector]


def plain_clusters(rows, k: int, rounds: int):
    points = {i: whole(v) for i, v in rows}
    first = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centroids = [points[i] for i in first]

    def assigned():
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids)) for i, p in points.items()}

    for _ in range(rounds):
        found = assigned()
        for n in range(len(centroids)):
            members = [points[i] for i, (_, c) in found.items() if c == n]
            centroids[n] = [sum(x) // len(members) for x in zip(*members)] if members else centroids[n]
    return {i: (c, d) for i, (d, c) in assigned().items()}, centroids


@pytest.mark.parametrize("width", [64, 5])
def test_clusters_equal_plain_rounds(spark, width):
    rows = made_up(150, width, width)
    want, centres = plain_clusters(rows, 12, 3)
    members, centroids = clustering.cluster_vectors(table(spark, rows + unusable(width) + [(5, [1.0] * (width + 1))]), clusters=12, rounds=3, width=width)
    assert {r.id: (r.cluster, r.distance) for r in members.collect()} == want
    assert centroids.tolist() == centres


def test_coefficients_keep_distances():
    random.seed(1)
    a, b = (np.array([[random.randint(-999, 999) for _ in range(64)]]) for _ in range(2))
    assert ((clustering.coefficients(a) - clustering.coefficients(b)) ** 2).sum() == 64 * ((a - b) ** 2).sum()
    assert clustering.coefficients(np.ones((1, 64), int))[0, 0] == 64


def test_few_vectors_and_none(spark):
    members, centroids = clustering.cluster_vectors(table(spark, [(7, [1.0] * 64), (7, [1.0] * 64)]))
    assert [tuple(r) for r in members.collect()] == [(7, 0, 0)] * 2 and len(centroids) == 2
    assert clustering.cluster_vectors(table(spark, []))[0].collect() == []


def plain_matches(rows, k: int):
    """Repeated rows are matches as often as they occur, but a single query."""
    points = [(i, whole(v)) for i, v in rows]
    found = {}
    for q, own in points:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, p)), i) for i, p in points if i != q)
            found |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


def test_matches_equal_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 20)
    rows = made_up(300, 16, 4) + [(10, [9.0]), (20, []), (30, [0.5] * 16), (30, [0.5] * 16)]
    given = table(spark, rows + unusable(16) + [(None, [1.0] * 16)]).repartition(3)
    found = vector_search.best_matches(given, F.col("id") % 10 == 0).collect()
    assert {(r["query"], r["rank"]): (r["id"], r["score"]) for r in found} == plain_matches(rows, 5)
    assert len(found) == len(plain_matches(rows, 5))


def test_search_among_few_and_none(spark):
    few = table(spark, [(50, [1.0, 2.0]), (51, [3.0, 1.0])])
    assert [tuple(r) for r in vector_search.best_matches(few, F.col("id") % 50 == 0).collect()] == [(50, 1, 51, 5 * 256**2)]
    assert vector_search.best_matches(table(spark, []), F.col("id") % 50 == 0).collect() == []


def test_results_over_a_folder(spark, workdir):
    rows = made_up(200, 64, 9)
    table(spark, rows + unusable(64)).write.parquet(f"{workdir}/embeddings.parquet")
    want, centres = plain_clusters(rows, 40, 5)
    inertia = sum(d for _, d in want.values())
    for r in queries.vector_clusters(spark, workdir).collect():
        assert (r.cluster, r.distance) == want[r.vec_id] and r.inertia == inertia
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()
    found = queries.vector_matches(spark, workdir)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {r.query_id for r in found.collect()} == {i for i, _ in rows if i % 50 == 0}
