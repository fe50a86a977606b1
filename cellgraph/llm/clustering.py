"""Clusters of vectors around centroids, with exact distances.

Vectors and centroids are whole numbers.  Their Walsh-Hadamard coefficients are
whole numbers too, and the squared distance of two vectors is that of their
coefficients, divided by their number.  Differences are summed from coarse to fine
coefficients.  A centroid is out as soon as its sum so far exceeds the full distance
of another one; the others are summed to the end.

Every round reads the vectors once.  Tasks return one row of sums per centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgraph.llm.vectors import matrix, whole_vectors
from cellgraph.session import Workspace

# Vectors that are compared with all centroids at a time.
ROWS = 2048


def _transform(rows: np.ndarray) -> np.ndarray:
    """Sums of each row with all Walsh-Hadamard sign patterns, in their natural order."""
    count, width = rows.shape
    step = 1
    while step < width:
        left, right = np.moveaxis(rows.reshape(count, -1, 2, step), 2, 0)
        rows = np.stack((left + right, left - right), axis=2).reshape(count, width)
        step *= 2
    return rows


def coefficients(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients, coarse patterns (with few changes of sign) first.

    Vectors are filled up with zeros to a power of two.
    """
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    filled = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    changes = (np.diff(np.sign(_transform(np.eye(width, dtype=np.int64)))) != 0).sum(axis=1)
    return _transform(filled)[:, np.argsort(changes)]


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of every point, the smallest of equals, and its squared distance.

    Both are given by their ``coefficients``.
    """
    width = points.shape[1]
    point, centroid = np.divmod(np.arange(len(points) * len(centroids)), len(centroids))
    total, start = np.zeros(len(point), np.int64), 0
    for end in sorted({max(1, width // 8), max(1, width // 2), width}):
        gap = points[point, start:end] - centroids[centroid, start:end]
        total += np.einsum("ij,ij->i", gap, gap)
        # Pairs stay sorted by point, so those of a point are one run.
        first = np.flatnonzero(np.diff(point, prepend=-1))
        least = np.minimum.reduceat(total, first)
        if end < width:
            leads = np.flatnonzero(total == least[point])
            leads = leads[np.diff(point[leads], prepend=-1) > 0]
            rest = points[:, end:] - centroids[centroid[leads], end:]
            stays = total <= (least + np.einsum("ij,ij->i", rest, rest))[point]
            point, centroid, total = point[stays], centroid[stays], total[stays]
        start = end
    best = np.flatnonzero(total == least[point])
    best = best[np.diff(point[best], prepend=-1) > 0]
    return centroid[best], total[best] // width


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and distances, some rows at a time."""
    known = coefficients(centroids)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            vectors = matrix(part.column("vector"), centroids.shape[1])
            yield part.column("id"), vectors, *nearest(coefficients(vectors), known)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(id, cluster, distance)``: the nearest centroid of every vector and the squared distance to it."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, shared.value):
            yield pa.record_batch([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    return vectors.mapInArrow(rows, "id long, cluster int, distance long")


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)
    names = ["cluster", "n", *(f"c{i}" for i in range(centroids.shape[1]))]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(shared.value), len(names) - 1), np.int64)
        for _, rows, cluster, _ in _assigned(batches, shared.value):
            np.add.at(total[:, 1:], cluster, rows)
            total[:, 0] += np.bincount(cluster, minlength=len(total))
        yield pa.record_batch([pa.array(np.arange(len(total))), *(pa.array(c) for c in total.T.copy())], names=names)

    found = vectors.mapInArrow(sums, ", ".join(f"{name} long" for name in names))
    out = centroids.copy()
    for row in found.where("n > 0").groupBy("cluster").agg(*(F.sum(name).alias(name) for name in names[1:])).collect():
        out[row[0]] = [total // row[1] for total in row[2:]]
    return out


def first_by_hash(vectors: DataFrame, count: int, seed: int) -> DataFrame:
    """The ``count`` vectors whose id gives the smallest SHA-256 of ``<seed>:<id>``, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return vectors.orderBy(key, "vector").limit(count)


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = 40,
    rounds: int = 5,
    width: int = 64,
    scale: int = 256,
    seed: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """``(id, cluster, distance)`` of every vector, and the centroids they belong to.

    Vectors count as whole numbers, see ``whole_vectors``; those of another length
    than ``width`` are left out.  Repeated rows count as often as they occur, also
    as first centroids.  Fewer vectors than ``clusters`` give as many centroids as there
    are vectors, and an empty table gives none.
    """
    work = Workspace(vectors.sparkSession, "clusters")
    fitting = vectors.where(F.size(vector_col) == width)
    points = work.keep(whole_vectors(fitting, id_col, vector_col, scale), "points")
    start = [row.vector for row in first_by_hash(points, clusters, seed).collect()]
    centroids = np.array(start, np.int64).reshape(-1, width)
    if len(centroids) == 0:
        return points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved(points, centroids)
    return work.keep(assign(points, centroids), "members"), centroids
