"""Exact search for the vectors with the highest inner product.

Every vector has a short approximation: for each component, the number of the cell
it lies in.  Scanning these gives an upper bound on the score of every vector.  Exact
vectors are then read in order of their bounds, until no bound that is left reaches
the lowest score of the result.

Queries are searched in blocks of bounded size against all vectors.  A task returns
its own best rows for each query, so little more than the result is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgraph.llm.vectors import matrix, whole_vectors
from cellgraph.operators.iterate import union_all
from cellgraph.session import Workspace

# Cells for each component.
CELLS = 32
# Queries that are sent to the tasks at once, and queries that a task compares at a time.
BLOCK, TOGETHER = 16_384, 256
# Components of exact vectors that a task reads at a time.
READ = 1 << 22
NONE = np.iinfo(np.int64).min


def cell_edges(vectors: DataFrame, width: int) -> np.ndarray:
    """For each component, the lowest value of every cell, then the highest value of all.

    Cells hold about equally many values, except where values repeat.
    """
    parts = [i / CELLS for i in range(1, CELLS)]
    values = vectors.select(F.posexplode("vector").alias("at", "value"))
    found = values.groupBy("at").agg(F.min("value").alias("low"), F.percentile_approx("value", parts, 1000).alias("inner"), F.max("value").alias("high"))
    edges = np.zeros((width, CELLS + 1), np.int64)
    for row in found.collect():
        edges[row["at"]] = [row["low"], *row["inner"], row["high"]]
    return edges


def approximate(vectors: DataFrame, edges: np.ndarray) -> DataFrame:
    """``(id, cells, vector)``, where ``cells`` has one byte for each component."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact = matrix(batch.column("vector"), len(edges))
            cells = np.stack([np.searchsorted(e[1:-1], x, side="right") for e, x in zip(edges, exact.T)], axis=1).astype(np.uint8)
            packed = pa.array([row.tobytes() for row in cells], pa.binary())
            yield pa.record_batch([batch.column("id"), packed, batch.column("vector")], names=["id", "cells", "vector"])

    return vectors.mapInArrow(rows, "id long, cells binary, vector array<long>")


class BestMatches:
    """The ``k`` best vectors of each query so far, by falling score, then rising id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.own, self.queries = ids, queries
        self.scores, self.ids = np.full((len(ids), k), NONE), np.zeros((len(ids), k), np.int64)

    def search(self, ids: np.ndarray, bounds: np.ndarray, exact: np.ndarray, start: int) -> None:
        """Takes in further vectors, for the queries from ``start`` on that ``bounds`` has rows for."""
        bounds[self.own[start : start + len(bounds), None] == ids[None, :]] = -np.inf
        unsure, read = np.arange(len(bounds)), min(4 * self.ids.shape[1], len(ids))
        while True:
            unsure = unsure[bounds[unsure].max(axis=1) >= self.scores[start + unsure, -1]]
            if not len(unsure):
                return
            size = max(1, READ // (read * max(1, exact.shape[1])))
            for some in np.split(unsure, range(size, len(unsure), size)):
                nearest = np.argpartition(-bounds[some], read - 1, axis=1)[:, :read]
                scores = np.einsum("qd,qrd->qr", self.queries[start + some], exact[nearest])
                scores[np.isneginf(np.take_along_axis(bounds[some], nearest, axis=1))] = NONE
                self._merge(start + some, scores, ids[nearest])
                bounds[some[:, None], nearest] = -np.inf
            read = min(4 * read, len(ids))

    def _merge(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.hstack((self.scores[rows], scores)), np.hstack((self.ids[rows], ids))
        order = np.lexsort((ids, -np.maximum(scores, NONE + 1)), axis=1)[:, : self.ids.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def _search_block(index: DataFrame, edges: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """``(query, id, score)``: the best ``k`` vectors of every task for each query."""
    shared = index.sparkSession.sparkContext.broadcast((edges, ids, queries))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, own, queries = shared.value
        best = BestMatches(own, queries, k)
        low, high = edges[:, :-1].astype(float), np.hstack((edges[:, 1:-1] - 1, edges[:, -1:])).astype(float)
        component = np.arange(len(edges))
        # The highest product lies at the top of a cell for positive components of the query, else at its bottom.
        signs = np.hstack((np.maximum(queries, 0), np.minimum(queries, 0))).astype(float)
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(-1, len(edges))
            ends = np.hstack((high[component, cells], low[component, cells])).T
            names, exact = batch.column("id").to_numpy(), matrix(batch.column("vector"), len(edges))
            for start in range(0, len(own), TOGETHER):
                best.search(names, signs[start : start + TOGETHER] @ ends, exact, start)
        query, place = np.nonzero(best.scores > NONE)
        found = own[query], best.ids[query, place], best.scores[query, place]
        yield pa.record_batch([pa.array(x) for x in found], names=["query", "id", "score"])

    return index.mapInArrow(rows, "query long, id long, score long")


def best_matches(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """``(query, rank, id, score)``: for every query, the ``k`` vectors with the highest inner product, ranked from 1.

    ``is_query`` chooses the queries by their ``id``.  A query is not compared with rows
    of its own id.  Equal scores go to the smaller id, and fewer than ``k`` vectors give
    fewer rows.  Vectors count as whole numbers, see ``whole_vectors``.  The shorter of
    two vectors counts as filled up with zeros.  Rows without an id take no part.
    Repeated rows are matches as often as they occur, but a single query.  An empty
    table gives an empty result.
    """
    work = Workspace(vectors.sparkSession, "search")
    whole = whole_vectors(vectors, id_col, vector_col, scale).where("id is not null")
    width = max(1, whole.agg(F.max(F.size("vector"))).first()[0] or 0)
    filled = whole.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector"))))
    edges = cell_edges(filled, width)
    index = work.keep(approximate(filled, edges), "index")
    queries = index.where(is_query).groupBy("id").agg(F.max("vector").alias("vector"))
    blocks = 1 + queries.count() // BLOCK
    found = []
    for at in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == at).toArrow()
        ids, exact = block.column("id").to_numpy(), matrix(block.column("vector").combine_chunks(), width)
        best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = _search_block(index, edges, ids, exact, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        found.append(work.keep(ranked.select("query", "rank", "id", "score"), f"found-{at}"))
    return union_all(found)
