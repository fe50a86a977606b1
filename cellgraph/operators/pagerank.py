"""PageRank by delta propagation, for many graphs at once.

Every vertex starts with ``rank = delta = reset``.  In each round a vertex
whose delta exceeds ``tol`` sends ``delta / outdegree`` along each of its
out-edges (parallel edges and loops count); a vertex's new delta is
``(1 - reset)`` times what it received, added to its rank.  The run stops
when no vertex sends, and each graph's ranks are scaled to sum to its
vertex count.

Rounds run over blocks of vertices (see ``blocks``), and only vertices that still
send cause any traffic.  Graphs never interact, so a graph's ranks do not
depend on the other graphs in the table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgraph.operators.blocks import Block, GraphBlocks, Inbox, Step, complete_graphs, solve_by_size
from cellgraph.operators.graph import SNAPSHOT, graph_vertices, weighted_adjacency
from cellgraph.operators.iterate import settle
from cellgraph.operators.per_graph import PerGraph


def _step(tol: float, reset: float):
    def step(block: Block, inbox: Inbox):
        """The state is the ranks, and whether any vertex sends."""
        if inbox.state is None:
            rank = delta = np.full(len(block.vertex), reset)
        else:
            delta = (1.0 - reset) * inbox.received
            rank = inbox.state[0] + delta
        sends = delta > tol
        return (rank, bool(sends.any())), np.where(sends, delta, 0.0) if sends.any() else None, iter(())

    return step


def pagerank(
    edges: DataFrame,
    keys: Sequence[str] = SNAPSHOT,
    tol: float = 1e-4,
    reset: float = 0.15,
) -> DataFrame:
    """``(*keys, vertex, score)`` for every vertex of every graph in ``edges``."""
    if not tol > 0:
        raise ValueError("tol must be positive")
    if not 0 < reset <= 1:
        raise ValueError("reset must be above 0 and at most 1, or ranks never settle")
    keys = list(keys)

    step = _step(float(tol), float(reset))
    return solve_by_size(
        edges.select(*keys, "src", "dst", F.lit(1.0).alias("w")),
        keys,
        lambda many: weighted_adjacency(many, keys),
        lambda small: complete_graphs(small, keys, step, _scaled, "vertex bigint, score double", shares=True),
        lambda large: _spread(large, keys, step),
    )


def _scaled(block: Block, state: tuple[np.ndarray, bool]) -> dict[str, np.ndarray]:
    rank, _ = state
    return {"vertex": block.vertex, "score": rank * len(rank) / rank.sum()}


def _spread(counts: DataFrame, keys: list[str], step: Step) -> DataFrame:
    """Scores of graphs that are spread over several blocks, from the number ``w`` of edges for each arc."""
    degrees = counts.groupBy(*keys, "src").agg(F.sum("w").alias("degree"))
    weights = counts.join(degrees, [*keys, "src"]).select(*keys, "src", "dst", (F.col("w") / F.col("degree")).alias("w"))
    blocks = GraphBlocks(graph_vertices(weights, keys), weights, keys)
    last = blocks.run(step, lambda state: state[1])
    found = blocks.table(last, lambda block, state: {"graph": block.each(block.graph), "vertex": block.vertex, "rank": state[0]}, "vertex bigint, rank double")
    ranks = settle(found.select(*keys, "vertex", "rank"))
    last.unpersist()
    blocks.release()
    graphs = PerGraph(ranks, keys)
    totals = graphs.keep(ranks.groupBy(*keys).agg(F.sum("rank").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    scores = graphs.join(ranks, totals)
    return settle(scores.select(*keys, "vertex", (F.col("rank") * F.col("_n").cast("double") / F.col("_sum")).alias("score")))
