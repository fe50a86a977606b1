"""Eigenvector centrality by damped power iteration, for many graphs at once.

The score vector of a graph is the non-negative principal eigenvector of
``A^T`` with unit L2 norm, where ``A[u, v]`` sums the weights of the edges
``u -> v``.  Starting from the uniform unit vector, each update is
``x <- unit(x + unit(A^T x))`` with ``unit(0) = 0``; adding ``x`` keeps
periodic graphs from oscillating.  A graph stops when an update changes no
score by more than ``tol``, or after ``max_iter`` updates.

Rounds run over blocks of vertices (see ``blocks``).  Both norms follow from the sums
``y.y``, ``x.y`` and ``x.x`` of a graph, with ``y = A^T x``:
``|x + y/|y||^2 = x.x + 2 x.y / |y| + 1``.  As ``A^T`` is linear, a block sends ``A^T y``
along with its part of these sums, and the next ``A^T x`` is put together from
both.  So an update takes one shuffle.  The largest change of an update travels with the
sums of the next one.  A graph that stopped is frozen and sends nothing more, so its
result does not depend on the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgraph.operators.blocks import Block, GraphBlocks, Inbox, complete_graphs, solve_by_size
from cellgraph.operators.graph import SNAPSHOT, graph_vertices, weighted_adjacency
from cellgraph.operators.iterate import settle


@dataclass
class _State:
    """Scores ``x`` and ``y = A^T x`` of a block's vertices; for each of its graphs, whether it goes on and its end."""

    x: np.ndarray
    y: np.ndarray | None
    updates: int
    active: np.ndarray
    iterations: np.ndarray
    converged: np.ndarray
    eigenvalue: np.ndarray


def _step(tol: float, max_iter: int):
    def step(block: Block, inbox: Inbox):
        last, graphs = inbox.state, len(block.graph)
        if last is None:
            x = block.each(1.0 / np.sqrt(block.n_vertices))
            none = np.zeros(graphs)
            return _State(x, None, 0, none == 0, none.astype(np.int32), none > 0, none), x, iter(())
        if last.y is None:
            state, change = _State(last.x, inbox.received, 0, *_ends(last)), np.full(graphs, np.inf)
        else:
            state, change = _updated(block, last, inbox, tol, max_iter)
        if not state.active.any():
            return state, None, iter(())
        x, y = state.x, state.y
        sums = np.stack([*(np.add.reduceat(v, block.starts) for v in (y * y, x * y, x * x)), change], axis=1)
        return state, np.where(block.each(state.active), y, 0.0), block.share(state.active, sums)

    return step


def _ends(state: _State) -> tuple[np.ndarray, ...]:
    return state.active, state.iterations, state.converged, state.eigenvalue


def _updated(block: Block, last: _State, inbox: Inbox, tol: float, max_iter: int) -> tuple[_State, np.ndarray]:
    """The state after one more update of the graphs that go on, and the largest change of each."""
    if not last.active.any():
        return last, np.zeros(len(block.graph))
    sums, change = np.zeros((len(block.graph), 3)), np.zeros(len(block.graph))
    order = np.argsort(block.graph)
    for graph, values in inbox.shared:
        at = np.searchsorted(block.graph, graph, sorter=order)
        known = at < len(order)
        at = order[np.where(known, at, 0)]
        known &= block.graph[at] == graph
        sums[at[known]] += values[known, :3]
        change[at[known]] = np.maximum(change[at[known]], values[known, 3])
    eigenvalue, xy, xx = np.sqrt(sums[:, 0]), sums[:, 1], sums[:, 2]
    converged = change <= tol
    stops = last.active & (converged | (last.updates >= max_iter))
    active = last.active & ~stops
    ends = (
        active,
        np.where(stops, last.updates, last.iterations).astype(np.int32),
        np.where(stops, converged, last.converged),
        np.where(stops, eigenvalue, last.eigenvalue),
    )
    part = np.divide(1.0, eigenvalue, out=np.zeros_like(eigenvalue), where=eigenvalue > 0)
    norm = np.sqrt(np.maximum(xx + 2.0 * xy * part + (eigenvalue > 0), 0.0))
    scale = np.divide(1.0, norm, out=np.zeros_like(norm), where=norm > 0)
    moving, part, scale = (block.each(v) for v in (active, part, scale))
    x = np.where(moving, (last.x + last.y * part) * scale, last.x)
    y = np.where(moving, (last.y + inbox.received * part) * scale, last.y)
    return _State(x, y, last.updates + 1, *ends), np.maximum.reduceat(np.abs(x - last.x), block.starts)


ENDS = "n_vertices bigint, iterations int, converged boolean, eigenvalue double"


def _scores(block: Block, state: _State) -> dict[str, np.ndarray]:
    """The score of every vertex beside the end of its graph."""
    ends = {"n_vertices": block.n_vertices, "iterations": state.iterations, "converged": state.converged, "eigenvalue": state.eigenvalue}
    return {"vertex": block.vertex, "score": state.x, **{name: block.each(values) for name, values in ends.items()}}


def _iterate(arcs: DataFrame, keys: list[str], tol: float, max_iter: int):
    """Runs the iteration over ``*keys, src, dst, w``; returns ``(scores, report)``."""
    found = solve_by_size(
        arcs,
        keys,
        lambda many: weighted_adjacency(many, keys, "w"),
        lambda small: complete_graphs(small, keys, _step(tol, max_iter), _scores, f"vertex bigint, score double, {ENDS}"),
        lambda large: _spread(large, keys, tol, max_iter),
    )
    report = found.groupBy(*keys).agg(*(F.first(c).alias(c) for c in ("n_vertices", "iterations", "converged", "eigenvalue")))
    return found.select(*keys, "vertex", "score"), report


def _spread(adjacency: DataFrame, keys: list[str], tol: float, max_iter: int) -> DataFrame:
    """The same as ``_scores`` for graphs that are spread over several blocks."""
    blocks = GraphBlocks(graph_vertices(adjacency, keys), adjacency, keys)
    last = blocks.run(_step(tol, max_iter), lambda state: bool(state.active.any()))
    # A graph in several blocks has the same end in each.
    columns = "vertex bigint, score double, iterations int, converged boolean, eigenvalue double"
    found = blocks.table(
        last,
        lambda block, state: {"graph": block.each(block.graph), **{name: v for name, v in _scores(block, state).items() if name != "n_vertices"}},
        columns,
    )
    found = settle(found.select(*keys, "vertex", "score", "n_vertices", "iterations", "converged", "eigenvalue"))
    last.unpersist()
    blocks.release()
    return found


def _arcs(edges: DataFrame, keys: list[str], weight: str | None, directed: bool) -> DataFrame:
    """Every edge as ``*keys, src, dst, w``, and once more turned round if direction is ignored."""
    w = F.lit(1.0) if weight is None else F.coalesce(F.col(weight).cast("double"), F.lit(0.0))
    arcs = edges.select(*keys, "src", "dst", w.alias("w"))
    return arcs if directed else arcs.unionByName(arcs.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))


def eigenvector_centrality(
    edges: DataFrame,
    keys: Sequence[str] = SNAPSHOT,
    weight: str | None = None,
    directed: bool = True,
    tol: float = 1e-6,
    max_iter: int = 100,
) -> DataFrame:
    """``(*keys, vertex, score)`` for every vertex, zeros included.

    ``weight=None`` counts each edge once; ``weight="edge_id"`` reads the row
    id as the weight.  ``directed=False`` scores ``A + A^T``.
    """
    keys = list(keys)
    scores, _ = _iterate(_arcs(edges, keys, weight, directed), keys, tol, max_iter)
    return scores


def eigenvector_report(
    edges: DataFrame,
    keys: Sequence[str] = SNAPSHOT,
    weight: str | None = None,
    directed: bool = True,
    tol: float = 1e-6,
    max_iter: int = 100,
) -> tuple[DataFrame, DataFrame]:
    """Scores and the per-graph report ``(*keys, n_vertices, iterations, converged, eigenvalue)``.

    ``eigenvalue`` is ``|A^T x|`` at the final ``x``; near 0 the graph has no
    cycle carrying the scores and they mean little.
    """
    keys = list(keys)
    return _iterate(_arcs(edges, keys, weight, directed), keys, tol, max_iter)
