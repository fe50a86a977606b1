"""Bounded-hop betweenness (Brandes' accumulation, truncated at ``k`` hops).

The score of ``v`` sums ``sigma(s, t | v) / sigma(s, t)`` over pairs of other
vertices with ``1 <= d(s, t) <= k``, where ``sigma`` counts shortest paths.
Loops are dropped and parallel edges merged first.  Undirected graphs count
each unordered pair once; directed graphs count ordered pairs.

The computation is a breadth-first search from every source at once, kept as
rows ``(*keys, source, vertex, sigma)`` per level:

- forward, level ``d + 1``: join level ``d`` with the arcs on ``vertex``, sum
  ``sigma`` per ``(source, vertex)``, and drop vertices already reached;
- backward, from level ``k - 1`` down to 1:
  ``delta(v) = sigma(v) * sum over successors w of (1 + delta(w)) / sigma(w)``;
- the score of ``v`` is the sum of ``delta(source, v)`` over sources (halved
  for undirected graphs).

Every level is one shuffle on ``(*keys, source, vertex)``, which spreads a hub
vertex over as many tasks as it has sources; the arcs of a hub are cut into chunks (see
``Arcs``).  The state holds one row per pair
within ``k`` hops, so ``source_batches`` processes the sources in hash batches
when that state would not fit at once.

That is how graphs are searched that are too large for one task.  All others, with up to
``blocks.MOST_ROWS`` arcs, are grouped, and each task searches one of them from a part of its
sources (see ``searches``).  So no pair of vertices is ever shuffled or stored.

A vertex can stand for several (``weights``): a pair then counts once for each two
vertices that its ends stand for.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgraph.functions.splits import split_of
from cellgraph.operators.arcs import Arcs
from cellgraph.operators.blocks import MOST_ROWS, by_size
from cellgraph.operators.graph import SNAPSHOT, both_directions, graph_vertices, simple_directed, simple_undirected
from cellgraph.operators.iterate import is_empty, settle, union_all
from cellgraph.operators.searches import Links, dependencies
from cellgraph.session import Workspace

# Steps along arcs that one piece of a graph's searches makes, and tasks for the searches of all graphs at most.
STEPS, MOST_TASKS = 100_000_000, 10_000


def _weighted(rows: DataFrame, weights: DataFrame | None, keys: list[str], vertex: str, out: str) -> DataFrame:
    """``rows`` with the weight of their ``vertex`` as ``out``, 1 for one without any; unchanged without ``weights``."""
    if weights is None:
        return rows
    known = weights.select(*keys, F.col("vertex").alias(vertex), F.col("weight").cast("double").alias(out))
    return rows.join(known, [*keys, vertex], "left").fillna(1.0, [out])


def simple_arcs(edges: DataFrame, keys: list[str], directed: bool) -> DataFrame:
    """``*keys, vertex, next``: loops dropped and parallel edges merged, both directions if undirected."""
    arcs = simple_directed(edges, keys) if directed else both_directions(simple_undirected(edges, keys), keys)
    return arcs.select(*keys, F.col("src").alias("vertex"), F.col("dst").alias("next"))


def pieces_of_graphs(arcs: DataFrame, keys: list[str], k: int | None) -> DataFrame:
    """``arcs`` of graphs that fit into a task, copied for each ``piece`` of their sources, with the number of ``pieces``.

    A piece is about ``STEPS`` steps of the searches.  Graphs with several are sent to all tasks; each
    has at least the square root of that many arcs or vertices.
    """
    degrees = arcs.groupBy(*keys, "vertex").agg(F.count(F.lit(1)).cast("double").alias("degree"))
    sizes = degrees.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("degree").alias("m"), F.sum(F.col("degree") ** 2).alias("squares"))
    whole = F.col("n") * F.col("m")
    # The arcs within reach grow by about this factor with each step.
    steps = whole if k is None else F.least(whole, F.col("m") * (F.col("squares") / F.col("m")) ** (k - 1))
    sizes = Workspace(arcs.sparkSession, "sizes").keep(sizes.select(*keys, "m", steps.alias("steps")), "graphs")
    total = sizes.agg(F.coalesce(F.sum(F.col("steps") / STEPS + F.col("m") / MOST_ROWS), F.lit(0.0))).first()[0]
    tasks = int(min(max(total, 2 * arcs.sparkSession.sparkContext.defaultParallelism), MOST_TASKS))
    several = sizes.select(*keys, F.ceil(F.col("steps") / STEPS).cast("int").alias("pieces")).where("pieces > 1")
    pieces = F.coalesce("pieces", F.lit(1))
    copies = arcs.join(F.broadcast(several), keys, "left").withColumn("pieces", pieces)
    return copies.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).repartition(tasks, *keys, "piece")


def search_pieces(pieces: DataFrame, keys: list[str], scores: Callable[[pa.Table, int, int], dict[str, np.ndarray]], columns: str) -> DataFrame:
    """``*keys`` and the ``columns`` that ``scores`` finds from a graph's arcs, a piece and the number of pieces."""

    def search(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        found = scores(rows, key[-1].as_py(), rows["pieces"][0].as_py())
        return pa.table({**{name: pa.repeat(value, len(found["vertex"])) for name, value in zip(keys, key)}, **found})

    types = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.select(*keys).schema)
    return pieces.groupBy(*keys, "piece").applyInArrow(search, f"{types}, {columns}")


def _batches_searched(k: int | None, directed: bool):
    def scores(rows: pa.Table, piece: int, pieces: int) -> dict[str, np.ndarray]:
        """Rows have the ``batch`` of their ``vertex``, and the weights of both ends if there are any."""
        ends, n_arcs = np.concatenate([rows["vertex"].to_numpy(), rows["next"].to_numpy()]), len(rows)
        vertex, place = np.unique(ends, return_inverse=True)
        links, weight = Links.of(place[:n_arcs], place[n_arcs:], len(vertex)), np.ones(len(vertex))
        if "weight" in rows.column_names:
            weight[place] = np.concatenate([rows["weight"].to_numpy(), rows["next_weight"].to_numpy()])
        batch = np.full(len(vertex), -1, np.int32)
        batch[place[:n_arcs]] = rows["batch"].to_numpy()
        found = [(batch[:0], vertex[:0], weight[:0])]
        for b in np.unique(batch[batch >= 0]):
            passed = dependencies(links, weight, np.flatnonzero(batch == b)[piece::pieces], k) * (1.0 if directed else 0.5)
            some = np.flatnonzero(passed > 0)
            found.append((np.full(len(some), b, np.int32), vertex[some], passed[some]))
        return dict(zip(("batch", "vertex", "score"), map(np.concatenate, zip(*found))))

    return scores


def _dependency(arcs: Arcs, keys: list[str], sources: DataFrame, k: int | None, directed: bool) -> DataFrame:
    """``(*keys, vertex, score)`` summed over the given sources, for vertices with a dependency.

    ``sources`` with a ``weight`` go with arcs that have a ``next_weight``.
    """
    pair = [*keys, "source", "vertex"]
    weighted = "weight" in sources.columns
    held = ["source_weight", "weight"] if weighted else []
    pairs = F.col("source_weight") * F.col("weight") if weighted else F.lit(1.0)
    own = [F.col("weight").alias(name) for name in held]
    level = settle(sources.select(*keys, F.col("vertex").alias("source"), "vertex", F.lit(1.0).alias("sigma"), *own))
    carried = [F.max("source_weight").alias("source_weight"), F.max("next_weight").alias("weight")] if weighted else []
    levels = [level]
    depth = 0
    while (k is None or depth < k) and not is_empty(level):
        reached = (
            arcs.join(level)
            .groupBy(*keys, "source", F.col("next").alias("vertex"))
            .agg(F.sum("sigma").alias("sigma"), *carried)
        )
        # Undirected: a neighbour of level d lies on level d - 1, d or d + 1,
        # so only the last two levels can hold it.  Directed: any earlier level.
        earlier = levels[-2:] if not directed else levels
        for seen in earlier:
            reached = reached.join(seen.select(*pair), pair, "left_anti")
        level = settle(reached)
        levels.append(level)
        depth += 1
    if is_empty(levels[-1]):
        levels.pop()

    contributions = []
    below = None  # (pair, coefficient = (1 + delta) / sigma) of the level below
    for d in range(len(levels) - 1, 0, -1):
        current = levels[d]
        if below is None:
            delta = current.select(*pair, "sigma", *held, F.lit(0.0).alias("delta"))
        else:
            if directed:
                back = arcs.table.select(*keys, F.col("next").alias("w"), "vertex")
                reached = below.join(back, [*keys, "w"])
            else:
                reached = arcs.join(below.withColumnRenamed("w", "vertex")).drop("vertex").withColumnRenamed("next", "vertex")
            pulled = (
                reached.groupBy(*keys, "source", "vertex")
                .agg(F.sum("coef").alias("coef_sum"))
            )
            delta = current.join(pulled, pair, "left").select(
                *pair, "sigma", *held, (F.col("sigma") * F.coalesce("coef_sum", F.lit(0.0))).alias("delta")
            )
        delta = settle(delta)
        if d < len(levels) - 1:
            contributions.append(delta.select(*keys, "vertex", "delta"))
        below = delta.select(
            *keys, "source", F.col("vertex").alias("w"), ((pairs + F.col("delta")) / F.col("sigma")).alias("coef")
        )
    if not contributions:
        return None
    out = contributions[0]
    for c in contributions[1:]:
        out = out.unionByName(c)
    scale = 1.0 if directed else 0.5
    return out.groupBy(*keys, "vertex").agg((F.sum("delta") * F.lit(scale)).alias("score"))


def betweenness_by_batch(
    edges: DataFrame,
    k: int | None = 3,
    keys: Sequence[str] = SNAPSHOT,
    directed: bool = False,
    source_batches: int = 1,
    weights: DataFrame | None = None,
) -> DataFrame:
    """``(*keys, batch, vertex, score)``: what the sources of each batch add to a vertex's score, where that is above 0.

    A vertex is a source in one batch, chosen by a seeded hash of its id.  Batches
    run one after the other, so only the pairs of one batch are held at a time.
    ``weights`` (``*keys, vertex, weight``) says how many vertices a vertex stands for, 1 if it isn't listed.
    """
    keys = list(keys)
    if k is not None and k < 1:
        raise ValueError("k must be at least 1")
    work = Workspace(edges.sparkSession, "betweenness")
    arcs = work.keep(simple_arcs(edges, keys, directed), "arcs")
    small, large = by_size(arcs, keys)
    of_vertex = split_of("vertex", source_batches).cast("int") if source_batches > 1 else F.lit(0)
    own = small.withColumn("batch", of_vertex)
    if weights is not None:
        own = _weighted(_weighted(own, weights, keys, "vertex", "weight"), weights, keys, "next", "next_weight")
    searched = search_pieces(pieces_of_graphs(own, keys, k), keys, _batches_searched(k, directed), "batch int, vertex bigint, score double")
    parts = [work.keep(searched.groupBy(*keys, "batch", "vertex").agg(F.sum("score").alias("score")), "shares")]
    if large is not None:
        parts += _joined_batches(large, k, keys, directed, source_batches, weights)
    work.drop("arcs")
    return union_all(parts)


def _joined_batches(
    arcs: DataFrame, k: int | None, keys: list[str], directed: bool, source_batches: int, weights: DataFrame | None
) -> list[DataFrame]:
    """The same for graphs that are too large for one task, a table for each batch."""
    arcs = Arcs(_weighted(arcs, weights, keys, "next", "next_weight"), keys)
    sources = _weighted(arcs.table.select(*keys, "vertex").distinct(), weights, keys, "vertex", "weight")
    if source_batches > 1:
        sources = settle(sources.withColumn("batch", split_of("vertex", source_batches)))
    parts = []
    for b in range(source_batches):
        batch = sources if source_batches == 1 else sources.where(F.col("batch") == b).drop("batch")
        part = _dependency(arcs, keys, batch, k, directed)
        if part is not None:
            parts.append(settle(part.where("score > 0").select(*keys, F.lit(b).alias("batch"), "vertex", "score")))
    arcs.release()
    return parts


def k_betweenness(
    edges: DataFrame,
    k: int | None = 3,
    keys: Sequence[str] = SNAPSHOT,
    directed: bool = False,
    source_batches: int = 1,
) -> DataFrame:
    """``(*keys, vertex, score)`` for every vertex of every graph, zeros included.

    ``k=None`` gives exact betweenness (no hop limit).  Every vertex of the
    input graph gets a row, including vertices that are only on loops.
    """
    shares = betweenness_by_batch(edges, k, keys, directed, source_batches)
    return whole_scores(shares, graph_vertices(edges, keys), keys)


def whole_scores(shares: DataFrame, vertices: DataFrame, keys: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Shares of all batches summed for each of ``vertices``, 0 for a vertex without any."""
    scores = shares.groupBy(*keys, "vertex").agg(F.sum("score").alias("score"))
    return vertices.join(scores, [*keys, "vertex"], "left").select(
        *keys, "vertex", F.coalesce("score", F.lit(0.0)).alias("score")
    )
