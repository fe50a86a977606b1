"""Graph construction: edges, vertices, sizes, splits and edge weights.

A graph is an edge DataFrame with key columns ``keys`` (``["snapshot"]`` or
``["snapshot", "split"]``) and ``src, dst``.  Graphs are directed
multigraphs: loops and parallel edges are kept unless an operator says
otherwise.  Vertices are the edge endpoints.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgraph.functions.splits import DEFAULT_SEED, DEFAULT_SPLITS, split_of

SNAPSHOT = ["snapshot"]
SNAPSHOT_SPLIT = ["snapshot", "split"]


def position_edges(positions: DataFrame, forward: bool = False) -> DataFrame:
    """One edge per position record: ``snapshot, src, dst, edge_id``.

    By default an edge runs from the current cell (``vertex``) to the previous
    one (``lagged_vertex``), against the direction of travel, as the position
    files are laid out.  ``forward=True`` turns edges to the direction of
    travel.  Nothing is filtered or merged.
    """
    src, dst = ("lagged_vertex", "vertex") if forward else ("vertex", "lagged_vertex")
    return positions.select(
        "snapshot", F.col(src).alias("src"), F.col(dst).alias("dst"), F.col("id").alias("edge_id")
    )


def graph_vertices(edges: DataFrame, keys: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Distinct ``(*keys, vertex)`` over both endpoints of every edge."""
    return edges.select(*keys, F.explode(F.array("src", "dst")).alias("vertex")).distinct()


def graph_sizes(edges: DataFrame, keys: Sequence[str] = SNAPSHOT) -> DataFrame:
    """``(*keys, n_edges, n_vertices)`` for every graph with at least one edge.

    Edge counts aggregate partially; vertex counts come from the distinct
    endpoint set, so no single task sees a whole graph.
    """
    n_edges = edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_edges"))
    n_vertices = graph_vertices(edges, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_vertices"))
    return n_edges.join(n_vertices, list(keys), "inner")


def with_splits(edges: DataFrame, n: int = DEFAULT_SPLITS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``split``: each edge falls in exactly one of ``n`` seeded splits."""
    return edges.withColumn("split", split_of("edge_id", n, seed))


def sample_split(edges: DataFrame, split: int = 0, n: int = DEFAULT_SPLITS, seed: int = DEFAULT_SEED) -> DataFrame:
    """The edges of one split: a deterministic one-in-``n`` sample."""
    return with_splits(edges, n, seed).where(F.col("split") == split).drop("split")


def transition_weights(edges: DataFrame, keys: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Adds ``weight = 1 / outdegree(src)``, counting parallel edges and loops.

    The out-degree is a grouped count joined back on ``(*keys, src)``, which
    aggregates map-side and keeps a hub's edges spread over tasks.
    """
    deg = edges.groupBy(*keys, "src").agg(F.count(F.lit(1)).alias("_outdeg"))
    return (
        edges.join(deg, [*keys, "src"], "inner")
        .withColumn("weight", F.lit(1.0) / F.col("_outdeg").cast("double"))
        .drop("_outdeg")
    )


def weighted_adjacency(edges: DataFrame, keys: Sequence[str] = SNAPSHOT, weight: str | None = None) -> DataFrame:
    """``(*keys, src, dst, w)``: parallel edges collapsed, ``w`` their count or summed ``weight``."""
    w = F.count(F.lit(1)).cast("double") if weight is None else F.sum(F.col(weight).cast("double"))
    return edges.groupBy(*keys, "src", "dst").agg(w.alias("w"))


def simple_undirected(edges: DataFrame, keys: Sequence[str] = SNAPSHOT) -> DataFrame:
    """``(*keys, src, dst)`` with ``src < dst``: loops dropped, direction ignored, parallel edges merged."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(*keys, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def simple_directed(edges: DataFrame, keys: Sequence[str] = SNAPSHOT) -> DataFrame:
    """``(*keys, src, dst)``: loops dropped and parallel edges merged, direction kept."""
    return edges.where(F.col("src") != F.col("dst")).select(*keys, "src", "dst").distinct()


def both_directions(pairs: DataFrame, keys: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Each ``src < dst`` pair as two arcs."""
    return pairs.select(*keys, "src", "dst").unionByName(
        pairs.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
