"""Triangles through every vertex, ignoring direction, loops and parallel edges.

Edges are oriented from the endpoint of lower to higher ``(degree, id)``.
Every triangle then has exactly one orientation ``a -> b -> c`` with
``a -> c`` also present.  Two-paths ``a -> b -> c`` are found with one join on
``b`` and closed with one equi-join on ``(a, c)``.  Because an oriented
vertex only points to vertices of higher degree, its out-degree is at most
``sqrt(2m)``, so a hub never produces the quadratic fan-out a plain
neighbour-pair listing would (Suri and Vassilvitskii, 2011).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgraph.operators.graph import SNAPSHOT, both_directions, graph_vertices, simple_undirected
from cellgraph.session import Workspace


def triangle_list(edges: DataFrame, keys: Sequence[str] = SNAPSHOT) -> DataFrame:
    """``(*keys, a, b, c)``: each distinct triangle once."""
    keys = list(keys)
    work = Workspace(edges.sparkSession, "triangles")
    pairs = work.keep(simple_undirected(edges, keys), "pairs")
    degree = (
        both_directions(pairs, keys).groupBy(*keys, F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("deg"))
    )
    ranked = (
        pairs.join(degree.withColumnsRenamed({"vertex": "src", "deg": "dsrc"}), [*keys, "src"])
        .join(degree.withColumnsRenamed({"vertex": "dst", "deg": "ddst"}), [*keys, "dst"])
    )
    src_first = F.struct("dsrc", "src") < F.struct("ddst", "dst")
    ends = ranked.select(
        *keys,
        F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("a"),
        F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("b"),
    )
    oriented = work.keep(ends, "oriented")
    work.drop("pairs")
    second = oriented.select(*keys, F.col("a").alias("b"), F.col("b").alias("c"))
    wedges = oriented.join(second, [*keys, "b"])
    closing = oriented.select(*keys, "a", F.col("b").alias("c"))
    return wedges.join(closing, [*keys, "a", "c"], "left_semi").select(*keys, "a", "b", "c")


def triangle_count(edges: DataFrame, keys: Sequence[str] = SNAPSHOT) -> DataFrame:
    """``(*keys, vertex, triangles)`` for every vertex, zeros included."""
    keys = list(keys)
    tri = triangle_list(edges, keys)
    per_vertex = (
        tri.select(*keys, F.explode(F.array("a", "b", "c")).alias("vertex"))
        .groupBy(*keys, "vertex")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return graph_vertices(edges, keys).join(per_vertex, [*keys, "vertex"], "left").select(
        *keys, "vertex", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def triangle_totals(edges: DataFrame, keys: Sequence[str] = SNAPSHOT) -> DataFrame:
    """``(*keys, n_triangles)`` for every graph with at least one edge, zeros included."""
    keys = list(keys)
    graphs = edges.select(*keys).distinct()
    totals = triangle_list(edges, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_triangles"))
    return graphs.join(totals, keys, "left").select(
        *keys, F.coalesce("n_triangles", F.lit(0)).cast("bigint").alias("n_triangles")
    )
