"""Weakly connected components by repeated contraction.

In every round each vertex looks at a pseudo-random priority of itself and its
neighbours and merges into the vertex with the lowest one.  Links are relabelled,
repeated links and loops vanish, and a constant share of the vertices goes with
them, so long chains and huge stars alike are done in a logarithmic number of
rounds.  Merging back from the last round to the first then gives every vertex
its component.

Each round groups with map-side combining and joins tables that were written
out, so the links of a hub are split over tasks by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgraph.operators.blocks import by_size, map_graphs
from cellgraph.operators.graph import SNAPSHOT, graph_vertices
from cellgraph.operators.iterate import settle
from cellgraph.operators.searches import Links, components
from cellgraph.session import Workspace


def _merge_targets(links: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """``(*keys, vertex, target)``: the lowest-priority vertex among a vertex and its neighbours."""

    def priority(vertex: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), vertex)

    return (
        links.groupBy(*keys, F.col("src").alias("vertex"))
        .agg(F.min_by("dst", priority("dst")).alias("near"), F.min(priority("dst")).alias("lowest"))
        .select(*keys, "vertex", F.when(F.col("lowest") < priority("vertex"), F.col("near")).otherwise(F.col("vertex")).alias("target"))
    )


def component_labels(links: DataFrame, work: Workspace, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, vertex, component)`` for every vertex with a link ``(*keys, src, dst)``.

    ``component`` is one of the component's vertices, the same for all of them.
    """
    keys = list(keys)
    both = links.select(*keys, "src", "dst").unionByName(links.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst")))
    left = work.keep(both.where("src <> dst").distinct(), "links-0")
    merged: list[DataFrame] = []
    while not left.isEmpty():
        at = len(merged)
        targets = work.keep(_merge_targets(left, keys, at), f"targets-{at}")
        onto = targets.withColumnRenamed("target", "onto")
        moved = (
            left.join(onto.withColumnRenamed("vertex", "src"), [*keys, "src"])
            .select(*keys, F.col("onto").alias("src"), "dst")
            .join(onto.withColumnRenamed("vertex", "dst"), [*keys, "dst"])
            .select(*keys, "src", F.col("onto").alias("dst"))
        )
        merged.append(targets)
        left = work.keep(moved.where("src <> dst").distinct(), f"links-{at + 1}")
        work.drop(f"links-{at}")
    work.drop(f"links-{len(merged)}")
    if not merged:
        return links.select(*keys, F.col("src").alias("vertex"), F.col("dst").alias("component")).limit(0)
    labels = merged[-1].withColumnRenamed("target", "component")
    for at in range(len(merged) - 2, -1, -1):
        later = labels.withColumnRenamed("vertex", "target")
        labels = work.keep(
            merged[at].join(later, [*keys, "target"], "left").select(*keys, "vertex", F.coalesce("component", "target").alias("component")),
            f"labels-{at}",
        )
        work.drop(f"targets-{at}", f"labels-{at + 1}" if at + 2 < len(merged) else f"targets-{at + 1}")
    return labels


def _labelled(rows: pa.Table) -> dict[str, np.ndarray]:
    vertex, place = np.unique(np.concatenate([rows["src"].to_numpy(), rows["dst"].to_numpy()]), return_inverse=True)
    src, dst = np.split(place, 2)
    links = Links.of(np.concatenate([src, dst]), np.concatenate([dst, src]), len(vertex))
    return {"vertex": vertex, "component": vertex[components(links)]}


def connected_components(edges: DataFrame, keys: Sequence[str] = SNAPSHOT) -> DataFrame:
    """``(*keys, vertex, component)`` for every vertex of every graph, named by its smallest vertex.

    Graphs that fit into a task are labelled there; larger ones are contracted.
    """
    keys = list(keys)
    links = edges.select(*keys, "src", "dst").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    small, large = by_size(links, keys)
    found = settle(map_graphs(small, keys, _labelled, "vertex bigint, component bigint"))
    if large is not None:
        found = found.unionByName(settle(_contracted(large, keys)))
    links.unpersist()
    return found


def _contracted(edges: DataFrame, keys: list[str]) -> DataFrame:
    work = Workspace(edges.sparkSession, "components")
    labels = component_labels(edges, work, keys)
    smallest = work.keep(labels.groupBy(*keys, "component").agg(F.min("vertex").alias("smallest")), "smallest")
    named = work.keep(labels.join(smallest, [*keys, "component"]).select(*keys, "vertex", "smallest"), "named")
    return (
        graph_vertices(edges, keys)
        .join(named, [*keys, "vertex"], "left")
        .select(*keys, "vertex", F.coalesce("smallest", "vertex").alias("component"))
    )


def component_sizes(edges: DataFrame, labels: DataFrame, keys: Sequence[str] = SNAPSHOT) -> DataFrame:
    """``(*keys, component, n_vertices, n_edges)``; an edge counts in its source's component."""
    keys = list(keys)
    n_vertices = labels.groupBy(*keys, "component").agg(F.count(F.lit(1)).alias("n_vertices"))
    n_edges = (
        edges.join(labels.withColumnRenamed("vertex", "src"), [*keys, "src"])
        .groupBy(*keys, "component")
        .agg(F.count(F.lit(1)).alias("n_edges"))
    )
    return n_vertices.join(n_edges, [*keys, "component"], "left").select(
        *keys, "component", "n_vertices", F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges")
    )
