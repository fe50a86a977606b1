"""Values of whole graphs, joined to the vertices of these graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgraph.operators.iterate import settle

# Graphs whose values may pass through the driver, and vertices of one graph that stay together.
FEW_GRAPHS = 200_000
MOST_VERTICES = 1_000_000


class PerGraph:
    """Joins tables with one row per graph to tables with one row per vertex.

    Joined on the graph alone, all vertices of a graph could meet in one task.  So the vertices of a
    graph with more than ``MOST_VERTICES`` are spread over buckets, and the graph's row is copied to
    each of them.  The list of such graphs is sent to all tasks; it has one row for each
    ``MOST_VERTICES`` vertices at most.  ``sizes`` holds the ``n_vertices`` of every graph.
    """

    def __init__(self, vertices: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        sizes = vertices.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("n_vertices")).persist(StorageLevel.MEMORY_AND_DISK)
        graphs, largest = sizes.agg(F.count(F.lit(1)), F.max("n_vertices")).first()
        self.few = graphs <= FEW_GRAPHS
        self.sizes = self.keep(sizes)
        sizes.unpersist()
        self.large = None
        if (largest or 0) > MOST_VERTICES:
            buckets = F.ceil(F.col("n_vertices") / MOST_VERTICES).alias("buckets")
            self.large = self.sizes.select(*self.keys, buckets).where("buckets > 1")

    def keep(self, values: DataFrame) -> DataFrame:
        """Computes a table with one row per graph once and cuts it from its plan.

        If there are few graphs, the rows pass through the driver, which is faster than a checkpoint.
        """
        return values.sparkSession.createDataFrame(values.toArrow()) if self.few else settle(values)

    def join(self, vertices: DataFrame, values: DataFrame, how: str = "inner") -> DataFrame:
        """Every row of ``vertices`` with the ``values`` of its graph."""
        if self.large is None:
            return vertices.join(values, self.keys, how)
        buckets = F.coalesce("buckets", F.lit(1).cast("bigint"))
        placed = vertices.join(F.broadcast(self.large), self.keys, "left").withColumn("bucket", F.pmod(F.xxhash64("vertex"), buckets))
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), buckets - 1))
        copies = values.join(F.broadcast(self.large), self.keys, "left").withColumn("bucket", every)
        return placed.drop("buckets").join(copies.drop("buckets"), [*self.keys, "bucket"], how).drop("bucket")
