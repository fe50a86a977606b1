"""Arcs of many graphs, laid out for a join with the state of their vertices in every round."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgraph.operators.iterate import settle

# Arcs of one vertex that stay together.
MOST_ARCS = 1_000_000


class Arcs:
    """Cached arcs by graph and ``vertex``, so that a join moves only the state.

    A vertex with more than ``MOST_ARCS`` arcs is cut into chunks of about that size, and its state
    is copied to each of them.  So a hub's arcs are spread over many tasks.  The list of such
    vertices is sent to all tasks; it has one row for each ``MOST_ARCS`` arcs at most.
    """

    def __init__(self, arcs: DataFrame, keys: Sequence[str]):
        self.by = [*keys, "vertex"]
        self.table = arcs.repartition(*self.by).persist(StorageLevel.MEMORY_AND_DISK)
        self.held = [self.table]
        large = self.table.groupBy(*self.by).agg(F.ceil(F.count(F.lit(1)) / MOST_ARCS).alias("chunks")).where("chunks > 1")
        self.hubs = None if large.isEmpty() else settle(large)
        if self.hubs is not None:
            others = [c for c in arcs.columns if c not in self.by]
            chunk = F.pmod(F.xxhash64(*others), F.coalesce("chunks", F.lit(1)))
            cut = self.table.join(F.broadcast(self.hubs), self.by, "left").withColumn("chunk", chunk).drop("chunks")
            self.table = cut.repartition(*self.by, "chunk").persist(StorageLevel.MEMORY_AND_DISK)
            self.held.append(self.table)

    def join(self, state: DataFrame) -> DataFrame:
        """Every arc with the state of its ``vertex``, once for each row of ``state``."""
        if self.hubs is None:
            return state.join(self.table, self.by)
        chunks = F.sequence(F.lit(0).cast("bigint"), F.coalesce("chunks", F.lit(1)) - 1)
        copies = state.join(F.broadcast(self.hubs), self.by, "left").withColumn("chunk", F.explode(chunks)).drop("chunks")
        return copies.join(self.table, [*self.by, "chunk"]).drop("chunk")

    def release(self) -> None:
        for table in self.held:
            table.unpersist()
