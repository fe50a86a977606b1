"""Round materialization for iterative graph operators.

Iterative operators cut the lineage of their working tables with reliable
checkpoints into the session's checkpoint folder (shared storage on a
cluster), so a round's plan stays the same size however many rounds ran, a
lost executor costs at most the rounds since the last checkpoint, and a
checkpointed table keeps its hash partitioning, so the next round's join
with the cached edges needs no new shuffle of the edges.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from cellgraph.session import checkpoint_root


def settle(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and returns it with its lineage cut.

    The input is cached first so that writing the checkpoint reads the cache
    instead of computing the plan a second time.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def is_empty(df: DataFrame) -> bool:
    """True when ``df`` has no row; reads at most one row."""
    return df.isEmpty()


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
