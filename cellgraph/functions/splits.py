"""Seeded assignment of edges to random splits.

The split of an edge depends only on its id: the first 8 hexadecimal digits
of ``md5("<seed>:<edge_id>")`` read as an integer, modulo the number of
splits.  Unlike a random split of a DataFrame, the assignment does not depend
on partitioning, so reruns and resumed runs see the same splits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SPLITS = 20
DEFAULT_SEED = 12


def split_of(edge_id: Column | str = "edge_id", n: int = DEFAULT_SPLITS, seed: int = DEFAULT_SEED) -> Column:
    """Split number in ``0 .. n - 1`` of an edge id."""
    e = F.col(edge_id) if isinstance(edge_id, str) else edge_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), e.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(n)).cast("int")
