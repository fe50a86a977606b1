"""Shards of equal size in one exchange, by histogram sort.

Rows are laid out along a key in which equal texts are neighbours, and cut into
shards of equal bytes, and these into ranges of a bounded number of rows, which
one task each can number.  The cuts are found before any row moves: each round
counts the exact bytes below candidate boundaries and looks closer only where a
cut falls, until every cut is within tolerance.  A text that makes up a large
share of the rows is cut as finely as any other, since the key ends in a hash of
the row's id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgraph.session import Workspace

KEY_BITS = 64
ID_BITS = 24
LAST_KEY = (1 << KEY_BITS - 1) - 1
# Counts brought back in a round, at most, and rows numbered by one task.
COUNTS = 1 << 16
ROWS_PER_RANGE = 1_000_000


def layout_key(text: Column, row_id: Column) -> Column:
    """A 64-bit key that orders rows by a hash of the text, then by one of the id."""
    low = (1 << ID_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(row_id).bitwiseAND(F.lit(low)))


def find_splitters(sized: DataFrame, cuts: int, total: int, tolerance: float) -> list[int]:
    """``cuts`` keys that split the rows ``(key, size)`` into ``cuts + 1`` ranges of nearly equal size.

    A splitter is off its place by at most ``tolerance`` of a range, or by half
    the rows that share its key.  Every round narrows each open splitter to one
    of many equal stretches of keys.
    """
    goals = {i: total * (i + 1) / (cuts + 1) for i in range(cuts)}
    allowed = tolerance * total / (cuts + 1)
    step = max(2, int(np.log2(COUNTS / max(1, cuts))))
    found: dict[int, int] = {}
    # For every stretch still open: bytes before it, and the splitters that fall into it.
    below, wanted, shift = {None: 0.0}, {None: list(goals)}, KEY_BITS
    while any(wanted.values()):
        finer = max(0, shift - step)
        rows = sized if shift == KEY_BITS else sized.where(F.shiftright("key", shift).isin([p for p in wanted if wanted[p]]))
        counts = rows.groupBy(F.shiftright("key", finer).alias("part")).agg(F.sum("size").alias("size")).collect()
        inside: dict[int | None, list[tuple[int, int]]] = {}
        for part, size in sorted(map(tuple, counts)):
            inside.setdefault(None if shift == KEY_BITS else part >> (shift - finer), []).append((part, size))
        next_below, next_wanted = {}, {}
        for stretch, parts in inside.items():
            edges = below[stretch] + np.cumsum([0, *(size for _, size in parts)])
            for i in wanted.get(stretch, []):
                at = int(np.clip(np.searchsorted(edges, goals[i], "right") - 1, 0, len(parts) - 1))
                near = at + int(abs(edges[at + 1] - goals[i]) < abs(edges[at] - goals[i]))
                if finer == 0 or abs(edges[near] - goals[i]) <= allowed:
                    found[i] = min(LAST_KEY, (parts[at][0] + near - at) << finer)
                else:
                    next_below[parts[at][0]] = edges[at]
                    next_wanted.setdefault(parts[at][0], []).append(i)
        below, wanted, shift = next_below, next_wanted, finer
    return sorted(found.values())


def key_ranges(
    sized: DataFrame, shards: int, tolerance: float = 0.001, rows_per_range: int = ROWS_PER_RANGE
) -> tuple[np.ndarray, np.ndarray]:
    """The keys at which ranges of the rows ``(key, size)`` begin, but for the first, and the shard of every range.

    Shards hold nearly equal sizes.  No range holds more than ``rows_per_range``
    rows, however small they are, unless more than a few share one key.
    """
    rows, total = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    by_size = np.array(find_splitters(sized, shards - 1, total, tolerance) if rows else [], np.int64)
    # Aims at four fifths of the bound, since each end of a range may be off by a tenth.
    parts = -(-5 * rows // (4 * rows_per_range)) if rows > rows_per_range else 1
    by_rows = find_splitters(sized.select("key", F.lit(1).cast("bigint").alias("size")), parts - 1, rows, 0.1)
    splitters = np.union1d(by_size, np.array(by_rows, np.int64))
    return splitters, np.concatenate([[0], np.searchsorted(by_size, splitters, "right")])


def shard_rows(
    docs: DataFrame,
    size: Column,
    shards: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
    tolerance: float = 0.001,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """``docs`` as column ``row`` with ``shard`` from 0 and ``slot``, the row's place in its shard from 0.

    Shards hold nearly the same total of ``size``.  A shard of many rows is made
    of several ranges, so that no task numbers more than ``rows_per_range``.  Null
    texts and ids are values like any other.  Rows equal in both text and id
    cannot be told apart and stay in one range.  An empty table gives an empty
    result.  The input's columns are kept inside ``row``, so names cannot clash.
    """
    key = layout_key(F.col(text_col), F.col(id_col))
    sized = Workspace(docs.sparkSession, "sharding").keep(docs.select(key.alias("key"), size.cast("bigint").alias("size")), "sizes")
    splitters, shard_of = key_ranges(sized, shards, tolerance, rows_per_range)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), "right").astype("int32"))

    held = np.zeros(len(shard_of), np.int64)
    for at, n in sized.groupBy(range_of("key").alias("at")).count().collect():
        held[at] = n
    before = np.cumsum(held) - held
    before -= before[np.searchsorted(shard_of, shard_of)]
    before, shard = F.lit(before.tolist()).cast("array<bigint>"), F.lit(shard_of.tolist()).cast("array<int>")
    return (
        docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
        .withColumn("at", range_of("key"))
        .selectExpr("row", "at", f"row_number() OVER (PARTITION BY at ORDER BY key, row.`{id_col}`) AS place")
        .select("row", F.element_at(shard, F.col("at") + 1).alias("shard"), (F.element_at(before, F.col("at") + 1) + F.col("place") - 1).alias("slot"))
    )
