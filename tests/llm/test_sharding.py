"""Shards of equal size, also when one text makes up most rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from odd_documents import ODD, documents
from pyspark.sql import functions as F

from cellgraph.llm import sharding

SIZE = "coalesce(octet_length(text), 0) + 16"


@pytest.mark.parametrize("rows_per_range", [1_000_000, 50])
def test_sizes_and_slots(spark, rows_per_range):
    docs = documents(spark, [(i, "copy" if i % 3 else f"text {i} " * (i % 20)) for i in range(6000)])
    rows = sharding.shard_rows(docs, F.expr(SIZE), shards=10, rows_per_range=rows_per_range).select("row.doc_id", "row.text", "shard", "slot").collect()
    assert sorted(r.doc_id for r in rows) == list(range(6000))
    held, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        held[r.shard].append(r.slot)
        sizes[r.shard] += len(r.text) + 16
    assert sorted(held) == list(range(10))
    assert all(sorted(slots) == list(range(len(slots))) for slots in held.values())
    assert max(sizes.values()) - min(sizes.values()) <= 0.01 * sum(sizes.values()) / 10 + 400


def test_small_equal_texts_are_spread_over_ranges(spark):
    docs = documents(spark, [(i, None if i % 3 else f"text {i} " * 50) for i in range(6000)])
    sized = docs.select(sharding.layout_key(F.col("text"), F.col("doc_id")).alias("key"), F.expr(SIZE).cast("bigint").alias("size"))
    splitters, shard_of = sharding.key_ranges(sized, shards=10, rows_per_range=500)
    held = np.bincount(np.searchsorted(splitters, [r.key for r in sized.collect()], "right"))
    assert len(shard_of) == len(splitters) + 1 and held.max() <= 500
    rows = sharding.shard_rows(docs, F.expr(SIZE), shards=10, rows_per_range=500).select("shard", "slot").collect()
    assert len({(r.shard, r.slot) for r in rows}) == 6000
    assert all(r.slot < sum(o.shard == r.shard for o in rows) for r in rows[::500])


def test_odd_rows(spark):
    rows = sharding.shard_rows(documents(spark, ODD), F.expr(SIZE), shards=4).collect()
    assert sorted(str(r.row.doc_id) for r in rows) == sorted(str(i) for i, _ in ODD)
    assert sharding.shard_rows(documents(spark, []), F.expr(SIZE)).collect() == []
