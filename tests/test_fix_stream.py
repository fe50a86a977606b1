"""Trajectory edges kept current over batches of a few made-up fixes."""

from __future__ import annotations

import datetime as dt

from pathlib import Path

from cellgraph.functions.grid import CITY_10M
from cellgraph.operators.trajectories import trajectory_edges
from cellgraph.streaming import fixes as stream
from cellgraph.streaming.fixes import FIX_SCHEMA, current_edges, edges_batch


def fix(fix_id, day_file, minute):
    at = dt.datetime(2024, 5, 6, 8, minute)
    return (fix_id, day_file, 1, "t", at, at, 22.82005 + fix_id / 1000, 40.5, None, None, None)


def test_snapshot_that_loses_its_last_edge_is_emptied(spark, workdir):
    # A copy of fix 2 received at the same time moves it to the file with the smaller name.
    batches = [[fix(1, "taxi_b.txt", 1), fix(2, "taxi_b.txt", 2)], [fix(2, "taxi_a.txt", 2)], [fix(3, "taxi_a.txt", 3)]]
    handle, seen = edges_batch(workdir, CITY_10M), []
    for number, rows in enumerate(batches):
        seen += rows
        handle(spark.createDataFrame(rows, FIX_SCHEMA), number)
        want = trajectory_edges(spark.createDataFrame(seen, FIX_SCHEMA), CITY_10M)
        got = current_edges(spark, workdir)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
        assert got.count() == [1, 0, 1][number]


def test_batch_reads_only_what_it_touches(spark, workdir, monkeypatch):
    """Stored fixes and index blocks that a batch has no part in are made unreadable for the test."""
    monkeypatch.setattr(stream, "IDS_PER_BLOCK", 10)
    handle = edges_batch(workdir, CITY_10M)
    days = {"taxi_a.txt": [1, 2, 3], "taxi_b.txt": [21, 22], "taxi_c.txt": [31, 32]}
    seen = [fix(number, day, number) for day, numbers in days.items() for number in numbers]
    handle(spark.createDataFrame(seen, FIX_SCHEMA), 0)
    for folder in ("fixes/source_file=taxi_a.txt", "index/block=0"):
        parts = list(Path(workdir, folder).rglob("part-*"))
        assert parts
        for part in parts:
            part.write_bytes(b"unreadable")

    # A new fix of day b, and a copy of one of day c that was received earlier.
    late = [fix(23, "taxi_b.txt", 23), fix(31, "taxi_b.txt", 30)]
    handle(spark.createDataFrame(late, FIX_SCHEMA), 1)
    want = trajectory_edges(spark.createDataFrame(seen + late, FIX_SCHEMA), CITY_10M)
    assert sorted(map(tuple, current_edges(spark, workdir).collect())) == sorted(map(tuple, want.collect()))
