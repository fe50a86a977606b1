"""Places against plain counts and comparisons of all pairs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from cellgraph.operators.nearest import nearest_places

START = dt.datetime(2024, 5, 6)


def test_nearest_equals_comparison_of_all_pairs(spark):
    random.seed(4)
    spots = [(i, random.randint(-(10**13), 10**13) // 10**12 * 10**12, random.randint(-500, 500)) for i in range(80)]
    points = [(random.randint(-(10**13), 10**13) // 10**12 * 10**12, random.randint(-900, 900)) for _ in range(200)] + [s[1:] for s in spots[:5]]
    want = {(x, y, *min(((px - x) ** 2 + (py - y) ** 2, v) for v, px, py in spots)) for x, y in points}
    found = nearest_places(spark.createDataFrame(points, "x long, y long"), spark.createDataFrame(spots, "vertex long, x long, y long"), 50)
    assert {(r.x, r.y, int(r.squared), r.vertex) for r in found.collect()} == want
    far = nearest_places(spark.createDataFrame([(0, 0)], "x long, y long"), spark.createDataFrame([(1, 4 * 10**14, 3 * 10**14)], "vertex long, x long, y long"), 250_000_000)
    assert [tuple(map(int, r)) for r in far.collect()] == [(0, 0, 1, 25 * 10**28)]
    none = nearest_places(spark.createDataFrame(points, "x long, y long"), spark.createDataFrame([], "vertex long, x long, y long"), 50)
    assert none.collect() == []


def made_up_fixes(spark):
    """Fixes on a street, some repeated, one outside the box and one without coordinates."""
    random.seed(6)
    rows = [
        (i, "a.txt", i % 3, None if i % 3 else "t", START + dt.timedelta(seconds=random.randint(0, 4000) / 2), START, 22.9 + random.randint(0, 60) / 1e6, 40.6)
        for i in range(200)
    ]
    rows += [rows[3], (900, "a.txt", 1, None, START, START, 0.0, 0.0), (901, "a.txt", 1, None, START, START, None, None)]
    return rows, spark.createDataFrame(rows, "fix_id long, source_file string, taxi_id long, trip_id string, ts timestamp_ntz, received_at timestamp, lon double, lat double")


PASSING_TRIPS_SQL = """
WITH p AS (SELECT * FROM read_parquet('{path}/*.parquet')),
ends AS (SELECT snapshot, taxi_id, trip_id, arg_min(lagged_vertex, line_no) AS o, arg_max(vertex, line_no) AS d FROM p GROUP BY ALL),
seen AS (SELECT snapshot, taxi_id, trip_id, vertex AS v FROM p UNION SELECT snapshot, taxi_id, trip_id, lagged_vertex FROM p)
SELECT snapshot, v, count(*), count(DISTINCT taxi_id) FROM seen JOIN ends USING (snapshot, taxi_id, trip_id) WHERE v <> o AND v <> d GROUP BY ALL
"""
