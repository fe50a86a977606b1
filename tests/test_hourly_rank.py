"""PageRank per hour from a few made-up fixes."""

from __future__ import annotations

import datetime as dt

import pytest

from cellgraph.functions.grid import CITY_10M
from cellgraph.plans.fixes import hourly_edges, hourly_place_rank
from cellgraph.sources import tables as T


def test_edges_belong_to_the_hour_driven(spark):
    def fix(fix_id, day_file, hour, minute, lon, arrival_hour):
        day = dt.datetime(2024, 5, 6)
        return (fix_id, day_file, 1, "t", day.replace(hour=hour, minute=minute), day.replace(hour=arrival_hour), lon, 40.5)

    rows = [
        fix(1, "taxi_a.txt", 8, 10, 22.82005, 9),
        fix(2, "taxi_a.txt", 8, 50, 22.82015, 9),
        fix(3, "taxi_a.txt", 9, 5, 22.82025, 10),
        # Driven at 8 but delivered with the next file, twice.
        fix(4, "taxi_b.txt", 8, 20, 22.82035, 20),
        fix(5, "taxi_b.txt", 8, 30, 22.82045, 20),
        fix(5, "taxi_b.txt", 8, 30, 22.82045, 21),
    ]
    schema = "fix_id long, source_file string, taxi_id long, trip_id string, ts timestamp_ntz, received_at timestamp_ntz, lon double, lat double"
    edges = hourly_edges(spark.createDataFrame(rows, schema), CITY_10M)
    first = min(r.dst for r in edges.collect())
    got = sorted((str(r.day), r.hour, r.src - first, r.dst - first) for r in edges.collect())
    assert got == [("2024-05-06", 8, 1, 0), ("2024-05-06", 8, 4, 3), ("2024-05-06", 9, 2, 1)]


def test_ranks_sum_to_the_places_of_each_hour(spark, small_tables):
    hours = hourly_place_rank(spark, small_tables).groupBy("day", "hour").agg({"score": "sum", "vertex": "count"}).collect()
    edges = hourly_edges(T.gps_fixes(spark, small_tables), CITY_10M)
    assert len(hours) == edges.select("day", "hour").distinct().count() > 0
    for r in hours:
        assert r["sum(score)"] == pytest.approx(r["count(vertex)"])
