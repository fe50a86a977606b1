"""Position line parsing, score line parsing and grid snapping."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cellgraph.functions.grid import CITY_FINE, Grid
from cellgraph.functions.text import parse_vertex_tuple
from cellgraph.operators.trajectories import lag_along, lagged_cells, trajectory_edges
from cellgraph.sources import positions as P
from cellgraph.sources.tables import gps_fixes

# Made-up position lines for the test, including deliberately broken ones.
GOOD = "2,2,7,2015-01-01 08:00:10,22.8200015,40.4900005,a,30.0,90.0,2015-01-01 08:00:11,b,1,c,2,t1,1"
LINES = [
    ("f", 1, GOOD),
    ("f", 2, "3,3,7,2015-01-01 08:00:20,22.9100005,40.6000005,a,25.5,45.0,2015-01-01 08:00:21,b,1,c,19800090001,t1,2"),
    ("f", 3, GOOD + ",extra"),
    ("f", 4, GOOD.replace(",a,", ",,")),
    ("f", 5, GOOD.replace(",t1,", ',"t1",')),
    ("f", 6, "ID,Daily_Sample_ID,Taxi_ID,Timestamp,Lon,Lat,V6,Speed,Orientation,Timestamp2,V10,Distrit,V12,Vertex,Trip_ID,Lagged_Vertex"),
    ("f", 7, ""),
    ("f", 8, GOOD.rsplit(",", 1)[0]),
    ("f", 9, GOOD.replace(",30.0,", ",,")),
    ("f", 10, GOOD.replace(",30.0,", ",NA,")),
    ("f", 11, GOOD.replace(",c,2,", ",c,1e+05,")),
    ("f", 12, GOOD.replace(",t1,1", ",t1,NA")),
    ("f", 13, GOOD.replace("2,2,7,", "2,2,99999999999999999999,")),
    ("g", 1, GOOD),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_valid_and_invalid_lines_partition_all_lines(lines):
    valid = {(r.snapshot, r.line_no) for r in P.parse_positions(lines).collect()}
    errors = {(r.snapshot, r.line_no): (r.reason, r.field) for r in P.position_errors(lines).collect()}
    assert valid == {("f", 1), ("f", 2), ("f", 3), ("f", 4), ("f", 5), ("g", 1)}
    assert errors == {
        ("f", 6): ("bad_number", "ID"),
        ("f", 7): ("too_few_fields", None),
        ("f", 8): ("too_few_fields", None),
        ("f", 9): ("bad_number", "Speed"),
        ("f", 10): ("bad_number", "Speed"),
        ("f", 11): ("bad_number", "Vertex"),
        ("f", 12): ("bad_number", "Lagged_Vertex"),
        ("f", 13): ("bad_number", "Taxi_ID"),
    }
    assert not valid & set(errors)


def test_valid_lines_pass_as_a_whole(spark, lines):
    """Lines that the pattern accepts are valid by all checks; of those here, it leaves out none that is."""
    found = P.with_validity(lines).select(F.col("line").rlike(P.SAFE_LINE).alias("safe"), F.col("reason").isNull().alias("valid")).collect()
    assert [row.safe for row in found] == [row.valid for row in found]
    # Numbers at the limits of their type are checked one by one.
    edges = [GOOD.replace("2,2,7,", f"2,2,{n},") for n in (2**63 - 1, 2**63)]
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(edges)], lines.schema)
    assert [(row.line_no, row.reason) for row in P.with_validity(table).sort("line_no").collect()] == [(0, None), (1, "bad_number")]


def test_text_fields_are_verbatim(lines):
    rows = {r.line_no: r for r in P.parse_positions(lines).where("snapshot = 'f'").collect()}
    assert rows[4].v6 == ""
    assert rows[5].trip_id == '"t1"'
    assert rows[1].vertex == 2 and rows[1].lagged_vertex == 1 and rows[1].id == 2
    assert rows[2].vertex == 19800090001


def test_strict_check_and_listing(lines):
    check = {r.snapshot: r for r in P.strict_check(lines).collect()}
    assert check["f"].n_lines == 13 and check["f"].n_invalid == 8 and check["f"].first_invalid_line_no == 6
    assert check["f"].fails and not check["g"].fails
    assert [(r.snapshot, r.ordinal) for r in P.list_snapshots(lines).orderBy("ordinal").collect()] == [("f", 1), ("g", 2)]


def test_score_tuples(spark):
    df = spark.createDataFrame(
        [("(1,1.843048619294566)",), ("(19800090001,1.0E-5)",), ("(7,0.0)",), ("(3,NaN)",), ("(4,12)",),
         ("Edge(1,2,0.5)",), ("(1,2,3)",), ("(x,1.0)",), ("",)],
        "line string",
    )
    got = [r.t for r in df.select(parse_vertex_tuple(F.col("line")).alias("t")).collect()]
    assert got[0].vertex == 1 and got[0].score == pytest.approx(1.843048619294566)
    assert got[1].vertex == 19800090001 and got[1].score == pytest.approx(1e-5)
    assert got[2].score == 0.0
    assert got[3].score != got[3].score
    assert got[4].score == 12.0
    assert got[5:] == [None, None, None, None]


def test_cell_centres(spark):
    df = spark.createDataFrame([(1,), (2,), (180000,), (180001,), (19800090001,), (39600000000,)], "vertex bigint")
    rows = df.select(
        "vertex",
        CITY_FINE.center_lon("vertex").alias("lon"),
        CITY_FINE.center_lat("vertex").alias("lat"),
        CITY_FINE.center_lon("vertex", wrap_last_column=True).alias("wlon"),
    ).collect()
    got = {r.vertex: (round(r.lon, 7), round(r.lat, 7), round(r.wlon, 7)) for r in rows}
    assert got[1] == (22.8200005, 40.4900005, 22.8200005)
    assert got[2] == (22.8200015, 40.4900005, 22.8200015)
    assert got[180000] == (22.9999995, 40.4900005, 22.8199995)
    assert got[180001] == (22.8200005, 40.4900015, 22.8200005)
    assert got[19800090001] == (22.9100005, 40.6000005, 22.9100005)
    assert got[39600000000] == (22.9999995, 40.7099995, 22.8199995)


def test_snapping_is_exact_on_boundaries_and_round_trips(spark):
    assert CITY_FINE.ncols == 180000
    pts = [(22.82, 40.49), (23.0, 40.49), (22.891137, 40.58759), (22.82 + 179999e-6, 40.49), (22.999999, 40.709999)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    got = [r.c for r in df.select(CITY_FINE.snap("lon", "lat").alias("c")).collect()]
    assert got[0] == 1 and got[1] is None
    # Every six-decimal longitude lies on a boundary and belongs to the cell east of it.
    assert got[2] == (round((40.58759 - 40.49) * 1e6)) * 180000 + round((22.891137 - 22.82) * 1e6) + 1
    assert got[3] == 180000
    assert got[4] == 39600000000
    centres = spark.range(1, 2000, 37).select(F.col("id").alias("vertex")).select(
        "vertex", CITY_FINE.center_lon("vertex").alias("lon"), CITY_FINE.center_lat("vertex").alias("lat")
    )
    back = centres.select("vertex", CITY_FINE.snap("lon", "lat").alias("again")).collect()
    assert all(r.vertex == r.again for r in back)


def test_uneven_zone_grid():
    g = Grid(22.9, 40.62, 22.937, 40.65, 0.007)
    assert g.ncols == 6 and g.nrows == 5


def _fixes(spark, rows):
    schema = ("fix_id bigint, source_file string, taxi_id bigint, trip_id string, ts timestamp_ntz, "
              "received_at timestamp_ntz, lon double, lat double")
    return spark.createDataFrame(rows, schema)


def test_trajectory_edges_follow_cells_and_groups(spark):
    t0 = dt.datetime(2024, 5, 6, 8, 0, 0)
    s = lambda i: t0 + dt.timedelta(seconds=i)
    c1, c2, c180001 = (22.8200005, 40.4900005), (22.8200015, 40.4900005), (22.8200005, 40.4900015)
    rows = [
        (1, "a", 7, "t", s(0), s(1), *c1),
        (2, "a", 7, "t", s(10), s(11), *c2),
        (3, "a", 7, "t", s(10), s(12), *c2),  # equal time: ordered by id
        (4, "a", 7, "t", s(3600 * 5), s(3600 * 5), *c180001),  # hours later: another time bucket
        (2, "b", 7, "t", s(10), s(40), *c2),  # repeated delivery, later: dropped
        (5, "a", 8, "t", s(20), s(21), *c1),  # another taxi, single fix: no edge
        (6, "a", 7, None, s(30), s(31), *c1),  # no trip id: its own trajectory
        (7, "a", 7, None, s(40), s(41), *c2),
        (8, "a", 7, "t", s(50), s(51), 23.5, 40.5),  # outside the box: dropped before the lag
    ]
    edges = {(r.edge_id, r.src, r.dst) for r in trajectory_edges(_fixes(spark, rows), CITY_FINE).collect()}
    assert edges == {(2, 2, 1), (3, 2, 2), (4, 180001, 2), (7, 2, 1)}
    lagged = {r.fix_id: (r.snapshot, r.lagged_cell) for r in lagged_cells(_fixes(spark, rows), CITY_FINE).collect()}
    assert lagged[1] == ("a", None) and lagged[5] == ("a", None) and 8 not in lagged


def test_bucketed_lag_equals_plain_lag(spark):
    import random

    rnd = random.Random(3)
    rows = []
    t0 = dt.datetime(2024, 5, 6, 0, 0, 0)
    for i in range(400):
        rows.append((i, "f", rnd.choice([1, 2]), rnd.choice(["x", None]), t0 + dt.timedelta(seconds=rnd.randrange(0, 20000)), i))
    df = spark.createDataFrame(rows, "fix_id bigint, snapshot string, taxi_id bigint, trip_id string, ts timestamp_ntz, cell bigint")
    got = {r.fix_id: r.prev for r in lag_along(df, ["snapshot", "taxi_id", "trip_id"], "cell", "prev", bucket_seconds=600).collect()}
    from pyspark.sql import Window

    w = Window.partitionBy("snapshot", "taxi_id", "trip_id").orderBy("ts", "fix_id")
    want = {r.fix_id: r.prev for r in df.withColumn("prev", F.lag("cell").over(w)).collect()}
    assert got == want


def test_cells_equal_exact_decimal_arithmetic(spark, tables):
    fixes = gps_fixes(spark, tables).select("lon", "lat", CITY_FINE.snap().alias("cell"))
    rows = fixes.where("cell IS NOT NULL").distinct().collect()
    odd = [(22.967647999999997, 40.6), (22.82, 40.49), (22.999999999999996, 40.709999999999994)]
    rows += spark.createDataFrame(odd, "lon double, lat double").select("lon", "lat", CITY_FINE.snap().alias("cell")).collect()

    def offset(value: float, edge: str) -> int:
        return int((Decimal(repr(value)) - Decimal(edge)) * 1_000_000)

    assert [r.cell for r in rows] == [offset(r.lat, "40.49") * 180_000 + offset(r.lon, "22.82") + 1 for r in rows]
