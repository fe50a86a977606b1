"""Jobs over raw GPS fixes: snapping, zones, trajectories and daily position files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgraph.functions.grid import CITY_FINE, Grid, box_holds, cell_in_zone
from cellgraph.operators import trajectories as TR
from cellgraph.operators.iterate import settle
from cellgraph.operators.pagerank import pagerank
from cellgraph.operators.stats import score_stats
from cellgraph.session import scratch_folder
from cellgraph.sources import positions as P
from cellgraph.sources import tables

# Tiles for matching fixes to zone boxes with an equi-join instead of a
# cross join: each zone is listed once per tile its box overlaps.
ZONE_TILE_DEGREES = 0.01


def zone_grid(spark: SparkSession, root: str, zone_id: int) -> Grid:
    """The grid of one zone of ``grid_zones`` (a fixed, tiny table)."""
    row = tables.grid_zones(spark, root).where(F.col("zone_id") == zone_id).first()
    if row is None:
        raise ValueError(f"no zone {zone_id}")
    return Grid.from_row(row)


def snap_fixes_to_grid(spark: SparkSession, root: str) -> DataFrame:
    fixes = tables.gps_fixes(spark, root).select(
        "fix_id", "source_file", "taxi_id", "trip_id", "ts", "lon", "lat"
    )
    return TR.snap_fixes(fixes, CITY_FINE)


def _tile(c: str):
    return F.floor(F.col(c) / F.lit(ZONE_TILE_DEGREES))


def fix_cells_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Every fix snapped to every zone whose box holds it.

    Zones are expanded to the tiles their boxes overlap and fixes are matched
    to zones by an equi-join on the tile, then filtered by the exact box, so
    the work is proportional to the matches, not to fixes times zones.
    """
    zones = tables.grid_zones(spark, root).select("zone_id", "west", "south", "east", "north", "step")
    zone_tiles = zones.select(
        "*",
        F.explode(
            F.sequence(F.floor(F.col("west") / ZONE_TILE_DEGREES).cast("bigint"),
                       F.floor(F.col("east") / ZONE_TILE_DEGREES).cast("bigint"))
        ).alias("tx"),
    ).select(
        "*",
        F.explode(
            F.sequence(F.floor(F.col("south") / ZONE_TILE_DEGREES).cast("bigint"),
                       F.floor(F.col("north") / ZONE_TILE_DEGREES).cast("bigint"))
        ).alias("ty"),
    )
    fixes = (
        tables.gps_fixes(spark, root)
        .select("fix_id", "lon", "lat")
        .where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & ~F.isnan("lon") & ~F.isnan("lat"))
        .withColumns({"tx": _tile("lon"), "ty": _tile("lat")})
    )
    matched = fixes.join(zone_tiles, ["tx", "ty"]).where(
        box_holds("lon", "lat", F.col("west"), F.col("south"), F.col("east"), F.col("north"))
    )
    return matched.select(
        "zone_id",
        "fix_id",
        cell_in_zone("lon", "lat", F.col("west"), F.col("south"), F.col("east"), F.col("step")).alias("cell"),
    )


def lag_cells(spark: SparkSession, root: str) -> DataFrame:
    return TR.lagged_cells(tables.gps_fixes(spark, root), CITY_FINE)


def trajectory_edges(spark: SparkSession, root: str) -> DataFrame:
    return TR.trajectory_edges(tables.gps_fixes(spark, root), zone_grid(spark, root, 2))


def position_file_rows(fixes: DataFrame, grid: Grid = CITY_FINE) -> DataFrame:
    """``snapshot, id, taxi_id, trip_id, ts, vertex, lagged_vertex`` per fix with a preceding fix.

    ``snapshot`` renames the raw file ``taxi_<stamp>.txt`` to the position file
    ``vertices_<stamp>.csv``.
    """
    lagged = TR.lagged_cells(fixes, grid).where(F.col("lagged_cell").isNotNull())
    name = F.regexp_replace(F.regexp_replace("snapshot", r"^taxi_", "vertices_"), r"\.txt$", ".csv")
    return lagged.select(
        name.alias("snapshot"),
        F.col("fix_id").alias("id"),
        "taxi_id",
        "trip_id",
        "ts",
        F.col("cell").alias("vertex"),
        F.col("lagged_cell").alias("lagged_vertex"),
    )


def _number(c):
    """A double as text a strict parser accepts; -1 marks a missing value."""
    return F.coalesce(F.col(c).cast("string"), F.lit("-1"))


def position_file_lines(fixes: DataFrame, grid: Grid = CITY_FINE) -> DataFrame:
    """``file_name, line_no, line``: headerless 16-field position lines, one per fix with a predecessor.

    ``line_no`` is the fix id (unique and ascending in arrival order).  The
    raw feed has no per-day sample counter, so ``Daily_Sample_ID`` repeats the
    fix id; missing speed, heading or district are written as -1 so that
    every line parses strictly.
    """
    kept = TR.earliest_copy(fixes.select(*TR.FIX_COLUMNS, "speed", "heading", "district"))
    lagged = TR.lagged_cells(kept, grid, deduplicated=True).where(F.col("lagged_cell").isNotNull()).select(
        "fix_id", "cell", "lagged_cell"
    )
    rows = kept.join(lagged, "fix_id")
    name = F.regexp_replace(F.regexp_replace("source_file", r"^taxi_", "vertices_"), r"\.txt$", ".csv")
    ts_text = F.date_format("ts", "yyyy-MM-dd HH:mm:ss")
    fields = [
        F.col("fix_id").cast("string"),
        F.col("fix_id").cast("string"),
        F.col("taxi_id").cast("string"),
        ts_text,
        F.col("lon").cast("string"),
        F.col("lat").cast("string"),
        F.lit(""),
        _number("speed"),
        _number("heading"),
        F.date_format("received_at", "yyyy-MM-dd HH:mm:ss"),
        F.lit(""),
        _number("district"),
        F.lit(""),
        F.col("cell").cast("string"),
        F.coalesce(F.col("trip_id"), F.lit("")),
        F.col("lagged_cell").cast("string"),
    ]
    return rows.select(
        name.alias("file_name"), F.col("fix_id").alias("line_no"), F.concat_ws(",", *fields).alias("line")
    )


def dropped_fix_report(fixes: DataFrame, grid: Grid = CITY_FINE) -> DataFrame:
    """Per raw file: fixes kept, fixes without coordinates and fixes outside the box (after deduplication)."""
    kept = TR.earliest_copy(fixes.select(*TR.FIX_COLUMNS))
    no_coords = F.col("lon").isNull() | F.col("lat").isNull()
    return kept.groupBy("source_file").agg(
        F.count(F.when(grid.inside("lon", "lat"), 1)).alias("n_kept"),
        F.count(F.when(no_coords, 1)).alias("n_without_coordinates"),
        F.count(F.when(~no_coords & ~grid.inside("lon", "lat"), 1)).alias("n_outside_box"),
    )


def write_position_files(fixes: DataFrame, out: str, grid: Grid = CITY_FINE) -> None:
    """Writes headerless text lines in a folder for each position file, plus the drop report.

    The part files under ``<out>/position_lines/file_name=<name>``, in name order,
    hold that file's lines in order; ``<out>/dropped_fixes`` is the per-file
    report.  Reruns replace both.
    """
    lines = position_file_lines(fixes, grid).repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    lines.select("file_name", "line").write.mode("overwrite").partitionBy("file_name").text(f"{out}/position_lines")
    dropped_fix_report(fixes, grid).write.mode("overwrite").parquet(f"{out}/dropped_fixes")


def read_position_files(spark: SparkSession, out: str) -> DataFrame:
    """The lines written by ``write_position_files``, numbered by their first field."""
    lines = spark.read.schema("value string, file_name string").text(f"{out}/position_lines")
    return lines.select("file_name", F.substring_index("value", ",", 1).cast("bigint").alias("line_no"), F.col("value").alias("line"))


def fixes_to_position_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily position files from raw fixes; returns the cell and previous cell per fix.

    The files and the drop report are written to ``out``, by default a new
    folder under the checkpoint folder.
    """
    fixes = tables.gps_fixes(spark, root)
    write_position_files(fixes, out or scratch_folder(spark, "position-files"))
    return position_file_rows(fixes)


def pagerank_summary_from_fixes(spark: SparkSession, root: str) -> DataFrame:
    """PageRank per day on 10-metre cells, averaged per cell over the days it appears."""
    grid = zone_grid(spark, root, 2)
    edges = TR.trajectory_edges(tables.gps_fixes(spark, root), grid)
    scores = pagerank(edges, tol=1e-4, reset=0.15)
    stats = score_stats(scores, by=["vertex"])
    return stats.select(
        "vertex",
        F.col("n").alias("n_snapshots"),
        F.col("mean").alias("pr_mean"),
        F.col("sd").alias("pr_sd"),
        grid.center_lon("vertex").alias("lon"),
        grid.center_lat("vertex").alias("lat"),
    )


def hourly_edges(fixes: DataFrame, grid: Grid) -> DataFrame:
    """``day, hour, src, dst``: trajectory edges by the wall-clock hour in which the later fix was driven."""
    lagged = TR.lagged_cells(fixes, grid).where(F.col("lagged_cell").isNotNull() & F.col("ts").isNotNull())
    return lagged.select(
        F.to_date("ts").alias("day"), F.hour("ts").alias("hour"), F.col("cell").alias("src"), F.col("lagged_cell").alias("dst")
    )


def hourly_place_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of 10-metre cells for every hour of every day, with cell centres.

    Fixes that arrived late count in the hour they were driven, so the edges of
    one hour can come from several raw files.
    """
    grid = zone_grid(spark, root, 2)
    scores = pagerank(settle(hourly_edges(tables.gps_fixes(spark, root), grid)), keys=["day", "hour"], tol=1e-4, reset=0.15)
    return scores.select(
        "day", "hour", "vertex", "score", grid.center_lon("vertex").alias("lon"), grid.center_lat("vertex").alias("lat")
    )


def parse_written_position_files(spark: SparkSession, out: str) -> DataFrame:
    """Typed records of written position files, for checking that they parse in full."""
    return P.parse_positions(read_position_files(spark, out))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return, used by the tests to check them on real tables.
def _snapped_fixes_sql(units_per_degree: int, ncols: int) -> str:
    return f"""
WITH first_copy AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY fix_id
            ORDER BY received_at, source_file, taxi_id NULLS FIRST, trip_id NULLS FIRST, ts NULLS FIRST,
                lon NULLS FIRST, lat NULLS FIRST
        ) AS copy_no
        FROM gps_fixes
    ) WHERE copy_no = 1
), kept AS (
    SELECT fix_id, source_file AS snapshot, taxi_id, trip_id, ts,
        CAST(floor((CAST(CAST(lat AS VARCHAR) AS DECIMAL(38, 18)) - 40.49) * {units_per_degree}) AS BIGINT) * {ncols}
        + CAST(floor((CAST(CAST(lon AS VARCHAR) AS DECIMAL(38, 18)) - 22.82) * {units_per_degree}) AS BIGINT) + 1 AS cell
    FROM first_copy
    WHERE lon IS NOT NULL AND lat IS NOT NULL AND lon >= 22.82 AND lon < 23.0 AND lat >= 40.49 AND lat < 40.71
), lagged AS (
    SELECT *, lag(cell) OVER (PARTITION BY snapshot, taxi_id, trip_id ORDER BY ts, fix_id) AS lagged_cell FROM kept
)
"""


SNAP_FIXES_TO_GRID_SQL = """
SELECT fix_id, source_file, taxi_id, trip_id, ts, lon, lat,
    CAST(floor((CAST(CAST(lat AS VARCHAR) AS DECIMAL(38, 18)) - 40.49) * 1000000) AS BIGINT) * 180000
    + CAST(floor((CAST(CAST(lon AS VARCHAR) AS DECIMAL(38, 18)) - 22.82) * 1000000) AS BIGINT) + 1 AS cell
FROM gps_fixes
WHERE lon IS NOT NULL AND lat IS NOT NULL AND lon >= 22.82 AND lon < 23.0 AND lat >= 40.49 AND lat < 40.71
"""

LAG_CELLS_SQL = _snapped_fixes_sql(1000000, 180000) + """
SELECT fix_id, snapshot, taxi_id, trip_id, ts, cell, lagged_cell FROM lagged
"""

TRAJECTORY_EDGES_SQL = _snapped_fixes_sql(10000, 1800) + """
SELECT snapshot, cell AS src, lagged_cell AS dst, fix_id AS edge_id FROM lagged WHERE lagged_cell IS NOT NULL
"""

FIXES_TO_POSITION_FILES_SQL = _snapped_fixes_sql(1000000, 180000) + """
SELECT regexp_replace(regexp_replace(snapshot, '^taxi_', 'vertices_'), '[.]txt$', '.csv') AS snapshot,
    fix_id AS id, taxi_id, trip_id, ts, cell AS vertex, lagged_cell AS lagged_vertex
FROM lagged WHERE lagged_cell IS NOT NULL
"""

FIX_CELLS_BY_ZONE_SQL = """
WITH units AS (
    SELECT z.zone_id, f.fix_id,
        CAST(floor(CAST(CAST(f.lon AS VARCHAR) AS DECIMAL(38, 18)) * 1000000000000) AS BIGINT) AS lon_u,
        CAST(floor(CAST(CAST(f.lat AS VARCHAR) AS DECIMAL(38, 18)) * 1000000000000) AS BIGINT) AS lat_u,
        CAST(CAST(z.west AS DECIMAL(38, 12)) * 1000000000000 AS BIGINT) AS west_u,
        CAST(CAST(z.south AS DECIMAL(38, 12)) * 1000000000000 AS BIGINT) AS south_u,
        CAST(CAST(z.east AS DECIMAL(38, 12)) * 1000000000000 AS BIGINT) AS east_u,
        CAST(CAST(z.step AS DECIMAL(38, 12)) * 1000000000000 AS BIGINT) AS step_u
    FROM gps_fixes f JOIN grid_zones z
      ON f.lon IS NOT NULL AND f.lat IS NOT NULL
     AND f.lon >= z.west AND f.lon < z.east AND f.lat >= z.south AND f.lat < z.north
)
SELECT zone_id, fix_id,
    ((lat_u - south_u) // step_u) * ((east_u - west_u + step_u - 1) // step_u) + (lon_u - west_u) // step_u + 1 AS cell
FROM units
"""
