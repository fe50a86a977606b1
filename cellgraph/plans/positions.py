"""Jobs over a folder's position lines: parsing, checks and graph construction.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgraph.functions.grid import CITY_FINE
from cellgraph.operators import graph as G
from cellgraph.sources import positions as P
from cellgraph.sources import tables


def typed_positions(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of the valid position lines."""
    return P.parse_positions(tables.position_lines(spark, root))


def snapshot_edges(spark: SparkSession, root: str, forward: bool = False) -> DataFrame:
    """Movement edges of every snapshot graph."""
    return G.position_edges(typed_positions(spark, root).select("snapshot", "id", "vertex", "lagged_vertex"), forward)


def parse_position_lines(spark: SparkSession, root: str) -> DataFrame:
    return typed_positions(spark, root)


def position_line_errors(spark: SparkSession, root: str) -> DataFrame:
    return P.position_errors(tables.position_lines(spark, root))


def strict_position_check(spark: SparkSession, root: str) -> DataFrame:
    return P.strict_check(tables.position_lines(spark, root))


def list_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return P.list_snapshots(tables.position_lines(spark, root).select("file_name"))


def position_edges(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_edges(spark, root)


def graph_vertices(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_vertices(snapshot_edges(spark, root))


def graph_sizes(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_sizes(snapshot_edges(spark, root))


def edge_splits(spark: SparkSession, root: str) -> DataFrame:
    return G.with_splits(snapshot_edges(spark, root))


def split_graph_sizes(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_sizes(G.with_splits(snapshot_edges(spark, root)), G.SNAPSHOT_SPLIT)


def sample_split_edges(spark: SparkSession, root: str) -> DataFrame:
    return G.sample_split(snapshot_edges(spark, root), split=0)


def transition_weights(spark: SparkSession, root: str) -> DataFrame:
    return G.transition_weights(snapshot_edges(spark, root))


def _centres(spark: SparkSession, root: str, wrap_last_column: bool) -> DataFrame:
    vertices = G.graph_vertices(snapshot_edges(spark, root)).select("vertex").distinct()
    return vertices.select(
        "vertex",
        CITY_FINE.center_lon("vertex", wrap_last_column=wrap_last_column).alias("lon"),
        CITY_FINE.center_lat("vertex").alias("lat"),
    )


def cell_centers(spark: SparkSession, root: str) -> DataFrame:
    return _centres(spark, root, wrap_last_column=False)


def cell_centers_wrapped(spark: SparkSession, root: str) -> DataFrame:
    return _centres(spark, root, wrap_last_column=True)


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return, used by the tests to check them on real tables.
VALID_POSITIONS_SQL = """
WITH split_lines AS (
    SELECT file_name, line_no, line, string_split(line, ',') AS a FROM position_lines
), checked AS (
    SELECT *,
        len(a) >= 16 AS enough,
        CASE
            WHEN NOT (regexp_full_match(a[1], '[+-]?[0-9]+') AND TRY_CAST(a[1] AS BIGINT) IS NOT NULL) THEN 'ID'
            WHEN NOT (regexp_full_match(a[2], '[+-]?[0-9]+') AND TRY_CAST(a[2] AS BIGINT) IS NOT NULL) THEN 'Daily_Sample_ID'
            WHEN NOT (regexp_full_match(a[3], '[+-]?[0-9]+') AND TRY_CAST(a[3] AS BIGINT) IS NOT NULL) THEN 'Taxi_ID'
            WHEN NOT (regexp_full_match(a[5], '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(a[5] AS DOUBLE) IS NOT NULL) THEN 'Lon'
            WHEN NOT (regexp_full_match(a[6], '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(a[6] AS DOUBLE) IS NOT NULL) THEN 'Lat'
            WHEN NOT (regexp_full_match(a[8], '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(a[8] AS DOUBLE) IS NOT NULL) THEN 'Speed'
            WHEN NOT (regexp_full_match(a[9], '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(a[9] AS DOUBLE) IS NOT NULL) THEN 'Orientation'
            WHEN NOT (regexp_full_match(a[12], '[+-]?[0-9]+') AND TRY_CAST(a[12] AS INTEGER) IS NOT NULL) THEN 'Distrit'
            WHEN NOT (regexp_full_match(a[14], '[+-]?[0-9]+') AND TRY_CAST(a[14] AS BIGINT) IS NOT NULL) THEN 'Vertex'
            WHEN NOT (regexp_full_match(a[16], '[+-]?[0-9]+') AND TRY_CAST(a[16] AS BIGINT) IS NOT NULL) THEN 'Lagged_Vertex'
        END AS bad_field
    FROM split_lines
), valid AS (
    SELECT file_name AS snapshot, line_no,
        CAST(a[1] AS BIGINT) AS id, CAST(a[2] AS BIGINT) AS daily_sample_id, CAST(a[3] AS BIGINT) AS taxi_id,
        a[4] AS timestamp, CAST(a[5] AS DOUBLE) AS lon, CAST(a[6] AS DOUBLE) AS lat, a[7] AS v6,
        CAST(a[8] AS DOUBLE) AS speed, CAST(a[9] AS DOUBLE) AS orientation, a[10] AS timestamp2, a[11] AS v10,
        CAST(a[12] AS INTEGER) AS district, a[13] AS v12, CAST(a[14] AS BIGINT) AS vertex, a[15] AS trip_id,
        CAST(a[16] AS BIGINT) AS lagged_vertex
    FROM checked WHERE enough AND bad_field IS NULL
), edges AS (
    SELECT snapshot, vertex AS src, lagged_vertex AS dst, id AS edge_id FROM valid
), vertices AS (
    SELECT DISTINCT snapshot, src AS vertex FROM edges UNION SELECT DISTINCT snapshot, dst FROM edges
)
"""

PARSE_POSITION_LINES_SQL = VALID_POSITIONS_SQL + "SELECT * FROM valid"

POSITION_LINE_ERRORS_SQL = VALID_POSITIONS_SQL + """
SELECT file_name AS snapshot, line_no,
    CASE WHEN NOT enough THEN 'too_few_fields' ELSE 'bad_number' END AS reason,
    CASE WHEN enough THEN bad_field END AS field, line
FROM checked WHERE NOT enough OR bad_field IS NOT NULL
"""

STRICT_POSITION_CHECK_SQL = VALID_POSITIONS_SQL + """
SELECT file_name AS snapshot, count(*) AS n_lines,
    count(*) FILTER (WHERE enough AND bad_field IS NULL) AS n_valid,
    count(*) FILTER (WHERE NOT (enough AND bad_field IS NULL)) AS n_invalid,
    min(line_no) FILTER (WHERE NOT (enough AND bad_field IS NULL)) AS first_invalid_line_no,
    count(*) FILTER (WHERE NOT (enough AND bad_field IS NULL)) > 0 AS fails
FROM checked GROUP BY file_name
"""

LIST_SNAPSHOTS_SQL = """
SELECT snapshot, CAST(row_number() OVER (ORDER BY snapshot) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT file_name AS snapshot FROM position_lines)
"""

POSITION_EDGES_SQL = VALID_POSITIONS_SQL + "SELECT * FROM edges"

GRAPH_VERTICES_SQL = VALID_POSITIONS_SQL + "SELECT * FROM vertices"

GRAPH_SIZES_SQL = VALID_POSITIONS_SQL + """
SELECT e.snapshot, e.n_edges, v.n_vertices
FROM (SELECT snapshot, count(*) AS n_edges FROM edges GROUP BY 1) e
JOIN (SELECT snapshot, count(*) AS n_vertices FROM vertices GROUP BY 1) v USING (snapshot)
"""

EDGE_SPLITS_SQL = VALID_POSITIONS_SQL + """
SELECT snapshot, src, dst, edge_id,
    CAST(('0x' || substr(md5('12:' || CAST(edge_id AS VARCHAR)), 1, 8))::BIGINT % 20 AS INTEGER) AS split
FROM edges
"""

SPLIT_GRAPH_SIZES_SQL = (
    VALID_POSITIONS_SQL
    + """
, split_edges AS (
    SELECT snapshot, src, dst,
        CAST(('0x' || substr(md5('12:' || CAST(edge_id AS VARCHAR)), 1, 8))::BIGINT % 20 AS INTEGER) AS split
    FROM edges
)
SELECT e.snapshot, e.split, e.n_edges, v.n_vertices
FROM (SELECT snapshot, split, count(*) AS n_edges FROM split_edges GROUP BY 1, 2) e
JOIN (SELECT snapshot, split, count(*) AS n_vertices FROM (
        SELECT snapshot, split, src AS vertex FROM split_edges UNION SELECT snapshot, split, dst FROM split_edges
     ) GROUP BY 1, 2) v USING (snapshot, split)
"""
)

SAMPLE_SPLIT_EDGES_SQL = VALID_POSITIONS_SQL + """
SELECT snapshot, src, dst, edge_id FROM edges
WHERE ('0x' || substr(md5('12:' || CAST(edge_id AS VARCHAR)), 1, 8))::BIGINT % 20 = 0
"""

TRANSITION_WEIGHTS_SQL = VALID_POSITIONS_SQL + """
SELECT snapshot, src, dst, edge_id, 1.0 / count(*) OVER (PARTITION BY snapshot, src) AS weight FROM edges
"""

CELL_CENTERS_SQL = VALID_POSITIONS_SQL + """
SELECT vertex,
    22.82 + (CAST(((vertex - 1) % 180000 + 180000) % 180000 + 1 AS DOUBLE) - 0.5) * 1e-6 AS lon,
    40.49 + (CAST(ceil(vertex / 180000.0) AS DOUBLE) - 0.5) * 1e-6 AS lat
FROM (SELECT DISTINCT vertex FROM vertices)
"""

CELL_CENTERS_WRAPPED_SQL = VALID_POSITIONS_SQL + """
SELECT vertex,
    22.82 + (CAST((vertex % 180000 + 180000) % 180000 AS DOUBLE) - 0.5) * 1e-6 AS lon,
    40.49 + (CAST(ceil(vertex / 180000.0) AS DOUBLE) - 0.5) * 1e-6 AS lat
FROM (SELECT DISTINCT vertex FROM vertices)
"""
