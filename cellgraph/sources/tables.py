"""Access to the input tables of a workload folder.

A workload folder holds one Parquet table per input: ``position_lines``,
``score_lines``, ``result_files``, ``eigen_updates``, ``gps_fixes`` and ``grid_zones``.  Each
reader declares the columns it needs and selects only those, so the scan
reads no other column.

The folder of a result store can stand in for ``score_lines`` and ``result_files``,
and a folder ``positions`` of text files for ``position_lines``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgraph.sources import folders

POSITION_LINES = "position_lines"
SCORE_LINES = "score_lines"
RESULT_FILES = "result_files"
EIGEN_UPDATES = "eigen_updates"
GPS_FIXES = "gps_fixes"
GRID_ZONES = "grid_zones"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _table_or(spark: SparkSession, root: str, name: str, other: Callable[[], DataFrame]) -> DataFrame:
    """A table, or what ``other`` reads if there is none."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return other()


def position_lines(spark: SparkSession, root: str) -> DataFrame:
    """``file_name, line_no, line``: one row per line of a position file."""
    lines = _table_or(spark, root, POSITION_LINES, lambda: folders.numbered_lines(spark, f"{root}/positions"))
    return lines.select("file_name", "line_no", "line")


def score_lines(spark: SparkSession, root: str) -> DataFrame:
    """``path, line_no, line``: one row per line of a stored result file."""
    return _table_or(spark, root, SCORE_LINES, lambda: folders.store_lines(spark, root)).select("path", "line_no", "line")


def result_files(spark: SparkSession, root: str) -> DataFrame:
    """``path``: the listing of a result store."""
    return _table_or(spark, root, RESULT_FILES, lambda: folders.store_paths(spark, root)).select("path")


def eigen_updates(spark: SparkSession, root: str) -> DataFrame:
    """Progress reports of stored eigenvector runs: one row per update of a snapshot's scores."""
    return read_table(spark, root, EIGEN_UPDATES)


def gps_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Raw GPS fixes as received from the vehicles."""
    return read_table(spark, root, GPS_FIXES)


def grid_zones(spark: SparkSession, root: str) -> DataFrame:
    """Grids for snapping: ``zone_id, name, west, south, east, north, step``."""
    return read_table(spark, root, GRID_ZONES)
