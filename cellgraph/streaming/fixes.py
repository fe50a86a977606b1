"""Trajectory edges kept current while raw fixes stream in, late and repeated.

Each micro-batch of fixes is stored under its own ``(source_file, batch_id)``
partitions, and an index by blocks of fix ids says which snapshots hold a fix.
The snapshots a batch can change are the ones it adds fixes to
and the ones already holding copies of its fixes; their edges are rebuilt
from all stored fixes of those snapshots, deduplicated against every stored
copy of the same fix ids, and replace the old edge partitions.  Ids are given in
order of arrival, so a batch reads few blocks of the index, and of the fixes only
the snapshots it changes and those that share fixes with them.  Replaying a
batch after a restart rewrites the same partitions, so the edges table never
loses or doubles an edge, and once the whole feed is consumed it equals the
batch computation over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgraph.functions.grid import Grid
from cellgraph.operators import trajectories as TR

FIX_SCHEMA = (
    "fix_id bigint, source_file string, taxi_id bigint, trip_id string, ts timestamp_ntz, "
    "received_at timestamp_ntz, lon double, lat double, speed double, heading double, district int"
)
STORED_SCHEMA = (
    "fix_id bigint, taxi_id bigint, trip_id string, ts timestamp_ntz, received_at timestamp_ntz, "
    "lon double, lat double, source_file string, batch_id bigint"
)
INDEX_SCHEMA = "fix_id bigint, source_file string, block bigint, batch_id bigint"
EDGE_SCHEMA = "src bigint, dst bigint, edge_id bigint, snapshot string"

# Fix ids that share a folder of the index.
IDS_PER_BLOCK = 50_000_000


def fix_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(FIX_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _replace(df: DataFrame, path: str, partition_by: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def _values(column: DataFrame) -> list:
    """The distinct values of a column that names folders, so there are no more of them than folders."""
    return [row[0] for row in column.distinct().collect()]


def _block() -> Column:
    return F.floor(F.col("fix_id") / IDS_PER_BLOCK).cast("bigint").alias("block")


def snapshots_holding(ids: DataFrame, out: str) -> list[str]:
    """Snapshots with a stored copy of any fix in ``ids``; reads only the blocks of the index that ``ids`` fall in."""
    index = ids.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{out}/index")
    near = index.where(F.col("block").isin(_values(ids.select(_block()))))
    return _values(near.join(ids, "fix_id", "left_semi").select("source_file"))


def edges_batch(out: str, grid: Grid):
    """The ``foreachBatch`` function maintaining ``<out>/edges`` from ``<out>/fixes``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(
            "fix_id", "taxi_id", "trip_id", "ts", "received_at", "lon", "lat", "source_file",
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        ).persist()
        _replace(rows, f"{out}/fixes", ["source_file", "batch_id"])
        _replace(rows.select("fix_id", "source_file", _block(), "batch_id").distinct(), f"{out}/index", ["block", "batch_id"])
        stored = spark.read.schema(STORED_SCHEMA).parquet(f"{out}/fixes")
        touched = sorted({*_values(rows.select("source_file")), *snapshots_holding(rows.select("fix_id"), out)})
        # Every stored copy of the touched snapshots' fix ids, wherever it arrived.
        ids = stored.where(F.col("source_file").isin(touched)).select("fix_id").distinct().persist()
        copies = stored.where(F.col("source_file").isin(snapshots_holding(ids, out))).join(ids, "fix_id", "left_semi")
        kept = TR.earliest_copy(copies.drop("batch_id")).where(F.col("source_file").isin(touched))
        snapped = TR.snap_fixes(kept, grid).select(
            "fix_id", F.col("source_file").alias("snapshot"), "taxi_id", "trip_id", "ts", "cell"
        )
        lagged = TR.lag_along(snapped, TR.TRAJECTORY, "cell", "lagged_cell")
        edges = lagged.where(F.col("lagged_cell").isNotNull()).select(
            F.col("cell").alias("src"), F.col("lagged_cell").alias("dst"), F.col("fix_id").alias("edge_id"), "snapshot"
        )
        # A row without an edge per touched snapshot, so that one whose edges all vanished is replaced too.
        emptied = spark.createDataFrame([(None, None, None, name) for name in touched], EDGE_SCHEMA)
        _replace(edges.unionByName(emptied), f"{out}/edges", ["snapshot"])
        ids.unpersist()
        rows.unpersist()

    return handle


def start_fix_edges(spark: SparkSession, landing: str, out: str, checkpoint: str, grid: Grid,
                    files_per_batch: int = 1, available_now: bool = True):
    writer = fix_stream(spark, landing, files_per_batch).writeStream.foreachBatch(edges_batch(out, grid)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_edges(spark: SparkSession, out: str) -> DataFrame:
    stored = spark.read.schema(EDGE_SCHEMA).parquet(f"{out}/edges")
    return stored.where(F.col("edge_id").isNotNull()).select("snapshot", "src", "dst", "edge_id")
