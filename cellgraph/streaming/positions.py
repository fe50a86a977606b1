"""Continuous ingest of position files and per-file PageRank, with Structured Streaming.

Position lines arrive as files of ``file_name, line_no, line`` rows in a
landing folder.  A position file may come in several pieces, in any order; one
more row with its number of lines in ``n_lines`` marks its end.  Each micro-batch is handled by ``foreachBatch`` with writes
that are idempotent per batch: a batch replayed after a restart replaces the
partitions it wrote before, so no row is lost or doubled.  The checkpoint
folder of the stream records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellgraph.plans.runs import PAGERANK, RunSettings, rescore, stored_scores
from cellgraph.plans.store import ResultStore, read_or_empty
from cellgraph.sources import positions as P

LINE_SCHEMA = "file_name string, line_no bigint, line string, n_lines bigint"
SCORED_SCHEMA = "file_name string, n_lines bigint"


def line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of position lines from Parquet files arriving in ``landing``."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _replace(df: DataFrame, path: str, partition_by: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def ingest_batch(out: str):
    """The ``foreachBatch`` function of the ingest stream writing under ``out``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where("n_lines IS NULL").drop("n_lines").persist()
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        _replace(P.parse_positions(batch).select("*", tag), f"{out}/positions", ["snapshot", "batch_id"])
        _replace(P.position_errors(batch).select("*", tag), f"{out}/quarantine", ["snapshot", "batch_id"])
        batch.unpersist()

    return handle


def start_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int = 1,
                 available_now: bool = True):
    """Starts the ingest stream; with ``available_now`` it stops once the landed files are consumed."""
    writer = line_stream(spark, landing, files_per_batch).writeStream.foreachBatch(ingest_batch(out)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_positions(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType(P.POSITION_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{out}/positions").drop("batch_id")


def ingested_errors(spark: SparkSession, out: str) -> DataFrame:
    schema = "line_no bigint, reason string, field string, line string, snapshot string, batch_id bigint"
    return spark.read.schema(schema).parquet(f"{out}/quarantine").drop("batch_id")


def pagerank_batch(store_root: str, settings: RunSettings):
    """The ``foreachBatch`` function scoring every position file that a batch completes.

    A file is complete once all the lines that its end row counts have landed; until then its lines
    wait in the store.  It is scored once, and anew only if a later end row and more lines extend it.
    """
    landed, scored = (f"{store_root.rstrip('/')}/{name}" for name in ("landed", "scored"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _replace(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), landed, ["file_name", "batch_id"])
        rows = spark.read.schema(f"{LINE_SCHEMA}, batch_id bigint").parquet(landed)
        touched = [row.file_name for row in rows.where(F.col("batch_id") == batch_id).select("file_name").distinct().collect()]
        sizes = rows.where(F.col("file_name").isin(touched)).groupBy("file_name").agg(
            F.count_if(F.col("n_lines").isNull()).alias("held"), F.max("n_lines").alias("n_lines")
        )
        before = read_or_empty(spark, lambda: spark.read.schema(SCORED_SCHEMA).parquet(scored), SCORED_SCHEMA)
        due = sizes.where("held >= n_lines").select("file_name", "n_lines").join(before, ["file_name", "n_lines"], "left_anti").collect()
        if due:
            whole = rows.where(F.col("n_lines").isNull() & F.col("file_name").isin([row.file_name for row in due]))
            rescore(spark, whole.select("file_name", "line_no", "line"), store_root, PAGERANK, settings)
            spark.createDataFrame(due, SCORED_SCHEMA).coalesce(1).write.mode("append").parquet(scored)

    return handle


def start_snapshot_pagerank(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                            files_per_batch: int = 1, settings: RunSettings | None = None,
                            available_now: bool = True):
    """Starts the per-file PageRank stream.

    The file source hands every landed file to exactly one batch.  A replayed
    batch replaces the lines and scores it wrote before.
    """
    settings = settings or RunSettings()
    writer = line_stream(spark, landing, files_per_batch).writeStream.foreachBatch(
        pagerank_batch(store_root, settings)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streamed_scores(spark: SparkSession, store_root: str, settings: RunSettings | None = None) -> DataFrame:
    return stored_scores(ResultStore(spark, store_root), PAGERANK, settings)
