"""A result store for resumable metric runs.

Layout under the store folder::

    results/<metric>/<snapshot>_v/part-00000   (vertex,score) text
    results/<metric>/<snapshot>_e/part-00000   Edge(src,dst,attr) text
    tmp/<snapshot>_v_<j>/, tmp/<snapshot>_e_<j>/  the same for split j of a snapshot
    reports/, quarantine/                      reports of graphs and invalid position lines (Parquet)
    manifest/                                  what happened to each result (Parquet)
    replaced/                                  results that a later run has replaced

Large results have several part files.  A result counts as done only if the last
thing that its manifest says is that both of its folders were written, with the same
parameters.  So a run with another ``k`` or ``tol`` never takes over results, and a
run that stopped between the two folders is repaired by the next one.  All tables
here are only added to; the last entry counts.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgraph.functions.text import edge_tuple, parse_vertex_tuple, vertex_tuple
from cellgraph.session import small_table
from cellgraph.sources import folders
from cellgraph.sources.scores import directory_entries

MANIFEST_SCHEMA = "metric string, params string, snapshot string, split int, state string, at bigint"
REPORT_SCHEMA = "snapshot string, n_vertices bigint, iterations int, converged boolean, eigenvalue double"
QUARANTINE_SCHEMA = "snapshot string, line_no bigint, reason string, field string, line string"
# States of a result: being written, written by a run, or found complete in the store.
BEGUN, DONE, FOUND = "begun", "done", "found"
LINES_CHECKED = "position lines"

Unit = tuple[str, int | None]


def params_text(**params) -> str:
    """A stable text of run parameters, such as ``k=3,n=20,seed=12``."""
    return ",".join(f"{k}={params[k]}" for k in sorted(params)) or "default"


def read_or_empty(spark: SparkSession, read: Callable[[], DataFrame], schema: str) -> DataFrame:
    """What ``read`` finds, or an empty table if nothing has been written yet."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return small_table(spark, [], schema)


def folder_of(metric: str, snapshot: str, split: int | None, side: str) -> str:
    """The folder of a result's vertices (side ``v``) or edges (``e``)."""
    return f"results/{metric}/{snapshot}_{side}" if split is None else f"tmp/{snapshot}_{side}_{split}"


class ResultStore:
    """Results of metric runs in one folder.  A unit is a snapshot, or a split of one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, name: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, lambda: self.spark.read.schema(schema).parquet(f"{self.root}/{name}"), schema)

    # What is done
    def manifest(self) -> DataFrame:
        return self._table("manifest", MANIFEST_SCHEMA)

    def states(self) -> DataFrame:
        """``metric, snapshot, split, params, state``: the last entry of the manifest for each result."""
        last = F.max_by(F.struct("params", "state"), "at").alias("last")
        return self.manifest().groupBy("metric", "snapshot", "split").agg(last).select("metric", "snapshot", "split", "last.*")

    def done(self, metric: str, params: str) -> set[Unit]:
        """Snapshots and splits that are done with these parameters."""
        last = self.states().where((F.col("metric") == metric) & (F.col("params") == params) & F.col("state").isin(DONE, FOUND))
        return {(row.snapshot, row.split) for row in last.select("snapshot", "split").collect()}

    def record(self, metric: str, params: str, units: Sequence[Unit], state: str) -> None:
        at = time.time_ns()
        rows = [(metric, params, snapshot, split, state, at) for snapshot, split in units]
        small_table(self.spark, rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")

    def take_over(self, metric: str, params: str) -> None:
        """Records as found what the manifest does not know and both of whose folders are complete.

        For stores of runs without a manifest.  The caller vouches for the parameters.
        """
        entries = directory_entries(folders.store_paths(self.spark, self.root)).where(F.col("metric") == metric)
        marks = entries.where(F.col("rest").isin("part-00000", "_SUCCESS")).groupBy("snapshot", F.col("split_text").cast("int").alias("split"))
        complete = {(row.snapshot, row.split) for row in marks.count().where("count = 4").collect()}
        known = {(row.snapshot, row.split) for row in self.states().where(F.col("metric") == metric).collect()}
        if complete - known:
            self.record(metric, params, sorted(complete - known, key=str), FOUND)

    # Writing
    def write(self, metric: str, params: str, units: Sequence[Unit], scores: DataFrame, value: str, edges: DataFrame, attr: str) -> None:
        """Stores the scores and edges of ``units`` and records them as done."""
        self.record(metric, params, units, BEGUN)

        def rows(df: DataFrame, side: str, text) -> DataFrame:
            if "split" in df.columns:
                folder = F.concat(F.lit("tmp/"), "snapshot", F.lit(f"_{side}_"), F.col("split").cast("string"))
            else:
                folder = F.concat(F.lit(f"results/{metric}/"), "snapshot", F.lit(f"_{side}"))
            return df.select(folder.alias("folder"), text.alias("value"))

        lines = rows(scores, "v", vertex_tuple(F.col("vertex"), F.col(value))).unionByName(
            rows(edges, "e", edge_tuple(F.col("src"), F.col("dst"), F.col(attr)))
        )
        folders.write_folders(self.spark, self.root, lines, [folder_of(metric, *unit, side) for unit in units for side in "ve"])
        self.record(metric, params, units, DONE)

    def add_report(self, report: DataFrame) -> None:
        added = report.select(*REPORT_SCHEMA.replace(",", "").split()[::2], F.lit(time.time_ns()).alias("at"))
        added.write.mode("append").parquet(f"{self.root}/reports")

    def add_quarantine(self, snapshots: Sequence[str], errors: DataFrame) -> None:
        """Keeps the invalid lines of ``snapshots``, in place of those that earlier runs found in them."""
        at = str(time.time_ns())
        errors.withColumn("run", F.lit(at)).write.mode("append").parquet(f"{self.root}/quarantine")
        self.record(LINES_CHECKED, at, [(snapshot, None) for snapshot in snapshots], DONE)

    # Reading
    def scores(self, metric: str, params: str) -> DataFrame:
        """``snapshot, vertex, score, computed`` of all results of a metric that are done."""
        done = self.states().where((F.col("metric") == metric) & F.col("split").isNull() & (F.col("params") == params) & F.col("state").isin(DONE, FOUND))
        found = self._vertices([f"{self.root}/results/{metric}/*_v"], "_v$")
        computed = done.select("snapshot", (F.col("state") == DONE).alias("computed"))
        return found.join(computed, "snapshot").select("snapshot", "vertex", "score", "computed")

    def split_scores(self, metric: str, units: Sequence[Unit]) -> DataFrame:
        """``snapshot, vertex, score`` of the given splits, one row for each split that holds the vertex."""
        return self._vertices([f"{self.root}/{folders.literal(folder_of(metric, *unit, 'v'))}" for unit in units], "_v_[0-9]+$")

    def _vertices(self, paths: list[str], ending: str) -> DataFrame:
        """The scores in folders whose names are those of snapshots with an ``ending``."""

        def read() -> DataFrame:
            folder = F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
            return self.spark.read.text(paths).select(folder.alias("folder"), "value")

        text = read_or_empty(self.spark, read, "folder string, value string")
        snapshot = F.regexp_replace(folders.decoded(F.col("folder")), ending, "")
        parsed = text.select(snapshot.alias("snapshot"), parse_vertex_tuple(F.col("value")).alias("t"))
        return parsed.where("t IS NOT NULL").select("snapshot", "t.vertex", "t.score")

    def reports(self) -> DataFrame:
        """The last report on each snapshot, with the columns of ``REPORT_SCHEMA``."""
        rows = self._table("reports", f"{REPORT_SCHEMA}, at bigint")
        return rows.groupBy("snapshot").agg(F.max_by(F.struct(*rows.columns[1:-1]), "at").alias("r")).select("snapshot", "r.*")

    def quarantine(self) -> DataFrame:
        """Invalid position lines of every snapshot, as its last run found them."""
        rows = self._table("quarantine", f"{QUARANTINE_SCHEMA}, run string")
        last = self.states().where(F.col("metric") == LINES_CHECKED).select("snapshot", F.col("params").alias("run"))
        return rows.join(last, ["snapshot", "run"], "left_semi").drop("run")
