"""Session settings the jobs rely on.

Iterative operators cut their lineage by writing each round as a table under
the session's checkpoint folder (``spark.checkpoint.dir``, or the folder set
with ``SparkContext.setCheckpointDir``).  On a cluster that folder is shared
storage, so a round written there survives the loss of any executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder: "
            "iterative jobs write their rounds there"
        )
    return found.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/cellgraph/{purpose}-{uuid.uuid4().hex[:12]}"


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A table of a few rows that is part of the plan, so reading it starts no Python workers."""
    types = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(types)
    arrow = to_arrow_schema(types)
    return spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow), types)


class Workspace:
    """Tables that one job writes between its steps, in a new folder under the checkpoint folder.

    A table written here survives the loss of any executor, is computed once
    however often it is read, and carries no partitioning: a join that reads it
    shuffles both sides, so adaptive execution can split a hot key over tasks.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = scratch_folder(spark, purpose)
        self._written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Computes ``df`` once and returns it as read back from its table."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Deletes tables that this workspace wrote and nothing reads any more."""
        for name in names:
            self._written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
