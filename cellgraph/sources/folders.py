"""Plain text files in folders: their lines with numbers, their names, and one folder written for each name.

Files are read in blocks by many tasks, however large they are.  Folders are written by
one job for all names into a staging folder next to their place, and then put there
by renaming.  Nothing that an earlier run left is deleted: a folder that is replaced is
moved aside.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgraph.session import Workspace, small_table

# Renames that are asked of the file system at once.
RENAMES = 16


def file_system(spark: SparkSession, name: str):
    """The file system that holds a path, and the path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def literal(name: str) -> str:
    """A path as a pattern that matches only itself."""
    return "".join(f"\\{c}" if c in "\\*?[]{}" else c for c in name)


def decoded(path: Column) -> Column:
    """A path as it was given, from the form in which Spark reports it."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def list_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Paths below ``root``, relative to it, that match a pattern with one ``/`` for each level."""
    files, path = file_system(spark, f"{literal(root)}/{pattern}")
    return ["/".join(str(found.getPath()).split("/")[-1 - pattern.count("/") :]) for found in files.globStatus(path) or []]


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line`` of every text file right in ``folder``, numbered from 1 in each file.

    Tasks number the lines of their blocks on their own; the counts of all earlier
    blocks of a file are then added.
    """
    text = spark.read.text(folder).select(
        F.element_at(F.split(decoded(F.col("_metadata.file_path")), "/"), -1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    read = Workspace(spark, "lines").keep(text, "read")
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = read.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    shifts = blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return read.join(shifts, ["file_name", "block"]).select("file_name", (F.col("at") + F.col("shift")).alias("line_no"), "line")


STORE = ("results/*/*/*", "tmp/*/*")


def store_paths(spark: SparkSession, root: str) -> DataFrame:
    """``path`` of everything in the folders of a result store, relative to it."""
    found = [path for pattern in STORE for path in list_paths(spark, root, pattern)]
    return small_table(spark, [(path,) for path in found], "path string")


def store_lines(spark: SparkSession, root: str) -> DataFrame:
    """``path, line_no, line`` of all files of a result store; numbers are unique and rise within a block of a file."""
    kinds = [pattern.rpartition("/")[0] for pattern in STORE if list_paths(spark, root, pattern)]
    if not kinds:
        return small_table(spark, [], "path string, line_no bigint, line string")
    text = spark.read.text([f"{literal(root)}/{kind}" for kind in kinds])
    steps = F.split(decoded(F.col("_metadata.file_path")), "/")
    # Results lie one level deeper than splits.
    path = F.when(F.element_at(steps, -4) == "results", F.slice(steps, -4, 4)).otherwise(F.slice(steps, -3, 3))
    return text.select(F.array_join(path, "/").alias("path"), F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def write_folders(spark: SparkSession, root: str, rows: DataFrame, folders: list[str]) -> None:
    """Writes ``rows`` (``folder``, ``value``) as text files ``<root>/<folder>/part-00000`` and so on.

    Each of ``folders`` gets its files and an empty ``_SUCCESS``, also without rows.  They
    are put in their places in the given order, each by a single rename.  A folder that is already there
    is moved to ``<root>/replaced``.
    """
    run = uuid.uuid4().hex[:12]
    staging = f"{root}/_staging/{run}"
    numbers = small_table(spark, list(enumerate(folders)), "slot int, folder string")
    placed = rows.join(F.broadcast(numbers), "folder").select("slot", "value")
    # Rows of a folder meet in tasks of an even size, so the number of files follows the data, not the tasks.
    # Tasks may put their files right into the staging folder, as nobody reads it before all are done.
    direct = placed.hint("rebalance", F.col("slot")).write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    direct.partitionBy("slot").text(staging)
    files, _ = file_system(spark, staging)
    new = spark._jvm.org.apache.hadoop.fs.Path

    def prepare(slot: int) -> None:
        source = f"{staging}/slot={slot}"
        parts = sorted(str(part.getPath().getName()) for part in files.listStatus(new(source))) if files.exists(new(source)) else []
        for at, part in enumerate(parts):
            rename(files, new(f"{source}/{part}"), new(f"{source}/part-{at:05d}"))
        for empty in ["_SUCCESS"] if parts else ["part-00000", "_SUCCESS"]:
            files.create(new(f"{source}/{empty}")).close()

    with ThreadPoolExecutor(RENAMES) as pool:
        list(pool.map(prepare, range(len(folders))))
    there = set()
    for parent in {folder.rpartition("/")[0] for folder in folders}:
        files.mkdirs(new(f"{root}/{parent}"))
        there |= {f"{parent}/{found.getPath().getName()}" for found in files.listStatus(new(f"{root}/{parent}"))}
    for slot, folder in enumerate(folders):
        place = new(f"{root}/{folder}")
        if folder in there:
            aside = new(f"{root}/replaced/{run}/{folder}")
            files.mkdirs(aside.getParent())
            rename(files, place, aside)
        rename(files, new(f"{staging}/slot={slot}"), place)


def rename(files, source, target) -> None:
    if not files.rename(source, target):
        raise OSError(f"cannot rename {source} to {target}")
