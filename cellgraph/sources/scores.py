"""Stored result files: paths, parsed score lines and the store listing.

A result store holds, per metric and snapshot, a vertex file
``results/<metric>/<snapshot>_v/part-00000`` of ``(vertex,score)`` lines and
an edge file ``results/<metric>/<snapshot>_e/part-00000``; betweenness runs
also keep one directory per split, ``tmp/<snapshot>_v_<j>`` and
``tmp/<snapshot>_e_<j>``.  A directory counts as complete when it holds both
``part-00000`` and ``_SUCCESS``; files under ``_temporary`` belong to
unfinished attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgraph.functions.text import parse_vertex_tuple

# The metric directories of a result store.
METRICS = ["eigen", "pageRank", "betweenness", "triangleCounting", "connectedComponents"]
SPLIT_METRIC = "betweenness"
N_SPLITS = 20

FINAL_VERTEX_FILE = r"^results/([^/]+)/([^/]+)_v/part-[0-9]+$"
SPLIT_VERTEX_FILE = r"^tmp/([^/]+)_v_([0-9]+)/part-[0-9]+$"
COMMITTED_FINAL = r"^results/([^/]+)/([^/]+)_v/part-00000$"
FINAL_DIR_ENTRY = r"^results/([^/]+)/([^/]+)_(v|e)/(.*)$"
SPLIT_DIR_ENTRY = r"^tmp/([^/]+)_(v|e)_([0-9]+)/(.*)$"


def classify_vertex_files(paths: DataFrame) -> DataFrame:
    """Adds ``metric, snapshot, split`` to rows whose ``path`` is a vertex file; drops the rest."""
    final = F.col("path").rlike(FINAL_VERTEX_FILE)
    split = F.col("path").rlike(SPLIT_VERTEX_FILE)
    return paths.where(final | split).withColumns(
        {
            "metric": F.when(final, F.regexp_extract("path", FINAL_VERTEX_FILE, 1)).otherwise(F.lit(SPLIT_METRIC)),
            "snapshot": F.when(final, F.regexp_extract("path", FINAL_VERTEX_FILE, 2)).otherwise(
                F.regexp_extract("path", SPLIT_VERTEX_FILE, 1)
            ),
            "split": F.when(final, F.lit(None).cast("int")).otherwise(
                F.regexp_extract("path", SPLIT_VERTEX_FILE, 2).cast("int")
            ),
        }
    )


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """``path, metric, snapshot, split, vertex, score`` for every parsable line of a vertex file."""
    parsed = classify_vertex_files(lines).withColumn("_t", parse_vertex_tuple(F.col("line")))
    return parsed.where(F.col("_t").isNotNull()).select(
        "path", "metric", "snapshot", "split", F.col("_t.vertex").alias("vertex"), F.col("_t.score").alias("score")
    )


def committed_finals(listing: DataFrame, metrics=METRICS) -> DataFrame:
    """``path, metric, snapshot`` of every listed ``results/<metric>/<snapshot>_v/part-00000``."""
    return (
        listing.where(F.col("path").rlike(COMMITTED_FINAL))
        .select(
            "path",
            F.regexp_extract("path", COMMITTED_FINAL, 1).alias("metric"),
            F.regexp_extract("path", COMMITTED_FINAL, 2).alias("snapshot"),
        )
        .where(F.col("metric").isin(list(metrics)))
    )


def score_history(lines: DataFrame, listing: DataFrame, metrics=METRICS) -> DataFrame:
    """``metric, snapshot, vertex, score`` of every committed final vertex file."""
    files = committed_finals(listing, metrics).select("path")
    parsed = parse_score_lines(lines.join(files, "path", "left_semi"))
    return parsed.select("metric", "snapshot", "vertex", "score")


def first_committed(listing: DataFrame, n: int | None = 16, metrics=METRICS) -> DataFrame:
    """``metric, snapshot, ordinal``: each metric's first ``n`` committed snapshots in byte-wise name order."""
    from cellgraph.operators.stats import top_per_group

    snaps = committed_finals(listing, metrics).select("metric", "snapshot").distinct()
    ranked = top_per_group(snaps, ["metric"], [F.col("snapshot").asc()], n=n if n is not None else 2**31 - 1,
                           rank="ordinal")
    return ranked.select("metric", "snapshot", "ordinal")


def directory_entries(listing: DataFrame) -> DataFrame:
    """Every listed path inside an output directory: ``metric, snapshot, split, side, rest``.

    ``side`` is ``v`` or ``e``; ``rest`` is the path inside the directory.
    """
    final = F.col("path").rlike(FINAL_DIR_ENTRY)
    split = F.col("path").rlike(SPLIT_DIR_ENTRY)
    return listing.where(final | split).select(
        F.when(final, F.regexp_extract("path", FINAL_DIR_ENTRY, 1)).otherwise(F.lit(SPLIT_METRIC)).alias("metric"),
        F.when(final, F.regexp_extract("path", FINAL_DIR_ENTRY, 2))
        .otherwise(F.regexp_extract("path", SPLIT_DIR_ENTRY, 1))
        .alias("snapshot"),
        F.when(final, F.lit(None).cast("string")).otherwise(F.regexp_extract("path", SPLIT_DIR_ENTRY, 3)).alias(
            "split_text"
        ),
        F.when(final, F.regexp_extract("path", FINAL_DIR_ENTRY, 3))
        .otherwise(F.regexp_extract("path", SPLIT_DIR_ENTRY, 2))
        .alias("side"),
        F.when(final, F.regexp_extract("path", FINAL_DIR_ENTRY, 4))
        .otherwise(F.regexp_extract("path", SPLIT_DIR_ENTRY, 4))
        .alias("rest"),
    )
