"""Statistics of scores over snapshots, and top places.

All of them are grouped aggregations with map-side partial aggregation, or
ranking windows with a row limit, which Spark evaluates with a partial
per-partition limit before the shuffle, so no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellgraph.session import Workspace

# Prefixes of the summary columns for each metric, in output order.
SUMMARY_METRICS = [("eigen", "ei"), ("pageRank", "pr"), ("betweenness", "bt")]


def score_stats(scores: DataFrame, by: Sequence[str] = ("metric", "vertex")) -> DataFrame:
    """``(*by, n, mean, sd)``: NaN scores count as absent; ``sd`` is the sample deviation."""
    present = F.when(~F.isnan("score"), F.col("score"))
    return scores.groupBy(*by).agg(
        F.count(present).alias("n"),
        F.avg(present).alias("mean"),
        F.stddev_samp(present).alias("sd"),
    )


def side_by_side(stats: DataFrame, metrics=SUMMARY_METRICS) -> DataFrame:
    """One row per vertex with ``<prefix>_mean, <prefix>_sd`` for each metric.

    A single grouped aggregation replaces a chain of full outer joins.
    """
    cols = []
    for metric, prefix in metrics:
        cols.append(F.max(F.when(F.col("metric") == metric, F.col("mean"))).alias(f"{prefix}_mean"))
        cols.append(F.max(F.when(F.col("metric") == metric, F.col("sd"))).alias(f"{prefix}_sd"))
    names = [m for m, _ in metrics]
    return stats.where(F.col("metric").isin(names)).groupBy("vertex").agg(*cols)


def top_per_group(df: DataFrame, group: Sequence[str], order, n: int = 10, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)


def centred_ranks(df: DataFrame, group: Sequence[str], value: str, rank: str = "rank") -> DataFrame:
    """``(*group, value, rank)`` per distinct value: how many rows of the group lie below it less how many lie above.

    That is twice the distance of the mean rank of equal values from the mean
    of all ranks.  Values are counted first, then cut into ranges of similar
    size; each range is summed on its own and starts from the totals of the
    ranges before it, so no task sorts a whole group.
    """
    work = Workspace(df.sparkSession, "ranks")
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    # Written out, since ranges drawn from a sample could differ if computed again.
    ranges = work.keep(counts.repartitionByRange(*group, value).withColumn("_range", F.spark_partition_id()), "ranges")
    across = Window.partitionBy(*group)
    before = (Window.unboundedPreceding, -1)
    totals = (
        ranges.groupBy(*group, "_range")
        .agg(F.sum("_n").alias("_in_range"))
        .withColumn("_earlier", F.coalesce(F.sum("_in_range").over(across.orderBy("_range").rowsBetween(*before)), F.lit(0)))
        .withColumn("_all", F.sum("_in_range").over(across))
        .drop("_in_range")
    )
    within = Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(*before)
    below = F.col("_earlier") + F.coalesce("_in_range_below", F.lit(0))
    return (
        ranges.withColumn("_in_range_below", F.sum("_n").over(within))
        .join(totals, [*group, "_range"])
        .select(*group, value, (below * 2 + F.col("_n") - F.col("_all")).alias(rank))
    )
