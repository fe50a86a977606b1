"""Trajectories from raw GPS fixes: deduplication, snapping, lagged cells, edges.

A trajectory is the fixes sharing ``(snapshot, taxi_id, trip_id)``, where a
null ``trip_id`` forms one group per ``(snapshot, taxi_id)``; fixes are ordered
by ``(ts, fix_id)``.  The previous cell of a fix is found with a window, but
not one window per trajectory: a relay unit reporting for many cabs can hold a
large share of all rows, and one window partition would put it in one task.
The order is cut into fixed time buckets instead:

1. within ``(trajectory, bucket)`` a window gives the previous cell;
2. the first fix of a bucket takes the last cell of the nearest earlier
   non-empty bucket of its trajectory, found by a window over one summary row
   per ``(trajectory, bucket)``.

Both windows are exact, and the largest group a task sees is one bucket of
one trajectory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgraph.functions.grid import Grid

TRAJECTORY = ["snapshot", "taxi_id", "trip_id"]
DEFAULT_BUCKET_SECONDS = 900


def earliest_copy(fixes: DataFrame, key: str = "fix_id", order: Sequence[str] = ("received_at", "source_file")) -> DataFrame:
    """One row per ``key``: the one with the smallest ``order`` values.

    Copies that tie on ``order`` but differ elsewhere are decided by the
    remaining columns in their table order (nulls first), so the pick never
    depends on partitioning.  A grouped ``min_by`` aggregates map-side, so
    repeated deliveries are folded before the shuffle.
    """
    cols = [c for c in fixes.columns if c != key]
    ranking = list(order) + [c for c in cols if c not in order]
    picked = fixes.groupBy(key).agg(
        F.min_by(F.struct(*cols), F.struct(*ranking)).alias("_row")
    )
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str], prefix: str) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[prefix + c])
        cond = term if cond is None else cond & term
    return cond


def lag_along(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    out: str,
    ts: str = "ts",
    tiebreak: str = "fix_id",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Adds ``out``: ``value`` of the preceding row of the same ``group`` in ``(ts, tiebreak)`` order.

    ``value`` must be non-null.  Null group values form their own group.
    """
    group = list(group)
    # Seconds since the epoch without any time zone, so buckets follow the
    # order of local wall-clock timestamps even across daylight-saving shifts.
    seconds = F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', cast(`{ts}` as timestamp_ntz))")
    bucket = F.floor(seconds / F.lit(bucket_seconds)).cast("bigint")
    df = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*group, "_bucket").orderBy(ts, tiebreak)
    df = df.withColumn("_lag", F.lag(value).over(within))

    last = df.groupBy(*group, "_bucket").agg(F.max_by(value, F.struct(ts, tiebreak)).alias("_last"))
    across = Window.partitionBy(*group).orderBy("_bucket")
    keys = [*group, "_bucket"]
    carry = last.withColumn("_carry", F.lag("_last").over(across)).select(
        *[F.col(c).alias("_k_" + c) for c in keys], "_carry"
    )

    firsts = df.where(F.col("_lag").isNull())
    joined = firsts.join(carry, _null_safe_on(firsts, carry, keys, "_k_"), "left").select(
        *[firsts[c] for c in df.columns if c != "_lag"], carry["_carry"].alias("_lag")
    )
    rest = df.where(F.col("_lag").isNotNull())
    return joined.unionByName(rest).withColumnRenamed("_lag", out).drop("_bucket")


def snap_fixes(fixes: DataFrame, grid: Grid, cell: str = "cell") -> DataFrame:
    """Keeps fixes inside the grid's box and adds their cell."""
    return fixes.where(grid.inside("lon", "lat")).withColumn(cell, grid.cell("lon", "lat"))


FIX_COLUMNS = ["fix_id", "source_file", "taxi_id", "trip_id", "ts", "received_at", "lon", "lat"]


def lagged_cells(
    fixes: DataFrame, grid: Grid, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, deduplicated: bool = False
) -> DataFrame:
    """``fix_id, snapshot, taxi_id, trip_id, ts, cell, lagged_cell`` for every kept fix.

    Deduplicates by ``fix_id`` (earliest ``received_at``, then smallest
    ``source_file``; see ``earliest_copy``) unless ``deduplicated``, drops
    fixes outside the box or without coordinates, then takes the previous cell
    along each trajectory.
    """
    kept = fixes if deduplicated else earliest_copy(fixes.select(*FIX_COLUMNS))
    snapped = snap_fixes(kept, grid).select(
        "fix_id", F.col("source_file").alias("snapshot"), "taxi_id", "trip_id", "ts", "cell"
    )
    return lag_along(snapped, TRAJECTORY, "cell", "lagged_cell", bucket_seconds=bucket_seconds)


def trajectory_edges(
    fixes: DataFrame, grid: Grid, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """``snapshot, src, dst, edge_id``: one edge per fix with a preceding fix.

    Edges point from a fix's cell to the previous fix's cell, against travel,
    as in the position files.  Loops stay.
    """
    lagged = lagged_cells(fixes, grid, bucket_seconds)
    return lagged.where(F.col("lagged_cell").isNotNull()).select(
        "snapshot", F.col("cell").alias("src"), F.col("lagged_cell").alias("dst"), F.col("fix_id").alias("edge_id")
    )
