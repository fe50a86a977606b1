"""The nearest place of each point, with exact distances.

Points and places lie on a plane in whole units.  The plane is cut into square tiles, and a
point is compared with the places in its own tile and the eight around it.  If the nearest
of these is no farther than a tile's side, it is the nearest of all.  Points without
such a place go on to the next round, with tiles four times as wide.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgraph.functions.grid import floor_div
from cellgraph.operators.iterate import union_all
from cellgraph.session import Workspace

WIDER = 4


def _square(c: Column) -> Column:
    return c.cast("decimal(19,0)") * c.cast("decimal(19,0)")


def _tile(c: str, side: int, shift: Column | int = 0) -> Column:
    return floor_div(F.col(c), F.lit(side)) + shift


def nearest_places(points: DataFrame, places: DataFrame, side: int) -> DataFrame:
    """``(x, y, vertex, squared)``: for each distinct point the nearest place and its squared distance.

    ``points`` has ``x, y``, ``places`` has ``vertex, x, y``, all whole numbers under 2^53 in size.  Equal distances go
    to the smaller ``vertex``.  ``side`` is the width of the first tiles, at best near the usual
    distance.  Without places there are no rows.
    """
    work = Workspace(points.sparkSession, "nearest")
    spots = work.keep(places.select("vertex", F.col("x").alias("px"), F.col("y").alias("py")).distinct(), "places")
    left, found = work.keep(points.select("x", "y").distinct(), "points-0"), []
    while not left.isEmpty() and not spots.isEmpty():
        around = [F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias(name) for name in ("dx", "dy")]
        near = left.select("x", "y", around[0]).select("*", around[1])
        near = near.select("x", "y", _tile("x", side, F.col("dx")).alias("tx"), _tile("y", side, F.col("dy")).alias("ty"))
        pairs = near.join(spots.withColumns({"tx": _tile("px", side), "ty": _tile("py", side)}), ["tx", "ty"])
        squared = _square(F.col("px") - F.col("x")) + _square(F.col("py") - F.col("y"))
        best = pairs.groupBy("x", "y").agg(F.min(F.struct(squared.alias("squared"), "vertex")).alias("best")).select("x", "y", "best.vertex", "best.squared")
        sure = work.keep(best.where(F.col("squared") <= F.lit(Decimal(side**2))), f"found-{len(found)}")
        found.append(sure)
        left = work.keep(left.join(sure, ["x", "y"], "left_anti"), f"points-{len(found)}")
        side *= WIDER
    if not found:
        return points.select("x", "y", F.lit(0).cast("bigint").alias("vertex"), F.lit(0).cast("decimal(38,0)").alias("squared")).limit(0)
    return union_all(found)
