"""Tuple text of stored results: ``(vertex,score)`` and ``Edge(src,dst,attr)``.

Numbers are printed the way the JVM prints them (``0.0``, ``1.0E-5``, ``NaN``)
because that is what a cast of a double to string gives in Spark, and parsed
back with the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JVM-printed double, or a plain decimal integer (counts and labels).
JVM_DOUBLE_PATTERN = r"^-?([0-9]+(\.[0-9]+)?([eE]-?[0-9]+)?|NaN|Infinity)\z"
VERTEX_PATTERN = r"^-?[0-9]+\z"


def vertex_tuple(vertex: Column, value: Column) -> Column:
    """``(vertex,value)`` text."""
    return F.concat(F.lit("("), vertex.cast("string"), F.lit(","), value.cast("string"), F.lit(")"))


def edge_tuple(src: Column, dst: Column, attr: Column) -> Column:
    """``Edge(src,dst,attr)`` text."""
    return F.concat(
        F.lit("Edge("), src.cast("string"), F.lit(","), dst.cast("string"), F.lit(","), attr.cast("string"), F.lit(")")
    )


def parse_vertex_tuple(line: Column) -> Column:
    """Struct ``(vertex BIGINT, score DOUBLE)`` of a ``(vertex,score)`` line, null when it does not parse.

    Every parenthesis is removed first; exactly two comma-separated fields must remain.
    """
    fields = F.split(F.translate(line, "()", ""), ",", -1)
    v, s = F.get(fields, 0), F.get(fields, 1)
    ok = (
        (F.size(fields) == 2)
        & v.rlike(VERTEX_PATTERN)
        & v.try_cast("bigint").isNotNull()
        & s.rlike(JVM_DOUBLE_PATTERN)
        & s.try_cast("double").isNotNull()
    )
    return F.when(ok, F.struct(v.try_cast("bigint").alias("vertex"), s.try_cast("double").alias("score")))
