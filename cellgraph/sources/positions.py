"""Position files: strict parsing, quarantine of bad lines, per-file checks.

A position line holds 16 comma-separated fields with no header and no
quoting.  Fields after the 16th are ignored.  A line is valid when every
numeric field parses strictly (see ``functions.numbers``); text fields are
kept verbatim.  Parsing is one projection over the lines, so it runs inside
whole-stage code generation and partitions like the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellgraph.functions.numbers import SAFE_FIELDS, valid_double, valid_int, valid_long

# The 16 fields of a position line, in file order: (name in the file, column, type).
POSITION_FIELDS = [
    ("ID", "id", "bigint"),
    ("Daily_Sample_ID", "daily_sample_id", "bigint"),
    ("Taxi_ID", "taxi_id", "bigint"),
    ("Timestamp", "timestamp", "string"),
    ("Lon", "lon", "double"),
    ("Lat", "lat", "double"),
    ("V6", "v6", "string"),
    ("Speed", "speed", "double"),
    ("Orientation", "orientation", "double"),
    ("Timestamp2", "timestamp2", "string"),
    ("V10", "v10", "string"),
    ("Distrit", "district", "int"),
    ("V12", "v12", "string"),
    ("Vertex", "vertex", "bigint"),
    ("Trip_ID", "trip_id", "string"),
    ("Lagged_Vertex", "lagged_vertex", "bigint"),
]
N_FIELDS = len(POSITION_FIELDS)

_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType()}

POSITION_SCHEMA = T.StructType(
    [T.StructField("snapshot", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(col, _TYPES[typ]) for _, col, typ in POSITION_FIELDS]
)

# Nearly all valid lines match this as a whole, so that their fields need no checks one by one.
SAFE_LINE = "^" + ",".join(SAFE_FIELDS[typ] for _, _, typ in POSITION_FIELDS) + r"(?:,|\z)"

_CHECKS = {"bigint": valid_long, "int": valid_int, "double": valid_double}


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _field_checks(fields: Column) -> list[tuple[str, Column]]:
    """(file name, validity) of every numeric field, in file order."""
    out = []
    for i, (name, _, typ) in enumerate(POSITION_FIELDS):
        if typ in _CHECKS:
            out.append((name, _CHECKS[typ](F.get(fields, i))))
    return out


def with_validity(lines: DataFrame) -> DataFrame:
    """Adds ``_fields`` (the split line), ``n_fields``, ``reason`` and ``field``.

    ``reason`` is null for a valid line, ``too_few_fields`` for fewer than 16
    fields (a blank line is one field) and ``bad_number`` otherwise; ``field``
    names the first numeric field that fails.
    """
    safe = F.col("line").rlike(SAFE_LINE)
    df = lines.withColumn("_fields", _fields(F.col("line")))
    checks = _field_checks(F.col("_fields"))
    first_bad = F.coalesce(*[F.when(~ok, F.lit(name)) for name, ok in checks])
    enough = F.size("_fields") >= N_FIELDS
    return df.withColumns(
        {
            "n_fields": F.size("_fields"),
            "field": F.when(safe, F.lit(None)).when(enough, first_bad),
            "reason": F.when(safe, F.lit(None)).when(~enough, F.lit("too_few_fields")).when(first_bad.isNotNull(), F.lit("bad_number")),
        }
    )


def parse_positions(lines: DataFrame) -> DataFrame:
    """Typed position records of the valid lines (``POSITION_SCHEMA``).

    ``lines`` has ``file_name, line_no, line``.  Repeated lines give repeated
    records with their own ``line_no``.
    """
    df = with_validity(lines).where(F.col("reason").isNull())
    typed = [
        (F.get(F.col("_fields"), i) if typ == "string" else F.get(F.col("_fields"), i).try_cast(typ)).alias(col)
        for i, (_, col, typ) in enumerate(POSITION_FIELDS)
    ]
    return df.select(F.col("file_name").alias("snapshot"), "line_no", *typed)


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every line validated once: ``snapshot, line_no, reason, field, line, id, vertex, lagged_vertex``.

    An invalid line has its ``reason`` and its text, a valid one the values that make an edge.
    """
    df, at = with_validity(lines), [col for _, col, _ in POSITION_FIELDS]
    values = [F.get("_fields", F.lit(at.index(name))).try_cast("bigint").alias(name) for name in ("id", "vertex", "lagged_vertex")]
    text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return df.select(F.col("file_name").alias("snapshot"), "line_no", "reason", "field", text, *values)


def position_errors(lines: DataFrame) -> DataFrame:
    """Quarantine rows: ``snapshot, line_no, reason, field, line`` of every invalid line."""
    return (
        with_validity(lines)
        .where(F.col("reason").isNotNull())
        .select(F.col("file_name").alias("snapshot"), "line_no", "reason", "field", "line")
    )


def strict_check(lines: DataFrame) -> DataFrame:
    """Per file: line counts and the first line a strict run would stop at.

    One aggregation with partial aggregation on the map side, so a large file
    costs one row per partition in the shuffle.
    """
    df = with_validity(lines).select("file_name", "line_no", F.col("reason").isNull().alias("ok"))
    return (
        df.groupBy(F.col("file_name").alias("snapshot"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("ok"), 1)).alias("n_valid"),
            F.count(F.when(~F.col("ok"), 1)).alias("n_invalid"),
            F.min(F.when(~F.col("ok"), F.col("line_no"))).alias("first_invalid_line_no"),
        )
        .withColumn("fails", F.col("n_invalid") > 0)
    )


def list_snapshots(lines: DataFrame) -> DataFrame:
    """``snapshot, ordinal``: every file name, ranked in byte-wise name order.

    The distinct file names are few (one per file), so ranking them in one
    window is cheap; the distinct itself aggregates partially per partition.
    """
    names = lines.select(F.col("file_name").alias("snapshot")).distinct()
    return names.withColumn("ordinal", F.row_number().over(_by_name()).cast("int"))


def _by_name():
    from pyspark.sql import Window

    return Window.orderBy(F.col("snapshot").asc())


def first_snapshots(lines: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` file names in listing order (all when ``n`` is None)."""
    ranked = list_snapshots(lines)
    return ranked if n is None else ranked.where(F.col("ordinal") <= n)
