"""Strict validation of numeric text fields.

The position files are parsed strictly: a field must look like a number
before it is cast, so ``NA``, ``NaN``, empty fields, padded fields and
exponent notation in integer fields are rejected instead of being read as
null or coerced.  All checks are JVM-side regular expressions and casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optional sign, digits with an optional fraction, an optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Fields of a line that are valid whatever their value: no number of so few digits is out of range.
SAFE_FIELDS = {
    "bigint": "[+-]?[0-9]{1,18}",
    "int": "[+-]?[0-9]{1,9}",
    "double": r"[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?",
    "string": "[^,]*+",
}


def valid_long(field: Column) -> Column:
    """Decimal integer text within the signed 64-bit range."""
    return F.coalesce(field.rlike(INTEGER_PATTERN) & field.try_cast("bigint").isNotNull(), F.lit(False))


def valid_int(field: Column) -> Column:
    """Decimal integer text within the signed 32-bit range."""
    return F.coalesce(field.rlike(INTEGER_PATTERN) & field.try_cast("int").isNotNull(), F.lit(False))


def valid_double(field: Column) -> Column:
    """Decimal number text, optionally with an exponent."""
    return F.coalesce(field.rlike(DECIMAL_PATTERN) & field.try_cast("double").isNotNull(), F.lit(False))
