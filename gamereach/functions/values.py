"""Strict parsers for numeric and boolean strings. Invalid input returns null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from gamereach.functions.columns import if_else

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMERIC_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"


def whole_number(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def numeral(text: Column) -> Column:
    """Parse a finite double. A plain cast would also accept ``7d``, ``NaN`` and ``1e999``."""
    number = text.try_cast("double")
    return if_else(text.rlike(NUMERIC_PATTERN) & (F.abs(number) < math.inf), number)


def boolean(text: Column) -> Column:
    """Parse a boolean, accepting only ``true`` or ``false`` (case-insensitive)."""
    return if_else(text.rlike(BOOLEAN_PATTERN), text.try_cast("boolean"))


def feature_number(text: Column) -> Column:
    """Parse a caller-supplied feature value as a double, mapping booleans to 1 and 0."""
    parsed = coalesce(numeral(text), boolean(text).cast("double"))
    # Fast path: nearly all values are 0/1 indicators, so skip regex matching for them.
    return if_else(text == "0", 0.0, if_else(text == "1", 1.0, parsed))
