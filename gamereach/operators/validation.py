"""Checks for values that training would reject, fail to decode, or silently replace or merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    explode,
    size,
    when,
)

from gamereach.catalog import Layout
from gamereach.functions.columns import bind, quote_identifier
from gamereach.functions.dates import parse_date
from gamereach.functions.tokens import has_padding, split_and_trim
from gamereach.operators.reshape import unpivot_strings

MISSING_TARGET = "missing_target"
UNKNOWN_BUCKET = "unknown_bucket"


def _validate_list(text: Column) -> Column:
    return bind(
        split_and_trim(text),
        lambda tokens: array(
            when(has_padding(text), "padded_token"),
            when(array_contains(tokens, ""), "empty_token"),
            when(size(array_distinct(tokens)) < size(tokens), "repeated_token"),
        ),
    )


def find_validation_errors(
    catalog_df: DataFrame, layout: Layout, known_classes: Sequence[str]
) -> DataFrame:
    """Return one row per game, column and ``problem``, using a single scan and no shuffle."""
    column_name = col("column_name")
    text = col("value")
    target_error = when(text.isNull(), MISSING_TARGET).when(
        ~text.isin(*known_classes), UNKNOWN_BUCKET
    )
    is_invalid_date = text.isNotNull() & parse_date(text, layout.date_forms).isNull()
    errors = (
        when(column_name == layout.target, array(target_error))
        .when(
            column_name.isin(*layout.dates),
            array(when(is_invalid_date, "unreadable_date")),
        )
        .otherwise(_validate_list(text))
    )
    return (
        unpivot_strings(
            catalog_df, [layout.target, *layout.dates, *layout.lists], [layout.key]
        )
        .select(
            quote_identifier(layout.key),
            "column_name",
            explode(array_compact(errors)).alias("problem"),
            text.alias("raw_value"),
        )
        .withColumn("rejected", col("problem") == MISSING_TARGET)
    )
