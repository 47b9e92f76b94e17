"""Missing value imputation: exact medians for numeric columns and modes for all others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from gamereach.functions.columns import quote_identifier, sql_double, sql_number
from gamereach.operators.quantiles import MEDIAN, exact_quantiles
from gamereach.operators.reshape import (
    replace_columns,
    unpivot_numeric,
    unpivot_strings,
)


class FillValues(NamedTuple):
    """Each column's fill value (None if all values are missing) and non-missing count."""

    values: dict[str, Any]
    n_present: dict[str, int]


def _collect_fill_values(stats_df: DataFrame, columns: Sequence[str]) -> FillValues:
    fills = FillValues(dict.fromkeys(columns), dict.fromkeys(columns, 0))
    for name, n_present, value in stats_df.collect():
        fills.values[name], fills.n_present[name] = value, n_present
    return fills


def fit_medians(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute the exact median of each column."""
    if not columns:
        return FillValues({}, {})
    medians_df = exact_quantiles(
        unpivot_numeric(df, columns, "measure"), ["measure"], MEDIAN
    )
    return _collect_fill_values(medians_df, columns)


def fit_modes(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute the mode of each column as a string, choosing the smallest on a tie.

    Uses two plain aggregations because Spark's ``mode`` holds all distinct values in one task.
    """
    modes_df = (
        unpivot_strings(df, columns)
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(F.sum("count"), expr("min(struct(-count AS rarity, value)).value"))
    )
    return _collect_fill_values(modes_df, columns)


def fill_numbers(df: DataFrame, fills: Mapping[str, float | None]) -> DataFrame:
    """Cast the given columns to double and replace nulls and NaN with their fill values."""
    return replace_columns(
        df,
        {
            name: f"coalesce({sql_number(name)}, {sql_double(fill)})"
            for name, fill in fills.items()
        },
    )


def fill_values(df: DataFrame, fills: Mapping[str, str | None]) -> DataFrame:
    """Replace nulls with string fill values, cast to each column's existing type."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: coalesce(quote_identifier(name), lit(fill).cast(dtypes[name]))
            for name, fill in fills.items()
        }
    )
