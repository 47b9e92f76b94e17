"""Exact data profiling: missing values, column roles and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, when

from gamereach.catalog import NUMERIC_TYPES, Layout
from gamereach.functions.columns import quote_identifiers, constant, quote_identifier
from gamereach.operators.moments import compute_moments
from gamereach.operators.ordering import add_report_rank
from gamereach.operators.quantiles import MEDIAN, QUARTILES, exact_quantiles
from gamereach.operators.reshape import unpivot_numeric, add_missing_groups

MAX_MISSING_FRACTION = 0.5

SUMMARY_STATISTICS = ("mean_value", "sample_std", "min_value", *QUARTILES, "max_value")


def is_too_sparse(n_missing, n_rows, threshold: float = MAX_MISSING_FRACTION):
    """Return whether the missing fraction exceeds ``threshold``. Accepts numbers or Columns."""
    return n_missing > n_rows * threshold


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns(
        {
            name: expr(
                f"if(isnan({quote_identifier(name)}), NULL, {quote_identifier(name)})"
            )
            for name in float_cols
        }
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, and present and missing counts in a single scan."""
    counts_sql = ", ".join(f"count({quote_identifier(name)})" for name in df.columns)
    dtypes_array = constant(df.dtypes, "array<array<string>>")
    return (
        nan_to_null(df)
        .selectExpr("count(*) AS n_rows", f"array({counts_sql}) AS counts")
        .selectExpr("n_rows", "posexplode(counts) AS (column_no, n_present)")
        .withColumn("column", dtypes_array[col("column_no")])
        .selectExpr(
            "column[0] AS column_name",
            "column_no",
            "column[1] AS data_type",
            "n_rows",
            "n_present",
            "n_rows - n_present AS n_missing",
        )
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's missing count and percentage (two decimals), ranked highest first."""
    report_df = profile_columns(df).selectExpr(
        "column_name",
        "n_missing AS missing_count",
        "rint(try_divide(n_missing, n_rows) * 100 * 100) / 100 AS missing_pct",
    )
    return add_report_rank(report_df, desc("missing_pct"), "column_name")


def assign_column_roles(df: DataFrame, layout: Layout) -> DataFrame:
    """Return each column's ``column_role`` and whether it is ``kept`` for modelling."""
    column_name = col("column_name")
    data_type = col("data_type")
    role = (
        when(column_name == layout.key, "key")
        .when(column_name.isin(*layout.descriptive), "descriptive")
        .when(column_name == layout.target, "target")
        .when(is_too_sparse(col("n_missing"), col("n_rows")), "too_sparse")
        .when(data_type.isin(*NUMERIC_TYPES), "numeric")
        .when(data_type == "boolean", "flag")
        .otherwise("categorical")
    )
    return (
        profile_columns(df)
        .select(
            "column_name",
            "column_no",
            "data_type",
            "n_present",
            role.alias("column_role"),
        )
        .withColumn("kept", expr("column_role NOT IN ('descriptive', 'too_sparse')"))
    )


def summarize(values_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of ``value`` per group."""
    quartiles_df = exact_quantiles(values_df, group_cols, QUARTILES)
    return (
        compute_moments(values_df, group_cols)
        .join(quartiles_df, list(group_cols), "left")
        .selectExpr(
            *quote_identifiers(group_cols),
            "n_values",
            "mean AS mean_value",
            "sqrt(try_divide(variance * n_values, n_values - 1)) AS sample_std",
            "low AS min_value",
            *QUARTILES,
            "high AS max_value",
        )
    )


def summarize_columns(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Return the :func:`summarize` statistics with one row per numeric column."""
    summary_df = summarize(unpivot_numeric(df, numeric_cols, "measure"), ["measure"])
    return add_missing_groups(summary_df, "measure", numeric_cols).fillna(
        {"n_values": 0}
    )


def profile_by_class(
    df: DataFrame, numeric_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Compute the missing count, mean, variance and exact median per class and numeric column."""
    values_df = unpivot_numeric(
        df.dropna(subset=[quote_identifier(target_col)]),
        numeric_cols,
        "measure",
        [target_col],
    )
    group_cols = [target_col, "measure"]
    return (
        compute_moments(values_df, group_cols)
        .join(exact_quantiles(values_df, group_cols, MEDIAN), group_cols, "left")
        .selectExpr(
            *quote_identifiers(group_cols),
            "n_rows AS n_games",
            "n_rows - n_values AS n_missing",
            "mean AS mean_value",
            "variance AS population_variance",
            "median_value",
        )
    )
