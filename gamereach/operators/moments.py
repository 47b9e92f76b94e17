"""Mergeable counts, means and variances.

A *moments* DataFrame has one row per group: ``n_rows``, ``n_values`` (non-null count), ``mean``,
``variance`` (population), ``low`` and ``high``. A constant group has exactly that constant as its
mean and exactly 0 as its variance, so downstream steps can detect constants without a tolerance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from gamereach.functions.columns import quote_identifiers


def compute_moments(values_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the moments of the ``value`` column for each group."""
    return values_df.groupBy(quote_identifiers(group_cols)).agg(
        expr("count(*) AS n_rows"),
        expr("count(value) AS n_values"),
        expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
        expr("if(min(value) = max(value), 0, var_pop(value)) AS variance"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    )


def merge_moments(moments_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge the moments of a few subgroups, such as classes or folds, into per-group moments.

    Also returns ``n_parts``, the number of subgroups with non-null values, and the sums of squares
    between and within subgroups, ``ss_between`` and ``ss_within``.
    """
    group_window = Window.partitionBy(quote_identifiers(group_cols))
    group_min = F.min("low").over(group_window)
    group_max = F.max("high").over(group_window)
    pooled_mean = F.sum(expr("n_values * mean")).over(group_window) / F.sum(
        "n_values"
    ).over(group_window)
    ss_between = "sum(n_values * pow(mean - centre, 2))"
    ss_within = "sum(n_values * variance)"
    return (
        moments_df.withColumn(
            "centre", when(group_min < group_max, pooled_mean).otherwise(group_min)
        )
        .groupBy(quote_identifiers(group_cols))
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_values) AS n_values"),
            expr("max(centre) AS mean"),
            expr(f"try_divide({ss_between} + {ss_within}, sum(n_values)) AS variance"),
            expr("min(low) AS low"),
            expr("max(high) AS high"),
            expr("count_if(n_values > 0) AS n_parts"),
            expr(f"{ss_between} AS ss_between"),
            expr(f"{ss_within} AS ss_within"),
        )
    )
