"""One-way analysis of variance (ANOVA), computed from per-class moments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from gamereach.functions.tails import f_p_value, is_significant
from gamereach.operators.moments import compute_moments, merge_moments
from gamereach.operators.reshape import unpivot_numeric, add_missing_groups
from gamereach.runtime import checkpoint

_F_VALUE = """
    CASE
        WHEN df_between < 1 OR df_within < 1 OR low = high THEN NULL
        WHEN ss_within = 0 THEN double('Infinity')
        ELSE (ss_between / df_between) / (ss_within / df_within)
    END
"""


def f_test(moments_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pool the per-class moments of each group and run an F-test.

    Adds ``df_between``, ``df_within``, ``f_value`` and ``p_value``. The last two are null if the
    values are constant or either degrees-of-freedom count is 0. Values that are constant only
    within each class give an infinite F statistic and a p-value of 0.
    """
    return (
        merge_moments(moments_df, group_cols)
        .selectExpr("*", "n_parts - 1 AS df_between", "n_values - n_parts AS df_within")
        .withColumn("f_value", expr(_F_VALUE))
        .withColumn(
            "p_value", f_p_value(col("f_value"), col("df_between"), col("df_within"))
        )
    )


def class_moments(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Compute moments per ``feature`` in a single scan. ``id_cols`` must include the label."""
    return compute_moments(
        unpivot_numeric(df, columns, "feature", id_cols), [*id_cols, "feature"]
    )


def anova(
    df: DataFrame, columns: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`f_test` on each column against the label, ignoring missing values."""
    return f_test(class_moments(df, columns, [*by, label]), [*by, "feature"])


def detect_drift(
    base_df: DataFrame, new_df: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Compare missing rates and means per column, and flag significant shifts in the mean."""
    values_df = (
        unpivot_numeric(base_df, numeric_cols, "measure")
        .withColumn("is_new", lit(False))
        .unionByName(
            unpivot_numeric(new_df, numeric_cols, "measure").withColumn(
                "is_new", lit(True)
            )
        )
    )
    moments_df = checkpoint(compute_moments(values_df, ["measure", "is_new"]))
    comparison_df = moments_df.groupBy("measure").agg(
        expr(
            "max((n_rows - n_values) / n_rows) FILTER (WHERE NOT is_new) AS base_missing"
        ),
        expr("max((n_rows - n_values) / n_rows) FILTER (WHERE is_new) AS new_missing"),
        expr("max(mean) FILTER (WHERE NOT is_new) AS base_mean"),
        expr("max(mean) FILTER (WHERE is_new) AS new_mean"),
        expr(
            "max(if(variance > 0, sqrt(variance), 1)) FILTER (WHERE NOT is_new) AS deviation"
        ),
    )
    results_df = comparison_df.join(f_test(moments_df, ["measure"]), "measure")
    return add_missing_groups(results_df, "measure", numeric_cols).select(
        "measure",
        "base_missing",
        "new_missing",
        "base_mean",
        "new_mean",
        expr("(new_mean - base_mean) / deviation AS mean_shift"),
        "f_value",
        "p_value",
        is_significant(col("p_value")).alias("drifted"),
    )
