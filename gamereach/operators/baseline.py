"""Simple baseline predictors to compare models against."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from gamereach.functions.columns import quote_identifier
from gamereach.operators.lookup import join_lookup
from gamereach.runtime import checkpoint


def group_mean_scores(
    train_df: DataFrame, test_df: DataFrame, key: str, group_col: str, label: str
) -> DataFrame:
    """Score test rows by the mean label of the training rows in the same group.

    Adds ``overall_mean``, ``group_mean`` and ``n_support``, the group's training row count.
    Rows whose group is null or unseen in training fall back to the overall mean.
    """
    agg_exprs = [
        count("*").alias("n_support"),
        F.sum(quote_identifier(label)).alias("label_sum"),
    ]
    group_totals_df = checkpoint(
        train_df.groupBy(quote_identifier(group_col)).agg(*agg_exprs)
    )
    mean_label = group_totals_df.selectExpr("sum(label_sum) / sum(n_support)").first()[
        0
    ]
    overall_mean = lit(mean_label).cast("double")
    return (
        join_lookup(test_df, group_totals_df, [group_col], "left", key)
        .withColumns(
            {
                "overall_mean": overall_mean,
                "group_mean": coalesce(expr("label_sum / n_support"), overall_mean),
                "n_support": expr("coalesce(n_support, 0)"),
            }
        )
        .drop("label_sum")
    )
