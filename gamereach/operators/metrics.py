"""Regression and classification evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gamereach.functions.columns import quote_identifiers, quote_identifier

_R2 = "if(label_variance = 0, double(mse = 0), 1 - mse / label_variance)"


def regression_metrics(
    scored_df: DataFrame,
    label_col: str,
    score_col: str = "score",
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute regression metrics for each group.

    The metrics are ``n_eval``, ``mean_label``, ``label_variance``, ``mean_score``, ``mse`` and
    ``r2``. For constant labels, R-squared is 1 if the predictions are perfect and 0 otherwise.

    Args:
        also: Additional aggregates to compute in the same pass.
    """
    label_col = quote_identifier(label_col)
    score_col = quote_identifier(score_col)
    return (
        scored_df.groupBy(quote_identifiers(by))
        .agg(
            expr(f"count({label_col}) AS n_eval"),
            expr(f"avg({label_col}) AS mean_label"),
            expr(f"var_pop({label_col}) AS label_variance"),
            expr(f"avg({score_col}) AS mean_score"),
            expr(f"avg(pow({label_col} - {score_col}, 2)) AS mse"),
            *also,
        )
        .withColumn("r2", expr(_R2))
    )


def confusion_matrix(
    scored_df: DataFrame, actual_col: str, predicted_col: str, n_classes: int
) -> DataFrame:
    """Count ``n_games`` for every pair of actual and predicted class indices.

    Includes pairs with a zero count. ``n_actual`` is the total for each actual class.
    """
    class_pairs_df = scored_df.sparkSession.range(0, n_classes**2, 1, 1).selectExpr(
        f"id div {n_classes} AS {quote_identifier(actual_col)}",
        f"id % {n_classes} AS {quote_identifier(predicted_col)}",
    )
    counts_df = scored_df.groupBy(
        quote_identifier(actual_col), quote_identifier(predicted_col)
    ).agg(expr("count(*) AS n_games"))
    return (
        class_pairs_df.join(counts_df, [actual_col, predicted_col], "left")
        .fillna({"n_games": 0})
        .withColumn(
            "n_actual",
            F.sum("n_games").over(Window.partitionBy(quote_identifier(actual_col))),
        )
    )
