"""Contingency tables and Pearson's chi-square test of independence, for all features at once.

Both take *cells* as input: the row ``count`` for each observed combination of ``feature``,
``value`` and class. Token indicators only have cells for value 1, so the cost scales with the
number of token occurrences rather than rows times vocabulary size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from gamereach.functions.columns import quote_identifiers, quote_identifier
from gamereach.functions.tails import chi_square_p_value
from gamereach.operators.reshape import unpivot_columns
from gamereach.operators.vocabulary import (
    TOKEN_KEY,
    explode_token_arrays,
    indicator_name,
)
from gamereach.runtime import checkpoint

# In a 2x2 table, |observed - expected| (the gap) is the same for all four cells,
# so Yates' correction of 0.5 per cell reduces to rescaling the whole statistic.
_WITH_CONTINUITY_CORRECTION = """
    CASE
        WHEN dof = 0 OR (dof = 1 AND gap <= 0.5) THEN 0
        WHEN dof = 1 THEN pearson * pow((gap - 0.5) / gap, 2)
        ELSE pearson
    END
"""


def value_cells(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Compute cell counts for integer or boolean columns. ``id_cols`` must include the label."""
    values_df = unpivot_columns(df, columns, "feature", id_cols, "int").filter(
        "value IS NOT NULL"
    )
    return values_df.groupBy(*quote_identifiers(id_cols), "feature", "value").count()


def token_cells(
    df: DataFrame, prefixes: Mapping[str, str], id_cols: Sequence[str]
) -> DataFrame:
    """Compute cell counts for arrays of distinct tokens. ``id_cols`` must include the label."""
    counts_df = (
        explode_token_arrays(df, list(prefixes), id_cols)
        .groupBy(*quote_identifiers(id_cols), *TOKEN_KEY)
        .count()
    )
    feature = indicator_name(prefixes).alias("feature")
    return counts_df.select(
        *quote_identifiers(id_cols), feature, expr("1 AS value"), "count"
    )


def contingency(cells_df: DataFrame, label: str) -> DataFrame:
    """Build each feature's full contingency table, with empty cells and ``expected`` counts."""
    cells_df = checkpoint(cells_df)
    value_totals_df = cells_df.groupBy("feature", "value").agg(
        expr("sum(count) AS in_value")
    )
    class_totals_df = (
        cells_df.groupBy("feature", quote_identifier(label))
        .agg(expr("sum(count) AS in_class"))
        .withColumn("total", F.sum("in_class").over(Window.partitionBy("feature")))
    )
    return (
        value_totals_df.join(class_totals_df, "feature")
        .join(cells_df, ["feature", "value", label], "left")
        .select(
            "feature",
            "value",
            quote_identifier(label),
            expr("coalesce(count, 0) AS count"),
            expr("double(in_value) * in_class / total AS expected"),
        )
    )


def chi_square(
    cells_df: DataFrame, class_counts_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``chi2``, ``dof`` and ``p_value`` per feature, with Yates' correction if dof is 1.

    Args:
        cells_df: Cell counts per feature, covering all rows or, for an indicator, only value 1.
        class_counts_df: The ``count`` of rows in each class.
        by: Grouping columns present in both inputs. Each group is tested independently.
    """
    group_window = Window.partitionBy(quote_identifiers(by))
    marginals_df = class_counts_df.select(
        *quote_identifiers([*by, label]),
        expr("count AS in_class"),
        F.sum("count").over(group_window).alias("total"),
        count("*").over(group_window).alias("n_classes"),
    )
    feature_keys = [*quote_identifiers(by), "feature"]
    value_total = F.sum("count").over(Window.partitionBy(*feature_keys, "value"))
    # An empty cell contributes its expected count, so a value's empty cells are summed in one step.
    value_stats_df = (
        cells_df.join(marginals_df, [*by, label])
        .repartition(*feature_keys)
        .withColumn("expected", value_total * expr("double(in_class)") / col("total"))
        .groupBy(*feature_keys, "value", "total", "n_classes")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(pow(count - expected, 2) / expected) AS filled_cells"),
            expr("double(sum(count)) * (total - sum(in_class)) / total AS empty_cells"),
            expr("max(abs(count - expected)) AS gap"),
        )
    )
    # An indicator's implicit zeros deviate from their expected counts by as much as its ones do.
    return (
        value_stats_df.groupBy(*feature_keys, "total", "n_classes")
        .agg(
            expr("count(*) AS n_listed"),
            expr("total - sum(n_rows) AS n_zeros"),
            expr("sum(filled_cells + empty_cells) AS listed"),
            expr("max(gap) AS gap"),
        )
        .selectExpr(
            "*",
            "if(n_zeros > 0, listed * total / n_zeros, listed) AS pearson",
            "if(n_zeros > 0, n_listed, n_listed - 1) * (n_classes - 1) AS dof",
        )
        .select(*feature_keys, expr(_WITH_CONTINUITY_CORRECTION).alias("chi2"), "dof")
        .withColumn("p_value", chi_square_p_value(col("chi2"), col("dof")))
    )
