"""Single-pass, fixed-memory sketches for profiling tables too large to sort or count exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    percentile_approx,
    spark_partition_id,
    when,
)

from gamereach.functions.columns import (
    quote_identifiers,
    constant,
    quote_identifier,
    sql_number,
)
from gamereach.operators.profile import nan_to_null
from gamereach.operators.quantiles import QUARTILES
from gamereach.operators.reshape import (
    unpivot_columns,
    unpivot_numeric,
    unpivot_strings,
    add_missing_groups,
)
from gamereach.operators.vocabulary import explode_tokens

# A quantile's relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 5_000
# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
DISTINCT_PRECISION = 15
# The error in an estimated count is at most 0.03% of the total number of values.
TRACKED_VALUES = 10_000
# Top-k sketches are large, so they are pre-aggregated into this many groups before the final merge.
MERGE_GROUPS = 256


def approx_quartiles(
    df: DataFrame, numeric_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute approximate quartiles and exact count, min and max per group and numeric column."""

    def build_summary(name: str) -> Column:
        value = sql_number(name)
        probabilities = tuple(QUARTILES.values())
        quartiles_sql = (
            f"percentile_approx({value}, array{probabilities}, {QUANTILE_ACCURACY})"
        )
        return expr(
            f"struct(count({value}) AS n, min({value}) AS low, {quartiles_sql} AS quartiles,"
            f" max({value}) AS high) AS {quote_identifier(name)}"
        )

    # Aggregate before unpivoting: above 128 groups, sketches fall back to sort-based aggregation.
    return (
        df.groupBy(quote_identifiers(group_cols))
        .agg(*map(build_summary, numeric_cols))
        .unpivot(
            quote_identifiers(group_cols),
            quote_identifiers(numeric_cols),
            "measure",
            "summary",
        )
        .selectExpr(
            *quote_identifiers(group_cols),
            "measure",
            "summary.n AS n_values",
            "summary.low AS min_value",
            *[
                f"summary.quartiles[{index}] AS {name}"
                for index, name in enumerate(QUARTILES)
            ],
            "summary.high AS max_value",
        )
    )


def fill_with_approx_medians(
    df: DataFrame, key_col: str, numeric_cols: Sequence[str]
) -> DataFrame:
    """Impute missing values with each column's approximate median.

    Returns one row per input row and numeric column, with ``was_missing`` and ``filled_value``.
    """
    values_df = unpivot_numeric(df, numeric_cols, "measure", [key_col])
    medians_df = values_df.groupBy("measure").agg(
        percentile_approx("value", 0.5, QUANTILE_ACCURACY)
    )
    fill_value = constant(dict(medians_df.collect()), "map<string, double>")[
        col("measure")
    ]
    return values_df.select(
        quote_identifier(key_col),
        "measure",
        isnull("value").alias("was_missing"),
        coalesce("value", fill_value).alias("filled_value"),
    )


def approx_cardinalities(df: DataFrame, list_cols: Sequence[str]) -> DataFrame:
    """Return each column's ``n_present`` and approximate distinct value count.

    Columns in ``list_cols`` also get an approximate distinct token count.
    """
    distinct_count_sql = (
        f"hll_sketch_estimate(hll_sketch_agg(value, {DISTINCT_PRECISION}))"
    )
    # Hash the values because the sketch supports few types and would ignore empty strings.
    hashed_df = nan_to_null(df).selectExpr(
        *[
            f"if({name} IS NULL, NULL, xxhash64({name})) AS {name}"
            for name in quote_identifiers(df.columns)
        ]
    )
    value_stats_df = (
        unpivot_columns(hashed_df, df.columns, "column_name", [], "bigint")
        .groupBy("column_name")
        .agg(
            expr("count(value) AS n_present"),
            expr(f"{distinct_count_sql} AS distinct_values"),
        )
    )
    token_stats_df = (
        explode_tokens(df, list_cols)
        .selectExpr("column_name", "xxhash64(token) AS value")
        .groupBy("column_name")
        .agg(expr(f"{distinct_count_sql} AS distinct_tokens"))
    )
    is_list = col("column_name").isin(*list_cols)
    return (
        add_missing_groups(value_stats_df, "column_name", df.columns)
        .join(token_stats_df, "column_name", "left")
        .fillna(0)
        .withColumn("distinct_tokens", when(is_list, col("distinct_tokens")))
    )


def approx_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``n_present``, approximate mode and estimated mode count.

    If no value's frequency exceeds the sketch's error bound, all values are about equally rare,
    and the minimum is returned with a count of 1.
    """
    partial_sketches_df = (
        unpivot_strings(df, columns)
        .filter("value IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            expr("count(*) AS n_present"),
            expr("min(value) AS smallest"),
            expr(f"approx_top_k_accumulate(value, {TRACKED_VALUES}) AS sketch"),
        )
    )
    merged_df = partial_sketches_df.groupBy("column_name").agg(
        expr("sum(n_present) AS n_present"),
        expr("min(smallest) AS smallest"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_VALUES}), 1) AS top"
        ),
    )
    return add_missing_groups(merged_df, "column_name", columns).selectExpr(
        "column_name",
        "coalesce(n_present, 0) AS n_present",
        "coalesce(get(top, 0).item, smallest) AS mode_value",
        "if(smallest IS NULL, NULL, coalesce(get(top, 0).count, 1)) AS estimated_count",
    )
