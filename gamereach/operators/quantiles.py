"""Exact quantiles for groups of any size.

The input is first aggregated into value counts. Spark's ``percentile`` accepts these, but holds
every distinct value of a group in one task's memory, so it is used only at low cardinality.
Otherwise the counts are range-partitioned, and only slices containing a target rank are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gamereach.functions.columns import quote_identifiers, sql_double
from gamereach.operators.lookup import join_lookup
from gamereach.operators.ordering import (
    add_running_total,
    compute_slice_totals,
    assign_range_slices,
)
from gamereach.runtime import checkpoint, memory_budget

MEDIAN = {"median_value": 0.5}
QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

# Memory ``percentile`` uses per distinct value: the boxed value, its count and the hash map entry.
_BYTES_PER_VALUE = 64


def exact_quantiles(
    values_df: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``n_ranked`` and each named quantile for every group with a non-null ``value``.

    Quantile p of n values is at zero-based rank p(n - 1), with linear interpolation. Group keys
    must not be null.
    """
    group_keys = quote_identifiers(group_cols)
    counts_df = checkpoint(
        values_df.filter("value IS NOT NULL").groupBy(*group_keys, "value").count()
    )
    if counts_df.count() * _BYTES_PER_VALUE > memory_budget(values_df.sparkSession):
        return _quantiles_by_slices(counts_df, group_cols, probabilities)
    return counts_df.groupBy(group_keys).agg(
        expr("sum(count) AS n_ranked"),
        *[
            expr(f"percentile(value, {sql_double(probability)}, count) AS {name}")
            for name, probability in probabilities.items()
        ],
    )


def _quantiles_by_slices(
    counts_df: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    group_keys = quote_identifiers(group_cols)
    sliced_df = assign_range_slices(counts_df, [*group_keys, "value"])
    target_ranks = {
        name: f"({sql_double(probability)} * (in_group - 1))"
        for name, probability in probabilities.items()
    }
    contains_target_rank = " OR ".join(
        f"(ceil({rank}) >= before_slice AND floor({rank}) < before_slice + in_slice)"
        for rank in target_ranks.values()
    )
    target_slices_df = checkpoint(
        compute_slice_totals(sliced_df, group_cols, col("count")).filter(
            contains_target_rank
        )
    )
    slice_numbers = [
        row.slice_no for row in target_slices_df.select("slice_no").distinct().collect()
    ]

    running_count = F.sum("count").over(
        Window.partitionBy("slice_no", *group_keys).orderBy("value")
    )
    ranked_df = (
        sliced_df.filter(col("slice_no").isin(slice_numbers))
        .join(target_slices_df, ["slice_no", *group_cols])
        .withColumn("start", running_count + expr("before_slice - count"))
    )

    def interpolate_quantile(name: str, rank: str) -> Column:
        lower = f"max(value) FILTER (WHERE start <= floor({rank}))"
        upper = f"max(value) FILTER (WHERE start <= ceil({rank}))"
        # Match the arithmetic of ``percentile`` so both code paths give bit-identical results.
        interpolated = f"max(ceil({rank}) - {rank}) * {lower} + max({rank} - floor({rank})) * {upper}"
        return expr(f"if({lower} = {upper}, {lower}, {interpolated}) AS {name}")

    quantiles = [
        interpolate_quantile(name, rank) for name, rank in target_ranks.items()
    ]
    return ranked_df.groupBy(group_keys).agg(
        expr("max(in_group) AS n_ranked"), *quantiles
    )


def evenly_spaced_quantiles(
    values_df: DataFrame, group_cols: Sequence[str], n_steps: int
) -> DataFrame:
    """Return each group's quantile ``value`` for every ``step`` from 0 to ``n_steps``.

    For n values, this is the value at zero-based rank step(n - 1) / n_steps, rounded down.
    """
    group_keys = quote_identifiers(group_cols)
    counts_df = checkpoint(
        values_df.filter("value IS NOT NULL").groupBy(*group_keys, "value").count()
    )
    group_sizes_df = counts_df.groupBy(group_keys).agg(expr("sum(count) AS n_values"))
    ranked_df = add_running_total(
        counts_df, "start", col("count"), ["value"], group_cols
    )
    contains_target_rank = (
        f"step * (n_values - 1) DIV {n_steps} BETWEEN start AND start + count - 1"
    )
    steps_sql = f"explode(filter(sequence(0, {n_steps}), step -> {contains_target_rank})) AS step"
    return join_lookup(
        ranked_df, group_sizes_df, group_cols, "inner", "value"
    ).selectExpr(*group_keys, steps_sql, "value")
