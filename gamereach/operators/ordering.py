"""Row numbers and running totals over groups too large for one task.

A window function processes each group in a single task. To avoid that, rows are range-partitioned
into *slices* of roughly equal size. Windows run within each slice, and a small table with one row
per slice and group provides the cumulative offset from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, row_number, spark_partition_id

from gamereach.functions.columns import quote_identifiers
from gamereach.runtime import checkpoint, shuffle_partitions


def assign_range_slices(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``slice_no``.

    Every row sorts before all rows of later slices. Range boundaries are sampled, so the result
    is checkpointed to ensure that all consumers and task retries see the same slices.
    """
    partitioned_df = df.repartitionByRange(*order_cols)
    return checkpoint(partitioned_df.withColumn("slice_no", spark_partition_id()))


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition ahead of a window function, using ``slice_no`` as the partition ID.

    Hash partitioning would send several slices to the same task.
    """
    return sliced_df.repartitionById(
        shuffle_partitions(sliced_df.sparkSession), "slice_no"
    )


def compute_slice_totals(
    sliced_df: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Sum ``weight`` for each slice and group.

    Returns the totals for the slice (``in_slice``), the group's preceding slices
    (``before_slice``) and the whole group (``in_group``).
    """
    group_window = Window.partitionBy(quote_identifiers(group_cols)).orderBy("slice_no")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sliced_df.groupBy("slice_no", *quote_identifiers(group_cols))
        .agg(F.sum(weight).alias("in_slice"))
        .withColumns(
            {
                "before_slice": coalesce(
                    F.sum("in_slice").over(preceding_window), lit(0)
                ),
                "in_group": F.sum("in_slice").over(unbounded_window),
            }
        )
    )


def add_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``weight`` within each group, excluding the current row.

    Group keys must not be null.
    """
    sliced_df = assign_range_slices(df, quote_identifiers([*group_cols, *order_cols]))
    slice_keys = ["slice_no", *group_cols]
    slice_window = Window.partitionBy(quote_identifiers(slice_keys)).orderBy(
        quote_identifiers(order_cols)
    )
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        repartition_by_slice(sliced_df)
        .withColumn("before_row", F.sum(weight).over(preceding_window))
        .join(compute_slice_totals(sliced_df, group_cols, weight), slice_keys)
        .withColumn(output_col, expr("before_slice + coalesce(before_row, 0)"))
        .select(quote_identifiers([*df.columns, output_col]))
    )


def add_row_number(
    df: DataFrame,
    output_col: str,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number within each group."""
    return add_running_total(df, output_col, lit(1), order_cols, group_cols)


def add_report_rank(report_df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Add a one-based ``report_rank`` to a small report with one row per source column."""
    return report_df.withColumn(
        "report_rank", row_number().over(Window.orderBy(*order_cols))
    )
