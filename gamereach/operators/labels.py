"""Encode class labels as integer codes and decode scores back to labels."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get

from gamereach.functions.columns import constant, index_of, quote_identifier
from gamereach.operators.lookup import join_lookup
from gamereach.operators.ordering import add_row_number
from gamereach.runtime import collect_for_model


def _distinct_labels(df: DataFrame, target: str) -> DataFrame:
    return df.select(quote_identifier(target)).dropna().distinct()


def add_class_codes(df: DataFrame, target: str, key: str) -> DataFrame:
    """Add ``class_code``, the label's index among the distinct labels in code point order.

    The classes stay in a DataFrame, so there is no limit on their cardinality.
    """
    indexed_df = add_row_number(_distinct_labels(df, target), "class_code", [target])
    codes_df = indexed_df.withColumn("class_code", col("class_code").cast("int"))
    return join_lookup(df, codes_df, [target], "left", spread_by=key)


def fit_classes(df: DataFrame, target: str) -> list[str]:
    """Collect the sorted class labels to store in a model. A label's index is its code."""
    labels = collect_for_model(_distinct_labels(df, target), f"classes in {target}")
    return sorted(row[0] for row in labels)


def encode_label(label: Column, classes: Sequence[str]) -> Column:
    """Return the label's code, or null if the label is null or not in ``classes``."""
    return index_of(label, classes)


def decode_score(score: Column, classes: Sequence[str]) -> Column:
    """Return the class whose code is the truncated score (1.9 gives class 1), or null if none."""
    return get(constant(list(classes), "array<string>"), score.try_cast("int"))


class Buckets(NamedTuple):
    """Ownership ranges in numeric order, with their bucket numbers."""

    ranges: list[str]
    numbers: list[int]

    @classmethod
    def of(cls, df: DataFrame) -> Buckets:
        """Build the buckets from a DataFrame with ``owners_range`` and ``bucket_no`` columns."""
        buckets_df = df.select("bucket_no", "owners_range")
        rows = sorted(collect_for_model(buckets_df, "ownership ranges"))
        return cls([row.owners_range for row in rows], [row.bucket_no for row in rows])

    def number_of(self, label: Column) -> Column:
        """Return the bucket number of the range matching the label, or null if none."""
        return get(
            constant(self.numbers, "array<bigint>"), index_of(label, self.ranges)
        )

    def range_of(self, score: Column) -> Column:
        """Return the range whose bucket number is the truncated score, or null if none."""
        position = array_position(
            constant(self.numbers, "array<bigint>"), score.try_cast("bigint")
        )
        return decode_score(position - 1, self.ranges)
