"""Deterministic train/test splits and folds of exact sizes, based on a seeded shuffle.

Rows are ordered by the MD5 digest of the seed and their key, so for a given seed the order depends
only on the set of keys. Digests are uniformly distributed, so their prefixes form balanced range
partitions (buckets). Per-bucket row counts then give every row's position without a global sort.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    conv,
    expr,
    lit,
    nullif,
    row_number,
    substring,
    when,
)

from gamereach.functions.columns import constant, quote_identifier

SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 5

MIN_BUCKET_DIGITS = 3
# Each bucket is sorted by a single task, so larger tables get more buckets rather than larger ones.
MAX_BUCKET_ROWS = 2_000_000


@dataclass(frozen=True)
class ShuffleOrder:
    """The shuffled row order of a table for a given seed.

    Attributes:
        starts: The start offset of each bucket, followed by the total row count.
        digits: The number of leading hex digits of the digest used as the bucket ID.
    """

    key: str
    seed: int
    starts: tuple[int, ...] = ()
    digits: int = MIN_BUCKET_DIGITS

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, seed: int = SEED, digits: int = MIN_BUCKET_DIGITS
    ) -> ShuffleOrder:
        sizes = dict(df.groupBy(cls(key, seed, digits=digits).bucket).count().collect())
        if sum(sizes.values()) > MAX_BUCKET_ROWS * 16**digits:
            return cls.fit(df, key, seed, digits + 1)
        ordered_sizes = (sizes.get(bucket, 0) for bucket in range(16**digits))
        return cls(key, seed, tuple(accumulate(ordered_sizes, initial=0)), digits)

    @property
    def n_rows(self) -> int:
        return self.starts[-1]

    @property
    def digest(self) -> Column:
        return expr(
            f"md5(concat('{self.seed:d}:', string({quote_identifier(self.key)})))"
        )

    @property
    def bucket(self) -> Column:
        return conv(substring(self.digest, 1, self.digits), 16, 10).cast("int")

    def number(self, df: DataFrame) -> DataFrame:
        """Add ``shuffle_no``, the zero-based position. The input must consist of whole buckets."""
        window = Window.partitionBy(self.bucket).orderBy(
            self.digest, quote_identifier(self.key)
        )
        offset = constant(self.starts, "array<bigint>")[self.bucket]
        return df.withColumn("shuffle_no", offset + row_number().over(window) - 1)

    def rows_at(self, df: DataFrame, positions: list[int]) -> list[tuple[str, Any]]:
        """Collect the ordered (digest, key) pairs at a few positions, sorting only their buckets."""
        buckets = [bisect_right(self.starts, position) - 1 for position in positions]
        candidates_df = self.number(
            df.select(quote_identifier(self.key)).filter(self.bucket.isin(buckets))
        )
        matched_df = candidates_df.filter(col("shuffle_no").isin(positions))
        return sorted(
            map(
                tuple,
                matched_df.select(self.digest, quote_identifier(self.key)).collect(),
            )
        )


@dataclass(frozen=True)
class SplitSizes:
    """Row counts of the splits. In shuffle order, test rows come first, followed by each fold."""

    n_rows: int
    test_share: float = TEST_FRACTION
    n_folds: int = N_FOLDS

    @property
    def n_test(self) -> int:
        """The number of test rows, rounded up."""
        return math.ceil(self.n_rows * Fraction(str(self.test_share)))

    @property
    def n_train(self) -> int:
        return self.n_rows - self.n_test

    @property
    def fold_sizes(self) -> list[int]:
        """Equal fold sizes, with the remainder spread over the first folds."""
        size, remainder = divmod(self.n_train, self.n_folds)
        return [size + (fold_no < remainder) for fold_no in range(self.n_folds)]

    @property
    def fold_starts(self) -> list[int]:
        return list(accumulate(self.fold_sizes[:-1], initial=self.n_test))


def _fold_number(start_reached_flags: list[Column]) -> Column:
    """Return the index of the last fold starting at or before the row, or null for a test row."""
    return nullif(
        sum((flag.cast("int") for flag in start_reached_flags), lit(-1)), lit(-1)
    )


def split_name(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("test")


def assign_splits(
    df: DataFrame,
    key: str,
    test_share: float = TEST_FRACTION,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``shuffle_no`` and ``split_name``, plus ``train_no`` and ``fold_no`` for training rows."""
    shuffle = ShuffleOrder.fit(df, key, seed)
    sizes = SplitSizes(shuffle.n_rows, test_share, n_folds)
    position = col("shuffle_no")
    is_train = position >= sizes.n_test
    return shuffle.number(df).withColumns(
        {
            "split_name": split_name(is_train),
            "train_no": when(is_train, position - sizes.n_test),
            "fold_no": _fold_number([position >= start for start in sizes.fold_starts]),
        }
    )


@dataclass(frozen=True)
class SplitBoundaries:
    """The same splits as :func:`assign_splits`, represented by the first row of each fold.

    Given these boundaries, a row's split and fold can be computed from its key alone, so wide rows
    are assigned without a shuffle or a join.
    """

    shuffle: ShuffleOrder
    sizes: SplitSizes
    first_rows: tuple[tuple[str, Any], ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        test_share: float = TEST_FRACTION,
        n_folds: int = N_FOLDS,
        seed: int = SEED,
    ) -> SplitBoundaries:
        shuffle = ShuffleOrder.fit(df, key, seed)
        sizes = SplitSizes(shuffle.n_rows, test_share, n_folds)
        return cls(shuffle, sizes, tuple(shuffle.rows_at(df, sizes.fold_starts)))

    def _has_reached(self, boundary: tuple[str, Any]) -> Column:
        digest = self.shuffle.digest
        key = col(quote_identifier(self.shuffle.key))
        boundary_digest, boundary_key = boundary
        return (digest > boundary_digest) | (
            (key >= boundary_key) & (digest == boundary_digest)
        )

    @property
    def is_train(self) -> Column:
        return self._has_reached(self.first_rows[0]) if self.first_rows else lit(False)

    @property
    def fold_no(self) -> Column:
        """The fold index of a training row, or null for a test row."""
        return _fold_number(
            [self._has_reached(boundary) for boundary in self.first_rows]
        )
