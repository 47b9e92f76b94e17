"""Training configuration and defaults."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from gamereach.catalog import GAMES, Layout
from gamereach.functions.columns import quote_identifier
from gamereach.functions.tails import SIGNIFICANCE
from gamereach.operators.forest import ForestSettings
from gamereach.operators.labels import fit_classes
from gamereach.operators.profile import MAX_MISSING_FRACTION
from gamereach.operators.split import N_FOLDS, SEED, TEST_FRACTION, SplitBoundaries
from gamereach.operators.validation import MISSING_TARGET, UNKNOWN_BUCKET


@dataclass(frozen=True)
class Recipe:
    """Settings for training a model from a catalog.

    Attributes:
        max_missing_share: Columns with a higher fraction of missing values yield no features.
        significance: Features are selected if their p-value is below this threshold.
        split_first: Fit imputation, scaling and feature selection on the training set only. By
            default they use all labelled games, which makes holdout metrics slightly optimistic.
        classes: The class labels in code order; games of other classes are excluded. By default
            all classes are used and encoded in lexicographic order, so ``100000-200000`` comes
            before ``20000-50000``. A regressor performs better with ranges in numeric order.
        classify: Fit a classifier, which also outputs a probability for each class.
    """

    layout: Layout = GAMES
    max_missing_share: float = MAX_MISSING_FRACTION
    significance: float = SIGNIFICANCE
    test_share: float = TEST_FRACTION
    n_folds: int = N_FOLDS
    seed: int = SEED
    split_first: bool = False
    classes: Sequence[str] | None = None
    classify: bool = False
    forest: ForestSettings = ForestSettings()

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must lie strictly between 0 and 1.")
        if self.n_folds < 2:
            raise ValueError("n_folds must be at least 2.")

    def narrowed_to(self, catalog_df: DataFrame) -> Recipe:
        """Return a copy limited to the catalog's input columns. Key and target remain required."""
        available_cols = [
            name for name in self.layout.inputs if name in catalog_df.columns
        ]
        return replace(self, layout=self.layout.with_inputs(available_cols))

    def _is_labelled(self) -> Column:
        target = col(quote_identifier(self.layout.target))
        if self.classes:
            return target.isNotNull() & target.isin(*self.classes)
        return target.isNotNull()

    def labelled(self, catalog_df: DataFrame) -> DataFrame:
        """Return the games that have a valid label for training."""
        return catalog_df.filter(self._is_labelled())

    def unlabelled(self, catalog_df: DataFrame) -> DataFrame:
        """Return the games with a missing or unknown label, adding the exclusion ``reason``."""
        is_missing = isnull(quote_identifier(self.layout.target))
        reason = when(is_missing, MISSING_TARGET).otherwise(UNKNOWN_BUCKET)
        return catalog_df.filter(~self._is_labelled()).withColumn("reason", reason)

    def classes_of(self, games: DataFrame) -> list[str]:
        """Return the class labels ordered by class code."""
        return list(self.classes or fit_classes(games, self.layout.target))

    def split(self, games: DataFrame) -> SplitBoundaries:
        return SplitBoundaries.fit(
            games, self.layout.key, self.test_share, self.n_folds, self.seed
        )
