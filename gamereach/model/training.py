"""Preprocessed train/test data for fitting and evaluating random forests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from threading import Semaphore

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, unwrap_udt

from gamereach.functions.columns import quote_identifier
from gamereach.functions.vectors import ENTRIES_TYPE
from gamereach.model.popularity import PopularityModel
from gamereach.model.preparation import Preprocessor
from gamereach.model.recipe import Recipe
from gamereach.operators.forest import (
    Forest,
    ForestSettings,
    repartition_deterministically,
    fit_classifier,
    fit_regressor,
    choose_partition_count,
    max_concurrent_fits,
)
from gamereach.operators.metrics import regression_metrics
from gamereach.operators.split import SplitBoundaries, SplitSizes
from gamereach.runtime import (
    checkpoint,
    run_concurrently,
    create_literal_df,
    repartition_small_input,
)

LABEL = "class_code"

_EVALUATION_SCHEMA = "evaluation string, n_fit bigint, n_eval bigint, n_features int, mse double, r2 double"


class TrainingError(ValueError):
    """Raised when the catalog has too little data to train or evaluate a model."""


def fit_preprocessor_and_split(
    games: DataFrame, config: Recipe
) -> tuple[Preprocessor, SplitBoundaries]:
    """Fit the preprocessor and compute the split on labelled games, in the configured order."""
    spark = games.sparkSession
    if not config.split_first:
        preprocessor, split = run_concurrently(
            spark, lambda: Preprocessor.fit(games, config), lambda: config.split(games)
        )
        return preprocessor, split
    split, classes = run_concurrently(
        spark, lambda: config.split(games), lambda: config.classes_of(games)
    )
    return Preprocessor.fit(games.filter(split.is_train), config, classes), split


def encode_for_fitting(
    games: DataFrame,
    n_games: int,
    preprocessor: Preprocessor,
    settings: ForestSettings,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode, repartition and checkpoint labelled games for training.

    The result has ``class_code``, ``entries`` and ``features``. Encoding runs at the input's
    parallelism, before repartitioning for the fit. Entries take more than twice the space of a
    vector, so only their unrounded values are shuffled and stored alongside it.
    """
    feature_space = preprocessor.space
    encoded_df = feature_space.with_vectors(
        preprocessor.transform_labelled(repartition_small_input(games), keep)
    )
    n_partitions = choose_partition_count(
        n_games, settings.row_bytes(feature_space.width)
    )
    compact_df = encoded_df.withColumn("entries", col("entries.value"))
    checkpointed_df = checkpoint(
        repartition_deterministically(
            compact_df, preprocessor.layout.key, LABEL, n_partitions
        )
    )
    entries = arrays_zip(unwrap_udt("features")["indices"], "entries")
    return checkpointed_df.withColumn("entries", entries.cast(ENTRIES_TYPE))


@dataclass(frozen=True)
class TrainingSet:
    """A catalog's labelled games, encoded once and reused across fits.

    Attributes:
        rows: The key, ``class_code``, ``fold_no`` (null for test games), ``entries``, ``features``.
        fit_permits: Semaphore that limits concurrent fits to stay within the memory budget.
    """

    recipe: Recipe
    preparation: Preprocessor
    sizes: SplitSizes
    rows: DataFrame
    fit_permits: Semaphore

    @classmethod
    def build(
        cls, catalog: DataFrame, config: Recipe = Recipe(), keep: Sequence[str] = ()
    ) -> TrainingSet:
        """Build a training set from a catalog, passing the ``keep`` columns through unchanged."""
        layout = config.layout
        layout.require(catalog, [layout.key, *layout.model_columns])
        games = config.labelled(catalog)
        preprocessor, split = fit_preprocessor_and_split(games, config)
        split_df = games.withColumn("fold_no", split.fold_no)
        n_games = split.sizes.n_rows
        encoded_df = encode_for_fitting(
            split_df, n_games, preprocessor, config.forest, ["fold_no", *keep]
        )
        n_features = preprocessor.space.width
        semaphore = Semaphore(
            max_concurrent_fits(
                catalog.sparkSession, n_games, n_features, config.forest
            )
        )
        return cls(config, preprocessor, split.sizes, encoded_df, semaphore)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("fold_no IS NOT NULL")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("fold_no IS NULL")

    def require_features(self) -> None:
        if not self.preparation.space.width:
            raise TrainingError(
                "No feature passes selection, so there is nothing to fit on."
            )
        if not self.sizes.n_train:
            raise TrainingError("There are no training games.")

    def require_folds(self) -> None:
        if not all(self.sizes.fold_sizes):
            n_train = self.sizes.n_train
            n_folds = self.sizes.n_folds
            raise TrainingError(
                f"{n_train} training games leave one of {n_folds} folds empty."
            )

    def _fit(
        self, rows: DataFrame, settings: ForestSettings | None, n_fits: int = 1
    ) -> Forest:
        self.require_features()
        settings = settings or self.recipe.forest
        with self.fit_permits:
            if self.recipe.classify:
                return fit_classifier(
                    rows, LABEL, len(self.preparation.classes), settings, n_fits
                )
            return fit_regressor(rows, LABEL, settings, n_fits)

    def fit(self, settings: ForestSettings | None = None) -> PopularityModel:
        """Fit a model on all training games, using the configured forest settings by default."""
        return PopularityModel(self.preparation, self._fit(self.train, settings))

    @cached_property
    def _folds(self) -> DataFrame:
        """The training rows, repartitioned and checkpointed for cross-validation."""
        key, sizes = self.recipe.layout.key, self.sizes
        train_df = self.train.select(
            quote_identifier(key), "fold_no", LABEL, "features"
        )
        row_bytes = self.recipe.forest.row_bytes(self.preparation.space.width)
        n_partitions = choose_partition_count(sizes.n_train, row_bytes, sizes.n_folds)
        return checkpoint(
            repartition_deterministically(train_df, key, LABEL, n_partitions)
        )

    def out_of_fold_scores(self, settings: ForestSettings | None = None) -> DataFrame:
        """Score each training row with a forest fitted on the other folds."""
        self.require_folds()
        folds_df = self._folds
        n_folds = self.sizes.n_folds

        def score_fold(fold_no: int) -> DataFrame:
            forest = self._fit(
                folds_df.filter(f"fold_no != {fold_no}"), settings, n_folds
            )
            return forest.transform(folds_df.filter(f"fold_no = {fold_no}"))

        steps = [partial(score_fold, fold_no) for fold_no in range(n_folds)]
        return reduce(
            DataFrame.unionByName, run_concurrently(self.rows.sparkSession, *steps)
        )

    def holdout_figures(self, model: PopularityModel) -> dict:
        """Compute the model's regression metrics on the test set."""
        metrics = regression_metrics(model.forest.transform(self.test), LABEL).first()
        return {
            "evaluation": "holdout",
            "n_fit": self.sizes.n_train,
            **metrics.asDict(),
        }

    def cross_validation_figures(self) -> list[dict]:
        """Return per-fold metrics followed by their unweighted means. Fits one forest per fold."""
        metrics_df = regression_metrics(
            self.out_of_fold_scores(), LABEL, by=["fold_no"]
        )
        fold_metrics = [
            {
                "evaluation": f"fold_{row.fold_no}",
                "n_fit": self.sizes.n_train - row.n_eval,
                **row.asDict(),
            }
            for row in sorted(metrics_df.collect())
        ]
        means = {
            name: sum(fold[name] for fold in fold_metrics) / len(fold_metrics)
            for name in ("mse", "r2")
        }
        return [*fold_metrics, {"evaluation": "cv_mean", **means}]

    def evaluation_report(self, metrics: Sequence[dict]) -> DataFrame:
        rows = [{**row, "n_features": self.preparation.space.width} for row in metrics]
        return create_literal_df(self.rows.sparkSession, rows, _EVALUATION_SCHEMA)
