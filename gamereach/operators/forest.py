"""Deterministic training of MLlib random forest models.

Input rows must have a ``features`` vector column. A fitted forest writes predictions to ``score``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from gamereach.functions.columns import quote_identifier
from gamereach.operators.landmarks import landmarks_for
from gamereach.operators.sparse_forest import Forest, Learner, fit_sparse_forest
from gamereach.runtime import MAX_CONCURRENT_STEPS

# Per-task memory limit for the histograms of the nodes being split in one pass.
HISTOGRAM_MEGABYTES = 64
# Shuffling and merging one task's histograms costs about as much as aggregating this many rows.
HISTOGRAM_COST_IN_ROWS = 256
# Maximum size of a partition's working copy during a fit.
PARTITION_BYTES = 256 * 1024 * 1024
# Cluster-wide memory budget for concurrent fits. Defaults to PARTITION_BYTES per core.
FIT_MEMORY_CONF_KEY = "spark.gamereach.fitBytes"
# MLlib's estimator stores and scans every feature of every row, including zeros. Above this many
# values (rows times features), the trees are trained on the sparse entries instead.
DENSE_FIT_CONF_KEY = "spark.gamereach.denseFitValues"
DEFAULT_DENSE_VALUES = 10_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Trees use bootstrap samples and may split on any feature.

    Attributes:
        max_depth: Each level costs a pass over the rows and doubles the number of histograms.
        max_bins: The number of candidate thresholds per feature. Long-tailed features need many.
    """

    n_trees: int = 100
    max_depth: int = 6
    max_bins: int = 64
    seed: int = 42

    def row_bytes(self, width: int) -> int:
        """Estimate training memory per row: one int per feature, even if sparse, and per tree."""
        return 4 * (width + self.n_trees) + 96

    def as_params(self) -> dict:
        return {
            "numTrees": self.n_trees,
            "maxDepth": self.max_depth,
            "maxBins": self.max_bins,
            "seed": self.seed,
            "bootstrap": True,
            "featureSubsetStrategy": "all",
            "maxMemoryInMB": HISTOGRAM_MEGABYTES,
            "predictionCol": "score",
        }


def choose_partition_count(n_rows: int, row_bytes: int, n_fits: int = 1) -> int:
    """Choose the number of training partitions when ``n_fits`` fits run concurrently.

    More partitions shorten each task but add histograms to merge, so the optimum is near a square
    root. Powers of two fill typical core counts without a partial last wave of tasks. The count is
    always large enough to keep each partition within ``PARTITION_BYTES``.
    """
    optimal_count = max(1, math.isqrt(n_rows // (HISTOGRAM_COST_IN_ROWS * n_fits)))
    return max(
        2 ** (optimal_count.bit_length() - 1),
        math.ceil(n_rows * row_bytes / PARTITION_BYTES),
    )


def _max_dense_rows(spark: SparkSession, width: int) -> int:
    return int(spark.conf.get(DENSE_FIT_CONF_KEY, str(DEFAULT_DENSE_VALUES))) // max(
        width, 1
    )


def max_concurrent_fits(
    spark: SparkSession, n_rows: int, width: int, settings: ForestSettings
) -> int:
    """Return how many fits of up to ``n_rows`` rows can run at once. Only dense fits cache rows."""
    bytes_per_fit = min(n_rows, _max_dense_rows(spark, width)) * settings.row_bytes(
        width
    )
    default_budget = PARTITION_BYTES * spark.sparkContext.defaultParallelism
    budget_bytes = int(spark.conf.get(FIT_MEMORY_CONF_KEY, str(default_budget)))
    return min(max(budget_bytes // max(bytes_per_fit, 1), 1), MAX_CONCURRENT_STEPS)


def repartition_deterministically(
    rows: DataFrame, key: str, label: str, n_partitions: int
) -> DataFrame:
    """Repartition and sort rows so that their placement depends only on key and label.

    Sampling is done per partition, so this is needed for a seed to reproduce the same forest
    across file layouts and clusters. Sorting by label improves CPU cache locality: rows with the
    same label tend to reach the same nodes and update the same histograms.
    """
    key = quote_identifier(key)
    label = quote_identifier(label)
    return rows.repartition(n_partitions, key).sortWithinPartitions(label, key)


def _fit(estimator: Learner, rows: DataFrame, n_classes: int, n_fits: int) -> Forest:
    """Fit a forest, adding landmark rows if needed. No leaf may contain only landmarks."""
    n_rows = rows.count()
    label = estimator.getLabelCol()
    landmarks_df = landmarks_for(rows, n_rows, estimator.getMaxBins())
    width = rows.schema["features"].metadata["ml_attr"]["num_attrs"]
    if n_rows > _max_dense_rows(rows.sparkSession, width):
        # Copying the estimator triggers MLlib's parameter validation.
        return fit_sparse_forest(
            estimator.copy(), rows, n_rows, landmarks_df, n_classes, n_fits
        )
    if landmarks_df is not None:
        weighted_df = rows.select(
            "features", quote_identifier(label), lit(1.0).alias("row_weight")
        )
        rows = weighted_df.unionByName(
            landmarks_df.withColumns({label: lit(0), "row_weight": lit(0.0)})
        )
        estimator.setWeightCol("row_weight").setMinWeightFractionPerNode(0.5 / n_rows)
    if n_classes:
        rows = rows.withMetadata(
            label, {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
        )
    return estimator.fit(rows)


def fit_regressor(
    rows: DataFrame, label: str, settings: ForestSettings, n_fits: int = 1
) -> RandomForestRegressionModel:
    """Fit a regressor that minimizes squared error, as one of ``n_fits`` concurrent fits."""
    return _fit(
        RandomForestRegressor(labelCol=label, **settings.as_params()), rows, 0, n_fits
    )


def fit_classifier(
    rows: DataFrame,
    label: str,
    n_classes: int,
    settings: ForestSettings,
    n_fits: int = 1,
) -> RandomForestClassificationModel:
    """Fit a classifier whose ``probability`` output also covers classes absent from ``rows``."""
    estimator = RandomForestClassifier(labelCol=label, **settings.as_params())
    return _fit(estimator, rows, n_classes, n_fits)


def select_vector_slots(rows: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Slice the ``features`` vectors to ``indices``, which must not be empty."""
    width = rows.schema["features"].metadata.get("ml_attr", {}).get("num_attrs")
    if width and list(indices) == list(range(width)):
        return rows
    slicer = VectorSlicer(
        inputCol="all_features", outputCol="features", indices=list(indices)
    )
    return slicer.transform(rows.withColumnRenamed("features", "all_features")).drop(
        "all_features"
    )


def score_by_mean(train_df: DataFrame, test_df: DataFrame, label: str) -> DataFrame:
    """Score every test row with the mean training label, as a baseline without features."""
    (mean,) = train_df.agg(avg(quote_identifier(label))).first()
    return test_df.withColumn("score", lit(mean).cast("double"))


def rank_feature_importances(
    forest: Forest, names: Sequence[str]
) -> list[tuple[str, float]]:
    """Return (name, mean decrease in impurity) pairs, highest first, with ties broken by name."""
    importances = zip(names, forest.featureImportances.toArray().tolist(), strict=True)
    return sorted(importances, key=lambda item: (-item[1], item[0]))
