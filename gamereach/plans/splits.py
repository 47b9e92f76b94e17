"""Queries for the train/test split, cross-validation folds and baselines for the forest model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gamereach.catalog import GAMES
from gamereach.model.recipe import Recipe
from gamereach.operators.baseline import group_mean_scores
from gamereach.operators.labels import Buckets, decode_score, encode_label, fit_classes
from gamereach.operators.metrics import regression_metrics
from gamereach.operators.reshape import add_missing_groups
from gamereach.operators.split import assign_splits
from gamereach.runtime import run_concurrently
from gamereach.sources.tables import read_table


def _split_games(spark: SparkSession, data_dir: str) -> DataFrame:
    games = Recipe().labelled(read_table(spark, data_dir, "games"))
    return assign_splits(games.select(GAMES.key), GAMES.key)


def _score_by_publisher(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return test games scored by their publisher's training-set mean, and the class list."""
    config = Recipe()
    games = config.labelled(read_table(spark, data_dir, "games"))
    split, classes = run_concurrently(
        spark, lambda: config.split(games), lambda: fit_classes(games, GAMES.target)
    )
    class_code = encode_label(col(GAMES.target), classes).alias("class_code")
    encoded_games = games.select(GAMES.key, "publishers", class_code)
    train = encoded_games.filter(split.is_train)
    test = encoded_games.filter(~split.is_train)
    return (
        group_mean_scores(train, test, GAMES.key, "publishers", "class_code"),
        classes,
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled games 80/20 with exact sizes, using a deterministic shuffle."""
    return _split_games(spark, data_dir).select(GAMES.key, "shuffle_no", "split_name")


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training games to five cross-validation folds with exact sizes."""
    train = _split_games(spark, data_dir).filter("train_no IS NOT NULL")
    return train.select(GAMES.key, "train_no", "fold_no")


def baseline_bucket_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test games by their publisher's mean class code in the training set.

    ``predicted_owners`` decodes the score using the fitted classes. ``listed_owners`` decodes it
    using the ranges' numeric order, to show the effect of confusing the two orderings.
    """
    predictions, classes = _score_by_publisher(spark, data_dir)
    buckets = Buckets.of(read_table(spark, data_dir, "owner_buckets"))
    score = col("group_mean")
    return predictions.select(
        GAMES.key,
        "class_code",
        "n_support",
        score.alias("score"),
        decode_score(score, classes).alias("predicted_owners"),
        buckets.range_of(score).alias("listed_owners"),
    )


def baseline_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test-set MSE and R-squared for the overall-mean and publisher-mean baselines."""
    predictors = ["overall_mean", "publisher_mean"]
    predictions, _ = _score_by_publisher(spark, data_dir)
    scores = predictions.withColumnRenamed("group_mean", "publisher_mean").unpivot(
        "class_code", predictors, "predictor", "score"
    )
    metrics = regression_metrics(scores, "class_code", by=["predictor"])
    return add_missing_groups(metrics, "predictor", predictors).selectExpr(
        "predictor", "coalesce(n_eval, 0) AS n_eval", "mse", "r2"
    )
