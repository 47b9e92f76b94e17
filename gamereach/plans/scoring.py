"""Scoring queries. Each trains and saves a model, then uses only the saved artifacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamereach.catalog import GAMES
from gamereach.jobs import exports, scoring
from gamereach.jobs.features import feature_csv_path
from gamereach.jobs.training import fit_model
from gamereach.model import diagnostics
from gamereach.model.popularity import PopularityModel
from gamereach.model.recipe import Recipe
from gamereach.operators.crawls import listed, merge_crawls, with_tracking_columns
from gamereach.runtime import new_scratch_folder, repartition_small_input
from gamereach.sources.feature_csv import TARGET_HEADER
from gamereach.sources.tables import read_table


def train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    """Train the popularity model on the catalog and return the saved model's directory."""
    model_dir = new_scratch_folder(spark, "model")
    fit_model(read_table(spark, data_dir, "games"), model_dir)
    return model_dir


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's top 20 features by importance."""
    return scoring.top_features(spark, train_and_save_model(spark, data_dir))


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial dependence for each numeric feature on the test set."""
    config = Recipe()
    model = PopularityModel.load(spark, train_and_save_model(spark, data_dir))
    games = config.labelled(read_table(spark, data_dir, "games"))
    return diagnostics.partial_dependence(
        model, games, games.filter(~config.split(games).is_train)
    )


def score_new_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ownership class of newly listed games from their raw catalog rows."""
    games = read_table(spark, data_dir, "new_games")
    output_dir = new_scratch_folder(spark, "predictions")
    return scoring.score_games(
        games, train_and_save_model(spark, data_dir), output_dir
    ).drop("probabilities")


def score_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request, including those with incomplete or malformed payloads."""
    requests = read_table(spark, data_dir, "score_requests")
    model_dir = train_and_save_model(spark, data_dir)
    predictions = scoring.score_requests(
        requests, model_dir, new_scratch_folder(spark, "predictions")
    )
    return predictions.drop("probabilities")


def score_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid records in the feature files and quarantine the invalid ones."""
    records = read_table(spark, data_dir, "feature_csv")
    model_dir = train_and_save_model(spark, data_dir)
    output_dir = new_scratch_folder(spark, "predictions")
    return scoring.score_feature_records(
        repartition_small_input(records), model_dir, output_dir
    ).drop("probabilities")


def train_and_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on store exports, then score quoted feature sheets that use the same naming."""
    inputs = [
        repartition_small_input(read_table(spark, data_dir, name))
        for name in ("store_csv", "sheet_csv")
    ]
    output_dirs = [
        new_scratch_folder(spark, purpose) for purpose in ("model", "predictions")
    ]
    return exports.train_and_score_records(*inputs, *output_dirs).drop("probabilities")


def rescore_exported_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's score before saving with the reloaded model's on the exported CSV."""
    key = GAMES.key
    model_dir = new_scratch_folder(spark, "model")
    run = fit_model(read_table(spark, data_dir, "games"), model_dir, export=True)
    trained_scores = run.model.score_vectors(run.data.rows).selectExpr(
        key, "score AS trained_score"
    )
    reloaded_scores = scoring.score_feature_files(
        spark,
        model_dir,
        feature_csv_path(run.version),
        new_scratch_folder(spark, "predictions"),
        already_scaled=True,
        quoting=True,
        carried=[key, TARGET_HEADER],
    ).selectExpr(
        f"bigint({key}) AS {key}",
        f"int({TARGET_HEADER}) AS class_code",
        "score AS reloaded_score",
    )
    comparison = trained_scores.join(reloaded_scores, key, "full")
    return comparison.select(key, "class_code", "trained_score", "reloaded_score")


def rescore_changed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update stored catalog predictions, scoring only games changed by crawls."""
    games = read_table(spark, data_dir, "games")
    crawls = read_table(spark, data_dir, "game_updates")
    model_dir = train_and_save_model(spark, data_dir)
    output_dir = new_scratch_folder(spark, "predictions")
    scoring.update_predictions(games, model_dir, output_dir, run_id="catalog")
    refreshed_games = listed(merge_crawls(with_tracking_columns(games), crawls, GAMES))
    predictions = scoring.update_predictions(
        refreshed_games, model_dir, output_dir, run_id="crawls"
    )
    return predictions.select(
        GAMES.key, "change_kind", "old_score", "score", "predicted_owners"
    )
