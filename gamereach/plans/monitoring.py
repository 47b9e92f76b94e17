"""Model monitoring queries for data drift and prediction quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamereach.catalog import GAMES
from gamereach.jobs import monitoring
from gamereach.model.recipe import Recipe
from gamereach.operators.anova import detect_drift
from gamereach.operators.vocabulary import find_unseen_tokens
from gamereach.plans.scoring import train_and_save_model
from gamereach.runtime import new_scratch_folder
from gamereach.sources.tables import read_table


def unseen_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary tokens in new games, a sign that the model needs retraining."""
    labelled_games = Recipe().labelled(read_table(spark, data_dir, "games"))
    return find_unseen_tokens(
        read_table(spark, data_dir, "new_games"), labelled_games, GAMES.lists
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in the measures of new games relative to the catalog."""
    games = read_table(spark, data_dir, "games")
    return detect_drift(games, read_table(spark, data_dir, "new_games"), GAMES.measures)


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each scoring request to the next observed ownership class of its game."""
    requests = read_table(spark, data_dir, "score_requests")
    request_keys = requests.select("request_id", GAMES.key, "requested_at")
    return monitoring.with_outcomes(
        request_keys, read_table(spark, data_dir, "game_updates")
    )


def evaluate_served_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for served predictions against the next observed classes."""
    inputs = [
        read_table(spark, data_dir, name) for name in ("score_requests", "game_updates")
    ]
    model_dir = train_and_save_model(spark, data_dir)
    output_dir = new_scratch_folder(spark, "served")
    return monitoring.evaluate_served(*inputs, model_dir, output_dir)
