"""Streaming jobs that process all available data in a table and return the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamereach.catalog import GAMES
from gamereach.model.recipe import Recipe
from gamereach.operators.scale import fit_scales
from gamereach.plans.scoring import train_and_save_model
from gamereach.runtime import new_scratch_folder
from gamereach.sources.tables import read_table, stream_table
from gamereach.streaming import catalog, monitors, scoring


def stream_ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, malformed and invalid records in each ingested CSV file."""
    records = stream_table(spark, data_dir, "catalog_csv")
    return catalog.ingest_records(records, new_scratch_folder(spark, "ingest")).finish()


def stream_refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert crawls into the catalog's model columns, handling late data, duplicates and delistings."""
    games = read_table(spark, data_dir, "games")
    crawls = stream_table(spark, data_dir, "game_updates")
    return catalog.refresh(games, crawls, new_scratch_folder(spark, "catalog")).finish()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request exactly once with the saved model."""
    requests = stream_table(spark, data_dir, "score_requests")
    model = train_and_save_model(spark, data_dir)
    job = scoring.score_requests(
        requests, model, new_scratch_folder(spark, "predictions")
    )
    return job.finish().drop("probabilities")


def stream_daily_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in the crawl feed by day."""
    crawls = stream_table(spark, data_dir, "game_updates")
    return monitors.daily_gaps(crawls, new_scratch_folder(spark, "daily-gaps")).finish()


def stream_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaler statistics and ANOVA F-values over the latest crawl of each game."""
    crawls = stream_table(spark, data_dir, "game_updates")
    return monitors.running_anova(crawls, new_scratch_folder(spark, "anova")).finish()


def stream_new_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories, tags and genres in the crawl feed that are not in the training data."""
    games = Recipe().labelled(read_table(spark, data_dir, "games"))
    crawls = stream_table(spark, data_dir, "game_updates")
    return monitors.monitor_new_tokens(
        crawls, games, new_scratch_folder(spark, "new-tokens")
    ).finish()


def stream_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily missing counts and drift from the catalog baseline for each request measure."""
    scales = fit_scales(read_table(spark, data_dir, "games"), GAMES.measures)
    requests = stream_table(spark, data_dir, "score_requests")
    return monitors.monitor_request_drift(
        requests, scales, new_scratch_folder(spark, "drift")
    ).finish()
