"""Data profiling queries for the catalog and the crawl feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamereach.catalog import GAMES
from gamereach.operators import profile, sketches
from gamereach.sources.tables import read_table

PREVIEW_ROWS = 5


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model columns of the first five games, ordered by key."""
    games = read_table(spark, data_dir, "games").selectExpr(
        GAMES.key, *GAMES.model_columns
    )
    return games.orderBy(GAMES.key).limit(PREVIEW_ROWS)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog column's data type and its counts of present and missing values."""
    return profile.profile_columns(read_table(spark, data_dir, "games"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per model column, ranked by descending missing percentage."""
    games = read_table(spark, data_dir, "games")
    return profile.profile_missing_values(games.selectExpr(*GAMES.model_columns))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles of each measure."""
    return profile.summarize_columns(
        read_table(spark, data_dir, "games"), GAMES.measures
    )


def class_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and missing counts for each measure by ownership class."""
    games = read_table(spark, data_dir, "games")
    return profile.profile_by_class(games, GAMES.measures, GAMES.target)


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the crawl feed's measures by ownership class."""
    crawls = read_table(spark, data_dir, "game_updates").dropna(subset=[GAMES.target])
    return sketches.approx_quartiles(crawls, GAMES.measures, [GAMES.target])


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and vocabulary sizes, which indicate the encoded feature count."""
    return sketches.approx_cardinalities(
        read_table(spark, data_dir, "games"), GAMES.lists
    )


def approx_mode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mode of each list column without counting every distinct string."""
    return sketches.approx_modes(read_table(spark, data_dir, "games"), GAMES.lists)
