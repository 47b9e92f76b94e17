"""Queries that run the cleaning and encoding steps, individually and end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gamereach.catalog import GAMES, LIST_PREFIXES
from gamereach.functions.dates import (
    DATE_FORMATS,
    detect_date_format,
    date_parts,
    parse_date,
)
from gamereach.functions.tokens import pieces, token_count
from gamereach.jobs.features import standardize
from gamereach.model.encoding import Encoder
from gamereach.model.recipe import Recipe
from gamereach.operators.impute import fill_numbers, fill_values, fit_medians, fit_modes
from gamereach.operators.labels import Buckets, add_class_codes
from gamereach.operators.sketches import fill_with_approx_medians
from gamereach.operators.vocabulary import fit_vocabulary, encode_multi_hot
from gamereach.runtime import run_concurrently, new_scratch_folder
from gamereach.sources.tables import read_table


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each game's label as a class code (lexical order) and bucket number (numeric order)."""
    games_df = read_table(spark, data_dir, "games")
    label = col(GAMES.target)
    buckets = Buckets.of(read_table(spark, data_dir, "owner_buckets"))
    return add_class_codes(games_df, GAMES.target, GAMES.key).select(
        GAMES.key, label, "class_code", buckets.number_of(label).alias("bucket_no")
    )


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse release dates in any supported format and extract the year, month and day."""
    raw_date = col("release_date")
    return (
        read_table(spark, data_dir, "games")
        .select(
            GAMES.key,
            detect_date_format(raw_date).alias("date_form"),
            parse_date(raw_date, list(DATE_FORMATS)).alias("released_on"),
        )
        .withColumns(date_parts("released_on", "release_date"))
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with each column's exact median."""
    games_df = read_table(spark, data_dir, "games").selectExpr(
        GAMES.key, *GAMES.measures
    )
    return fill_numbers(games_df, fit_medians(games_df, GAMES.measures).values)


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures in long format, with missing values imputed by approximate medians."""
    return fill_with_approx_medians(
        read_table(spark, data_dir, "games"), GAMES.key, GAMES.measures
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing lists and missing or unparseable release dates with each column's mode."""
    games_df = read_table(spark, data_dir, "games").select(
        GAMES.key, parse_date(col("release_date")).alias("released_on"), *GAMES.lists
    )
    return fill_values(
        games_df, fit_modes(games_df, ["released_on", *GAMES.lists]).values
    )


def split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the five list columns into arrays without trimming, deduplicating or filtering."""
    games_df = read_table(spark, data_dir, "games")
    return games_df.select(
        GAMES.key, *[pieces(name).alias(name) for name in GAMES.lists]
    )


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted vocabulary of all five list columns, with a game count per token."""
    return fit_vocabulary(read_table(spark, data_dir, "games"), LIST_PREFIXES)


def multi_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each game's five list columns as a single sparse multi-hot vector."""
    return encode_multi_hot(
        read_table(spark, data_dir, "games"), GAMES.key, GAMES.lists
    )


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct entries in each game's two language lists."""
    counts = [
        token_count(name).alias(feature.lower())
        for name, feature in GAMES.counted_lists.items()
    ]
    return read_table(spark, data_dir, "games").select(GAMES.key, *counts)


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the measures to zero mean and unit variance, and save the scaler."""
    games_df = read_table(spark, data_dir, "games").selectExpr(
        GAMES.key, *GAMES.measures
    )
    return standardize(games_df, GAMES.measures, new_scratch_folder(spark, "scaler"))


def encode_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate features of the labelled games in long format, imputed but unscaled."""
    games_df = Recipe().labelled(read_table(spark, data_dir, "games"))
    encoder, label_encoded_df = run_concurrently(
        spark,
        lambda: Encoder.fit(games_df, GAMES),
        lambda: add_class_codes(games_df, GAMES.target, GAMES.key),
    )
    features_df = encoder.long_form(label_encoded_df, [GAMES.key, "class_code"])
    return features_df.select(GAMES.key, "feature", "feature_value", "class_code")
