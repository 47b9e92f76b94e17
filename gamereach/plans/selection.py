"""Feature selection queries that test for association with the ownership class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from gamereach.catalog import GAMES
from gamereach.functions.dates import date_parts, parse_date
from gamereach.functions.tails import is_significant
from gamereach.functions.tokens import tokens
from gamereach.jobs.features import save_selection
from gamereach.model import selection
from gamereach.model.encoding import Encoder
from gamereach.model.recipe import Recipe
from gamereach.operators.anova import anova
from gamereach.operators.chi_square import chi_square, contingency, value_cells
from gamereach.operators.labels import Buckets
from gamereach.operators.segments import fit_token_tree
from gamereach.runtime import checkpoint, run_concurrently, new_scratch_folder
from gamereach.sources.tables import read_table


def _read_labelled_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return Recipe().labelled(read_table(spark, data_dir, "games"))


def _read_games_with_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the games labelled with a known ownership range and add its ``bucket_no``."""
    buckets = Buckets.of(read_table(spark, data_dir, "owner_buckets"))
    games = read_table(spark, data_dir, "games")
    label = col(GAMES.target)
    return games.filter(label.isin(buckets.ranges)).withColumn(
        "bucket_no", buckets.number_of(label)
    )


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate platform flags and release date parts by class, including zero counts."""
    date_part_cols = date_parts("released_on", "release_date")
    games = _read_labelled_games(spark, data_dir).withColumn(
        "released_on", parse_date(col("release_date"))
    )
    cell_counts = value_cells(
        games.withColumns(date_part_cols),
        [*GAMES.flags, *date_part_cols],
        [GAMES.target],
    )
    return contingency(cell_counts, GAMES.target).withColumnsRenamed(
        {"value": "feature_value", "count": "n_games", "expected": "expected_games"}
    )


def anova_f_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by their ANOVA F-statistic across ownership classes."""
    games = _read_labelled_games(spark, data_dir)
    encoder = Encoder.fit(games, GAMES.with_inputs(GAMES.numeric_sources))
    return selection.anova_report(selection.f_tests(games, encoder))


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each token indicator, platform flag and date part for independence from the class."""
    games = _read_labelled_games(spark, data_dir)
    encoder = Encoder.fit(games, GAMES.with_inputs(GAMES.categorical_sources))
    return selection.chi_square_report(selection.chi_square_tests(games, encoder))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature selection, save the feature lists and return the result for each candidate."""
    games = read_table(spark, data_dir, "games")
    return save_selection(games, new_scratch_folder(spark, "selection"))


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cross-validation rounds that select each feature, to detect chance selections."""
    config = Recipe()
    games = _read_labelled_games(spark, data_dir)
    encoder, split = run_concurrently(
        spark, lambda: Encoder.fit(games, GAMES), lambda: config.split(games)
    )
    return selection.stability(games, encoder, split)


def chi_square_two_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test per tag, comparing hits (20,000+ owners) with the lowest range."""
    games = _read_games_with_buckets(spark, data_dir).withColumn(
        "is_hit", expr("bucket_no >= 1")
    )
    exploded_tags = games.select(
        "is_hit", explode(tokens("tags")).alias("feature"), expr("1 AS value")
    )
    cell_counts = checkpoint(exploded_tags.groupBy(exploded_tags.columns).count())
    tag_counts = cell_counts.groupBy("feature").agg(
        expr("sum(if(is_hit, count, 0)) AS n_hits"),
        expr("sum(if(is_hit, 0, count)) AS n_others"),
    )
    test_results = chi_square(cell_counts, games.groupBy("is_hit").count(), "is_hit")
    return tag_counts.join(test_results, "feature").select(
        expr("feature AS token"),
        "n_hits",
        "n_others",
        "chi2",
        "p_value",
        is_significant(col("p_value")).alias("kept"),
    )


def anova_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ANOVA F-test of each measure across ownership classes, separately per genre."""
    games = _read_labelled_games(spark, data_dir).withColumn(
        "genre", explode(tokens("genres"))
    )
    return anova(games, GAMES.measures, GAMES.target, by=["genre"]).selectExpr(
        "genre",
        "feature AS measure",
        "n_values AS n_games",
        "int(n_parts) AS n_classes",
        "f_value",
        "p_value",
    )


def tag_tree_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a shallow regression tree to find tag combinations associated with more owners."""
    tree = fit_token_tree(
        _read_games_with_buckets(spark, data_dir), tokens("tags"), col("bucket_no")
    )
    return tree.withColumnsRenamed(
        {"mean_label": "mean_bucket_no", "split_token": "split_tag"}
    )
