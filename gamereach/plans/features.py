"""Queries that build model features from the catalog and from scoring inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gamereach.catalog import GAMES
from gamereach.jobs import exports
from gamereach.jobs.features import (
    FeatureTable,
    export_features,
    load_preprocessor,
    save_preprocessor,
)
from gamereach.model.alignment import payload_entries
from gamereach.model.features import FeatureSpace
from gamereach.model.preparation import Preprocessor
from gamereach.model.recipe import Recipe
from gamereach.model.summary import feature_summary
from gamereach.runtime import checkpoint, new_scratch_folder, repartition_small_input
from gamereach.sources.feature_csv import FeatureFiles
from gamereach.sources.records import get_rejected_records
from gamereach.sources.tables import read_table
from gamereach.sources.versions import VersionedFolder


def _fit_feature_space(spark: SparkSession, data_dir: str) -> FeatureSpace:
    return Preprocessor.fit(
        Recipe().labelled(read_table(spark, data_dir, "games"))
    ).space


def export_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned, scaled and selected features as wide CSV; return them in long format."""
    games_df = read_table(spark, data_dir, "games")
    return export_features(games_df, new_scratch_folder(spark, "features")).long_form()


def prepare_store_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long-format feature table directly from store exports, keeping their naming."""
    records_df = repartition_small_input(read_table(spark, data_dir, "store_csv"))
    return exports.prepare_records(
        records_df, new_scratch_folder(spark, "features")
    ).long_form()


def feature_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, completeness and summary statistics of the final feature table."""
    table = FeatureTable.build(read_table(spark, data_dir, "games"))
    return feature_summary(
        checkpoint(table.rows.select("entries")), table.preparation.space
    )


def split_first_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, fitting every step on the training split only to avoid leakage."""
    games_df = read_table(spark, data_dir, "games")
    output_dir = new_scratch_folder(spark, "preparation")
    return save_preprocessor(games_df, output_dir, Recipe(split_first=True)).long_form()


def encode_new_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode newly listed games using a saved preprocessor fitted on the catalog."""
    preprocessor_dir = new_scratch_folder(spark, "preparation")
    save_preprocessor(read_table(spark, data_dir, "games"), preprocessor_dir)
    preprocessor = load_preprocessor(spark, preprocessor_dir)
    features_df = preprocessor.transform(
        repartition_small_input(read_table(spark, data_dir, "new_games"))
    )
    return preprocessor.space.long_form(features_df, GAMES.key)


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align requests to the feature list without scaling, and flag values that defaulted to 0."""
    feature_space = _fit_feature_space(spark, data_dir)
    aligned_df = repartition_small_input(
        read_table(spark, data_dir, "score_requests")
    ).select(
        "request_id", payload_entries(col("payload"), feature_space).alias("entries")
    )
    return feature_space.long_form(
        aligned_df.dropDuplicates(["request_id"]), "request_id"
    ).selectExpr(
        "request_id",
        "feature",
        "coalesce(feature_value, 0) AS feature_value",
        "feature_value IS NULL AS defaulted",
    )


def scale_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align and scale feature files with differing schemas. Bad records are quarantined."""
    feature_space = _fit_feature_space(spark, data_dir)
    aligned_df = FeatureFiles.of(
        repartition_small_input(read_table(spark, data_dir, "feature_csv")),
        feature_space,
    ).aligned()
    with VersionedFolder(
        spark, new_scratch_folder(spark, "feature-files")
    ).publish() as version:
        version.write("quarantine", get_rejected_records(aligned_df))
    return feature_space.long_form(
        aligned_df.select("record_id", "entries"), "record_id"
    )


def feature_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per feature file, how much of the model's input would silently default to 0."""
    records_df = repartition_small_input(read_table(spark, data_dir, "feature_csv"))
    return FeatureFiles.of(records_df, _fit_feature_space(spark, data_dir)).audit()
