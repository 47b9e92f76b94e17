"""Queries that ingest, validate and refresh the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamereach.catalog import GAMES
from gamereach.jobs import catalog
from gamereach.operators.labels import Buckets
from gamereach.runtime import new_scratch_folder, repartition_small_input
from gamereach.sources.catalog_csv import parse_fields_by_position, infer_types
from gamereach.sources.tables import read_table


def ingest_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV export into a typed table, one row per game. Bad records are quarantined."""
    records_df = repartition_small_input(read_table(spark, data_dir, "catalog_csv"))
    return catalog.ingest_records(records_df, new_scratch_folder(spark, "ingest"))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from the full export and return it with the supporting counts."""
    records_df = repartition_small_input(read_table(spark, data_dir, "catalog_csv"))
    return infer_types(
        parse_fields_by_position(records_df, len(GAMES.columns)), list(GAMES.columns)
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export using its header names and inferred types. Bad records are quarantined."""
    records_df = repartition_small_input(read_table(spark, data_dir, "catalog_csv"))
    return catalog.scan_records(records_df, new_scratch_folder(spark, "scan"))


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that training would reject, fail to decode, replace or merge."""
    buckets = Buckets.of(read_table(spark, data_dir, "owner_buckets"))
    games_df = read_table(spark, data_dir, "games")
    return catalog.validate(
        games_df, buckets.ranges, new_scratch_folder(spark, "validation")
    )


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog without its descriptive and sparse columns; return each column's role."""
    return catalog.prune(
        read_table(spark, data_dir, "games"), new_scratch_folder(spark, "pruned")
    )


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each game's latest crawl into the catalog and remove delisted games."""
    games_df = read_table(spark, data_dir, "games")
    updates_df = read_table(spark, data_dir, "game_updates")
    return catalog.refresh(games_df, updates_df, new_scratch_folder(spark, "catalog"))
