"""Tests for incremental catalog refresh and catalog validation."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr
from gamereach.jobs import catalog, features
from gamereach.plans import ingest_sql
from gamereach.sources.tables import read_table
from gamereach.sources.versions import VersionedFolder
from tests.comparing import assert_matches_sql
from tests.samples import FAST_RECIPE, OWNERSHIP_RANGES, csv_line


def scores(scored_df, key: str = "app_id") -> dict:
    return {int(row[key]): row.score for row in scored_df.collect()}


def test_refresh_handles_late_and_replayed_crawls(
    spark, awkward_dir, awkward_games, tmp_path
):
    crawls = read_table(spark, awkward_dir, "game_updates")
    is_late = expr("update_id % 3 = 0")
    for batch_df in (
        crawls.filter(~is_late),
        crawls.filter(is_late),
        crawls.filter(is_late),
    ):
        refreshed = catalog.refresh(awkward_games, batch_df, str(tmp_path))
    assert_matches_sql(refreshed, awkward_dir, ingest_sql.REFRESH_CATALOG)
    assert catalog.open_catalog(spark, str(tmp_path)).count() == refreshed.count()


def test_incremental_refresh_writes_only_updated_games(
    spark, awkward_dir, awkward_games, tmp_path
):
    crawls = read_table(spark, awkward_dir, "game_updates")
    catalog.refresh(awkward_games, crawls.filter("app_id != 7"), str(tmp_path))
    existing_files = set(tmp_path.rglob("*.parquet"))
    catalog.refresh(awkward_games, crawls.filter("app_id = 7"), str(tmp_path))
    written_df = spark.read.parquet(
        *map(str, set(tmp_path.rglob("*.parquet")) - existing_files)
    )
    assert [row.app_id for row in written_df.collect()] == [7]


def test_validation_quarantines_exactly_the_rejected_games(
    spark, awkward_games, tmp_path
):
    rejected = catalog.validate(awkward_games, OWNERSHIP_RANGES, str(tmp_path)).filter(
        "rejected"
    )
    quarantine = VersionedFolder(spark, str(tmp_path)).current().read("quarantine")
    actual, expected = (
        sorted(df.select("app_id").collect()) for df in (quarantine, rejected)
    )
    assert actual == expected != []
