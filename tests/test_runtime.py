"""Tests for scratch data locations and the query plans of the scoring paths."""

from __future__ import annotations

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, transform

from gamereach.catalog import GAMES
from gamereach.jobs.catalog import ingest_records
from gamereach.model import alignment
from gamereach.model.features import INDICATOR, NUMERIC, Feature, FeatureSpace
from gamereach.operators.crawls import (
    get_latest_crawls,
    merge_crawls,
    with_tracking_columns,
)
from gamereach.plans import encoding, monitoring, splits
from gamereach.runtime import run_concurrently, new_scratch_folder, get_shared_folder
from gamereach.sources.feature_csv import FeatureFiles
from gamereach.sources.records import read_records
from gamereach.sources.tables import read_table
from tests.samples import LARGE_DATA_CONF


def session(master: str, checkpoint_dir: str | None) -> Mock:
    """Return a mock SparkSession whose SparkContext has no checkpoint directory set yet."""
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared")
    get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session(master, None))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_folder(spark, "x")
    second = new_scratch_folder(spark, "x")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "quick") == [
        3,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_small_merge_does_not_shuffle_descriptions(
    spark, awkward_dir, awkward_games, plan_of
):
    crawls = read_table(spark, awkward_dir, "game_updates")
    plan = plan_of(merge_crawls(with_tracking_columns(awkward_games), crawls, GAMES))
    assert not re.search(r"\) Exchange\nInput.*about_the_game", plan)


def test_large_merge_uses_single_join_and_matches_small_merge(
    spark, awkward_dir, awkward_games, plan_of, configure
):
    def with_null_keys(df):
        return df.union(
            df.withColumn("app_id", expr("if(app_id % 3 = 0, NULL, app_id)"))
        )

    catalog = with_tracking_columns(with_null_keys(awkward_games))
    crawls = with_null_keys(read_table(spark, awkward_dir, "game_updates"))
    expected = merge_crawls(catalog, crawls, GAMES).collect()
    for name, value in LARGE_DATA_CONF.items():
        configure(name, value)
    merged_df = merge_crawls(catalog, crawls, GAMES)
    assert len(re.findall(r"\(\d+\) \w+Join", plan_of(merged_df))) == 1
    assert sorted(map(repr, merged_df.collect())) == sorted(map(repr, expected))


def test_crawls_are_partially_deduplicated_before_shuffle(spark, awkward_dir, plan_of):
    crawls = read_table(spark, awkward_dir, "game_updates")
    assert "row_number(), 1, Partial" in plan_of(
        get_latest_crawls(crawls, "app_id", ["tags"])
    )


def test_scans_push_down_filters_and_prune_columns(spark, awkward_dir, plan_of):
    plan = plan_of(splits.train_test_split(spark, awkward_dir))
    assert "PushedFilters: [IsNotNull(estimated_owners)]" in plan
    assert "ReadSchema: struct<app_id:bigint,estimated_owners:string>" in plan


@pytest.mark.parametrize(
    "query",
    [splits.train_test_split, monitoring.request_outcomes, encoding.token_vocabulary],
)
def test_ordered_queries_avoid_single_partition_and_cross_join(
    spark, awkward_dir, plan_of, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", plan_of(query(spark, awkward_dir))
    )


def test_wide_records_parse_only_nonzero_indicators(spark):
    tags = [Feature(f"Tag_{n}", INDICATOR, "tags") for n in range(4)]
    space = FeatureSpace([*tags, Feature("price", NUMERIC, "price")], {})
    texts = ["Tag_2,other,Tag_1,Tag_0,Tag_1,Tag_3", "1,1,0,true,1"]
    records = spark.createDataFrame(
        [(n, "a.csv", n, text) for n, text in enumerate(texts)],
        "record_id long, file_name string, record_no long, record_text string",
    )
    files = FeatureFiles.of(records, space)
    nonzero_slots = transform(
        alignment.locate_nonzero(col("fields")), alignment.slot_of
    )
    assert files.body.select(nonzero_slots).first()[0] == [0, 2, 4]
    assert files.aligned().first().entries == [(0, 1.0), (2, 1.0), (4, 0.0)]


def test_merged_catalog_does_not_recompute_ranking(
    spark, awkward_dir, awkward_games, plan_of
):
    crawls = read_table(spark, awkward_dir, "game_updates")
    assert "Window" not in plan_of(
        merge_crawls(with_tracking_columns(awkward_games), crawls, GAMES)
    )


def test_single_line_quoted_records_avoid_python_workers(spark, tmp_path, plan_of):
    # The invalid UTF-8 byte is synthetic test data.
    (tmp_path / "a.csv").write_bytes(b'"a,b",c\r\n\r\n"1",x"y\n2,\xff\n')
    records = read_records(spark, str(tmp_path))
    assert "MapInArrow" not in plan_of(records)
    actual = sorted(records.select("record_no", "record_text").collect())
    assert actual == [(0, '"a,b",c'), (1, '"1",x"y'), (2, "2,\ufffd")]


def test_multiline_records_avoid_shuffle_and_fail_if_splits_change(
    spark, tmp_path, plan_of, configure
):
    (tmp_path / "a.csv").write_text('"a\nb",c\n' * 100)
    records = read_records(spark, str(tmp_path))
    assert records.count() == 100 and not re.search(r"\bExchange", plan_of(records))
    configure("spark.sql.files.maxPartitionBytes", "250")
    with pytest.raises(Exception, match="changed while they were being read"):
        records.select("record_text").collect()


def test_counting_defaults_does_not_reparse_numbers(spark, plan_of):
    tags = [Feature(f"Tag_{n}", INDICATOR, "tags") for n in range(3)]
    measures = [Feature(name, NUMERIC, name) for name in ("price", "positive")]
    # Synthetic records: two complete, one with invalid values, one truncated and one badly quoted.
    texts = ["Tag_0,price,Tag_1", "0,0,1", '0.0,"2.5",false', "x,,0", "1", '"1']
    records = spark.createDataFrame(
        [(n, "a.csv", n, text) for n, text in enumerate(texts)],
        "record_id long, file_name string, record_no long, record_text string",
    )
    files = FeatureFiles.of(records, FeatureSpace([*tags, *measures], {}), quoting=True)
    aligned_df = files.aligned(count_defaults=True)
    assert [row.n_defaulted for row in aligned_df.orderBy("record_id").collect()] == [
        2,
        2,
        4,
        4,
        5,
    ]
    assert (
        plan_of(aligned_df).count("RLIKE")
        == plan_of(files.aligned()).count("RLIKE")
        > 0
    )


def test_ingest_limits_codegen_method_size_when_casting_records(
    spark, awkward_dir, tmp_path, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    write = DataFrameWriter.parquet
    limits = []

    def write_spy(*args, **kwargs):
        limits.append(spark.conf.get(conf_key, None))
        write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    ingest_records(read_table(spark, awkward_dir, "catalog_csv"), str(tmp_path))
    assert limits == ["8000", None, None]
