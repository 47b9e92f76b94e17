"""Tests for streaming jobs with out-of-order micro-batches and restarts."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gamereach.catalog import GAMES
from gamereach.operators.scale import fit_scales
from gamereach.plans import streams_sql
from gamereach.sources import files
from gamereach.sources.running import MergeOnReadTable, merge_by_sum
from gamereach.sources.tables import read_table, stream_parquet
from gamereach.sources.versions import VersionedFolder
from gamereach.streaming import catalog, monitors
from tests import samples
from tests.comparing import assert_matches_sql


@pytest.fixture
def run_in_pieces(spark, tmp_path, configure, monkeypatch):
    """Run a streaming job over an edge-case table in three micro-batches.

    The job is restarted for each batch. If it publishes any tables, the second batch fails
    right after publishing the first one, so the next run retries a partially committed batch.
    """
    configure("spark.sql.shuffle.partitions", "2")
    write_text = files.write_text

    def publish_and_fail(*args):
        write_text(*args)
        raise InterruptedError("stopped on purpose")

    def run(name: str, start_job, publishes: bool = True):
        rows = samples.make_edge_case_tables()[name]
        random.Random(0).shuffle(rows)

        def run_batch(batch_id: int):
            samples.write_table(
                tmp_path / "in" / f"{batch_id}.parquet", name, rows[batch_id::3]
            )
            stream_df = stream_parquet(spark, str(tmp_path / "in"), files_per_batch=1)
            return start_job(stream_df, str(tmp_path / "out")).finish()

        run_batch(0)
        if publishes:
            expected_failure = pytest.raises(
                StreamingQueryException, match="stopped on purpose"
            )
            with monkeypatch.context() as patch, expected_failure:
                patch.setattr(files, "write_text", publish_and_fail)
                run_batch(1)
        else:
            run_batch(1)
        return run_batch(2)

    return run


def test_ingest(spark, run_in_pieces, awkward_dir, tmp_path):
    counts = run_in_pieces("catalog_csv", catalog.ingest_records)
    assert_matches_sql(counts, awkward_dir, streams_sql.STREAM_INGEST_CATALOG)

    tables = catalog.IngestTables.at(spark, str(tmp_path / "out"))
    accepted_df = tables.catalog.read()
    quarantined_df = tables.quarantine.read()
    assert accepted_df.count() == sum(row.n_accepted for row in counts.collect())
    stored_ids = accepted_df.select("record_id").union(
        quarantined_df.select("record_id")
    )
    source_df = read_table(spark, awkward_dir, "catalog_csv").filter("record_no > 0")
    assert sorted(stored_ids.collect()) == sorted(
        source_df.select("record_id").collect()
    )


def test_refresh(run_in_pieces, awkward_dir, awkward_games):
    result = run_in_pieces(
        "game_updates", lambda *args: catalog.refresh(awkward_games, *args)
    )
    assert_matches_sql(result, awkward_dir, streams_sql.STREAM_REFRESH_CATALOG)


def test_daily_null_profile(run_in_pieces, awkward_dir, tmp_path):
    result = run_in_pieces("game_updates", monitors.daily_gaps)
    assert_matches_sql(result, awkward_dir, streams_sql.STREAM_DAILY_NULL_PROFILE)
    assert "RocksDB" in (tmp_path / "out/progress/offsets/0").read_text()


def test_running_anova(run_in_pieces, awkward_dir):
    result = run_in_pieces("game_updates", monitors.running_anova)
    assert_matches_sql(result, awkward_dir, streams_sql.STREAM_ANOVA)


def test_new_tokens(run_in_pieces, awkward_dir, awkward_games):
    baseline_df = samples.FAST_RECIPE.labelled(awkward_games)
    result = run_in_pieces(
        "game_updates",
        lambda df, path: monitors.monitor_new_tokens(df, baseline_df, path),
    )
    assert_matches_sql(result, awkward_dir, streams_sql.STREAM_NEW_TOKENS)


def test_small_batch_writes_only_changed_rows(spark, awkward_games, tmp_path):
    def read_changes(table: str):
        return (
            VersionedFolder(spark, f"{tmp_path}/{table}/changes").current().read("rows")
        )

    crawls = [
        samples.make_crawl(
            n, n, 0, estimated_owners="0-0", price=float(n), tags=f"New {n}"
        )
        for n in range(20)
    ]
    for batch_id, batch in enumerate(
        [crawls, [samples.make_crawl(99, 19, 1, True, tags="New 3")]]
    ):
        samples.write_table(
            tmp_path / "in" / f"{batch_id}.parquet", "game_updates", batch
        )
        stream_df = stream_parquet(spark, str(tmp_path / "in"))
        anova = monitors.running_anova(stream_df, str(tmp_path / "anova"))
        monitors.monitor_new_tokens(
            stream_df, awkward_games, str(tmp_path / "new")
        ).finish()
        price_stats = anova.finish().filter("measure = 'price'").first()
    assert (price_stats.n_games, price_stats.mean_value) == (19, 9)
    assert (
        read_changes("anova/games").count()
        == read_changes("anova/moments").count()
        == 1
    )
    assert [row.token for row in read_changes("new/tokens").collect()] == ["New 3"]


def test_request_drift(run_in_pieces, awkward_dir, awkward_games):
    scales = fit_scales(awkward_games, GAMES.measures)
    result = run_in_pieces(
        "score_requests",
        lambda df, path: monitors.monitor_request_drift(df, scales, path),
    )
    assert_matches_sql(result, awkward_dir, streams_sql.STREAM_REQUEST_DRIFT)


def test_merge_on_read_table_is_unaffected_by_compaction_and_replays(
    spark, tmp_path: Path
):
    def make_df(amount: int):
        return spark.range(2).selectExpr("id", f"{amount}L AS amount")

    table = MergeOnReadTable(spark, str(tmp_path), merge_by_sum("id"), max_changes=2)
    table.start_with(make_df(1000))
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        table.start_with(make_df(-1))
        table.add(batch_id, make_df(2**batch_id))
        assert table.read().first().amount == 999 + 2 ** (batch_id + 1)
        assert (
            table.merge(table.unmerged_before(batch_id)).first().amount
            == 999 + 2**batch_id
        )
    assert len({Path(name).parent for name in table.read().inputFiles()}) <= 3
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        table.add(0, make_df(1))
