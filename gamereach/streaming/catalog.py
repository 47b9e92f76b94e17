"""Streaming jobs that ingest and refresh the catalog."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from gamereach.catalog import GAMES, Layout
from gamereach.functions.columns import quote_identifiers
from gamereach.jobs.catalog import latest_crawl_table
from gamereach.operators.crawls import get_latest_crawls, listed, with_tracking_columns
from gamereach.runtime import repartition_small_input
from gamereach.sources.catalog_csv import (
    MALFORMED_REASONS,
    get_valid_records,
    parse_catalog,
)
from gamereach.sources.records import get_rejected_records
from gamereach.sources.running import MergeOnReadTable, merge_by_sum
from gamereach.streaming.runner import StreamJob, start


class IngestTables(NamedTuple):
    """The output tables of :func:`ingest_records`."""

    catalog: MergeOnReadTable
    quarantine: MergeOnReadTable
    file_counts: MergeOnReadTable

    @classmethod
    def at(cls, spark: SparkSession, output: str) -> IngestTables:
        return cls(
            MergeOnReadTable(spark, f"{output}/catalog"),
            MergeOnReadTable(spark, f"{output}/quarantine"),
            MergeOnReadTable(spark, f"{output}/file_counts", merge_by_sum("file_name")),
        )


def _count_outcomes_by_file(records: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count accepted, malformed and invalid records per file. Header-only files get zeros."""
    record_counts = records.groupBy("file_name").agg(
        expr("count_if(record_no != 0) AS n_records")
    )
    rejected_counts = rejected.groupBy("file_name").agg(
        count("*").alias("n_rejected"),
        count_if(col("reason").isin(*MALFORMED_REASONS)).alias("n_malformed"),
    )
    return (
        record_counts.join(rejected_counts, "file_name", "left")
        .fillna(0)
        .selectExpr(
            "file_name",
            "n_records",
            "n_records - n_rejected AS n_accepted",
            "n_malformed",
            "n_rejected - n_malformed AS n_invalid",
        )
    )


def ingest_records(
    records: DataFrame, output: str, layout: Layout = GAMES, every: str | None = None
) -> StreamJob:
    """Append incoming CSV records to a typed or quarantine table, and count them per file."""
    spark = records.sparkSession
    tables = IngestTables.at(spark, output)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_catalog(repartition_small_input(batch), layout).persist()
        try:
            tables.catalog.add(batch_id, get_valid_records(parsed))
            rejected = tables.quarantine.add(batch_id, get_rejected_records(parsed))
        finally:
            parsed.unpersist()
        tables.file_counts.add(batch_id, _count_outcomes_by_file(batch, rejected))

    query = start(spark, records.writeStream.foreachBatch(ingest_batch), output, every)
    return StreamJob(query, tables.file_counts.read)


def refresh(
    catalog: DataFrame,
    crawls: DataFrame,
    output: str,
    layout: Layout = GAMES,
    every: str | None = None,
) -> StreamJob:
    """Upsert a stream of crawls into a stored copy of the catalog's model columns."""
    spark = crawls.sparkSession
    columns = layout.model_columns
    table = latest_crawl_table(spark, f"{output}/catalog", layout.key, columns)
    table.start_with(
        with_tracking_columns(
            catalog.selectExpr(*quote_identifiers([layout.key, *columns]))
        )
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(batch_id, get_latest_crawls(batch, layout.key, columns))

    query = start(spark, crawls.writeStream.foreachBatch(upsert_batch), output, every)
    return StreamJob(query, lambda: read_refreshed(spark, output, layout))


def read_refreshed(
    spark: SparkSession, output: str, layout: Layout = GAMES
) -> DataFrame:
    """Read the listed games from the output of :func:`refresh`, as of its last committed batch."""
    table = latest_crawl_table(
        spark, f"{output}/catalog", layout.key, layout.model_columns
    )
    return listed(table.read())
