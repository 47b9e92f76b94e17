"""Helpers for starting streaming jobs and reading their results."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gamereach.runtime import default_settings
from gamereach.sources.versions import VersionedFolder

# Unbounded deduplication state outgrows the heap, so keep it on disk in RocksDB and checkpoint
# only the changelog to shared storage. Explicit session settings take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(NamedTuple):
    """A started streaming query and a function that reads the current state of its main table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its main table."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the output folder.

    Args:
        every: The trigger interval, such as ``5 minutes``. If unset, the query processes all
            available data and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with default_settings(spark, STATE_DEFAULTS):
        return (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )


def publish_report(report: DataFrame, output: str, batch_id: int) -> None:
    """Publish the report as of a batch as a new version of the output folder."""
    with VersionedFolder(report.sparkSession, output).publish(batch_id + 1) as version:
        version.write("report", report)


def read_report(spark: SparkSession, output: str) -> DataFrame:
    return VersionedFolder(spark, output).current().read("report")


def start_report_stream(
    aggregate: DataFrame, output: str, every: str | None
) -> StreamJob:
    """Start a query that publishes a small streaming aggregate in full after every batch."""
    spark = aggregate.sparkSession

    def publish_batch(totals: DataFrame, batch_id: int) -> None:
        publish_report(totals, output, batch_id)

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(publish_batch)
    return StreamJob(
        start(spark, writer, output, every), lambda: read_report(spark, output)
    )
