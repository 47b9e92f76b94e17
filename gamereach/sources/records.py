"""Read CSV files into a DataFrame of *records*, the common format for all CSV input.

A record has ``record_id`` (unique, increasing by file and position), ``file_name``, ``record_no``
(0 for the header) and ``record_text``. Keeping the raw text lets jobs parse each file using its own
header and quarantine rejected records.

Spark's CSV reader processes a file with multiline quoted fields in a single task. This reader
splits all files into blocks like any other text input. An initial scan counts the records in each
block, and later scans assign IDs as they read, so the text is neither shuffled nor persisted. The
counts need only one row per block, and Spark already keeps a list of those blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    when,
)

from gamereach.functions.csv import has_malformed_closing_quote, ends_in_quotes
from gamereach.runtime import checkpoint
from gamereach.sources import blocks
from gamereach.workers import Batches, map_to_rows, iter_rows

RECORD_ID_COLUMNS = ["record_id", "file_name", "record_no"]

_BLOCK_KEY = ["file_name", "block", "block_length"]
_BLOCK_SCHEMA = "file_name string, block long, block_length long"
_SPAN_TYPE = "struct<start: long, stop: long, n_texts: long>"
_SUMMARY_TYPE = (
    f"struct<head: {_SPAN_TYPE}, head_effect: int, n_records: long, tail: {_SPAN_TYPE},"
    f" strays: array<{_SPAN_TYPE}>>"
)
_HAS_TEXT = r"line NOT IN ('', '\r')"
_MIN_PARTITIONS_CONF_KEY = "spark.sql.files.minPartitionNum"
_BLOCKS_CHANGED_MESSAGE = (
    "The files, or the settings that split them, changed while they were being read."
)


def read_records(spark: SparkSession, path: str, *, quoting: bool = True) -> DataFrame:
    """Read records from a file, directory or glob pattern, skipping blank lines between records.

    Args:
        quoting: Whether fields may be quoted and span multiple lines. If False, each line is a
            record.
    """
    # Pin the partition count: by default, file splits depend on the number of cores, which
    # changes when an executor is lost.
    if spark.conf.get(_MIN_PARTITIONS_CONF_KEY, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF_KEY, spark.sparkContext.defaultParallelism)
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "_metadata.file_block_length AS block_length",
        "value AS line",
    )
    if not quoting:
        records_df = _build_unquoted_records(lines_df)
    elif lines_df.filter(_opens_quote()).isEmpty():
        # There are no multiline records, so skip reassembling the text in Python workers.
        records_df = _build_unquoted_records(
            lines_df.withColumn("line", make_valid_utf8("line"))
        )
    else:
        records_df = _build_quoted_records(lines_df)
    strip_cr_expr = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    return records_df.selectExpr(*RECORD_ID_COLUMNS, f"{strip_cr_expr} AS record_text")


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the records to quarantine: those with a non-null rejection ``reason``."""
    return validated_df.filter("reason IS NOT NULL").select(
        *RECORD_ID_COLUMNS, "record_text", "reason"
    )


def _opens_quote() -> Column:
    line = col("line")
    return line.contains('"') & ends_in_quotes(line)


def _build_unquoted_records(lines_df: DataFrame) -> DataFrame:
    lines_df = lines_df.filter(_HAS_TEXT).withColumn(
        "line_no", monotonically_increasing_id()
    )
    cumulative_count = F.sum("n_records").over(Window.orderBy(*_BLOCK_KEY))
    block_counts_df = checkpoint(
        lines_df.groupBy(*_BLOCK_KEY)
        .agg(expr("count(*) AS n_records"), expr("min(line_no) AS first_line"))
        .withColumn("first_id", cumulative_count - col("n_records"))
        .withColumn(
            "file_start", F.min("first_id").over(Window.partitionBy("file_name"))
        )
    )
    line_offset = col("line_no") - col("first_line")
    is_in_bounds = (line_offset >= 0) & (line_offset < col("n_records"))
    record_id = when(is_in_bounds, col("first_id") + line_offset)
    return (
        lines_df.join(broadcast(block_counts_df), _BLOCK_KEY, "left")
        .withColumn(
            "record_id", record_id.otherwise(raise_error(_BLOCKS_CHANGED_MESSAGE))
        )
        .withColumn("record_no", expr("record_id - file_start"))
    )


def _group_lines_by_block(
    batches: Batches,
) -> Iterator[tuple[tuple, Iterator[blocks.Line]]]:
    for key, rows in groupby(
        iter_rows(batches), key=lambda row: row[: len(_BLOCK_KEY)]
    ):
        yield key, (blocks.Line(*row[len(_BLOCK_KEY) :]) for row in rows)


def _summarise_blocks(batches: Batches) -> Iterator[tuple]:
    for key, lines in _group_lines_by_block(batches):
        yield *key, *map(asdict, blocks.summarise(lines))


def _plan_blocks(lines_df: DataFrame) -> dict[tuple, blocks.BlockPlan]:
    schema = f"{_BLOCK_SCHEMA}, outside {_SUMMARY_TYPE}, inside {_SUMMARY_TYPE}"
    summaries = sorted(
        map_to_rows(lines_df.drop("line"), _summarise_blocks, schema).collect()
    )
    plans, file_start = {}, 0
    for _, file_summaries in groupby(summaries, key=lambda row: row.file_name):
        summaries_by_block = {
            row[: len(_BLOCK_KEY)]: (row.outside, row.inside) for row in file_summaries
        }
        file_plans = blocks.plan_file(summaries_by_block.values(), file_start)
        plans.update(zip(summaries_by_block, file_plans))
        file_start += sum(plan.n_records for plan in file_plans)
    return plans


def _build_quoted_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into records whose quoted fields may span multiple lines.

    Headers and the few records that cross block boundaries are assembled once and checkpointed.
    """
    line = col("line")
    has_quote = col("line").contains('"')
    quote_effect = (
        when(~has_quote, blocks.CONTINUES)
        .when(has_malformed_closing_quote(line), blocks.BREAKS)
        .when(ends_in_quotes(concat(lit('"'), line)), blocks.CONTINUES)
        .otherwise(blocks.CLOSES)
    )
    lines_df = lines_df.select(
        *_BLOCK_KEY,
        expr(f"{_HAS_TEXT} AS has_text"),
        _opens_quote().alias("opens"),
        quote_effect.alias("effect"),
        make_valid_utf8(line).alias("line"),
    )
    broadcast_plans = lines_df.sparkSession.sparkContext.broadcast(
        _plan_blocks(lines_df)
    )

    def read(at_edges: bool) -> DataFrame:
        def extract_records(batches: Batches) -> Iterator[tuple]:
            for key, block_lines in _group_lines_by_block(batches):
                if (plan := broadcast_plans.value.get(key)) is None:
                    raise RuntimeError(_BLOCKS_CHANGED_MESSAGE)
                for record_id, text, is_partial in plan.records(block_lines):
                    if (is_partial or record_id == plan.file_start) == at_edges:
                        yield *key, record_id, record_id - plan.file_start, text

        schema = f"{_BLOCK_SCHEMA}, record_id long, record_no long, line string"
        return map_to_rows(lines_df, extract_records, schema)

    merged_text = expr(
        r"array_join(sort_array(collect_list(struct(block, line))).line, '\n') AS line"
    )
    edge_records_df = checkpoint(
        read(at_edges=True).groupBy(*RECORD_ID_COLUMNS).agg(merged_text)
    )
    # The filter is always true, but lets Spark prune this scan when a query selects only headers.
    interior_records_df = read(at_edges=False).filter("record_no != 0")
    return interior_records_df.select(*RECORD_ID_COLUMNS, "line").unionByName(
        edge_records_df
    )
