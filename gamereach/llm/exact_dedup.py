"""Exact deduplication using an extendible hash index stored in the shared folder.

A directory maps the leading bits of a text's hash key to a bucket. Oversized buckets are split on
their next bit, and the directory doubles whenever a split exceeds its depth. Each bucket covers a
key range and is processed by one task, which writes its page of the index. Hash collisions are
resolved by chaining with byte-wise comparison, so the result never depends on the hash function.

Splitting cannot separate duplicates of the same text. A hot key that exceeds bucket capacity
therefore gets overflow pages, each processed by its own task. Only one text per page and chain link
is compared when those pages are merged.

Texts are shuffled once, and only built-in Spark expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc_nulls_last,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from gamereach.functions.columns import constant
from gamereach.llm.documents import drop_duplicate_rows, row_key, text_or_empty
from gamereach.operators.lookup import join_lookup
from gamereach.runtime import shuffle_partitions, create_literal_df, materialize

KEY_BITS = 63
BUCKET_BYTES = 128 * 1024 * 1024
ROW_OVERHEAD_BYTES = 64
# Caps the directory at 16 MiB. If more slots would be needed, buckets grow instead.
MAX_DEPTH = 22
# Extra split depth allowed beyond that of a uniformly filled directory.
SPARE_DEPTH = 2


@dataclass
class Directory:
    """Extendible hash directory that maps keys to pages.

    Attributes:
        slots: The bucket for each value of a key's first ``depth`` bits.
        overflow: The overflow pages for each hot key that exceeds bucket capacity.
    """

    depth: int = 0
    slots: list[int] = field(default_factory=lambda: [0])
    overflow: dict[int, range] = field(default_factory=dict)
    n_pages: int = 1

    def split(self, local_depth: int, prefix: int) -> None:
        """Split the bucket with this bit prefix, moving its upper half to a new bucket."""
        if local_depth == self.depth:
            self.slots = [bucket for bucket in self.slots for _ in range(2)]
            self.depth += 1
        half = 1 << (self.depth - local_depth - 1)
        start = (2 * prefix + 1) * half
        self.slots[start : start + half] = [self.n_pages] * half
        self.n_pages += 1

    def add_overflow(self, key: int, n_pages: int) -> None:
        self.overflow[key] = range(self.n_pages, self.n_pages + n_pages)
        self.n_pages += n_pages

    def place(self, df: DataFrame) -> DataFrame:
        """Add ``page`` and ``overflows`` columns based on each row's ``key`` and ``row_key``."""
        overflow_records = [
            {"key": key, "first_page": pages.start, "n_pages": len(pages)}
            for key, pages in self.overflow.items()
        ]
        hot_keys = create_literal_df(
            df.sparkSession,
            overflow_records,
            "key: long, first_page: int, n_pages: int",
        )
        slot = shiftright("key", KEY_BITS - self.depth).cast("int")
        overflow_page = col("first_page") + pmod(F.hash("row_key"), "n_pages")
        return df.join(broadcast(hot_keys), "key", "left").select(
            *df.columns,
            coalesce(overflow_page, constant(self.slots, "array<int>")[slot]).alias(
                "page"
            ),
            col("first_page").isNotNull().alias("overflows"),
        )


def plan_directory(df: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> Directory:
    """Build a directory by splitting buckets on ``key`` until their ``content`` fits.

    For small inputs, bucket capacity is also capped at one task's share of the data. Only the splits
    and hot keys are collected to the driver, and there are fewer of those than pages.
    """
    row_bytes = octet_length("content").cast("long") + ROW_OVERHEAD_BYTES
    key_sizes = materialize(
        df.groupBy("key").agg(F.sum(row_bytes).alias("bytes")), "key-loads"
    )
    total_bytes = key_sizes.agg(F.sum("bytes")).first()[0] or 0
    bytes_per_task = total_bytes // shuffle_partitions(df.sparkSession)
    capacity = (
        max(min(bucket_bytes, bytes_per_task), total_bytes >> (MAX_DEPTH - SPARE_DEPTH))
        + 1
    )
    depth_limit = (total_bytes // capacity).bit_length() + SPARE_DEPTH
    oversized_buckets = (
        key_sizes.filter(col("bytes") <= capacity)
        .groupBy(shiftright("key", KEY_BITS - depth_limit).alias("slot"))
        .agg(F.sum("bytes").alias("bytes"))
        .withColumn("depth", explode(sequence(lit(0), lit(depth_limit - 1))))
        .groupBy(
            "depth", expr(f"shiftright(slot, {depth_limit} - depth)").alias("prefix")
        )
        .agg(F.sum("bytes").alias("bytes"))
        .filter(col("bytes") > capacity)
    )
    directory = Directory()
    for depth, prefix, _ in sorted(oversized_buckets.collect()):
        directory.split(depth, prefix)
    for key, size in sorted(key_sizes.filter(col("bytes") > capacity).collect()):
        directory.add_overflow(key, math.ceil(size / capacity))
    return directory


def _deduplicate_pages(df: DataFrame, directory: Directory) -> DataFrame:
    """Return one entry per row with the canonical ID and size of its page-local duplicate group."""
    key_window = Window.partitionBy("page", "key").orderBy("content")
    group_window = Window.partitionBy("page", "key", "link_no").orderBy(
        desc_nulls_last("doc_id")
    )
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entries = (
        directory.place(df)
        .repartitionById(directory.n_pages, "page")
        .withColumn("link_no", dense_rank().over(key_window))
        .withColumns(
            {
                "doc_id": col("row_key.id"),
                "text_sha256": sha2("content", 256),
                "content": when(col("overflows"), col("content")),
            }
        )
        .withColumns(
            {
                "is_head": row_number().over(group_window) == 1,
                "head_id": F.max("doc_id").over(full_group_window),
                "link_size": count("*").over(full_group_window),
            }
        )
        .withColumn("content", when(col("is_head"), col("content")))
    )
    return materialize(entries, "hash-index")


def _merge_overflow(entries: DataFrame) -> DataFrame:
    """Merge groups across overflow pages and add the global canonical ID and size to each entry."""
    merged = (
        entries.filter("overflows AND is_head")
        .groupBy("key", "content")
        .agg(
            F.max("head_id").alias("merged_id"),
            F.sum("link_size").alias("merged_size"),
            collect_list(struct("page", "link_no")).alias("one_per_page"),
        )
        .select(inline("one_per_page"), "merged_id", "merged_size")
    )
    keep_id = coalesce("merged_id", "head_id")
    return join_lookup(entries, merged, ["page", "link_no"], "left", "doc_id").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("merged_size", "link_size").alias("group_size"),
        (col("is_head") & col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
        "row_key",
    )


def _find_duplicate_groups(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    bucket_bytes: int = BUCKET_BYTES,
    hasher: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    content = text_or_empty(text_col).cast("binary")
    hashed_docs = docs.select(
        row_key(id_col, text_col).alias("row_key"),
        shiftrightunsigned(hasher(content).cast("long"), 64 - KEY_BITS).alias("key"),
        content.alias("content"),
    )
    return _merge_overflow(
        _deduplicate_pages(hashed_docs, plan_directory(hashed_docs, bucket_bytes))
    )


def exact_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    hasher: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared byte for byte, with null treated as an empty string. Exactly one row per
    duplicate group is kept, even if rows are identical: one with the largest ID, with nulls ranked
    lowest. An empty input returns an empty result, and extra columns are ignored.

    Args:
        hasher: Computes a 64-bit hash of a text's bytes. A weak hash hurts performance but does not
            affect the result.
    """
    return _find_duplicate_groups(docs, id_col, text_col, bucket_bytes, hasher).drop(
        "row_key"
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows kept by ``exact_duplicate_groups``, with all columns unchanged."""
    duplicates = _find_duplicate_groups(docs, id_col, text_col).filter("group_size > 1")
    return drop_duplicate_rows(docs, duplicates, id_col, text_col)
