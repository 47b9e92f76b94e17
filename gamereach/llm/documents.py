"""Shared helpers for operators on document tables.

Operators select the columns they need before adding new ones and pack the rest into a struct, so
input column names cannot collide with internal ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from gamereach.functions.columns import quote_identifier
from gamereach.operators.lookup import join_lookup


def id_as_long(id_col: str) -> Column:
    return col(quote_identifier(id_col)).cast("long")


def text_or_empty(text_col: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(quote_identifier(text_col)).cast("string"), lit(""))


def valid_utf8_text(text_col: str) -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so Python can decode it."""
    return make_valid_utf8(text_or_empty(text_col))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a compact join key that works even if a row's ID is null or shared by another text."""
    return struct(
        id_as_long(id_col).alias("id"),
        xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def drop_duplicate_rows(
    docs: DataFrame, duplicates: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Drop duplicate documents that are not flagged as ``kept``, preserving the input schema.

    Args:
        duplicates: ``row_key`` and ``kept`` for every row that has a duplicate. Kept rows are
            deduplicated by key. Rows not listed here avoid a shuffle as long as this table is small.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"), row_key(id_col, text_col).alias("row_key")
    )
    keep_flags = duplicates.groupBy("row_key").agg(F.max("kept").alias("kept"))
    flagged_docs = join_lookup(keyed_docs, keep_flags, ["row_key"], "left", "row_key")
    canonical_docs = flagged_docs.filter("kept").dropDuplicates(["row_key"])
    return (
        flagged_docs.filter("kept IS NULL").unionByName(canonical_docs).select("row.*")
    )
