"""Parse each CSV file using its own header."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    broadcast,
    col,
    expr,
    format_string,
    get,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from gamereach.functions.columns import bind, constant
from gamereach.functions.csv import csv_fields, null_if_missing
from gamereach.operators.lookup import fits_in_memory, join_lookup
from gamereach.runtime import checkpoint, collect_for_model
from gamereach.sources.records import RECORD_ID_COLUMNS

NO_HEADER = "no_header"
BLANK = "blank"
BAD_QUOTING = "bad_quoting"
TOO_MANY_FIELDS = "too_many_fields"

BYTE_ORDER_MARK = "\ufeff"


def parse_header_names(header: Column) -> Column:
    """Parse a header into unique column names, or null if its quoting is malformed.

    An empty name becomes ``Unnamed: <index>``. Duplicate names get the suffixes ``.1``, ``.2`` and
    so on, skipping names already in the header. Case and spaces are preserved.
    """

    def fill_empty_name(name: Column, index: Column) -> Column:
        return when(name == "", format_string("Unnamed: %d", index)).otherwise(name)

    def deduplicate_names(names: Column) -> Column:
        def suffix_duplicate(name: Column, index: Column) -> Column:
            n_before = size(
                F.filter(F.slice(names, 1, index), lambda other: other == name)
            )
            suffixes = sequence(lit(1), size(names))
            candidates = transform(
                suffixes, lambda suffix: format_string("%s.%d", name, suffix)
            )
            is_first = array_position(names, name) == index + 1
            return when(is_first, name).otherwise(
                array_except(candidates, names)[n_before - 1]
            )

        return transform(names, suffix_duplicate)

    raw_names = csv_fields(regexp_replace(header, rf"\A{BYTE_ORDER_MARK}", ""))
    return bind(transform(raw_names, fill_empty_name), deduplicate_names)


def find_header_indices(columns: Sequence[str], header_names: Column) -> Column:
    """Return the zero-based index of each column's first occurrence in a header, or -1 if absent."""
    columns_array = constant(list(columns), "array<string>")
    return transform(
        columns_array, lambda name: (array_position(header_names, name) - 1).cast("int")
    )


def join_headers(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Left join the non-header records to ``headers`` on ``file_name``."""
    body = records.filter("record_no != 0")
    headers = checkpoint(headers)
    if fits_in_memory(headers):
        return body.join(broadcast(headers), "file_name", "left")
    # Files tend to share a few distinct headers, so a two-step join may still avoid shuffling records.
    header_json = to_json(struct(headers.drop("file_name").columns))
    headers = headers.withColumn("header_id", unhex(sha2(header_json, 256)))
    for lookup, join_key in (
        (headers.select("file_name", "header_id"), "file_name"),
        (headers.drop("file_name").distinct(), "header_id"),
    ):
        body = join_lookup(body, lookup, [join_key], "left", spread_by="record_id")
    return body.drop("header_id")


def malformed_reason(n_fields: Column, n_columns: Column) -> Column:
    """Return the reason a record is malformed, or null if it is well formed.

    A null count means that the record or header could not be parsed.
    """
    return (
        when(n_columns.isNull(), NO_HEADER)
        .when(col("record_text") == "", BLANK)
        .when(n_fields.isNull(), BAD_QUOTING)
        .when(n_fields > n_columns, TOO_MANY_FIELDS)
    )


@dataclass(frozen=True)
class NamedRecords:
    """Records whose fields are resolved by name using their own file's header.

    Attributes:
        names: Distinct column names across all files, in order of first appearance.
    """

    records: DataFrame
    headers: DataFrame
    names: Sequence[str]

    @classmethod
    def of(cls, records: DataFrame) -> NamedRecords:
        names = parse_header_names(col("record_text")).alias("names")
        headers = checkpoint(
            records.filter("record_no = 0").select("record_id", "file_name", names)
        )
        first_positions = (
            headers.selectExpr("record_id", "posexplode(names) AS (place, name)")
            .groupBy("name")
            .agg(expr("min(struct(record_id, place)) AS first_place"))
        )
        rows = sorted(
            collect_for_model(first_positions, "column names"),
            key=lambda row: row.first_place,
        )
        return cls(records, headers, [row.name for row in rows])

    def fields(self, columns: Sequence[str]) -> DataFrame:
        """Return each record's ids, text, ``reason`` if malformed, and ``fields`` for the given columns.

        A field is null if it is a missing-value marker or is absent from the file or the record.
        """
        headers = self.headers.select(
            "file_name",
            array_size("names").alias("n_columns"),
            find_header_indices(columns, col("names")).alias("places"),
        )
        body = join_headers(self.records, headers)
        return body.withColumn("given", csv_fields(col("record_text"))).select(
            *RECORD_ID_COLUMNS,
            "record_text",
            malformed_reason(array_size("given"), col("n_columns")).alias("reason"),
            transform(
                "places", lambda index: null_if_missing(get("given", index))
            ).alias("fields"),
        )
