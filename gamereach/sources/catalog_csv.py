"""Parse the records of a raw CSV export into typed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, expr, get, transform, when

from gamereach.catalog import Layout, SchemaError
from gamereach.functions.columns import (
    quote_identifiers,
    bare_name,
    constant,
    index_of,
    quote_identifier,
)
from gamereach.functions.csv import csv_fields, null_if_missing
from gamereach.functions.values import boolean, numeral, whole_number
from gamereach.operators.reshape import add_missing_groups
from gamereach.runtime import default_settings, materialize
from gamereach.sources.headers import BAD_QUOTING, TOO_MANY_FIELDS
from gamereach.sources.records import RECORD_ID_COLUMNS

MALFORMED_REASONS = (BAD_QUOTING, TOO_MANY_FIELDS)

# Alternative column names used by exports, in lower case and without punctuation.
HEADER_ALIASES = {"name": "gamename"}

_TYPE_PARSERS = {"bigint": whole_number, "double": numeral, "boolean": boolean}

# Casting dozens of columns in one generated method exceeds the JVM's JIT compilation size limit.
# With this limit set, Spark falls back to many short methods instead.
PARSING_DEFAULTS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_INFERRED_TYPE = """
    CASE
        WHEN n_other > 0 OR (n_boolean > 0 AND n_whole + n_decimal > 0) THEN 'string'
        WHEN n_boolean > 0 THEN 'boolean'
        WHEN n_whole > 0 AND n_decimal = 0 THEN 'bigint'
        ELSE 'double'
    END
"""


def parse_fields_by_position(records: DataFrame, n_columns: int) -> DataFrame:
    """Split each non-header record into ``fields``, setting ``reason`` if it is malformed.

    A field is null if it is a missing-value marker or the record is too short to contain it.
    """
    n_fields = array_size("given")
    reason = when(n_fields.isNull(), BAD_QUOTING).when(
        n_fields > n_columns, TOO_MANY_FIELDS
    )
    indices = constant(list(range(n_columns)), "array<int>")
    fields = transform(indices, lambda index: null_if_missing(get("given", index)))
    return (
        records.filter("record_no != 0")
        .withColumn("given", csv_fields(col("record_text")))
        .select(
            *RECORD_ID_COLUMNS,
            "record_text",
            reason.alias("reason"),
            fields.alias("fields"),
        )
    )


def cast_records(
    fields_df: DataFrame, column_types: Mapping[str, str], required: Sequence[str] = ()
) -> DataFrame:
    """Cast each record's ``fields`` to the given typed columns.

    Returns one row per record with its ids, the typed columns and a ``reason``, which is null
    unless the record is rejected. Rejected records also keep their ``record_text``. Materialize
    the result before filtering on ``reason``, or Spark re-parses each record for every check.

    Args:
        column_types: Column name to type: ``bigint``, ``double``, ``boolean`` or ``string``.
        required: Columns that must not be null.
    """
    error_conditions, values = {}, {}
    for index, (name, data_type) in enumerate(column_types.items()):
        field_sql = f"fields[{index}]"
        values[f"value_{index}"] = expr(field_sql)
        if name in required:
            error_conditions[f"missing_{name}"] = f"{field_sql} IS NULL"
        if data_type != "string":
            values[f"value_{index}"] = _TYPE_PARSERS[data_type](expr(field_sql))
            error_conditions[f"invalid_{name}"] = (
                f"{field_sql} IS NOT NULL AND value_{index} IS NULL"
            )
    checks = ", ".join([*error_conditions.values(), "false"])
    first_error_index = expr(f"int(array_position(array({checks}), true)) - 1")
    error_reason = get(
        constant(list(error_conditions), "array<string>"), first_error_index
    )
    return (
        fields_df.withColumns(values)
        .withColumn("reason", coalesce("reason", error_reason))
        .selectExpr(
            *RECORD_ID_COLUMNS,
            *[
                f"{value} AS {quote_identifier(name)}"
                for value, name in zip(values, column_types)
            ],
            "reason",
            "if(reason IS NULL, NULL, record_text) AS record_text",
        )
    )


def materialize_parsed(parsed_df: DataFrame) -> DataFrame:
    """Materialize the output of :func:`cast_records` so that it can be reused without re-parsing."""
    with default_settings(parsed_df.sparkSession, PARSING_DEFAULTS):
        return materialize(parsed_df, "parsed")


def parse_catalog(records: DataFrame, layout: Layout) -> DataFrame:
    """Parse catalog records by position with :func:`cast_records`, requiring the key and flags."""
    fields_df = parse_fields_by_position(records, len(layout.columns))
    return cast_records(fields_df, layout.columns, required=[layout.key, *layout.flags])


def validate_headers(records: DataFrame, layout: Layout) -> None:
    """Raise ``SchemaError`` unless every header lists the layout's columns in order.

    Order matters because fields are parsed by position. Case, spaces and punctuation are ignored,
    so ``Peak CCU`` matches ``peak_ccu``.
    """

    def normalize_name(name: Column) -> Column:
        normalized = bare_name(name)
        return coalesce(
            constant(HEADER_ALIASES, "map<string, string>")[normalized], normalized
        )

    actual = transform(csv_fields(col("record_text")), normalize_name)
    expected = transform(
        constant(list(layout.columns), "array<string>"), normalize_name
    )
    invalid_header = (
        records.filter("record_no = 0").filter(~actual.eqNullSafe(expected)).first()
    )
    if invalid_header:
        raise SchemaError(
            f"The header of {invalid_header.file_name} should name the columns {', '.join(layout.columns)}"
            f" but is: {invalid_header.record_text}"
        )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed columns of the valid records, followed by ``record_id``."""
    typed_columns = parsed_df.drop(*RECORD_ID_COLUMNS, "reason", "record_text").columns
    return parsed_df.filter("reason IS NULL").selectExpr(
        *quote_identifiers(typed_columns), "record_id"
    )


def infer_types(fields_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Infer each column's type from all well-formed records, with value counts by type.

    A single nonconforming value changes the inferred type; the counts show how many there are.
    """
    field = col("field")
    value_type = (
        when(field.isNull(), "missing")
        .when(whole_number(field).isNotNull(), "whole")
        .when(numeral(field).isNotNull(), "decimal")
        .when(boolean(field).isNotNull(), "boolean")
        .otherwise("other")
    )
    value_types = ("missing", "whole", "decimal", "boolean", "other")
    counts = (
        fields_df.selectExpr(
            "posexplode(if(reason IS NULL, fields, NULL)) AS (place, field)"
        )
        .groupBy("place", value_type.alias("kind"))
        .count()
        .groupBy(
            constant(list(names), "array<string>")[col("place")].alias("column_name")
        )
        .agg(
            *[
                expr(f"sum(if(kind = '{name}', count, 0)) AS n_{name}")
                for name in value_types
            ]
        )
    )
    return (
        add_missing_groups(counts, "column_name", names)
        .fillna(0)
        .select(
            "column_name",
            index_of(col("column_name"), names).alias("column_no"),
            expr(_INFERRED_TYPE).alias("inferred_type"),
            *[f"n_{name}" for name in value_types],
        )
    )
