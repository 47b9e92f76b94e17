"""Reshaping helpers. Unpivoting to long format lets one aggregation cover many columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gamereach.functions.columns import quote_identifiers, quote_identifier
from gamereach.runtime import create_literal_df


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions, preserving column order and appending new columns."""
    return df.selectExpr(
        *[
            (
                f"{expressions[name]} AS {quote_identifier(name)}"
                if name in expressions
                else quote_identifier(name)
            )
            for name in dict.fromkeys([*df.columns, *expressions])
        ]
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    id_cols: Sequence[str],
    data_type: str,
) -> DataFrame:
    """Unpivot columns into rows of ``id_cols``, ``variable_col`` (column name) and ``value``."""
    quoted_ids = quote_identifiers(id_cols)
    quoted_cols = quote_identifiers(columns)
    if not quoted_cols:
        null_exprs = [
            f"string(NULL) AS {quote_identifier(variable_col)}",
            f"CAST(NULL AS {data_type}) AS value",
        ]
        return df.selectExpr(*quoted_ids, *null_exprs).limit(0)
    cast_exprs = [
        f"CAST({column} AS {data_type}) AS {column}" for column in quoted_cols
    ]
    return df.selectExpr(*quoted_ids, *cast_exprs).unpivot(
        quoted_ids, quoted_cols, variable_col, "value"
    )


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric columns as doubles, replacing NaN with null."""
    unpivoted_df = unpivot_columns(df, columns, variable_col, id_cols, "double")
    return unpivoted_df.selectExpr(
        *quote_identifiers([*id_cols, variable_col]), "nanvl(value, NULL) AS value"
    )


def unpivot_strings(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns as strings, with the source column's name in ``column_name``."""
    return unpivot_columns(df, columns, "column_name", id_cols, "string")


def add_missing_groups(
    report_df: DataFrame, group_col: str, expected_keys: Sequence[str]
) -> DataFrame:
    """Left-join the expected keys to a report so each has a row, even if the input was empty."""
    rows = [{group_col: key} for key in expected_keys]
    keys_df = create_literal_df(
        report_df.sparkSession, rows, f"{quote_identifier(group_col)} string"
    )
    return keys_df.join(report_df, group_col, "left")
