"""Parse a CSV record into fields according to RFC 4180.

``from_csv`` silently tolerates malformed quoting. Ingestion needs to detect malformed records,
so fields are extracted with a regex that only valid records match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from gamereach.functions.columns import bind, if_else

# Placeholder strings that export tools write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf'\G,({_QUOTED_FIELD_PREFIX}"|[^",\r\n]*+)'
_ENDS_IN_QUOTES = (
    rf'\A(?:(?:{_QUOTED_FIELD_PREFIX}"[^,]*+|[^",][^,]*+)?+,)*+{_QUOTED_FIELD_PREFIX}\z'
)
_MALFORMED_CLOSING_QUOTE = r'\A(?:[^"]++|"")*+"(?!,|\r?\z)'


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return if_else(field.startswith('"'), replace(inner, lit('""'), lit('"')), field)


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    matches = regexp_extract_all(concat(lit(","), record), lit(_FIELD_AFTER_COMMA))
    validated_fields = bind(
        matches,
        lambda fields: when(
            array_join(fields, ",") == record, transform(fields, _unquote)
        ),
    )
    needs_regex = record.contains('"') | record.contains("\n") | record.contains("\r")
    return when(needs_regex, validated_fields).otherwise(split(record, ","))


def null_if_missing(field: Column) -> Column:
    """Replace missing-value markers with null."""
    return if_else(~field.isin(*MISSING_MARKERS), field)


def ends_in_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field.

    A quote only opens a quoted field at the start of a field, so a stray quote invalidates its
    own record without consuming the rest of the file.
    """
    return line.rlike(_ENDS_IN_QUOTES)


def has_malformed_closing_quote(line: Column) -> Column:
    """Check whether a line starting inside a quoted field has a non-comma after the end quote."""
    return line.rlike(_MALFORMED_CLOSING_QUOTE)
