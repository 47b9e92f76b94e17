"""Parse dates from free-text columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, dayofmonth, month, try_to_date, when, year


class DateFormat(NamedTuple):
    """A date format: a regex the whole string must match, and the datetime pattern to parse it."""

    shape: str
    pattern: str


_YEAR = "(?!0000)[0-9]{4}"

DATE_FORMATS = {
    "full": DateFormat("[A-Za-z]{3} [0-9]{1,2}, " + _YEAR, "MMM d, yyyy"),
    "month": DateFormat("[A-Za-z]{3} " + _YEAR, "MMM yyyy"),
    "iso": DateFormat(_YEAR + "-[0-9]{2}-[0-9]{2}", "yyyy-MM-dd"),
}

DATE_PARTS = {"year": year, "month": month, "day": dayofmonth}


def _matches_format(text: Column, fmt: str) -> Column:
    return text.rlike(rf"\A{DATE_FORMATS[fmt].shape}\z")


def parse_date(text: Column, forms: Sequence[str] = ("full",)) -> Column:
    """Parse a date in one of the given formats. Other strings and invalid dates return null."""
    return coalesce(
        *[
            when(
                _matches_format(text, fmt), try_to_date(text, DATE_FORMATS[fmt].pattern)
            )
            for fmt in forms
        ]
    )


def detect_date_format(
    text: Column, forms: Sequence[str] = tuple(DATE_FORMATS)
) -> Column:
    """Return the name of the first format that parses the string as a valid date, or null."""
    return coalesce(*[when(parse_date(text, [fmt]).isNotNull(), fmt) for fmt in forms])


def date_parts(date: Column | str, prefix: str) -> dict[str, Column]:
    """Extract ``<prefix>_year``, ``<prefix>_month`` and ``<prefix>_day`` columns from a date."""
    return {f"{prefix}_{part}": extract(date) for part, extract in DATE_PARTS.items()}
