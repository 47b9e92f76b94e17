"""Tokenize comma-separated lists, such as a game's tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    size,
    split,
)

# Matches a comma and the next token, capturing the token without surrounding Unicode whitespace.
TRIMMED_TOKEN_PATTERN = r"(?U),\s*+((?:[^,]*[^,\s])?)"
PADDING_PATTERN = r"(?U)(?:\A|,)\s|\s(?:,|\z)"


def pieces(text: Column | str) -> Column:
    """Split on commas without trimming or dropping tokens. Null returns an empty array."""
    return coalesce(split(text, ","), array())


def split_and_trim(text: Column | str) -> Column:
    """Split on commas and trim Unicode whitespace from each token, keeping duplicates."""
    matches = regexp_extract_all(concat(lit(","), text), lit(TRIMMED_TOKEN_PATTERN))
    return coalesce(matches, array())


def tokens(text: Column | str) -> Column:
    """Return the distinct trimmed tokens. Tokens are case-sensitive and may be empty strings."""
    return array_distinct(split_and_trim(text))


def token_count(text: Column | str) -> Column:
    """Return the number of distinct tokens, or 0 for null."""
    return size(tokens(text))


def has_padding(text: Column) -> Column:
    """Check whether any token has leading or trailing whitespace."""
    return text.rlike(PADDING_PATTERN)
