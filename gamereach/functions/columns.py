"""Identifier, literal and lookup helpers for building column expressions."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Sequence
from itertools import count
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    crc32,
    from_json,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    transform,
)

# The JSON reader limits key length to this size. Values can be any length.
_MAX_KEY_BYTES = 50_000


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Make column names unique by adding a numeric suffix to case-insensitive duplicates."""
    input_names = {name.lower() for name in names}
    result = {}
    for name in names:
        if name.lower() in result:
            candidates = (f"{name}.{suffix}" for suffix in count(1))
            name = next(
                alias
                for alias in candidates
                if alias.lower() not in input_names | result.keys()
            )
        result[name.lower()] = name
    return list(result.values())


def bare_name(name: Column) -> Column:
    """Lowercase a name and strip spaces and punctuation, so ``Peak CCU`` matches ``peak_ccu``."""
    return regexp_replace(lower(name), r"(?U)[\W_]", "")


def sql_double(value: float | None) -> str:
    """Return a SQL expression for a double literal, without loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def sql_number(name: str) -> str:
    """Return a SQL expression that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quote_identifier(name)}), NULL)"


def constant(value: Any, data_type: str) -> Column:
    """Build an array, map or struct literal as a single plan node, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def index_of(text: Column, choices: Sequence[str]) -> Column:
    """Return the zero-based index of ``text`` in ``choices``, or null if it is not found.

    Spark scans literal arrays and maps linearly, so the choices are split into hash buckets to
    keep lookups constant-time. Each bucket is a map, because ``array_position`` is slow inside
    a lambda.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(len(choices) + 1)]
    oversized: dict[str, int] = {}
    for index, choice in enumerate(choices):
        key_bytes = choice.encode()
        bucket = buckets[zlib.crc32(key_bytes) % len(buckets)]
        (bucket if len(key_bytes) <= _MAX_KEY_BYTES else oversized).setdefault(
            choice, index
        )
    matched_index = constant(buckets, "array<map<string, int>>")[
        crc32(text) % len(buckets)
    ][text]
    if not oversized:
        return matched_index
    oversized_keys = constant(list(oversized), "array<string>")
    oversized_indices = constant(list(oversized.values()), "array<int>")
    return coalesce(
        matched_index, map_from_arrays(oversized_keys, oversized_indices)[text]
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A lambda that references an outer expression would re-evaluate it for every array element.
    """
    return transform(array(value), func)[0]


def if_else(condition: Column, then: Any, otherwise: Any = None) -> Column:
    """Build a SQL ``if`` equivalent to ``when``/``otherwise``, for use in higher-order functions.

    Spark does not generate code for lambdas, and inside one ``CASE`` is much slower than ``if``.
    """
    return call_function("if", condition, lit(then), lit(otherwise))
