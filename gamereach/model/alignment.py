"""Align loosely structured input with a model's feature list.

Requests, feature files and plain tables all reduce to arrays of names and raw string values.
Names are first resolved to *locations*, which pair each feature slot with its input position. For a
file, this is done once using the header. Values are then read from those positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    reverse,
    shiftleft,
    shiftright,
    sort_array,
    transform,
    when,
)

from gamereach.functions.columns import bare_name, bind, constant, index_of
from gamereach.functions.values import feature_number
from gamereach.functions.vectors import entry
from gamereach.model.features import FeatureSpace

# A location packs the slot (high bits) and position (low bits) into a long, which sorts faster
# than a struct.
_POSITION_BITS = 31
# Sentinel position for a missing name. It sorts after all valid positions and is out of bounds
# for any array.
MISSING_POSITION = 2**_POSITION_BITS - 1


def slot_of(at: Column) -> Column:
    return shiftright(at, _POSITION_BITS).cast("int")


def place_of(at: Column) -> Column:
    return at.bitwiseAND(MISSING_POSITION).cast("int")


def _locate_names(names: Column, space: FeatureSpace) -> Column:
    """Return the location of each name in input order, or null if it is not a model feature."""

    def pack_location(name: Column, position: Column) -> Column:
        return (
            shiftleft(index_of(name, space.names).cast("long"), _POSITION_BITS)
            + position
        )

    return transform(names, pack_location)


def _is_dense(space: FeatureSpace) -> Column:
    dense_slots = set(space.dense_slots)
    return constant(
        [slot in dense_slots for slot in range(space.width)], "array<boolean>"
    )


def locate_features(names: Column, space: FeatureSpace) -> Column:
    """Return the location of the first occurrence of each feature name, in slot order.

    Dense (non-indicator) features are included even if their name is missing.
    """
    placeholders = [
        (slot << _POSITION_BITS) + MISSING_POSITION for slot in space.dense_slots
    ]
    # Unknown names have a null slot and sort first. The null-safe comparison drops them all,
    # since reading index -1 also returns null.
    return bind(
        sort_array(
            concat(_locate_names(names, space), constant(placeholders, "array<bigint>"))
        ),
        lambda locations: F.filter(
            locations,
            lambda at, i: ~slot_of(at).eqNullSafe(slot_of(get(locations, i - 1))),
        ),
    )


def normalize_feature_names(names: Column, space: FeatureSpace) -> Column:
    """Map names to the model's feature names, ignoring differences in case and punctuation.

    Indicator names are left unchanged, since those differences distinguish tokens.
    """
    dense_names = constant(
        [space.names[slot] for slot in space.dense_slots], "array<string>"
    )

    def normalize_name(name: Column) -> Column:
        position = (
            array_position(transform(dense_names, bare_name), bare_name(name)) - 1
        )
        is_exact = index_of(name, space.names).isNotNull()
        return coalesce(when(~is_exact, get(dense_names, position.cast("int"))), name)

    return transform(names, normalize_name)


def was_found(at: Column) -> Column:
    return place_of(at) != MISSING_POSITION


def header_lookups(
    names: Column, locations: Column, space: FeatureSpace
) -> dict[str, Column]:
    """Build the lookup columns required by :func:`locate_nonzero`, computed once per file."""
    is_dense = _is_dense(space)
    indicators = F.filter(locations, lambda at: ~is_dense[slot_of(at)])
    return {
        "dense_locations": F.filter(locations, lambda at: is_dense[slot_of(at)]),
        "indicator_places": transform(indicators, place_of),
        "location_by_place": _locate_names(names, space),
    }


def locate_nonzero(raw_values: Column) -> Column:
    """Return the header's locations, excluding indicators that are 0 or missing in the record.

    Such indicators make up most of a wide record, and each costs only one comparison here.
    """
    positions = bind(
        raw_values,
        lambda fields: F.filter("indicator_places", lambda at: get(fields, at) != "0"),
    )
    indicators = transform(
        positions, lambda position: col("location_by_place")[position]
    )
    return sort_array(concat("dense_locations", indicators))


def read_values(locations: Column, raw_values: Column, space: FeatureSpace) -> Column:
    """Parse an unscaled entry per feature, skipping indicators that are missing or ``"0"``.

    An entry's value is null if the raw value is invalid or missing.
    """
    is_dense = _is_dense(space)

    def parse_fields(fields: Column) -> Column:
        def get_field(at: Column) -> Column:
            return get(fields, place_of(at))

        to_parse = F.filter(
            locations, lambda at: (get_field(at) != "0") | is_dense[slot_of(at)]
        )
        return transform(
            to_parse, lambda at: entry(slot_of(at), feature_number(get_field(at)))
        )

    return bind(raw_values, parse_fields)


def sparse_entries(values: Column, space: FeatureSpace) -> Column:
    """Drop zero or invalid indicators from the output of :func:`read_values`."""
    is_dense = _is_dense(space)
    return F.filter(values, lambda item: is_dense[item["slot"]] | (item["value"] != 0))


def read_entries(locations: Column, raw_values: Column, space: FeatureSpace) -> Column:
    """Parse unscaled entries, using null for missing or invalid values. Omit zero indicators."""
    return sparse_entries(read_values(locations, raw_values, space), space)


def unzip_payload(payload: Column) -> tuple[Column, Column]:
    """Return a request's names and raw values, reversed so the last duplicate takes precedence."""
    return reverse(coalesce(payload["feature"], array())), reverse(payload["raw_value"])


def payload_entries(payload: Column, space: FeatureSpace) -> Column:
    """Convert an array of ``(feature, raw_value)`` structs to unscaled entries."""
    names, raw_values = unzip_payload(payload)
    return read_entries(locate_features(names, space), raw_values, space)


def align_columns(
    df: DataFrame, space: FeatureSpace, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and unscaled ``entries`` from a DataFrame with one column per feature.

    Columns are selected by position, so names that differ only in case remain distinct.
    """
    names = df.columns
    feature_names = set(space.names)
    positions = [i for i, name in enumerate(names) if name in feature_names]
    locations = locate_features(
        constant([names[i] for i in positions], "array<string>"), space
    )
    raw_values = expr(f"array({', '.join(f'string(c{i})' for i in positions)})")
    return df.toDF(*[f"c{i}" for i in range(len(names))]).select(
        *[col(f"c{names.index(name)}").alias(name) for name in keep_cols],
        read_entries(locations, raw_values.cast("array<string>"), space).alias(
            "entries"
        ),
    )
