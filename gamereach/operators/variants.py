"""Generate variants of each row's sparse ``features`` vector for what-if analysis.

Vectors are modified in Arrow batches, which is far cheaper than rebuilding each from its entries.
Each input row yields one row per zero-based ``variant``, with its other columns unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gamereach.workers import Batches, map_batches, slice_batches

# A batch's sparse entries in COO format: (row indices, slots, values), sorted by row and slot.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def _entries(vectors: pa.StructArray) -> Entries:
    slots = vectors.field("indices")
    values = vectors.field("values")
    row_indices = np.repeat(np.arange(len(slots)), slots.value_lengths().to_numpy())
    return row_indices, slots.flatten().to_numpy(), values.flatten().to_numpy()


def _replace_entries(vectors: pa.StructArray, entries: Entries) -> pa.StructArray:
    row_indices, slots, values = entries
    offsets = np.searchsorted(row_indices, np.arange(len(vectors) + 1)).astype(np.int32)
    field_arrays = {field.name: vectors.field(field.name) for field in vectors.type}
    for name, items in (("indices", slots), ("values", values)):
        field_arrays[name] = pa.ListArray.from_arrays(
            offsets, items, field_arrays[name].type
        )
    return pa.StructArray.from_arrays(
        list(field_arrays.values()), fields=list(vectors.type)
    )


def _generate_variants(
    df: DataFrame, vector_cols: list[str], variant_fn: Callable[..., Iterator[Entries]]
) -> DataFrame:
    def expand_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            passthrough = batch.drop_columns(vector_cols)
            for variant_no, entries in enumerate(
                variant_fn(*[_entries(batch[name]) for name in vector_cols])
            ):
                features = _replace_entries(batch["features"], entries)
                columns = [
                    *passthrough.columns,
                    features,
                    np.full(len(batch), variant_no, np.int32),
                ]
                yield pa.record_batch(
                    columns, names=[*passthrough.column_names, "features", "variant"]
                )

    schema = StructType([*df.drop(*vector_cols).schema, df.schema["features"]])
    return map_batches(df, expand_batches, schema.add("variant", "integer"))


def substitute_slot_ranges(
    df: DataFrame, slot_ranges: Sequence[tuple[int, int]]
) -> DataFrame:
    """Generate one variant per (start, length) range, taking those slots from ``donated``."""

    def substitute(original: Entries, donor: Entries) -> Iterator[Entries]:
        row_indices, slots, values = map(np.concatenate, zip(original, donor))
        order = np.lexsort((slots, row_indices))
        row_indices = row_indices[order]
        slots = slots[order]
        values = values[order]
        is_donor = order >= len(original[0])
        for start, length in slot_ranges:
            mask = is_donor == ((slots >= start) & (slots < start + length))
            yield row_indices[mask], slots[mask], values[mask]

    return _generate_variants(df, ["features", "donated"], substitute)


def substitute_slot_values(
    df: DataFrame, overrides: Sequence[tuple[int, float]]
) -> DataFrame:
    """Generate one variant per (slot, value) pair, overwriting the slot's entry if it exists."""

    def substitute(original: Entries) -> Iterator[Entries]:
        row_indices, slots, values = original
        for slot, value in overrides:
            yield row_indices, slots, np.where(slots == slot, value, values)

    return _generate_variants(df, ["features"], substitute)
