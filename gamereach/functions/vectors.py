"""Sparse feature rows.

A row's *entries* are an array of ``(slot, value)`` structs in rising slot order. SQL can filter,
explode and write them, which it cannot do with an MLlib vector, and their size follows the
number of tokens a game has rather than the width of the vocabulary.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, struct, to_json
from pyspark.sql.types import StructField, StructType

ENTRIES_TYPE = "array<struct<slot: int, value: double>>"


def entry(slot: Column, value: Column) -> Column:
    return struct(slot.alias("slot"), value.alias("value"))


def to_vector(entries: Column, width: int) -> Column:
    """Entries as a sparse MLlib vector.

    No cast leads from a struct to a vector, but the JSON reader builds one from the fields of
    its storage form, which keeps the conversion in the JVM and the row sparse.

    Values are rounded to single precision. A scaler's last bits depend on the order in which its
    sums were merged, and they would otherwise decide on which side of a threshold a tie falls.
    """
    stored = struct(
        expr("0 AS type"),
        expr(f"{width} AS size"),
        entries["slot"].alias("indices"),
        entries["value"].cast("array<float>").alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(stored.alias("vector"))), schema)["vector"]
