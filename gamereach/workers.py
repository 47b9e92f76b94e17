"""Helpers for running Python functions over Arrow batches on executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import islice
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from gamereach.runtime import new_scratch_folder
from gamereach.sources.files import write_bytes

PACKAGE = __name__.partition(".")[0]
# Python objects use far more memory than Arrow data, so batches are converted in slices.
SLICE_BYTES = 4 * 1024 * 1024
OUTPUT_BATCH_ROWS = 2048

Batches = Iterable[pa.RecordBatch]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, so they don't need it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(PACKAGE), PACKAGE):
            archive.writestr(name, source)
    path = new_scratch_folder(spark, PACKAGE) + ".zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def slice_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``SLICE_BYTES``, or of a single row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
            half = batch.num_rows // 2
            yield from slice_batches([batch.slice(0, half), batch.slice(half)])
        elif batch.num_rows:
            yield batch


def _to_pylist(column: pa.Array) -> list:
    """Convert an array like ``to_pylist``, but much faster by skipping Arrow scalar wrappers."""
    if column.null_count:
        values = iter(_to_pylist(column.drop_null()))
        return [
            next(values) if is_valid else None
            for is_valid in _to_pylist(column.is_valid())
        ]
    if pa.types.is_struct(column.type):
        names = [field.name for field in column.type]
        return [
            dict(zip(names, row)) for row in zip(*map(_to_pylist, column.flatten()))
        ]
    if pa.types.is_list(column.type):
        items = iter(_to_pylist(column.flatten()))
        return [
            list(islice(items, length)) for length in _to_pylist(column.value_lengths())
        ]
    return column.to_numpy(zero_copy_only=False).tolist()


def iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        yield from zip(*map(_to_pylist, batch.columns))


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_to_rows(
    df: DataFrame, function: Callable[[Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply a row generator to each partition and emit its output in size-bounded batches."""
    row_type = pa.struct(to_arrow_schema(DataType.fromDDL(schema)))

    def run(batches: Batches) -> Batches:
        rows, size = [], 0
        for row in function(batches):
            rows.append(row)
            size += sum(len(value) for value in row if isinstance(value, (str, bytes)))
            if len(rows) == OUTPUT_BATCH_ROWS or size > SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return map_batches(df, run, schema)


def batched_udf(
    spark: SparkSession, function: Callable[..., Any], data_type: str
) -> Callable[..., Column]:
    """Wrap a per-row function as a UDF that runs on Arrow batches."""
    ship_package(spark)
    result_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(result_type)

    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        chunks = [
            pa.array([function(*row) for row in iter_rows([batch_slice])], arrow_type)
            for batch_slice in slice_batches([batch])
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(run, result_type)
