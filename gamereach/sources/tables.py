"""Readers for Parquet tables stored as ``<name>.parquet``, either a single file or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamereach.sources.files import is_folder

# Process a backlog in micro-batches of this many files, so that progress survives a restart.
FILES_PER_BATCH = 1_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_parquet(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read Parquet files as a stream. At least one file must exist to infer the schema."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return reader.parquet(path)
    # The file source only accepts folders and globs, so match a single file with a glob.
    folder, slash, name = path.rpartition("/")
    return reader.parquet(f"{folder}{slash}{{{name}}}")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, f"{data_dir}/{name}.parquet")
