"""Spark runtime helpers: sessions, shared scratch storage, bounded collects and concurrent steps."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import inline

from gamereach.functions.columns import constant

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"
MEMORY_CONF_KEY = "spark.gamereach.inMemoryBytes"
DEFAULT_MEMORY_BYTES = 16 * 1024 * 1024
MODEL_BYTES_CONF_KEY = "spark.gamereach.modelBytes"
DEFAULT_MODEL_BYTES = 256 * 1024 * 1024
MAX_CONCURRENT_STEPS = 6
# Up to this size, an extra shuffle is cheaper than leaving cores idle while a few read tasks run.
SMALL_INPUT_BYTES = 512 * 1024 * 1024
ROW_GROUP_BYTES = 16 * 1024 * 1024

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Shuffle files are not read again once a DataFrame is materialized, so they can be cleaned up.
STORE_DEFAULTS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class TooLargeError(ValueError):
    """Raised when data that must fit in one process, such as a model's feature list, is too large."""


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partitions are left to ``spark-submit``."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings, without overriding any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def memory_budget(spark: SparkSession) -> int:
    """Return the size limit, in bytes, for broadcasting a DataFrame or holding it in one task."""
    return int(spark.conf.get(MEMORY_CONF_KEY, str(DEFAULT_MEMORY_BYTES)))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get(CHECKPOINT_CONF_KEY, None)
        if not root and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_CONF_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="gamereach-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``checkpoint``, but write compressed Parquet. Use for large or partially read data."""
    spark = df.sparkSession
    path = new_scratch_folder(spark, prefix)
    with default_settings(spark, STORE_DEFAULTS):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Increase the parallelism of a small input before expensive per-row work.

    A small input with few files would be read by few tasks, so it is repartitioned across all
    cores. Any other input is returned unchanged.
    """
    if (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        > SMALL_INPUT_BYTES
    ):
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 0 < len(df.inputFiles()) <= n_cores / 2 else df


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``TooLargeError`` if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"There are more than {limit:,} {description}.")
    return rows


def measure_json_bytes(df: DataFrame) -> int:
    """Return the size in bytes of a DataFrame serialized as JSON."""
    return df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[
        0
    ]


def collect_for_model(df: DataFrame, description: str) -> list[Row]:
    """Collect rows to store in a model, raising ``TooLargeError`` if they exceed the size limit."""
    max_bytes = int(
        df.sparkSession.conf.get(MODEL_BYTES_CONF_KEY, str(DEFAULT_MODEL_BYTES))
    )
    if (size := measure_json_bytes(df)) > max_bytes:
        raise TooLargeError(
            f"The {description} take {size:,} bytes. Raise {MODEL_BYTES_CONF_KEY} to allow that."
        )
    return df.collect()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    rows_array = constant(list(rows), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(rows_array))


def run_concurrently(
    spark: SparkSession,
    *steps: Callable[[], Any],
    max_workers: int = MAX_CONCURRENT_STEPS,
) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in step order. After a failure, pending steps are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
