"""Skew-aware joins to lookup tables that have one row per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, expr, lit, pmod, xxhash64

from gamereach.functions.columns import quote_identifiers, quote_identifier
from gamereach.runtime import (
    checkpoint,
    measure_json_bytes,
    memory_budget,
    shuffle_partitions,
)

STREAM_SALTS_CONF_KEY = "spark.gamereach.streamSalts"
DEFAULT_STREAM_SALTS = 16
# Enough to estimate, to within 10%, whether a key exceeds one task's share of the rows.
SAMPLE_ROWS_PER_TASK = 1_000


def fits_in_memory(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame, measured as JSON, is small enough to broadcast."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return measure_json_bytes(df.coalesce(n_cores)) <= memory_budget(df.sparkSession)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Join to a lookup table without sending all rows of a hot key to one task.

    The lookup table is measured first. It is broadcast if small enough, and otherwise joined with
    :func:`join_salted`.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: The column of ``df`` hashed to derive the salt. It should vary within a key.
    """
    lookup_df = checkpoint(lookup_df)
    if fits_in_memory(lookup_df):
        return df.join(broadcast(lookup_df.coalesce(1)), list(keys), how)
    return join_salted(df, lookup_df, keys, how, spread_by)


def join_salted(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Run the salted variant of :func:`join_lookup`, for lookup tables that grow with the input.

    Each hot key is spread over several tasks, and its lookup row is replicated for every salt.
    Key frequencies are estimates, which affect only the execution plan and never the result.
    """
    df, lookup_df = _add_salt_counts(df, lookup_df, keys)
    salted_df = df.withColumn(
        "salt", pmod(xxhash64(quote_identifier(spread_by)), "n_salts")
    )
    replicated_df = lookup_df.withColumn(
        "salt", expr("explode(sequence(0L, n_salts - 1))")
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt", "n_salts")


def split_by_key_frequency(df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Split rows into those whose key fits in one task and those with a hot key.

    Frequencies are estimates, but all rows of a key, including null, go to the same DataFrame.
    """
    counted_df, _ = _add_salt_counts(df, df, keys)
    return [
        counted_df.filter(condition).drop("n_salts")
        for condition in ("n_salts = 1", "n_salts > 1")
    ]


def _add_salt_counts(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Add ``n_salts``, the number of tasks needed for each key's rows, to both join sides."""
    if df.isStreaming:
        # A stream's hot keys are not known in advance, so salt all keys uniformly.
        n_salts = int(
            df.sparkSession.conf.get(STREAM_SALTS_CONF_KEY, str(DEFAULT_STREAM_SALTS))
        )
        return [side.withColumn("n_salts", lit(n_salts)) for side in (df, lookup_df)]
    key_hash = xxhash64(*quote_identifiers(keys))
    rows_per_task = max(1, df.count() / shuffle_partitions(df.sparkSession))
    samples_per_task = min(rows_per_task, SAMPLE_ROWS_PER_TASK)
    sample_df = df.select(key_hash.alias("frequent_key")).sample(
        samples_per_task / rows_per_task, 0
    )
    # Safe to broadcast: a hot key exceeds one task's share, so there are fewer of them than tasks.
    hot_keys_df = checkpoint(
        sample_df.groupBy("frequent_key")
        .agg(ceil(count("*") / samples_per_task).alias("n_salts"))
        .filter("n_salts > 1")
    )
    return [
        side.join(
            broadcast(hot_keys_df.coalesce(1)), key_hash == col("frequent_key"), "left"
        )
        .drop("frequent_key")
        .fillna({"n_salts": 1})
        for side in (df, lookup_df)
    ]
