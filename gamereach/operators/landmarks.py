"""Keep near-constant numeric features eligible for tree splits.

MLlib computes split thresholds from a sample of the rows and never splits on a feature that is
constant in that sample. *Landmarks* are synthetic rows that repeat such a feature's rare values
often enough to be sampled. They have zero weight, so they supply thresholds without contributing
to gains or predictions.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    pmod,
    posexplode_outer,
    signum,
    size,
    transform,
    xxhash64,
)

from gamereach.functions.columns import constant
from gamereach.functions.vectors import entry, to_vector

# MLlib samples this many rows or the number of bins squared, whichever is larger.
MIN_SAMPLE_ROWS = 10_000
# A feature is near-constant if fewer sampled rows than this are expected to differ from the rest.
# This is also the target number of landmarks in the sample.
MIN_SAMPLE_OCCURRENCES = 32
# Number of hash buckets per sign. Each bucket's min and max become landmarks. The sign separates a
# centred feature's common value from the rare ones, so the nearest rare value is a min or max.
VALUE_GROUPS = 4


def sample_size(max_bins: int) -> int:
    """Return the number of rows sampled to compute split thresholds."""
    return max(MIN_SAMPLE_ROWS, max_bins**2)


def numeric_slots(df: DataFrame) -> list[int]:
    """Return the indices in ``features`` that are not declared binary and so need thresholds."""
    ml_attrs = df.schema["features"].metadata["ml_attr"]
    binary_indices = {
        attr["idx"] for attr in ml_attrs.get("attrs", {}).get("binary", ())
    }
    return [
        index for index in range(ml_attrs["num_attrs"]) if index not in binary_indices
    ]


def _collect_rare_values(
    df: DataFrame, indices: list[int], row_threshold: int
) -> list[dict]:
    """Collect ``slot`` and landmark ``values`` for features varying in < ``row_threshold`` rows."""
    slicer = VectorSlicer(inputCol="features", outputCol="measures", indices=indices)
    rare_values_df = (
        slicer.transform(df.select("features"))
        .select(
            posexplode_outer(vector_to_array(col("measures"))).alias("place", "value")
        )
        .groupBy("place", signum("value"), pmod(xxhash64("value"), lit(VALUE_GROUPS)))
        .agg(
            count("*").alias("n"),
            array(F.min("value"), F.max("value")).alias("extremes"),
        )
        .groupBy("place")
        .agg(
            expr(
                "sort_array(array_distinct(flatten(collect_list(extremes)))) AS extremes"
            ),
            expr("sum(n) - max(n) AS n_differing"),
        )
        .filter(f"size(extremes) > 1 AND n_differing < {row_threshold}")
    )
    return [
        {"slot": indices[pos], "values": values}
        for pos, values, _ in sorted(rare_values_df.collect())
    ]


def landmarks_for(df: DataFrame, n_rows: int, max_bins: int) -> DataFrame | None:
    """Build landmark ``features`` rows (about 0.3% of ``n_rows``), or return None if not needed."""
    n_sampled = sample_size(max_bins)
    numeric_indices = numeric_slots(df)
    ml_attrs = df.schema["features"].metadata["ml_attr"]
    if n_rows <= n_sampled or not numeric_indices:
        return None
    n_landmarks = math.ceil(MIN_SAMPLE_OCCURRENCES * n_rows / n_sampled)
    if not (rare_values := _collect_rare_values(df, numeric_indices, n_landmarks)):
        return None
    entries = transform(
        constant(rare_values, "array<struct<slot: int, values: array<double>>>"),
        lambda x: entry(x["slot"], x["values"][col("id") % size(x["values"])]),
    )
    ids_df = df.sparkSession.range(
        0, n_landmarks, 1, math.ceil(n_landmarks / n_sampled)
    )
    return ids_df.select(to_vector(entries, ml_attrs["num_attrs"]).alias("features"))
