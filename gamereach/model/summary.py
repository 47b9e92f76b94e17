"""Summary statistics for validating the final feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from gamereach.model.features import NUMERIC, FeatureSpace
from gamereach.operators.profile import SUMMARY_STATISTICS, summarize
from gamereach.runtime import create_literal_df

# Tolerance for the floating-point error that scaling leaves in statistics that should be 0.
NEGLIGIBLE = 1e-9


def feature_summary(df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Compute per-feature missing counts and numeric statistics from stored ``entries``."""
    features_df = create_literal_df(
        df.sparkSession,
        [
            {"slot": slot, **feature._asdict()}
            for slot, feature in enumerate(space.features)
        ],
        "slot int, name string, kind string",
    )
    values_df = df.select(inline("entries")).selectExpr(
        "slot", "nanvl(value, NULL) AS value"
    )
    missing_counts_df = values_df.filter("value IS NULL").groupBy("slot").count()
    numeric_slots = [
        slot for slot, feature in enumerate(space.features) if feature.kind == NUMERIC
    ]
    stats_df = summarize(values_df.filter(col("slot").isin(numeric_slots)), ["slot"])
    return (
        features_df.join(missing_counts_df, "slot", "left")
        .join(stats_df, "slot", "left")
        .selectExpr(
            "name AS feature",
            "slot AS feature_no",
            "kind",
            f"{df.count()}L AS n_rows",
            "coalesce(count, 0) AS n_missing",
            *[
                f"if(abs({name}) <= {NEGLIGIBLE}, 0, {name}) AS {name}"
                for name in SUMMARY_STATISTICS
            ],
        )
    )
