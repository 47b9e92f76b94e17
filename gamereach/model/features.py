"""The ordered feature list of a model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, inline_outer, lit, transform

from gamereach.functions.columns import (
    quote_identifiers,
    if_else,
    constant,
    quote_identifier,
)
from gamereach.functions.vectors import entry, to_vector
from gamereach.operators.scale import ScaleParams

NUMERIC = "numeric"
FLAG = "flag"
INDICATOR = "indicator"
DATE_PART = "date_part"

_UNSCALED = ScaleParams(0.0, 1.0)


class Feature(NamedTuple):
    """A model input, with its kind and source column in the catalog."""

    name: str
    kind: str
    source_column: str


@dataclass(frozen=True)
class FeatureSpace:
    """A model's features in vector slot order, with their scaling parameters."""

    features: Sequence[Feature]
    scales: Mapping[str, ScaleParams]

    @property
    def width(self) -> int:
        return len(self.features)

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def numeric_names(self) -> list[str]:
        return [feature.name for feature in self.features if feature.kind == NUMERIC]

    @property
    def dense_slots(self) -> list[int]:
        """The slots populated in every row. Indicators are stored only when nonzero."""
        return [
            slot
            for slot, feature in enumerate(self.features)
            if feature.kind != INDICATOR
        ]

    def for_model(self, entries: Column, *, already_scaled: bool = False) -> Column:
        """Replace null values with 0 and standardize numeric entries unless ``already_scaled``."""
        scales = {} if already_scaled else self.scales
        scales_by_slot = constant(
            [scales.get(name, _UNSCALED)._asdict() for name in self.names],
            "array<struct<mean: double, deviation: double>>",
        )
        needs_scaling = constant(
            [name in scales for name in self.names], "array<boolean>"
        )

        def rescale(item: Column) -> Column:
            slot = item["slot"]
            value = coalesce(item["value"], lit(0.0))
            scale = scales_by_slot[slot]
            rescaled = entry(slot, (value - scale["mean"]) / scale["deviation"])
            return if_else(needs_scaling[slot] | item["value"].isNull(), rescaled, item)

        return transform(entries, rescale)

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` column containing each row's ``entries`` as an MLlib vector.

        Flags and indicators are marked as binary in the metadata. Otherwise MLlib would derive
        split thresholds from a sample and never split on a feature too rare to appear in it.
        Callers may pass any number for these features: values above 0.5 become 1, the rest 0.
        """
        binary_mask = [feature.kind in (FLAG, INDICATOR) for feature in self.features]
        binary_by_slot = constant(binary_mask, "array<boolean>")

        def binarize(item: Column) -> Column:
            slot, value = item["slot"], item["value"]
            binarized = entry(slot, (value > 0.5).cast("double"))
            return if_else((value != 1.0) & binary_by_slot[slot], binarized, item)

        attributes = {}
        for slot, is_binary in enumerate(binary_mask):
            attributes.setdefault("binary" if is_binary else "numeric", []).append(
                {"idx": slot}
            )
        metadata = {"ml_attr": {"attrs": attributes, "num_attrs": self.width}}
        vector = to_vector(col("decided"), self.width).alias(
            "features", metadata=metadata
        )
        df = df.withColumn("decided", transform("entries", binarize))
        return df.select("*", vector).drop("decided")

    def long_form(self, df: DataFrame, key: str) -> DataFrame:
        """Explode entries into rows of key, ``feature``, ``feature_value`` and other columns."""
        key, other_cols = quote_identifier(key), quote_identifiers(
            df.drop(key, "entries").columns
        )
        name = constant(self.names, "array<string>")[col("slot")]
        # Use an outer explode so Spark does not add a filter that would recompute the entries.
        return (
            df.select(key, *other_cols, inline_outer("entries"))
            .filter("slot IS NOT NULL")
            .select(
                key, name.alias("feature"), expr("value AS feature_value"), *other_cols
            )
        )
