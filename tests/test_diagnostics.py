"""Tests for diagnostics that score many variants of each held-out game."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import Vectors
from gamereach.model import features
from gamereach.operators import variants


def listed(variants_df) -> list[list[float]]:
    return [
        row.features.toArray().tolist()
        for row in variants_df.orderBy("id", "variant").collect()
    ]


def test_slot_substitution_replaces_stored_values_and_implicit_zeros(spark):
    original = Vectors.sparse(4, {0: 1, 2: 3})
    donor = Vectors.sparse(4, {0: 6, 1: 7, 3: 9})
    rows = [(0, original, donor), (1, original, Vectors.sparse(4, {}))]
    df = spark.createDataFrame(rows, ["id", "features", "donated"]).coalesce(1)
    assert listed(variants.substitute_slot_ranges(df, [(0, 1), (1, 2), (0, 4)])) == [
        *([6, 0, 3, 0], [1, 7, 0, 0], [6, 7, 0, 9]),
        *([0, 0, 3, 0], [1, 0, 0, 0], [0, 0, 0, 0]),
    ]
