"""Standardization to zero mean and unit population standard deviation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from gamereach.functions.columns import sql_double, sql_number
from gamereach.operators.moments import compute_moments
from gamereach.operators.reshape import replace_columns, unpivot_numeric


class ScaleParams(NamedTuple):
    """A column's standardization parameters. ``mean`` is None if there were no values to fit."""

    mean: float | None
    deviation: float

    @classmethod
    def of(cls, mean: float | None, variance: float | None) -> ScaleParams:
        """Build from a mean and variance. A constant column gets deviation 1 and scales to 0."""
        return cls(mean, math.sqrt(variance) if variance else 1.0)


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, ScaleParams]:
    """Fit standardization parameters for each column, ignoring null and NaN values."""
    moment_rows = compute_moments(
        unpivot_numeric(df, columns, "measure"), ["measure"]
    ).collect()
    scales = {
        row.measure: ScaleParams.of(row.mean, row.variance) for row in moment_rows
    }
    return {name: scales.get(name, ScaleParams.of(None, None)) for name in columns}


def apply_scales(df: DataFrame, scales: Mapping[str, ScaleParams]) -> DataFrame:
    """Standardize the columns in ``scales``. Null and NaN inputs produce null."""
    scaled_exprs = {
        name: f"({sql_number(name)} - {sql_double(mean)}) / {sql_double(stddev)}"
        for name, (mean, stddev) in scales.items()
    }
    return replace_columns(df, scaled_exprs)
