"""Upper-tail probabilities (p-values) of the F and chi-square distributions.

Spark SQL has no distribution functions, but Spark ships with Apache Commons Math, whose static
methods ``reflect`` can call. This computes p-values without collecting statistics to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, reflect, when

from gamereach.functions.columns import bind

SIGNIFICANCE = 0.05
SMALLEST_P_VALUE = 1e-300

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def _probability(class_name: str, method: str, *args: Column) -> Column:
    """Call a Commons Math special function. Results near underflow are inaccurate and become 0."""
    result = reflect(lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), lit(method), *args)
    return bind(
        result.cast("double"), lambda p: when(p < SMALLEST_P_VALUE, 0.0).otherwise(p)
    )


def f_p_value(f_value: Column, df_between: Column, df_within: Column) -> Column:
    """Return the upper-tail p-value of an F statistic, or null if the statistic is null."""
    beta_x = df_within / (df_within + df_between * f_value)
    p_value = _probability(
        "Beta", "regularizedBeta", beta_x, df_within / 2, df_between / 2
    )
    return when(f_value.isNotNull(), p_value)


def chi_square_p_value(chi2: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic, or 1 for zero degrees of freedom."""
    p_value = _probability("Gamma", "regularizedGammaQ", dof / 2, chi2 / 2)
    return when(dof > 0, p_value).otherwise(1.0)


def is_significant(p_value: Column, alpha: float = SIGNIFICANCE) -> Column:
    """Check whether a p-value is strictly below ``alpha``. Undefined p-values return false."""
    return coalesce(p_value < alpha, lit(False))
