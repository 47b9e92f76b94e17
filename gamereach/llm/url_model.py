"""Classify addresses as blocked or allowed by the likelihood ratio of two character n-gram models.

Each class has a variable-order Markov model that predicts a character from the longest sufficiently
frequent context, interpolating each order with the next lower one using Witten-Bell smoothing. An
address's score is the log-likelihood under the blocked model minus that under the allowed model,
averaged over its characters and end marker. Platt scaling, fitted on held-out addresses, converts
scores to probabilities.

Counting and scoring use built-in Spark expressions. The models are DataFrames that grow with the
training data, so they are joined by key and never need to fit in a single process's memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from gamereach.operators.lookup import join_salted
from gamereach.runtime import materialize

CLASSES = ("blocked", "allowed")
START, END = "\x02", "\x03"
# Unseen characters back off to a uniform probability of 1 / ALPHABET_SIZE.
ALPHABET_SIZE = 256
# Scores are rounded to this many decimals for calibration to bound the number of rows collected.
SCORE_DECIMALS = 3

_CONTEXT = "left(run, length(run) - 1)"


@dataclass(frozen=True)
class UrlTrainingConfig:
    """Training parameters for the URL models.

    Attributes:
        max_order: Maximum context length, in characters.
        min_count: Minimum n-gram count. Rarer n-grams back off to lower orders.
        holdout_folds: Number of folds. One fold is held out for calibration.
    """

    max_order: int = 6
    min_count: int = 3
    holdout_folds: int = 5


def _char_windows(address: Column, max_order: int) -> Column:
    """Return sliding windows of ``max_order + 1`` characters over the START/END-padded address."""
    padded = concat(lit(START * max_order), address, lit(END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)


def _with_ngrams(windows: DataFrame, max_order: int) -> DataFrame:
    """Explode each ``window`` by ``order``, with its last ``order + 1`` characters as ``run``."""
    orders = explode(sequence(lit(0), lit(max_order)))
    return windows.withColumn("order", orders).withColumn(
        "run", expr("right(window, order + 1)")
    )


@dataclass(frozen=True)
class MarkovPair:
    """Markov models for the blocked and allowed classes.

    Attributes:
        runs: Per-class counts for each character n-gram (``run``).
        contexts: Per-class statistics for each ``context`` (an n-gram without its last character):
            the normalizing total ``<class>_all`` and the backoff weight ``<class>_lower`` for the
            next lower order.
    """

    runs: DataFrame
    contexts: DataFrame
    max_order: int

    @classmethod
    def count(cls, examples: DataFrame, training: UrlTrainingConfig) -> MarkovPair:
        window_counts = (
            examples.select(
                "blocked", explode(_char_windows(col("address"), training.max_order))
            )
            .groupBy(col("col").alias("window"))
            .agg(
                count_if("blocked").alias("blocked"),
                expr("count_if(NOT blocked) AS allowed"),
            )
        )
        counts = materialize(
            _with_ngrams(window_counts, training.max_order)
            .groupBy("run")
            .agg(*(F.sum(name).alias(name) for name in CLASSES)),
            "url-runs",
        )
        is_frequent = col("blocked") + col("allowed") >= training.min_count
        backoff = {
            f"{name}_lower": 1 - _class_fraction(f"{name}_own", name)
            for name in CLASSES
        }
        contexts = (
            counts.groupBy(expr(_CONTEXT).alias("context"))
            .agg(
                bool_or(is_frequent).alias("needed"),
                # Witten-Bell: each distinct next character adds one count for the lower order.
                *(
                    expr(f"sum({name}) + count_if({name} > 0) AS {name}_all")
                    for name in CLASSES
                ),
                *(
                    F.sum(when(is_frequent, col(name))).alias(f"{name}_own")
                    for name in CLASSES
                ),
            )
            .filter("needed")
            .withColumns(backoff)
            .select("context", *(f"{name}_all" for name in CLASSES), *backoff)
        )
        return cls(
            counts.filter(is_frequent),
            materialize(contexts, "url-contexts"),
            training.max_order,
        )

    def probabilities(self, windows: DataFrame) -> DataFrame:
        """Return the probability ``<class>_p`` of the last character of each distinct ``window``.

        An n-gram's probability depends on that of its (n-1)-gram suffix, so orders are interpolated
        from lowest to highest. Each n-gram is computed once, however many windows share it.
        """
        unique_windows = materialize(windows.select("window").distinct(), "url-windows")
        # After deduplication, a context has one row per next character and a suffix has one row
        # per preceding character, so the join keys are not skewed.
        terms = materialize(
            _with_ngrams(unique_windows, self.max_order)
            .select("run")
            .distinct()
            .join(self.runs, "run", "left")
            .join(self.contexts, expr(_CONTEXT) == col("context"), "left")
            .select(
                "run",
                expr("length(run) - 1 AS order"),
                *(_class_fraction(name, name).alias(f"{name}_own") for name in CLASSES),
                *(
                    expr(f"coalesce({name}_lower, 1) AS {name}_lower")
                    for name in CLASSES
                ),
            ),
            "url-terms",
        )
        prob_exprs = [
            f"{name}_own + {name}_lower * {name}_p AS {name}_p" for name in CLASSES
        ]
        uniform = {f"{name}_p": lit(1 / ALPHABET_SIZE) for name in CLASSES}
        interpolated = (
            terms.filter("order = 0")
            .withColumns(uniform)
            .selectExpr("run", *prob_exprs)
        )
        for order in range(1, self.max_order + 1):
            interpolated = (
                terms.filter(col("order") == order)
                .withColumn("shorter", expr("substring(run, 2)"))
                .join(
                    interpolated.withColumnRenamed("run", "shorter"), "shorter", "left"
                )
                .selectExpr("run", *prob_exprs)
            )
        return interpolated.withColumnRenamed("run", "window")

    def log_ratios(self, addresses: DataFrame) -> DataFrame:
        """Return ``digest`` and ``log_ratio`` for each row. ``address`` values must be distinct."""
        windows = addresses.select(
            address_digest(col("address")).alias("digest"),
            _char_windows(col("address"), self.max_order).alias("windows"),
        ).select("digest", explode_outer("windows").alias("window"))
        # Use decimals instead of doubles so that the sum does not depend on shuffle order.
        log_ratio = expr(
            "cast(ln(blocked_p / allowed_p) AS decimal(18, 15)) AS log_ratio"
        )
        ratios = materialize(
            self.probabilities(windows).select("window", log_ratio), "url-ratios"
        )
        return (
            join_salted(windows, ratios, ["window"], "left", "digest")
            .groupBy("digest")
            .agg(avg("log_ratio").cast("double").alias("log_ratio"))
        )


def _class_fraction(count_col: str, class_name: str) -> Column:
    return coalesce(try_divide(count_col, f"{class_name}_all"), lit(0.0))


def address_digest(address: Column) -> Column:
    """Hash an address to a fixed-size key for its per-character rows."""
    return unhex(sha2(address, 256))


def fit_logistic(bins: Sequence[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit a slope and intercept to ``(score, blocked, allowed)`` counts using Platt scaling.

    Targets are smoothed with one pseudocount per class. Weak L2 regularization towards slope 1 and
    intercept 0 keeps the solution unique when the fit is underdetermined.
    """
    n_blocked, n_allowed = (sum(row[i] for row in bins) for i in (1, 2))
    pos_target = (n_blocked + 1) / (n_blocked + 2)
    neg_target = 1 / (n_allowed + 2)
    l2 = 1e-3
    points = [
        (x, pos + neg, pos * pos_target + neg * neg_target) for x, pos, neg in bins
    ]

    def loss(slope: float, intercept: float) -> float:
        total = l2 / 2 * ((slope - 1) ** 2 + intercept**2)
        for x, count, target in points:
            z = slope * x + intercept
            total += count * (max(z, 0) + math.log1p(math.exp(-abs(z)))) - target * z
        return total

    slope, intercept = 1.0, 0.0
    for _ in range(100):
        grad_slope = l2 * (slope - 1)
        grad_intercept = l2 * intercept
        h11 = l2
        h12 = 0.0
        h22 = l2
        for x, count, target in points:
            p = (1 + math.tanh((slope * x + intercept) / 2)) / 2
            error = count * p - target
            curvature = count * p * (1 - p)
            grad_slope = grad_slope + error * x
            grad_intercept = grad_intercept + error
            h11 = h11 + curvature * x * x
            h12 = h12 + curvature * x
            h22 = h22 + curvature
        step = (
            h22 * grad_slope - h12 * grad_intercept,
            h11 * grad_intercept - h12 * grad_slope,
        )
        scale = 1 / (h11 * h22 - h12 * h12)
        prev_loss = loss(slope, intercept)
        while loss(slope - scale * step[0], intercept - scale * step[1]) > prev_loss:
            scale /= 2
        slope, intercept = slope - scale * step[0], intercept - scale * step[1]
        if prev_loss - loss(slope, intercept) <= 1e-12 * prev_loss:
            break
    return slope, intercept


@dataclass(frozen=True)
class UrlModel:
    """A pair of language models with a calibrated log-likelihood ratio.

    Attributes:
        own_ratios: ``digest`` and ``log_ratio`` of the addresses passed to ``fit``.
    """

    markov: MarkovPair
    slope: float
    intercept: float
    own_ratios: DataFrame

    @classmethod
    def fit(
        cls, examples: DataFrame, training: UrlTrainingConfig = UrlTrainingConfig()
    ) -> UrlModel:
        """Fit the model on ``address`` and ``blocked`` columns, with one row per address.

        Rows with a null ``blocked`` label are excluded from training. Calibration needs the log
        ratios of the held-out rows, and the same pass computes the rest for reuse by ``score``.
        """
        labelled = examples.filter("blocked IS NOT NULL")
        is_holdout = pmod(xxhash64("address"), lit(training.holdout_folds)) == 0
        markov = MarkovPair.count(labelled.filter(~is_holdout), training)
        ratios = materialize(markov.log_ratios(examples), "url-scores")
        bins = (
            labelled.filter(is_holdout)
            .select(address_digest(col("address")).alias("digest"), "blocked")
            .join(ratios, "digest")
            .groupBy(F.round("log_ratio", SCORE_DECIMALS))
            .agg(count_if("blocked"), expr("count_if(NOT blocked)"))
        )
        return cls(markov, *fit_logistic(sorted(bins.collect())), ratios)

    def score(self, addresses: DataFrame | None = None) -> DataFrame:
        """Return ``digest``, ``log_ratio`` and ``block_probability`` for each ``address``.

        Addresses must be distinct. Defaults to the addresses passed to ``fit``.
        """
        ratios = (
            self.own_ratios if addresses is None else self.markov.log_ratios(addresses)
        )
        allow_odds = exp(-(col("log_ratio") * self.slope + self.intercept))
        return ratios.withColumn("block_probability", 1 / (1 + allow_odds))
