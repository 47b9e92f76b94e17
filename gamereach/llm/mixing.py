"""Mix sources to target weights by entropy balancing.

A document's sampling *rate* is its expected number of copies. The rates minimize relative entropy
from sampling every document once, subject to each source meeting its target word count and no rate
exceeding the limit. The solution is an exponential tilt, ``rate = min(limit, exp(tilt * size))``,
with one dual variable per source. It affects as few documents as possible: a source is upsampled or
downsampled mostly through its longer documents.

The tilts are solved with Newton's method. Each iteration aggregates the dual's gradient and
curvature over a histogram keyed by source and document size, so a dominant source causes no skew.
Weights, targets and tilts are also DataFrames, so every site in a crawl can be a separate source.

Rates are rounded to integer copy counts by order sampling (Rosen, 1997). A document gets
``floor(rate)`` copies, plus one if its priority, a hash weighted by the rate's fractional part, is
at or below the source's cutoff. The cutoff is chosen to bring the source closest to its target.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gamereach.functions.columns import quote_identifier
from gamereach.llm.documents import id_as_long, text_or_empty
from gamereach.operators.lookup import fits_in_memory, join_lookup
from gamereach.operators.ordering import add_running_total
from gamereach.runtime import checkpoint, create_literal_df, materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_ITERATIONS = 100
# Relative tolerance between a source's expected word count and its target. Rounding covers the gap.
TOLERANCE = 1e-6
# A tilt large enough to push every rate to the limit, or to 0 when negated.
EXTREME_TILT = 1e9

Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a mix.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources get 0, or a function that
            adds ``weight`` to a DataFrame with one row per ``source`` and its ``source_size``.
            Null, NaN and negative weights are treated as 0.
        budget: Target word count of the mix, as a multiple of the corpus word count.
        max_copies: Maximum number of times a document may appear.
    """

    weights: Weights
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not (self.budget >= 0 and self.max_copies >= 1):
            raise ValueError(
                "The budget must be at least 0, and max_copies at least 1."
            )

    def weigh(self, sources: DataFrame) -> DataFrame:
        if callable(self.weights):
            weighted = self.weights(sources)
        else:
            weight_rows = [
                {"key": {"source": source}, "weight": weight}
                for source, weight in self.weights.items()
            ]
            schema = "key: struct<source: string>, weight: double"
            weight_lookup = create_literal_df(sources.sparkSession, weight_rows, schema)
            weighted = join_lookup(sources, weight_lookup, ["key"], "left", "source")
        weight = nanvl(col("weight").cast("double"), lit(0.0))
        return weighted.withColumn("weight", greatest(weight, lit(0.0)))


def _deterministic_sum(values: Column, decimals: int) -> Column:
    """Sum as decimals so that the result does not depend on task completion order."""
    return F.sum(values.cast(f"decimal(38, {decimals})")).cast("double")


def allocate_budget(budget: float, sources: DataFrame) -> DataFrame:
    """Add ``target``: the budget split by ``weight``, redistributing any excess over ``limit``."""
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = allocation >= col("limit")
        n_capped, capped_total, remaining_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("limit")).otherwise(0)),
            _deterministic_sum(when(~is_capped, col("weight")), decimals=18),
        ).first()
        if n_capped <= prev_n_capped or not remaining_weight:
            return sources.withColumn(
                "target", least(allocation, col("limit").cast("double"))
            )
        allocation = (budget - capped_total) * col("weight") / remaining_weight
        prev_n_capped = n_capped


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _initial_duals(targets: DataFrame) -> DataFrame:
    """Initialize each tilt and bracket it between 0 and the solution for one-word documents."""
    is_unused = col("target") == 0
    is_capped = col("target") >= col("limit")
    tilt_bound = ln(try_divide("target", "source_size"))
    return targets.select(
        "key",
        "source_size",
        "target",
        when(is_unused, -EXTREME_TILT)
        .when(is_capped, EXTREME_TILT)
        .otherwise(0.0)
        .alias("tilt"),
        least(tilt_bound, lit(0.0)).alias("low"),
        greatest(tilt_bound, lit(0.0)).alias("high"),
        (is_unused | is_capped).alias("solved"),
    )


def _newton_step(histogram: DataFrame, duals: DataFrame, max_copies: int) -> DataFrame:
    """Narrow each tilt's bracket and take a Newton step, or bisect if the step is out of bounds."""
    tilt = col("tilt")
    target = col("target")
    gradient = col("gradient")
    expected_words = col("words") * _sampling_rate(max_copies)
    derivative = when(
        tilt * col("size") <= math.log(max_copies), expected_words * col("size")
    )
    converged = F.abs(gradient) <= TOLERANCE * greatest(target, lit(1.0))
    low = when(gradient > 0, col("low")).otherwise(tilt)
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(gradient, "curvature")
    next_tilt = (
        when(converged, tilt)
        .when(newton_tilt.between(low, high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    return (
        histogram.join(duals, "key")
        .groupBy(duals.columns)
        .agg(
            (_deterministic_sum(expected_words, decimals=12) - target).alias(
                "gradient"
            ),
            _deterministic_sum(derivative, decimals=12).alias("curvature"),
        )
        .withColumns({"tilt": next_tilt, "low": low, "high": high, "solved": converged})
        .select(duals.columns)
    )


def _solve_tilts(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, its target word count and the tilt that meets that target."""
    histogram = checkpoint(
        sizes.groupBy("key", "size").agg(F.sum("size").alias("words"))
    )
    sources = histogram.groupBy("key").agg(F.sum("words").alias("source_size"))
    sources = checkpoint(config.weigh(sources.withColumn("source", col("key.source"))))
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    sources_with_limits = sources.withColumn(
        "limit", config.max_copies * col("source_size")
    )
    duals = _initial_duals(
        allocate_budget(config.budget * total_words, sources_with_limits)
    )
    # Solved sources are filtered out, so a table small enough to broadcast at the start stays so.
    can_broadcast = fits_in_memory(duals)
    solved_dfs = []
    for _ in range(MAX_ITERATIONS):
        solved_dfs.append(duals.filter("solved").drop("low", "high", "solved"))
        unsolved = duals.filter("NOT solved")
        if unsolved.isEmpty():
            return reduce(DataFrame.unionByName, solved_dfs)
        unsolved = broadcast(unsolved) if can_broadcast else unsolved
        duals = checkpoint(_newton_step(histogram, unsolved, config.max_copies))
    raise ArithmeticError("The sources' tilts did not converge.")


@dataclass(frozen=True)
class Mix:
    """A solved mix. A document's copy count depends only on its own row and its source's row.

    A text's size is its word count, split on ASCII whitespace. Null and empty texts have size 0 and
    add no words, so they are never sampled. Null is treated as a regular source. Each source ends
    up within half a document of its target; duplicate rows always get the same copy count and count
    as one document for this bound. Empty input produces an empty mix. Results are deterministic
    regardless of partitioning.
    """

    recipe: MixConfig
    rows: DataFrame
    sizes: DataFrame
    sources: DataFrame

    @classmethod
    def solve(
        cls,
        docs: DataFrame,
        config: MixConfig,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ) -> Mix:
        rows = docs.select(
            struct("*").alias("row"),
            id_as_long(id_col).alias("doc_id"),
            # Wrap the source in a struct to get a null-safe join key.
            struct(
                col(quote_identifier(source_col)).cast("string").alias("source")
            ).alias("key"),
            regexp_count(text_or_empty(text_col), lit(WORD)).cast("long").alias("size"),
        )
        sizes = materialize(rows.drop("row"), "document-sizes")
        sources = _solve_tilts(sizes, config)
        cutoffs = _compute_priority_cutoffs(
            _with_sampling_rates(sizes, sources, config)
        )
        return cls(
            config, rows, sizes, checkpoint(sources.join(cutoffs, "key", "left"))
        )

    def _with_copies(self, docs: DataFrame) -> DataFrame:
        extra_copy = coalesce(col("priority") <= col("cutoff"), lit(False)).cast("int")
        docs_with_rates = _with_sampling_rates(docs, self.sources, self.recipe)
        return docs_with_rates.withColumn(
            "copies", (floor("rate") + extra_copy).cast("int")
        )

    def report(self) -> DataFrame:
        """Report each row's ``size``, source size and target, and sampled words (``taken``)."""
        sampled_words = (col("copies") * col("size")).alias("taken")
        return self._with_copies(self.sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "key.source",
            "rate",
            "copies",
        )

    def documents(self, interleaved: bool = False) -> DataFrame:
        """Return the input rows, each repeated according to its copy count.

        Args:
            interleaved: Shuffle rows into a seeded order to spread out documents from the same
                source and copies of the same document. If false, text is only shuffled when there
                are too many sources to broadcast.
        """
        copies = expr("posexplode(array_repeat(true, copies)) AS (copy_no, taken)")
        sampled = self._with_copies(self.rows).select("row", "doc_id", "size", copies)
        if interleaved:
            shuffle_key = xxhash64("copy_no", "doc_id", "size", lit(self.recipe.seed))
            sampled = sampled.repartition(shuffle_key).sortWithinPartitions(shuffle_key)
        return sampled.select("row.*")


def _with_sampling_rates(
    docs: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Add ``rate`` and ``priority``. The priority is null when the rate is an integer."""
    rate = when(col("size") > 0, _sampling_rate(config.max_copies)).otherwise(0.0)
    doc_hash = xxhash64("doc_id", "size", lit(config.seed))
    uniform = (shiftrightunsigned(doc_hash, 12) + 0.5) / 2**52
    fraction = col("rate") - floor("rate")
    priority = when(
        fraction > 0, ln(uniform / (1 - uniform)) - ln(fraction / (1 - fraction))
    )
    docs_with_tilts = join_lookup(docs, sources, ["key"], "inner", "doc_id")
    return docs_with_tilts.withColumn("rate", rate).withColumn("priority", priority)


def _compute_priority_cutoffs(docs_with_rates: DataFrame) -> DataFrame:
    """Find each source's largest priority value whose extra copies bring it closer to its target."""
    shortfalls = docs_with_rates.groupBy("key").agg(
        (F.max("target") - F.sum(floor("rate") * col("size"))).alias("missing")
    )
    words_by_priority = (
        docs_with_rates.filter("priority IS NOT NULL")
        .groupBy("key", "priority")
        .agg(F.sum("size").alias("words"))
    )
    running_totals = add_running_total(
        words_by_priority, "earlier", col("words"), ["priority"], ["key"]
    )
    return (
        join_lookup(running_totals, shortfalls, ["key"], "inner", "priority")
        .filter("earlier + words / 2 <= missing")
        .groupBy("key")
        .agg(F.max("priority").alias("cutoff"))
    )
