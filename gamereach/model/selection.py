"""Feature selection: ANOVA for numeric features, chi-square for all others.

Both tests use per-class aggregates, whose size does not grow with the number of games. Each
catalog column is scanned once for these aggregates, regardless of how many features it yields.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    expr,
    greatest,
    least,
    when,
)

from gamereach.functions.columns import (
    quote_identifiers,
    constant,
    index_of,
    quote_identifier,
)
from gamereach.functions.tails import SIGNIFICANCE, is_significant
from gamereach.model.encoding import Encoder
from gamereach.model.features import DATE_PART, FLAG, INDICATOR, NUMERIC
from gamereach.model.recipe import Recipe
from gamereach.operators.anova import anova, class_moments, f_test
from gamereach.operators.chi_square import chi_square, token_cells, value_cells
from gamereach.operators.moments import merge_moments
from gamereach.operators.ordering import add_report_rank, add_running_total
from gamereach.operators.split import SplitBoundaries
from gamereach.runtime import checkpoint, run_concurrently

FEATURE_ORDER = ["block_no", "feature"]


def _count_cells(
    encoded_df: DataFrame, encoder: Encoder, group_cols: Sequence[str]
) -> DataFrame:
    scalars_df = value_cells(encoded_df, encoder.names_of(FLAG, DATE_PART), group_cols)
    return scalars_df.unionByName(token_cells(encoded_df, encoder.prefixes, group_cols))


def _with_kept_flag(results_df: DataFrame, level: float) -> DataFrame:
    return results_df.withColumn("kept", is_significant(col("p_value"), level))


def f_tests(
    games: DataFrame, encoder: Encoder, level: float = SIGNIFICANCE
) -> DataFrame:
    """Run an F-test per numeric feature on labelled games and flag significant ones as ``kept``."""
    results_df = anova(
        encoder.transform(games), encoder.names_of(NUMERIC), encoder.layout.target
    )
    return _with_kept_flag(results_df, level)


def chi_square_tests(
    games: DataFrame, encoder: Encoder, level: float = SIGNIFICANCE
) -> DataFrame:
    """Run a chi-square test per categorical feature and flag significant ones as ``kept``."""
    target = encoder.layout.target
    cells_df = _count_cells(encoder.transform(games), encoder, [target])
    return _with_kept_flag(
        chi_square(cells_df, games.groupBy(quote_identifier(target)).count(), target),
        level,
    )


def screen_features(games: DataFrame, config: Recipe) -> tuple[Encoder, DataFrame]:
    """Fit an encoder on labelled games and test every candidate feature for significance.

    The returned DataFrame has each candidate's test result, ``kept``, ``kind``, ``source_column``
    and ``block_no``. The two tests use different columns, so each fits its own imputation values
    and they run concurrently.
    """
    layout = config.layout

    def fit_and_test(
        columns: list[str], test_fn: Callable
    ) -> tuple[Mapping, DataFrame]:
        subset_encoder = Encoder.fit(
            games, layout.with_inputs(columns), config.max_missing_share
        )
        return subset_encoder.fills, checkpoint(
            test_fn(games, subset_encoder, config.significance)
        )

    (numeric_fills, numeric_df), (categorical_fills, categorical_df) = run_concurrently(
        games.sparkSession,
        lambda: fit_and_test(layout.numeric_sources, f_tests),
        lambda: fit_and_test(layout.categorical_sources, chi_square_tests),
    )
    encoder = Encoder(layout, numeric_fills | categorical_fills)
    return encoder, _with_origin(
        numeric_df.unionByName(categorical_df, allowMissingColumns=True), encoder
    )


def _with_origin(results_df: DataFrame, encoder: Encoder) -> DataFrame:
    blocks, feature = encoder.blocks, col("feature")
    block_no = coalesce(
        index_of(feature, [block.name for block in blocks]),
        *[
            when(feature.startswith(f"{block.name}_"), index)
            for index, block in enumerate(blocks)
            if block.kind == INDICATOR
        ],
    )
    block_metadata = constant(
        [block._asdict() for block in blocks],
        "array<struct<kind: string, source_column: string>>",
    )
    return (
        results_df.withColumns(
            {"block_no": block_no, "origin": block_metadata[block_no]}
        )
        .select("*", "origin.*")
        .drop("origin")
    )


def anova_report(results_df: DataFrame) -> DataFrame:
    """Return only the ANOVA results, ranked by descending F-statistic."""
    report_df = results_df.filter("df_between IS NOT NULL").select(
        "feature", "f_value", "p_value", "df_between", "df_within", "kept"
    )
    return add_report_rank(report_df, desc_nulls_last("f_value"), "feature")


def chi_square_report(results_df: DataFrame) -> DataFrame:
    """Return only the chi-square results."""
    return results_df.filter("dof IS NOT NULL").select(
        "feature", "chi2", "dof", "p_value", "kept"
    )


def selection_report(candidates_df: DataFrame) -> DataFrame:
    """Return each candidate's selection result and, if selected, its index in the feature list."""
    results_df = candidates_df.select(
        *FEATURE_ORDER, "kind", "source_column", "p_value", "kept"
    )
    return add_running_total(
        results_df, "n_before", expr("int(kept)"), FEATURE_ORDER
    ).selectExpr(
        "feature",
        "kind",
        "source_column",
        "p_value",
        "kept",
        "if(kept, int(n_before), NULL) AS feature_no",
    )


def stability(
    games: DataFrame,
    encoder: Encoder,
    split: SplitBoundaries,
    level: float = SIGNIFICANCE,
) -> DataFrame:
    """Count how often each candidate is selected when each training fold is left out in turn.

    Games are aggregated once by fold, and each fold's aggregates are reused in every round except
    the one that leaves it out. The test set only contributes candidate features. An indicator
    that is absent from a round's training data is assigned a p-value of 1 for that round.
    """
    target = encoder.layout.target
    n_folds = split.sizes.n_folds
    numeric_cols = encoder.names_of(NUMERIC)
    group_cols = ["fold_no", target]
    encoded_df = encoder.transform(games.withColumn("fold_no", split.fold_no))
    moments_df, cells_df, sizes_df = run_concurrently(
        games.sparkSession,
        lambda: checkpoint(class_moments(encoded_df, numeric_cols, group_cols)),
        lambda: checkpoint(_count_cells(encoded_df, encoder, group_cols)),
        lambda: checkpoint(encoded_df.groupBy(quote_identifiers(group_cols)).count()),
    )

    def explode_rounds(aggregates_df: DataFrame) -> DataFrame:
        other_folds = f"explode(array_remove(sequence(0, {n_folds - 1}), fold_no))"
        return aggregates_df.withColumn("left_out", expr(other_folds))

    def sum_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
        grouped = explode_rounds(counts_df).groupBy(
            "left_out", quote_identifier(target), *keys
        )
        return grouped.agg(expr("sum(count) AS count"))

    pooled_df = merge_moments(
        explode_rounds(moments_df), ["left_out", "feature", target]
    )
    results_df = f_test(pooled_df, ["left_out", "feature"]).unionByName(
        chi_square(
            sum_counts(cells_df, "feature", "value"),
            sum_counts(sizes_df),
            target,
            by=["left_out"],
        ),
        allowMissingColumns=True,
    )
    summary_df = results_df.groupBy("feature").agg(
        expr("count(*) AS n_tests"),
        count_if(is_significant(col("p_value"), level)).alias("n_kept"),
        expr("min(p_value) AS lowest"),
        expr("max(p_value) AS highest"),
    )
    candidates_df = (
        cells_df.select("feature").union(moments_df.select("feature")).distinct()
    )
    was_absent = ~col("feature").isin(numeric_cols) & expr(
        f"coalesce(n_tests, 0) < {n_folds}"
    )
    return candidates_df.join(summary_df, "feature", "left").select(
        "feature",
        expr("int(coalesce(n_kept, 0)) AS n_rounds_kept"),
        least("lowest", when(was_absent, 1.0)).alias("min_p_value"),
        greatest("highest", when(was_absent, 1.0)).alias("max_p_value"),
    )
