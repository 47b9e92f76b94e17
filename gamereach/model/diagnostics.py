"""Diagnostics for a fitted model on the holdout set. Nothing here trains a model."""

from __future__ import annotations

from itertools import groupby, starmap

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lit

from gamereach.functions.columns import constant, quote_identifier
from gamereach.functions.tokens import tokens
from gamereach.functions.vectors import ENTRIES_TYPE
from gamereach.model.features import NUMERIC
from gamereach.model.popularity import PopularityModel
from gamereach.model.preparation import Preprocessor
from gamereach.model.training import LABEL, TrainingSet
from gamereach.operators.labels import decode_score
from gamereach.operators.metrics import regression_metrics
from gamereach.operators.quantiles import evenly_spaced_quantiles
from gamereach.operators.reshape import unpivot_numeric
from gamereach.operators.split import ShuffleOrder
from gamereach.operators.variants import substitute_slot_ranges, substitute_slot_values
from gamereach.runtime import checkpoint, shuffle_partitions, create_literal_df


def error_by_token(
    model: PopularityModel, df: DataFrame, list_column: str
) -> DataFrame:
    """Compute regression metrics grouped by each ``token`` of a raw list column."""
    scored_df = model.forest.transform(df)
    token = explode(tokens(quote_identifier(list_column))).alias("token")
    return regression_metrics(
        scored_df.select(LABEL, "score", token), LABEL, by=["token"]
    )


def probabilities_by_class(model: PopularityModel, df: DataFrame) -> DataFrame:
    """Return a classifier's probability per game and class. Ties predict the lowest class code."""
    key = quote_identifier(model.preparation.layout.key)
    return (
        model.forest.transform(df)
        .select(key, LABEL, vector_to_array("probability").alias("shares"))
        .withColumn("best", expr("array_position(shares, array_max(shares)) - 1"))
        .select(key, LABEL, "best", expr("posexplode(shares) AS (code, probability)"))
        .select(
            key,
            decode_score(col("code"), model.preparation.classes).alias(
                "candidate_owners"
            ),
            "probability",
            expr(f"code = {LABEL} AS is_actual"),
            expr("code = best AS is_predicted"),
        )
    )


def _source_spans(model: PopularityModel) -> list[dict]:
    """Return the slot range and total impurity-based importance of each source column."""
    features = model.space.features
    importances = model.forest.featureImportances.toArray()
    spans = []
    for source, group in groupby(
        range(len(features)), lambda slot: features[slot].source_column
    ):
        slots = list(group)
        spans.append(
            {
                "source_column": source,
                "first_slot": slots[0],
                "n_features": len(slots),
                "impurity_share": float(importances[slots].sum()),
            }
        )
    return spans


def permutation_importance(model: PopularityModel, data: TrainingSet) -> DataFrame:
    """Compute the increase in holdout MSE when each source column's features are permuted.

    Two seeded orderings of the test set are joined one-to-one to pair each game with a donor row.
    This single join is reused for all source columns, substituting the donor's features for one
    column at a time.
    """
    test_df = data.test.withColumnRenamed(data.recipe.layout.key, "key")
    seed = data.recipe.seed

    def add_index(df: DataFrame, order_seed: int) -> DataFrame:
        return ShuffleOrder.fit(test_df, "key", order_seed).number(df)

    base_error = expr(f"pow({LABEL} - score, 2) AS base_error")
    base_df = model.forest.transform(test_df).select(
        "key", LABEL, base_error, "features"
    )
    donor_df = test_df.select("key", expr("features AS donated"))
    pairs_df = add_index(base_df, seed + 1).join(
        add_index(donor_df, seed + 2).drop("key"), "shuffle_no"
    )
    # Each pair is scored once per column, so Spark would underestimate the work from input size.
    pairs_df = checkpoint(
        pairs_df.repartition(shuffle_partitions(test_df.sparkSession), "key")
    )
    base_mse = pairs_df.agg(avg("base_error")).first()[0]

    spans = _source_spans(model)
    span_lookup = constant(
        spans,
        "array<struct<source_column: string, n_features: int, impurity_share: double>>",
    )
    slot_ranges = [(span["first_slot"], span["n_features"]) for span in spans]
    permuted_df = substitute_slot_ranges(
        pairs_df.select(LABEL, "base_error", "features", "donated"), slot_ranges
    )
    return (
        model.score_vectors(permuted_df)
        .groupBy("variant")
        .agg(expr(f"avg(pow({LABEL} - score, 2) - base_error) AS mse_increase"))
        .select(span_lookup[col("variant")].alias("span"), "mse_increase")
        .select("span.*", "mse_increase")
        .select(
            "source_column",
            "n_features",
            lit(base_mse).alias("base_mse"),
            (col("mse_increase") + base_mse).alias("permuted_mse"),
            "mse_increase",
            "impurity_share",
        )
    )


def partial_dependence(
    model: PopularityModel, games: DataFrame, test_games: DataFrame, n_steps: int = 10
) -> DataFrame:
    """Compute the mean test score with each numeric feature fixed at each of its grid values.

    Grid values are evenly spaced quantiles of the imputed, unscaled feature in ``games``.
    All variants of all test games are scored in one pass. Duplicate grid values share a variant,
    and features that the forest never splits on reuse the baseline score.
    """
    spark = games.sparkSession
    preprocessor = model.preparation
    space = model.space
    grids = _build_grids(preprocessor, games, n_steps)
    importances = model.forest.featureImportances.toArray()
    variants = sorted(
        {(slot, value) for slot, _, value in grids if importances[slot] > 0}
    )

    def build_scaled_row(slot: int, value: float) -> dict:
        scale = space.scales[space.names[slot]]
        return {
            "entries": [{"slot": slot, "value": (value - scale.mean) / scale.deviation}]
        }

    # Convert grid values to vectors so they are rounded exactly like real feature values.
    points_df = create_literal_df(
        spark, starmap(build_scaled_row, variants), f"entries {ENTRIES_TYPE}"
    )
    vectors = space.with_vectors(points_df).select("features").collect()
    overrides = [(vector.indices[0], vector.values[0]) for (vector,) in vectors]
    # Each game is scored once per variant, so Spark would underestimate the work from input size.
    test_df = preprocessor.transform(test_games).repartition(shuffle_partitions(spark))
    # The last variant is the baseline: it matches no slot, so the features are unchanged.
    variants_df = substitute_slot_values(
        space.with_vectors(test_df).select("features"), [*overrides, (-1, 0.0)]
    )
    stats_df = (
        model.score_vectors(variants_df)
        .groupBy("variant")
        .agg(F.count("*"), avg("score"))
    )
    variant_stats = {index: (count, mean) for index, count, mean in stats_df.collect()}
    n_games, base_score = variant_stats.pop(len(variants), (0, None))
    mean_scores = {variants[index]: mean for index, (_, mean) in variant_stats.items()}
    report = [
        {
            "feature": space.names[slot],
            "grid_no": step,
            "grid_value": value,
            "n_games": n_games,
            "base_score": base_score,
            "mean_score": mean_scores.get((slot, value), base_score),
        }
        for slot, step, value in grids
    ]
    schema = (
        "feature string, grid_no int, grid_value double, n_games bigint, base_score double,"
        " mean_score double"
    )
    return create_literal_df(spark, report, schema)


def _build_grids(
    preprocessor: Preprocessor, games: DataFrame, n_steps: int
) -> list[tuple]:
    """Return (slot, step, unscaled value) for each grid point of the model's numeric features."""
    encoder = preprocessor.encoder
    names = preprocessor.space.names
    external_names = {
        name: encoder.spellings.get(name, name) for name in encoder.names_of(NUMERIC)
    }
    slots = {
        column: names.index(name)
        for column, name in external_names.items()
        if name in names
    }
    values_df = unpivot_numeric(encoder.transform(games), list(slots), "feature")
    points = evenly_spaced_quantiles(values_df, ["feature"], n_steps).collect()
    return sorted((slots[column], step, value) for column, step, value in points)
