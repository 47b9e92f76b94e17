"""Jobs that evaluate a saved model against outcomes observed later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, to_date, when

from gamereach.catalog import GAMES, Layout
from gamereach.functions.columns import quote_identifiers, quote_identifier
from gamereach.model.popularity import PopularityModel
from gamereach.operators.labels import encode_label
from gamereach.operators.metrics import regression_metrics
from gamereach.operators.temporal import join_next_event
from gamereach.runtime import repartition_small_input, materialize
from gamereach.sources.versions import VersionedFolder


def with_outcomes(
    requests: DataFrame, crawls: DataFrame, layout: Layout = GAMES
) -> DataFrame:
    """Join each distinct request to the first later crawl of its game with a non-null label."""
    observed = crawls.select(
        quote_identifiers([layout.key, "update_id", "crawled_at", layout.target])
    )
    return join_next_event(
        requests,
        observed.dropna(subset=[quote_identifier(layout.target)]),
        layout.key,
        probe_time="requested_at",
        probe_id="request_id",
        event_time="crawled_at",
        event_id="update_id",
    )


def evaluate_served(
    requests: DataFrame, crawls: DataFrame, model_folder: str, output: str
) -> DataFrame:
    """Evaluate predictions against the next observed labels, grouped by request day.

    Requests without an outcome are counted as pending, and those with a class unknown to the model
    are counted separately. Error metrics cover only the remaining requests. Writes ``report``.
    """
    spark = requests.sparkSession
    model = PopularityModel.load(spark, model_folder)
    layout = model.preparation.layout
    outcome = col(quote_identifier(model.preparation.layout.target))
    # Score before the join to shuffle narrow rows instead of full payloads.
    predictions = model.score_payloads(
        repartition_small_input(requests), ["request_id", layout.key, "requested_at"]
    )
    predictions = materialize(predictions.drop("probabilities"), "answers")
    is_known_class = col("code").isNotNull()
    eval_df = (
        with_outcomes(predictions, crawls, layout)
        .withColumn("code", encode_label(outcome, model.preparation.classes))
        .withColumns(
            {
                "request_day": to_date("requested_at"),
                "score": when(is_known_class, col("score")),
            }
        )
    )
    is_correct = when(is_known_class, col("predicted_owners").eqNullSafe(outcome))
    extra_aggs = [
        count("*").alias("n_requests"),
        count_if(outcome.isNull()).alias("n_pending"),
        avg(is_correct.cast("double")).alias("hit_share"),
    ]
    report = regression_metrics(
        eval_df, "code", by=["request_day"], also=extra_aggs
    ).selectExpr(
        "request_day",
        "n_requests",
        "n_pending",
        "n_requests - n_pending - n_eval AS n_unknown_class",
        "n_eval",
        "mean_label AS mean_code",
        "label_variance AS code_variance",
        "mean_score",
        "mse",
        "r2",
        "hit_share",
    )
    with VersionedFolder(spark, output).publish() as version:
        return version.write("report", report)
