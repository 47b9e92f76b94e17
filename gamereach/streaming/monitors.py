"""Streaming jobs that monitor crawls and scoring requests for drift that makes the model stale.

After every batch, each job publishes its full ``report`` as a new version of its output folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, rank

from gamereach.catalog import GAMES, Layout
from gamereach.functions.columns import constant, quote_identifier
from gamereach.functions.values import feature_number
from gamereach.model.alignment import unzip_payload
from gamereach.operators.anova import f_test
from gamereach.operators.crawls import get_latest_crawls, listed
from gamereach.operators.lookup import join_lookup
from gamereach.operators.moments import compute_moments, merge_moments
from gamereach.operators.profile import is_too_sparse, nan_to_null
from gamereach.operators.reshape import unpivot_numeric, add_missing_groups
from gamereach.operators.scale import ScaleParams
from gamereach.operators.vocabulary import TOKEN_KEY, explode_tokens
from gamereach.runtime import create_literal_df
from gamereach.sources.running import MergeOnReadTable
from gamereach.streaming.runner import (
    StreamJob,
    start_report_stream,
    publish_report,
    read_report,
    start,
)

# Bucket IDs are persisted with the games, so this must not change for an existing output folder.
KEY_BUCKETS = 1024


def daily_gaps(
    crawls: DataFrame, output: str, layout: Layout = GAMES, every: str | None = None
) -> StreamJob:
    """Count missing values per crawl day and model column, and flag columns that are too sparse."""
    columns = layout.model_columns
    null_flags = ", ".join(f"{quote_identifier(name)} IS NULL" for name in columns)
    null_counts = ", ".join(f"count_if(gaps[{i}])" for i in range(len(columns)))
    report = (
        nan_to_null(crawls)
        .selectExpr(
            "update_id", "date(crawled_at) AS crawl_day", f"array({null_flags}) AS gaps"
        )
        .dropDuplicates(["update_id"])
        .groupBy("crawl_day")
        .agg(expr("count(*) AS n_crawls"), expr(f"array({null_counts}) AS counts"))
        .selectExpr(
            "crawl_day", "n_crawls", "posexplode(counts) AS (place, missing_count)"
        )
        .select(
            "crawl_day",
            constant(columns, "array<string>")[col("place")].alias("column_name"),
            "n_crawls",
            "missing_count",
            expr("missing_count / n_crawls AS missing_share"),
            is_too_sparse(col("missing_count"), col("n_crawls")).alias("too_sparse"),
        )
    )
    return start_report_stream(report, output, every)


def monitor_new_tokens(
    crawls: DataFrame,
    training_games: DataFrame,
    output: str,
    layout: Layout = GAMES,
    every: str | None = None,
) -> StreamJob:
    """Report the first-seen time, crawl count and game count of tokens unseen in training.

    The (token, crawl) and (token, game) pairs are kept only as deduplication state. Each batch
    receives the new pairs and writes one row of count deltas per token.
    """
    spark = crawls.sparkSession
    list_cols = list(layout.indicator_lists)
    key = layout.key
    crawl_tokens = explode_tokens(crawls, list_cols, ["update_id", key, "crawled_at"])
    vocabulary = explode_tokens(training_games, list_cols).distinct()
    stack_expr = (
        f"stack(2, update_id, NULL, NULL, {quote_identifier(key)}) AS (crawl, game)"
    )
    new_pairs = (
        join_lookup(
            crawl_tokens, vocabulary, TOKEN_KEY, "left_anti", spread_by="update_id"
        )
        .selectExpr(*TOKEN_KEY, "crawled_at", stack_expr)
        .dropDuplicates([*TOKEN_KEY, "crawl", "game"])
        .selectExpr(
            *TOKEN_KEY,
            "crawled_at AS first_crawled_at",
            "bigint(crawl IS NOT NULL) AS n_crawls",
            "bigint(game IS NOT NULL) AS n_games",
        )
    )

    def aggregate_by_token(df: DataFrame) -> DataFrame:
        return df.groupBy(*TOKEN_KEY).agg(
            expr("min(first_crawled_at) AS first_crawled_at"),
            expr("sum(n_crawls) AS n_crawls"),
            expr("sum(n_games) AS n_games"),
        )

    totals = MergeOnReadTable(spark, f"{output}/tokens", aggregate_by_token)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        totals.add(batch_id, aggregate_by_token(batch))
        publish_report(totals.read(), output, batch_id)

    query = start(
        spark, new_pairs.writeStream.foreachBatch(process_batch), output, every
    )
    return StreamJob(query, lambda: read_report(spark, output))


def monitor_request_drift(
    requests: DataFrame,
    scales: Mapping[str, ScaleParams],
    output: str,
    every: str | None = None,
) -> StreamJob:
    """Report the mean shift and the counts of values defaulted to 0, per request day and measure.

    Args:
        scales: The measures to monitor, with their baseline mean and standard deviation.
    """
    names, texts = unzip_payload(col("payload"))
    arrays = {
        "names": names,
        "texts": texts,
        "wanted": constant(list(scales), "array<string>"),
    }
    positions = [
        f"int(array_position(names, wanted[{i}])) - 1" for i in range(len(scales))
    ]
    value_exprs = [
        f"struct({pos} >= 0 AS is_given, get(texts, {pos}) AS text)"
        for pos in positions
    ]
    baseline = constant(
        [{"measure": name, **scale._asdict()} for name, scale in scales.items()],
        "array<struct<measure: string, mean: double, deviation: double>>",
    )[col("slot")]
    report = (
        requests.withColumns(arrays)
        .selectExpr(
            "request_id",
            "date(requested_at) AS request_day",
            f"array({', '.join(value_exprs)}) AS readings",
        )
        .dropDuplicates(["request_id"])
        .selectExpr("request_day", "posexplode_outer(readings) AS (slot, reading)")
        .select(
            "*", "reading.is_given", feature_number(col("reading.text")).alias("value")
        )
        .groupBy("request_day", "slot")
        .agg(
            expr("count(*) AS n_requests"),
            expr("count_if(NOT is_given) AS n_absent"),
            expr("count_if(is_given AND value IS NULL) AS n_unreadable"),
            expr("avg(coalesce(value, 0)) AS mean_value"),
        )
        .select(
            "request_day",
            baseline["measure"].alias("measure"),
            "n_requests",
            "n_absent",
            "n_unreadable",
            "mean_value",
            ((col("mean_value") - baseline["mean"]) / baseline["deviation"]).alias(
                "mean_shift"
            ),
        )
    )
    return start_report_stream(report, output, every)


def running_anova(
    crawls: DataFrame, output: str, layout: Layout = GAMES, every: str | None = None
) -> StreamJob:
    """Maintain scaler statistics and the ANOVA F-value per measure over each game's latest crawl.

    Games are stored sorted by key hash bucket, and moments per bucket, measure and class. Each
    batch reads only the affected buckets and replaces their moments. Recomputing them from scratch
    avoids accumulating floating-point error, so constant measures are still detected as constant.
    """
    spark = crawls.sparkSession
    key = layout.key
    target = layout.target
    measures = layout.measures

    def get_latest_games(df: DataFrame) -> DataFrame:
        latest_crawls = get_latest_crawls(df, key, ["bucket", target, *measures])
        return latest_crawls.sortWithinPartitions("bucket")

    def get_latest_moments(df: DataFrame) -> DataFrame:
        recency = rank().over(Window.partitionBy("bucket").orderBy(desc("batch_id")))
        return df.withColumn("recency", recency).filter("recency = 1").drop("recency")

    games = MergeOnReadTable(spark, f"{output}/games", get_latest_games)
    moments = MergeOnReadTable(spark, f"{output}/moments", get_latest_moments)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        bucket = pmod(F.hash(quote_identifier(key)), lit(KEY_BUCKETS))
        updates = games.add(
            batch_id, get_latest_games(batch.withColumn("bucket", bucket))
        )
        affected_buckets = [
            row.bucket for row in updates.select("bucket").distinct().collect()
        ]
        stored = games.unmerged_before(batch_id + 1).filter(
            col("bucket").isin(affected_buckets)
        )
        values = unpivot_numeric(
            listed(get_latest_games(stored)), measures, "measure", ["bucket", target]
        )
        # A bucket with no values left still needs a placeholder row to supersede its old moments.
        placeholders = create_literal_df(
            spark, [{"bucket": b} for b in affected_buckets], "bucket int"
        )
        new_moments = compute_moments(
            values.dropna(), ["bucket", "measure", target]
        ).unionByName(placeholders, allowMissingColumns=True)
        moments.add(
            batch_id, new_moments.withColumn("batch_id", lit(batch_id).cast("long"))
        )
        publish_report(
            _compute_anova_statistics(moments.read(), measures, target),
            output,
            batch_id,
        )

    query = start(spark, crawls.writeStream.foreachBatch(process_batch), output, every)
    return StreamJob(query, lambda: read_report(spark, output))


def _compute_anova_statistics(
    moments: DataFrame, measures: list[str], target: str
) -> DataFrame:
    f_tests = f_test(
        merge_moments(moments.filter("n_values > 0"), ["measure", target]), ["measure"]
    )
    return add_missing_groups(f_tests, "measure", measures).selectExpr(
        "measure",
        "coalesce(n_values, 0) AS n_games",
        "int(coalesce(n_parts, 0)) AS n_classes",
        "mean AS mean_value",
        "sqrt(variance) AS population_std",
        "f_value",
    )
