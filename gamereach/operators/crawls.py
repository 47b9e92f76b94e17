"""Upsert crawled store pages into a catalog.

A *tracked* catalog records which crawl each game's values came from and keeps delisted games as
tombstones. This makes merges idempotent and order-independent: a late-arriving crawl can be
distinguished from a newer one and cannot restore a delisted game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from gamereach.catalog import Layout
from gamereach.functions.columns import quote_identifiers, quote_identifier
from gamereach.operators.lookup import fits_in_memory
from gamereach.operators.temporal import get_latest_rows
from gamereach.runtime import checkpoint

CRAWL_ORDER = ["crawled_at", "update_id"]
TRACKING_COLUMNS = ["update_id", "crawled_at", "delisted"]

_TRACKING_DEFAULTS = {
    "update_id": "bigint(NULL)",
    "crawled_at": "CAST(NULL AS timestamp_ntz)",
    "delisted": "false",
}
_CRAWL_IS_NEWER = """
    crawl.update_id IS NOT NULL AND (
        update_id IS NULL OR (crawl.crawled_at, crawl.update_id) > (crawled_at, update_id)
    )
"""


def with_tracking_columns(catalog: DataFrame) -> DataFrame:
    """Add any missing tracking columns. Any crawl counts as newer than an uncrawled row."""
    missing_cols = [name for name in TRACKING_COLUMNS if name not in catalog.columns]
    return catalog.selectExpr(
        "*", *[f"{_TRACKING_DEFAULTS[name]} AS {name}" for name in missing_cols]
    )


def listed(catalog: DataFrame) -> DataFrame:
    """Filter delisted games out of a tracked catalog."""
    return catalog.filter("NOT delisted").drop("delisted")


def get_latest_crawls(crawls: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Return the key, the given columns and the tracking columns of each game's latest crawl."""
    selected_df = crawls.selectExpr(
        *quote_identifiers([key, *columns, *TRACKING_COLUMNS])
    )
    return get_latest_rows(selected_df, [key], CRAWL_ORDER)


def merge_crawls(catalog: DataFrame, crawls: DataFrame, layout: Layout) -> DataFrame:
    """Upsert each game's latest crawl into a tracked catalog.

    A newer crawl overwrites all model columns, even with nulls. Descriptive columns are unchanged.
    Small batches are broadcast, so only the catalog's keys are shuffled. Large batches use a single
    full outer join, which also inserts new games. The latest crawls are checkpointed, so they are
    read and ranked only once, however often the result is used.
    """
    key = layout.key
    latest_df = checkpoint(get_latest_crawls(crawls, key, layout.model_columns))

    def build_merge_expr(name: str) -> str:
        column = quote_identifier(name)
        if name == key or name not in latest_df.columns:
            return column
        if name not in catalog.columns:
            return f"if(in_catalog, NULL, crawl.{column}) AS {column}"
        return f"if(in_catalog IS NULL OR {_CRAWL_IS_NEWER}, crawl.{column}, {column}) AS {column}"

    target_df = catalog.withColumn("in_catalog", lit(True))
    updates_df = latest_df.selectExpr(quote_identifier(key), "struct(*) AS crawl")
    # Check the keys first: if they are too large to broadcast, skip measuring the full rows.
    if fits_in_memory(updates_df.drop("crawl")) and fits_in_memory(updates_df):
        existing_df = target_df.join(broadcast(updates_df.coalesce(1)), key, "left")
        inserts_df = updates_df.join(
            catalog.select(quote_identifier(key)), key, "left_anti"
        )
        joined_df = existing_df.unionByName(inserts_df, allowMissingColumns=True)
    else:
        joined_df = target_df.join(updates_df, key, "full")
    return joined_df.selectExpr(
        *map(build_merge_expr, dict.fromkeys([*catalog.columns, *latest_df.columns]))
    )
