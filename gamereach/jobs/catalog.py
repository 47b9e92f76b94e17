"""Jobs that build and maintain the catalog table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gamereach.catalog import GAMES, Layout
from gamereach.functions.columns import (
    quote_identifiers,
    deduplicate_names,
    quote_identifier,
)
from gamereach.model.recipe import Recipe
from gamereach.operators.crawls import (
    get_latest_crawls,
    listed,
    merge_crawls,
    with_tracking_columns,
)
from gamereach.operators.lookup import join_lookup
from gamereach.operators.profile import assign_column_roles
from gamereach.operators.validation import find_validation_errors
from gamereach.runtime import run_concurrently
from gamereach.sources.catalog_csv import (
    get_valid_records,
    infer_types,
    parse_catalog,
    validate_headers,
    materialize_parsed,
    cast_records,
)
from gamereach.sources.headers import NamedRecords
from gamereach.sources.records import read_records, get_rejected_records
from gamereach.sources.running import MergeOnReadTable
from gamereach.sources.versions import Version, VersionedFolder


def scan_records(records_df: DataFrame, output: str) -> DataFrame:
    """Load arbitrary CSV records into one table, using header names and full-scan type inference.

    All columns are kept: duplicate names (case-insensitive) get a numeric suffix. The last column
    is ``record_id``, also suffixed if a header already uses that name. Writes ``table``, which is
    returned, and ``quarantine``, which holds all remaining non-header records.
    """
    spark = records_df.sparkSession
    named_records = NamedRecords.of(records_df)
    # Headers can contain arbitrary text, so use positional column names until the final rename.
    fields_df = named_records.fields(named_records.names)
    aliases = [f"c{i}" for i in range(len(named_records.names))]
    types = dict(
        infer_types(fields_df, aliases).select("column_name", "inferred_type").collect()
    )
    parsed_df = materialize_parsed(
        cast_records(fields_df, {alias: types[alias] for alias in aliases})
    )
    valid_df = get_valid_records(parsed_df).toDF(
        *deduplicate_names([*named_records.names, "record_id"])
    )
    with VersionedFolder(spark, output).publish() as version:
        valid_df, _ = run_concurrently(
            spark,
            lambda: version.write("table", valid_df),
            lambda: version.write("quarantine", get_rejected_records(parsed_df)),
        )
    return valid_df


def deduplicate_games(parsed_df: DataFrame, key: str) -> DataFrame:
    """Keep the last valid record per game. When duplicates are rare, only keys are shuffled."""
    games_df = get_valid_records(parsed_df)
    duplicate_keys_df = (
        games_df.groupBy(quote_identifier(key))
        .agg(expr("max(record_id) AS last_id"), expr("count(*) AS n_records"))
        .filter("n_records > 1")
    )
    joined_df = join_lookup(
        games_df, duplicate_keys_df, [key], "left", spread_by="record_id"
    )
    return joined_df.filter("last_id IS NULL OR record_id = last_id").select(
        quote_identifiers(games_df.columns)
    )


def ingest_records(
    records_df: DataFrame, output: str, layout: Layout = GAMES
) -> DataFrame:
    """Parse raw CSV records into typed rows, keeping the last valid record per game.

    Writes ``catalog``, which is returned, and ``quarantine``.
    """
    spark = records_df.sparkSession
    parsed_df = materialize_parsed(parse_catalog(records_df, layout))
    with VersionedFolder(spark, output).publish() as version:
        catalog_df, _ = run_concurrently(
            spark,
            lambda: version.write("catalog", deduplicate_games(parsed_df, layout.key)),
            lambda: version.write("quarantine", get_rejected_records(parsed_df)),
        )
    return catalog_df


def ingest_files(
    spark: SparkSession, path: str, output: str, layout: Layout = GAMES
) -> DataFrame:
    """Run :func:`ingest_records` on CSV files with a header and the layout's columns in order."""
    records_df = read_records(spark, path)
    validate_headers(records_df, layout)
    return ingest_records(records_df, output, layout)


def latest_crawl_table(
    spark: SparkSession, path: str, key: str, columns: list[str]
) -> MergeOnReadTable:
    """Return a merge-on-read table of the latest crawl per game, including delistings."""
    return MergeOnReadTable(spark, path, lambda df: get_latest_crawls(df, key, columns))


def open_catalog(spark: SparkSession, path: str, layout: Layout = GAMES) -> DataFrame:
    """Read a catalog from a Parquet table or from a catalog job's output directory."""
    version = VersionedFolder(spark, path).latest()
    if version is None:
        return spark.read.parquet(path)
    snapshot_df = version.read("catalog")
    crawl_table = latest_crawl_table(
        spark, f"{path}/crawls", layout.key, layout.model_columns
    )
    crawls_df = crawl_table.unmerged_before(crawl_table.n_batches)
    return (
        snapshot_df
        if crawls_df is None
        else listed(merge_crawls(with_tracking_columns(snapshot_df), crawls_df, layout))
    )


def quarantine_unlabelled(
    version: Version, catalog_df: DataFrame, config: Recipe
) -> DataFrame:
    """Write rows unusable for training to ``quarantine``, with all columns and a reason."""
    return version.write("quarantine", config.unlabelled(catalog_df))


def validate(
    catalog_df: DataFrame,
    known_classes: Sequence[str],
    output: str,
    layout: Layout = GAMES,
) -> DataFrame:
    """Validate the schema and report suspect values. Writes ``problems`` and ``quarantine``."""
    spark = catalog_df.sparkSession
    layout.require(catalog_df)
    with VersionedFolder(spark, output).publish() as version:
        errors_df, _ = run_concurrently(
            spark,
            lambda: version.write(
                "problems", find_validation_errors(catalog_df, layout, known_classes)
            ),
            lambda: quarantine_unlabelled(version, catalog_df, Recipe(layout)),
        )
    return errors_df


def prune(catalog_df: DataFrame, output: str, layout: Layout = GAMES) -> DataFrame:
    """Drop descriptive and mostly null columns.

    Writes the pruned ``catalog`` and ``roles``, the keep/drop decision per column. Returns ``roles``.
    """
    layout.require(catalog_df, [layout.key, layout.target, *layout.descriptive])
    with VersionedFolder(catalog_df.sparkSession, output).publish() as version:
        roles_df = version.write("roles", assign_column_roles(catalog_df, layout))
        selected_columns = sorted(
            roles_df.filter("kept").select("column_no", "column_name").collect()
        )
        version.write(
            "catalog",
            catalog_df.selectExpr(
                *[quote_identifier(name) for _, name in selected_columns]
            ),
        )
    return roles_df


def refresh(
    catalog_df: DataFrame, crawls_df: DataFrame, output: str, layout: Layout = GAMES
) -> DataFrame:
    """Merge crawls into the stored catalog snapshot and return the currently listed games.

    The input catalog only seeds the snapshot and is written once, as ``catalog``. Each run appends
    only the latest crawl per game in its batch to ``crawls``, including delistings, and
    :func:`open_catalog` merges them on read. Merging a crawl is idempotent.
    """
    spark = catalog_df.sparkSession
    key = layout.key
    columns = layout.model_columns
    snapshot_folder = VersionedFolder(spark, output)
    crawl_table = latest_crawl_table(spark, f"{output}/crawls", key, columns)

    def initialize_snapshot() -> None:
        if snapshot_folder.latest() is None:
            with snapshot_folder.publish() as version:
                version.write("catalog", catalog_df)

    latest_crawls_df = get_latest_crawls(crawls_df, key, columns)
    run_concurrently(
        spark,
        initialize_snapshot,
        lambda: crawl_table.add(crawl_table.n_batches, latest_crawls_df),
    )
    return open_catalog(spark, output, layout).drop("crawled_at")
