"""Jobs for CSV exports with columns resolved by name, allowing reordered, missing and new columns.

Features keep their source header names, so scoring files can use the same names as training files.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col

from gamereach.catalog import STORE, Layout, SchemaError
from gamereach.functions.columns import quote_identifiers
from gamereach.functions.values import numeral
from gamereach.jobs import features, scoring, training
from gamereach.jobs.catalog import deduplicate_games
from gamereach.model.recipe import Recipe
from gamereach.operators.reshape import unpivot_strings
from gamereach.runtime import run_concurrently
from gamereach.sources.catalog_csv import materialize_parsed, cast_records
from gamereach.sources.headers import NamedRecords
from gamereach.sources.records import read_records, get_rejected_records
from gamereach.sources.versions import VersionedFolder

STORE_TRAINING_CONFIG = Recipe(STORE)


class ExportedCatalog(NamedTuple):
    """The ingested games and the training config updated with their inferred schema."""

    games: DataFrame
    recipe: Recipe


def _infer_numeric_columns(games: DataFrame, columns: list[str]) -> list[str]:
    """Return the string columns whose non-null values are all numeric, skipping all-null ones."""
    values = unpivot_strings(games, columns).filter("value IS NOT NULL")
    numeric_flags = values.groupBy("column_name").agg(
        bool_and(numeral(col("value")).isNotNull())
    )
    is_numeric = dict(numeric_flags.collect())
    return [name for name in columns if is_numeric.get(name)]


def _require_columns(named_records: NamedRecords, layout: Layout) -> None:
    required = map(layout.spelling, [layout.key, layout.target, *layout.dates])
    if missing := [name for name in required if name not in named_records.names]:
        raise SchemaError(f"No file has a column named {' or '.join(missing)}.")


def ingest_exports(
    records: DataFrame, output: str, recipe: Recipe = STORE_TRAINING_CONFIG
) -> ExportedCatalog:
    """Parse and cast records by their file headers, keeping the last valid record for each game.

    A known column missing from a file is null for that file's records. An unknown column becomes an
    extra measure if it is entirely numeric across the labelled games, and is otherwise ignored.
    Writes ``catalog``, ``quarantine`` (the rejected records) and ``unlabelled``.
    """
    spark = records.sparkSession
    base_layout = recipe.layout
    named_records = NamedRecords.of(records)
    _require_columns(named_records, base_layout)
    unknown_headers = sorted(
        set(named_records.names) - set(map(base_layout.spelling, base_layout.columns))
    )
    # Headers can contain arbitrary text, so generate column names and keep the headers as aliases.
    extra_columns = {
        f"further_{index}": name for index, name in enumerate(unknown_headers)
    }
    layout = replace(
        base_layout.with_inputs(base_layout.inputs),
        spellings={**base_layout.spellings, **extra_columns},
    )
    columns = {**layout.columns, **dict.fromkeys(extra_columns, "string")}
    fields = named_records.fields([layout.spelling(name) for name in columns])
    parsed = materialize_parsed(cast_records(fields, columns, required=[layout.key]))

    games = deduplicate_games(parsed, layout.key)
    numeric_columns = _infer_numeric_columns(
        recipe.labelled(games), list(extra_columns)
    )
    layout = replace(
        layout, columns={**layout.columns, **dict.fromkeys(numeric_columns, "double")}
    )
    numeric_casts = {name: numeral(col(name)) for name in numeric_columns}
    games = games.withColumns(numeric_casts).select(quote_identifiers(layout.columns))
    with VersionedFolder(spark, output).publish() as version:
        catalog, *_ = run_concurrently(
            spark,
            lambda: version.write("catalog", games),
            lambda: version.write("quarantine", get_rejected_records(parsed)),
            lambda: version.write("unlabelled", recipe.unlabelled(games)),
        )
    return ExportedCatalog(catalog, replace(recipe, layout=layout))


def prepare_records(
    records: DataFrame, output: str, recipe: Recipe = STORE_TRAINING_CONFIG
) -> features.FeatureTable:
    """Ingest export records into ``<output>/ingested`` and export their feature table."""
    games, recipe = ingest_exports(records, f"{output}/ingested", recipe)
    return features.export_features(games, output, recipe)


def prepare_files(
    spark: SparkSession, path: str, output: str, recipe: Recipe = STORE_TRAINING_CONFIG
) -> features.FeatureTable:
    """Run :func:`prepare_records` on a CSV file, directory or glob pattern."""
    return prepare_records(read_records(spark, path), output, recipe)


def train_files(
    spark: SparkSession, path: str, output: str, recipe: Recipe = STORE_TRAINING_CONFIG
) -> training.TrainingRun:
    """Ingest CSV exports into ``<output>/ingested`` and run the full training job on them."""
    games, recipe = ingest_exports(
        read_records(spark, path), f"{output}/ingested", recipe
    )
    return training.train(games, output, recipe)


def train_and_score_records(
    export_records: DataFrame,
    feature_records: DataFrame,
    model_folder: str,
    output: str,
    recipe: Recipe = STORE_TRAINING_CONFIG,
) -> DataFrame:
    """Fit and publish a model on exports, then score quoted feature records with the saved model.

    The predictions include the number of features in each record that defaulted to 0.
    """
    games, recipe = ingest_exports(export_records, f"{model_folder}/ingested", recipe)
    training.fit_model(games, model_folder, recipe)
    return scoring.score_feature_records(
        feature_records, model_folder, output, quoting=True, count_defaults=True
    )


def train_and_score_files(
    spark: SparkSession,
    exports_path: str,
    features_path: str,
    model_folder: str,
    output: str,
    recipe: Recipe = STORE_TRAINING_CONFIG,
) -> DataFrame:
    """Run :func:`train_and_score_records` on CSV files, directories or glob patterns."""
    inputs = [read_records(spark, path) for path in (exports_path, features_path)]
    return train_and_score_records(*inputs, model_folder, output, recipe)
