"""Jobs that fit and save feature preprocessing without training a forest."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gamereach.jobs.catalog import quarantine_unlabelled
from gamereach.model.features import NUMERIC
from gamereach.model.popularity import find_model, model_path
from gamereach.model.preparation import Preprocessor
from gamereach.model.recipe import Recipe
from gamereach.model.selection import screen_features, selection_report
from gamereach.model.training import fit_preprocessor_and_split
from gamereach.operators.scale import apply_scales, fit_scales
from gamereach.operators.split import split_name
from gamereach.runtime import checkpoint, run_concurrently, repartition_small_input
from gamereach.sources.feature_csv import write_feature_csv
from gamereach.sources.files import write_json
from gamereach.sources.versions import Version, VersionedFolder


class FeatureTable(NamedTuple):
    """A fitted preprocessor and its output per labelled game: key, ``class_code``, ``entries``."""

    preparation: Preprocessor
    rows: DataFrame

    @classmethod
    def build(cls, catalog: DataFrame, recipe: Recipe = Recipe()) -> FeatureTable:
        """Fit and apply the preprocessor. With ``split_first``, adds a ``split_name`` column."""
        layout = recipe.layout
        layout.require(catalog, [layout.key, *layout.model_columns])
        games = recipe.labelled(catalog)
        if not recipe.split_first:
            preprocessor = Preprocessor.fit(games, recipe)
            return cls(
                preprocessor,
                preprocessor.transform_labelled(repartition_small_input(games)),
            )
        preprocessor, split = fit_preprocessor_and_split(games, recipe)
        games_with_split = repartition_small_input(games).withColumn(
            "split_name", split_name(split.is_train)
        )
        return cls(
            preprocessor,
            preprocessor.transform_labelled(games_with_split, ["split_name"]),
        )

    def long_form(self) -> DataFrame:
        """Return one row per game and feature, omitting zero-valued indicators."""
        return self.preparation.space.long_form(self.rows, self.preparation.layout.key)

    def write_csv(self, version: Version) -> None:
        layout = self.preparation.layout
        key = layout.spelling(layout.key)
        df = self.rows.withColumnRenamed(layout.key, key)
        write_feature_csv(df, self.preparation.space, key, feature_csv_path(version))


def feature_csv_path(version: Version) -> str:
    return f"{version.path}/features"


def export_features(
    catalog: DataFrame, output: str, recipe: Recipe = Recipe()
) -> FeatureTable:
    """Write ``features`` as CSV, the fitted preprocessor as ``model``, and ``quarantine``.

    Input columns missing from the catalog, for example after pruning, produce no features.
    """
    spark = catalog.sparkSession
    table = FeatureTable.build(catalog, recipe.narrowed_to(catalog))
    table = table._replace(rows=checkpoint(table.rows))
    with VersionedFolder(spark, output).publish() as version:
        run_concurrently(
            spark,
            lambda: table.write_csv(version),
            lambda: table.preparation.save(model_path(version)),
            lambda: quarantine_unlabelled(version, catalog, recipe),
        )
    return table


def save_preprocessor(
    catalog: DataFrame, output: str, recipe: Recipe = Recipe()
) -> FeatureTable:
    """Fit the preprocessor and save it to ``model`` without writing the feature table."""
    table = FeatureTable.build(catalog, recipe)
    with VersionedFolder(catalog.sparkSession, output).publish() as version:
        table.preparation.save(model_path(version))
    return table


def save_selection(
    catalog: DataFrame, output: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Run feature selection, with no limit on the feature count, without fitting a model.

    Writes and returns the ``verdicts`` table. Also writes ``features`` and ``numeric_features``,
    which list the selected features with their index, ``feature_no``.
    """
    spark = catalog.sparkSession
    layout = recipe.layout
    layout.require(catalog, layout.model_columns)
    _, candidates = screen_features(recipe.labelled(catalog), recipe)
    with VersionedFolder(spark, output).publish() as version:
        report = version.write("verdicts", selection_report(candidates))
        selected = report.filter("kept").select("feature_no", "feature", "kind")
        run_concurrently(
            spark,
            lambda: version.write("features", selected),
            lambda: version.write(
                "numeric_features", selected.filter(f"kind = '{NUMERIC}'")
            ),
        )
    return report


def load_preprocessor(spark: SparkSession, folder: str) -> Preprocessor:
    """Load the current fitted preprocessor from the output folder of any job that saves one."""
    return Preprocessor.load(spark, find_model(spark, folder))


def standardize(df: DataFrame, columns: Sequence[str], output: str) -> DataFrame:
    """Standardize columns and write the statistics fitted on them to ``scaler.json``."""
    spark = df.sparkSession
    scales = fit_scales(df, columns)
    with VersionedFolder(spark, output).publish() as version:
        scaler_params = {name: scale._asdict() for name, scale in scales.items()}
        write_json(spark, f"{version.path}/scaler.json", scaler_params)
    return apply_scales(df, scales)
