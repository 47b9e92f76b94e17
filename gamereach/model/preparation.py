"""Preprocessing for the forest: imputation, feature selection, scaling and label encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr

from gamereach.catalog import Layout
from gamereach.functions.columns import quote_identifiers, constant, quote_identifier
from gamereach.functions.vectors import ENTRIES_TYPE
from gamereach.model.encoding import Encoder
from gamereach.model.features import INDICATOR, NUMERIC, Feature, FeatureSpace
from gamereach.model.recipe import Recipe
from gamereach.model.selection import screen_features
from gamereach.operators.labels import encode_label
from gamereach.operators.scale import ScaleParams, apply_scales
from gamereach.operators.vocabulary import token_entries
from gamereach.runtime import collect_for_model, run_concurrently
from gamereach.sources.files import read_json, require, write_json

_VOCABULARY_SCHEMA = "source_column string, feature string, kept boolean"


@dataclass(frozen=True)
class Preprocessor:
    """Transforms raw catalog rows into model input, row by row and without a shuffle.

    Attributes:
        classes: The class labels, indexed by class code.
        candidates: All candidate features, selected or not. Includes statistical test results
            after :meth:`fit`, but only the vocabularies after :meth:`load`.
    """

    encoder: Encoder
    space: FeatureSpace
    classes: Sequence[str]
    candidates: DataFrame

    @classmethod
    def fit(
        cls,
        games: DataFrame,
        config: Recipe = Recipe(),
        classes: Sequence[str] | None = None,
    ) -> Preprocessor:
        """Fit on labelled games, inferring the classes unless passed in or set in the config."""
        (encoder, candidates_df), classes = run_concurrently(
            games.sparkSession,
            lambda: screen_features(games, config),
            lambda: classes or config.classes_of(games),
        )
        if encoder.spellings:
            candidates_df = candidates_df.replace(encoder.spellings, subset="feature")
        # The number of candidates is unbounded, so collect only those the model needs.
        required_df = candidates_df.filter(f"kept OR kind = '{NUMERIC}'").select(
            "block_no", "feature", "kind", "source_column", "kept", "mean", "variance"
        )
        rows = collect_for_model(required_df, "features that pass selection")
        rows.sort(key=lambda row: (row.block_no, row.feature))
        space = FeatureSpace(
            [
                Feature(row.feature, row.kind, row.source_column)
                for row in rows
                if row.kept
            ],
            {
                row.feature: ScaleParams.of(row.mean, row.variance)
                for row in rows
                if row.kind == NUMERIC
            },
        )
        return cls(encoder, space, list(classes), candidates_df)

    @property
    def layout(self) -> Layout:
        return self.encoder.layout

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return each row's key, the passthrough columns in ``keep``, and scaled ``entries``."""
        self.layout.require(df, self.encoder.fills)
        aliases = {
            f"kept_{index}": name for index, name in enumerate([self.layout.key, *keep])
        }
        input_df = df.selectExpr(
            *quote_identifiers(self.encoder.fills),
            *[
                f"{quote_identifier(name)} AS {alias}"
                for alias, name in aliases.items()
            ],
        )
        column_map = {name: column for column, name in self.encoder.spellings.items()}
        scales = {
            column_map.get(name, name): scale
            for name, scale in self.space.scales.items()
        }
        scaled_df = apply_scales(self.encoder.transform(input_df), scales)
        return scaled_df.select(*aliases, self._entries(column_map)).toDF(
            *aliases.values(), "entries"
        )

    def transform_labelled(
        self, games: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Apply :meth:`transform` and include each game's ``class_code``."""
        class_code = encode_label(
            col(quote_identifier(self.layout.target)), self.classes
        )
        return self.transform(
            games.withColumn("class_code", class_code), ["class_code", *keep]
        )

    def _entries(self, column_map: Mapping[str, str]) -> Column:
        """Build an encoded row's entries from groups of scalar features and per-list indicators.

        Args:
            column_map: Maps feature names to encoded column names where the two differ.
        """
        entry_arrays = [constant([], ENTRIES_TYPE)]
        for source, group in groupby(
            enumerate(self.space.features),
            key=lambda item: (
                item[1].source_column if item[1].kind == INDICATOR else None
            ),
        ):
            slots = {feature.name: slot for slot, feature in group}
            if source is None:
                scalars_sql = ", ".join(
                    f"struct({slot} AS slot, double({quote_identifier(column_map.get(name, name))}) AS value)"
                    for name, slot in slots.items()
                )
                entry_arrays.append(expr(f"array({scalars_sql})"))
            else:
                vocabulary = [
                    name.removeprefix(f"{self.encoder.prefixes[source]}_")
                    for name in slots
                ]
                entry_arrays.append(
                    token_entries(
                        quote_identifier(source), vocabulary, min(slots.values())
                    )
                )
        return concat(*entry_arrays)

    def save(self, path: str) -> None:
        """Write the fitted state to a folder as JSON files and one Parquet table."""
        spark = self.candidates.sparkSession
        artifacts = {
            "layout": asdict(self.layout),
            "fills": self.encoder.fills,
            "scaler": {
                name: scale._asdict() for name, scale in self.space.scales.items()
            },
            "features": [feature._asdict() for feature in self.space.features],
            "numeric_features": self.space.numeric_names,
            "classes": self.classes,
        }
        for name, content in artifacts.items():
            write_json(spark, f"{path}/{name}.json", content)
        indicators_df = self.candidates.filter(
            col("source_column").isin(*self.encoder.prefixes)
        )
        indicators_df.select("source_column", "feature", "kept").write.parquet(
            f"{path}/vocabulary"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        """Load a saved preprocessor. Raises ``FileNotFoundError`` if an artifact is missing."""

        def read_artifact(name: str):
            return read_json(spark, f"{path}/{name}.json")

        return cls(
            Encoder(Layout(**read_artifact("layout")), read_artifact("fills")),
            FeatureSpace(
                [Feature(**feature) for feature in read_artifact("features")],
                {
                    name: ScaleParams(**scale)
                    for name, scale in read_artifact("scaler").items()
                },
            ),
            read_artifact("classes"),
            spark.read.schema(_VOCABULARY_SCHEMA).parquet(
                require(spark, f"{path}/vocabulary")
            ),
        )
