"""Save and load the fitted model, and score each supported input format."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, map_from_arrays

from gamereach.functions.columns import quote_identifiers, constant
from gamereach.model.alignment import align_columns, payload_entries
from gamereach.model.features import FeatureSpace
from gamereach.model.preparation import Preprocessor
from gamereach.operators.forest import Forest, rank_feature_importances
from gamereach.operators.labels import decode_score
from gamereach.runtime import run_concurrently, create_literal_df
from gamereach.sources import files
from gamereach.sources.versions import Version, VersionedFolder

MODEL_FOLDER = "model"

_FOREST_TYPES = {
    "regressor": RandomForestRegressionModel,
    "classifier": RandomForestClassificationModel,
}


def model_path(version: Version) -> str:
    """Return the model artifact path for a version of a job's output."""
    return f"{version.path}/{MODEL_FOLDER}"


def find_model(spark: SparkSession, folder: str) -> str:
    """Resolve the model path from a version folder or an output folder's current version."""
    if files.exists(spark, f"{folder}/{MODEL_FOLDER}"):
        return f"{folder}/{MODEL_FOLDER}"
    return model_path(VersionedFolder(spark, folder).current())


@dataclass(frozen=True)
class PopularityModel:
    """A fitted random forest and its preprocessor.

    All scoring methods are projections, so they require no shuffle and support streaming. They add
    the raw ``score``, the class ``predicted_owners``, and ``probabilities``, a map from class to
    probability that is null unless the forest is a classifier.
    """

    preparation: Preprocessor
    forest: Forest

    @property
    def space(self) -> FeatureSpace:
        return self.preparation.space

    @property
    def is_classifier(self) -> bool:
        return isinstance(self.forest, RandomForestClassificationModel)

    def score_vectors(self, df: DataFrame) -> DataFrame:
        """Score rows that have the vector column ``features``."""
        classes = self.preparation.classes
        probabilities = expr("CAST(NULL AS map<string, double>)")
        if self.is_classifier:
            labels = constant(list(classes), "array<string>")
            probabilities = map_from_arrays(labels, vector_to_array("probability"))
        return self.forest.transform(df).select(
            *quote_identifiers(df.drop("entries", "features").columns),
            "score",
            decode_score(col("score"), classes).alias("predicted_owners"),
            probabilities.alias("probabilities"),
        )

    def score_entries(self, df: DataFrame) -> DataFrame:
        """Score rows that have scaled ``entries``."""
        return self.score_vectors(self.space.with_vectors(df))

    def score_games(self, games: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Score raw catalog rows, imputing missing values with the training statistics."""
        return self.score_entries(self.preparation.transform(games, keep))

    def score_payloads(self, requests_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score unscaled name-value lists in ``payload``. Missing or invalid values become 0."""
        entries = self.space.for_model(payload_entries(col("payload"), self.space))
        return self.score_entries(
            requests_df.select(*quote_identifiers(keep), entries.alias("entries"))
        )

    def score_columns(
        self, df: DataFrame, keep: Sequence[str], *, already_scaled: bool = False
    ) -> DataFrame:
        """Score rows with one column per feature. Missing columns and invalid values become 0."""
        entries = self.space.for_model(col("entries"), already_scaled=already_scaled)
        aligned_df = align_columns(df, self.space, keep)
        return self.score_entries(aligned_df.withColumn("entries", entries))

    def importances(self, spark: SparkSession, top_n: int | None = None) -> DataFrame:
        """Rank features by mean decrease in impurity, optionally limited to the ``top_n``."""
        ranked = rank_feature_importances(self.forest, self.space.names)[:top_n]
        rows = [
            {"importance_rank": rank, "feature": name, "importance": importance}
            for rank, (name, importance) in enumerate(ranked, start=1)
        ]
        return create_literal_df(
            spark, rows, "importance_rank int, feature string, importance double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        model_type = "classifier" if self.is_classifier else "regressor"
        files.write_json(spark, f"{path}/forest.json", {"kind": model_type})
        run_concurrently(
            spark,
            lambda: self.preparation.save(path),
            lambda: self.forest.save(f"{path}/forest"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PopularityModel:
        """Load the current model from a training job's output folder, or a specific version.

        Raises:
            FileNotFoundError: No model has been published there, or an artifact is missing.
        """
        path = find_model(spark, folder)
        model_type = files.read_json(spark, f"{path}/forest.json")["kind"]
        files.require(spark, f"{path}/forest")
        preprocessor = Preprocessor.load(spark, path)
        forest = _FOREST_TYPES[model_type].load(f"{path}/forest")
        if forest.numFeatures != preprocessor.space.width:
            raise ValueError(
                f"The forest in {path} was not fitted on the feature list beside it."
            )
        return cls(preprocessor, forest)
