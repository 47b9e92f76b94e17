"""Feature preprocessing as a ``pyspark.ml.Pipeline`` stage, for use with any MLlib estimator.

pipeline = Pipeline(stages=[CatalogFeatures(), GBTRegressor(labelCol="class_code")])
pipeline.fit(labelled_games).save(path)
PipelineModel.load(path).transform(new_games)
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from gamereach.model.preparation import Preprocessor
from gamereach.model.recipe import Recipe


class CatalogFeaturesModel(Model, MLReadable, MLWritable):
    """Transforms catalog rows into key, ``features`` and, if the target exists, ``class_code``."""

    def __init__(self, preprocessor: Preprocessor) -> None:
        super().__init__()
        self.preparation = preprocessor

    def _transform(self, dataset: DataFrame) -> DataFrame:
        preprocessor = self.preparation
        has_target = preprocessor.layout.target in dataset.columns
        encode = (
            preprocessor.transform_labelled if has_target else preprocessor.transform
        )
        return preprocessor.space.with_vectors(encode(dataset)).drop("entries")

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class CatalogFeatures(Estimator):
    """Fits imputation, vocabularies, feature selection and scaling on labelled catalog rows."""

    def __init__(self, config: Recipe = Recipe()) -> None:
        super().__init__()
        self.recipe = config

    def _fit(self, dataset: DataFrame) -> CatalogFeaturesModel:
        return CatalogFeaturesModel(
            Preprocessor.fit(self.recipe.labelled(dataset), self.recipe)
        )


class _Writer(MLWriter):
    def __init__(self, stage: CatalogFeaturesModel) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.preparation.save(f"{path}/data")


class _Reader(MLReader):
    def load(self, path: str) -> CatalogFeaturesModel:
        return CatalogFeaturesModel(
            Preprocessor.load(self.sparkSession, f"{path}/data")
        )
