"""A weakly supervised quality classifier that needs no labelled data.

Overlapping labelling functions vote on every document, and Spark counts the distinct vote patterns.
From those counts, expectation-maximisation estimates each function's accuracy and each pattern's
probability of being good. These probabilities are the soft labels for a logistic regression over
hashed words and signals, which generalises to texts that the labelling functions cover poorly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, expr, shiftrightunsigned, xxhash64

from gamereach.llm.documents import id_as_long, valid_utf8_text
from gamereach.llm.quality_signals import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    TextFeatures,
)
from gamereach.llm.weak_labels import LabelModel
from gamereach.runtime import materialize
from gamereach.workers import batched_udf

# Each function has three possible votes, so this bounds the patterns collected to the driver.
MAX_LABELLING_FUNCTIONS = 12
# Soft labels are clipped away from 0 and 1 so that the regression always sees both classes.
LABEL_EPSILON = 1e-3


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings for the quality classifier.

    Attributes:
        max_documents: Approximate size of the hash-based sample used to fit the regression. A
            smaller corpus is used in full. Votes are always counted over all documents.
        n_slots: The size of the hashed feature space.
        penalty: The L2 (ridge) regularisation strength.
    """

    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
    max_documents: int = 20_000
    n_slots: int = 1 << 12
    penalty: float = 0.01
    max_iterations: int = 30


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer over hashed features, and the label model that produced its soft labels."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        config: QualityTrainingConfig = QualityTrainingConfig(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> QualityModel:
        """Fit on the non-blank documents. If there are none, the model is intercept-only."""
        if len(config.labellers) > MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"There may be at most {MAX_LABELLING_FUNCTIONS} labellers."
            )
        texts = docs.select(
            id_as_long(id_col).alias("id"), valid_utf8_text(text_col).alias("text")
        )
        texts = texts.filter(col("text").rlike(r"\S"))
        votes, counts = _count_votes(texts, config.labellers)
        label_model = LabelModel.fit(votes, counts)
        uniform_hash = shiftrightunsigned(xxhash64("id", "text"), 11) / 2.0**53
        sample = texts.filter(
            uniform_hash * float(counts.sum()) <= config.max_documents
        ).distinct()
        return cls(label_model, *_fit_scorer(sample, label_model, config))

    def score(self, text: str) -> float:
        """Return the probability that the text is good quality, or 0 if it has no words."""
        text_features = TextFeatures(text)
        if not text_features.n_words:
            return 0.0
        indices, values = text_features.features(len(self.weights))
        return (
            1 + math.tanh((self.weights[indices] @ values + self.intercept) / 2)
        ) / 2

    def score_column(self, spark: SparkSession, text_col: str) -> Column:
        return batched_udf(spark, self.score, "double")(valid_utf8_text(text_col))


def _count_votes(
    texts: DataFrame, labellers: Sequence[LabellingFunction]
) -> tuple[np.ndarray, np.ndarray]:
    def apply_labellers(text: str) -> list[int]:
        text_features = TextFeatures(text)
        return [labeller.vote(text_features) for labeller in labellers]

    votes = batched_udf(texts.sparkSession, apply_labellers, "array<byte>")("text")
    rows = sorted(texts.select(votes.alias("votes")).groupBy("votes").count().collect())
    vote_patterns = np.array([row["votes"] for row in rows]).reshape(
        len(rows), len(labellers)
    )
    return vote_patterns, np.array([row["count"] for row in rows])


def _fit_scorer(
    sample: DataFrame, label_model: LabelModel, config: QualityTrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit the logistic regression and return its weights and intercept.

    Each soft label is expanded into a positive and a negative row, weighted by class probability.
    """
    # Imported lazily because executors also load this module and do not need MLlib.
    from pyspark.ml.classification import LogisticRegression

    from gamereach.functions.vectors import to_vector

    def build_example(text: str) -> tuple:
        text_features = TextFeatures(text)
        votes = np.array(
            [[labeller.vote(text_features) for labeller in config.labellers]]
        )
        soft_label = label_model.posterior(votes).clip(
            LABEL_EPSILON, 1 - LABEL_EPSILON
        )[0]
        dense_values = np.bincount(*text_features.features(config.n_slots))
        indices = np.flatnonzero(dense_values).astype(np.int32)
        return soft_label, indices, dense_values[indices]

    spark = sample.sparkSession
    example_type = "struct<good: double, slot: array<int>, value: array<double>>"
    example = batched_udf(spark, build_example, example_type)("text").alias("example")
    repartitioned = sample.repartition(spark.sparkContext.defaultParallelism)
    examples = materialize(
        repartitioned.select(example).select("example.*"), "quality-examples"
    )
    if examples.isEmpty():
        return np.zeros(config.n_slots), math.log(
            label_model.good_share / (1 - label_model.good_share)
        )
    training_data = examples.select(
        to_vector(arrays_zip("slot", "value"), config.n_slots).alias("features"),
        expr("stack(2, 1D, good, 0D, 1 - good) AS (label, weight)"),
    )
    model = LogisticRegression(
        weightCol="weight", regParam=config.penalty, maxIter=config.max_iterations
    ).fit(training_data)
    return model.coefficients.toArray(), model.intercept


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``quality_score`` and ``kept`` (score >= ``threshold``) for each row.

    Texts are scored without truncation. Null or blank text scores 0. Each input row produces one
    output row, even if its id is null or duplicated. Empty input gives an empty result, and other
    columns are ignored. No shuffle is required.
    """
    score = model.score_column(docs.sparkSession, text_col)
    scored = docs.select(
        id_as_long(id_col).alias("doc_id"), score.alias("quality_score")
    )
    return scored.withColumn("kept", col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Filter to the rows that ``score_quality`` marks as ``kept``, preserving all columns."""
    return docs.filter(model.score_column(docs.sparkSession, text_col) >= threshold)
