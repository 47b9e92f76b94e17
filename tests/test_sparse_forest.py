"""Tests for random forests trained on sparse entries, with MLlib estimators as the reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from gamereach.model.features import INDICATOR, NUMERIC, Feature, FeatureSpace
from gamereach.operators import forest, histograms, sparse_forest
from gamereach.operators.forest import ForestSettings
from gamereach.runtime import checkpoint
from tests.samples import FAST_RECIPE

N_ROWS = 4_000
N_TAGS = 12


def make_feature_space(n_measures: int, n_tags: int) -> FeatureSpace:
    measures = [
        Feature(f"measure{n}", NUMERIC, f"measure{n}") for n in range(n_measures)
    ]
    tags = [Feature(f"Tag_{n}", INDICATOR, "tags") for n in range(n_tags)]
    return FeatureSpace([*measures, *tags], {})


def collect_model_outputs(model, df, column: str = "score") -> np.ndarray:
    return np.array(
        [value for _, value in sorted(model.transform(df)["id", column].collect())]
    )


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data with three numeric features and one tag per row.

    The first feature is normally distributed, the second is mostly -2 and sometimes zero (so
    omitted from the sparse entries), and the third is constant.
    """
    games = spark.range(0, N_ROWS, 1, 3).selectExpr(
        "id",
        "randn(1) AS spread",
        "if(rand(2) < 0.6, -2D, floor(5 * rand(3))) AS lumpy",
        f"int(3 + {N_TAGS} * rand(4)) AS tag",
        "rand(5) AS luck",
    )
    games = checkpoint(games).selectExpr(
        "id",
        "int(spread > 0.3) + int(lumpy >= 0) + 2 * int(tag = 7) + int(2 * luck) AS code",
        """filter(
            array(struct(0 AS slot, spread AS value), struct(1 AS slot, lumpy AS value),
                  struct(2 AS slot, 3D AS value), struct(tag AS slot, 1D AS value)),
            e -> e.value != 0) AS entries""",
    )
    return checkpoint(make_feature_space(3, N_TAGS).with_vectors(games))


@pytest.mark.parametrize(
    ("learner_type", "n_classes", "column"),
    [(RandomForestRegressor, 0, "score"), (RandomForestClassifier, 6, "probability")],
)
def test_sparse_forest_matches_mllib_without_bootstrap(
    rows, monkeypatch, learner_type, n_classes, column
):
    monkeypatch.setattr(sparse_forest, "BLOCK_BYTES", 50_000)
    params = ForestSettings(n_trees=2, max_depth=4, max_bins=16).as_params() | {
        "bootstrap": False
    }
    estimator = learner_type(labelCol="code", **params)
    actual = sparse_forest.fit_sparse_forest(estimator, rows, N_ROWS, None, n_classes)
    expected = estimator.fit(rows)
    assert actual.totalNumNodes == expected.totalNumNodes
    assert collect_model_outputs(actual, rows, column) == pytest.approx(
        collect_model_outputs(expected, rows, column), abs=1e-12
    )
    expected_importances = expected.featureImportances.toArray()
    assert actual.featureImportances.toArray() == pytest.approx(
        expected_importances, abs=1e-12
    )


def test_bootstrap_samples_are_deterministic_and_differ_by_tree(
    rows, configure, monkeypatch
):
    configure(forest.DENSE_FIT_CONF_KEY, "0")
    settings = ForestSettings(n_trees=3, max_depth=2)
    first = forest.fit_regressor(rows, "code", settings)
    vector = rows.first().features
    assert len({tree.predict(vector) for tree in first.trees}) == 3

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "77")
    monkeypatch.setattr(sparse_forest, "BLOCK_BYTES", 50_000)
    second = forest.fit_regressor(rows, "code", settings)
    assert (
        collect_model_outputs(second, rows).tolist()
        == collect_model_outputs(first, rows).tolist()
    )
    assert second.uid != first.uid


def test_large_catalog_uses_sparse_fit_and_keeps_rare_features(spark, monkeypatch):
    games = spark.range(0, 100_000, 1, 4).selectExpr(
        "int(id < 48) AS code",
        "array(struct(int(if(id < 48, id % 4, 4 + id % 300)) AS slot, 1D AS value)) AS entries",
    )
    train_df = checkpoint(make_feature_space(3, 301).with_vectors(games))
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("A dense fit.")
    )
    model = forest.fit_regressor(
        train_df, "code", ForestSettings(n_trees=2, max_depth=4)
    )
    assert model.featureImportances.indices.tolist() == [0, 1, 2, 3]
    assert model.transform(train_df).filter("score != code").isEmpty()


@pytest.fixture
def only_sparse_fits(configure, monkeypatch):
    configure(forest.DENSE_FIT_CONF_KEY, "0")
    for estimator_cls in (RandomForestRegressor, RandomForestClassifier):
        monkeypatch.setattr(
            estimator_cls, "fit", lambda *_: pytest.fail("A dense fit.")
        )


def test_sparse_fit_reaches_max_tuning_depth(rows, only_sparse_fits):
    model = forest.fit_regressor(rows, "code", ForestSettings(n_trees=2, max_depth=10))
    assert [tree.depth for tree in model.trees] == [10, 10]
    scores = collect_model_outputs(model, rows)
    assert 0 <= scores.min() and scores.max() <= 5
    assert np.mean((scores - collect_model_outputs(model, rows, "code")) ** 2) < 0.3


def test_sparse_classifier_assigns_zero_probability_to_unseen_classes(
    rows, only_sparse_fits
):
    model = forest.fit_classifier(
        rows, "code", 8, ForestSettings(n_trees=2, max_depth=2)
    )
    probabilities = collect_model_outputs(model, rows, "probability")
    assert probabilities.shape == (N_ROWS, 8) and not probabilities[:, 6:].any()
    assert probabilities.sum(axis=1) == pytest.approx(1)


def test_model_is_independent_of_concurrent_fit_count(rows, only_sparse_fits):
    settings = ForestSettings(n_trees=4, max_depth=2)
    single, concurrent = (
        forest.fit_regressor(rows, "code", settings, n_fits) for n_fits in (1, 5)
    )
    assert (
        collect_model_outputs(concurrent, rows).tolist()
        == collect_model_outputs(single, rows).tolist()
    )


@pytest.mark.parametrize("weight", [1, 7, 8, 255])
@pytest.mark.parametrize(
    ("label", "in_words"), [(127, True), (128, False), (-1, False), (0.5, False)]
)
def test_histograms_are_exact_with_and_without_bit_packing(label, in_words, weight):
    n_rows = histograms.CHUNK_ROWS + 5
    bins = histograms.Bins([([0.5], 0.0)], 0)
    cells = bins.listed(pa.array([[0]] * n_rows), pa.array([[1.0]] * n_rows))
    block = histograms.Block(bins, np.full(n_rows, float(label)).tobytes(), *cells)
    histogram = block.histogram(np.arange(n_rows), np.full(n_rows, weight, np.uint8))
    assert (block.words is not None) == in_words
    assert histogram[:, 1].tolist() == [
        n_rows * weight * label**power for power in range(3)
    ]
