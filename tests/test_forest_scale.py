"""Tests for random forest training on catalogs with many rows or many features."""

from __future__ import annotations

import time
from dataclasses import replace

import pytest

from gamereach.catalog import Layout
from gamereach.model import training
from gamereach.model.features import NUMERIC, Feature, FeatureSpace
from gamereach.model.recipe import Recipe
from gamereach.model.training import LABEL, TrainingSet
from gamereach.operators import forest
from gamereach.operators.forest import ForestSettings
from gamereach.plans import encoding, selection
from gamereach.runtime import MODEL_BYTES_CONF_KEY, TooLargeError, checkpoint
from tests.samples import FAST_RECIPE

N_RARE_FEATURES = 8
RARE_FEATURE_FOREST_SETTINGS = ForestSettings(n_trees=2, max_depth=N_RARE_FEATURES)


@pytest.fixture(scope="module")
def rare_tags(spark) -> TrainingSet:
    """Build a training set of 200,000 games where only those with a rare tag (six per tag) are hits."""
    games_df = spark.range(200_000).selectExpr(
        "id",
        f"if(id < {6 * N_RARE_FEATURES}, 'hit', 'flop') AS outcome",
        f"if(id < {6 * N_RARE_FEATURES}, 'rare' || id % {N_RARE_FEATURES}, NULL) AS rare",
        "concat_ws(',', 'common', rare) AS tags",
    )
    games_df = games_df.drop("rare")
    layout = Layout(
        dict(games_df.dtypes), "id", "outcome", indicator_lists={"tags": "Tag"}
    )
    return TrainingSet.build(
        games_df, Recipe(layout, forest=RARE_FEATURE_FOREST_SETTINGS)
    )


@pytest.fixture(scope="module")
def rare_model(rare_tags):
    return rare_tags.fit()


def test_forest_splits_on_rare_indicators_in_large_catalog(rare_model):
    assert rare_model.space.names == [
        f"Tag_rare{index}" for index in range(N_RARE_FEATURES)
    ]
    assert rare_model.forest.featureImportances.toArray().all()


def test_forest_splits_on_rare_indicators_after_vector_slicing(rare_tags):
    sliced_df = forest.select_vector_slots(rare_tags.train, range(1, N_RARE_FEATURES))
    assert (
        forest.fit_regressor(sliced_df, LABEL, RARE_FEATURE_FOREST_SETTINGS)
        .featureImportances.toArray()
        .all()
    )


def test_forest_splits_on_near_constant_features_that_plain_mllib_misses(
    spark, monkeypatch
):
    games_df = spark.range(0, 200_000, 1, 4).selectExpr(
        f"int(id < {6 * N_RARE_FEATURES}) AS {LABEL}",
        f"double({LABEL} * (1 + id * id) * if(id % 2 = 0, 1, -1)) AS value",
        f"array(struct(int(id % {N_RARE_FEATURES}) AS slot, value)) AS entries",
    )
    numeric_features = [
        Feature(f"measure{slot}", NUMERIC, f"measure{slot}")
        for slot in range(N_RARE_FEATURES)
    ]
    train_df = checkpoint(FeatureSpace(numeric_features, {}).with_vectors(games_df))
    regressor = forest.fit_regressor(train_df, LABEL, RARE_FEATURE_FOREST_SETTINGS)
    assert regressor.featureImportances.toArray().all()
    mean_scores_df = regressor.transform(train_df).groupBy(LABEL).avg("score")
    assert dict(mean_scores_df.collect()) == {0: 0, 1: pytest.approx(1, abs=0.15)}
    sliced_df = forest.select_vector_slots(train_df, range(1, N_RARE_FEATURES))
    assert (
        forest.fit_classifier(sliced_df, LABEL, 2, RARE_FEATURE_FOREST_SETTINGS)
        .featureImportances.toArray()
        .all()
    )

    monkeypatch.setattr(forest, "landmarks_for", lambda *args: None)
    assert (
        not forest.fit_regressor(train_df, LABEL, RARE_FEATURE_FOREST_SETTINGS)
        .featureImportances.toArray()
        .all()
    )


def test_indicator_is_set_only_above_one_half(spark, rare_model):
    raw_values = ["0", "1", "2", "0.5", "0.51", "-1", "1e30"]
    df = spark.createDataFrame(
        [(value, value) for value in raw_values], "sent string, Tag_rare0 string"
    )
    scores = dict(
        rare_model.score_columns(df, keep=["sent"]).select("sent", "score").collect()
    )
    assert scores["0"] == scores["0.5"] == scores["-1"] < scores["1"]
    assert scores["1"] == scores["2"] == scores["0.51"] == scores["1e30"]


@pytest.mark.parametrize("n_rows", [10**4, 10**6, 10**9])
def test_partitions_stay_within_size_limit_at_5000_features(n_rows):
    row_bytes = ForestSettings().row_bytes(5_000)
    assert row_bytes > 4 * 5_000
    assert (
        n_rows * row_bytes / forest.choose_partition_count(n_rows, row_bytes)
        <= forest.PARTITION_BYTES
    )


def test_fits_run_sequentially_when_memory_is_limited(
    awkward_games, configure, monkeypatch
):
    active_fits, concurrency_levels = [], []

    def fit_regressor_spy(*args):
        active_fits.append(True)
        time.sleep(0.1)
        concurrency_levels.append(len(active_fits))
        active_fits.pop()
        return forest.fit_regressor(*args)

    configure(forest.FIT_MEMORY_CONF_KEY, "1000")
    monkeypatch.setattr(training, "fit_regressor", fit_regressor_spy)
    TrainingSet.build(
        awkward_games, replace(FAST_RECIPE, n_folds=3)
    ).out_of_fold_scores()
    assert concurrency_levels == [1, 1, 1]


def test_fits_without_in_memory_rows_can_run_concurrently(awkward_games, configure):
    configure(forest.FIT_MEMORY_CONF_KEY, "1000")
    configure(forest.DENSE_FIT_CONF_KEY, "0")
    permits = TrainingSet.build(awkward_games, FAST_RECIPE).fit_permits
    assert all(permits.acquire(blocking=False) for _ in range(FAST_RECIPE.n_folds + 1))


def test_model_size_limit_applies_only_to_training(
    spark, awkward_dir, awkward_games, configure
):
    configure(MODEL_BYTES_CONF_KEY, "0")
    for query in (encoding.encode_catalog, selection.select_features):
        assert not query(spark, awkward_dir).isEmpty()
    with pytest.raises(TooLargeError, match=MODEL_BYTES_CONF_KEY):
        TrainingSet.build(awkward_games, FAST_RECIPE)
