"""Tests for data leakage in training and for MLlib pipeline integration."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import col, when
from pytest import approx
from gamereach.model.popularity import PopularityModel
from gamereach.model.stages import CatalogFeatures
from gamereach.model.training import TrainingSet
from gamereach.sources.tables import read_table
from tests.samples import FAST_RECIPE, OWNERSHIP_RANGES


def scores(model: PopularityModel, games) -> dict:
    return {row[0]: row.score for row in model.score_games(games).collect()}


def test_split_first_prevents_test_set_leakage(awkward_games):
    recipe = replace(FAST_RECIPE, split_first=True, classes=OWNERSHIP_RANGES)
    games = recipe.labelled(awkward_games)
    is_train = recipe.split(games).is_train
    overrides = {
        "positive": 10**9,
        "tags": "Leak",
        "estimated_owners": OWNERSHIP_RANGES[5],
    }
    perturbed_games = games.withColumns(
        {
            name: when(is_train, col(name)).otherwise(value)
            for name, value in overrides.items()
        }
    )
    first, second = (
        TrainingSet.build(df, recipe).fit() for df in (games, perturbed_games)
    )
    assert first.preparation.classes == OWNERSHIP_RANGES
    assert scores(first, games) == scores(second, games)


def test_catalog_features_stage_round_trips_in_mllib_pipeline(awkward_games, tmp_path):
    stages = [CatalogFeatures(), DecisionTreeRegressor(labelCol="class_code")]
    pipeline_model = Pipeline(stages=stages).fit(FAST_RECIPE.labelled(awkward_games))
    pipeline_model.save(str(tmp_path / "saved"))
    unlabelled_df = awkward_games.drop("estimated_owners")
    expected, actual = (
        dict(model.transform(unlabelled_df).select("app_id", "prediction").collect())
        for model in (pipeline_model, PipelineModel.load(str(tmp_path / "saved")))
    )
    assert expected == actual and len(set(actual.values())) > 1
