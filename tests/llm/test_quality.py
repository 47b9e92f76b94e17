"""Tests for the label model on known accuracies and the quality classifier on held-out labels."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pytest import approx

from gamereach.llm.quality import (
    QualityModel,
    QualityTrainingConfig,
    drop_low_quality,
    score_quality,
)
from gamereach.llm.quality_signals import ABSTAIN, BAD, GOOD
from gamereach.llm.weak_labels import LabelModel
from gamereach.sources.tables import read_table
from tests.llm.corpora import documents, get_query_plan, generate_text


@pytest.fixture(scope="module")
def model(spark, data_dir) -> QualityModel:
    """Fit a classifier on a sample of the documents with even IDs, holding out the odd IDs."""
    train_df = read_table(spark, data_dir, "documents").where("doc_id % 2 = 0")
    return QualityModel.fit(train_df, QualityTrainingConfig(max_documents=450))


def test_label_model_recovers_accuracies_from_votes():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.99, 0.5])
    accuracy_on_bad = np.array([0.8, 0.6, 0.9, 0.4, 0.5])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == approx(0.7, abs=0.02)
    assert label_model.accuracy_on_good == approx(accuracy_on_good, abs=0.02)
    assert label_model.accuracy_on_bad == approx(accuracy_on_bad, abs=0.02)


def test_predictions_match_held_out_labels(spark, data_dir, model, capsys):
    scored_df = score_quality(
        read_table(spark, data_dir, "documents").where("doc_id % 2 = 1"), model
    )
    assert "Exchange" not in get_query_plan(scored_df, capsys)
    predictions = scored_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert predictions.kept[predictions.quality == 1].mean() >= 0.99
    assert predictions.kept[predictions.quality == 0].mean() <= 0.1


def test_drops_blank_and_spam_documents_and_keeps_prose(spark, model):
    rng = random.Random(0)
    # The last two texts are synthetic spam.
    texts = [
        generate_text(rng, 100_000),
        None,
        "",
        " \n",
        "buy " * 200,
        "WIN$$$ NOW!!! BIG*** " * 30,
    ]
    docs_df = documents(
        spark, [*enumerate(texts), *[(None, generate_text(rng, 80))] * 2]
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in filtered_df.collect()] == [0, None, None]


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(1)
    docs_df = documents(spark, [(n, generate_text(rng, n)) for n in range(1, 120)])
    assert drop_low_quality(docs_df, QualityModel.fit(docs_df)).count() == 119
