"""Tests for exports whose columns are resolved by header name.

The CSV data is synthetic and includes malformed records.
"""

from __future__ import annotations

import csv
import random
from pathlib import Path

import pytest
from pytest import approx

from gamereach.catalog import GAMES, STORE, SchemaError
from gamereach.cli import main
from gamereach.functions.csv import MISSING_MARKERS
from gamereach.jobs import exports
from gamereach.jobs.features import FeatureTable
from gamereach.model.popularity import PopularityModel
from gamereach.plans.scoring import train_and_score_files
from gamereach.sources.headers import NamedRecords
from gamereach.sources.tables import read_table
from gamereach.sources.versions import VersionedFolder
from tests.samples import FAST_RECIPE, make_edge_case_tables

REJECT_REASONS = {
    '"open,1': "bad_quoting",
    ",0-0": "missing_app_id",
    "7.5,0-0": "invalid_app_id",
}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> Path:
    """Write the edge-case games as CSVs with shuffled columns, extra columns and no Linux column."""
    export_dir = tmp_path_factory.mktemp("store")
    rng = random.Random(0)
    games = make_edge_case_tables()["games"]
    for file_no in (1, 2):
        columns = [
            (STORE.spelling(name), name) for name in GAMES.columns if name != "linux"
        ]
        columns += [("Wishlist count", "positive"), ("Store shelf", "publishers")]
        rng.shuffle(columns)
        rows = [
            [game.get(source) for _, source in columns]
            for game in games[file_no - 1 :: 2]
        ]
        with (export_dir / f"{file_no}.csv").open(
            "w", encoding="utf-8", newline=""
        ) as file:
            quoting = csv.QUOTE_ALL if file_no == 1 else csv.QUOTE_MINIMAL
            csv.writer(file, quoting=quoting).writerows(
                [[name for name, _ in columns], *rows]
            )
    (export_dir / "0.csv").write_text(
        "\n".join(["AppID,Estimated owners", *REJECT_REASONS, "5,superseded"])
    )
    return export_dir


def test_csv_exports_produce_same_features_as_table_input(
    spark, delivery, awkward_games, tmp_path
):
    feature_table = exports.prepare_files(spark, str(delivery), str(tmp_path))
    actual = {
        (row[0], row[1], row[3]): row[2] for row in feature_table.long_form().collect()
    }
    games_df = awkward_games.drop("linux").replace(list(MISSING_MARKERS), None)
    reference_table = FeatureTable.build(games_df, FAST_RECIPE.narrowed_to(games_df))
    expected = {}
    for key, name, value, class_code in reference_table.long_form().collect():
        export_name = STORE.spelling(name).replace("release_date_", "Release date_")
        for feature in (
            [export_name, "Wishlist count"] if name == "positive" else [export_name]
        ):
            expected[key, feature, class_code] = value
    assert actual == approx(expected, abs=1e-9)

    output_text = next(tmp_path.glob("v*/features/part-*")).read_text("utf-8")
    assert output_text.startswith("AppID,Peak CCU,")
    quarantine_df = (
        VersionedFolder(spark, f"{tmp_path}/ingested").current().read("quarantine")
    )
    assert (
        dict(quarantine_df.select("record_text", "reason").collect()) == REJECT_REASONS
    )


def test_missing_required_column_raises_schema_error(spark, delivery, tmp_path):
    with pytest.raises(SchemaError, match="named Release date"):
        exports.prepare_files(spark, str(delivery / "0.csv"), str(tmp_path))


def test_scoring_resolves_columns_by_training_header_names(spark, delivery, tmp_path):
    sheets_dir, model_dir, output_dir = (
        tmp_path / name for name in ("sheets", "model", "scores")
    )
    sheets_dir.mkdir()
    (sheets_dir / "a.csv").write_text("Positive,Peak CCU\n5000,3e12\n1,0\n")
    edge_case_csv = '\ufeff"Peak CCU",reason,Positive,Positive\n"3e12","a,\nb",5000,1'
    (sheets_dir / "b.csv").write_text(edge_case_csv, "utf-8")
    (sheets_dir / "c.csv").write_text("positive,peak_ccu\n5000,3e12\n")
    paths = map(str, (delivery, sheets_dir, model_dir, output_dir))
    assert main(["train-and-score", *paths, "--trees", "5"]) == 0
    predictions_df = (
        VersionedFolder(spark, str(output_dir)).current().read("predictions")
    )
    popular, unpopular, quoted, misspelled = sorted(predictions_df.collect())
    n_features = PopularityModel.load(spark, str(model_dir)).space.width
    assert popular.score == quoted.score != unpopular.score
    assert (
        popular.n_defaulted == quoted.n_defaulted == n_features - 2
        and misspelled.n_defaulted == n_features
    )


def test_supplied_sheets_score_higher_with_more_positive_ratings(spark, data_dir):
    sheets_df = NamedRecords.of(read_table(spark, data_dir, "sheet_csv")).fields(
        ["Positive"]
    )
    ratings_expr = "try_cast(fields[0] AS double) AS n"
    valid_df = sheets_df.where("reason IS NULL").selectExpr("record_id", ratings_expr)
    scored_pdf = (
        train_and_score_files(spark, data_dir)
        .join(valid_df, "record_id", "full")
        .toPandas()
    )
    assert scored_pdf.score.notna().all() and len(scored_pdf) == valid_df.count()
    assert (
        scored_pdf.score[scored_pdf.n >= 1000].mean()
        >= scored_pdf.score[scored_pdf.n < 100].mean() + 2
    )
