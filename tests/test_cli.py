"""End-to-end CLI tests, from CSV input to predictions."""

from __future__ import annotations

import pytest

from gamereach.catalog import GAMES
from gamereach.cli import main
from gamereach.jobs.catalog import open_catalog
from gamereach.sources.versions import VersionedFolder
from tests import samples


def test_trains_from_csv_and_writes_predictions(spark, awkward_dir, tmp_path, capsys):
    games = [
        [row.get(name) for name in GAMES.columns]
        for row in samples.make_edge_case_tables()["games"]
    ]
    csv_path, model_dir, output_dir = (
        str(tmp_path / name) for name in ("games.csv", "model", "scores")
    )
    with open(csv_path, "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(map(samples.csv_line, [GAMES.columns, *games])))

    options = [
        "--trees",
        "3",
        "--folds",
        "2",
        "--buckets",
        f"{awkward_dir}/owner_buckets.parquet",
    ]
    assert main(["train-from-csv", csv_path, model_dir, *options]) == 0
    assert "cv_mean" in capsys.readouterr().out
    assert main(["importances", model_dir, "--top", "3"]) == 0
    assert "importance_rank" in capsys.readouterr().out
    assert (
        main(["score-games", model_dir, f"{awkward_dir}/new_games.parquet", output_dir])
        == 0
    )

    predictions = (
        VersionedFolder(spark, output_dir).current().read("predictions").collect()
    )
    assert len(predictions) == len(samples.make_edge_case_tables()["new_games"])
    assert {row.predicted_owners for row in predictions} <= set(
        samples.OWNERSHIP_RANGES
    )


def test_profile_prints_both_reports(spark, awkward_dir, capsys):
    assert main(["profile", f"{awkward_dir}/games.parquet"]) == 0
    stdout = capsys.readouterr().out
    assert "missing_pct" in stdout and "median_value" in stdout


def test_missing_model_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["importances", str(tmp_path)]) == 1
    assert f"Nothing has been published in {tmp_path}" in capsys.readouterr().err
