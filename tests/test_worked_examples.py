"""Tests that compare query results on small synthetic tables with hand-computed values."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pytest import approx

from gamereach.plans import features, monitoring, selection, splits, streams
from tests.samples import make_crawl, make_game, records, write_tables

LOW, HIGH = "0-20000", "100000-200000"
# App IDs 1 to 13 in seeded shuffle order: three test games, then five folds of two.
SHUFFLED_IDS = [8, 5, 6, 3, 7, 1, 13, 9, 2, 4, 12, 11, 10]


def _make_games() -> list[dict]:
    """Build a catalog with one LOW and one HIGH game per fold, and two HIGH and one LOW in test."""

    def low(app_id: int, **overrides) -> dict:
        base = {
            "estimated_owners": LOW,
            "positive": 1,
            "tags": "Plain",
            "publishers": "Tiny",
        }
        return make_game(app_id, **base | overrides)

    def high(app_id: int, **overrides) -> dict:
        base = {
            "estimated_owners": HIGH,
            "positive": 9,
            "tags": "Plain,Hit",
            "publishers": "Big",
        }
        return make_game(app_id, **base | overrides)

    test_games = [
        high(
            SHUFFLED_IDS[0],
            tags="Plain,Hit,Held out",
            release_date="Mar 7, 2019",
            price=1.0,
        ),
        high(SHUFFLED_IDS[1], publishers="big", release_date="Mar 8, 2020", price=3.0),
        low(SHUFFLED_IDS[2], release_date="Mar 7, 2020", price=math.nan),
    ]
    train_games = [
        (high if i % 2 else low)(app_id) for i, app_id in enumerate(SHUFFLED_IDS[3:])
    ]
    return [
        *test_games,
        *train_games,
        make_game(99, tags="Unlabelled", release_date="Jan 1, 1999"),
    ]


def _make_request(request_id: int, day: int, *entries: tuple) -> dict:
    timestamps = dict.fromkeys(["requested_at", "received_at"], datetime(2025, 1, day))
    payload = [
        {"feature": name, "raw_value": raw_value} for name, raw_value in entries
    ] or None
    return {"request_id": request_id, "payload": payload, **timestamps}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    crawls = [
        make_crawl(1, 1, 5, estimated_owners=HIGH, price=99.0, tags="New"),
        make_crawl(2, 1, 6, estimated_owners=LOW, price=1.0, tags="New, New,Hit"),
        make_crawl(2, 1, 6, estimated_owners=LOW, price=1.0, tags="New, New,Hit"),
        make_crawl(3, 2, 3, estimated_owners=LOW, price=3.0, tags="New", genres="Hit"),
        make_crawl(4, 3, 23, estimated_owners=HIGH, price=8.0),
        make_crawl(5, 4, 24, estimated_owners=HIGH, price=math.nan),
        make_crawl(6, 5, 25, delisted=True, estimated_owners=HIGH, price=50.0),
    ]
    requests = [
        *[_make_request(1, 1, ("price", "1"), ("price", " 11 "))] * 2,
        _make_request(2, 1, ("price", "TRUE")),
        _make_request(3, 1, ("price", "free"), ("Price", "5")),
        _make_request(4, 1),
        _make_request(5, 2, ("price", "-2")),
    ]
    csv_files = {
        "a.csv": [
            "positive,x,positive,Tag_hit",
            "1,,junk",
            "junk,,1,",
            "",
            "1,2,3,4,5",
        ],
        "b.csv": ["Tag_Hit,positive", "true,1e3"],
        "headless.csv": [None, "1"],
    }
    tables = {
        "games": _make_games(),
        "new_games": [
            make_game(20, price=5.0, tags="hit, Hit,hit,Unlabelled"),
            make_game(21, price=7.0, tags="hit,"),
        ],
        "game_updates": crawls,
        "score_requests": requests,
        "feature_csv": records(csv_files),
    }
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), tables)

    def collect_by_key(query, n_keys: int = 1) -> dict:
        return {row[:n_keys]: row[n_keys:] for row in query(spark, data_dir).collect()}

    return collect_by_key


def test_contingency_tables(run):
    cells = run(selection.contingency_tables, 3)
    year_cells = {
        key[1:]: counts
        for key, counts in cells.items()
        if key[0] == "release_date_year"
    }
    assert year_cells == {
        (2019, LOW): approx((0, 1 / 3)),
        (2019, HIGH): approx((1, 2 / 3)),
        (2020, LOW): approx((1, 2 / 3)),
        (2020, HIGH): approx((1, 4 / 3)),
    }
    assert cells["windows", 1, HIGH] == (7, 7) and ("windows", 0, HIGH) not in cells


def test_selection_stability(run):
    stability = run(selection.selection_stability)
    # Four HIGH games have the tag and four LOW games do not, so chi-square is
    # 4 * (2 - 0.5)^2 / 2 = 4.5, with one degree of freedom.
    p_value = math.erfc(math.sqrt(4.5 / 2))
    assert stability["Tag_Hit",] == approx((5, p_value, p_value))
    assert stability["positive",] == (5, 0, 0)
    assert (
        stability["Tag_Plain",]
        == stability["Tag_Held out",]
        == stability["mac",]
        == (0, 1, 1)
    )


def test_baseline_bucket_scores(run):
    assert run(splits.baseline_bucket_scores) == {
        (SHUFFLED_IDS[0],): (1, 5, 1.0, HIGH, "20000-50000"),
        (SHUFFLED_IDS[1],): (1, 0, 0.5, LOW, LOW),
        (SHUFFLED_IDS[2],): (0, 5, 0.0, LOW, LOW),
    }


def test_baseline_regression_metrics(run):
    # The test set's class codes (1, 1, 0) have a variance of 2/9.
    assert run(splits.baseline_regression_metrics) == {
        ("overall_mean",): approx((3, 1 / 4, -1 / 8)),
        ("publisher_mean",): approx((3, 1 / 12, 5 / 8)),
    }


def test_feature_drift(run):
    drift = run(monitoring.feature_drift)
    # Prices [1, 3] vs. [5, 7] give F = 16 / (4 / 2). With (1, 2) degrees of freedom, the
    # p-value is 1 - sqrt(F / (F + 2)).
    assert drift["price",] == approx(
        (12 / 14, 0, 2, 6, 4, 8, 1 - math.sqrt(0.8), False)
    )
    assert drift["positive",] == approx(
        (1 / 14, 1, 69 / 13, None, None, None, None, False)
    )


def test_unseen_tokens(run):
    assert run(monitoring.unseen_tokens, 2) == {
        ("tags", "hit"): (2, 1.0),
        ("tags", "Unlabelled"): (1, 0.5),
        ("tags", ""): (1, 0.5),
    }


def test_feature_file_audit(run):
    # The model's features are `positive` and `Tag_Hit`.
    assert run(features.feature_file_audit) == {
        ("a.csv",): (1, 2, 4, 1, 2, 2),
        ("b.csv",): (0, 0, 1, 0, 0, 0),
        ("headless.csv",): (2, 0, 1, 1, 0, 0),
    }


def test_stream_daily_null_profile(run):
    null_profile = run(streams.stream_daily_null_profile, 2)
    assert len(null_profile) == 2 * 25
    assert null_profile[date(2025, 1, 1), "tags"] == (4, 1, 0.25, False)
    assert null_profile[date(2025, 1, 1), "genres"] == (4, 3, 0.75, True)
    assert null_profile[date(2025, 1, 2), "price"] == (2, 1, 0.5, False)


def test_stream_anova(run):
    statistics = run(streams.stream_anova)
    # Prices [1, 3] vs. [8]: the sum of squares is 24 between classes and 2 within classes,
    # with one degree of freedom each.
    assert statistics["price",] == approx((3, 2, 4, math.sqrt(26 / 3), 12))
    assert statistics["positive",] == (0, 0, None, None, None)


def test_stream_new_tokens(run):
    assert run(streams.stream_new_tokens, 2) == {
        ("tags", "New"): (datetime(2025, 1, 1, 3), 3, 2),
        ("genres", "Hit"): (datetime(2025, 1, 1, 3), 1, 1),
    }


def test_stream_request_drift(run):
    drift = run(streams.stream_request_drift, 2)
    # The catalog's prices have mean 2 and standard deviation 1.
    assert drift[date(2025, 1, 1), "price"] == (4, 1, 1, 3.0, 1.0)
    assert drift[date(2025, 1, 2), "price"] == (1, 0, 0, -2.0, -4.0)
    assert drift[date(2025, 1, 2), "negative"] == (1, 1, 0, 0.0, None)
