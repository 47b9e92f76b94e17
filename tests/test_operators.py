"""Test DataFrame operators against hand-computed values and brute-force references."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql.functions import col, spark_partition_id
from pytest import approx

from gamereach.operators import lookup, split
from gamereach.operators.anova import anova
from gamereach.operators.chi_square import chi_square, token_cells, value_cells
from gamereach.operators.impute import fit_medians, fit_modes
from gamereach.operators.labels import fit_classes, add_class_codes
from gamereach.operators.metrics import regression_metrics
from gamereach.operators.ordering import (
    add_row_number,
    repartition_by_slice,
    assign_range_slices,
)
from gamereach.operators.profile import profile_missing_values, summarize_columns
from gamereach.operators.quantiles import exact_quantiles
from gamereach.operators.scale import apply_scales, fit_scales
from gamereach.operators.segments import fit_token_tree
from gamereach.operators.split import SplitBoundaries, SplitSizes, assign_splits
from gamereach.operators.temporal import join_next_event
from gamereach.runtime import MEMORY_CONF_KEY, TooLargeError, collect_at_most


def largest_partition_fraction(df) -> float:
    sizes = Counter(row[0] for row in df.select(spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def numbers(spark):
    rows = [(value, 0.1, None) for value in (1.0, 2.0, 3.0, 10.0, math.nan, None)]
    return spark.createDataFrame(rows, "`2.5D` double, constant double, empty bigint")


def test_median_averages_two_middle_values(numbers):
    medians = fit_medians(numbers, numbers.columns)
    assert medians.values == {"2.5D": 2.5, "constant": 0.1, "empty": None}
    assert medians.n_present == {"2.5D": 4, "constant": 6, "empty": 0}


def test_summary_interpolates_quantiles_and_uses_sample_stddev(numbers):
    summaries = {
        row[0]: row[1:] for row in summarize_columns(numbers, numbers.columns).collect()
    }
    assert summaries["2.5D"] == approx(
        (4, 4, math.sqrt(50 / 3), 1, 1.75, 2.5, 4.75, 10)
    )
    assert summaries["empty"] == (0, *[None] * 7)


def test_scaling_uses_population_stddev_and_zeroes_constant_columns(numbers):
    scales = fit_scales(numbers, numbers.columns)
    assert scales["2.5D"] == approx((4, math.sqrt(12.5)))
    assert {row[1:] for row in apply_scales(numbers, scales).collect()} == {(0.0, None)}


def test_modes_break_ties_by_code_point(spark):
    values = ["\U0001f3b2", "\uff5e"] * 2 + ["a", None, None, None]
    df = spark.createDataFrame([(value,) for value in values], "x string")
    assert fit_modes(df, ["x"]).values == {"x": "\uff5e"}


def test_classes_are_sorted_lexicographically(spark):
    labels = [("20000-50000",), ("0-20000",), (None,), ("100000-200000",), ("0-20000",)]
    classes = fit_classes(spark.createDataFrame(labels, "x string"), "x")
    assert classes == ["0-20000", "100000-200000", "20000-50000"]


def test_label_encoding_handles_high_cardinality(spark):
    df = spark.range(120_000).selectExpr("id", "lpad(id, 6, '0') AS label")
    assert (
        add_class_codes(df, "label", "id").filter("class_code = id").count() == 120_000
    )


def test_in_memory_and_distributed_quantiles_are_identical(spark, configure):
    df = spark.range(5_000).selectExpr(
        "id % 203 AS g", "sin(id DIV 400 * 7 + id) / 3 AS value"
    )
    probabilities = {f"p{n}": n / 7 for n in range(8)}
    in_memory = sorted(exact_quantiles(df, ["g"], probabilities).collect())
    configure(MEMORY_CONF_KEY, "-1")
    assert sorted(exact_quantiles(df, ["g"], probabilities).collect()) == in_memory


def test_shuffle_order_is_unchanged_with_more_buckets(spark, monkeypatch):
    df = spark.range(5_000)
    default_order = split.ShuffleOrder.fit(df, "id")
    monkeypatch.setattr(split, "MAX_BUCKET_ROWS", 1)
    fine_grained_order = split.ShuffleOrder.fit(df, "id")
    assert fine_grained_order.digits == default_order.digits + 1
    assert sorted(fine_grained_order.number(df).collect()) == sorted(
        default_order.number(df).collect()
    )


def test_missing_percentages_round_half_to_even(spark):
    df = spark.range(800).selectExpr(
        "if(id < 1, NULL, 1) AS a", "if(id < 3, NULL, 1) AS b"
    )
    assert profile_missing_values(df).collect() == [
        ("b", 3, 0.38, 1),
        ("a", 1, 0.12, 2),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_quantiles_match_numpy_across_partitions(spark):
    rng = random.Random(0)
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(3001)],
        "mostly zero": [
            rng.choice([0.0, -0.0, 0.0, rng.random()]) for _ in range(2000)
        ],
        "crowded": [1e9 + rng.randrange(500) for _ in range(1000)],
        "pair": [1.0, 4.0],
        "single": [-7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = {f"p{n}": n / 20 for n in range(21)}
    result_df = exact_quantiles(
        spark.createDataFrame(rows, "g string, value double"), ["g"], probabilities
    )
    assert {name: quantiles for name, _, *quantiles in result_df.collect()} == {
        name: approx(list(np.quantile(values, list(probabilities.values()))), rel=1e-12)
        for name, values in groups.items()
    }


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(3000).selectExpr("if(id % 10 = 0, 'few', 'many') AS g", "-id AS x")
    numbered_rows = add_row_number(df, "place", ["x"], ["g"]).collect()
    for group in ("few", "many"):
        row_numbers = [row.place for row in sorted(numbered_rows) if row.g == group]
        assert row_numbers == list(range(300 if group == "few" else 2700))


@pytest.mark.usefixtures("as_if_large")
def test_range_partitioning_spreads_skewed_key(spark):
    df = spark.range(8000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    assert (
        largest_partition_fraction(
            repartition_by_slice(assign_range_slices(df, ["key", "id"]))
        )
        < 0.2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("as_if_large")
def test_salted_lookup_matches_plain_join(spark, how):
    df = spark.range(900).selectExpr(
        "id", "nullif(if(id % 3 > 0, 4, id % 50), 9) AS key"
    )
    lookup_df = spark.range(0, 60, 2).selectExpr("id AS key", "id * 10 AS found")
    joined_df = lookup.join_lookup(df, lookup_df, ["key"], how, "id")
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_lookup_spreads_skewed_key(spark, configure):
    configure("spark.sql.shuffle.partitions", "32")
    df = spark.range(9000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined_df = lookup.join_lookup(
        df, spark.range(9000).toDF("key"), ["key"], "inner", "id"
    )
    assert largest_partition_fraction(joined_df) < 0.2


@pytest.mark.usefixtures("as_if_large")
def test_next_event_join_matches_brute_force(spark, configure):
    configure("spark.sql.shuffle.partitions", "24")
    rng = random.Random(0)
    probes = [
        (n, rng.choice([1, 1, 1, 2, 3, None]), rng.randrange(60)) for n in range(600)
    ]
    probes.append((600, 1, None))
    events = [
        (rng.choice([1, 2, 4, None]), n, rng.choice([10, 50, None])) for n in range(30)
    ]

    def find_next_event(key, probe_time) -> tuple:
        later_events = [
            e
            for e in events
            if None not in (*e, probe_time) and e[0] == key and e[2] > probe_time
        ]
        return (
            min(later_events, key=lambda e: (e[2], -e[1]))[1:]
            if later_events
            else (None, None)
        )

    result_df = join_next_event(
        spark.createDataFrame(probes + probes[::7], "ask int, k int, asked int"),
        spark.createDataFrame(events * 2, "k int, sight int, seen int"),
        "k",
        probe_time="asked",
        probe_id="ask",
        event_time="seen",
        event_id="sight",
    )
    assert sorted(result_df.collect()) == [
        (*probe, *find_next_event(*probe[1:])) for probe in probes
    ]


def run_next_event_join(probes_df, events_df):
    return join_next_event(
        probes_df,
        events_df,
        "k",
        probe_time="asked",
        probe_id="ask",
        event_time="seen",
        event_id="sight",
    )


def test_next_event_join_shuffles_non_skewed_keys_once(
    spark, collect_counting_shuffled
):
    probes_df = spark.range(2000).selectExpr(
        "id AS ask", "id % 100 AS k", "id AS asked"
    )
    events_df = spark.range(8000).selectExpr(
        "id % 100 AS k", "id AS sight", "id AS seen"
    )
    actual, n_shuffled = collect_counting_shuffled(
        lambda: run_next_event_join(probes_df, events_df)
    )
    assert sorted(actual) == [(n, n % 100, n, n + 100, n + 100) for n in range(2000)]
    assert 10_000 <= n_shuffled < 1.2 * 10_000


@pytest.mark.parametrize("dominant", ["0", "NULL"])
@pytest.mark.usefixtures("as_if_large")
def test_next_event_join_spreads_skewed_key(spark, dominant):
    key_expr = f"if(id % 2 = 0, {dominant}, id) AS k"
    probes_df = spark.range(4000).selectExpr("id AS ask", key_expr, "1 AS asked")
    events_df = spark.range(100).selectExpr(key_expr, "id AS sight", "2 AS seen")
    assert largest_partition_fraction(run_next_event_join(probes_df, events_df)) < 0.2


@pytest.mark.parametrize("n_other_keys", [0, 500])
@pytest.mark.usefixtures("as_if_large")
def test_next_event_join_handles_nulls_duplicates_and_repeated_ids(spark, n_other_keys):
    # Each row is a probe plus its expected match. The probe keys are skewed only when
    # no other keys are added.
    expected = [
        (1, 1, 5, "a", 12, 7),
        (1, 1, 5, "b", 12, 7),
        (1, 1, 5, None, 12, 7),
        (1, 1, 7, "a", None, 9),
        (None, 1, 6, "a", 12, 7),
        (2, 1, 9, "a", None, None),
        (3, 1, None, "a", None, None),
        (4, None, 5, "a", None, None),
        (5, 2, 5, "a", None, None),
    ]
    event_rows = [
        (1, 11, 7),
        (1, 12, 7),
        (1, None, 7),
        (1, None, 9),
        (1, 13, None),
        (None, 14, 8),
    ]
    event_rows += [(100 + n, n, 6) for n in range(n_other_keys)]
    probe_rows = [row[:4] for row in expected] * 3
    probes_df = spark.createDataFrame(
        probe_rows, "ask int, k int, asked int, `a.note` string"
    )
    events_df = spark.createDataFrame(event_rows * 2, "k int, sight long, seen int")
    result_df = run_next_event_join(probes_df, events_df)
    assert result_df.dtypes == probes_df.dtypes + events_df.dtypes[1:]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
    assert run_next_event_join(probes_df, events_df.limit(0)).filter(
        "seen IS NULL"
    ).count() == len(expected)
    assert run_next_event_join(probes_df.limit(0), events_df).collect() == []


def test_anova_handles_regular_and_degenerate_cases(spark):
    values = [1, 2, 3, 2, 3, 4, 6, 7, 8]
    df = spark.createDataFrame(list(enumerate(values)), "n int, x int").selectExpr(
        "n div 3 AS label",
        "x",
        "x * 1e-3 + 1e3 AS rescaled",
        "0.1D AS constant",
        "n div 3 * 0.1D AS separating",
        "if(n % 3 = 0, x, NULL) AS one_per_class",
        "if(n < 3, x, NULL) AS one_class",
    )
    results = anova(df, df.columns[1:], "label").collect()
    assert {row.feature: (row.f_value, row.p_value) for row in results} == {
        "x": approx((21, 1 / 512)),
        "rescaled": approx((21, 1 / 512)),
        "constant": (None, None),
        "separating": (math.inf, 0),
        "one_per_class": (None, None),
        "one_class": (None, None),
    }


def chi_square_stats(df, columns) -> dict:
    cells_df = value_cells(df, columns, ["label"]).unionByName(
        token_cells(df, {"held": "Has"}, ["label"])
    )
    result_df = chi_square(cells_df, df.groupBy("label").count(), "label")
    return {row.feature: row[1:] for row in result_df.collect()}


def test_chi_square_applies_yates_correction_to_2x2_tables(spark):
    rows = [(0, 0)] * 12 + [(0, 1)] * 5 + [(1, 0)] * 6 + [(1, 1)] * 11
    df = spark.createDataFrame(rows, "x int, label int").selectExpr(
        "*", "true AS always", "if(x = 1, array('x', 'all'), array('all')) AS held"
    )
    corrected_stats = approx((2.951389, 1, 0.085804), rel=1e-5)
    assert chi_square_stats(df, ["x", "always"]) == {
        "x": corrected_stats,
        "Has_x": corrected_stats,
        "always": (0, 0, 1),
        "Has_all": (0, 0, 1),
    }


def test_chi_square_counts_empty_cells_like_mllib(spark):
    rng = random.Random(0)
    rows = [
        (n % 4, rng.randint(0, n % 4), int(n % 4 == 0 and n < 50)) for n in range(200)
    ]
    df = spark.createDataFrame(
        [(label, x, ["t"] * t, Vectors.dense(x, t)) for label, x, t in rows],
        ["label", "x", "held", "features"],
    )
    mllib_result = ChiSquareTest.test(df, "features", "label").first()
    expected_stats = zip(
        mllib_result.statistics, mllib_result.degreesOfFreedom, mllib_result.pValues
    )
    assert chi_square_stats(df, ["x"]) == dict(
        zip(["x", "Has_t"], map(approx, expected_stats))
    )


def test_split_sizes_are_exact():
    assert (SplitSizes(11).n_test, SplitSizes(11).fold_sizes) == (3, [2, 2, 2, 1, 1])
    assert SplitSizes(100, test_share=0.07).n_test == 7


@pytest.mark.parametrize("n_rows", [0, 1, 4, 11, 9000])
def test_row_number_and_boundary_splits_follow_md5_order(spark, n_rows):
    df = spark.range(n_rows).repartition(3)
    sizes = SplitSizes(n_rows)
    ordered_keys = sorted(
        range(n_rows), key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest()
    )
    folds = [None] * sizes.n_test + list(np.repeat(range(5), sizes.fold_sizes))
    numbered_df = assign_splits(df, "id").select("shuffle_no", "id", "fold_no")
    assert sorted(numbered_df.collect()) == list(
        zip(range(n_rows), ordered_keys, folds)
    )
    boundary_split_df = df.select("id", SplitBoundaries.fit(df, "id").fold_no)
    assert dict(boundary_split_df.collect()) == dict(zip(ordered_keys, folds))


def test_r_squared_including_constant_labels(spark):
    rows = [
        ("a", 1, 1.0),
        ("a", 2, 2.0),
        ("a", 3, 5.0),
        ("hit", 2, 2.0),
        ("miss", 2, 3.0),
    ]
    scored_df = spark.createDataFrame(rows, "g string, y int, score double")
    actual = regression_metrics(scored_df, "y", by=["g"]).collect()
    expected = {"a": approx((4 / 3, -1)), "hit": (0, 1), "miss": (1, 0)}
    assert {row.g: (row.mse, row.r2) for row in actual} == expected


def test_token_tree_breaks_ties_by_smallest_token_and_stops_without_gain(spark):
    rows = [
        (["b", "c", "noise"], 3),
        (["b", "c"], 3),
        (["a", "noise"], 0),
        (["a"], 0),
    ] * 2
    df = spark.createDataFrame(rows, "held array<string>, y int")
    assert fit_token_tree(df, col("held"), col("y"), min_side=2).collect() == [
        (1, 0, 8, 1.5, "a", 18.0),
        (2, 1, 4, 3.0, None, None),
        (3, 1, 4, 0.0, None, None),
    ]


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooLargeError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")
