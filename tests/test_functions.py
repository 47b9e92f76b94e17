"""Tests for column expressions on individual edge-case values."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit
from pytest import approx

from gamereach.functions import csv, dates, tails, tokens, values
from gamereach.functions.columns import if_else, index_of
from gamereach.functions.vectors import ENTRIES_TYPE, to_vector
from gamereach.operators.labels import decode_score


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression and maps each input to its result."""

    def evaluate(build_expr, inputs, data_type: str = "string") -> dict:
        df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
        return dict(
            zip(inputs, (row[0] for row in df.select(build_expr(col("x"))).collect()))
        )

    return evaluate


def test_splitting_preserves_whitespace_duplicates_and_empty_strings(apply):
    cases = {"a, b,,a,": ["a", " b", "", "a", ""], "": [""], "[]": ["[]"], None: []}
    assert apply(tokens.pieces, cases) == cases


def test_tokens_are_stripped_of_unicode_whitespace_only(apply):
    cases = {
        "b, a,a": ["b", "a"],
        "\u3000a b\u00a0,\ta b\n,A b": ["a b", "A b"],
        "a\u200b": ["a\u200b"],
        ", ,": [""],
        "x" + " " * 200_000 + "y": ["x" + " " * 200_000 + "y"],
        None: [],
    }
    assert apply(tokens.tokens, cases) == cases


def test_numeric_parsing_accepts_only_finite_decimals(apply):
    invalid_values = [
        "7d",
        "3f",
        "0x1F",
        "NaN",
        "Infinity",
        "1e999",
        "\t1",
        "1\n",
        "\u0663",
        ".",
        "",
        None,
    ]
    cases = {"7": 7, " +4.99 ": 4.99, "12E+0": 12, ".5": 0.5, "5.": 5} | dict.fromkeys(
        invalid_values
    )
    assert apply(values.numeral, cases) == cases


def test_integer_parsing_accepts_only_int64_values(apply):
    cases = {"+17": 17, "007": 7, str(-(2**63)): -(2**63)}
    cases |= dict.fromkeys([str(2**63), " 1", "1.0", "17+"])
    assert apply(values.whole_number, cases) == cases


def test_feature_value_parsing_accepts_booleans(apply):
    cases = {
        "TRUE": 1,
        "false": 0,
        "0": 0,
        "1": 1,
        "2.5": 2.5,
        " true": None,
        "yes": None,
    }
    assert apply(values.feature_number, cases) == cases


def test_date_parsing_requires_full_match_and_valid_calendar_date(apply):
    invalid_dates = [
        "Feb 30, 2020",
        "Feb 29, 1900",
        "Jan 1, 0000",
        "March 7, 2019",
        "2019-3-7",
    ]
    cases = {
        "oCT 21, 2008": date(2008, 10, 21),
        "May 2020": date(2020, 5, 1),
        "2019-03-07": date(2019, 3, 7),
    } | dict.fromkeys([*invalid_dates, " May 2020", "May 2020\n", "soon", None])
    assert (
        apply(lambda text: dates.parse_date(text, list(dates.DATE_FORMATS)), cases)
        == cases
    )
    assert apply(dates.parse_date, ["May 2020"]) == {"May 2020": None}


def test_csv_fields_follow_the_standard_strictly(apply):
    cases = {
        'a,"b,""c""\r\nd",,\\': ["a", 'b,"c"\r\nd', "", "\\"],
        "": [""],
        '"",': ["", ""],
        '"' + '""' * 100_000 + '"': ['"' * 100_000],
    } | dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"', "a\nb", '"""'])
    assert apply(csv.csv_fields, cases) == cases


def test_index_of_handles_arbitrary_strings(apply):
    choices = ["", "a", "A", "\U0001f3b2", 'q"\\', "x" * 60_000, *map(str, range(3000))]
    cases = {text: index for index, text in enumerate(choices)} | {
        "other": None,
        None: None,
    }
    assert apply(lambda text: index_of(text, choices), cases) == cases
    assert apply(lambda text: index_of(text, []), ["a"]) == {"a": None}


def test_scores_are_truncated_to_a_class(apply):
    cases = {
        0.0: "a",
        1.9: "b",
        2.99: "c",
        3.0: None,
        -1.0: None,
        1e30: None,
        None: None,
    }
    assert (
        apply(lambda score: decode_score(score, ["a", "b", "c"]), cases, "double")
        == cases
    )


def test_chi_square_p_value_matches_closed_forms(apply):
    statistics = [0.0, 0.001, 3.84, 50.0, 1300.0]
    for dof, survival_fn in (
        (1, lambda x: math.erfc(math.sqrt(x / 2))),
        (2, lambda x: math.exp(-x / 2)),
    ):
        actual = apply(
            lambda x, dof=dof: tails.chi_square_p_value(x, lit(dof)),
            statistics,
            "double",
        )
        assert actual == approx(
            {x: survival_fn(x) for x in statistics}, rel=1e-10, abs=0
        )
    assert apply(lambda x: tails.chi_square_p_value(x, lit(2)), [1390.0], "double") == {
        1390.0: 0
    }


@pytest.mark.parametrize(
    ("df_within", "tolerance"), [(6, 1e-12), (10**4, 1e-10), (10**11, 1e-4)]
)
def test_f_p_value_matches_closed_form_for_three_classes(apply, df_within, tolerance):
    statistics = [0.0, 0.5, 3.0, 21.0, math.inf]
    expected = {
        f: math.exp(-df_within / 2 * math.log1p(2 * f / df_within)) for f in statistics
    }
    actual = apply(
        lambda f: tails.f_p_value(f, lit(2), lit(df_within)), statistics, "double"
    )
    assert actual == approx(expected, rel=tolerance, abs=0)


def test_to_vector_stays_sparse_and_handles_overflow(spark):
    df = spark.createDataFrame(
        [([(1, 0.5), (4, -1e300)],), ([],)], f"entries {ENTRIES_TYPE}"
    )
    actual = [row[0] for row in df.select(to_vector(col("entries"), 6)).collect()]
    assert actual == [Vectors.sparse(6, {1: 0.5, 4: -math.inf}), Vectors.sparse(6, {})]


def test_index_of_returns_first_index_of_duplicate_choice(apply):
    choices = ["a", "x" * 50_000, "x" * 50_001]
    actual = apply(lambda text: index_of(text, choices * 2), choices)
    assert list(actual.values()) == [0, 1, 2]


def test_if_else_treats_null_as_false_and_short_circuits(apply):
    cases = {4: 0.25, 0: -1, None: -1}
    assert apply(lambda x: if_else(x != 0, 1 / x, -1.0), cases, "int") == cases
    assert apply(lambda x: if_else(x != 0, "x"), cases, "int") == {
        4: "x",
        0: None,
        None: None,
    }
