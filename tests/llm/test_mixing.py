"""Tests that data mixes meet their per-source targets."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pytest import approx

from gamereach.llm.mixing import Mix, MixConfig, allocate_budget
from gamereach.llm.queries import MIX_CONFIG
from tests.llm.corpora import get_query_plan, make_df

SCHEMA = "doc_id long, text string, source string"
_RNG = random.Random(0)
_SOURCES = ["hot"] * 400 + ["a"] * 200 + ["B"] * 200 + [None] * 150 + ["tiny"] * 5
ROWS = [(n, "w " * _RNG.randint(1, 200), source) for n, source in enumerate(_SOURCES)]
ROWS += [ROWS[0], (None, "a b\x0bc", "a"), (-1, None, "a"), (-2, " ", "void")]


@pytest.fixture(scope="module")
def mix(spark) -> Mix:
    return Mix.solve(make_df(spark, ROWS, SCHEMA), MIX_CONFIG)


def redistribute_shares(
    total: float, weights: list[int], limits: list[int]
) -> list[float]:
    shares = [total * weight / sum(weights) for weight in weights]
    while excess := sum(max(share - limit, 0) for share, limit in zip(shares, limits)):
        uncapped_weights = [
            weight * (share < limit)
            for weight, share, limit in zip(weights, shares, limits)
        ]
        extras = [
            excess * weight / sum(uncapped_weights) for weight in uncapped_weights
        ]
        shares = [
            min(share, limit) + extra
            for share, limit, extra in zip(shares, limits, extras)
        ]
    return shares


@pytest.mark.parametrize(
    ("total", "weights", "limits", "expected"),
    [
        (90, [1, 1, 1], [10, 35, 100], [10, 35, 45]),
        (60, [3, 1, 2, 0], [100] * 4, [30, 10, 20, 0]),
        (60, [1, 1], [5, 0], [5, 0]),
    ],
)
def test_redistributes_excess_budget_within_limits(
    spark, total, weights, limits, expected
):
    sources = make_df(spark, list(zip(weights, limits)), "weight double, limit long")
    assert [row.target for row in allocate_budget(total, sources).collect()] == expected


def test_each_source_is_within_half_a_document_of_target(mix):
    report = mix.report().collect()
    assert len(report) == len(ROWS)
    assert {row.size for row in report if row.doc_id is None} == {3}
    sources = ["B", "a", "hot", "tiny", "void", None]
    by_source = [[row for row in report if row.source == source] for source in sources]
    sizes = [sum(row.size for row in rows) for rows in by_source]
    targets = redistribute_shares(
        1.5 * sum(sizes), [3, 1, 2, 3, 1, 2], [2 * size for size in sizes]
    )
    for rows, size, target in zip(by_source, sizes, targets):
        (reported,) = {(row.source_size, row.target) for row in rows}
        assert reported == (size, approx(target, rel=1e-14))
        assert sum(row.rate * row.size for row in rows) == approx(target, rel=1e-5)
        assert abs(sum(row.taken for row in rows) - target) <= 100
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 0 < row.rate < 2]
        assert tilts == approx(tilts[:1] * len(tilts))


def test_documents_are_repeated_as_reported_without_a_shuffle(spark, mix, capsys):
    mixed = mix.documents()
    assert mixed.dtypes == make_df(spark, [], SCHEMA).dtypes
    assert "hashpartitioning" not in get_query_plan(mixed, capsys)
    expected = Counter(
        row.doc_id for row in mix.report().collect() for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed.collect()) == expected


def test_interleaving_separates_document_copies(mix):
    ids = [row.doc_id for row in mix.documents(interleaved=True).collect()]
    assert Counter(ids) == Counter(row.doc_id for row in mix.documents().collect())
    assert sum(prev_id == next_id for prev_id, next_id in pairwise(ids)) < 10


@pytest.mark.usefixtures("as_if_large")
def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    rerun = Mix.solve(make_df(spark, ROWS[::-1], SCHEMA).repartition(5), MIX_CONFIG)
    assert Counter(rerun.report().collect()) == Counter(mix.report().collect())


def test_explicit_weights_exclude_other_sources_and_handle_oversized_document(spark):
    docs = make_df(spark, [*ROWS, (-3, "w " * 100_000, "hot")], SCHEMA)
    report = Mix.solve(docs, MixConfig({"hot": 1, None: 1}, budget=0.1)).report()
    totals = {
        row[0]: row[1:]
        for row in report.groupBy("source", "target").sum("taken").collect()
    }
    assert totals["a"] == (0, 0)
    assert all(
        abs(sampled_size - target) <= 100 for target, sampled_size in totals.values()
    )


def test_weights_sources_by_size_above_broadcast_threshold(spark):
    docs = spark.range(360_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + pmod(hash(id), 4)) AS text",
        "if(id % 3 = 0, 'hot', 'site' || id DIV 3) AS source",
    )
    config = MixConfig(
        lambda sources: sources.withColumn("weight", F.pow("source_size", 0.9))
    )
    per_source = (
        Mix.solve(docs, config).report().groupBy("source", "source_size", "target")
    )
    n_sources, total_size, total_target, max_error = (
        per_source.agg(F.sum("taken").alias("taken"))
        .selectExpr(
            "count(*)", "sum(source_size)", "sum(target)", "max(abs(taken - target))"
        )
        .first()
    )
    assert (n_sources, total_target) == (120_001, approx(total_size))
    assert max_error <= 2
