"""Tests for top-k vector search, using a brute-force reference."""

from __future__ import annotations

import math
import random
from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql.functions import col

from gamereach.llm.search import (
    SEGMENT_LENGTHS,
    Metric,
    quantise,
    segment_statistics,
    top_k,
)
from tests.llm.corpora import get_query_plan, make_df

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows: list[tuple], k: int, metric: Metric) -> list[tuple]:
    def score(left: tuple, right: tuple) -> int:
        pairs = zip_longest(left, right, fillvalue=0)
        total = sum(
            a * b if metric is Metric.INNER_PRODUCT else -((a - b) ** 2)
            for a, b in pairs
        )
        return min(max(total, -(2**63)), 2**63 - 1)

    valid_rows = [
        (vec_id, tuple(v))
        for vec_id, v in rows
        if None not in (vec_id, v) and None not in v
    ]
    hits = []
    for query_id, query in sorted({row for row in valid_rows if row[0] % 20 == 0}):
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("block_bytes", [30_000, 1 << 25])
@pytest.mark.parametrize("metric", Metric)
def test_top_k_matches_brute_force(spark, metric, block_bytes):
    rng = random.Random(0)
    random_walks = [
        list(np.cumsum([rng.randint(-3, 3) for _ in range(21)])) for _ in range(600)
    ]
    vectors = [[int(x) for x in walk] for walk in random_walks] + [[5] * 21] * 300
    rng.shuffle(vectors)
    rows = list(enumerate(vectors, -40))
    rows += [
        rows[0],
        (1000, None),
        (1020, [1, None]),
        (1040, []),
        (1060, [9]),
        (None, [50] * 21),
    ]
    corpus_df = make_df(spark, rows, SCHEMA)
    hits_df = top_k(
        corpus_df.filter("vec_id % 20 = 0"),
        corpus_df,
        7,
        metric,
        block_bytes=block_bytes,
    )
    assert sorted(hits_df.collect()) == brute_force_top_k(rows, 7, metric)


def test_ranks_each_row_of_skewed_id_separately(spark):
    rows = [(0, [1, 1]), (20, [-1, 0]), (40, [0, 1]), *[(9, [0, 90])] * 3]
    rows += [(7, [-5, 2])] * 500 + [(7, [i, 1]) for i in range(500)]
    corpus_df = make_df(spark, rows, SCHEMA)
    hits_df = top_k(
        corpus_df.filter("vec_id % 20 = 0"), corpus_df, 7, block_bytes=10_000
    )
    assert sorted(hits_df.collect()) == brute_force_top_k(rows, 7, Metric.INNER_PRODUCT)


def test_scores_are_exact_beyond_double_precision(spark, capsys):
    large_value = 2**30
    rows = [
        (0, [large_value, 1]),
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        (3, [large_value, 3]),
    ]
    rows += [(4, [2**62]), (5, [-(2**62)])]
    corpus_df = make_df(spark, rows, SCHEMA)
    for k in (2, 20):
        hits_df = top_k(corpus_df.filter("vec_id = 0"), corpus_df, k)
        assert sorted(hits_df.collect()) == brute_force_top_k(
            rows, k, Metric.INNER_PRODUCT
        )
    assert "Join" not in get_query_plan(hits_df, capsys)


def test_finer_segments_give_tighter_lower_bounds():
    vectors = np.random.default_rng(0).normal(size=(200, 64)).cumsum(axis=1)
    levels = [
        *(segment_statistics(vectors, length) for length in SEGMENT_LENGTHS),
        vectors,
    ]
    distances = np.array([((level - level[0]) ** 2).sum(axis=1) for level in levels])
    assert (np.diff(distances, axis=0) >= -1e-9).all()
    assert distances[0].sum() > 0.8 * distances[-1].sum()


def test_quantise_rounds_down_and_rejects_non_finite_values(spark):
    vectors = [[0.5, -0.001, 0.99], [], None, [None], [math.nan], [1.0, -math.inf]]
    input_df = make_df(spark, [(vector,) for vector in vectors], "v array<float>")
    actual = [row[0] for row in input_df.select(quantise(col("v"), 64)).collect()]
    assert actual == [[32, -1, 63], [], None, None, None, None]
