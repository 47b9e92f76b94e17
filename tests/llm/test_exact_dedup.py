"""Tests for exact deduplication against a dict-based reference implementation."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, shiftrightunsigned, xxhash64

from gamereach.llm.exact_dedup import (
    Directory,
    drop_exact_duplicates,
    exact_duplicate_groups,
    plan_directory,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

_RNG = random.Random(0)
_TEXTS = (
    [generate_text(_RNG, 5) for _ in range(60)] * 2
    + ["hot text"] * 80
    + ["hot tex!", "Hot text"]
)
_TEXTS += EDGE_CASE_TEXTS * 2 + ["x" * 300_000, "x" * 300_000, "x" * 299_999 + "y"]
ROWS = [
    *enumerate(_TEXTS),
    (900, "twice"),
    (900, "twice"),
    (None, "twice"),
    (None, "no id"),
]


def expected_duplicates(rows: list[tuple]) -> Counter:
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), not i, digest) for i, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize(
    "hasher", [xxhash64, lambda content: xxhash64(length(content) % 3)]
)
def test_groups_are_independent_of_hash_function(spark, hasher):
    actual = exact_duplicate_groups(
        documents(spark, ROWS), bucket_bytes=100_000, hasher=hasher
    )
    assert Counter(map(tuple, actual.collect())) == expected_duplicates(ROWS)


@pytest.mark.usefixtures("as_if_large")
def test_keeps_one_row_per_text_and_preserves_schema(spark):
    rows = [row for row in ROWS if len(row[1] or "") < 100]
    docs = documents(spark, rows)
    deduped = drop_exact_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    expected = Counter(row[0] for row in expected_duplicates(rows) if row[3])
    assert Counter(row.doc_id for row in deduped.collect()) == expected


def test_directory_doubles_only_when_split_exceeds_global_depth():
    directory = Directory()
    for split_args, expected_slots in [
        ((0, 0b0), [0, 1]),
        ((1, 0b1), [0, 0, 1, 2]),
        ((1, 0b0), [0, 3, 1, 2]),
        ((2, 0b10), [0, 0, 3, 3, 1, 4, 2, 2]),
    ]:
        directory.split(*split_args)
        assert directory.slots == expected_slots


def test_hot_key_does_not_skew_page_sizes(spark):
    df = spark.range(6000).selectExpr(
        "id AS row_key", "binary(string(if(id % 3 = 0, -1, id))) AS content"
    )
    df = df.withColumn("key", shiftrightunsigned(xxhash64("content"), 1))
    directory = plan_directory(df, bucket_bytes=20_000)
    assert len(directory.overflow) == 1
    assert (
        directory.place(df).groupBy("page").count().agg(F.max("count")).first()[0] < 400
    )
