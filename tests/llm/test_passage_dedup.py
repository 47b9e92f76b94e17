"""Tests for passage deduplication, using hand-written cases and a sequential reference."""

from __future__ import annotations

import random

import pytest

from gamereach.llm.passage_dedup import remove_repeated_passages
from gamereach.llm.passage_units import Unit
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, make_df, words


@pytest.mark.usefixtures("as_if_large")
def test_keeps_first_occurrence_of_duplicate_lines(spark):
    rng = random.Random(0)
    lines = (
        [generate_text(rng, 4) for _ in range(80)]
        + ["Hot \U0001f3b2 line"] * 40
        + ["", " "]
    )
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "\n".join(lines * 200)]
    seen, expected = {}, []
    for doc_id, text in enumerate(texts):
        text, removed_spans, start = text or "", [], 0
        for line in text.splitlines(keepends=True):
            first_seen = seen.setdefault(line.strip(), (doc_id, start))
            end = start + len(line)
            if line.strip() and first_seen != (doc_id, start):
                is_adjacent = (
                    removed_spans and not text[removed_spans[-1][1] : start].strip()
                )
                removed_spans.append(
                    (removed_spans.pop()[0] if is_adjacent else start, end)
                )
            start = end
        removed_indices = {i for span in removed_spans for i in range(*span)}
        deduped_text = "".join(
            char for i, char in enumerate(text) if i not in removed_indices
        )
        expected.append(
            (
                doc_id,
                deduped_text,
                len(removed_spans),
                len(removed_indices),
                removed_spans,
            )
        )
    docs_df = documents(spark, rng.sample(list(enumerate(texts)), len(texts)))
    deduped_df = remove_repeated_passages(docs_df, min_words=1, inside_units=False)
    assert sorted(deduped_df.collect()) == expected


def test_removes_duplicate_ngrams_at_any_offset(spark):
    rng, ngram_size = random.Random(1), 12
    passages = [words(rng, rng.randint(8, 30)) for _ in range(25)]
    passages += [["\U0001f3b2"] * 13, ["a", "b"] * 9]
    corpus = [
        [
            word
            for passage in rng.sample(passages, 3)
            for word in words(rng, rng.randint(0, 9)) + passage
        ]
        for _ in range(60)
    ]
    seen, expected = set(), []
    for text in corpus:
        ngrams = [
            tuple(text[start : start + ngram_size])
            for start in range(len(text) - ngram_size + 1)
        ]
        duplicate_starts = [
            start
            for start, ngram in enumerate(ngrams)
            if ngram in seen or seen.add(ngram)
        ]
        removed_indices = {
            i for start in duplicate_starts for i in range(start, start + ngram_size)
        }
        expected.append(
            [word for i, word in enumerate(text) if i not in removed_indices]
        )
    texts = [rng.choice([" ", "\t", "\u3000 "]).join(text) for text in corpus]
    docs_df = documents(spark, list(enumerate([*texts, *EDGE_CASE_TEXTS])))
    actual = sorted(remove_repeated_passages(docs_df, min_words=ngram_size).collect())
    assert [row.text.split() for row in actual[: len(texts)]] == expected
    assert [row.text for row in actual[len(texts) :]] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    for text, row in zip(texts, actual):
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert text == row.text


def test_removes_long_duplicate_passages_and_keeps_short_ones(spark):
    rng = random.Random(2)
    multiline = "\n".join(generate_text(rng, 10) for _ in range(5))
    long_line = generate_text(rng, 50)
    first_text = f"Read more\n{multiline}\n{long_line}"
    second_text = f"Read more\nOwn line\n{multiline.upper()}\nOther line\n  {long_line.replace(' ', '  ')}"
    too_short = long_line.partition(" ")[2]
    rows = [
        (2, second_text),
        (1, first_text),
        (1, first_text),
        (3, f"Before {long_line} after"),
        (4, too_short),
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert sorted(deduped_df.collect()) == [
        (1, first_text),
        (1, first_text),
        (2, "Read more\nOwn line\nOther line\n"),
        (3, "Before  after"),
        (4, too_short),
    ]


def test_paragraph_dedup_orders_by_rank_before_id(spark):
    rows = [(1, "a b\nc\n\nd\ne", 9), (None, "d\n \nA\nｂ c", 3)]
    docs_df = make_df(spark, rows, "doc_id long, text string, day int")
    actual = remove_repeated_passages(
        docs_df, Unit.PARAGRAPH, 1, False, rank_col="day"
    ).collect()
    assert {row.doc_id: (row.text, row.removed) for row in actual} == {
        1: ("d\ne", [(0, 7)]),
        None: (rows[1][1], []),
    }
