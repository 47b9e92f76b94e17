"""Tests that incremental token counts match a full re-encoding of the edited text."""

from __future__ import annotations

import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from gamereach.llm.token_counts import (
    EDITS_TYPE,
    CountedText,
    apply_edit_log,
    build_trees,
    count_tokens,
)
from gamereach.llm.tokenizing import WordEncoder, broadcast_tokenizer, tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, make_df

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
_PIECES = [
    *"aZs1 \n\t\r.,'é\u0301\u00a0\u3000\u2028\x85\x0b\x1fΣ東",
    "  ",
    "'ll",
    " the",
]
_PIECES += ["<|endoftext|>", " a b" * 70]
AWKWARD = st.lists(st.sampled_from(_PIECES), max_size=60).map("".join)
EDITS = st.lists(
    st.tuples(st.integers(-2, 500), st.integers(-1, 300), AWKWARD), max_size=6
)


@cache
def loaded(name: str) -> tuple[Tokenizer, WordEncoder]:
    path = tokenizer_file(name)
    return Tokenizer.from_file(path), WordEncoder(Path(path).read_text("utf-8"))


def encode_token_ids(text: str | None, name: str = BYTES) -> list[int]:
    return loaded(name)[0].encode(text or "", add_special_tokens=False).ids


def apply_edits(text: str, edits: list[tuple]) -> str:
    for start, length, replacement in edits:
        start = max(start, 0)
        text = text[:start] + replacement + text[start + max(length, 0) :]
    return text


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, derandomize=True)
@given(texts=st.lists(AWKWARD, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    sliced = pa.array(["skipped", *texts]).slice(1)
    actual = loaded(name)[1].encode_texts(sliced).text_ids().to_pylist()
    assert [list(np.frombuffer(ids, "<u4")) for ids in actual] == [
        encode_token_ids(t, name) for t in texts
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, derandomize=True)
@given(text=AWKWARD, edits=EDITS)
def test_tree_counts_are_correct_after_arbitrary_edits(name, text, edits):
    encoder = loaded(name)[1]
    counted_text = CountedText(
        text, next(build_trees(pa.array([text]), encoder)), encoder
    )
    for edit in edits:
        counted_text.edit(*edit)
        text = apply_edits(text, [edit])
        assert (counted_text.text, counted_text.tree.chars[1]) == (text, len(text))
        assert counted_text.tree.n_tokens == len(encode_token_ids(text, name))


def test_count_tokens_applies_edits_incrementally(spark):
    long_text = generate_text(random.Random(0), 30_000)
    edits = [(3, 2, "x y"), (90_000, 5, ""), (0, 0, " ")]
    rows = [
        (doc_id, text, edits)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    rows += [(None, "no edits", None)] * 2 + [(99, "tail", [None, (None, None, "s")])]
    docs_df = make_df(spark, rows, f"doc_id long, text string, changes {EDITS_TYPE}")
    actual = count_tokens(docs_df, tokenizer_file(BYTES), edits_col="changes").collect()
    expected = [apply_edits(text or "", edits) for _, text, _ in rows[:-3]]
    expected += ["no edits", "no edits", "tails"]
    assert [row.text for row in actual] == expected
    assert [row.n_tokens for row in actual] == [
        len(encode_token_ids(text)) for text in expected
    ]
    assert [row.n_tokens_before for row in actual] == [
        len(encode_token_ids(row[1])) for row in rows
    ]
    assert max(row.reencoded_chars for row in actual) < 1500


def test_reuses_stored_tree_without_reencoding(spark):
    counts_df = count_tokens(
        documents(spark, [(1, "two words")]), tokenizer_file(BYTES)
    )
    modified_df = counts_df.withColumn(
        "tree", col("tree").withField("tokens", lit([0, 77]))
    )
    assert (
        count_tokens(modified_df, tokenizer_file(BYTES), tree_col="tree")
        .first()
        .n_tokens
        == 77
    )


def test_edit_log_updates_only_matching_documents(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 200) for _ in range(3)]
    edits = [
        (rng.randrange(1200), rng.randrange(9), generate_text(rng, 1))
        for _ in range(3000)
    ]
    edit_log = [(0, seq, *edit) for seq, edit in enumerate(edits)] + [
        (1, 0, 0, 9, ""),
        (9, 0, 0, 1, ""),
    ]
    rng.shuffle(edit_log)
    docs_df = documents(spark, [*enumerate(texts), (1, texts[1])])
    counts_df = count_tokens(docs_df, tokenizer_file(BYTES))
    schema = "doc_id long, seq long, start long, length long, replacement string"
    updated_df = apply_edit_log(
        counts_df, make_df(spark, edit_log, schema), tokenizer_file(BYTES)
    )
    expected = [(0, apply_edits(texts[0], edits)), (1, texts[1][9:]), (1, texts[1][9:])]
    assert sorted(updated_df.select("doc_id", "text", "n_tokens").collect()) == [
        (doc_id, text, len(encode_token_ids(text))) for doc_id, text in expected
    ]


def test_rejects_tokenizer_that_does_not_encode_words_independently(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTES))
    tokenizer.pre_tokenizer.add_prefix_space = True
    tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="span words"):
        broadcast_tokenizer(spark, str(tmp_path / "prefixing.json"))
