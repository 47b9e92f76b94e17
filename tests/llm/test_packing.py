"""Round-trip tests for sequence packing."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from gamereach.llm.packing import assemble_sequences, pack_documents
from gamereach.llm.queries import PACKING_TOKENIZER, packing_manifest
from gamereach.llm.tokenizing import tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

_RNG = random.Random(0)
ROWS = list(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(_RNG, 9000),
            *(generate_text(_RNG, n) for n in range(1, 60)),
        ]
    )
)
ROWS += [(3, "one"), (None, "no id")]


@pytest.fixture(scope="module")
def ids_by_row() -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in ROWS
    ]


def test_sequences_concatenate_documents_in_order_despite_task_retries(
    spark, ids_by_row
):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost on purpose")

    docs_df = documents(spark, ROWS).select("doc_id", "text")
    flaky_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    pieces_df = pack_documents(
        flaky_df, tokenizer_file(PACKING_TOKENIZER), 2, sequence_length=100
    )
    sequences = sorted(
        assemble_sequences(pieces_df, pad_id=-1, sequence_length=100).collect()
    )
    expected_tokens = [token for ids in ids_by_row for token in ids]
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert [
        token for row in sequences for token in row.input_ids[: row.n_tokens]
    ] == expected_tokens
    assert {row.n_tokens for row in sequences[:-1]} == {100}
    packed_doc_ids = [
        piece.doc_id
        for row in sequences
        for piece in row.boundaries
        if piece.start == 0
    ]
    assert packed_doc_ids == [doc_id for doc_id, _ in ROWS]


def test_manifest_covers_every_token_exactly_once(spark, ids_by_row):
    pieces = iter(
        packing_manifest(documents(spark, ROWS)).sort("sequence_id", "offset").collect()
    )
    global_offset = 0
    for (doc_id, _), ids in zip(ROWS, ids_by_row):
        doc_offset = 0
        while doc_offset < len(ids):
            piece = next(pieces)
            assert (piece.doc_id, piece.start, piece.doc_tokens) == (
                doc_id,
                doc_offset,
                len(ids),
            )
            assert (piece.sequence_id, piece.offset) == divmod(global_offset, 4096)
            assert 0 < piece.length <= 4096 - piece.offset
            assert piece.ids_crc32 == zlib.crc32(
                np.array(ids[doc_offset : doc_offset + piece.length], "<u4")
            )
            doc_offset = doc_offset + piece.length
            global_offset = global_offset + piece.length
    assert next(pieces, None) is None


@pytest.mark.parametrize(("text", "padded_length"), [("a b c", 4), ("a b c d", 16)])
def test_pads_short_sequence_unless_length_is_power_of_two(spark, text, padded_length):
    pieces_df = pack_documents(
        documents(spark, [(1, text)]), tokenizer_file(PACKING_TOKENIZER), 2, 16
    )
    assert len(assemble_sequences(pieces_df, 0, 16).first().input_ids) == padded_length
