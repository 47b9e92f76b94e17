"""Incremental token counting that applies edits without re-encoding whole documents.

Each document has a segment tree over its pre-tokens. A leaf covers a short span of pre-tokens, and
every node stores the character and token counts of its subtree. An edit locates the affected leaves
by character offset, re-encodes only those, and propagates the new counts up to the root. The leaves
containing the characters adjacent to the edit are also re-encoded, because those characters
determine pre-token boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, isnull, lit, struct

from gamereach.functions.columns import quote_identifier
from gamereach.llm.documents import id_as_long, valid_utf8_text, row_key
from gamereach.llm.tokenizing import (
    ID_BYTES,
    WORD_BOUNDARY,
    WordEncoder,
    broadcast_tokenizer,
    word_encoder,
)
from gamereach.operators.lookup import join_lookup
from gamereach.workers import Batches, map_to_rows, iter_rows, slice_batches

LEAF_WORDS = 32
# Rebuild the tree when edits grow leaves beyond this size. Rebuilding needs no re-encoding.
MAX_LEAF_WORDS = 4 * LEAF_WORDS

TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"
COUNTS_SCHEMA = (
    f"doc_id long, text string, tree {TREE_TYPE}, n_tokens long, "
    "n_tokens_before long, n_edits long, reencoded_chars long"
)


@dataclass
class SegmentTree:
    """Subtree sums in heap order: node 1 is the root, and leaves fill each list's second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaf_chars: Sequence[int], leaf_tokens: Sequence[int]) -> SegmentTree:
        n_leaves = 1 << max(len(leaf_chars) - 1, 0).bit_length()

        def build_sums(leaves: Sequence[int]) -> list[int]:
            nodes = [0] * n_leaves + list(leaves) + [0] * (n_leaves - len(leaves))
            for node in range(n_leaves - 1, 0, -1):
                nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
            return nodes

        return cls(build_sums(leaf_chars), build_sums(leaf_tokens))

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing a character position and that leaf's start offset."""
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node, offset

    def replace(
        self, first: int, last: int, word_chars: list[int], word_tokens: list[int]
    ) -> None:
        """Replace leaves ``first`` through ``last`` with the counts of the new words."""
        n_leaves = last - first + 1
        needs_rebuild = len(word_chars) > n_leaves * MAX_LEAF_WORDS
        step = LEAF_WORDS if needs_rebuild else -(-len(word_chars) // n_leaves)
        starts = range(0, len(word_chars) if needs_rebuild else n_leaves * step, step)
        first_leaf = len(self.chars) // 2
        for sums, sizes in ((self.chars, word_chars), (self.tokens, word_tokens)):
            sums[first : last + 1] = [
                sum(sizes[start : start + step]) for start in starts
            ]
        if needs_rebuild:
            leaves = [
                node for node in range(first_leaf, len(self.chars)) if self.chars[node]
            ]
            rebuilt = self.over(
                [self.chars[n] for n in leaves], [self.tokens[n] for n in leaves]
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


class CountedText:
    """A text and its segment tree, kept in sync across edits."""

    def __init__(self, text: str, tree: SegmentTree, encoder: WordEncoder):
        self.text = text
        self.tree = tree
        self._encoder = encoder
        self.n_tokens_before = tree.n_tokens
        self.n_edits = self.reencoded_chars = 0

    def edit(
        self, start: int | None, length: int | None, replacement: str | None
    ) -> None:
        text = self.text
        start = len(text) if start is None else min(max(start, 0), len(text))
        end = min(start + max(length or 0, 0), len(text))
        first_leaf, region_start = self.tree.locate(max(start - 1, 0))
        last_leaf, region_end = self.tree.locate(max(min(end, len(text) - 1), 0))
        region_end += self.tree.chars[last_leaf]
        region = text[region_start:start] + (replacement or "") + text[end:region_end]
        words = WORD_BOUNDARY.split(region)
        word_tokens = [
            len(ids) // ID_BYTES for ids in self._encoder.encode_words(words)
        ]
        self.tree.replace(first_leaf, last_leaf, list(map(len, words)), word_tokens)
        self.text = text[:region_start] + region + text[region_end:]
        self.n_edits += 1
        self.reencoded_chars += len(region)

    def as_row(self, doc_id: int | None) -> tuple:
        tree = self.tree
        counts = tree.n_tokens, self.n_tokens_before, self.n_edits, self.reencoded_chars
        return doc_id, self.text, (tree.chars, tree.tokens), *counts


def build_trees(texts: pa.Array, encoder: WordEncoder) -> Iterator[SegmentTree]:
    """Encode the texts in one batch and yield a segment tree for each."""
    encoded = encoder.encode_texts(texts)
    prefix_sums = np.zeros((2, len(encoded.words) + 1), np.int64)
    np.cumsum(
        [encoded.word_chars(), encoded.word_tokens()], axis=1, out=prefix_sums[:, 1:]
    )
    for first, stop in zip(encoded.first_words, encoded.first_words[1:]):
        bounds = prefix_sums[:, [*range(first, stop, LEAF_WORDS), stop]]
        yield SegmentTree.over(*(bounds[:, 1:] - bounds[:, :-1]).tolist())


def _count_tokens(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count tokens per ``text``. Rows with a null text hold more ``edits`` for the previous one."""
    tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def count_partition(batches: Batches) -> Iterator[tuple]:
        encoder, current, current_id, n_copies = (
            word_encoder(tokenizer.value),
            None,
            None,
            0,
        )
        for batch in slice_batches(batches):
            texts_to_encode = (
                batch["text"].filter(pc.is_null(batch["tree"])).drop_null()
            )
            new_trees = build_trees(texts_to_encode, encoder)
            for doc_id, text, tree, edits, copies in iter_rows([batch]):
                if text is not None:
                    yield from (current.as_row(current_id) for _ in range(n_copies))
                    tree = SegmentTree(**tree) if tree else next(new_trees)
                    current, current_id, n_copies = (
                        CountedText(text, tree, encoder),
                        doc_id,
                        copies,
                    )
                for edit in filter(None, edits or ()):
                    current.edit(**edit)
        yield from (current.as_row(current_id) for _ in range(n_copies))

    input_df = df.select("doc_id", "text", "tree", "edits", "copies")
    return map_to_rows(input_df, count_partition, COUNTS_SCHEMA)


def _optional_column(name: str | None, data_type: str) -> Column:
    return (col(quote_identifier(name)) if name else lit(None)).cast(data_type)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    edits_col: str | None = None,
    tree_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count the tokens in each row after applying its edits, without a shuffle.

    Null text is treated as empty and has no tokens. Each input row produces one output row, even
    if its ID is null or duplicated. Empty input gives an empty result. Other columns are ignored.

    Args:
        edits_col: An array of ``(start, length, replacement)`` edits, applied in order. Offsets are
            in code points, relative to the text after earlier edits, and clamped to its bounds. A
            null start appends; a null length, replacement, edit or array is treated as empty.
        tree_col: The ``tree`` from a previous result for the same text and tokenizer. Only rows
            without a tree are encoded in full.

    Returns:
        ``doc_id``; the edited ``text`` with its ``tree`` and ``n_tokens``; ``n_tokens_before``, the
        pre-edit count; ``n_edits``; and ``reencoded_chars``, the characters re-encoded for edits.
    """
    input_df = docs.select(
        id_as_long(id_col).alias("doc_id"),
        valid_utf8_text(text_col).alias("text"),
        _optional_column(tree_col, TREE_TYPE).alias("tree"),
        _optional_column(edits_col, EDITS_TYPE).alias("edits"),
        lit(1).alias("copies"),
    )
    return _count_tokens(input_df, tokenizer_path)


def apply_edit_log(counts: DataFrame, log: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply an edit log to a previous result and return only the updated rows.

    Only the affected rows and the log are shuffled. Edits are streamed in order, so there is no
    limit on edits per document. Edits with null or unmatched IDs are ignored, and edits for a
    duplicated ID apply to every row with that ID.

    Args:
        log: ``doc_id``, ``seq``, ``start``, ``length`` and ``replacement``. Edits are ordered by
            those columns, nulls first, and have the same semantics as in ``count_tokens``.
    """
    edit = struct("start", "length", "replacement")
    log = log.select(
        id_as_long("doc_id").alias("doc_id"), "seq", array(edit).alias("edits")
    )
    counts = counts.select(
        "doc_id", "text", "tree", row_key("doc_id", "text").alias("row_key")
    )
    affected = join_lookup(
        counts, log.select("doc_id").distinct(), ["doc_id"], "left_semi", "text"
    )
    row_keys = affected.select("doc_id", "row_key").distinct()
    edits = join_lookup(log, row_keys, ["doc_id"], "inner", "seq")
    texts = affected.groupBy(affected.columns).agg(count("*").alias("copies"))
    input_df = (
        texts.unionByName(edits, allowMissingColumns=True)
        .withColumn("edits", col("edits").cast(EDITS_TYPE))
        .repartition("row_key")
        .sortWithinPartitions("row_key", isnull("text"), "seq", "edits")
    )
    return _count_tokens(input_df, tokenizer_path)
