"""Pack documents into fixed-length training sequences by concatenating and splitting their tokens.

The first pass tokenizes each partition and records each document's token offset within it. Prefix
sums of the partition totals convert these to global offsets in a single token stream, which the
second pass splits at sequence boundaries. No tokens are shuffled, and only the last sequence needs
padding. The first pass is materialized to shared storage so that offsets stay stable across task
retries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)

from gamereach.llm.documents import id_as_long, valid_utf8_text
from gamereach.llm.tokenizing import ID_BYTES, broadcast_tokenizer, word_encoder
from gamereach.runtime import materialize
from gamereach.workers import Batches, batched_udf, map_batches, slice_batches

SEQUENCE_LENGTH = 4096


def _encode_partitions(texts: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    tokenizer = broadcast_tokenizer(texts.sparkSession, tokenizer_path)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def encode(batches: Batches) -> Batches:
        encoder = word_encoder(tokenizer.value)
        token_offset = 0
        eos, separator = pa.array([eos_bytes, b""], pa.large_binary())
        for batch in slice_batches(batches):
            text_ids = encoder.encode_texts(batch["text"]).text_ids()
            token_ids = pc.binary_join_element_wise(text_ids, eos, separator)
            token_counts = pc.binary_length(token_ids).to_numpy() // ID_BYTES
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(
                        len(token_counts), TaskContext.get().partitionId(), np.int32
                    ),
                    "before_doc": token_offset + np.cumsum(token_counts) - token_counts,
                    "doc_tokens": token_counts,
                    "ids": token_ids.cast(pa.binary()),
                }
            )
            token_offset += int(token_counts.sum())

    schema = "doc_id long, part int, before_doc long, doc_tokens long, ids binary"
    return materialize(map_batches(texts, encode, schema), "token-ids")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per segment.

    Documents are concatenated in input partition and row order, each terminated by ``eos_id``. A
    null or empty text yields only that token, and a long text spans as many sequences as needed.
    Rows with null or duplicate ids are packed too. Empty input produces no segments, and other
    columns are ignored.

    Returns:
        ``doc_id``; ``start``, the segment's token offset in the document; ``length``; ``ids`` as
        little-endian unsigned 32-bit integers; ``doc_tokens``; ``sequence_id``; ``offset`` in that
        sequence; and ``doc_position``, the document's global token offset, which distinguishes
        copies of the same document.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    texts = docs.select(
        id_as_long(id_col).alias("doc_id"), valid_utf8_text(text_col).alias("text")
    )
    encoded = _encode_partitions(texts, tokenizer_path, eos_id)
    # One row per input partition, which keeps both the unpartitioned window and the broadcast small.
    partition_offsets = (
        encoded.groupBy("part")
        .agg(F.sum("doc_tokens").alias("total"))
        .withColumn(
            "before_part", F.sum("total").over(Window.orderBy("part")) - col("total")
        )
    )
    first_seq_id = f"doc_position DIV {sequence_length}"
    last_seq_id = (
        f"(doc_position + octet_length(ids) DIV {ID_BYTES} - 1) DIV {sequence_length}"
    )
    seq_start_in_doc = col("sequence_id") * sequence_length - col("doc_position")
    start = greatest(seq_start_in_doc, lit(0))
    length = least(seq_start_in_doc + sequence_length, "doc_tokens") - start
    byte_span = [(start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")]
    return (
        encoded.join(broadcast(partition_offsets), "part")
        .withColumn("doc_position", col("before_part") + col("before_doc"))
        .withColumn(
            "sequence_id", expr(f"explode(sequence({first_seq_id}, {last_seq_id}))")
        )
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            substring("ids", *byte_span).alias("ids"),
            "doc_tokens",
            "sequence_id",
            (start - seq_start_in_doc).alias("offset"),
            "doc_position",
        )
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate document segments into one row per training sequence.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.

    Returns:
        ``sequence_id``, ``input_ids``, ``n_tokens`` excluding padding, and ``boundaries``: the
        ``offset``, ``length``, ``doc_id`` and ``start`` of each segment, for attention masks.
    """

    def concat_and_pad(buffers: list[bytes]) -> np.ndarray:
        token_ids = np.frombuffer(b"".join(buffers), "<i4")
        pad_length = (
            0 if len(token_ids).bit_count() == 1 else sequence_length - len(token_ids)
        )
        return np.pad(token_ids, (0, pad_length), constant_values=pad_id)

    input_ids_udf = batched_udf(segments.sparkSession, concat_and_pad, "array<int>")
    segment_struct = struct("offset", "length", "doc_id", "start", "ids")
    return (
        segments.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(segment_struct)).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            input_ids_udf("pieces.ids").alias("input_ids"),
            "n_tokens",
            transform("pieces", lambda segment: segment.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )
