"""Detect near duplicates with HyperMinHash and verify them against the full word shingle sets.

1. Sketch every text in one pass and map exact duplicates to a single representative.
2. Assign representatives that match on a band of compressed registers to the same LSH bucket.
3. Cluster likely pairs within each bucket using a collision-corrected Jaccard estimate.
4. Fetch the text of clustered documents only, once each, and link them by exact similarity.

Steps 3 and 4 emit one edge per member instead of all pairs, and split large groups across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    sha2,
    unhex,
    when,
    xxhash64,
)

from gamereach.llm import hyperminhash
from gamereach.llm.components import connected_components
from gamereach.llm.documents import (
    id_as_long,
    drop_duplicate_rows,
    row_key,
    text_or_empty,
)
from gamereach.llm.linking import Matcher, MatchFn, link_groups
from gamereach.operators.lookup import join_lookup, split_by_key_frequency
from gamereach.runtime import materialize
from gamereach.workers import batched_udf

# Number of shingles that add one unit to a text's memory weight in a tile.
SHINGLES_PER_WEIGHT = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two texts are near duplicates.

    Attributes:
        percent: Minimum Jaccard similarity of the shingle sets, as a percentage.
        shingle_words: Number of words per shingle.
        miss_rate: Acceptable false negative rate of the banding, or of the estimate, for a pair
            exactly at the threshold. The actual rate drops sharply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range.")

    def by_sketch(self) -> Matcher:
        cutoff = hyperminhash.jaccard_lower_bound(self.percent / 100, self.miss_rate)

        def build_match_fn(payloads: Sequence[bytes]) -> MatchFn:
            sketches = np.frombuffer(b"".join(payloads), hyperminhash.SKETCH)
            return lambda index, other_indices: (
                hyperminhash.estimate_jaccard(sketches[index], sketches[other_indices])
                >= cutoff
            )

        def max_match_size(n_filled: Column, n_shared: Column) -> Column:
            return when(n_shared >= cutoff * n_filled, n_shared / cutoff)

        return Matcher(build_match_fn, hyperminhash.filled_registers, max_match_size)

    def by_text(self) -> Matcher:
        def extract_features(content: bytes) -> np.ndarray:
            return hyperminhash.shingle_hashes(content, self.shingle_words).view(
                np.int64
            )

        def max_match_size(size: Column, n_shared: Column) -> Column:
            max_union_size = floor(100 * n_shared / self.percent)
            return when(size <= max_union_size, max_union_size - size + n_shared)

        return Matcher(self._compare_sets, extract_features, max_match_size)

    def _compare_sets(self, contents: Sequence[bytes]) -> MatchFn:
        """Build a match function that uses exact Jaccard similarity.

        Each shingle set is stored as its symmetric difference from the first set, which is small
        for near duplicates.
        """
        base_shingles = hyperminhash.shingle_set(contents[0], self.shingle_words)
        sizes = np.full(len(contents), len(base_shingles))
        deltas = [set()]
        for i, content in enumerate(contents[1:], 1):
            shingles = hyperminhash.shingle_set(content, self.shingle_words)
            sizes[i] = len(shingles)
            deltas.append((shingles - base_shingles) | (base_shingles - shingles))

        def matches(index: int, other_indices: np.ndarray) -> np.ndarray:
            n_different = np.array(
                [len(deltas[index] ^ deltas[j]) for j in other_indices]
            )
            n_shared = (sizes[index] + sizes[other_indices] - n_different) // 2
            return 100 * n_shared >= self.percent * (n_shared + n_different)

        return matches


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Sketch each row and map exact duplicates to a representative.

    The result includes ``sketch``, ``band_keys``, ``n_shingles``, ``representative`` and
    ``has_copy``.
    """
    banding = hyperminhash.Banding.tuned(similarity.percent / 100, similarity.miss_rate)

    def sketch_text(content: bytes) -> tuple:
        hashes = hyperminhash.shingle_hashes(content, similarity.shingle_words)
        registers = hyperminhash.compute_registers(hashes)
        sketch = np.array((len(hashes), registers), hyperminhash.SKETCH)
        return (
            len(hashes),
            np.count_nonzero(registers),
            sketch.tobytes(),
            banding.keys(registers),
        )

    summary_type = "struct<n_shingles: long, n_filled: int, sketch: binary, band_keys: array<long>>"
    summary = batched_udf(texts.sparkSession, sketch_text, summary_type)("content")
    digest = unhex(sha2("content", 256))
    sketched = texts.select(
        "id", "row_key", digest.alias("digest"), summary.alias("summary")
    )
    sketches = materialize(
        sketched.select("id", "row_key", "digest", "summary.*"), "sketches"
    )
    exact_duplicates = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("first_copy"), count("id").alias("n_copies"))
        .filter("n_copies > 1")
    )
    has_duplicate = col("id").isNotNull() & col("first_copy").isNotNull()
    return join_lookup(
        sketches, exact_duplicates, ["digest"], "left", "id"
    ).withColumns(
        {
            "has_copy": has_duplicate,
            "representative": when(has_duplicate, col("first_copy")).otherwise(
                col("id")
            ),
        }
    )


def _find_band_collisions(representatives: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``id`` rows for LSH buckets with more than one member.

    Most buckets are singletons. Their band keys are shuffled once, with only the id, and excluded
    from later steps. Hot buckets are already known to have multiple members and skip the shuffle.
    """
    bands = representatives.select(explode("band_keys").alias("bucket"), "id")
    infrequent, frequent = split_by_key_frequency(bands, ["bucket"])
    with_sizes = infrequent.withColumn(
        "size", count("*").over(Window.partitionBy("bucket"))
    )
    return materialize(
        with_sizes.filter("size > 1").drop("size").unionByName(frequent), "shared-bands"
    )


def _find_candidates(representatives: DataFrame) -> DataFrame:
    """Return representatives with a band collision, adding ``buckets`` and ``centrality``.

    Similar texts collide in many bands, so buckets with identical members are deduplicated.
    ``centrality`` is the total size of a candidate's remaining buckets.
    """
    collisions = _find_band_collisions(representatives)
    distinct_buckets = (
        collisions.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            F.min("id").alias("first_id"),
            bit_xor(xxhash64("id")).alias("id_hash"),
            F.sum(F.hash("id")).alias("id_sum"),
        )
        .filter("size > 1")
        .groupBy("size", "first_id", "id_hash", "id_sum")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size")
    )
    buckets_by_id = (
        join_lookup(collisions, distinct_buckets, ["bucket"], "inner", "id")
        .groupBy("id")
        .agg(collect_set("bucket").alias("buckets"), F.sum("size").alias("centrality"))
    )
    candidates = join_lookup(
        representatives.drop("band_keys"), buckets_by_id, ["id"], "inner", "id"
    )
    return materialize(candidates, "candidates")


def _find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(
        id_as_long(id_col).alias("id"),
        row_key(id_col, text_col).alias("row_key"),
        text_or_empty(text_col).cast("binary").alias("content"),
    )
    sketches = _compute_sketches(texts, similarity)
    representatives = sketches.filter("id = representative").select(
        "id", "row_key", "n_shingles", "n_filled", "sketch", "band_keys"
    )
    candidates = _find_candidates(materialize(representatives, "representatives"))

    bucket_members = candidates.selectExpr(
        "explode(buckets) AS group",
        "id",
        "sketch AS payload",
        "n_filled AS size",
        "1 AS weight",
        "centrality",
    )
    clusters = connected_components(link_groups(bucket_members, similarity.by_sketch()))
    to_verify = join_lookup(candidates, clusters, ["id"], "inner", "id").selectExpr(
        "row_key",
        "component_id AS group",
        "n_shingles AS size",
        f"1 + n_shingles DIV {SHINGLES_PER_WEIGHT} AS weight",
        "centrality",
    )
    cluster_members = join_lookup(
        texts, to_verify.distinct(), ["row_key"], "inner", "id"
    ).selectExpr("group", "id", "content AS payload", "size", "weight", "centrality")
    components = connected_components(
        link_groups(cluster_members, similarity.by_text())
    )

    component_lookup = components.withColumnRenamed("id", "representative")
    component_id = coalesce("component_id", "representative")
    return join_lookup(
        sketches, component_lookup, ["representative"], "left", "id"
    ).select(
        col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
        (col("has_copy") | col("component_id").isNotNull()).alias("contested"),
        "row_key",
    )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in a connected component of near duplicates, and the row with
    that id is kept. Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than
    the shingle width forms a single shingle. Rows with no words, a null text or a null id are never
    linked and always kept. Rows that share an id are reported separately but count as one node.
    Empty input produces an empty result, and other columns are ignored.
    """
    return _find_duplicate_groups(docs, similarity, id_col, text_col).drop(
        "contested", "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one copy of each row kept by ``near_duplicate_groups``, with all its columns."""
    duplicate_groups = _find_duplicate_groups(
        docs, similarity, id_col, text_col
    ).filter("contested")
    return drop_duplicate_rows(docs, duplicate_groups, id_col, text_col)
