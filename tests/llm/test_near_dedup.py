"""Tests for near-duplicate detection and its components, using a brute-force reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from gamereach.llm import hyperminhash, linking, near_dedup
from gamereach.llm.components import connected_components
from gamereach.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words


def shingles(text: str | None) -> set:
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def smallest_reachable(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_clusters(texts: dict[int, str | None], threshold_pct: int) -> dict:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets.items(), 2)
        if left & right and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    return smallest_reachable(shingle_sets, edges)


def replace_random_words(rng: random.Random, base: list[str], n_changes: int) -> str:
    replacements = dict(
        zip(rng.sample(range(len(base)), n_changes), words(rng, n_changes))
    )
    return " ".join(replacements.get(i, word) for i, word in enumerate(base))


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    hot, passage, chain, long, boundary = (
        words(rng, n) for n in (120, 100, 400, 30_000, 24)
    )
    texts = [
        replace_random_words(rng, hot, rng.choice([0, 1, 1, 2, 3])) for _ in range(200)
    ]
    texts += [" ".join(passage + words(rng, rng.randint(5, 45))) for _ in range(100)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        " ".join(long),
        replace_random_words(rng, long, 50),
        " ".join(long[:20_000]),
    ]
    # Sharing 17 of 20 shingles puts the first pair exactly at the threshold.
    texts += [
        " ".join(boundary),
        " ".join(boundary[:21]),
        "A b\tC",
        "a  B c\n",
        "a b",
        "É",
        "é",
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        documents(spark, list(enumerate(texts))), SimilarityConfig(85)
    )
    assert sorted(groups_df.collect()) == [
        (doc_id, len(shingles(texts[doc_id])), component, doc_id == component)
        for doc_id, component in brute_force_clusters(
            dict(enumerate(texts)), 85
        ).items()
    ]


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = " ".join(words(random.Random(1), 60))
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (7, None),
        (8, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [2, None, 7, 8]
    )


@pytest.mark.usefixtures("as_if_large")
def test_non_colliding_bands_are_shuffled_once(spark, collect_counting_shuffled):
    representatives_df = spark.range(1000).selectExpr(
        "id", "transform(sequence(0, 35), n -> xxhash64(id % 990, n)) AS band_keys"
    )
    actual, n_shuffled = collect_counting_shuffled(
        lambda: near_dedup._find_candidates(representatives_df)
    )
    assert sorted(row.id for row in actual) == [*range(10), *range(990, 1000)]
    assert 36_000 <= n_shuffled < 1.5 * 36_000


def test_hot_bucket_members_are_returned_without_shuffle(
    spark, collect_counting_shuffled
):
    representatives_df = spark.range(3000).selectExpr(
        "id", "array(if(id < 90, id, 7)) AS band_keys"
    )
    actual, n_shuffled = collect_counting_shuffled(
        lambda: near_dedup._find_band_collisions(representatives_df)
    )
    assert sorted(actual) == [(7, member) for member in (7, *range(90, 3000))]
    assert n_shuffled < 1000


def test_groups_include_rows_with_null_and_duplicate_ids(spark):
    rng = random.Random(5)
    text_a, text_b, text_c = (" ".join(words(rng, 60)) for _ in range(3))
    # ID 4 has two different texts, so it merges their groups.
    rows = [
        (1, text_a),
        (4, text_a + " more"),
        (4, text_b + " more"),
        (6, text_b),
        (8, text_c),
        (8, text_c),
    ]
    rows += [(None, text_a), (9, None), (10, "")]
    groups_df = near_duplicate_groups(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    expected = [
        (1, 1),
        (4, 1),
        (4, 1),
        (6, 1),
        (8, 8),
        (8, 8),
        (None, None),
        (9, 9),
        (10, 10),
    ]
    assert Counter(map(tuple, groups_df.collect())) == Counter(expected)


def cluster_as_single_group(spark, texts: dict[int, str]) -> dict:
    rows = [
        (0, doc_id, text.encode(), len(shingles(text)), 1, 0)
        for doc_id, text in texts.items()
    ]
    schema = (
        "group long, id long, payload binary, size long, weight long, centrality long"
    )
    edges_df = linking.link_groups(
        spark.createDataFrame(rows, schema), SimilarityConfig().by_text()
    )
    return smallest_reachable(texts, edges_df.collect())


def test_links_members_far_from_anchor_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(linking, "MAX_BLOCK_WEIGHT", 6)
    rng = random.Random(2)
    bases = [words(rng, 104) for _ in range(40)]
    # An 84-word prefix contains 80 of the text's 100 shingles, which is exactly the threshold.
    variants = [replace_random_words(rng, base, 2) for base in bases[:15]]
    variants += [" ".join(base[: 83 + i % 2]) for i, base in enumerate(bases[15:35])]
    texts = dict(enumerate([*map(" ".join, bases), *variants]))
    assert cluster_as_single_group(spark, texts) == brute_force_clusters(texts, 80)


def test_skips_cross_block_comparison_when_all_pairs_are_below_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "MAX_BLOCK_WEIGHT", 6)
    monkeypatch.delattr(linking, "_visits")
    rng = random.Random(4)
    passage = words(rng, 92)
    texts = {doc_id: " ".join(passage + words(rng, 12)) for doc_id in range(50)}
    assert cluster_as_single_group(spark, texts) == {doc_id: doc_id for doc_id in texts}


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (500, 100),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(actual) == sorted(smallest_reachable(nodes, edges).items())


@pytest.mark.parametrize("union", [20, 200, 20_000])
def test_sets_at_threshold_share_band_and_meet_jaccard_lower_bound(union):
    rng = np.random.default_rng(union)
    banding = hyperminhash.Banding.tuned(0.85, 1e-6)
    estimates = []
    for _ in range(200):
        hashes = rng.integers(0, 2**64, union, np.uint64)
        hash_sets = [np.sort(hashes), np.sort(hashes[: union * 85 // 100])]
        sketches = np.array(
            [(len(s), hyperminhash.compute_registers(s)) for s in hash_sets],
            hyperminhash.SKETCH,
        )
        assert np.equal(*map(banding.keys, sketches["registers"])).any()
        estimates.append(hyperminhash.estimate_jaccard(sketches[0], sketches[1:])[0])
    assert np.mean(estimates) == pytest.approx(0.85, abs=0.005)
    assert min(estimates) >= hyperminhash.jaccard_lower_bound(0.85, 1e-6)


def test_register_encodes_leading_zero_count_and_mantissa():
    bucket_3_hash = int("00000011" + "0001" + "1010000001".ljust(52, "0"), 2)
    registers = hyperminhash.compute_registers(
        np.array([bucket_3_hash, bucket_3_hash + 2**54], np.uint64)
    )
    assert registers[3] == registers.sum() == (3 + 1) << 10 | 0b1010000001
