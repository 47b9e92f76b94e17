"""Link the matching members of each group without enumerating all pairs.

Each task runs a breadth-first search over a *tile* of bounded size and emits one edge per member. A
group too large for one tile is hash-partitioned into blocks, and its most central member, the
*anchor*, is replicated to every block. Members connected to the anchor need no comparison across
blocks, so a million near duplicates cost a million comparisons.

The remaining *unmatched* members are compared with the rest of their group in batches (the
``party`` column). The number of features unique to a member bounds the size of any match for it.
This exact filter prunes most cross-block comparisons, including those in large groups that only
share a passage and among variants that all fall just below the threshold. Every match that could
merge two components is still evaluated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gamereach.operators.lookup import join_lookup
from gamereach.runtime import shuffle_partitions, materialize
from gamereach.workers import Batches, batched_udf, map_to_rows, iter_rows

# The target block weight is the total weight per shuffle partition, clamped to these bounds.
MIN_BLOCK_WEIGHT = 64
MAX_BLOCK_WEIGHT = 1024

MatchFn = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Matcher:
    """Callbacks that define when two members match.

    Attributes:
        prepare: Builds a match function from a tile's payloads. That function takes one member's
            index and an array of candidate indices, and returns a boolean mask of the matches.
        features: Returns a payload's distinct features as 64-bit integers.
        largest_match: Takes a member's feature count and how many of those features are shared with
            other members. Returns the maximum feature count of a match, or null if none is possible.
    """

    prepare: Callable[[Sequence[bytes]], MatchFn]
    features: Callable[[bytes], np.ndarray]
    largest_match: Callable[[Column, Column], Column]


def link_groups(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Return edges ``a``-``b`` giving the same components as all-pairs matching within each group.

    Args:
        members: Rows with ``group``, ``id``, ``payload``, ``size`` (feature count), ``weight``
            (relative memory cost, at least 1) and ``centrality`` (higher for members that are
            likely to have many matches).
    """
    members = materialize(members, "group-members")
    total_weight = members.agg(F.sum("weight")).first()[0] or 0
    weight_per_task = total_weight / shuffle_partitions(members.sparkSession)
    block_capacity = min(max(weight_per_task, MIN_BLOCK_WEIGHT), MAX_BLOCK_WEIGHT)
    n_blocks = least(ceil(F.sum("weight") / block_capacity), ceil(F.count("*") / 2))
    group_stats = members.groupBy("group").agg(
        n_blocks.alias("n_blocks"),
        F.max(struct("centrality", "id"))["id"].alias("anchor"),
        F.min("size").alias("smallest"),
    )
    members = join_lookup(
        members, group_stats.filter("n_blocks > 1"), ["group"], "left", "id"
    )

    block_ids = when(col("id") == col("anchor"), _index_range("n_blocks")).otherwise(
        _own("n_blocks")
    )
    edges = materialize(
        _match_within_tiles(
            _replicate_to_tiles(members, block_ids, array(lit(0))), matcher
        ),
        "group-links",
    )
    large_groups = members.filter("n_blocks > 1")
    unmatched = _find_unmatched_members(large_groups, edges, matcher)
    if unmatched is not None:
        edges = edges.unionByName(
            _match_within_tiles(_visits(large_groups, unmatched, n_blocks), matcher)
        )
    return edges.filter("id != root").selectExpr("id AS a", "root AS b")


def _own(count: str) -> Column:
    return array(pmod(xxhash64("id"), count))


def _index_range(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _replicate_to_tiles(
    members: DataFrame, block_ids: Column, batch_ids: Column
) -> DataFrame:
    """Replicate each member to its tiles, which are keyed by ``group``, ``block`` and ``party``."""
    return (
        members.withColumn("block", explode(block_ids))
        .withColumn("party", explode(batch_ids))
        .select("group", "block", "party", "id", "anchor", "payload", "centrality")
    )


def _match_within_tiles(tiled_members: DataFrame, matcher: Matcher) -> DataFrame:
    """Label each member with ``root``, the minimum id of its component within the tile.

    ``astray`` is true if the group has an anchor and the component does not contain it.
    """

    def search_tiles(batches: Batches) -> Iterator[tuple]:
        for (group, _, _), tile_rows in groupby(
            iter_rows(batches), key=lambda row: row[:3]
        ):
            # Identical rows hash to the same block however many there are, so deduplicate them.
            ids, anchors, payloads = zip(*(row[3:] for row, _ in groupby(tile_rows)))
            for indices in _local_components(len(ids), matcher.prepare(payloads)):
                member_ids = {ids[index] for index in indices}
                root, is_unmatched = (
                    min(member_ids),
                    anchors[0] is not None and anchors[0] not in member_ids,
                )
                yield from (
                    (group, member_id, root, is_unmatched) for member_id in member_ids
                )

    tile_keys = ["group", "block", "party"]
    ordered = tiled_members.repartition(*tile_keys).sortWithinPartitions(
        *tile_keys, desc("centrality"), "id"
    )
    schema = "group long, id long, root long, astray boolean"
    return map_to_rows(ordered.drop("centrality"), search_tiles, schema)


def _local_components(n_members: int, match_fn: MatchFn) -> Iterator[list[int]]:
    """Yield the indices of each connected component, comparing only against unvisited members."""
    unvisited = np.arange(n_members)
    while len(unvisited):
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        n_expanded = 0
        while n_expanded < len(component) and len(unvisited):
            is_match = match_fn(component[n_expanded], unvisited)
            component.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]
            n_expanded += 1
        yield component


def _find_unmatched_members(
    large_groups: DataFrame, edges: DataFrame, matcher: Matcher
) -> DataFrame | None:
    """Return members not connected to their anchor that could match in another block, or None."""
    unmatched_ids = edges.filter("astray").select("group", "id")
    if unmatched_ids.isEmpty():
        return None
    features_udf = batched_udf(
        large_groups.sparkSession, matcher.features, "array<long>"
    )
    unshared_counts = (
        join_lookup(
            large_groups,
            unmatched_ids.select("group").distinct(),
            ["group"],
            "left_semi",
            "id",
        )
        .select(
            "group", "id", "size", explode(features_udf("payload")).alias("feature")
        )
        .groupBy("group", "feature")
        .agg(
            F.count("*").alias("holders"),
            F.min("id").alias("id"),
            F.min("size").alias("size"),
        )
        .filter("holders = 1")
        .groupBy("group", "id", "size")
        .agg(F.count("*").alias("unshared"))
    )
    n_shared = expr("size - coalesce(unshared, 0)")
    unmatched = materialize(
        join_lookup(large_groups, unmatched_ids, ["group", "id"], "left_semi", "id")
        .join(unshared_counts, ["group", "id", "size"], "left")
        .withColumn("largest_match", matcher.largest_match(col("size"), n_shared))
        .filter("largest_match >= smallest"),
        "strays",
    )
    return None if unmatched.isEmpty() else unmatched


def _visits(
    large_groups: DataFrame, unmatched: DataFrame, n_blocks: Column
) -> DataFrame:
    """Build tiles that pair each batch of unmatched members with each block of candidates.

    Candidates are the members within the size bound of any unmatched member of their group.
    """
    unmatched_stats = unmatched.groupBy("group").agg(
        n_blocks.alias("n_parties"), F.max("largest_match").alias("largest")
    )
    candidates = join_lookup(
        large_groups, unmatched_stats, ["group"], "inner", "id"
    ).filter("size <= largest")
    grid_sizes = materialize(
        candidates.groupBy("group", "n_parties").agg(n_blocks.alias("n_blocks")),
        "grids",
    )
    candidates, probes = (
        join_lookup(
            side.drop("n_blocks", "n_parties"), grid_sizes, ["group"], "inner", "id"
        )
        for side in (candidates, unmatched)
    )
    return _replicate_to_tiles(
        candidates, _own("n_blocks"), _index_range("n_parties")
    ).unionByName(
        _replicate_to_tiles(probes, _index_range("n_blocks"), _own("n_parties"))
    )
