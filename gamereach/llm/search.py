"""Exact top-k search over integer vectors, pruned by segment means and standard deviations.

When two vectors are split into the same segments, their squared distance over a segment of length
``n`` is at least ``n * ((mean - mean')**2 + (std - std')**2)``, and shorter segments give a tighter
bound. Since the norms are known, a lower bound on the distance is also an upper bound on the inner
product. A candidate is pruned at the coarsest resolution whose bound shows that it cannot beat the
query's current k-th best score, and the remaining candidates are scored exactly.

Queries and candidates are hash-partitioned into blocks of bounded size. Each pair of blocks is
searched by one task and yields at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from gamereach.functions.columns import quote_identifier
from gamereach.llm.documents import id_as_long
from gamereach.runtime import shuffle_partitions
from gamereach.workers import ship_package

BLOCK_BYTES = 32 * 1024 * 1024
SEGMENT_LENGTHS = (16, 4, 2)
TILE_QUERIES = 128
TILE_CANDIDATES = 1024
# Batch size, in vector components, for gathering and scoring unpruned pairs.
SCORED_COMPONENTS = 1 << 20
# Above this fraction of unpruned pairs, one dense matrix product is cheaper than gathering them.
DENSE_SHARE = 1 / 32
# Tolerance well above a bound's relative rounding error, so a true top-k result is never pruned.
SLACK = 1e-9
LONG = np.iinfo(np.int64)
HITS_SCHEMA = "query_id long, vec_id long, score long"


class Metric(Enum):
    """The similarity metric. Higher is always better, so distances are squared and negated."""

    INNER_PRODUCT = "inner_product"
    EUCLIDEAN = "euclidean"

    def score(self, product: np.ndarray, *squared_norms: np.ndarray) -> np.ndarray:
        return (
            product
            if self is Metric.INNER_PRODUCT
            else 2 * product - sum(squared_norms)
        )


def quantise(vector: Column, scale: float) -> Column:
    """Quantise each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled to preserve each vector's norm."""
    segments = vectors.reshape(len(vectors), -1, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)


@dataclass
class _Tile:
    """A batch of vectors at every resolution, from the coarsest segments to individual components."""

    ids: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        doubles = self.vectors.astype(np.float64)
        self.levels = [
            *(segment_statistics(doubles, n) for n in SEGMENT_LENGTHS),
            doubles,
        ]
        self.squares = np.einsum("ij,ij->i", doubles, doubles)


class _TopKAccumulator:
    """The running top-k candidates for a tile of queries.

    Candidates must arrive in ascending id order, so that a tie never displaces an existing result.
    """

    def __init__(self, queries: _Tile, k: int, metric: Metric, skip_own: bool):
        self.queries = queries
        self.k = k
        self.metric = metric
        self.skip_own = skip_own
        self.places, self.ids, self.scores = np.empty((3, 0), np.int64)
        self.needed = np.full(len(queries.ids), -np.inf)

    def challenge(self, candidates: _Tile) -> None:
        query_idx, candidate_idx = self.survivors(candidates)
        batch_size = max(SCORED_COMPONENTS // candidates.vectors.shape[1], 1)
        for start in range(0, len(query_idx), batch_size):
            self._admit(
                query_idx[start : start + batch_size],
                candidate_idx[start : start + batch_size],
                candidates,
            )

    def _admit(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, candidates: _Tile
    ) -> None:
        scores = np.concatenate(
            [self.scores, self._score(query_idx, candidate_idx, candidates)]
        )
        ids = np.concatenate([self.ids, candidates.ids[candidate_idx]])
        query_idx = np.concatenate([self.places, query_idx])
        order = np.lexsort((~scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[ranks == self.k - 1]
        top_idx = order[ranks < self.k]
        self.needed[query_idx[kth_idx]] = scores[kth_idx] + 1.0
        self.places, self.ids, self.scores = (
            query_idx[top_idx],
            ids[top_idx],
            scores[top_idx],
        )

    def survivors(self, candidates: _Tile) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of pairs whose upper bound meets the top-k threshold at every resolution."""
        queries = self.queries
        thresholds = self.needed - SLACK * (queries.squares + candidates.squares.max())
        active = (queries.ids[:, None] != candidates.ids) | (not self.skip_own)
        for query_level, candidate_level in zip(queries.levels, candidates.levels):
            if np.count_nonzero(active) > DENSE_SHARE * active.size:
                squared_norms = queries.squares[:, None], candidates.squares
                active &= (
                    self.metric.score(query_level @ candidate_level.T, *squared_norms)
                    >= thresholds[:, None]
                )
            else:
                query_idx, candidate_idx = np.nonzero(active)
                products = np.einsum(
                    "ij,ij->i", query_level[query_idx], candidate_level[candidate_idx]
                )
                squared_norms = (
                    queries.squares[query_idx],
                    candidates.squares[candidate_idx],
                )
                active[query_idx, candidate_idx] = (
                    self.metric.score(products, *squared_norms) >= thresholds[query_idx]
                )
        return np.nonzero(active)

    def _score(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, candidates: _Tile
    ) -> np.ndarray:
        """Compute exact scores, using arbitrary-precision Python integers if int64 might overflow."""
        left, right = self.queries.vectors[query_idx], candidates.vectors[candidate_idx]
        if self.queries.squares.max() + candidates.squares.max() > LONG.max / 4:
            left, right = left.astype(object), right.astype(object)
        products = (
            (a * b).sum(axis=1)
            for a, b in ((left, right), (left, left), (right, right))
        )
        return self.metric.score(*products).clip(LONG.min, LONG.max).astype(np.int64)


def _iter_tiles(
    rows: pa.Table, width: int, initial_size: int, max_size: int
) -> Iterator[_Tile]:
    """Yield tiles of zero-padded vectors in ascending id order, doubling in size up to ``max_size``."""
    rows = rows.sort_by("id")
    start, size = 0, initial_size
    while start < rows.num_rows:
        batch = rows.slice(start, size)
        list_array = batch["vector"].combine_chunks()
        vectors = np.zeros((batch.num_rows, width), np.int64)
        has_value = np.arange(width) < list_array.value_lengths().to_numpy()[:, None]
        vectors[has_value] = list_array.flatten().to_numpy()
        yield _Tile(batch["id"].to_numpy(), vectors)
        start = start + size
        size = min(2 * size, max_size)


def _search_blocks(rows: pa.Table, k: int, metric: Metric, skip_own: bool) -> pa.Table:
    max_dim = max(rows["vector"].combine_chunks().value_lengths().to_numpy().max(), 1)
    width = math.ceil(max_dim / SEGMENT_LENGTHS[0]) * SEGMENT_LENGTHS[0]
    is_query = rows["is_query"].to_numpy()
    accumulators = [
        _TopKAccumulator(tile, k, metric, skip_own)
        for tile in _iter_tiles(
            rows.filter(is_query), width, TILE_QUERIES, TILE_QUERIES
        )
    ]
    # Start with small tiles to establish pruning thresholds before many pairs are scored exactly.
    for tile in _iter_tiles(
        rows.filter(~is_query), width, min(k, TILE_CANDIDATES), TILE_CANDIDATES
    ):
        for acc in accumulators:
            acc.challenge(tile)
    hits = [[acc.queries.ids[acc.places], acc.ids, acc.scores] for acc in accumulators]
    columns = np.hstack([np.empty((3, 0), np.int64), *hits])
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = Metric.INNER_PRODUCT,
    skip_own: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending id, and a query with fewer than ``k`` candidates returns them all.
    Rows with a null id, vector or vector component are dropped. Shorter vectors are zero-padded,
    and scores are clamped to the int64 range. Duplicate candidate rows are ranked separately.
    Query rows are deduplicated, and different queries with the same id share a ranking.
    Empty input gives an empty result, and other columns are ignored.

    Args:
        skip_own: Whether to exclude self-matches (candidates with the same id as the query).
        vector_col: Column of integer arrays; see ``quantise``.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = candidates.sparkSession
    vector = col(quote_identifier(vector_col)).cast("array<long>")
    queries, candidates = (
        df.select(id_as_long(id_col).alias("id"), vector.alias("vector"))
        .filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .withColumn("is_query", lit(is_query))
        for df, is_query in ((queries, True), (candidates, False))
    )
    n_query_blocks, n_cand_blocks = _plan_block_grid(
        queries.unionByName(candidates), block_bytes
    )
    replicated = _replicate_to_blocks(
        queries.distinct(), "across", n_query_blocks, "down", n_cand_blocks
    ).unionByName(
        _replicate_to_blocks(
            _limit_duplicates(candidates, k),
            "down",
            n_cand_blocks,
            "across",
            n_query_blocks,
        )
    )
    n_tasks = min(n_query_blocks * n_cand_blocks, shuffle_partitions(spark))
    # Assign adjacent block pairs to the same task so it can merge a query's hits before the shuffle.
    task_id = expr(
        f"int((across * {n_cand_blocks}L + down) * {n_tasks} DIV {n_query_blocks * n_cand_blocks})"
    )
    ship_package(spark)
    hits = (
        replicated.withColumn("task", task_id)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "across", "down")
        .applyInArrow(
            lambda rows: _search_blocks(rows, k, metric, skip_own), HITS_SCHEMA
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _limit_duplicates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` copies of each row. Extras cannot reach the top k and would skew one block."""
    counts = candidates.groupBy(candidates.columns).count()
    copies = counts.withColumn(
        "count", expr(f"explode(sequence(1, least(count, {k})))")
    )
    return copies.drop("count")


def _plan_block_grid(df: DataFrame, block_bytes: int) -> tuple[int, int]:
    """Return query and candidate block counts that respect ``block_bytes`` and use every core."""
    n_queries, n_rows, max_dim = df.selectExpr(
        "count_if(is_query)", "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    rows_per_block = max(block_bytes // (8 * max(max_dim, SEGMENT_LENGTHS[0])), 1)
    n_cand_blocks = max(math.ceil((n_rows - n_queries) / rows_per_block), 1)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        max(math.ceil(n_queries / rows_per_block), math.ceil(n_cores / n_cand_blocks)),
        n_cand_blocks,
    )


def _replicate_to_blocks(
    df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash each row into a block, then replicate it for every block on the other side of the join."""
    return df.withColumn(
        block_col, pmod(F.hash("id", "vector"), lit(n_blocks))
    ).withColumn(replica_col, explode(sequence(lit(0), lit(n_replicas - 1))))
