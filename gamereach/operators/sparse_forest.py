"""Random forests for large sparse datasets. Cost scales with stored entries, not feature count.

Each tree level takes one shuffle: tasks build partial histograms per node, Spark groups them by
node for merging, and only the selected splits are collected to the driver. Only the lower-weight
sibling's histogram is built, because the other is derived by subtracting it from the parent's.

Thresholds, gains and leaves follow the same rules as MLlib's estimators, and the result is an MLlib
model. Sampling is implemented here, so the same seed produces different samples than in MLlib.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark import TaskContext
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    posexplode_outer,
    sequence,
    unwrap_udt,
)

from gamereach.functions.columns import quote_identifier
from gamereach.operators.histograms import Bins, Block, compute_quantile_thresholds
from gamereach.operators.landmarks import numeric_slots, sample_size
from gamereach.runtime import checkpoint, new_scratch_folder
from gamereach.workers import Batches, map_to_rows, iter_rows

Learner = RandomForestRegressor | RandomForestClassifier
Forest = RandomForestRegressionModel | RandomForestClassificationModel
# Maps each split node to the last bin routed left and its lower-weight child. The root is node 1,
# and the children of node n are 2n and 2n + 1.
Routes = Mapping[int, tuple[int, int]]

# Approximate amount of row data a task holds in memory at a time.
BLOCK_BYTES = 128 * 1024 * 1024
CHUNKS_PER_BLOCK = 16

_CHUNK_SCHEMA = "n_rows int, draws binary, labels binary, lengths binary, cells binary"
_HISTOGRAM_SCHEMA = "tree int, counted bigint, is_parent boolean, histogram binary"
_NODE_SCHEMA = (
    "tree int, node bigint, sums binary, cell int, gain double, left_sums binary, lighter bigint,"
    " histogram binary"
)
_SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double,"
    " impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int,"
    " rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>,"
    " numCategories: int>>"
)


def fit_sparse_forest(
    estimator: Learner,
    rows: DataFrame,
    n_rows: int,
    landmarks_df: DataFrame | None,
    n_classes: int = 0,
    n_concurrent_fits: int = 1,
) -> Forest:
    """Fit the estimator's random forest on all rows, considering every feature at every split.

    Args:
        landmarks_df: Additional ``features`` rows used only to derive bin thresholds.
        n_classes: Number of classes, or 0 for regression.
        n_concurrent_fits: Number of fits sharing the cluster. Every task deserializes its rows
            again, so a fit starts no more tasks than its rows need or its share of cores can run.
    """
    n_trees = estimator.getNumTrees()
    max_depth = estimator.getMaxDepth()
    bins = _fit_bins(estimator, rows, n_rows, landmarks_df, n_classes)
    block_rows = math.ceil(
        BLOCK_BYTES / (bins.width * bins.cell_type.itemsize + n_trees + 96)
    )
    n_cores = math.ceil(
        rows.sparkSession.sparkContext.defaultParallelism / n_concurrent_fits
    )
    # Each row partition adds histograms to merge, so use spare cores to parallelize across trees.
    n_partitions = max(math.ceil(n_rows / block_rows), 2)
    n_tree_groups = min(max(n_cores // n_partitions, 1), n_trees)
    n_partitions += -n_partitions % (n_cores // n_tree_groups)
    chunks_df = _bin_rows(estimator, rows, bins, block_rows).coalesce(n_partitions)

    routes = [{} for _ in range(n_trees)]
    level_dfs = []
    for depth in range(max(max_depth, 1)):
        histogram_dfs = []
        for tree_group in range(n_tree_groups):
            trees = {
                tree: routes[tree] for tree in range(tree_group, n_trees, n_tree_groups)
            }
            histogram_fn = partial(_count, bins, block_rows, trees, depth)
            histogram_dfs.append(
                map_to_rows(chunks_df, histogram_fn, _HISTOGRAM_SCHEMA)
            )
        if level_dfs:
            parents_df = level_dfs[-1].filter("cell IS NOT NULL")
            histogram_dfs.append(
                parents_df.select("tree", "lighter", lit(True), "histogram")
            )
        by_node_df = reduce(DataFrame.union, histogram_dfs).repartition(
            n_cores, "tree", "counted"
        )
        by_node_df = by_node_df.sortWithinPartitions("tree", "counted", "is_parent")
        level_dfs.append(
            checkpoint(
                map_to_rows(by_node_df, partial(_split, bins, max_depth), _NODE_SCHEMA)
            )
        )
        splits_df = (
            level_dfs[-1]
            .filter("histogram IS NOT NULL")
            .select("tree", "node", "cell", "lighter")
        )
        if depth + 1 == max_depth or not (splits := splits_df.collect()):
            break
        for tree, node, split_bin, smaller_child in splits:
            routes[tree][node] = (split_bin, smaller_child)
    return _to_mllib_model(
        estimator, reduce(DataFrame.union, level_dfs).drop("lighter", "histogram"), bins
    )


def _fit_bins(
    estimator: Learner,
    rows: DataFrame,
    n_rows: int,
    landmarks_df: DataFrame | None,
    n_classes: int,
) -> Bins:
    """Fit bin thresholds from the landmarks and a sample of the same size as MLlib's.

    Binary features need no fitting and use a fixed threshold of 0.5.
    """
    feature_bins = [([0.5], 0.0)] * rows.schema["features"].metadata["ml_attr"][
        "num_attrs"
    ]
    if numeric_indices := numeric_slots(rows):
        max_bins = estimator.getMaxBins()
        sample_df = rows.sample(
            min(sample_size(max_bins) / n_rows, 1.0), estimator.getSeed()
        )
        sample_df = sample_df.select("features", lit(1).alias("n"))
        if landmarks_df is not None:
            sample_df = sample_df.union(landmarks_df.select("features", lit(0)))
        slicer = VectorSlicer(
            inputCol="features", outputCol="measures", indices=numeric_indices
        )
        value_counts_df = (
            slicer.transform(sample_df)
            .select(
                "n",
                posexplode_outer(vector_to_array("measures")).alias("place", "value"),
            )
            .repartition("place")
            .groupBy("place", "value")
            .sum("n")
            .sortWithinPartitions("place", "value")
        )

        def compute_thresholds(batches: Batches) -> Iterator[tuple]:
            for position, value_counts in groupby(iter_rows(batches), itemgetter(0)):
                _, values, counts = zip(*value_counts)
                yield position, compute_quantile_thresholds(
                    values, counts, max_bins
                ), values[np.argmax(counts)]

        thresholds_df = map_to_rows(
            value_counts_df,
            compute_thresholds,
            "place int, thresholds array<double>, usual double",
        )
        for position, thresholds, mode in thresholds_df.collect():
            feature_bins[numeric_indices[position]] = (thresholds, mode)
    return Bins(feature_bins, n_classes)


def _bin_rows(
    estimator: Learner, rows: DataFrame, bins: Bins, block_rows: int
) -> DataFrame:
    """Encode rows as checkpointed chunks of per-tree sample weights, labels and bin indices."""
    n_trees = estimator.getNumTrees()
    seed = estimator.getSeed()
    bootstrap = estimator.getBootstrap()
    chunk_rows = math.ceil(block_rows / CHUNKS_PER_BLOCK)

    def encode_chunks(batches: Batches) -> Iterator[tuple]:
        rng = np.random.default_rng([TaskContext.get().partitionId(), seed % 2**64])
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_rows):
                labels, indices, values = batch.slice(start, chunk_rows).columns
                shape = (len(labels), n_trees)
                sample_weights = (
                    rng.poisson(1, shape) if bootstrap else np.ones(shape)
                ).astype(np.uint8)
                finite_labels = np.asarray_chkfinite(labels)
                yield len(
                    labels
                ), sample_weights.tobytes(), finite_labels.tobytes(), *bins.listed(
                    indices, values
                )

    vector = unwrap_udt("features")
    indices = coalesce(vector["indices"], sequence(lit(0), lit(bins.width - 1)))
    label = col(quote_identifier(estimator.getLabelCol())).cast("double")
    sparse_df = rows.select(label, indices, vector["values"]).toDF(
        "label", "slots", "values"
    )
    return checkpoint(map_to_rows(sparse_df, encode_chunks, _CHUNK_SCHEMA))


def _iter_blocks(batches: Batches, block_rows: int) -> Iterator[list[bytes]]:
    """Concatenate chunks column-wise into blocks of at least ``block_rows`` rows.

    The final block may be smaller.
    """
    buffer, n_buffered_rows = [], 0
    for n_rows, *columns in iter_rows(batches):
        buffer.append(columns)
        n_buffered_rows += n_rows
        if n_buffered_rows >= block_rows:
            yield [b"".join(column) for column in zip(*buffer)]
            buffer, n_buffered_rows = [], 0
    if buffer:
        yield [b"".join(column) for column in zip(*buffer)]


def _count(
    bins: Bins,
    block_rows: int,
    trees: Mapping[int, Routes],
    depth: int,
    batches: Batches,
) -> Iterator[tuple]:
    """Yield per-block histograms for the roots, or for the lower-weight children at ``depth``."""
    for weight_bytes, *columns in _iter_blocks(batches, block_rows):
        block = Block(bins, *columns)
        sample_weights = np.frombuffer(weight_bytes, np.uint8).reshape(
            len(block.labels), -1
        )
        for tree, routes in trees.items():
            weights = sample_weights[:, tree].copy()
            stack = [(1, np.flatnonzero(weights > 0))]
            while stack:
                node, rows = stack.pop()
                if node >= 2**depth:
                    yield tree, node, False, bins.pack(block.histogram(rows, weights))
                elif node in routes and len(rows):
                    split_bin, smaller_child = routes[node]
                    left_mask = block.goes_left(rows, split_bin)
                    for child, child_mask in (
                        (2 * node, left_mask),
                        (2 * node + 1, ~left_mask),
                    ):
                        if child < 2**depth or child == smaller_child:
                            stack.append((child, rows.compress(child_mask)))
        del block


def _split(bins: Bins, max_depth: int, batches: Batches) -> Iterator[tuple]:
    """Merge partial histograms and yield the best split, if any, for each node and its sibling."""
    for (tree, counted_node), histogram_rows in groupby(
        iter_rows(batches), itemgetter(0, 1)
    ):
        histograms = {}
        for is_parent, partial_rows in groupby(histogram_rows, itemgetter(2)):
            merged = bins.merge(map(itemgetter(3), partial_rows))
            histograms |= (
                {counted_node ^ 1: merged - histograms[counted_node]}
                if is_parent
                else {counted_node: merged}
            )
        for node, histogram in histograms.items():
            sums, (split_bin, gain, left_sums) = histogram[:, -1], bins.best_split(
                histogram
            )
            if gain > 0 and node < 2**max_depth:
                smaller_child = 2 * node + int(
                    2 * bins.weight(left_sums) > bins.weight(sums)
                )
                packed_histogram = (
                    bins.pack(histogram) if smaller_child < 2**max_depth else None
                )
                yield tree, node, sums.tobytes(), split_bin, gain, left_sums.tobytes(), smaller_child, packed_histogram
            else:
                yield tree, node, sums.tobytes(), None, None, None, None, None


def _saved_nodes(bins: Bins, batches: Batches) -> Iterator[tuple]:
    """Yield each tree's nodes in preorder, merging sibling leaves with equal predictions."""

    def serialize_subtree(
        splits: Mapping[int, tuple], node: int, sums: np.ndarray, preorder_id: int
    ) -> list:
        node_data = (
            preorder_id,
            *bins.outcome(sums),
            sums.tolist(),
            int(bins.weight(sums)),
        )
        split_bin, gain, left_sums = splits.get(node, (None, None, None))
        if split_bin is not None:
            left_sums = np.frombuffer(left_sums)
            left = serialize_subtree(splits, 2 * node, left_sums, preorder_id + 1)
            right = serialize_subtree(
                splits, 2 * node + 1, sums - left_sums, preorder_id + 1 + len(left)
            )
            (left_id, left_prediction), (right_id, right_prediction) = (
                left[0][:2],
                right[0][:2],
            )
            if len(left) + len(right) > 2 or left_prediction != right_prediction:
                split_data = (
                    int(bins.slots[split_bin]),
                    [float(bins.limits[split_bin])],
                    -1,
                )
                return [
                    (*node_data, gain, left_id, right_id, split_data),
                    *left,
                    *right,
                ]
        return [(*node_data, -1.0, -1, -1, (-1, [], -1))]

    for tree, node_rows in groupby(iter_rows(batches), itemgetter(0)):
        nodes = list(node_rows)
        splits = {node: split for _, node, _, *split in nodes}
        for serialized_node in serialize_subtree(
            splits, 1, np.frombuffer(nodes[0][2]), 0
        ):
            yield tree, serialized_node


def _to_mllib_model(estimator: Learner, nodes_df: DataFrame, bins: Bins) -> Forest:
    """Write the trees in MLlib's saved model format and load them as a model.

    MLlib offers no other way to build a model from already fitted trees.
    """
    spark = nodes_df.sparkSession
    n_trees = estimator.getNumTrees()
    path = new_scratch_folder(spark, "forest")
    model_type = (
        RandomForestClassificationModel
        if bins.n_classes
        else RandomForestRegressionModel
    )
    class_name = f"{model_type.__module__}.{model_type.__name__}".replace(
        "pyspark", "org.apache.spark"
    )
    forest_metadata = {
        "class": class_name,
        "timestamp": int(1000 * time.time()),
        "sparkVersion": spark.version,
        "uid": estimator.uid,
        "paramMap": {
            param.name: value for param, value in estimator.extractParamMap().items()
        },
        "defaultParamMap": {},
        "numFeatures": bins.width,
        "numClasses": bins.n_classes,
        "numTrees": n_trees,
    }
    tree_metadata = forest_metadata | {
        "class": class_name.replace("RandomForest", "DecisionTree"),
        "paramMap": {},
    }
    spark.range(0, 1, 1, 1).select(lit(json.dumps(forest_metadata))).write.text(
        f"{path}/metadata"
    )
    spark.range(0, n_trees, 1, 1).select(
        expr("int(id) AS treeID"),
        lit(json.dumps(tree_metadata)).alias("metadata"),
        lit(1.0).alias("weights"),
    ).write.parquet(f"{path}/treesMetadata")
    by_tree_df = nodes_df.repartition(
        min(n_trees, spark.sparkContext.defaultParallelism), "tree"
    )
    by_tree_df = by_tree_df.sortWithinPartitions("tree", "node")
    map_to_rows(
        by_tree_df, partial(_saved_nodes, bins), _SAVED_NODE_SCHEMA
    ).write.parquet(f"{path}/data")
    return model_type.load(path)
