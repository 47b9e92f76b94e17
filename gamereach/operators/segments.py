"""A small, interpretable regression tree with exact splits on token presence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, lit

from gamereach.functions.columns import constant
from gamereach.runtime import checkpoint, create_literal_df

_NODE_SCHEMA = (
    "node_no int, node_depth int, n_games bigint, mean_label double, split_token string,"
    " gain double"
)

# A split reduces the sum of squares by imbalance^2 / (n_with * n_without * n). The imbalance is an
# integer and is computed exactly, so equal gains tie and uninformative splits have a gain of 0.
_GAIN = """
    pow(CAST(sum_with AS decimal(19)) * node.n_games - CAST(n_with AS decimal(19)) * node.total, 2)
    / (double(n_with) * (node.n_games - n_with)) / node.n_games
"""


@dataclass
class _Node:
    n_games: int
    total: int
    split_token: str | None = None
    gain: float | None = None


def fit_token_tree(
    df: DataFrame, tokens: Column, label: Column, max_depth: int = 4, min_side: int = 20
) -> DataFrame:
    """Fit a regression tree to integer labels, splitting each node on its highest-gain token.

    The root is node 1. Node i routes rows without its token to node 2i and the rest to 2i + 1.
    Ties are broken by the smallest token. Every token is a candidate regardless of cardinality:
    each level runs one aggregation over the exploded tokens and returns one row per node.

    Args:
        tokens: Array column of each row's distinct tokens.
        min_side: Minimum number of rows in each child of a split.
    """
    train_df = checkpoint(df.select(tokens.alias("held"), label.alias("label")))
    n_games, label_sum = train_df.selectExpr("count(*)", "sum(label)").first()
    nodes = {1: _Node(n_games, label_sum)} if n_games else {}
    train_df = train_df.withColumn("node_no", lit(1))
    for _ in range(max_depth):
        splits = _find_best_splits(train_df, nodes, min_side).collect()
        if not splits:
            break
        for node_no, token, gain, n_with, sum_with in splits:
            parent = nodes[node_no]
            parent.split_token, parent.gain = token, gain
            nodes[2 * node_no] = _Node(parent.n_games - n_with, parent.total - sum_with)
            nodes[2 * node_no + 1] = _Node(n_with, sum_with)
        train_df = _route_to_children(train_df, nodes)
    node_rows = [
        {
            **vars(node),
            "node_no": node_no,
            "node_depth": node_no.bit_length() - 1,
            "mean_label": node.total / node.n_games,
        }
        for node_no, node in sorted(nodes.items())
    ]
    return create_literal_df(df.sparkSession, node_rows, _NODE_SCHEMA)


def _lookup_node(nodes: dict[int, _Node]) -> Column:
    """Return an expression that looks up each row's node struct by ``node_no``."""
    node_structs = [
        vars(nodes[n]) if n in nodes else None for n in range(max(nodes, default=0) + 1)
    ]
    data_type = "array<struct<n_games: bigint, total: bigint, split_token: string>>"
    return get(constant(node_structs, data_type), "node_no")


def _find_best_splits(
    df: DataFrame, nodes: dict[int, _Node], min_side: int
) -> DataFrame:
    return (
        df.selectExpr("node_no", "label", "explode(held) AS token")
        .groupBy("node_no", "token")
        .agg(expr("count(*) AS n_with"), expr("sum(label) AS sum_with"))
        .withColumn("node", _lookup_node(nodes))
        .filter(f"least(n_with, node.n_games - n_with) >= {max(min_side, 1):d}")
        .withColumn("gain", expr(_GAIN))
        .groupBy("node_no")
        .agg(
            expr(
                "min_by(struct(token, gain, n_with, sum_with), struct(-gain, token)) AS best"
            )
        )
        .select("node_no", "best.*")
        .filter("gain > 0")
    )


def _route_to_children(df: DataFrame, nodes: dict[int, _Node]) -> DataFrame:
    """Route each row to its child node, dropping rows that have reached a leaf."""
    return (
        df.withColumn("split_token", _lookup_node(nodes)["split_token"])
        .filter("split_token IS NOT NULL")
        .selectExpr(
            "held",
            "label",
            "2 * node_no + int(array_contains(held, split_token)) AS node_no",
        )
    )
