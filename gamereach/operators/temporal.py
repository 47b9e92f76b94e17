"""Temporal operators: latest row per key and forward as-of join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    expr,
    last,
    lit,
    rank,
    row_number,
    struct,
    when,
)

from gamereach.functions.columns import quote_identifiers, quote_identifier
from gamereach.operators.lookup import split_by_key_frequency
from gamereach.operators.ordering import repartition_by_slice, assign_range_slices


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted by ``order_by``, with nulls sorting first.

    Each task reduces its rows to one per key before the shuffle, so hot keys do not cause skew.
    """
    window = Window.partitionBy(quote_identifiers(keys)).orderBy(
        *map(desc, quote_identifiers(order_by))
    )
    ranked_df = df.withColumn("recency", row_number().over(window))
    return ranked_df.filter("recency = 1").drop("recency")


def join_next_event(
    probes_df: DataFrame,
    events_df: DataFrame,
    join_key: str,
    *,
    probe_time: str,
    probe_id: str,
    event_time: str,
    event_id: str,
) -> DataFrame:
    """Left join each probe row to the first event with the same key and a strictly later time.

    Ties on event time go to the highest ID. Duplicate rows count once. Both inputs are read more
    than once, so persist them if they are expensive to compute.

    To avoid a pairwise join, the inputs are unioned into one timeline in descending time order,
    where each probe matches the last event seen. Regular keys are shuffled once, each to a single
    task. Hot keys are split into equal-sized range slices, so a skewed key is processed by many
    tasks.
    """
    events_df = events_df.dropna(subset=quote_identifiers([join_key, event_time]))
    probe_roles = {"key": join_key, "time": probe_time, "id": probe_id}
    event_roles = {"key": join_key, "time": event_time, "id": event_id}
    same_type_roles = [
        role
        for role in probe_roles
        if _get_column_type(probes_df, probe_roles[role])
        == _get_column_type(events_df, event_roles[role])
    ]
    probe_timeline_df, probe_aliases = _to_timeline_rows(
        probes_df, probe_roles, same_type_roles, "probe"
    )
    event_timeline_df, event_aliases = _to_timeline_rows(
        events_df, event_roles, same_type_roles, "event"
    )
    event_fields = [
        col(alias).alias(name)
        for name, alias in event_aliases.items()
        if name != join_key
    ]
    event = when(~col("is_probe"), struct(*event_fields))
    timeline_order = [desc("time"), desc("is_probe"), asc("id")]

    def match_probes(df: DataFrame, *partition_cols: str) -> DataFrame:
        # Only duplicate probes tie in this ordering, and only the first has row_number == rank.
        tiebreakers = [
            alias for alias in probe_aliases.values() if alias not in same_type_roles
        ]
        window = Window.partitionBy(*partition_cols).orderBy(
            *timeline_order, *tiebreakers
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {
                "event": last(event, ignorenulls=True).over(running_window),
                "is_copy": row_number().over(window) > rank().over(window),
            }
        ).filter("is_probe AND NOT is_copy")

    timeline_df = probe_timeline_df.unionByName(
        event_timeline_df, allowMissingColumns=True
    )
    regular_df, hot_df = split_by_key_frequency(timeline_df, ["key"])
    # Deduplicate first, because identical rows cannot be split across slices.
    sliced_df = assign_range_slices(hot_df.distinct(), ["key", *timeline_order])
    carryover_df = _get_carryover_events(sliced_df.withColumn("event", event))
    hot_matches_df = match_probes(
        repartition_by_slice(sliced_df), "slice_no", "key"
    ).join(broadcast(carryover_df), ["slice_no", "key"], "left")
    return (
        match_probes(regular_df.repartition("key"), "key")
        .unionByName(hot_matches_df, allowMissingColumns=True)
        .withColumn("event", expr("if(time IS NULL, NULL, coalesce(event, carried))"))
        .select(
            *(col(alias).alias(name) for name, alias in probe_aliases.items()),
            "event.*",
        )
    )


def _get_column_type(df: DataFrame, name: str) -> str:
    return df.select(quote_identifier(name)).dtypes[0][1]


def _to_timeline_rows(
    df: DataFrame, roles: Mapping[str, str], same_type_roles: Sequence[str], side: str
) -> tuple[DataFrame, dict[str, str]]:
    """Return one join side in the timeline schema, and a map of its column names to aliases.

    Args:
        roles: The source column for each of ``key``, ``time`` and ``id``.
        same_type_roles: The roles with the same data type on both sides. The union does not coerce
            their values, so their source columns do not need a separate copy.
    """
    role_by_column = {roles[role]: role for role in same_type_roles}
    aliases = {
        name: role_by_column.get(name, f"{side}_{index}")
        for index, name in enumerate(df.columns)
    }
    sources = {**roles, **{alias: name for name, alias in aliases.items()}}
    columns = [
        col(quote_identifier(name)).alias(alias) for alias, name in sources.items()
    ]
    return df.select(*columns, lit(side == "probe").alias("is_probe")), aliases


def _get_carryover_events(sliced_df: DataFrame) -> DataFrame:
    """Return the last event seen in preceding slices for each key that spans multiple slices.

    Only a slice's first and last keys can cross its boundaries, so it yields at most two rows.
    """
    bounds_df = sliced_df.groupBy("slice_no").agg(
        expr("array(min(key), max(key)) AS edge_keys")
    )
    boundary_rows_df = sliced_df.join(broadcast(bounds_df), "slice_no").filter(
        "array_contains(edge_keys, key)"
    )
    earliest_event_window = Window.partitionBy("slice_no", "key").orderBy(
        "is_probe", "time", desc("id")
    )
    key_window = Window.partitionBy("key").orderBy("slice_no")
    preceding_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        boundary_rows_df.withColumn("place", row_number().over(earliest_event_window))
        .filter("place = 1")
        .select(
            "slice_no",
            "key",
            last("event", ignorenulls=True).over(preceding_slices).alias("carried"),
        )
    )
