"""Vocabularies of list columns, kept as DataFrames because their size is unbounded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    sort_array,
    transform,
)

from gamereach.functions.columns import (
    quote_identifiers,
    constant,
    index_of,
    quote_identifier,
)
from gamereach.functions.tokens import tokens
from gamereach.functions.vectors import ENTRIES_TYPE
from gamereach.operators.lookup import fits_in_memory, join_lookup
from gamereach.operators.ordering import add_row_number
from gamereach.operators.reshape import unpivot_columns, unpivot_strings
from gamereach.runtime import checkpoint

TOKEN_KEY = ["column_name", "token"]

# Every task deserializes a vocabulary inlined in the query plan. Above this size a join is cheaper.
MAX_TOKENS_IN_PLAN = 20_000


def explode_tokens(
    table: DataFrame, lists: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each list into one row per distinct token: IDs, ``column_name`` and ``token``."""
    token = explode(tokens("value")).alias("token")
    return unpivot_strings(table, lists, id_cols).select(
        *quote_identifiers(id_cols), "column_name", token
    )


def explode_token_arrays(
    table: DataFrame, lists: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`explode_tokens`, for columns that are already arrays of distinct tokens."""
    unpivoted_df = unpivot_columns(
        table, lists, "column_name", id_cols, "array<string>"
    )
    return unpivoted_df.selectExpr(
        *quote_identifiers(id_cols), "column_name", "explode(value) AS token"
    )


def token_counts(table: DataFrame, lists: Sequence[str]) -> DataFrame:
    """Count the games containing each token, per list column."""
    return (
        explode_tokens(table, lists)
        .groupBy(*TOKEN_KEY)
        .agg(expr("count(*) AS n_games"))
    )


def list_prefix(prefixes: Mapping[str, str]) -> Column:
    """Look up the feature prefix for the list column named in ``column_name``."""
    return constant(dict(prefixes), "map<string, string>")[col("column_name")]


def indicator_name(prefixes: Mapping[str, str]) -> Column:
    """Build the feature name for ``column_name`` and ``token``, such as ``Tag_Puzzle``."""
    return concat(list_prefix(prefixes), lit("_"), "token")


def fit_vocabulary(table: DataFrame, prefixes: Mapping[str, str]) -> DataFrame:
    """Build the vocabulary of each list column, with tokens indexed in code point order."""
    counts_df = token_counts(table, list(prefixes))
    return add_row_number(counts_df, "token_no", ["token"], ["column_name"]).select(
        list_prefix(prefixes).alias("prefix"),
        "token",
        col("token_no").cast("int"),
        indicator_name(prefixes).alias("feature"),
        "n_games",
    )


def encode_multi_hot(table: DataFrame, key: str, lists: Sequence[str]) -> DataFrame:
    """Encode each row as a sparse multi-hot vector: key, ``n_slots`` and sorted ``active_slots``.

    Slots follow the order of ``lists``, then code point order within each list. A small vocabulary
    is inlined as a literal to avoid a shuffle. A large one is joined.
    """
    vocabulary = checkpoint(explode_tokens(table, lists).distinct())
    n_slots = vocabulary.count()
    can_inline = n_slots <= MAX_TOKENS_IN_PLAN and fits_in_memory(vocabulary)
    encode = _slots_by_literal_lookup if can_inline else _slots_by_join
    return encode(table, key, lists, vocabulary).select(
        quote_identifier(key),
        lit(n_slots).cast("int").alias("n_slots"),
        sort_array("slots").alias("active_slots"),
    )


def _slots_by_literal_lookup(
    table: DataFrame, key: str, lists: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    vocabulary_rows = vocabulary.collect()
    slot_arrays, offset = [], 0
    for name in lists:
        known_tokens = sorted(
            row.token for row in vocabulary_rows if row.column_name == name
        )
        slot_arrays.append(
            token_slots(tokens(quote_identifier(name)), known_tokens, offset)
        )
        offset += len(known_tokens)
    return table.select(quote_identifier(key), concat(*slot_arrays).alias("slots"))


def _slots_by_join(
    table: DataFrame, key: str, lists: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    indexed_df = vocabulary.withColumn("list_no", index_of(col("column_name"), lists))
    slots_df = add_row_number(indexed_df, "slot", ["list_no", "token"]).drop("list_no")
    matched_df = join_lookup(
        explode_tokens(table, lists, [key]), slots_df, TOKEN_KEY, "inner", key
    )
    row_slots_df = matched_df.groupBy(quote_identifier(key)).agg(
        expr("collect_list(int(slot)) AS slots")
    )
    joined_df = table.select(quote_identifier(key)).join(row_slots_df, key, "left")
    return joined_df.withColumn("slots", coalesce("slots", array()))


def token_slots(
    tokens_col: Column | str, known_tokens: Sequence[str], offset: int
) -> Column:
    """Map tokens to sorted slots numbered from ``offset``, dropping unknown tokens."""
    slots = transform(tokens_col, lambda token: index_of(token, known_tokens) + offset)
    return sort_array(array_compact(slots))


def token_entries(
    tokens_col: Column | str, known_tokens: Sequence[str], offset: int
) -> Column:
    """Return :func:`token_slots` as entries of value 1, precomputed rather than built per row."""
    slots = range(offset, offset + len(known_tokens))
    entries = constant([{"slot": slot, "value": 1.0} for slot in slots], ENTRIES_TYPE)
    return transform(
        token_slots(tokens_col, known_tokens, 0), lambda index: entries[index]
    )


def find_unseen_tokens(
    table: DataFrame, reference_df: DataFrame, lists: Sequence[str]
) -> DataFrame:
    """Return tokens absent from ``reference_df``, with the count and share of games for each."""
    unseen_df = token_counts(table, lists).join(
        explode_tokens(reference_df, lists).distinct(), TOKEN_KEY, "anti"
    )
    return unseen_df.withColumn("game_share", col("n_games") / table.count())
