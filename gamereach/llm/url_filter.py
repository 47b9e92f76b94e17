"""Allow or block URLs by rule, falling back to a model trained on the rule-labelled URLs.

Rules are matched with equi-joins, first on the host's domain suffixes and then on path prefixes.
The cost per address is therefore about the same for five rules as for millions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    length,
    raise_error,
    regexp_extract,
    struct,
    translate,
    when,
)

from gamereach.llm.documents import id_as_long, text_or_empty
from gamereach.llm.url_model import UrlTrainingConfig, UrlModel, address_digest
from gamereach.operators.lookup import join_lookup, join_salted
from gamereach.runtime import (
    checkpoint,
    shuffle_partitions,
    create_literal_df,
    materialize,
)

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}.")


def _lower_case(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _lower_case(regexp_extract(url, HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(url, HOST_AND_PATH, 2)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by ``domain`` and path ``prefix``, giving block rules precedence."""
    verdict = col("verdict")
    verdict_error = raise_error(f"A rule's verdict is {ALLOW} or {BLOCK}.")
    is_blocked = when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK).otherwise(
        verdict_error
    )
    keys = _lower_case(col("host")).alias("domain"), text_or_empty("path").alias(
        "prefix"
    )
    return checkpoint(rules.groupBy(*keys).agg(F.max(is_blocked).alias("blocked")))


def _apply_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``address``, longest matching ``rule`` and ``blocked`` per distinct host and path."""
    n_labels = 1 + (
        rules.selectExpr("max(regexp_count(domain, '[.]'))").first()[0] or 0
    )
    domains_sql = (
        f"transform(sequence(1, {n_labels}), n -> substring_index(host, '.', -n))"
    )
    domain_candidates = addresses.selectExpr(
        "*",
        "host || path AS address",
        f"explode(array_distinct({domains_sql})) AS domain",
    )
    # The set size is bounded by the domain's longest prefix, regardless of its number of rules.
    lengths = rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    candidates = join_lookup(
        domain_candidates, lengths, ["domain"], "left", "address"
    ).withColumn(
        "prefix", expr("explode_outer(transform(lengths, n -> left(path, n)))")
    )
    rule = concat("domain", "prefix").alias("rule")
    priority = struct(length(rule), length("domain"), rule, "blocked")
    return (
        join_lookup(candidates, rules, ["domain", "prefix"], "left", "address")
        .groupBy("host", "path", "address")
        .agg(F.max(when(col("blocked").isNotNull(), priority)).alias("longest"))
        .select("address", "longest.rule", "longest.blocked")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    threshold: float = 0.5,
    training: UrlTrainingConfig = UrlTrainingConfig(),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Classify each row's URL as allowed or blocked.

    The model is trained on the distinct addresses (host and path) that match a rule. An unmatched
    row is blocked if its block probability exceeds the threshold; with no training data, every
    probability is 0.5. A URL that is null or lacks ``://`` has an empty host and path. Duplicate
    rows and null IDs are classified like any other row. Empty input gives an empty result. Other
    columns are ignored.

    Args:
        rules: A list, or a DataFrame of any size with ``verdict``, ``host`` and ``path``, where a
            null host matches nothing and a null path matches every path. The longest matching rule
            takes precedence, with ties going to the longer host and then to the block rule.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule`` (the matched rule's host and path, or null),
        ``verdict``, and the model's ``log_ratio`` and ``block_probability``.
    """
    if not isinstance(rules, DataFrame):
        schema = "verdict: string, host: string, path: string"
        rules = create_literal_df(pages.sparkSession, map(vars, rules), schema)
    url = text_or_empty(url_col)
    parsed = pages.select(
        id_as_long(id_col).alias("page_id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    ).withColumn("address", concat("host", "path"))
    unique_addresses = parsed.select("host", "path").distinct()
    addresses = materialize(
        _apply_rules(unique_addresses, _deduplicate_rules(rules)), "addresses"
    )
    digest = address_digest(col("address")).alias("digest")
    rule_matches = addresses.filter("rule IS NOT NULL").select(
        digest, "rule", "blocked"
    )
    # Each address explodes into one row per character, so input size underestimates the work.
    addresses = addresses.repartition(shuffle_partitions(pages.sparkSession), "address")
    scored = (
        UrlModel.fit(addresses, training).score().join(rule_matches, "digest", "left")
    )
    is_blocked = coalesce("blocked", col("block_probability") > threshold)
    return join_salted(
        parsed.select("*", digest), scored, ["digest"], "left", "page_id"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"),
        "log_ratio",
        "block_probability",
    )
