"""Tests for URL rules and language models, using plain Python references. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from hashlib import sha256
from unittest.mock import patch

import pytest
from pytest import approx

from gamereach.llm.queries import URL_RULES
from gamereach.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from gamereach.llm.url_model import (
    ALPHABET_SIZE,
    END,
    START,
    MarkovPair,
    UrlTrainingConfig,
    UrlModel,
    fit_logistic,
)
from tests.llm.corpora import get_query_plan, make_df

SCHEMA = "page_id long, url string"


def test_applies_longest_matching_rule(spark, capsys):
    cases = {
        "https://A.Example.ORG/es/1?x=/y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "x://com/fr/a://b": ("com", "/fr/a://b", "com/fr/", ALLOW),
        "://É.com/de/\n\U0001f3b2": ("É.com", "/de/\n\U0001f3b2", "com/de/", BLOCK),
        "http://a.org/" + "x" * 50_000: ("a.org", "/" + "x" * 50_000, "org/", ALLOW),
        "http://a.org?next=/": ("a.org", "", None),
        "http://a.org:80/": ("a.org:80", "/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    urls = list(cases)
    classified_df = classify_urls(
        make_df(spark, [*enumerate(urls), (0, urls[0])], SCHEMA), URL_RULES
    )
    rows = classified_df.collect()
    assert len(rows) == len(urls) + 1
    for row in rows:
        expected = cases[urls[row.page_id]]
        assert row[1 : len(expected) + 1] == expected and row.verdict in (ALLOW, BLOCK)
    assert "Python" not in get_query_plan(classified_df, capsys)


@pytest.mark.usefixtures("as_if_large")
def test_rule_table_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_address(min_length: int, max_length: int) -> tuple[str, str]:
        host, path = (
            rng.choices("abc", k=rng.randint(min_length, max_length)) for _ in range(2)
        )
        return ".".join(host), "/" + "".join(path)

    rules = [(rng.choice([ALLOW, BLOCK]), *generate_address(2, 3)) for _ in range(150)]
    rules += [(BLOCK, "A.A.A", None), (BLOCK, None, "/")]

    def find_longest_match(host: str, path: str) -> tuple:
        valid_rules = [
            (verdict, domain.lower(), prefix or "")
            for verdict, domain, prefix in rules
            if domain
        ]
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in valid_rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches)[2:] if matches else (None,)

    pages = [
        (page_id, "http://" + "".join(generate_address(1, 5))) for page_id in range(600)
    ]
    rules_df = make_df(spark, rules, "verdict string, host string, path string")
    classified_df = classify_urls(
        make_df(spark, pages, SCHEMA), rules_df, training=UrlTrainingConfig(max_order=1)
    )
    rows = classified_df.collect()
    assert sorted(row.page_id for row in rows) == list(range(len(pages)))
    for row in rows:
        expected = find_longest_match(row.host, row.path)
        assert (row.rule, row.verdict)[: len(expected)] == expected


def test_falls_back_to_model_when_no_rule_matches(spark):
    rng = random.Random(0)

    def generate_url(host: str, is_spam: bool) -> str:
        terms = (
            ["win", "cash", "prize", "777"]
            if is_spam
            else ["docs", "guide", "news", "science"]
        )
        return f"https://{host}/{'-'.join(rng.choices(terms, k=5))}/{rng.randrange(99)}"

    rules = [Rule(BLOCK if i % 2 else ALLOW, f"site{i}.example") for i in range(40)]
    rows = [(i, generate_url(f"site{i % 60}.example", i % 2)) for i in range(900)]
    predictions = (
        classify_urls(make_df(spark, rows, SCHEMA), rules)
        .filter("rule IS NULL")
        .collect()
    )
    assert len(predictions) == 300
    assert all((row.verdict == BLOCK) == row.page_id % 2 for row in predictions)
    assert sum(
        abs(row.block_probability - row.page_id % 2) for row in predictions
    ) < 0.1 * len(predictions)


@pytest.mark.usefixtures("as_if_large")
def test_learns_rare_blocked_word_among_unrelated_addresses(spark):
    # The words are anagrams, so only multi-character n-grams can distinguish them.
    word_labels = {"qzxj": True, "jxzq": False}
    rare_rows = [
        (f"{n}/{word}/", blocked)
        for word, blocked in word_labels.items()
        for n in range(3)
    ]
    unrelated_df = spark.range(30_000).selectExpr(
        "'busy.test/page/' || id", "id % 2 = 0"
    )
    train_df = spark.createDataFrame(rare_rows, ["address", "blocked"]).union(
        unrelated_df
    )
    model = MarkovPair.count(train_df, UrlTrainingConfig())
    unseen_df = spark.createDataFrame([("9/qzxj/",), ("9/jxzq/",)], ["address"])
    log_ratios = dict(model.log_ratios(unseen_df).collect())
    assert (
        log_ratios[sha256(b"9/qzxj/").digest()] > 1
        and log_ratios[sha256(b"9/jxzq/").digest()] < -1
    )


@pytest.mark.parametrize("max_order", [0, 2, 6])
def test_log_ratios_match_witten_bell_reference(spark, max_order):
    config = UrlTrainingConfig(max_order=max_order, min_count=2)
    examples = [
        ("abab.c", True),
        ("abba", True),
        ("cab.a", False),
        ("cc\U0001f3b2c", False),
    ]

    def extract_ngrams(address: str) -> list[list[tuple[str, str]]]:
        padded = START * max_order + address + END
        positions = range(max_order, len(padded))
        orders = range(max_order + 1)
        return [[(padded[i - n : i], padded[i]) for n in orders] for i in positions]

    ngram_counts = {True: defaultdict(Counter), False: defaultdict(Counter)}
    for address, blocked in examples:
        for context, next_char in sum(extract_ngrams(address), []):
            ngram_counts[blocked][context][next_char] += 1

    def probability(ngrams: list[tuple[str, str]], blocked: bool) -> float:
        p = 1 / ALPHABET_SIZE
        for context, next_char in ngrams:
            counts, pooled_counts = (
                ngram_counts[blocked][context],
                ngram_counts[1][context] + ngram_counts[0][context],
            )
            retained_counts = Counter(
                {char: n for char, n in counts.items() if pooled_counts[char] >= 2}
            )
            if total := counts.total() + len(counts):
                p = (
                    retained_counts[next_char] + (total - retained_counts.total()) * p
                ) / total
        return p

    model = MarkovPair.count(
        spark.createDataFrame(examples, ["address", "blocked"]), config
    )
    unseen = ["ab.c", "cc\U0001f3b2", "zzz", ""]
    log_ratios_df = model.log_ratios(
        spark.createDataFrame([(address,) for address in unseen], ["address"])
    )
    expected = [
        sum(
            math.log(probability(ngrams, True) / probability(ngrams, False))
            for ngrams in extract_ngrams(address)
        )
        / (len(address) + 1)
        for address in unseen
    ]
    assert sorted(row.log_ratio for row in log_ratios_df.collect()) == approx(
        sorted(expected)
    )


@pytest.mark.usefixtures("as_if_large")
def test_windows_are_not_shuffled_once_per_order(spark, collect_counting_shuffled):
    train_df = spark.range(50).selectExpr(
        "string(id) AS address", "id % 2 = 0 AS blocked"
    )
    model = MarkovPair.count(train_df, UrlTrainingConfig(max_order=6))
    windows_df = spark.range(4**7).selectExpr("lpad(conv(id, 10, 4), 7, '0') AS window")
    actual, n_shuffled = collect_counting_shuffled(
        lambda: model.probabilities(windows_df)
    )
    assert len(actual) == 4**7 and n_shuffled < 7 * len(actual)


def test_classifies_null_and_duplicate_pages_by_address(spark):
    rows = [
        (n, f"http://a.example.org/{'es' if n % 2 else 'fr'}/{n}") for n in range(60)
    ]
    edge_cases = [(None, None), (1, ""), (1, "no scheme"), (None, rows[1][1]), rows[1]]
    actual = classify_urls(
        make_df(spark, rows + edge_cases, SCHEMA), URL_RULES
    ).collect()
    assert Counter(row.page_id for row in actual) == Counter(
        page_id for page_id, _ in rows + edge_cases
    )
    for path in ("", "/es/1"):
        ((classification, n_rows),) = Counter(
            row[1:] for row in actual if row.path == path
        ).items()
        assert n_rows == 3 and None not in classification[3:]


def test_calibration_and_classification_share_one_scoring_pass(spark):
    pages_df = make_df(spark, [(n, f"http://a.org/{n}") for n in range(20)], SCHEMA)
    log_ratios = MarkovPair.log_ratios
    with patch.object(
        MarkovPair, "log_ratios", autospec=True, side_effect=log_ratios
    ) as spy:
        assert (
            classify_urls(
                pages_df, URL_RULES, training=UrlTrainingConfig(max_order=1)
            ).count()
            == 20
        )
    assert spy.call_count == 1


def test_unlabelled_addresses_are_scored_but_excluded_from_training(spark):
    addresses_df = spark.range(300).selectExpr(
        "'a.test/' || id AS address", "if(id < 200, id % 2 = 0, NULL) AS blocked"
    )
    config = UrlTrainingConfig(max_order=1)
    expected_df = UrlModel.fit(addresses_df.dropna(), config).score(addresses_df)
    actual_df = UrlModel.fit(addresses_df, config).score()
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_calibration_recovers_logistic_curve():
    probabilities = {
        x / 10: 1 / (1 + math.exp(-(3 * x / 10 - 1))) for x in range(-20, 21)
    }
    bins = [(x, round(1e6 * p), round(1e6 * (1 - p))) for x, p in probabilities.items()]
    assert fit_logistic(bins) == approx((3, -1), abs=1e-3)
    assert fit_logistic([]) == (1, 0)
