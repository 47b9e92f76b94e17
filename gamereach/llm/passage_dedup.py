"""Remove passages that already appear in an earlier document or earlier in the same document.

Texts are split into *units* (lines or paragraphs), which are normalised and hashed. Grouping by
digest across the corpus finds the first occurrence of each unit; all others are duplicates. The
first occurrences are then collected per document. Both steps use map-side partial aggregation, so
even a line shared by a third of the corpus causes no skew. The texts themselves are shuffled once.

Unit-level deduplication misses passages pasted into the middle of a line, so a second pass applies
the same aggregation to fixed-width sliding windows of words in the remaining text. A window can
only be a duplicate if its anchor occurs at least twice, so nearly all windows are never emitted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, inline, lit, transform

from gamereach.functions.columns import quote_identifier
from gamereach.llm.documents import valid_utf8_text, row_key
from gamereach.llm.passage_units import Span, Unit, Windows, merge_spans, split_units
from gamereach.operators.lookup import join_lookup
from gamereach.runtime import materialize
from gamereach.workers import batched_udf

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_UNITS_TYPE = "array<struct<start: int, end: int, digest: binary, n_words: int>>"
_ANCHOR_SPANS_TYPE = (
    "array<struct<start: int, end: int, anchor: long, occurrences: int>>"
)
_OUTLINE_TYPE = f"struct<units: {_UNITS_TYPE}, stretches: {_ANCHOR_SPANS_TYPE}>"
_WINDOWS_TYPE = "array<struct<start: int, end: int, digest: binary>>"
_CLEANED_TYPE = f"struct<text: string, n_removed: long, removed_chars: long, removed: {_SPANS_TYPE}>"

SpanStructs = Sequence[Mapping] | None


def _to_spans(structs: SpanStructs) -> list[Span]:
    return [(struct["start"], struct["end"]) for struct in structs or ()]


def _find_first_occurrences(df: DataFrame, units_col: str) -> DataFrame:
    """Return ``firsts``, the start offsets of first-occurrence units, for each row that has any."""
    return (
        df.select("rank", "row_key", inline(units_col))
        .groupBy("digest")
        .agg(F.min(F.struct("rank", "row_key", "start")).alias("first"))
        .groupBy(col("first.row_key").alias("row_key"))
        .agg(collect_list("first.start").alias("firsts"))
    )


def _find_long_repeats(
    units: SpanStructs, firsts: Sequence[int] | None, min_words: int
) -> list[Span]:
    first_offsets, spans = set(firsts or ()), []
    for is_first, group in groupby(units, lambda unit: unit["start"] in first_offsets):
        run = list(group)
        if not is_first and sum(unit["n_words"] for unit in run) >= min_words:
            spans.append((run[0]["start"], run[-1]["end"]))
    return spans


def _find_duplicate_spans(outlines: DataFrame, min_words: int) -> DataFrame:
    """Return each row's duplicate unit ``spans`` and the ``bounds`` of its candidate windows."""
    find_repeats = partial(_find_long_repeats, min_words=min_words)
    spans = batched_udf(outlines.sparkSession, find_repeats, _SPANS_TYPE)(
        "units", "firsts"
    )
    is_removed = "exists(spans, span -> span.start <= it.start AND it.end <= span.end)"
    unit_duplicates = materialize(
        outlines.withColumn(
            "units", transform("units", lambda unit: unit.dropFields("digest"))
        )
        .join(_find_first_occurrences(outlines, "units"), "row_key", "left")
        .withColumn("spans", spans)
        .selectExpr(
            "row_key",
            "spans",
            f"filter(stretches, it -> NOT {is_removed}) AS stretches",
        ),
        "repeated-units",
    )
    anchor_spans = unit_duplicates.select("row_key", inline("stretches"))
    repeated_anchors = (
        anchor_spans.groupBy("anchor")
        .agg(F.sum("occurrences").alias("n"))
        .filter("n > 1")
    )
    return (
        join_lookup(
            anchor_spans,
            repeated_anchors.select("anchor"),
            ["anchor"],
            "left_semi",
            "row_key",
        )
        .select("row_key", F.struct("start", "end").alias("bound"))
        .unionByName(
            unit_duplicates.filter("size(spans) > 0").drop("stretches"),
            allowMissingColumns=True,
        )
        .groupBy("row_key")
        .agg(F.max("spans").alias("spans"), collect_set("bound").alias("bounds"))
    )


def _find_candidate_windows(
    text: str, spans: SpanStructs, bounds: SpanStructs, width: int
) -> tuple:
    """Return ``spans`` merged with within-document duplicates, and the remaining candidate windows."""
    removed, windows = _to_spans(spans), {}
    for window in Windows(text, width).within(_to_spans(bounds)) if bounds else ():
        if windows.setdefault(window[2], window) is not window:
            removed.append(window[:2])
    return merge_spans(removed), list(windows.values())


def _cut(
    text: str, spans: SpanStructs, windows: SpanStructs, firsts: Sequence[int] | None
) -> tuple:
    first_offsets = set(firsts or ())
    removed = merge_spans(
        _to_spans(spans)
        + [span for span in _to_spans(windows) if span[0] not in first_offsets]
    )
    offsets = [0, *(offset for span in removed for offset in span), len(text)]
    cleaned_text = "".join(text[start:end] for start, end in batched(offsets, 2))
    return cleaned_text, len(removed), len(text) - len(cleaned_text), removed


def remove_repeated_passages(
    docs: DataFrame,
    unit: Unit = Unit.LINE,
    min_words: int = 50,
    inside_units: bool = True,
    rank_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate passages from each row's text, keeping the first occurrence.

    Matching ignores case, whitespace and Unicode compatibility forms. Null text is treated as
    empty, and blank units are removed only inside a removed passage. Duplicate rows count as one
    occurrence and get the same result. Empty input gives an empty result; other columns are ignored.

    Args:
        min_words: Minimum word count for a passage (a run of consecutive duplicate units) to be
            removed. This preserves headings and common phrases.
        inside_units: Whether to also remove any other repeated sequence of ``min_words`` words. If
            false and ``min_words`` is 1, exactly the duplicate units are removed.
        rank_col: Column that orders the documents, such as crawl time. Ties are broken by id, then
            by a hash of the text. Nulls sort first.

    Returns:
        A DataFrame with ``doc_id``, the cleaned ``text``, the passage count ``n_removed``,
        ``removed_chars``, and ``removed``, which holds each passage's ``start`` and ``end`` as
        code point offsets into the original text.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word.")
    spark = docs.sparkSession
    texts = docs.select(
        row_key(id_col, text_col).alias("row_key"),
        (col(quote_identifier(rank_col)) if rank_col else lit(0)).alias("rank"),
        valid_utf8_text(text_col).alias("text"),
    )

    def build_outline(text: str) -> tuple:
        anchor_spans = Windows(text, min_words).stretches() if inside_units else []
        return list(split_units(text, unit)), anchor_spans

    outlines = texts.withColumn(
        "outline", batched_udf(spark, build_outline, _OUTLINE_TYPE)("text")
    )
    spans = _find_duplicate_spans(
        materialize(outlines.select("rank", "row_key", "outline.*"), "outlines"),
        min_words,
    )

    candidates_type = f"struct<spans: {_SPANS_TYPE}, windows: {_WINDOWS_TYPE}>"
    candidates_udf = batched_udf(
        spark, partial(_find_candidate_windows, width=min_words), candidates_type
    )
    annotated = materialize(
        texts.join(spans, "row_key", "left")
        .withColumn("suspects", candidates_udf("text", "spans", "bounds"))
        .select("rank", "row_key", "text", "suspects.*"),
        "marked-texts",
    )
    window_spans = transform(
        "windows", lambda window: window.dropFields("digest")
    ).alias("windows")
    rows = annotated.select("row_key", "text", "spans", window_spans)
    candidates = rows.filter("size(windows) > 0").join(
        _find_first_occurrences(annotated, "windows"), "row_key", "left"
    )
    cleaned = batched_udf(spark, _cut, _CLEANED_TYPE)(
        "text", "spans", "windows", "firsts"
    )
    return (
        candidates.unionByName(
            rows.filter("size(windows) = 0"), allowMissingColumns=True
        )
        .select(col("row_key.id").alias("doc_id"), cleaned.alias("cleaned"))
        .select("doc_id", "cleaned.*")
    )
