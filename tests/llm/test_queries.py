"""Tests for the predefined corpus queries and the pipeline, on sample and empty tables."""

from __future__ import annotations

from functools import partial

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gamereach.llm import chat, queries, queries_sql
from gamereach.llm.token_counts import count_tokens
from gamereach.llm.tokenizing import tokenizer_file
from gamereach.runtime import run_concurrently, materialize
from gamereach.sources.tables import read_table
from tests.comparing import assert_matches_sql

SQL = {
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
}


@pytest.mark.parametrize("query", SQL)
def test_query_matches_reference_sql(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, SQL[query])


def test_empty_tables_produce_empty_results(spark, data_dir, tmp_path):
    input_dir = str(tmp_path)
    for name in ("documents", "embeddings", "pages", "conversations"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{input_dir}/{name}.parquet"
        )
    events_df = chat.messages_as_events(read_table(spark, input_dir, "conversations"))
    docs_df = read_table(spark, input_dir, "documents")
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    other_queries = (
        queries.nearest_embeddings,
        queries.url_verdicts,
        queries.repeated_passages,
    )
    jobs = [
        partial(query, spark, input_dir)
        for query in (corpus_pipeline.run, *other_queries)
    ]
    jobs += [
        partial(chat.audit_formatting, events_df),
        partial(count_tokens, docs_df, tokenizer_path),
    ]
    assert all(
        result_df.collect() == [] for result_df in run_concurrently(spark, *jobs)
    )


# The second text is synthetic and contains an invalid UTF-8 byte.
@pytest.mark.parametrize("text", ["string(NULL)", "string(X'6120FF2062')"])
def test_preserves_row_count_for_null_or_invalid_utf8_columns(spark, tmp_path, text):
    input_dir = str(tmp_path)
    input_df = spark.range(3).selectExpr(
        f"{text} AS text", "text AS url", "string(NULL) AS source"
    )
    input_df = input_df.selectExpr(
        "*", "bigint(NULL) AS doc_id", "bigint(NULL) AS page_id"
    )
    for name in ("documents", "pages"):
        input_df.write.parquet(f"{input_dir}/{name}.parquet")
    per_row_queries = (
        *(queries.exact_duplicates, queries.near_duplicates, queries.repeated_passages),
        *(
            queries.url_verdicts,
            queries.quality_scores,
            queries.source_mix,
            queries.packed_pieces,
        ),
    )
    jobs = [partial(query, spark, input_dir) for query in per_row_queries]
    jobs.append(partial(count_tokens, input_df, tokenizer_file("byte_bpe_50k.json")))
    assert [
        len(result_df.collect()) for result_df in run_concurrently(spark, *jobs)
    ] == [3] * len(jobs)


def test_each_pipeline_stage_consumes_previous_stage_output(spark, odd_dir):
    stage_dfs = [read_table(spark, odd_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], odd_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed, sequences = (
        df.collect() for df in stage_dfs
    )
    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) >= set(mixed)
    )

    labels = dict(
        read_table(spark, odd_dir, "labels").select("doc_id", "quality").collect()
    )
    high_quality = {row for row in raw if row.text and labels.get(row.doc_id) == 1}
    assert len(high_quality - set(filtered)) <= 0.01 * len(high_quality)
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in filtered}
    )
    n_words_before, n_words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (near_deduped, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.02)
    pieces = [piece for row in sequences for piece in row.boundaries]
    packed_doc_ids = [piece.doc_id for piece in pieces if piece.start == 0]
    assert sorted(packed_doc_ids) == sorted(row.doc_id for row in mixed)


def test_pipeline_outputs_padded_sequences_with_all_tokens(
    spark, tmp_path, monkeypatch
):
    text = " ".join(f"word{i}" for i in range(700))
    docs_df = spark.range(0, 5, 1, 1).selectExpr("id AS doc_id", f"'{text}' AS text")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    sequences = corpus_pipeline.run(spark, str(tmp_path)).sort("sequence_id").collect()

    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    ids = [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        queries.END_OF_DOCUMENT,
    ] * 5
    padding = [queries.END_OF_DOCUMENT] * (-len(ids) % 4096)
    assert [token for row in sequences for token in row.input_ids] == ids + padding
    assert sum(row.n_tokens for row in sequences) == len(ids) > 4096


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    calls = []
    docs_df = spark.range(40).selectExpr("id AS doc_id", "repeat('word ', 300) AS text")
    docs_df.write.parquet(f"{input_dir}/documents.parquet")

    def halve(spark, docs_df, sf_dir):
        calls.append("halve")
        return docs_df.filter("doc_id < 20")

    def stop_once(spark, docs_df, sf_dir):
        calls.append("stop_once")
        if calls.count("stop_once") == 1:
            raise InterruptedError
        return docs_df

    stages = [("halve", halve), ("stop_once", stop_once), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish(spark, input_dir, output_dir)
    path = corpus_pipeline.publish(spark, input_dir, output_dir)
    assert corpus_pipeline.publish(spark, input_dir, output_dir) == path
    assert calls == ["halve", "stop_once", "stop_once"]

    sequences = spark.read.parquet(path).collect()
    assert {len(row.input_ids) for row in sequences} == {4096}
    assert {piece.doc_id for row in sequences for piece in row.boundaries} == set(
        range(20)
    )
    n_eod_tokens = sum(
        row.input_ids[: row.n_tokens].count(queries.END_OF_DOCUMENT)
        for row in sequences
    )
    assert n_eod_tokens == 20
