"""Compare every query that has an exact result with its DuckDB reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from gamereach.plans import (
    encoding,
    encoding_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    profiling,
    profiling_sql,
    selection,
    selection_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
)
from tests import samples
from tests.comparing import assert_matches_sql

SQL = {
    ingest.ingest_catalog_csv: ingest_sql.INGEST_CATALOG_CSV,
    ingest.infer_csv_types: ingest_sql.INFER_CSV_TYPES,
    ingest.validate_catalog: ingest_sql.VALIDATE_CATALOG,
    ingest.prune_columns: ingest_sql.PRUNE_COLUMNS,
    ingest.refresh_catalog: ingest_sql.REFRESH_CATALOG,
    profiling.preview_rows: profiling_sql.PREVIEW_ROWS,
    profiling.table_overview: profiling_sql.TABLE_OVERVIEW,
    profiling.null_profile: profiling_sql.NULL_PROFILE,
    profiling.numeric_summary: profiling_sql.NUMERIC_SUMMARY,
    profiling.class_measure_profile: profiling_sql.CLASS_MEASURE_PROFILE,
    encoding.label_encode: encoding_sql.LABEL_ENCODE,
    encoding.parse_release_dates: encoding_sql.PARSE_RELEASE_DATES,
    encoding.impute_median: encoding_sql.IMPUTE_MEDIAN,
    encoding.impute_mode: encoding_sql.IMPUTE_MODE,
    encoding.split_labels: encoding_sql.SPLIT_LABELS,
    encoding.token_vocabulary: encoding_sql.TOKEN_VOCABULARY,
    encoding.multi_hot_encode: encoding_sql.MULTI_HOT_ENCODE,
    encoding.language_counts: encoding_sql.LANGUAGE_COUNTS,
    encoding.standardize_measures: encoding_sql.STANDARDIZE_MEASURES,
    encoding.encode_catalog: encoding_sql.ENCODE_CATALOG,
    selection.contingency_tables: selection_sql.CONTINGENCY_TABLES,
    selection.anova_f_test: selection_sql.ANOVA_F_TEST,
    selection.chi_square_test: selection_sql.CHI_SQUARE_TEST,
    selection.select_features: selection_sql.SELECT_FEATURES,
    selection.selection_stability: selection_sql.SELECTION_STABILITY,
    selection.chi_square_two_class: selection_sql.CHI_SQUARE_TWO_CLASS,
    selection.anova_by_genre: selection_sql.ANOVA_BY_GENRE,
    selection.tag_tree_segments: selection_sql.TAG_TREE_SEGMENTS,
    splits.train_test_split: splits_sql.TRAIN_TEST_SPLIT,
    splits.cv_folds: splits_sql.CV_FOLDS,
    splits.baseline_bucket_scores: splits_sql.BASELINE_BUCKET_SCORES,
    splits.baseline_regression_metrics: splits_sql.BASELINE_REGRESSION_METRICS,
    features.export_feature_table: features_sql.EXPORT_FEATURE_TABLE,
    features.feature_table_report: features_sql.FEATURE_TABLE_REPORT,
    features.split_first_features: features_sql.SPLIT_FIRST_FEATURES,
    features.encode_new_games: features_sql.ENCODE_NEW_GAMES,
    features.align_request_features: features_sql.ALIGN_REQUEST_FEATURES,
    features.scale_feature_files: features_sql.SCALE_FEATURE_FILES,
    features.feature_file_audit: features_sql.FEATURE_FILE_AUDIT,
    monitoring.unseen_tokens: monitoring_sql.UNSEEN_TOKENS,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT,
    monitoring.request_outcomes: monitoring_sql.REQUEST_OUTCOMES,
    streams.stream_ingest_catalog: streams_sql.STREAM_INGEST_CATALOG,
    streams.stream_refresh_catalog: streams_sql.STREAM_REFRESH_CATALOG,
    streams.stream_daily_null_profile: streams_sql.STREAM_DAILY_NULL_PROFILE,
    streams.stream_anova: streams_sql.STREAM_ANOVA,
    streams.stream_new_tokens: streams_sql.STREAM_NEW_TOKENS,
    streams.stream_request_drift: streams_sql.STREAM_REQUEST_DRIFT,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir, awkward_dir, tmp_path_factory):
    """Yield a future for each selected test's comparison.

    Comparisons run concurrently because a single one leaves most cores idle.
    The edge-case ("awkward") tables are forced through the large-data code paths.
    """
    large_data_session = spark.newSession()
    for key, value in samples.LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)
    datasets = {
        "supplied": (spark, data_dir),
        "odd": (spark, odd_dir),
        "awkward": (large_data_session, awkward_dir),
        "empty": (spark, samples.write_tables(tmp_path_factory.mktemp("empty"), {})),
    }

    def compare(dataset_name: str, query) -> None:
        session, input_dir = datasets[dataset_name]
        assert_matches_sql(query(session, input_dir), input_dir, SQL[query])

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (test.callspec.params["tables"], test.callspec.params["query"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL)
@pytest.mark.parametrize("tables", ["supplied", "odd", "awkward", "empty"])
def test_result_matches_reference_sql(comparisons, tables, query):
    comparisons[tables, query].result()
