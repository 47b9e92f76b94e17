"""DuckDB SQL equivalents of the queries in :mod:`gamereach.plans.splits`."""

from gamereach.plans.shared_sql import LABELLED_CTE, SPLIT_CTE

_PUBLISHER_SCORES_CTE = f"""
    {LABELLED_CTE}, {SPLIT_CTE},
    coded AS (FROM labelled JOIN classes USING (estimated_owners) JOIN sides USING (app_id)),
    track_records AS (
        SELECT publishers, count(*) AS n, avg(class_code) AS mean_code
        FROM coded WHERE split_name = 'train' GROUP BY publishers),
    scored AS (
        SELECT app_id, class_code, coalesce(n, 0) AS n_support, overall_mean,
            coalesce(mean_code, overall_mean) AS score
        FROM (
            SELECT *, avg(class_code) FILTER (split_name = 'train') OVER () AS overall_mean
            FROM coded)
        LEFT JOIN track_records USING (publishers) WHERE split_name = 'test')"""


def _metrics_sql(predictor: str, score_col: str) -> str:
    return f"""
    SELECT '{predictor}' AS predictor, count(*) AS n_eval, avg(pow({score_col} - class_code, 2)) AS mse,
        CASE WHEN var_pop(class_code) = 0 THEN (mse = 0)::INT
        ELSE 1 - mse / var_pop(class_code) END AS r2
    FROM scored"""


TRAIN_TEST_SPLIT = f"WITH {LABELLED_CTE}, {SPLIT_CTE} SELECT * FROM sides"

CV_FOLDS = f"WITH {LABELLED_CTE}, {SPLIT_CTE} SELECT * FROM folds"

BASELINE_BUCKET_SCORES = f"""
    WITH {_PUBLISHER_SCORES_CTE}
    SELECT app_id, scored.class_code, n_support, score, estimated_owners AS predicted_owners,
        owners_range AS listed_owners
    FROM scored
    LEFT JOIN classes ON classes.class_code = trunc(score)
    LEFT JOIN owner_buckets ON bucket_no = trunc(score)
"""

BASELINE_REGRESSION_METRICS = f"""
    WITH {_PUBLISHER_SCORES_CTE}
    {_metrics_sql("overall_mean", "overall_mean")} UNION ALL {_metrics_sql("publisher_mean", "score")}
"""
