"""DuckDB reference SQL for the queries in :mod:`gamereach.plans.features`."""

from gamereach.plans.shared_sql import (
    REQUEST_FIELDS_CTE,
    encode_features_sql,
    parse_feature_value_sql,
    preparation_ctes,
)

_SCALED_VALUE = "(value - centre) / unit"
_UNNEST_SELECTED_FEATURES = "unnest((SELECT list(feature) FROM kept)) AS feature"

_STATISTICS = {
    "mean_value": "avg(x)",
    "sample_std": "stddev_samp(x)",
    "min_value": "min(x)",
    "q1": "quantile_cont(x, 0.25)",
    "median_value": "median(x)",
    "q3": "quantile_cont(x, 0.75)",
    "max_value": "max(x)",
}
_ZERO_SNAPPED_STATISTICS = ", ".join(
    f"CASE WHEN abs({value}) <= 1e-9 THEN 0 ELSE {value} END AS {name}"
    for name, value in _STATISTICS.items()
)

_FEATURE_FILES_CTE = f"""
    headers AS (
        SELECT file_name,
            coalesce(any_value(string_split(record_text, ',')) FILTER (record_no = 0), []) AS names
        FROM feature_csv GROUP BY file_name),
    body AS (
        SELECT record_id, file_name, string_split(record_text, ',') AS fields,
            len(fields) - len(names) AS surplus
        FROM feature_csv JOIN headers USING (file_name) WHERE record_no != 0),
    places AS (
        SELECT file_name, feature, min(place) AS place
        FROM (
            SELECT file_name, unnest(names) AS feature, generate_subscripts(names, 1) AS place
            FROM headers)
        JOIN kept USING (feature) GROUP BY ALL),
    readings AS (
        SELECT record_id, file_name, feature, place, {parse_feature_value_sql("text")} AS reading
        FROM (SELECT record_id, file_name, {_UNNEST_SELECTED_FEATURES} FROM body WHERE surplus <= 0)
        LEFT JOIN places USING (file_name, feature)
        LEFT JOIN (
            SELECT record_id, unnest(fields) AS text, generate_subscripts(fields, 1) AS place
            FROM body
        ) USING (record_id, place))"""

EXPORT_FEATURE_TABLE = f"""
    WITH {preparation_ctes()}
    SELECT app_id, feature, {_SCALED_VALUE} AS feature_value, class_code
    FROM encoded JOIN kept USING (feature)
    JOIN labelled USING (app_id) JOIN classes USING (estimated_owners)
"""

FEATURE_TABLE_REPORT = f"""
    WITH {preparation_ctes()}
    SELECT feature, feature_no, kind, (SELECT count(*) FROM labelled) AS n_rows,
        count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing, {_ZERO_SNAPPED_STATISTICS}
    FROM (
        SELECT *, CASE WHEN kind = 'numeric' THEN {_SCALED_VALUE} END AS x
        FROM encoded JOIN kept USING (feature, kind))
    GROUP BY feature, feature_no, kind
"""

SPLIT_FIRST_FEATURES = f"""
    WITH {preparation_ctes("FROM labelled JOIN sides USING (app_id) WHERE split_name = 'train'")}
    SELECT app_id, feature, {_SCALED_VALUE} AS feature_value, class_code, split_name
    FROM ({encode_features_sql("labelled")}) JOIN kept USING (feature) JOIN sides USING (app_id)
    JOIN labelled USING (app_id) JOIN classes USING (estimated_owners)
"""

ENCODE_NEW_GAMES = f"""
    WITH {preparation_ctes()}
    SELECT app_id, feature, {_SCALED_VALUE} AS feature_value
    FROM ({encode_features_sql("new_games")}) JOIN kept USING (feature)
"""

ALIGN_REQUEST_FEATURES = f"""
    WITH {preparation_ctes()}, {REQUEST_FIELDS_CTE}
    SELECT request_id, feature, coalesce(reading, 0) AS feature_value, reading IS NULL AS defaulted
    FROM (
        SELECT *, {parse_feature_value_sql("text")} AS reading
        FROM (SELECT request_id, {_UNNEST_SELECTED_FEATURES} FROM requests)
        LEFT JOIN given USING (request_id, feature))
    JOIN kept USING (feature)
    WHERE kind != 'indicator' OR feature_value != 0
"""

SCALE_FEATURE_FILES = f"""
    WITH {preparation_ctes()}, {_FEATURE_FILES_CTE}
    SELECT record_id, feature, {_SCALED_VALUE} AS feature_value
    FROM (SELECT *, coalesce(reading, 0) AS value FROM readings) JOIN kept USING (feature)
    WHERE kind != 'indicator' OR value != 0
"""

FEATURE_FILE_AUDIT = f"""
    WITH {preparation_ctes()}, {_FEATURE_FILES_CTE}
    SELECT file_name,
        (SELECT count(*) FROM kept WHERE NOT list_contains(names, feature))::INT AS n_absent,
        (list_unique(names) - (SELECT count(*) FROM places WHERE file_name = h.file_name))::INT
            AS n_extra,
        (SELECT count(*) FROM body WHERE file_name = h.file_name) AS n_records,
        (SELECT count(*) FROM body WHERE file_name = h.file_name AND surplus > 0) AS n_rejected,
        (SELECT count(*) FROM body WHERE file_name = h.file_name AND surplus < 0) AS n_short,
        (SELECT count(place) FROM readings WHERE file_name = h.file_name AND reading IS NULL)
            AS n_defaulted
    FROM headers AS h
"""
