"""DuckDB SQL equivalents of the final results of :mod:`gamereach.plans.streams`."""

from gamereach.catalog import GAMES
from gamereach.plans.ingest_sql import UPSERTED_CATALOG, PARSED_RECORDS_CTE
from gamereach.plans.monitoring_sql import KNOWN_TOKENS_CTE
from gamereach.plans.shared_sql import (
    ALL_MEASURES,
    LATEST_CRAWLS_CTE,
    UNPIVOT_MEASURES,
    REQUEST_FIELDS_CTE,
    anova_sql,
    parse_feature_value_sql,
    unpivot_sql,
    string_list_literal,
    tokens,
)

STREAM_INGEST_CATALOG = f"""
    WITH {PARSED_RECORDS_CTE}
    SELECT file_name, count(record_id) AS n_records,
        count(*) FILTER (well_formed AND valid) AS n_accepted,
        count(*) FILTER (NOT well_formed) AS n_malformed,
        count(*) FILTER (well_formed AND NOT valid) AS n_invalid
    FROM (SELECT DISTINCT file_name FROM catalog_csv) LEFT JOIN parsed USING (file_name)
    GROUP BY file_name
"""

STREAM_REFRESH_CATALOG = f"""
    SELECT * EXCLUDE ({", ".join(GAMES.descriptive)}) FROM ({UPSERTED_CATALOG})
"""

STREAM_DAILY_NULL_PROFILE = f"""
    SELECT crawl_day, column_name, count(*) AS n_crawls, count(*) FILTER (value) AS missing_count,
        missing_count / n_crawls AS missing_share, 2 * missing_count > n_crawls AS too_sparse
    FROM (
        SELECT crawled_at::DATE AS crawl_day,
            {unpivot_sql(GAMES.model_columns, "column_name", "{} IS NULL")}
        FROM (SELECT DISTINCT ON (update_id) * FROM game_updates))
    GROUP BY crawl_day, column_name
"""

STREAM_ANOVA = f"""
    WITH {LATEST_CRAWLS_CTE},
    current_values AS (
        SELECT estimated_owners, {UNPIVOT_MEASURES} FROM latest
        WHERE NOT delisted AND estimated_owners IS NOT NULL)
    SELECT measure, coalesce(n_values, 0) AS n_games, coalesce(n_classes, 0)::INT AS n_classes,
        mean_value, deviation AS population_std, f_value
    FROM {ALL_MEASURES} LEFT JOIN ({anova_sql("current_values", "measure")}) USING (measure)
"""

STREAM_NEW_TOKENS = f"""
    WITH {KNOWN_TOKENS_CTE}
    SELECT column_name, token, min(crawled_at) AS first_crawled_at,
        count(DISTINCT update_id) AS n_crawls, count(DISTINCT app_id) AS n_games
    FROM (
        SELECT *, unnest({tokens("value")}) AS token
        FROM (
            SELECT update_id, app_id, crawled_at, {unpivot_sql(GAMES.indicator_lists, "column_name")}
            FROM game_updates))
    ANTI JOIN known USING (column_name, token)
    GROUP BY column_name, token
"""

STREAM_REQUEST_DRIFT = f"""
    WITH {REQUEST_FIELDS_CTE},
    baseline AS (
        SELECT measure AS feature, avg(value) AS centre,
            coalesce(nullif(stddev_pop(value), 0), 1) AS unit
        FROM (SELECT {UNPIVOT_MEASURES} FROM games) GROUP BY measure),
    readings AS (
        SELECT requested_at::DATE AS request_day, feature, given.request_id IS NULL AS absent,
            {parse_feature_value_sql("text")} AS reading
        FROM (SELECT *, unnest({string_list_literal(GAMES.measures)}) AS feature FROM requests)
        LEFT JOIN given USING (request_id, feature))
    SELECT request_day, feature AS measure, count(*) AS n_requests,
        count(*) FILTER (absent) AS n_absent,
        count(*) FILTER (NOT absent AND reading IS NULL) AS n_unreadable,
        avg(coalesce(reading, 0)) AS mean_value, (mean_value - centre) / unit AS mean_shift
    FROM readings LEFT JOIN baseline USING (feature)
    GROUP BY request_day, feature, centre, unit
"""
