"""DuckDB SQL equivalents of the queries in :mod:`gamereach.plans.monitoring`."""

from gamereach.plans.shared_sql import (
    ALL_MEASURES,
    UNPIVOT_LISTS,
    UNPIVOT_MEASURES,
    anova_sql,
    tokens,
)

KNOWN_TOKENS_CTE = f"""
    known AS (
        SELECT DISTINCT column_name, unnest({tokens("value")}) AS token
        FROM (SELECT {UNPIVOT_LISTS} FROM games WHERE estimated_owners IS NOT NULL))"""

UNSEEN_TOKENS = f"""
    WITH {KNOWN_TOKENS_CTE}
    SELECT column_name, token, count(*) AS n_games,
        count(*) / (SELECT count(*) FROM new_games) AS game_share
    FROM (
        SELECT column_name, unnest({tokens("value")}) AS token
        FROM (SELECT {UNPIVOT_LISTS} FROM new_games))
    ANTI JOIN known USING (column_name, token)
    GROUP BY column_name, token
"""

FEATURE_DRIFT = f"""
    WITH sides AS (
        SELECT false AS is_new, {UNPIVOT_MEASURES} FROM games
        UNION ALL SELECT true, {UNPIVOT_MEASURES} FROM new_games),
    compared AS (
        SELECT measure,
            avg((value IS NULL)::INT) FILTER (NOT is_new) AS base_missing,
            avg((value IS NULL)::INT) FILTER (is_new) AS new_missing,
            avg(value) FILTER (NOT is_new) AS base_mean,
            avg(value) FILTER (is_new) AS new_mean,
            (new_mean - base_mean) / coalesce(nullif(stddev_pop(value) FILTER (NOT is_new), 0), 1)
                AS mean_shift
        FROM {ALL_MEASURES} LEFT JOIN sides USING (measure) GROUP BY measure)
    SELECT compared.*, f_value, p_value, coalesce(p_value < 0.05, false) AS drifted
    FROM compared LEFT JOIN ({anova_sql("sides", "measure", "is_new")}) USING (measure)
"""

REQUEST_OUTCOMES = """
    SELECT request_id, requests.app_id, requested_at, update_id, crawled_at, estimated_owners
    FROM (SELECT DISTINCT request_id, app_id, requested_at FROM score_requests) AS requests
    ASOF LEFT JOIN (
        SELECT DISTINCT ON (app_id, crawled_at) * FROM game_updates
        WHERE estimated_owners IS NOT NULL ORDER BY update_id DESC
    ) AS crawls ON requests.app_id = crawls.app_id AND requested_at < crawled_at
"""
