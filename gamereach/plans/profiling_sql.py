"""DuckDB SQL equivalents of the exact queries in :mod:`gamereach.plans.profiling`."""

from gamereach.catalog import GAMES
from gamereach.plans.shared_sql import (
    ALL_MEASURES,
    UNPIVOT_MEASURES,
    null_if_nan,
    string_list_literal,
)

PREVIEW_ROWS = f"SELECT app_id, {', '.join(GAMES.model_columns)} FROM games ORDER BY app_id LIMIT 5"

TABLE_OVERVIEW = f"""
    SELECT *, n_rows - n_present AS n_missing
    FROM (
        SELECT unnest({string_list_literal(GAMES.columns)}) AS column_name,
            unnest(range({len(GAMES.columns)}))::INT AS column_no,
            unnest({string_list_literal(GAMES.columns.values())}) AS data_type,
            count(*) AS n_rows,
            unnest([{", ".join(f"count({null_if_nan(name)})" for name in GAMES.columns)}]) AS n_present
        FROM games)
"""

NULL_PROFILE = f"""
    SELECT column_name, n_missing AS missing_count,
        round_even(n_missing / nullif(n_rows, 0) * 100 * 100, 0) / 100 AS missing_pct,
        row_number() OVER (ORDER BY missing_pct DESC, column_name)::INT AS report_rank
    FROM ({TABLE_OVERVIEW}) WHERE list_contains({string_list_literal(GAMES.model_columns)}, column_name)
"""

NUMERIC_SUMMARY = f"""
    SELECT measure, count(value) AS n_values, avg(value) AS mean_value,
        stddev_samp(value) AS sample_std, min(value) AS min_value,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median_value,
        quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM {ALL_MEASURES} LEFT JOIN (SELECT {UNPIVOT_MEASURES} FROM games) USING (measure)
    GROUP BY measure
"""

CLASS_MEASURE_PROFILE = f"""
    SELECT estimated_owners, measure, count(*) AS n_games, count(*) - count(value) AS n_missing,
        avg(value) AS mean_value, var_pop(value) AS population_variance,
        median(value) AS median_value
    FROM (SELECT estimated_owners, {UNPIVOT_MEASURES} FROM games WHERE estimated_owners IS NOT NULL)
    GROUP BY estimated_owners, measure
"""
