"""DuckDB SQL equivalents of the queries in :mod:`gamereach.plans.selection`."""

from gamereach.plans.shared_sql import (
    CHI_SQUARE_P_VALUE,
    FILL_VALUES_CTE,
    LABELLED_CTE,
    UNPIVOT_MEASURES,
    SPLIT_CTE,
    feature_test_ctes,
    encode_features_sql,
    anova_sql,
    parse_full_date_sql,
    preparation_ctes,
    tokens,
)

_GAMES_WITH_BUCKETS_CTE = f"""
    in_buckets AS (
        SELECT bucket_no, coalesce({tokens("tags")}, []) AS held
        FROM games JOIN owner_buckets ON owners_range = estimated_owners)"""

CONTINGENCY_TABLES = f"""
    WITH {LABELLED_CTE},
    cells AS (
        SELECT feature, feature_value, estimated_owners, count(*) AS n
        FROM (
            SELECT estimated_owners,
                unnest(['windows', 'mac', 'linux', 'release_date_year', 'release_date_month',
                    'release_date_day']) AS feature,
                unnest([windows::INT, mac::INT, linux::INT, year(released), month(released),
                    day(released)])::INT AS feature_value
            FROM (SELECT *, {parse_full_date_sql("release_date")} AS released FROM labelled))
        WHERE feature_value IS NOT NULL GROUP BY ALL)
    SELECT feature, feature_value, estimated_owners, coalesce(n, 0) AS n_games,
        sum(n) OVER (PARTITION BY feature, feature_value)
            * sum(n) OVER (PARTITION BY feature, estimated_owners)
            / sum(n) OVER (PARTITION BY feature) AS expected_games
    FROM (SELECT DISTINCT feature, feature_value FROM cells)
    JOIN (SELECT DISTINCT feature, estimated_owners FROM cells) USING (feature)
    LEFT JOIN cells USING (feature, feature_value, estimated_owners)
"""

ANOVA_F_TEST = f"""
    WITH {preparation_ctes()}
    SELECT feature, f_value, p_value, df_between, df_within,
        coalesce(p_value < 0.05, false) AS kept,
        row_number() OVER (ORDER BY f_value DESC NULLS LAST, feature)::INT AS report_rank
    FROM f_tests
"""

CHI_SQUARE_TEST = f"""
    WITH {preparation_ctes()}
    SELECT feature, chi2, dof, p_value, p_value < 0.05 AS kept FROM chi_tests
"""

SELECT_FEATURES = f"""
    WITH {preparation_ctes()}
    SELECT feature, kind, source_column, p_value, candidates.kept, feature_no
    FROM candidates LEFT JOIN kept USING (feature, kind)
"""

SELECTION_STABILITY = f"""
    WITH {LABELLED_CTE}, {SPLIT_CTE},
    fitting AS (FROM labelled),
    {FILL_VALUES_CTE},
    encoded AS ({encode_features_sql("labelled")}),
    trials AS (
        SELECT trial, app_id, estimated_owners
        FROM (SELECT *, unnest(range(5)) AS trial FROM folds) JOIN labelled USING (app_id)
        WHERE trial != fold_no),
    {feature_test_ctes("trials")}
    SELECT feature, (count(*) FILTER (p_value < 0.05))::INT AS n_rounds_kept,
        min(p_value) AS min_p_value, max(p_value) AS max_p_value
    FROM p_values GROUP BY feature
"""

CHI_SQUARE_TWO_CLASS = f"""
    WITH {_GAMES_WITH_BUCKETS_CTE},
    tables AS (
        SELECT token, count(*) FILTER (bucket_no >= 1) AS n_hits,
            count(*) FILTER (bucket_no < 1) AS n_others,
            count(*)::DOUBLE AS holders,
            (SELECT count(*) FROM in_buckets WHERE bucket_no >= 1)::DOUBLE AS hits,
            (SELECT count(*) FROM in_buckets)::DOUBLE AS n
        FROM (SELECT bucket_no, unnest(held) AS token FROM in_buckets) GROUP BY token),
    statistics AS (
        SELECT *, 1 AS dof,
            coalesce(
                n * pow(greatest(abs(n_hits * n - holders * hits) - n / 2, 0), 2)
                    / nullif(holders * (n - holders) * hits * (n - hits), 0),
                0) AS chi2
        FROM tables)
    SELECT *, p_value < 0.05 AS kept
    FROM (SELECT token, n_hits, n_others, chi2, {CHI_SQUARE_P_VALUE} AS p_value FROM statistics)
"""

ANOVA_BY_GENRE = f"""
    WITH {LABELLED_CTE},
    by_genre AS (
        SELECT genre, estimated_owners, {UNPIVOT_MEASURES}
        FROM (SELECT *, unnest({tokens("genres")}) AS genre FROM labelled))
    SELECT genre, measure, n_values AS n_games, n_classes::INT AS n_classes, f_value, p_value
    FROM ({anova_sql("by_genre", "genre, measure")})
"""


def _tree_level_ctes(depth: int) -> str:
    """Build CTEs that find each node's best split at ``depth`` and assign games to child nodes."""
    return f"""
    totals_{depth} AS (
        SELECT node_no, count(*) AS n, sum(bucket_no) AS total FROM level_{depth} GROUP BY node_no),
    splits_{depth} AS (
        SELECT DISTINCT ON (node_no) node_no, tag AS split_tag,
            pow(sum_with * n - total * n_with, 2) / (n::DOUBLE * n_with * (n - n_with)) AS gain
        FROM (
            SELECT node_no, tag, count(*) AS n_with, sum(bucket_no) AS sum_with
            FROM (SELECT *, unnest(held) AS tag FROM level_{depth}) GROUP BY node_no, tag)
        JOIN totals_{depth} USING (node_no)
        WHERE {depth} < 4 AND n_with >= 20 AND n - n_with >= 20 AND gain > 0
        ORDER BY gain DESC, tag),
    nodes_{depth} AS (
        SELECT node_no::INT AS node_no, {depth} AS node_depth, n AS n_games,
            total / n AS mean_bucket_no, split_tag, gain
        FROM totals_{depth} LEFT JOIN splits_{depth} USING (node_no)),
    level_{depth + 1} AS (
        SELECT bucket_no, held, 2 * node_no + list_contains(held, split_tag)::INT AS node_no
        FROM level_{depth} JOIN splits_{depth} USING (node_no))"""


TAG_TREE_SEGMENTS = f"""
    WITH {_GAMES_WITH_BUCKETS_CTE},
    level_0 AS (SELECT *, 1 AS node_no FROM in_buckets),
    {", ".join(_tree_level_ctes(depth) for depth in range(5))}
    {" UNION ALL ".join(f"SELECT * FROM nodes_{depth}" for depth in range(5))}
"""
