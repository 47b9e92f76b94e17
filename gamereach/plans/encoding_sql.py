"""DuckDB reference SQL for the exact queries in :mod:`gamereach.plans.encoding`."""

from gamereach.catalog import GAMES
from gamereach.plans.shared_sql import (
    LABELLED_CTE,
    UNPIVOT_LISTS,
    LIST_PREFIX_EXPR,
    parse_date_sql,
    parse_full_date_sql,
    preparation_ctes,
    null_if_nan,
    string_list_literal,
    tokens,
)


def _select_measures(template: str) -> str:
    return ", ".join(
        template.format(x=f"{null_if_nan(name)}::DOUBLE") + f" AS {name}"
        for name in GAMES.measures
    )


def _fill_with_mode(name: str) -> str:
    return f"""
        coalesce({name}, (
            SELECT {name} FROM dated WHERE {name} IS NOT NULL
            GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)) AS {name}"""


_GAME_TOKENS_CTE = f"""
    held AS (
        SELECT app_id, column_name, unnest({tokens("value")}) AS token
        FROM (SELECT app_id, {UNPIVOT_LISTS} FROM games))"""

_MONTH_DATE_EXPR = parse_date_sql("release_date", r"[A-Za-z]{3} \d{4}", "%b %Y")
_ISO_DATE_EXPR = parse_date_sql("release_date", r"\d{4}-\d\d-\d\d", "%Y-%m-%d")

LABEL_ENCODE = f"""
    WITH {LABELLED_CTE}
    SELECT app_id, estimated_owners, class_code, bucket_no
    FROM games
    LEFT JOIN classes USING (estimated_owners)
    LEFT JOIN owner_buckets ON owners_range = estimated_owners
"""

PARSE_RELEASE_DATES = f"""
    SELECT app_id,
        CASE
            WHEN as_full IS NOT NULL THEN 'full'
            WHEN as_month IS NOT NULL THEN 'month'
            WHEN as_iso IS NOT NULL THEN 'iso'
        END AS date_form,
        coalesce(as_full, as_month, as_iso) AS released_on,
        year(released_on)::INT AS release_date_year,
        month(released_on)::INT AS release_date_month,
        day(released_on)::INT AS release_date_day
    FROM (
        SELECT app_id, {parse_full_date_sql("release_date")} AS as_full, {_MONTH_DATE_EXPR} AS as_month,
            {_ISO_DATE_EXPR} AS as_iso
        FROM games)
"""

IMPUTE_MEDIAN = f"SELECT app_id, {_select_measures('coalesce({x}, median({x}) OVER ())')} FROM games"

IMPUTE_MODE = f"""
    WITH dated AS (SELECT *, {parse_full_date_sql("release_date")} AS released_on FROM games)
    SELECT app_id, {", ".join(map(_fill_with_mode, ["released_on", *GAMES.lists]))} FROM dated
"""

SPLIT_LABELS = f"""
    SELECT app_id,
        {", ".join(f"coalesce(string_split({name}, ','), []) AS {name}" for name in GAMES.lists)}
    FROM games
"""

TOKEN_VOCABULARY = f"""
    WITH {_GAME_TOKENS_CTE}
    SELECT {LIST_PREFIX_EXPR} AS prefix, token,
        (row_number() OVER (PARTITION BY column_name ORDER BY token) - 1)::INT AS token_no,
        prefix || '_' || token AS feature, count(*) AS n_games
    FROM held GROUP BY column_name, token
"""

MULTI_HOT_ENCODE = f"""
    WITH {_GAME_TOKENS_CTE},
    slots AS (
        SELECT app_id,
            dense_rank() OVER (ORDER BY list_position({string_list_literal(GAMES.lists)}, column_name), token) - 1
                AS slot
        FROM held)
    SELECT app_id, (SELECT count(DISTINCT slot) FROM slots)::INT AS n_slots,
        coalesce(list(slot::INT ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_slots
    FROM games LEFT JOIN slots USING (app_id) GROUP BY app_id
"""

LANGUAGE_COUNTS = f"""
    SELECT app_id,
        coalesce(len({tokens("full_audio_languages")}), 0)::INT AS num_audio_languages,
        coalesce(len({tokens("supported_languages")}), 0)::INT AS num_supported_languages
    FROM games
"""

_STANDARDIZE_TEMPLATE = """
    CASE WHEN min({x}) OVER () = max({x}) OVER () THEN {x} - {x}
    ELSE ({x} - avg({x}) OVER ()) / stddev_pop({x}) OVER () END"""

STANDARDIZE_MEASURES = (
    f"SELECT app_id, {_select_measures(_STANDARDIZE_TEMPLATE)} FROM games"
)

ENCODE_CATALOG = f"""
    WITH {preparation_ctes()}
    SELECT app_id, feature, value AS feature_value, class_code
    FROM encoded JOIN labelled USING (app_id) JOIN classes USING (estimated_owners)
"""
