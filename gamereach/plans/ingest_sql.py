"""DuckDB SQL equivalents of the queries in :mod:`gamereach.plans.ingest`."""

from gamereach.catalog import GAMES
from gamereach.functions.csv import MISSING_MARKERS
from gamereach.plans.profiling_sql import TABLE_OVERVIEW
from gamereach.plans.shared_sql import (
    LATEST_CRAWLS_CTE,
    UNPIVOT_LISTS,
    boolean,
    parse_full_date_sql,
    numeral,
    strip,
    string_list_literal,
)

_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'

_TYPE_PARSERS = {
    "bigint": lambda text: (
        rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN try_cast({text} AS BIGINT) END"
    ),
    "double": numeral,
    "boolean": boolean,
    "string": str,
}
_FIELD_EXPRS = {
    name: f"fields[{position}]" for position, name in enumerate(GAMES.columns, start=1)
}
_TYPED_COLUMNS = ", ".join(
    f"{_TYPE_PARSERS[data_type](_FIELD_EXPRS[name])} AS {name}"
    for name, data_type in GAMES.columns.items()
)
_IS_VALID = " AND ".join(
    (
        f"{name} IS NOT NULL"
        if name in (GAMES.key, *GAMES.flags)
        else f"({name} IS NULL) = ({field_expr} IS NULL)"
    )
    for name, field_expr in _FIELD_EXPRS.items()
)

PARSED_RECORDS_CTE = f"""
    split_records AS (
        SELECT record_id, file_name,
            list_transform(
                list_transform(
                    regexp_extract_all(',' || record_text, ',({_FIELD_PATTERN})', 1),
                    lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END),
                lambda f: CASE WHEN NOT list_contains({string_list_literal(MISSING_MARKERS)}, f) THEN f END
            ) AS fields,
            regexp_full_match(',' || record_text, '(?:,(?:{_FIELD_PATTERN}))+') AS well_quoted
        FROM catalog_csv WHERE record_no != 0),
    parsed AS (
        SELECT *, well_quoted AND len(fields) <= {len(GAMES.columns)} AS well_formed,
            {_IS_VALID} AS valid
        FROM (SELECT *, {_TYPED_COLUMNS} FROM split_records))"""

INGEST_CATALOG_CSV = f"""
    WITH {PARSED_RECORDS_CTE}
    SELECT {", ".join(GAMES.columns)}, record_id FROM parsed WHERE well_formed AND valid
    QUALIFY record_id = max(record_id) OVER (PARTITION BY app_id)
"""

INFER_CSV_TYPES = f"""
    WITH {PARSED_RECORDS_CTE},
    kinds AS (
        SELECT column_no,
            CASE
                WHEN text IS NULL THEN 'missing'
                WHEN {_TYPE_PARSERS["bigint"]("text")} IS NOT NULL THEN 'whole'
                WHEN {numeral("text")} IS NOT NULL THEN 'decimal'
                WHEN {boolean("text")} IS NOT NULL THEN 'boolean'
                ELSE 'other'
            END AS kind
        FROM (
            SELECT unnest(range({len(GAMES.columns)})) AS column_no, unnest(fields) AS text
            FROM parsed WHERE well_formed))
    SELECT column_name, column_no::INT AS column_no,
        CASE
            WHEN coalesce(bool_and(kind = 'missing'), true) THEN 'double'
            WHEN bool_and(kind IN ('missing', 'whole')) THEN 'bigint'
            WHEN bool_and(kind IN ('missing', 'whole', 'decimal')) THEN 'double'
            WHEN bool_and(kind IN ('missing', 'boolean')) THEN 'boolean'
            ELSE 'string'
        END AS inferred_type,
        count(*) FILTER (kind = 'missing') AS n_missing,
        count(*) FILTER (kind = 'whole') AS n_whole,
        count(*) FILTER (kind = 'decimal') AS n_decimal,
        count(*) FILTER (kind = 'boolean') AS n_boolean,
        count(*) FILTER (kind = 'other') AS n_other
    FROM (
        SELECT unnest({string_list_literal(GAMES.columns)}) AS column_name,
            unnest(range({len(GAMES.columns)})) AS column_no)
    LEFT JOIN kinds USING (column_no)
    GROUP BY column_name, column_no
"""

VALIDATE_CATALOG = f"""
    WITH lists AS (
        SELECT *, string_split(value, ',') AS pieces,
            list_transform(string_split(value, ','), lambda p: {strip("p")}) AS stripped
        FROM (SELECT app_id, {UNPIVOT_LISTS} FROM games)),
    problems AS (
        SELECT app_id, 'estimated_owners' AS column_name, 'missing_target' AS problem,
            estimated_owners AS raw_value
        FROM games WHERE estimated_owners IS NULL
        UNION ALL
        SELECT app_id, 'estimated_owners', 'unknown_bucket', estimated_owners FROM games
        WHERE estimated_owners NOT IN (SELECT owners_range FROM owner_buckets)
        UNION ALL
        SELECT app_id, 'release_date', 'unreadable_date', release_date FROM games
        WHERE release_date IS NOT NULL AND {parse_full_date_sql("release_date")} IS NULL
        UNION ALL
        SELECT app_id, column_name, 'padded_token', value FROM lists WHERE pieces != stripped
        UNION ALL
        SELECT app_id, column_name, 'empty_token', value FROM lists
        WHERE list_contains(stripped, '')
        UNION ALL
        SELECT app_id, column_name, 'repeated_token', value FROM lists
        WHERE list_unique(stripped) < len(stripped))
    SELECT *, problem = 'missing_target' AS rejected FROM problems
"""

PRUNE_COLUMNS = f"""
    SELECT column_name, column_no, data_type, n_present,
        CASE
            WHEN column_name = 'app_id' THEN 'key'
            WHEN list_contains({string_list_literal(GAMES.descriptive)}, column_name) THEN 'descriptive'
            WHEN column_name = 'estimated_owners' THEN 'target'
            WHEN n_missing > n_present THEN 'too_sparse'
            WHEN data_type IN ('bigint', 'double') THEN 'numeric'
            WHEN data_type = 'boolean' THEN 'flag'
            ELSE 'categorical'
        END AS column_role,
        column_role NOT IN ('descriptive', 'too_sparse') AS kept
    FROM ({TABLE_OVERVIEW})
"""

_MERGED_COLUMNS = ", ".join(
    (
        f"CASE WHEN update_id IS NULL THEN games.{name} ELSE latest.{name} END AS {name}"
        if name in GAMES.model_columns
        else name
    )
    for name in GAMES.columns
)

UPSERTED_CATALOG = f"""
    WITH {LATEST_CRAWLS_CTE}
    SELECT {_MERGED_COLUMNS}, update_id, crawled_at FROM games FULL JOIN latest USING (app_id)
    WHERE delisted IS NOT true
"""

REFRESH_CATALOG = f"SELECT * EXCLUDE (crawled_at) FROM ({UPSERTED_CATALOG})"
