"""SQL expressions and common table expressions (CTEs) shared by the DuckDB queries."""

from __future__ import annotations

from collections.abc import Iterable

from gamereach.catalog import GAMES, LIST_PREFIXES


def string_list_literal(values: Iterable[str]) -> str:
    """Build a SQL list literal of strings. Values are not escaped and must not contain quotes."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def null_if_nan(column: str) -> str:
    """Build an expression that replaces NaN with null in a catalog column."""
    return (
        f"if(isnan({column}), NULL, {column})"
        if GAMES.columns[column] == "double"
        else column
    )


def unpivot_sql(columns: Iterable[str], name_col: str, template: str = "{}") -> str:
    """Build select expressions that unpivot catalog columns into ``name_col`` and ``value``."""
    columns = list(columns)
    values = ", ".join(template.format(null_if_nan(column)) for column in columns)
    return f"unnest({string_list_literal(columns)}) AS {name_col}, unnest([{values}]) AS value"


def strip(text: str) -> str:
    whitespace = r"[\t-\r\x{85}\pZ]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def tokens(text: str) -> str:
    return f"list_distinct(list_transform(string_split({text}, ','), lambda p: {strip('p')}))"


def parse_date_sql(text: str, regex: str, date_format: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({text}, '{regex}') AND {text} NOT LIKE '%0000%'
        THEN try_strptime({text}, '{date_format}')::DATE END"""


def parse_full_date_sql(text: str) -> str:
    return parse_date_sql(text, r"[A-Za-z]{3} \d{1,2}, \d{4}", "%b %d, %Y")


def numeral(text: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast({text} AS DOUBLE))
        THEN try_cast({text} AS DOUBLE) END"""


def boolean(text: str) -> str:
    return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def parse_feature_value_sql(text: str) -> str:
    return f"coalesce({numeral(text)}, ({boolean(text)})::INT)"


def _incomplete_beta(x: str, a: str, b: str) -> str:
    """Build an expression for the regularized incomplete beta function.

    Uses continued fraction 26.5.8 of Abramowitz and Stegun, evaluated by backward recurrence.
    """
    term = f"""
        CASE WHEN j % 2 = 0 THEN j / 2 * ({b} - j / 2)
        ELSE -({a} + (j - 1) / 2) * ({a} + {b} + (j - 1) / 2) END
        * {x} / (({a} + j - 1) * ({a} + j))"""
    return f"""
        exp({a} * ln({x}) + {b} * ln(1 - {x}) + lgamma({a} + {b}) - lgamma({a}) - lgamma({b}))
        / {a} / list_reduce(range(800, 0, -1)::DOUBLE[], lambda rest, j: 1 + {term} / rest)"""


def _flush_to_zero(p_value: str) -> str:
    return f"list_transform([{p_value}], lambda p: CASE WHEN p < 1e-300 THEN 0 ELSE p END)[1]"


_BETA_X = "(df_within / (df_within + df_between * f_value))"
_A, _B = "(df_within / 2)", "(df_between / 2)"

F_P_VALUE = _flush_to_zero(f"""
    CASE
        WHEN f_value IS NULL THEN NULL
        WHEN {_BETA_X} = 0 THEN 0
        WHEN {_BETA_X} = 1 THEN 1
        WHEN {_BETA_X} < ({_A} + 1) / ({_A} + {_B} + 2) THEN {_incomplete_beta(_BETA_X, _A, _B)}
        ELSE 1 - {_incomplete_beta(f"(1 - {_BETA_X})", _B, _A)}
    END""")

# Uses series 6.5.29 and continued fraction 6.5.31 of Abramowitz and Stegun.
CHI_SQUARE_P_VALUE = _flush_to_zero("""
    CASE
        WHEN dof = 0 OR chi2 = 0 THEN 1
        WHEN chi2 < dof + 2 THEN 1 - list_sum(list_transform(
            range(2000),
            lambda j: exp((dof / 2 + j) * ln(chi2 / 2) - chi2 / 2 - lgamma(dof / 2 + j + 1))))
        ELSE exp(dof / 2 * ln(chi2 / 2) - chi2 / 2 - lgamma(dof / 2)) / list_reduce(
            range(2000, 0, -1)::DOUBLE[],
            lambda rest, j: (chi2 - dof) / 2 + 2 * j - 1 - j * (j - dof / 2) / rest)
    END""")


def anova_sql(table: str, group_cols: str, label_col: str = "estimated_owners") -> str:
    """Build a query for the one-way ANOVA of ``value`` per group, from unaggregated rows."""
    return f"""
        SELECT *, {F_P_VALUE} AS p_value
        FROM (
            SELECT {group_cols}, count(value) AS n_values, avg(value) AS mean_value,
                CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) END AS deviation,
                count(DISTINCT {label_col}) FILTER (value IS NOT NULL) AS n_classes,
                n_classes - 1 AS df_between, n_values - n_classes AS df_within,
                CASE
                    WHEN df_between < 1 OR df_within < 1 OR min(value) = max(value) THEN NULL
                    WHEN bool_and(value = class_low) THEN 'Infinity'::DOUBLE
                    ELSE sum(pow(class_mean - mean, 2)) FILTER (value IS NOT NULL) / df_between
                        / (sum(pow(value - class_mean, 2)) / df_within)
                END AS f_value
            FROM (
                SELECT *, avg(value) OVER (PARTITION BY {group_cols}) AS mean,
                    avg(value) OVER (PARTITION BY {group_cols}, {label_col}) AS class_mean,
                    min(value) OVER (PARTITION BY {group_cols}, {label_col}) AS class_low
                FROM {table})
            GROUP BY {group_cols})"""


UNPIVOT_MEASURES = unpivot_sql(GAMES.measures, "measure", "{}::DOUBLE")
ALL_MEASURES = f"(SELECT unnest({string_list_literal(GAMES.measures)}) AS measure)"
UNPIVOT_LISTS = unpivot_sql(GAMES.lists, "column_name")
LIST_PREFIX_EXPR = f"{string_list_literal(LIST_PREFIXES.values())}[list_position({string_list_literal(LIST_PREFIXES)}, column_name)]"

# Defines ``labelled`` (games with a target) and ``classes`` (the label encoding).
LABELLED_CTE = """
    labelled AS (SELECT * FROM games WHERE estimated_owners IS NOT NULL),
    classes AS (
        SELECT estimated_owners,
            (row_number() OVER (ORDER BY estimated_owners) - 1)::INT AS class_code
        FROM labelled GROUP BY estimated_owners)"""

# Defines ``sides`` (the train/test split) and ``folds`` (the cross-validation folds).
SPLIT_CTE = """
    sides AS (
        SELECT app_id, row_number() OVER (ORDER BY md5('42:' || app_id), app_id) - 1 AS shuffle_no,
            CASE WHEN shuffle_no * 5 < count(*) OVER () THEN 'test' ELSE 'train' END AS split_name
        FROM labelled),
    folds AS (
        SELECT app_id, row_number() OVER (ORDER BY shuffle_no) - 1 AS train_no,
            (ntile(5) OVER (ORDER BY shuffle_no) - 1)::INT AS fold_no
        FROM sides WHERE split_name = 'train')"""

LATEST_CRAWLS_CTE = """
    latest AS (
        SELECT * FROM game_updates
        QUALIFY 1 = row_number() OVER (
            PARTITION BY app_id ORDER BY crawled_at DESC, update_id DESC))"""

# Deduplicates requests and keeps the last raw value of each feature in each payload.
REQUEST_FIELDS_CTE = """
    requests AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
    given AS (
        SELECT request_id, item.feature, item.raw_value AS text
        FROM (
            SELECT request_id, unnest(payload) AS item, generate_subscripts(payload, 1) AS place
            FROM requests)
        QUALIFY place = max(place) OVER (PARTITION BY request_id, item.feature))"""

# Imputation values (medians and modes), fitted on a table named ``fitting``.
FILL_VALUES_CTE = f"""
    dense AS (
        SELECT column_name
        FROM (SELECT {unpivot_sql(GAMES.inputs, "column_name", "{} IS NULL")} FROM fitting)
        GROUP BY column_name HAVING 2 * count(*) FILTER (value) <= count(*)),
    medians AS (
        SELECT measure, median(value) AS fill FROM (SELECT {UNPIVOT_MEASURES} FROM fitting)
        WHERE measure IN (FROM dense) GROUP BY measure),
    modes AS (
        SELECT DISTINCT ON (column_name) column_name, value AS fill
        FROM (SELECT {UNPIVOT_LISTS} FROM fitting)
        WHERE value IS NOT NULL AND column_name IN (FROM dense)
        GROUP BY column_name, value ORDER BY count(*) DESC, value),
    usual_date AS (
        SELECT {parse_full_date_sql("release_date")} AS fill FROM fitting
        WHERE fill IS NOT NULL AND 'release_date' IN (FROM dense)
        GROUP BY fill ORDER BY count(*) DESC, fill LIMIT 1)"""


def encode_features_sql(table: str) -> str:
    """Build a query for a table's unscaled features, imputed using ``FILL_VALUES_CTE``.

    The ``place`` column gives the feature order.
    """
    column_order = string_list_literal(GAMES.columns)
    imputed_lists = f"""(
        SELECT app_id, column_name, {tokens("coalesce(value, fill)")} AS held
        FROM (SELECT app_id, {UNPIVOT_LISTS} FROM {table}) JOIN modes USING (column_name))"""
    list_sort_key = (
        f"100 + list_position({string_list_literal(GAMES.lists)}, column_name)"
    )
    counted_cols = string_list_literal(GAMES.counted_lists)
    count_names = string_list_literal(GAMES.counted_lists.values())
    return f"""
        SELECT app_id, measure AS feature, coalesce(value, fill) AS value, 'numeric' AS kind,
            measure AS source_column, list_position({column_order}, measure) AS place
        FROM (SELECT app_id, {UNPIVOT_MEASURES} FROM {table}) JOIN medians USING (measure)
        UNION ALL
        SELECT app_id, flag, value, 'flag', flag, list_position({column_order}, flag)
        FROM (SELECT app_id, {unpivot_sql(GAMES.flags, "flag", "{}::INT")} FROM {table})
        UNION ALL
        SELECT app_id, {LIST_PREFIX_EXPR} || '_' || unnest(held), 1, 'indicator', column_name, {list_sort_key}
        FROM {imputed_lists} WHERE NOT list_contains({counted_cols}, column_name)
        UNION ALL
        SELECT app_id, {count_names}[list_position({counted_cols}, column_name)], len(held), 'numeric',
            column_name, {list_sort_key}
        FROM {imputed_lists} WHERE list_contains({counted_cols}, column_name)
        UNION ALL
        SELECT app_id, 'release_date_' || unnest(['year', 'month', 'day']),
            unnest([year(released), month(released), day(released)]), 'date_part', 'release_date',
            unnest([201, 202, 203])
        FROM (
            SELECT app_id, coalesce({parse_full_date_sql("release_date")}, (FROM usual_date)) AS released
            FROM {table})
        WHERE EXISTS (FROM usual_date)"""


def feature_test_ctes(games_table: str) -> str:
    """Build the ``f_tests`` and ``chi_tests`` CTEs for ``encoded``, limited to ``games_table``.

    The table must have ``app_id``, ``estimated_owners`` and ``trial``. Tests run per trial.
    """
    return f"""
    tested AS (SELECT * FROM encoded JOIN {games_table} USING (app_id)),
    f_tests AS ({anova_sql("(FROM tested WHERE kind = 'numeric')", "trial, feature")}),
    class_sizes AS (SELECT trial, estimated_owners, count(*) AS in_class FROM {games_table} GROUP BY ALL),
    listed_cells AS (
        SELECT trial, feature, value, estimated_owners, count(*) AS n FROM tested
        WHERE kind != 'numeric' GROUP BY ALL),
    cells AS (
        FROM listed_cells
        UNION ALL
        SELECT trial, feature, 0, estimated_owners, in_class - coalesce(n, 0)
        FROM (
            SELECT *, unnest((SELECT list(DISTINCT feature) FROM encoded WHERE kind = 'indicator'))
                AS feature
            FROM class_sizes)
        LEFT JOIN listed_cells USING (trial, feature, estimated_owners)),
    full_tables AS (
        SELECT trial, feature, value, estimated_owners, coalesce(n, 0) AS observed,
            in_value * in_class / sum(n) OVER (PARTITION BY trial, feature) AS expected
        FROM (
            SELECT trial, feature, value, sum(n) AS in_value FROM cells
            GROUP BY ALL HAVING in_value > 0)
        JOIN class_sizes USING (trial)
        LEFT JOIN cells USING (trial, feature, value, estimated_owners)),
    chi_tests AS (
        SELECT *, {CHI_SQUARE_P_VALUE} AS p_value
        FROM (
            SELECT trial, feature,
                (count(DISTINCT value) - 1) * (count(DISTINCT estimated_owners) - 1) AS dof,
                CASE dof
                    WHEN 0 THEN 0
                    WHEN 1 THEN sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected)
                    ELSE sum(pow(observed - expected, 2) / expected)
                END AS chi2
            FROM full_tables GROUP BY trial, feature)),
    p_values AS (
        SELECT trial, feature, p_value FROM f_tests
        UNION ALL SELECT trial, feature, p_value FROM chi_tests)"""


def preparation_ctes(fit_query: str = "FROM labelled") -> str:
    """Build the preprocessing CTEs up to ``candidates`` and ``kept``, fitted on ``fit_query``."""
    return f"""
    {LABELLED_CTE}, {SPLIT_CTE},
    fitting AS ({fit_query}),
    {FILL_VALUES_CTE},
    encoded AS ({encode_features_sql("fitting")}),
    {feature_test_ctes("(SELECT 0 AS trial, app_id, estimated_owners FROM fitting)")},
    candidates AS (
        SELECT feature, kind, source_column, place, p_value, coalesce(p_value < 0.05, false) AS kept
        FROM (SELECT DISTINCT feature, kind, source_column, place FROM encoded)
        JOIN p_values USING (feature)),
    kept AS (
        SELECT feature, kind, (row_number() OVER (ORDER BY place, feature) - 1)::INT AS feature_no,
            coalesce(mean_value, 0) AS centre, coalesce(deviation, 1) AS unit
        FROM candidates LEFT JOIN f_tests USING (feature) WHERE candidates.kept)"""
