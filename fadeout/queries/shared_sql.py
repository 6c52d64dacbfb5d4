"""SQL fragments shared by the reference queries.

The reference queries are plain DuckDB SQL over views named after the tables. They define the expected
results as simply as possible, without the slicing or salting that the Spark plans use to scale.
"""

from fadeout.schema import COUNT_FEATURES, EVENT_FIELDS, FEATURES, MEAN_FEATURES

# Matches any character without the Unicode White_Space property.
NON_WHITESPACE_PATTERN = r"[^\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
HAS_USER = f"coalesce(regexp_matches(user_id, '{NON_WHITESPACE_PATTERN}'), false)"
IS_CANCELLATION = "page = 'Cancellation Confirmation'"
EVENT_TIME = "make_timestamp(ts * 1000)"
EVENT_DATE = f"CAST({EVENT_TIME} AS DATE)"
EVENT_WEEK = f"CAST(date_trunc('week', {EVENT_TIME}) AS DATE)"

EVENTS_CTE = f"events AS (SELECT * FROM listen_log WHERE {HAS_USER})"
LABELS_CTE = f"labels AS (SELECT user_id, max({IS_CANCELLATION})::BIGINT AS churned FROM events GROUP BY 1)"
SPLIT_EXPR = (
    "if(('0x' || left(md5('10:' || user_id), 8))::BIGINT < 3435973836, 'train', 'test')"
)

# DuckDB's parser accepts trailing commas and NaN/Infinity literals, which are not valid JSON.
_BODY_WITHOUT_STRINGS = r"""regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g')"""
IS_JSON_OBJECT = rf"""CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
    AND NOT regexp_matches({_BODY_WITHOUT_STRINGS}, '(?i),\s*[\]}}]|nan|inf') ELSE false END"""


def _json_field_sql(raw_name: str, dtype: str) -> str:
    return f"TRY_CAST(json_extract_string(object, '$.{raw_name}') AS {dtype})"


def _json_type_check_sql(raw_name: str, dtype: str) -> str:
    allowed_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if dtype == "double" else "")
    actual_type = f"coalesce(json_type(object, '$.{raw_name}'), 'NULL')"
    return f"({actual_type} = 'NULL' OR {actual_type} IN ({allowed_types}) AND {_json_field_sql(raw_name, dtype)} IS NOT NULL)"


_FIELDS = [
    (column, raw_name, dtype.simpleString()) for column, raw_name, dtype in EVENT_FIELDS
]
LOG_COLUMNS = ", ".join(column for column, _, _ in _FIELDS)
LANDED_CTES = f"""
json_parsed AS (
    SELECT file_name, received_at, object IS NOT NULL AS is_object,
        {", ".join(f"{_json_field_sql(raw_name, dtype)} AS {column}" for column, raw_name, dtype in _FIELDS)},
        {" AND ".join(_json_type_check_sql(raw_name, dtype) for _, raw_name, dtype in _FIELDS if dtype != "string")}
            AS numbers_fit
    FROM (SELECT *, if({IS_JSON_OBJECT}, body, NULL) AS object FROM json_lines)),
json_judged AS (
    SELECT *, is_object AND numbers_fit AND ts IS NOT NULL AND page IS NOT NULL AS is_accepted
    FROM json_parsed),
landed AS (SELECT {LOG_COLUMNS} FROM json_judged WHERE is_accepted)"""


def union_sql(statements) -> str:
    """Combine SQL statements with UNION ALL."""
    return "\nUNION ALL\n".join(statements)


def rounded_mean_sql(total: str, count: str) -> str:
    """Build SQL for the ratio of two counts, rounded half up to two decimals, or 0 if ``count`` is 0."""
    return (
        f"coalesce(((1000 * {total}) // nullif({count}, 0) + 5) // 10, 0)::DOUBLE / 100"
    )


def level_changes_sql(source: str, keys: str) -> str:
    """Build a query that counts subscription level changes per key."""
    return f"""
    SELECT {keys}, count(*) FILTER (level <> previous) AS num_times_user_changed_levels
    FROM (
        SELECT *, lag(level) OVER (PARTITION BY {keys} ORDER BY ts, level NULLS FIRST) AS previous
        FROM {source})
    GROUP BY ALL"""


def latest_value_sql(column: str) -> str:
    """Build SQL for a column's latest non-null value, breaking ties by the greatest value."""
    return (
        f"first({column} ORDER BY ts DESC, {column} DESC) FILTER ({column} IS NOT NULL)"
    )


def feature_matrix_sql(source: str, keys: str = "user_id") -> str:
    """Build a query that computes the feature matrix from a table of cleaned events."""
    n_sessions = "count(DISTINCT [session_id])"

    def mean_feature_sql(page: str | None) -> str:
        if page is None:
            return rounded_mean_sql("count(DISTINCT (session_id, artist))", n_sessions)
        page_filter = f"FILTER (page = '{page}')"
        return rounded_mean_sql(
            f"count(*) {page_filter}", f"{n_sessions} {page_filter}"
        )

    def count_feature_sql(page: str | None) -> str:
        return (
            f"count(*) FILTER (page = '{page}')"
            if page
            else "max(num_times_user_changed_levels)"
        )

    return f"""
    SELECT {keys}, max({IS_CANCELLATION})::BIGINT AS churned,
        {", ".join(f"{mean_feature_sql(page)} AS {name}" for name, page in MEAN_FEATURES.items())},
        {", ".join(f"{count_feature_sql(page)} AS {name}" for name, page in COUNT_FEATURES.items())},
        {latest_value_sql("gender")} AS gender
    FROM {source} JOIN ({level_changes_sql(source, keys)}) USING ({keys})
    GROUP BY {keys}"""


def unpivot_features_sql(feature_table: str) -> str:
    """Build a query that unpivots to one row per user and feature, with ``churned``, ``feature`` and ``value``."""
    return union_sql(
        f"SELECT user_id, churned, '{name}' AS feature, {name}::DOUBLE AS value FROM {feature_table}"
        for name in FEATURES
    )
