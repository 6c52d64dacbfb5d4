"""The results of :mod:`fadeout.queries.quality`, stated in DuckDB SQL."""

from fadeout.queries.shared_sql import CANCELS, EVENTS, HAS_USER, VISIBLE, union_sql
from fadeout.schema import EVENT_COLUMNS, MATRIX_COLUMNS, PROFILE_COLUMNS, SONG_COLUMNS


def _type_name(duckdb_type: str) -> str:
    return f"replace(lower({duckdb_type}), 'varchar', 'string')"


def _nulls_in(columns) -> str:
    return "(" + " + ".join(f"({name} IS NULL)::INT" for name in columns) + ")"


def _profile_of(table: str, columns) -> str:
    return union_sql(f"""
        SELECT '{name}' AS column_name, {_type_name(f"typeof(max({name}))")} AS data_type,
            count(*) AS n_rows, count(*) FILTER ({name} IS NULL) AS n_null,
            if(data_type = 'string',
                count(*) FILTER (NOT regexp_matches({name}::VARCHAR, '{VISIBLE}')), NULL) AS n_blank
        FROM {table}""" for name in columns)


LOG_PROFILE = _profile_of("listen_log", EVENT_COLUMNS)

FEATURE_FILE_PROFILES = union_sql(
    f"SELECT '{side}' AS split, * FROM ({_profile_of(f'churn_{side}', MATRIX_COLUMNS)})"
    for side in ("train", "test")
)

NUMERIC_SUMMARY = union_sql(
    f"""
    SELECT '{name}' AS column_name, count(value) AS n_values, avg(value) AS mean,
        stddev_samp(value) AS std_dev, min(value) AS min_value, max(value) AS max_value
    FROM (SELECT {name}::DOUBLE AS value FROM listen_log)"""
    for name in ("session_id", "ts", "registration", "length", "status")
)

COLUMN_TYPE_COUNTS = union_sql(
    f"""
    SELECT '{table}' AS table_name, {_type_name("column_type")} AS data_type,
        count(*)::INT AS n_columns,
        string_agg(column_name, ' | ' ORDER BY column_name) AS column_names
    FROM (DESCRIBE {table}) GROUP BY column_type"""
    for table in ("listen_log", "churn_train", "churn_test")
)

PAGE_NULL_PATTERNS = union_sql(f"""
    SELECT page, '{name}' AS column_name, count(*) AS n_rows,
        count(*) FILTER ({name} IS NULL) AS n_null,
        if(n_null = 0, 'never', if(n_null = n_rows, 'always', 'sometimes')) AS pattern
    FROM listen_log GROUP BY page""" for name in SONG_COLUMNS + PROFILE_COLUMNS)

_BROKEN_WHERE = {
    "song_incomplete": f"page = 'NextSong' AND {_nulls_in(SONG_COLUMNS)} > 0",
    "song_on_other_page": f"page <> 'NextSong' AND {_nulls_in(SONG_COLUMNS)} < 3",
    "profile_incomplete": f"{HAS_USER} AND {_nulls_in(PROFILE_COLUMNS)} > 0",
    "profile_without_user": f"NOT {HAS_USER} AND {_nulls_in(PROFILE_COLUMNS)} < 6",
    "before_registration": "ts < registration",
    "after_cancellation": f"""{HAS_USER} AND ts > (
        SELECT min(ts) FROM listen_log WHERE {CANCELS} AND user_id = event.user_id)""",
}
RULE_VIOLATIONS = union_sql(
    [
        *(
            f"SELECT '{rule}' AS rule, count(*) AS n_rows FROM listen_log AS event WHERE {broken}"
            for rule, broken in _BROKEN_WHERE.items()
        ),
        """SELECT 'repeated_row', count(*)
        FROM (SELECT * FROM listen_log EXCEPT ALL SELECT DISTINCT * FROM listen_log)""",
    ]
)

BLANK_USER_PREVIEW = f"""
SELECT user_id, session_id, ts, page, auth, level FROM listen_log
WHERE user_id IS NOT NULL AND NOT {HAS_USER}
ORDER BY ts, session_id NULLS FIRST, page, auth NULLS FIRST, level NULLS FIRST, user_id
LIMIT 10"""

CLEAN_EVENTS = f"WITH {EVENTS} SELECT * FROM events"

FEATURE_FILE_CHECKS = union_sql(f"""
    SELECT '{side}' AS split, (SELECT count(*) FROM (DESCRIBE churn_{side}))::INT AS n_columns,
        count(*) AS n_rows,
        count(*) FILTER (churned = 1) AS n_churners,
        count(*) FILTER (churned = 0) AS n_non_churners,
        coalesce(sum({_nulls_in(MATRIX_COLUMNS)}), 0)::BIGINT AS n_null_cells,
        count(*) FILTER (NOT coalesce(gender IN (SELECT gender FROM churn_train), false))
            AS n_unusable,
        (SELECT count(DISTINCT user_id) FROM churn_train JOIN churn_test USING (user_id))
            AS n_shared_users
    FROM churn_{side}""" for side in ("train", "test"))
