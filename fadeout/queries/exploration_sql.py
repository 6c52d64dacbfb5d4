"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`fadeout.queries.exploration`."""

from fadeout.queries.shared_sql import EVENT_DATE, EVENT_TIME, EVENTS_CTE, union_sql
from fadeout.schema import CATEGORY_COLUMNS

VALUE_COUNTS = f"WITH {EVENTS_CTE} " + union_sql(
    f"""
    SELECT '{column}' AS column_name, {column}::VARCHAR AS value, count(*) AS n_rows
    FROM events WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column in CATEGORY_COLUMNS
)

TOP_VALUES = f"""
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value))::INT AS place,
    value, n_rows
FROM ({VALUE_COUNTS}) QUALIFY place <= 10"""

DISTINCT_VALUE_COUNTS = f"WITH {EVENTS_CTE} " + union_sql(
    f"SELECT '{column}' AS column_name, count(DISTINCT {column}) AS n_values FROM events"
    for column in CATEGORY_COLUMNS
)

USERS_BY_ATTRIBUTE = f"WITH {EVENTS_CTE} " + union_sql(f"""
    SELECT '{column}' AS column_name, {column} AS value, count(DISTINCT user_id) AS n_users
    FROM events GROUP BY {column}""" for column in ("level", "gender"))

TIME_PARTS = f"""
WITH {EVENTS_CTE}
SELECT user_id, session_id, ts, page, {EVENT_TIME} AS event_time,
    replace(strftime(event_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS dt_string,
    year(event_time)::INT AS year, month(event_time)::INT AS month,
    day(event_time)::INT AS day, hour(event_time)::INT AS hour
FROM events"""

SONGS_PER_HOUR = f"""
SELECT hour, count(*) AS n_songs FROM ({TIME_PARTS}) WHERE page = 'NextSong' GROUP BY hour"""

SONGS_PER_MONTH = f"""
SELECT month, count(*) AS n_songs FROM ({TIME_PARTS}) WHERE page = 'NextSong' GROUP BY month"""

MONTHS_COVERED = f"""
SELECT year, month, count(DISTINCT day)::INT AS n_days FROM ({TIME_PARTS}) GROUP BY year, month"""

DAILY_CUMULATIVE_SHARE = f"""
SELECT year, month, day, count(*) AS n_events,
    100 * sum(count(*)) OVER (ORDER BY year, month, day) / sum(count(*)) OVER ()
        AS cumulative_percent
FROM ({TIME_PARTS}) GROUP BY year, month, day"""

ROLLING_ACTIVE_USERS = f"""
WITH {EVENTS_CTE},
active AS (SELECT DISTINCT user_id, {EVENT_DATE} AS active_on FROM events),
calendar AS (
    SELECT unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY))::DATE
        AS event_date
    FROM active)
SELECT event_date,
    count(DISTINCT user_id) FILTER (active_on = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (active_on > event_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM calendar LEFT JOIN active ON active_on BETWEEN event_date - 27 AND event_date
GROUP BY event_date"""
