"""DuckDB reference SQL for the final output tables of :mod:`fadeout.queries.streams`."""

from fadeout.queries.shared_sql import (
    IS_CANCELLATION,
    EVENT_TIME,
    EVENTS_CTE,
    HAS_USER,
    LANDED_CTES,
    latest_value_sql,
)

DISTINCT_CLEAN_EVENTS = (
    f"WITH {LANDED_CTES} SELECT DISTINCT * FROM landed WHERE {HAS_USER}"
)

HOURLY_ACTIVITY = f"""
WITH {EVENTS_CTE}
SELECT date_trunc('hour', {EVENT_TIME}) AS hour_start, level, count(*) AS n_events,
    count(*) FILTER (page = 'NextSong') AS n_songs,
    count(*) FILTER (page = 'Roll Advert') AS n_adverts,
    count(*) FILTER (page = 'Error') AS n_errors,
    count(*) FILTER ({IS_CANCELLATION}) AS n_cancellations
FROM events GROUP BY hour_start, level"""

USER_STATE = f"""
WITH {EVENTS_CTE}
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
    {latest_value_sql("level")} AS level, min(ts) FILTER ({IS_CANCELLATION}) AS cancelled_ts,
    max({IS_CANCELLATION})::BIGINT AS churned
FROM events GROUP BY user_id"""

VISITS = f"""
WITH {EVENTS_CTE},
gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM events),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no
    FROM gaps)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events,
    count(*) FILTER (page = 'NextSong') AS n_songs
FROM numbered GROUP BY user_id, visit_no"""
