"""DuckDB reference SQL for :mod:`fadeout.queries.churn`."""

from fadeout.queries.shared_sql import (
    IS_CANCELLATION,
    EVENT_DATE,
    EVENT_WEEK,
    EVENTS_CTE,
    LABELS_CTE,
    SPLIT_EXPR,
    latest_value_sql,
)

CANCELLATION_FLAG_COUNTS = f"""
WITH {EVENTS_CTE}
SELECT ({IS_CANCELLATION})::INT AS user_cancelled, count(*) AS n_events FROM events GROUP BY 1"""

CHURNED_ROWS = f"""
WITH {EVENTS_CTE},
instants AS (SELECT user_id, ts, count(*) FILTER ({IS_CANCELLATION}) AS n FROM events GROUP BY user_id, ts),
marks AS (SELECT *, sum(n) OVER (PARTITION BY user_id ORDER BY ts DESC) AS n_ahead FROM instants)
SELECT user_id, session_id, ts, page, ({IS_CANCELLATION})::INT AS user_cancelled, n_ahead::BIGINT AS churned
FROM events JOIN marks USING (user_id, ts)"""

USER_LABELS = f"WITH {EVENTS_CTE}, {LABELS_CTE} SELECT * FROM labels"

LABEL_CONFLICTS = f"""
SELECT user_id, churned, count(*) AS n_events, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({CHURNED_ROWS}) GROUP BY user_id, churned
WINDOW marks AS (PARTITION BY user_id)
QUALIFY count(*) OVER marks > 1 OR max(churned) OVER marks > 1"""

LABEL_COUNTS = f"""
WITH {EVENTS_CTE}, {LABELS_CTE}
SELECT churned, count(*) AS n_users, count(*) / (SELECT count(*) FROM labels) AS share
FROM labels GROUP BY churned"""

CHURN_KINDS = f"""
WITH {EVENTS_CTE},
firsts AS (
    SELECT user_id, min(ts) FILTER (page = 'Submit Downgrade') AS first_downgrade_ts,
        min(ts) FILTER ({IS_CANCELLATION}) AS first_cancel_ts
    FROM events GROUP BY user_id)
SELECT user_id,
    CASE WHEN coalesce(first_downgrade_ts, first_cancel_ts) IS NULL THEN 'retained'
        WHEN first_cancel_ts IS NULL THEN 'downgraded'
        WHEN first_downgrade_ts <= first_cancel_ts THEN 'downgraded_then_cancelled'
        ELSE 'cancelled' END AS kind,
    first_downgrade_ts, first_cancel_ts
FROM firsts"""

HORIZON_LABELS = f"""
WITH {EVENTS_CTE},
dated AS (SELECT user_id, page, {EVENT_DATE} AS event_date, {EVENT_WEEK} AS monday FROM events),
recent AS (
    SELECT cutoff, user_id, count(*) AS n_recent_events
    FROM (SELECT user_id, monday + unnest([7, 14, 21, 28]) AS cutoff FROM dated)
    WHERE cutoff + 14 <= (SELECT max(event_date) FROM dated) GROUP BY ALL),
cancellations AS (SELECT user_id AS churner, event_date FROM dated WHERE {IS_CANCELLATION})
SELECT *,
    EXISTS (FROM cancellations
        WHERE churner = user_id AND event_date >= cutoff AND event_date < cutoff + 14)::INT
        AS churns_soon
FROM recent
WHERE NOT EXISTS (FROM cancellations WHERE churner = user_id AND event_date < cutoff)"""

SPLIT_USERS = (
    f"WITH {EVENTS_CTE}, {LABELS_CTE} SELECT *, {SPLIT_EXPR} AS split FROM labels"
)

SPLIT_EVENTS = f"""
WITH {EVENTS_CTE}, {LABELS_CTE} SELECT *, {SPLIT_EXPR} AS split FROM events JOIN labels USING (user_id)"""

SPLIT_SUMMARY = f"""
SELECT side AS split, count(user_id) AS n_events, count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) FILTER (churned = 1) AS n_churners,
    count(DISTINCT user_id) FILTER (churned = 0) AS n_non_churners
FROM (VALUES ('train'), ('test'), ('all')) AS sides(side)
LEFT JOIN ({SPLIT_EVENTS}) AS divided ON side IN (divided.split, 'all')
GROUP BY side"""

WEEKLY_CHURN_RATE = f"""
WITH {EVENTS_CTE}
SELECT {EVENT_WEEK} AS week_start, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER ({IS_CANCELLATION}) AS cancelled_users,
    count(DISTINCT user_id) FILTER (page = 'Submit Downgrade') AS downgraded_users,
    cancelled_users / active_users AS churn_rate
FROM events GROUP BY week_start"""

CHURN_RATE_BY_SEGMENT = f"""
WITH {EVENTS_CTE},
latest AS (
    SELECT {latest_value_sql("gender")} AS gender, {latest_value_sql("level")} AS level,
        string_split({latest_value_sql("location")}, ', ') AS places, max({IS_CANCELLATION}) AS churned
    FROM events GROUP BY user_id),
users AS (SELECT *, if(len(places) > 1, places[-1], NULL) AS region FROM latest)
SELECT
    ['gender,level,region', 'gender,level', 'gender,region', 'gender', 'level,region', 'level',
        'region', 'all'][grouping(gender, level, region) + 1] AS grouped_by,
    gender, level, region, count(*) AS n_users, count(*) FILTER (churned) AS n_churners,
    n_churners / n_users AS churn_rate
FROM users GROUP BY CUBE (gender, level, region) HAVING n_users > 0"""

COHORT_RETENTION = f"""
WITH {EVENTS_CTE},
members AS (SELECT user_id, min({EVENT_WEEK}) AS cohort_week FROM events GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY cohort_week)
SELECT cohort_week, (({EVENT_WEEK} - cohort_week) // 7)::INT AS weeks_later, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM events JOIN members USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size"""

SURVIVAL_CURVE = f"""
WITH {EVENTS_CTE},
users AS (
    SELECT min(ts) FILTER ({IS_CANCELLATION}) AS cancelled_ts,
        ((coalesce(cancelled_ts, (SELECT max(ts) FROM events)) - min(ts)) // 86400000)::INT
            AS duration_days
    FROM events GROUP BY user_id),
steps AS (
    SELECT duration_days, (sum(count(*)) OVER (ORDER BY duration_days DESC))::BIGINT AS n_at_risk,
        count(cancelled_ts) AS n_cancelled, count(*) FILTER (cancelled_ts IS NULL) AS n_censored
    FROM users GROUP BY duration_days)
SELECT *, product(1 - n_cancelled / n_at_risk) OVER (ORDER BY duration_days) AS survival
FROM steps"""
