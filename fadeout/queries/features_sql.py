"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`fadeout.queries.features`."""

from fadeout.queries.shared_sql import (
    EVENT_DATE,
    EVENTS_CTE,
    HAS_USER,
    LABELS_CTE,
    LANDED_CTES,
    SPLIT_EXPR,
    unpivot_features_sql,
    latest_value_sql,
    level_changes_sql,
    feature_matrix_sql,
    rounded_mean_sql,
)
from fadeout.schema import FEATURES, MEAN_PAGES

FEATURE_MATRIX = f"WITH {EVENTS_CTE} {feature_matrix_sql('events')}"

FEATURE_FILES = f"""
WITH {LANDED_CTES}, events AS (SELECT * FROM landed WHERE {HAS_USER})
SELECT *, {SPLIT_EXPR} AS split FROM ({feature_matrix_sql("events")})"""

MONTHLY_SNAPSHOTS = f"""
WITH {EVENTS_CTE},
dates AS (SELECT DISTINCT last_day({EVENT_DATE}) + 1 AS as_of FROM events),
known AS (SELECT * FROM dates JOIN events ON {EVENT_DATE} < as_of)
{feature_matrix_sql("known", "as_of, user_id")}"""

REFRESHED_MATRIX = f"""
WITH {LANDED_CTES},
events AS (
    FROM (FROM listen_log UNION ALL (FROM landed EXCEPT FROM listen_log)) WHERE {HAS_USER})
{feature_matrix_sql("events")}"""

SESSION_PAGE_MEANS = f"""
WITH {EVENTS_CTE}
SELECT user_id, page, {rounded_mean_sql("count(*)", "count(DISTINCT [session_id])")} AS mean_per_session
FROM events WHERE page IN {MEAN_PAGES} GROUP BY user_id, page"""

SUBMITTED_PLAN_CHANGES = f"""
WITH {EVENTS_CTE}
SELECT user_id, page, count(*) AS n_events FROM events
WHERE page IN ('Submit Upgrade', 'Submit Downgrade') GROUP BY user_id, page"""

ARTISTS_PER_SESSION = (
    f"SELECT user_id, avg_num_of_artists_per_session FROM ({FEATURE_MATRIX})"
)

LEVEL_CHANGES = f"WITH {EVENTS_CTE} {level_changes_sql('events', 'user_id')}"

USER_GENDER = f"""
WITH {EVENTS_CTE}
SELECT user_id, {latest_value_sql("gender")} AS gender, count(DISTINCT gender) AS n_genders
FROM events GROUP BY user_id"""

TIME_FEATURES = f"""
WITH {EVENTS_CTE},
timed AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap,
        (max(ts) OVER (PARTITION BY user_id) - ts) // 86400000 AS days_ago
    FROM events),
sessions AS (SELECT user_id, max(ts) - min(ts) AS span FROM events GROUP BY user_id, session_id),
spans AS (SELECT user_id, avg(span) / 60000 AS minutes FROM sessions GROUP BY user_id)
SELECT user_id, (max(ts)::DOUBLE - min(registration)) / 86400000 AS tenure_days,
    count(DISTINCT {EVENT_DATE}) AS active_days, max(minutes) AS mean_session_minutes,
    coalesce(max(gap), 0) / 3600000 AS longest_break_hours,
    count(*) FILTER (page = 'NextSong' AND days_ago < 14) AS songs_last_14d,
    count(*) FILTER (page = 'NextSong' AND days_ago BETWEEN 14 AND 27) AS songs_prior_14d
FROM timed JOIN spans USING (user_id) GROUP BY user_id"""

LABEL_COMPARISON = f"""
WITH matrix AS MATERIALIZED ({FEATURE_MATRIX})
SELECT feature, if(churned = 1, 'churner', 'non-churner') AS label, count(*) AS n_users,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value, avg(value) AS mean
FROM ({unpivot_features_sql("matrix")}) GROUP BY feature, label"""

PAGE_STATS_BY_LABEL = f"""
WITH {EVENTS_CTE}, {LABELS_CTE},
visited AS (
    SELECT user_id, page, count(*) AS n, {rounded_mean_sql("count(*)", "count(DISTINCT [session_id])")} AS mean
    FROM events GROUP BY user_id, page),
cells AS (
    SELECT page, statistic, if(churned = 1, 'churner', 'non-churner') AS label, n,
        coalesce(if(statistic = 'event_count', n, mean), 0)::DOUBLE AS value
    FROM labels
    CROSS JOIN (SELECT DISTINCT page FROM events)
    CROSS JOIN (VALUES ('event_count'), ('mean_per_session')) AS statistics(statistic)
    LEFT JOIN visited USING (user_id, page))
SELECT page, statistic, label, count(*) AS n_users, count(n) AS n_with_page,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value, avg(value) AS mean
FROM cells GROUP BY page, statistic, label"""

LABEL_OUTLIERS = f"""
WITH cells AS (
    SELECT *, if(churned = 1, 'churner', 'non-churner') AS label
    FROM ({unpivot_features_sql("churn_train")})),
boxes AS (
    SELECT feature, label, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        round(2.5 * q1 - 1.5 * q3, 9) AS low, round(2.5 * q3 - 1.5 * q1, 9) AS high
    FROM cells GROUP BY feature, label)
SELECT feature, label, min(value) FILTER (value >= low) AS low_whisker,
    max(value) FILTER (value <= high) AS high_whisker,
    count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above
FROM cells JOIN boxes USING (feature, label) GROUP BY feature, label"""

_NUMERIC_COLUMNS = f"(SELECT unnest({['churned', *FEATURES]}) AS name)"
FEATURE_CORRELATIONS = f"""
WITH cells AS (
    {unpivot_features_sql("churn_train")}
    UNION ALL SELECT user_id, churned, 'churned', churned FROM churn_train),
found AS (
    SELECT a.feature AS column_a, b.feature AS column_b, corr(a.value, b.value) AS correlation
    FROM cells AS a JOIN cells AS b ON a.user_id = b.user_id AND a.feature < b.feature
    GROUP BY ALL HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b
    FROM {_NUMERIC_COLUMNS} AS a JOIN {_NUMERIC_COLUMNS} AS b ON a.name < b.name)
SELECT * FROM pairs LEFT JOIN found USING (column_a, column_b)"""

_EVERY_FEATURE = f"(SELECT unnest({list(FEATURES)}) AS feature)"
AUC_BY_FEATURE = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS middle_rank
    FROM ({unpivot_features_sql("churn_train")})),
sums AS (
    SELECT feature, sum(middle_rank) FILTER (churned = 1) AS rank_sum,
        count(*) FILTER (churned = 1) AS n_churners, count(*) FILTER (churned = 0) AS n_non_churners
    FROM {_EVERY_FEATURE} LEFT JOIN ranked USING (feature) GROUP BY feature)
SELECT feature,
    (rank_sum - n_churners * (n_churners + 1) / 2) / nullif(n_churners * n_non_churners, 0) AS auc,
    n_churners, n_non_churners
FROM sums"""

FEATURE_DRIFT = f"""
WITH matrix AS MATERIALIZED ({FEATURE_MATRIX}),
cells AS (
    SELECT *, true AS in_train FROM ({unpivot_features_sql("churn_train")})
    UNION ALL SELECT *, false FROM ({unpivot_features_sql("matrix")})),
shares AS (
    SELECT *,
        count(*) FILTER (in_train) OVER up_to / nullif(count(*) FILTER (in_train) OVER whole, 0)
        - count(*) FILTER (NOT in_train) OVER up_to
            / nullif(count(*) FILTER (NOT in_train) OVER whole, 0) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
SELECT feature, avg(value) FILTER (in_train) AS train_mean,
    avg(value) FILTER (NOT in_train) AS current_mean, max(abs(gap)) AS ks_distance
FROM {_EVERY_FEATURE} LEFT JOIN shares USING (feature) GROUP BY feature"""
