"""DuckDB reference SQL for :mod:`fadeout.queries.behaviour`."""

from fadeout.queries.shared_sql import IS_CANCELLATION, EVENTS_CTE, LABELS_CTE

SESSION_SUMMARY = f"""
WITH {EVENTS_CTE}
SELECT user_id, session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events,
    count(*) FILTER (page = 'NextSong') AS n_songs,
    count(*) FILTER (page = 'Roll Advert') AS n_adverts,
    count(DISTINCT artist) FILTER (page = 'NextSong') AS n_artists,
    coalesce(sum(length) FILTER (page = 'NextSong' AND length > 0), 0) AS song_seconds,
    first(page ORDER BY ts DESC, page DESC) AS last_page
FROM events GROUP BY user_id, session_id"""

PLAN_FUNNELS = f"""
WITH {EVENTS_CTE},
funnels(funnel, opening, closing) AS (VALUES
    ('upgrade', 'Upgrade', 'Submit Upgrade'),
    ('downgrade', 'Downgrade', 'Submit Downgrade'),
    ('cancel', 'Cancel', 'Cancellation Confirmation')),
opened AS (
    SELECT funnel, closing, user_id, session_id, min(ts) AS opened_ts
    FROM events JOIN funnels ON page = opening GROUP BY ALL),
outcomes AS (
    SELECT funnel, user_id, EXISTS (
        FROM events WHERE user_id = opened.user_id AND page = closing AND ts >= opened_ts
            AND session_id IS NOT DISTINCT FROM opened.session_id) AS completed
    FROM opened)
SELECT funnel, count(user_id) AS sessions_opened, count(*) FILTER (completed) AS sessions_completed,
    count(DISTINCT user_id) AS users_opened,
    count(DISTINCT user_id) FILTER (completed) AS users_completed,
    sessions_completed / nullif(sessions_opened, 0) AS conversion
FROM funnels LEFT JOIN outcomes USING (funnel) GROUP BY funnel"""

ARTIST_FEEDBACK = f"""
WITH {EVENTS_CTE},
playing AS (
    SELECT page, last_value(if(page = 'NextSong', [artist], NULL) IGNORE NULLS) OVER (
        PARTITION BY user_id, session_id ORDER BY ts, page <> 'NextSong', artist NULLS FIRST
        ROWS UNBOUNDED PRECEDING)[1] AS artist
    FROM events)
SELECT artist, count(*) FILTER (page = 'NextSong') AS n_plays,
    count(*) FILTER (page = 'Thumbs Up') AS n_thumbs_up,
    count(*) FILTER (page = 'Thumbs Down') AS n_thumbs_down,
    count(*) FILTER (page = 'Add to Playlist') AS n_playlist_adds
FROM playing WHERE artist IS NOT NULL GROUP BY artist"""

LEVEL_PERIODS = f"""
WITH {EVENTS_CTE},
marked AS (
    SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts, level)
        AS begins
    FROM events WHERE level IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY ts, level) AS period_no
    FROM marked)
SELECT user_id, period_no, level, min(ts) AS from_ts,
    lead(min(ts)) OVER (PARTITION BY user_id ORDER BY period_no) AS to_ts, count(*) AS n_events
FROM numbered GROUP BY user_id, period_no, level"""

PAGE_TRANSITIONS = f"""
WITH {EVENTS_CTE}, {LABELS_CTE},
moves AS (
    SELECT user_id, page AS from_page,
        lead(page) OVER (PARTITION BY user_id, session_id ORDER BY ts, page) AS to_page
    FROM events)
SELECT churned, from_page, to_page, count(*) AS n_moves,
    count(*) / sum(count(*)) OVER (PARTITION BY churned, from_page) AS share
FROM moves JOIN labels USING (user_id) WHERE to_page IS NOT NULL
GROUP BY churned, from_page, to_page"""

PATHS_BEFORE_CANCELLATION = f"""
WITH {EVENTS_CTE},
churners AS (SELECT user_id, min(ts) AS cancelled_ts FROM events WHERE {IS_CANCELLATION} GROUP BY user_id),
actions AS (SELECT DISTINCT user_id, ts, page FROM events WHERE page NOT IN ('NextSong', 'Cancel')),
paths AS (
    SELECT list(page ORDER BY ts DESC, page DESC) AS pages
    FROM churners LEFT JOIN actions ON churners.user_id = actions.user_id AND ts < cancelled_ts
    GROUP BY churners.user_id)
SELECT pages[3] AS third_last_page, pages[2] AS second_last_page, pages[1] AS last_page,
    count(*) AS n_users
FROM paths GROUP BY ALL"""
