"""Session summaries, funnels, feedback attribution and sessionization into visits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, last, lead, struct, when

from fadeout.functions.aggregates import count_page
from fadeout.functions.frames import aggregate_rows
from fadeout.functions.text import sql_text
from fadeout.functions.times import MINUTE_MS, interval_index
from fadeout.operators.skew import time_bucket_window, with_time_bucket
from fadeout.schema import (
    ADVERT_PAGE,
    CANCEL_PAGE,
    CANCELLATION_PAGE,
    SESSION_KEY,
    SONG_PAGE,
    SUBMIT_DOWNGRADE_PAGE,
    SUBMIT_UPGRADE_PAGE,
)

VISIT_GAP_MS = 30 * MINUTE_MS

# Maps each funnel to its entry page and completion page.
PLAN_FUNNELS = {
    "upgrade": ("Upgrade", SUBMIT_UPGRADE_PAGE),
    "downgrade": ("Downgrade", SUBMIT_DOWNGRADE_PAGE),
    "cancel": (CANCEL_PAGE, CANCELLATION_PAGE),
}

# Pages that record feedback on the current song, keyed by output count column.
FEEDBACK_PAGES = {
    "n_thumbs_up": "Thumbs Up",
    "n_thumbs_down": "Thumbs Down",
    "n_playlist_adds": "Add to Playlist",
}


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's time range, listening time, last page and event, song, advert and artist counts."""
    is_song = f"page = {sql_text(SONG_PAGE)}"
    return (
        events.groupBy(
            *SESSION_KEY, "page", expr(f"if({is_song}, artist, NULL) AS played")
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n"),
            expr(f"sum(if({is_song} AND length > 0, length, 0D)) AS seconds"),
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("first_ts").alias("start_ts"),
            F.max("last_ts").alias("end_ts"),
            F.sum("n").alias("n_events"),
            expr(f"sum(if({is_song}, n, 0)) AS n_songs"),
            expr(f"sum(if(page = {sql_text(ADVERT_PAGE)}, n, 0)) AS n_adverts"),
            count("played").alias("n_artists"),
            F.sum("seconds").alias("song_seconds"),
            expr("max(struct(last_ts, page)).page AS last_page"),
        )
    )


def compute_funnel_conversion(
    events: DataFrame, funnels: Mapping[str, tuple[str, str]] = PLAN_FUNNELS
) -> DataFrame:
    """Count the sessions and users that enter and complete each funnel, with the session conversion rate."""

    def outcome_sql(entry_page: str, completion_page: str) -> str:
        entry_ts = f"min(ts) FILTER (WHERE page = {sql_text(entry_page)})"
        completion_ts = f"max(ts) FILTER (WHERE page = {sql_text(completion_page)})"
        return f"CASE WHEN {completion_ts} >= {entry_ts} THEN 1 WHEN {entry_ts} IS NOT NULL THEN 0 END"

    funnel_indices = range(len(funnels))
    user_counts = (
        events.filter(
            col("page").isin([page for pages in funnels.values() for page in pages])
        )
        .groupBy(*SESSION_KEY)
        .agg(
            *(
                expr(f"{outcome_sql(*pages)} AS outcome_{i}")
                for i, pages in enumerate(funnels.values())
            )
        )
        .groupBy("user_id")
        .agg(
            *(expr(f"count(outcome_{i}) AS opened_{i}") for i in funnel_indices),
            *(
                expr(f"count_if(outcome_{i} = 1) AS completed_{i}")
                for i in funnel_indices
            ),
        )
    )
    row_exprs = (
        {
            "funnel": sql_text(name),
            "sessions_opened": f"coalesce(sum(opened_{i}), 0)",
            "sessions_completed": f"coalesce(sum(completed_{i}), 0)",
            "users_opened": f"count_if(opened_{i} > 0)",
            "users_completed": f"count_if(completed_{i} > 0)",
            "conversion": f"try_divide(sum(completed_{i}), sum(opened_{i}))",
        }
        for i, name in enumerate(funnels)
    )
    return aggregate_rows(user_counts, row_exprs)


def artist_feedback(events: DataFrame) -> DataFrame:
    """Count plays, thumbs up, thumbs down and playlist additions per artist.

    Feedback events do not identify a song, so each is attributed to the session's latest play at or
    before it, with ties broken by the artist that sorts last. Feedback with no such play, or whose
    play has a null artist, is not counted.
    """
    plays = (
        events.filter((col("page") == SONG_PAGE) & col("artist").isNotNull())
        .groupBy("artist")
        .agg(count("*").alias("n_plays"))
    )
    return plays.join(_attribute_feedback_to_artists(events), "artist", "left").fillna(
        0, list(FEEDBACK_PAGES)
    )


def _attribute_feedback_to_artists(events: DataFrame) -> DataFrame:
    feedback_sums = [F.sum(name).alias(name) for name in FEEDBACK_PAGES]
    is_play = col("page") == SONG_PAGE
    event_counts = (
        events.filter(col("page").isin(SONG_PAGE, *FEEDBACK_PAGES.values()))
        .withColumns({"is_feedback": ~is_play, "artist": when(is_play, col("artist"))})
        .groupBy(*SESSION_KEY, "ts", "is_feedback", "artist")
        .agg(*(count_page(page).alias(name) for name, page in FEEDBACK_PAGES.items()))
    )

    # Wrap the artist in a struct to distinguish a play with a null artist from no play.
    play = when(~col("is_feedback"), struct("artist"))
    bucket_window = time_bucket_window(SESSION_KEY, "is_feedback", "artist")
    bucket_feedback = (
        with_time_bucket(event_counts)
        .withColumns(
            {
                "playing": last(play, ignorenulls=True).over(bucket_window),
                "closes": lead("ts").over(bucket_window).isNull(),
            }
        )
        .filter("is_feedback OR closes")
        .groupBy("slice", *SESSION_KEY, "playing", "closes")
        .agg(*feedback_sums)
    )

    # Forward-fill across buckets using only boundary rows: leading unattributed feedback and each
    # bucket's last row. The other rows are already attributed and stay in per-bucket partitions.
    resolved_bucket = expr("if(closes OR playing IS NULL, NULL, slice)")
    cross_bucket_window = (
        Window.partitionBy(*SESSION_KEY, resolved_bucket)
        .orderBy("slice", "closes")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucket_feedback.withColumn(
            "playing", last("playing", ignorenulls=True).over(cross_bucket_window)
        )
        .groupBy(col("playing.artist").alias("artist"))
        .agg(*feedback_sums)
    )


def build_partial_visits(events: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Pre-aggregate each user's events into ``gap_ms`` intervals, which are too short to span two visits."""
    return (
        events.groupBy("user_id", interval_index(gap_ms).alias("interval_no"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("n_events"),
            count_page(SONG_PAGE).alias("n_songs"),
        )
        .drop("interval_no")
    )


def merge_visits(
    partial_visits: DataFrame, gap_ms: int = VISIT_GAP_MS, by: Sequence[str] = ()
) -> DataFrame:
    """Merge a user's partial or existing visits that overlap or are at most ``gap_ms`` apart.

    The number of partial visits per user is bounded by the time range, regardless of event volume.
    Rows that differ in any ``by`` column are not merged.
    """
    user_window = Window.partitionBy("user_id", *by).orderBy("start_ts")
    max_previous_end = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_visits.withColumn(
            "follows_gap", col("start_ts") - max_previous_end > gap_ms
        )
        .withColumn("visit_no", count_if("follows_gap").over(user_window))
        .groupBy("user_id", *by, "visit_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_songs").alias("n_songs"),
        )
        .drop("visit_no")
    )
