"""The feature matrix: a label, 18 behaviour features and a gender for every user.

Every feature is a count or a ratio of two counts. These aggregates are additive over time, provided
that each distinct key (session, session and page, session and artist) is counted in the period
where it first appears. This supports the full-log matrix, any number of point-in-time snapshots
from the same scans, and the incremental updates in :mod:`fadeout.operators.increments`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, get, lit
from pyspark.sql.types import LongType, StructField, StructType

from fadeout.functions.aggregates import count_page, rounded_mean_sql
from fadeout.functions.times import DAY_MS, Day, date_from_epoch_days, day_no
from fadeout.operators.levels import aggregate_timelines
from fadeout.schema import (
    CANCELLATION_PAGE,
    COUNT_FEATURES,
    COUNT_PAGES,
    MEAN_FEATURES,
    MEAN_PAGES,
    SESSION_KEY,
)

# The only log columns that features depend on.
SOURCE_COLUMNS = ("user_id", "session_id", "ts", "page", "level", "gender", "artist")


def _page_column_names(prefix: str, pages: Sequence[str]) -> dict[str, str]:
    return {page: f"{prefix}_{page.lower().replace(' ', '_')}" for page in pages}


_PAGE_EVENT_COLUMNS = _page_column_names(
    "events_on", (*MEAN_PAGES, *COUNT_PAGES, CANCELLATION_PAGE)
)
_PAGE_SESSION_COLUMNS = _page_column_names("sessions_with", MEAN_PAGES)
_SESSION_COUNT_COLUMNS = (
    "n_events",
    "n_sessions",
    *_PAGE_EVENT_COLUMNS.values(),
    *_PAGE_SESSION_COLUMNS.values(),
)
_COUNT_COLUMNS = (*_SESSION_COUNT_COLUMNS, "n_session_artists", "n_level_changes")

# Maps each aggregate column to the SQL function that merges its values across periods.
USER_AGGREGATES = {**dict.fromkeys(_COUNT_COLUMNS, "sum"), "latest_gender": "max"}
USER_AGGREGATE_SCHEMA = StructType(
    [StructField(name, LongType()) for name in _COUNT_COLUMNS]
).add("latest_gender", StructType().add("ts", "long").add("value", "string"))


def feature_matrix(events: DataFrame) -> DataFrame:
    """Return one row per user with ``churned``, the 18 features and the latest known gender.

    A page's mean is taken over the sessions that contain the page, and is 0 if there are none.
    """
    return features_from_aggregates(user_aggregates(events))


def user_aggregates(events: DataFrame) -> DataFrame:
    """Return one row per user with all :data:`USER_AGGREGATES` columns."""
    return _all_aggregates(events, by_period=False)


def features_from_aggregates(
    aggregates: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive the feature matrix columns from user aggregates, followed by the columns in ``keep``."""

    def mean_sql(page: str | None) -> str:
        if page is None:
            return rounded_mean_sql("n_session_artists", "n_sessions")
        return rounded_mean_sql(_PAGE_EVENT_COLUMNS[page], _PAGE_SESSION_COLUMNS[page])

    def count_column(page: str | None) -> str:
        return "n_level_changes" if page is None else _PAGE_EVENT_COLUMNS[page]

    return aggregates.selectExpr(
        "user_id",
        f"bigint({_PAGE_EVENT_COLUMNS[CANCELLATION_PAGE]} > 0) AS churned",
        *(f"{mean_sql(page)} AS {feature}" for feature, page in MEAN_FEATURES.items()),
        *(
            f"{count_column(page)} AS {feature}"
            for feature, page in COUNT_FEATURES.items()
        ),
        "latest_gender.value AS gender",
        *keep,
    )


def feature_history(events: DataFrame, dates: Sequence[Day]) -> DataFrame:
    """Return a feature matrix snapshot as of the start (UTC) of each date, with the date in ``as_of``.

    The log is aggregated once, regardless of the number of dates.
    """
    dates = sorted(set(map(day_no, dates)))
    if not dates:
        return (
            feature_matrix(events)
            .selectExpr("date(NULL) AS as_of", "*")
            .filter(lit(False))
        )
    cases = " ".join(
        f"WHEN ts < {day * DAY_MS} THEN {period}" for period, day in enumerate(dates)
    )
    prior_events = events.filter(col("ts") < dates[-1] * DAY_MS)
    aggregates = _all_aggregates(
        prior_events.withColumn("period", expr(f"CASE {cases} END")), by_period=True
    )
    window_sql = "OVER (PARTITION BY user_id ORDER BY period)"
    cumulative = aggregates.selectExpr(
        "user_id",
        f"sequence(period, lead(period, 1, {len(dates)}) {window_sql} - 1) AS periods",
        *(
            f"{agg_func}({name}) {window_sql} AS {name}"
            for name, agg_func in USER_AGGREGATES.items()
        ),
    )
    snapshots = cumulative.withColumn("period", explode("periods")).withColumn(
        "as_of", date_from_epoch_days(get(lit(dates), "period"))
    )
    matrices = features_from_aggregates(snapshots, keep=["as_of"])
    return matrices.select("as_of", *matrices.columns[:-1])


def session_aggregates(events: DataFrame, by_period: bool) -> DataFrame:
    """Compute the order-independent aggregates, per user or per user and ``period``."""
    period_columns = ["period"] if by_period else []
    keys = ["user_id", *period_columns]

    def first_seen_sql(column: str) -> str:
        running_total = (
            f"sum({column}) OVER (PARTITION BY user_id, session_id ORDER BY period)"
        )
        return (
            f"int({column} > 0 AND {column} = {running_total})"
            if by_period
            else f"int({column} > 0)"
        )

    page_counts = (
        events.groupBy(*SESSION_KEY, *period_columns)
        .agg(
            count("*").alias("n_events"),
            *(
                count_page(page).alias(name)
                for page, name in _PAGE_EVENT_COLUMNS.items()
            ),
        )
        .selectExpr(
            "*",
            f"{first_seen_sql('n_events')} AS n_sessions",
            *(
                f"{first_seen_sql(_PAGE_EVENT_COLUMNS[page])} AS {name}"
                for page, name in _PAGE_SESSION_COLUMNS.items()
            ),
        )
        .groupBy(*keys)
        .agg(*(expr(f"sum({name}) AS {name}") for name in _SESSION_COUNT_COLUMNS))
    )
    session_artists = events.select(*SESSION_KEY, "artist", *period_columns)
    if by_period:
        distinct_artists = session_artists.groupBy(*SESSION_KEY, "artist").agg(
            F.min("period").alias("period")
        )
    else:
        distinct_artists = session_artists.distinct()
    artist_counts = distinct_artists.groupBy(*keys).agg(
        count("*").alias("n_session_artists")
    )
    return page_counts.join(artist_counts, keys, "left").fillna(
        {"n_session_artists": 0}
    )


def _all_aggregates(events: DataFrame, by_period: bool) -> DataFrame:
    period_columns = ["period"] if by_period else []
    return session_aggregates(events, by_period).join(
        aggregate_timelines(events, by=period_columns), ["user_id", *period_columns]
    )
