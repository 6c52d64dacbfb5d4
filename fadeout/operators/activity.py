"""Activity metrics by UTC date and time.

Unpartitioned windows in this module run over one row per date, never over individual events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    day,
    expr,
    lead,
    month,
    pmod,
    rpad,
    when,
    year,
)

from fadeout.functions.times import (
    DAY_MS,
    HOUR_MS,
    epoch_ms_to_timestamp_ntz,
    date_from_epoch_days,
    event_date,
    interval_index,
)
from fadeout.schema import SONG_PAGE


def with_time_parts(events: DataFrame) -> DataFrame:
    """Add each event's UTC timestamp, its string form, and its year, month, day and hour.

    The string has six decimal places if the timestamp has fractional seconds, and none otherwise.
    """
    date = date_from_epoch_days(interval_index(DAY_MS))
    timestamp_str = col("event_time").cast("string")
    padded = rpad(timestamp_str, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")
    return events.withColumn(
        "event_time", epoch_ms_to_timestamp_ntz(col("ts"))
    ).withColumns(
        {
            "dt_string": when(col("ts") % 1000 == 0, timestamp_str).otherwise(padded),
            "year": year(date),
            "month": month(date),
            "day": day(date),
            "hour": pmod(interval_index(HOUR_MS), 24).cast("int"),
        }
    )


def count_songs_by(events: DataFrame, time_part: str) -> DataFrame:
    """Count song plays, grouped by a column from :func:`with_time_parts`."""
    songs = with_time_parts(events.filter(col("page") == SONG_PAGE))
    return songs.groupBy(time_part).agg(count("*").alias("n_songs"))


def daily_counts(events: DataFrame) -> DataFrame:
    """Count events by ``year``, ``month`` and ``day``. Dates without events are omitted."""
    return (
        events.groupBy(event_date().alias("date"))
        .agg(count("*").alias("n_events"))
        .selectExpr(
            "year(date) AS year", "month(date) AS month", "day(date) AS day", "n_events"
        )
    )


def months_covered(events: DataFrame) -> DataFrame:
    """Count the active days in each month that has events."""
    return (
        daily_counts(events)
        .groupBy("year", "month")
        .agg(expr("int(count(*)) AS n_days"))
    )


def daily_cumulative_share(events: DataFrame) -> DataFrame:
    """Return daily event counts with their cumulative percentage of all events."""
    running_total = F.sum("n_events").over(Window.orderBy("year", "month", "day"))
    total = F.sum("n_events").over(Window.partitionBy())
    return daily_counts(events).withColumn(
        "cumulative_percent", 100 * running_total / total
    )


def rolling_active_users(
    events: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact active user counts over trailing windows of ``spans`` days, for each date the log covers.

    Each active day starts an interval that lasts until the span expires or the user's next active day.
    An interval contributes +1 at its start and -1 at its end. The running sum of these deltas is the
    distinct count, so the cost does not grow with the window length.
    """
    next_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    intervals = (
        events.select("user_id", interval_index(DAY_MS).alias("day"))
        .distinct()
        .withColumn("next_day", next_day)
        .groupBy("day", "next_day")
        .agg(count("*").alias("n"))
    )
    boundaries_sql = ", ".join(
        f"{span}, day, n, {span}, least(day + {span}, next_day), -n" for span in spans
    )
    column_names = {span: f"users_{span}d" for span in spans}
    deltas = (
        intervals.selectExpr(
            f"stack({2 * len(spans)}, {boundaries_sql}) AS (span, day, change)"
        )
        .groupBy("day")
        .agg(
            expr("bool_or(change > 0) AS has_events"),
            *(
                expr(f"sum(if(span = {span}, change, 0)) AS {name}")
                for span, name in column_names.items()
            ),
        )
    )
    day_window = Window.orderBy("day")
    active_counts = deltas.select(
        "day",
        lead("day").over(day_window).alias("next_change"),
        expr("max(if(has_events, day, NULL)) OVER () AS last_day"),
        *(F.sum(name).over(day_window).alias(name) for name in column_names.values()),
    )
    return (
        active_counts.filter("day <= last_day")
        .withColumn(
            "day", expr("explode(sequence(day, least(next_change - 1, last_day)))")
        )
        .select(
            date_from_epoch_days(col("day")).alias("event_date"), *column_names.values()
        )
    )
