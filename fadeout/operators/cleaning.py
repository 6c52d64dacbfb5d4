"""Filter out logged-out traffic and deduplicate new events against existing ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fadeout.functions.text import has_text
from fadeout.operators.skew import bloom_prefilter
from fadeout.schema import EVENT_COLUMNS


def has_user() -> Column:
    """Check that ``user_id`` is neither null nor blank. The result is never null."""
    return col("user_id").isNotNull() & has_text("user_id")


def clean_events(log: DataFrame) -> DataFrame:
    """Keep events that have a user id, without trimming ids or removing duplicates."""
    return log.filter(has_user())


def blank_user_preview(log: DataFrame, n_rows: int = 10) -> DataFrame:
    """Return the earliest events whose ``user_id`` is blank but not null."""
    return (
        log.filter(~has_text("user_id"))
        .select("user_id", "session_id", "ts", "page", "auth", "level")
        .orderBy("ts", "session_id", "page", "auth", "level", "user_id")
        .limit(n_rows)
    )


def event_digest() -> Column:
    """Compute a null-safe SHA-256 hash of all event columns, for use as a deduplication key."""
    # Adding zero normalises -0.0 to 0.0.
    string_exprs = (
        f"string({name} + 0D)" if name == "length" else f"string({name})"
        for name in EVENT_COLUMNS
    )
    fields_sql = ", ".join(
        f"nvl(string(octet_length({expr})), '-'), {expr}" for expr in string_exprs
    )
    # Keep the digest non-nullable, or a join would compute it again for a null check ahead of any filter.
    return F.expr(
        f"coalesce(unhex(sha2(concat_ws(':', {fields_sql}), 256)), X'') AS digest"
    )


def find_duplicate_candidates(
    existing_events: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Bloom-filter existing events by the new events' ``user_id`` and ``ts``. May include false positives."""
    return bloom_prefilter(
        existing_events,
        new_events,
        [col("user_id").cast("string"), col("ts").cast("long")],
    )


def deduplicate_new_events(
    new_events: DataFrame, existing_events: DataFrame
) -> DataFrame:
    """Deduplicate new events and drop those that match an existing event on all columns.

    For existing events, only digests are shuffled, and duplicates are removed map-side first.
    """
    deduplicated = new_events.select(event_digest(), *EVENT_COLUMNS).dropDuplicates(
        ["digest"]
    )
    return deduplicated.join(
        existing_events.select(event_digest()).distinct(), "digest", "anti"
    ).drop("digest")
