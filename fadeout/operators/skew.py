"""Skew-resistant joins and window operations.

A shared login or a null session can account for a third of the log, so no operator runs a window over
all of a key's events. Ordered computations use two stages instead: a window within each time bucket
(``slice``) of a key, then a window over one or two rows per bucket to handle bucket boundaries.
Callers deduplicate rows with an aggregation first, so a bucket's size is bounded by its distinct
timestamps, and the second window by the number of buckets in the log's time range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from fadeout.functions.times import HOUR_MS, interval_index
from fadeout.runtime import checkpoint

TIME_BUCKET_MS = HOUR_MS
ROWS_PER_SALT = 250_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_BYTES = 64 * 2**20
# Estimated size of a numeric field in a broadcast table, including amortized row overhead.
FIELD_BYTES = 24
MAX_BLOOM_FILTER_WORDS = 2**20
KEYS_PER_BLOOM_FILTER_WORD = 4
BUCKETS_PER_DOUBLING = 4096
RANDOM_BUCKET_BITS = 12


def with_time_bucket(df: DataFrame) -> DataFrame:
    """Add ``slice``, the index of the time bucket containing ``ts``."""
    return df.withColumn("slice", interval_index(TIME_BUCKET_MS))


def time_bucket_window(keys: Sequence[str], *tiebreakers: str) -> WindowSpec:
    """Return a window partitioned by time bucket and ``keys``, ordered by ``ts`` and ``tiebreakers``.

    The bucket comes first because Spark sorts fastest when the leading column has high cardinality.
    """
    return Window.partitionBy("slice", *keys).orderBy("ts", *tiebreakers)


def with_lead(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Add the next value of ``column`` per key as ``name``, ordering by ``ts`` and then ``column``.

    Rows must be unique on ``keys``, ``ts`` and ``column``.
    """
    bucket_window = time_bucket_window(keys, column)
    key_window = Window.partitionBy(*keys).orderBy("ts", column)
    flagged = with_time_bucket(df).withColumns(
        {
            name: lead(column).over(bucket_window),
            "_opens": lag("ts").over(bucket_window).isNull(),
            "_closes": lead("ts").over(bucket_window).isNull(),
        }
    )
    boundary_rows = flagged.filter("_opens OR _closes").withColumn(
        name, lead(column).over(key_window)
    )
    return (
        flagged.filter("NOT _closes")
        .unionByName(boundary_rows.filter("_closes"))
        .drop("slice", "_opens", "_closes")
    )


def join_per_user(events: DataFrame, users: DataFrame, how: str = "inner") -> DataFrame:
    """Join events to a narrow numeric table with one row per user, eagerly computing it to estimate its size.

    Without the estimate, Spark would shuffle all events before detecting that ``users`` can be broadcast.
    """
    users = checkpoint(users)
    row_bytes_sql = f"octet_length(user_id) + {FIELD_BYTES * len(users.columns)}"
    n_bytes = users.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0]
    return broadcast_or_salted_join(events, users, "user_id", n_bytes, how)


def broadcast_or_salted_join(
    events: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Join events to a lookup with one row per key, using a broadcast join if it fits or else a salted join."""
    if can_broadcast(lookup_bytes):
        return events.join(broadcast(lookup), key, how)
    sizes = events.groupBy(key).agg(count("*").alias("n_rows"))
    return salted_join(events, lookup, key, how, sizes)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting each hot key in proportion to its row count.

    Each key's ``n_rows`` is read from ``sizes``, which defaults to ``lookup``.
    """
    df, lookup = with_salts(df, lookup, key, lookup if sizes is None else sizes)
    return df.join(lookup, [key, "_salt"], how).drop("_salt")


def with_salts(
    df: DataFrame, lookup: DataFrame, key: str, sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, spreading hot keys across salts and replicating their lookup rows per salt.

    At most ``MAX_HOT_KEYS`` keys are broadcast; keys past that limit each have under 1/MAX_HOT_KEYS of the rows.
    The salt is derived from the input partition ID, so it stays the same when a partition is recomputed.
    """
    hot_keys = (
        sizes.filter(col("n_rows") > ROWS_PER_SALT)
        .orderBy(desc("n_rows"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, ceil(col("n_rows") / ROWS_PER_SALT).alias("_salts"))
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(broadcast(hot_keys), key, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    # Null keys never match, so salt them by input partition to keep them distributed.
    row_salt = when(col(key).isNull(), spark_partition_id()).otherwise(
        spark_partition_id() % n_salts
    )
    return add_salt(df, row_salt), add_salt(
        lookup, explode(sequence(lit(0), n_salts - 1))
    )


def bloom_prefilter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Keep rows whose keys occur in ``build_df``, plus some false positives, without shuffling ``df``.

    ``build_df`` is counted eagerly and aggregated into a broadcast Bloom filter of bounded size. The false
    positive rate is about 1%, and rises beyond four million keys.
    """
    n_words = min(
        build_df.count() // KEYS_PER_BLOOM_FILTER_WORD + 1, MAX_BLOOM_FILTER_WORDS
    )
    word_index = f"pmod(shiftright(_hash, 18), {n_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    hashed = build_df.select(xxhash64(*keys).alias("_hash"))
    bloom_filter = hashed.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    return (
        df.withColumn("_hash", xxhash64(*keys))
        .join(broadcast(bloom_filter), might_contain, "semi")
        .drop("_hash")
    )


def can_broadcast(n_bytes: int) -> bool:
    """Return whether a table of ``n_bytes`` is small enough to broadcast."""
    return n_bytes <= MAX_BROADCAST_BYTES


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column | str],
) -> DataFrame:
    """Add exact running totals per key without sorting all of a key's rows in one task.

    Each entry of ``measures`` adds ``<name>_so_far``, which includes the current row, and
    ``<name>_total``. ``bucket`` must be non-decreasing in ``order_by``; it and the keys must be non-null.
    The input is checkpointed because it is read twice, for the sums within and across buckets.
    """
    bucketed = checkpoint(df.withColumn("_bucket", bucket))
    key_window = Window.partitionBy(*keys)
    cross_bucket_window = key_window.orderBy("_bucket")
    bucket_window = (
        Window.partitionBy("_bucket", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = (
        bucketed.groupBy("_bucket", *keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            "_bucket",
            *keys,
            *(
                (F.sum(n).over(cross_bucket_window) - col(n)).alias(f"_{n}_before")
                for n in measures
            ),
            *(F.sum(n).over(key_window).alias(f"{n}_total") for n in measures),
        )
    )
    return (
        bucketed.withColumns(
            {f"{n}_so_far": F.sum(m).over(bucket_window) for n, m in measures.items()}
        )
        .join(offsets, ["_bucket", *keys])
        .withColumns(
            {f"{n}_so_far": expr(f"{n}_so_far + _{n}_before") for n in measures}
        )
        .drop("_bucket", *(f"_{n}_before" for n in measures))
    )


def log_scale_bucket(name: str) -> Column:
    """Return an order-preserving logarithmic bucket index, with a relative bucket width of about 0.02%."""
    # Adding 1100 makes log2 of even the smallest double positive, so buckets sort by sign first.
    magnitude = f"floor((log2(abs({name})) + 1100) * {BUCKETS_PER_DOUBLING})"
    return expr(f"coalesce(if({name} > 0, 1, -1) * {magnitude}, 0)")


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add each row's zero-based ``position`` in a total ordering, and the row count ``n_rows``."""
    return _with_row_number(
        df.repartitionByRange(*order_by), [], spark_partition_id(), order_by
    )


def with_random_position(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Add a zero-based ``position`` in a seeded random ordering of each key's users, and the key's ``n_rows``."""
    user_hash = xxhash64(lit(seed), "user_id")
    return _with_row_number(
        df, keys, shiftright(user_hash, 64 - RANDOM_BUCKET_BITS), [user_hash, "user_id"]
    )


def _with_row_number(
    df: DataFrame, keys: Sequence[str], bucket: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    return (
        with_running_totals(df, keys, bucket, order_by, {"_rows": lit(1)})
        .withColumns(
            {"position": col("_rows_so_far") - 1, "n_rows": col("_rows_total")}
        )
        .drop("_rows_so_far", "_rows_total")
    )
