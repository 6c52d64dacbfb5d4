"""URL filtering by allow and block rules, as a sort-merge range join using only built-in functions.

With its labels reversed, a host is a prefix of all its subdomains, and keys sharing a prefix form an
interval. Rule boundaries and URLs are range-partitioned and sorted together, then swept with a stack of
the open, nested intervals. The first sweep finds the rule hosts that match each URL, and the second finds
the longest matching path for each of those hosts.

Neither side is broadcast, so the number of rules is unbounded. Range partitions are balanced by row count,
so a heavily skewed host or URL is spread over many tasks.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode_outer,
    expr,
    last,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    spark_partition_id,
    split,
    struct,
    translate,
    try_element_at,
    when,
)

from fadeout.llm.staging import join_to_documents, stage

RULE_SCHEMA = "verdict string, host string, path string"
ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Matches the userinfo before a hostname, and the trailing dot and port after it.
_HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(:[0-9]*)?\z"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, normalise: bool = False
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the winning ``rule`` and ``verdict`` for each page.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule
    takes precedence; ties go to the longer host, and block overrides a conflicting allow. If no rule
    matches, ``rule`` is null and the verdict is ``default``. A URL that is null or lacks ``://`` has an
    empty host and path, and a port counts as part of the host. Duplicate pages are preserved. A null rule
    path is treated as empty, and rules with a null host or verdict are ignored.

    ``normalise`` prevents URL variants from bypassing a rule: the userinfo, port and trailing dot are
    stripped from the host, and an empty path after a host becomes ``/``.
    """
    rules = rules.dropna(subset=["host", "verdict"]).select(
        _lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    host, path = (
        coalesce(regexp_extract("url", _URL_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    if normalise:
        host = regexp_replace(host, _HOST_STRIP_PATTERN, "")
        path = when((host != "") & (path == ""), "/").otherwise(path)
    page = struct("page_id", "url", _lower(host).alias("host"), path.alias("path"))
    host_matches = join_matching_prefixes(
        pages.select(page.alias("item")).withColumn("key", _host_key("item.host")),
        rules.select(_host_key("host").alias("key"))
        .distinct()
        .withColumn("payload", col("key")),
    )

    rule_name = concat("host", "path")
    precedence = struct(
        length(rule_name), length("host"), rule_name.alias("rule"), "verdict"
    )
    path_matches = join_matching_prefixes(
        host_matches.select(
            "point_no", "item", explode_outer("stack").alias("above")
        ).select(
            struct("point_no", col("item").alias("page")).alias("item"),
            coalesce(_path_key(col("above"), "item.path"), lit("")).alias("key"),
        ),
        rules.groupBy(_path_key(_host_key("host"), "path").alias("key")).agg(
            F.max(precedence).alias("payload")
        ),
    )
    return (
        path_matches.groupBy("item.point_no", "item.page")
        .agg(F.max(try_element_at("stack", lit(-1))).alias("best"))
        .select(
            "page.*",
            "best.rule",
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, normalise: bool = False
) -> DataFrame:
    """Return the pages that :func:`apply_url_rules` does not block, with all their columns."""
    join_key = [struct("page_id", "url").alias("page")]
    blocked = (
        apply_url_rules(pages, rules, default, normalise)
        .filter(col("verdict") == BLOCK)
        .select(*join_key)
    )
    return join_to_documents(
        pages, stage(blocked.distinct(), "blocked"), "anti", key=join_key
    )


def join_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Range-join points (``key``, ``item``) with distinct prefixes (``key``, ``payload``).

    Returns each ``item`` with a unique ``point_no`` and a ``stack`` array holding the payloads of all
    prefixes that match its key, shortest prefix first.
    """
    # The byte 0xFF never occurs in UTF-8, so appending it gives the upper bound of a prefix's interval.
    boundaries = prefixes.selectExpr(
        "key AS prefix", "payload", "explode(array(1, -1)) AS step"
    ).withColumn("key", expr("concat(binary(prefix), if(step = 1, X'', X'FF'))"))
    points = points.selectExpr(
        "binary(key) key", "0 step", "hash(item, spark_partition_id()) spread", "item"
    )
    events = stage(
        boundaries.unionByName(points, allowMissingColumns=True)
        .repartitionByRange("key", desc("step"), "spread")
        .withColumns(
            {
                "range_no": spark_partition_id(),
                "point_no": monotonically_increasing_id(),
            }
        ),
        "sorted-keys",
    )

    # Reopen each interval in every later partition it spans, so partitions can be swept independently.
    reopened_intervals = (
        events.filter("step != 0")
        .groupBy("prefix", "payload")
        .agg(F.min("range_no").alias("opens_in"), F.max("range_no").alias("closes_in"))
        .filter("opens_in < closes_in")
        .selectExpr(
            "binary(prefix) key",
            "1 step",
            "payload",
            "explode(sequence(opens_in + 1, closes_in)) range_no",
        )
    )
    sweep_window = Window.partitionBy("range_no").orderBy("key", desc("step"))
    sweep_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    events = events.unionByName(reopened_intervals, allowMissingColumns=True)
    depth = F.sum("step").over(sweep_window)
    max_depth = (
        events.filter("step != 0")
        .select(depth.alias("depth"))
        .agg(F.max("depth"))
        .first()[0]
        or 1
    )

    # Level d of the stack is the interval most recently opened at depth d.
    level_payloads = (
        expr(f"if(step = 1 AND depth = {level + 1}, payload, null)")
        for level in range(max_depth)
    )
    levels = array(
        *(
            last(payload, ignorenulls=True).over(sweep_window)
            for payload in level_payloads
        )
    )
    return (
        events.withColumn("depth", depth.cast("int"))
        .withColumn("stack", F.slice(levels, 1, col("depth")))
        .filter("step = 0")
        .select("point_no", "item", "stack")
    )


def _lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: str) -> Column:
    """Convert ``www.example.net`` to ``net.example.www.``; the trailing dot stops ``net`` matching ``network``."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: Column, path: str) -> Column:
    return concat(host_key, lit("/"), path)
