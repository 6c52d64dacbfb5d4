"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents, reshuffled for every epoch. A document's virtual finish time is the
cumulative word count of its queue (inclusive), divided by the source's target. All queues are merged by a
global range sort on that time and truncated at the budget. As a result, every contiguous slice of the mix
matches the target proportions to within about one document per source.

Running totals are computed within buckets and then across them, so no task holds a whole source. Only narrow
rows are sorted; the text is shuffled once, and only if the mixed documents are requested.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from fadeout.llm.staging import join_to_documents, key_columns, stage, text_or_empty
from fadeout.operators.skew import (
    RANDOM_BUCKET_BITS,
    with_running_totals,
    salted_join,
    with_position,
)

Weights = Mapping[str | None, float] | Sequence[float]

WORD = r"[^\x20\x09-\x0D]+"

_ROW_KEY = ["id_key", "text_key", "source_key"]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of sources.

    ``schedule`` has one row for each time a document is sampled: ``doc_id``, ``source``, ``size``, ``epoch``,
    its virtual ``finish`` time and its zero-based ``position`` in training order.
    """

    schedule: DataFrame
    _documents: DataFrame
    _sized: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's ``size``, ``source_size``, source ``target`` and sampled word count (``taken``)."""
        sampled_words = self.schedule.groupBy("row_no").agg(
            F.sum("size").alias("taken")
        )
        return self._sized.join(sampled_words, "row_no", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self, numbered: bool = False) -> DataFrame:
        """Return each input row once per time it is sampled, with its ``position`` if ``numbered`` is set."""
        samples = self.schedule.select(*_ROW_KEY, *(["position"] if numbered else []))
        return join_to_documents(
            self._documents, samples, "inner", once=True, key=_row_key()
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of whole documents, limited to ``budget_share`` times the corpus word count.

    ``weights`` is either a mapping from source to weight (missing sources default to 0) or a sequence that is
    cycled over the sources in code point order, nulls last. The budget is allocated by weight; each target is
    capped at ``max_epochs`` times its source's word count, and the excess is redistributed.

    Documents without words are never sampled, and null is treated as its own source. The result depends on
    the rows and the seed, not on partitioning; rows with the same id, source and text are interchangeable.
    """
    size = regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size")
    row_no = monotonically_increasing_id().alias("row_no")
    doc_sizes = stage(
        documents.select("doc_id", "source", *_row_key(), size, row_no), "sizes"
    )
    sources = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    sources = stage(sources, "sources")
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = _allocate_budget(_with_weights(sources, weights), budget, max_epochs)
    doc_stats = salted_join(doc_sizes, targets, "source_key").drop("n_rows")
    return MixPlan(
        _build_schedule(doc_stats, budget, max_epochs, seed), documents, doc_stats
    )


def _row_key() -> list[Column]:
    return [*key_columns(), _source_key(col("source")).alias("source_key")]


def _source_key(source: Column) -> Column:
    """Build a non-null join key that sorts in source order, nulls last."""
    return coalesce(concat(lit("+"), source), lit("-"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = array(
            *(_source_key(lit(name).cast("string")) for name in weights)
        )
        weight_map = map_from_arrays(
            source_keys, lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, "source_key"), lit(0.0))
        )
    positions = with_position(sources.select("source_key"), ["source_key"])
    weight_col = get(
        lit([float(weight) for weight in weights]),
        (col("position") % len(weights)).cast("int"),
    )
    return sources.join(
        positions.select("source_key", weight_col.alias("weight")), "source_key"
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling: equal words per unit of weight, up to each source's cap.

    Assuming that the first k sources to saturate are capped gives a lower bound on the water level. The bound
    is exact for the correct k, so the level is the maximum of these bounds.
    """
    sources = stage(
        sources.withColumn("cap", col("source_size") * float(max_epochs)), "weights"
    )
    sort_keys = ["full_at", "source_key"]
    active_sources = sources.filter("weight > 0").withColumn(
        "full_at", expr("cap / weight")
    )
    running_totals = with_running_totals(
        active_sources.repartitionByRange(*sort_keys),
        [],
        spark_partition_id(),
        sort_keys,
        {"c": "cap", "w": "weight"},
    )
    lower_bound = (budget - expr("c_so_far - cap")) / expr(
        "w_total - w_so_far + weight"
    )
    level = running_totals.agg(F.max(lower_bound)).first()[0] or 0.0
    target = least(greatest("weight", lit(0.0)) * level, "cap")
    return sources.select("source_key", "source_size", "n_rows", target.alias("target"))


def _build_schedule(
    doc_stats: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    samples = (
        doc_stats.filter("size > 0 AND target > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("draw", xxhash64(lit(seed), "epoch", *_ROW_KEY))
    )
    bucket = shiftleft("epoch", RANDOM_BUCKET_BITS) + shiftright(
        "draw", 64 - RANDOM_BUCKET_BITS
    )
    queued = with_running_totals(
        samples, ["source_key"], bucket, ["draw", "id_key", "row_no"], {"queue": "size"}
    )
    finish_time = expr("queue_so_far / target").alias("finish")
    timed = stage(
        queued.select(
            "doc_id", "source", "size", "epoch", finish_time, "row_no", *_ROW_KEY
        ),
        "timed",
    )

    sort_keys = ["finish", "source_key"]
    merged = with_running_totals(
        timed.repartitionByRange(*sort_keys),
        [],
        spark_partition_id(),
        sort_keys,
        {"mix": "size", "turns": lit(1)},
    )
    within_budget = merged.filter(col("mix_so_far") <= budget)
    return stage(
        within_budget.selectExpr(*timed.columns, "turns_so_far - 1 AS position"),
        "schedule",
    )
