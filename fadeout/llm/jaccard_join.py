"""Exact Jaccard similarity self-join on word n-grams, implemented as a blocked sparse matrix product.

Let A be the document-by-n-gram incidence matrix, so that ``A @ A.T`` holds the overlap of every pair. The
rows are partitioned into blocks, and each task multiplies one block by another to compute a *tile*. Bounds
derived from the set sizes determine in advance which rows a tile needs, without losing any links:

1. At threshold t, a set of n grams shares at least ceil(t * n) with any match; the remainder is its *slack*.
   If a sample of the columns (a *stripe*) already contains more than slack grams that occur in no other
   set, the row has no matches and is pruned.
2. Identical sets are deduplicated into one row.
3. Prefix filtering: with columns sorted by ascending frequency, two matching sets share one of the first
   slack + 1 columns of each, and that column's position bounds the size of the match. A row is sent only
   to blocks with which it shares such a column, so boilerplate and common phrases add no work.

Grams are 64-bit hashes. Counting the links within a group of distinct near-duplicates is quadratic, but the
work is distributed over tiles of bounded size and pairs are never shuffled.

Large groups are much cheaper when only the connected components are needed. One block of the group is first
compared with all the others, which connects most of its rows into a *pre-cluster* (the ``crowd`` column).
Further links within a pre-cluster cannot change the components, so those tiles are skipped. All other rows
are still compared with the entire pre-cluster.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    min_by,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fadeout.llm.batches import (
    split_batches_by_bytes,
    run_start_mask,
    append_columns,
    hash_words,
    to_list_array,
    lengths_to_offsets,
    ranges,
    mix_hash64,
)
from fadeout.llm.column_counts import flatten_grams, map_with_counts
from fadeout.llm.components import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    connected_components,
    group_by_digest,
    with_components,
)
from fadeout.llm.staging import (
    DOCUMENT_KEY,
    join_to_documents,
    key_columns,
    stage,
    text_or_empty,
)
from fadeout.operators.skew import salted_join, with_salts
from fadeout.runtime import WorkingTables

BATCH_BYTES = 4 * 2**20
BAND_GRAMS = 2**18
BLOCK_ROWS = 1024
# A row with more grams than this counts as multiple rows when sizing blocks.
ROW_GRAMS = 1024
# A column that contributes to this fraction of a tile's cells is cheaper to multiply in a dense panel.
DENSITY_THRESHOLD = 1 / 256
PANEL_WIDTH = 4096
# Pre-clustering is only worthwhile when more than this many blocks of rows share a prefix column.
SKEW_THRESHOLD_BLOCKS = 8
NO_GROUP = -1


def cluster_near_duplicates(
    documents: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``n_links`` and ``component_id`` for each document.

    Text is tokenised on ASCII whitespace after lower-casing A-Z. A text shorter than ``n_words`` words has
    one shingle; a null or blank text has no shingles and no links. Two rows are linked when the Jaccard
    similarity of their shingle sets is at least ``threshold``, so duplicate rows are linked to each other.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
    """
    clusters = _cluster_documents(
        documents, n_words, threshold, block_rows, count_links=True
    )
    return clusters.selectExpr(
        "id AS doc_id", "size AS n_shingles", "n_links", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, preserving all columns.

    Null ids sort last. Rows with the same id and text form one cluster even if they contain no words.
    """
    clusters = _cluster_documents(
        documents, n_words, threshold, block_rows, count_links=False
    )
    singleton_key = when(col("root").isNull(), struct(*DOCUMENT_KEY))
    min_key = F.min(struct(col("id").isNull(), *DOCUMENT_KEY)).alias("first")
    representatives = (
        clusters.groupBy("root", singleton_key)
        .agg(min_key)
        .select(*(f"first.{name}" for name in DOCUMENT_KEY))
    )
    return join_to_documents(
        documents, stage(representatives, "keepers"), "inner", once=True
    )


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets into it."""
    hashes, word_offsets = hash_words(pc.ascii_lower(texts))

    # Zero-pad each text so that a short text still produces one full shingle.
    lengths = np.diff(word_offsets)
    starts = lengths_to_offsets(lengths + n_words)
    words = np.zeros(starts[-1] + n_words, np.uint64)
    words[ranges(starts[:-1], lengths)] = hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(n_words):
        rolling_hashes = (
            rolling_hashes * np.uint64(0x9E3779B97F4A7C15)
            + words[shift : shift + len(rolling_hashes)]
        )

    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    grams = mix_hash64(rolling_hashes[ranges(starts[:-1], counts)]).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        grams[start:end].sort()
    distinct_mask = run_start_mask(grams)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return grams[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute ``left @ right.T`` for two sparse incidence matrices given as one list of grams per row."""
    grams = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    row_l, row_r = (
        np.repeat(np.arange(len(side)), np.diff(side.offsets)) for side in (left, right)
    )
    column_l, column_r = np.split(grams.indices.to_numpy(), [len(row_l)])
    freq_l, freq_r = (
        np.bincount(c, minlength=len(grams.dictionary)) for c in (column_l, column_r)
    )
    overlap = np.zeros((len(left), len(right)), np.int64)
    pair_counts = freq_l * freq_r
    is_dense = pair_counts > overlap.size * DENSITY_THRESHOLD

    dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    for start in range(0, n_dense := int(is_dense.sum()), PANEL_WIDTH):
        width = min(PANEL_WIDTH, n_dense - start)
        panel_l = _build_dense_panel(
            row_l, dense_idx[column_l] - start, (len(left), width)
        )
        panel_r = _build_dense_panel(
            row_r, dense_idx[column_r] - start, (len(right), width)
        )
        overlap += (panel_l @ panel_r.T).astype(np.int64)

    sparse_entries = np.flatnonzero((~is_dense & (pair_counts > 0))[column_l])
    if len(sparse_entries):
        rows_by_column = row_r[np.argsort(column_r)]
        column_starts = lengths_to_offsets(freq_r)
        for chunk in np.split(
            sparse_entries, range(PANEL_WIDTH, len(sparse_entries), PANEL_WIDTH)
        ):
            match_counts = freq_r[column_l[chunk]]
            matching_rows = rows_by_column[
                ranges(column_starts[column_l[chunk]], match_counts)
            ]
            np.add.at(
                overlap.ravel(),
                np.repeat(row_l[chunk] * len(right), match_counts) + matching_rows,
                1,
            )
    return overlap


def _build_dense_panel(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    in_bounds = (columns >= 0) & (columns < shape[1])
    panel = np.zeros(shape, np.float32)
    panel[rows[in_bounds], columns[in_bounds]] = 1
    return panel


def _cluster_documents(
    documents: DataFrame,
    n_words: int,
    threshold: float,
    block_rows: int,
    count_links: bool,
) -> DataFrame:
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    if n_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "n_words must be positive, and the threshold above 0 and at most 1"
        )
    documents = documents.select(col("doc_id").cast("long"), "text")
    rows = _build_matrix_rows(
        documents, _find_singletons(documents, n_words, min_similarity), n_words
    )
    sets = group_by_digest(rows, "grams")
    product = _BlockedProduct(sets, min_similarity, block_rows)
    if count_links:
        return with_components(rows.drop("grams"), sets, product.all_links())
    return with_components(rows.drop("grams"), sets, product.connecting_links()).drop(
        "n_links"
    )


def _min_overlap(sizes: np.ndarray, least: Fraction) -> np.ndarray:
    """Return the minimum overlap a set of each size needs to reach Jaccard similarity ``least``."""
    return (sizes * least.numerator + least.denominator - 1) // least.denominator


def _find_singletons(documents: DataFrame, n_words: int, least: Fraction) -> DataFrame:
    """Return ``DOCUMENT_KEY`` and ``size`` of documents proven to have no match by a sample of twice their slack."""
    sample_fraction = min(float(2 * (1 - least)) + 1 / 64, 1)
    schema = "id_key long, text_key long, size long"
    stripes = documents.select(
        *key_columns(), text_or_empty().alias("text")
    ).mapInArrow(
        partial(_sample_shingles, n_words=n_words, share=sample_fraction),
        f"{schema}, grams array<long>, batch_no long",
    )
    with WorkingTables() as tables:
        stripes = stage(
            stripes.withColumn("band", xxhash64(spark_partition_id(), "batch_no")),
            "stripes",
        )
        n_grams = sample_fraction * stripes.selectExpr("nvl(sum(size), 0)").first()[0]
        singletons = stage(
            map_with_counts(
                stripes, n_grams, partial(_filter_singletons, least=least), schema
            ),
            "loners",
        )
        tables.keep_only(singletons)
    return singletons


def _sample_shingles(
    batches: Iterator[pa.RecordBatch], n_words: int, share: float
) -> Iterator[pa.RecordBatch]:
    for batch_no, batch in enumerate(
        split_batches_by_bytes(batches, "text", BATCH_BYTES)
    ):
        grams, offsets = shingle_sets(batch["text"], n_words)
        sampled_idx = np.flatnonzero((grams & 0xFFFF) < share * 0x10000)
        stripes = to_list_array(
            grams[sampled_idx], np.searchsorted(sampled_idx, offsets)
        )
        yield append_columns(
            batch.select(DOCUMENT_KEY),
            size=np.diff(offsets),
            grams=stripes,
            batch_no=np.full(len(batch), batch_no),
        )


def _filter_singletons(
    stripes: pa.Table, n_rows: np.ndarray, least: Fraction
) -> pa.Table:
    sizes = stripes["size"].to_numpy()
    n_unshared = np.diff(lengths_to_offsets(n_rows == 1)[flatten_grams(stripes)[1]])
    return stripes.select([*DOCUMENT_KEY, "size"]).filter(
        sizes - n_unshared < _min_overlap(sizes, least)
    )


def _build_matrix_rows(
    documents: DataFrame, singletons: DataFrame, n_words: int
) -> DataFrame:
    """Return each document's ``size``, plus ``grams`` and their ``digest`` unless it is a known singleton."""
    candidate_text = when(col("size").isNull(), text_or_empty()).otherwise("")
    rows = (
        join_to_documents(documents, singletons)
        .select(
            col("doc_id").alias("id"),
            *key_columns(),
            "size",
            candidate_text.alias("text"),
        )
        .mapInArrow(
            partial(_with_grams, n_words=n_words),
            "id long, id_key long, text_key long, size long, grams array<long>, digest binary",
        )
    )
    return stage(
        rows.withColumn("size", coalesce("size", size("grams"))), "matrix-rows"
    )


def _with_grams(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        grams, offsets = shingle_sets(batch["text"], n_words)
        digests = [
            xxhash.xxh3_128_digest(s) if len(s) else None
            for s in np.split(grams, offsets[1:-1])
        ]
        digests = pa.array(digests, pa.binary())
        yield append_columns(
            batch.drop_columns("text"),
            grams=to_list_array(grams, offsets),
            digest=digests,
        )


class _BlockedProduct:
    """Blocked self-product of the distinct shingle sets, producing link counts."""

    def __init__(self, sets: DataFrame, least: Fraction, block_rows: int):
        self._sets = sets
        self._least = least
        self._block_rows = block_rows
        self._leading = _prefix_entries(sets, least)
        self._entries = self._in_blocks(
            self._leading.withColumn("crowd", lit(NO_GROUP))
        )
        gram_stats = self._entries.groupBy("gram").agg(
            count("*").alias("n_rows"), min_by("block", xxhash64("node")).alias("probe")
        )
        self._shared = stage(gram_stats.filter("n_rows > 1"), "shared-leads")

    def all_links(self) -> DataFrame:
        """Count every link exactly once."""
        return self._tally(
            self._entries.withColumnRenamed("crowd", "asked"), self._entries
        )

    def connecting_links(self) -> DataFrame:
        """Return a star graph for each pre-cluster, plus every link that is not internal to one."""
        hot_grams = stage(
            self._shared.filter(
                col("n_rows") > SKEW_THRESHOLD_BLOCKS * self._block_rows
            ),
            "busy",
        )
        if hot_grams.isEmpty():
            return self.all_links()
        preclusters = self._crowds(hot_grams)
        regrouped = self._leading.join(preclusters, "node", "left").withColumns(
            {"hub": coalesce("root", "hub"), "crowd": coalesce("root", lit(NO_GROUP))}
        )
        return self._across_crowds(self._in_blocks(regrouped)).unionByName(
            preclusters.withColumn("links", lit(0))
        )

    def _crowds(self, hot_grams: DataFrame) -> DataFrame:
        """Compare each hot gram's rows with its probe block and return ``node`` and ``root`` of the large components."""
        probe_group = when(col("block") == col("probe"), NO_GROUP).otherwise(0)
        probed = stage(
            salted_join(self._entries, hot_grams, "gram").withColumn(
                "crowd", probe_group
            ),
            "probed",
        )
        components = connected_components(
            self._across_crowds(probed).select("node", "root")
        )
        sizes = components.groupBy("root").agg(count("*").alias("n_rows"))
        large_components = sizes.filter(col("n_rows") > self._block_rows)
        return stage(
            salted_join(components, large_components, "root", "semi"), "crowds"
        )

    def _in_blocks(self, rows: DataFrame) -> DataFrame:
        """Hash-partition the rows of each ``hub`` into as many blocks as needed and explode their entries."""
        hub_stats = rows.groupBy("hub").agg(
            count("*").alias("n_rows"),
            ceil(
                F.sum(greatest("size", lit(ROW_GRAMS))) / (self._block_rows * ROW_GRAMS)
            ).alias("n_blocks"),
        )
        blocked = salted_join(rows, hub_stats, "hub").selectExpr(
            "node",
            "size",
            "crowd",
            "xxhash64(hub, pmod(xxhash64(node), n_blocks)) AS block",
            "inline(entries)",
        )
        return stage(blocked.drop("n_rows"), "blocked")

    def _across_crowds(self, entries: DataFrame) -> DataFrame:
        """Count the links that are not internal to a pre-cluster.

        An entry queries only the other groups containing its gram, so its own pre-cluster's blocks are never enumerated.
        """
        gram_groups = entries.selectExpr("gram", "crowd AS asked").distinct()
        queries = salted_join(entries, gram_groups, "gram", sizes=self._shared)
        return self._tally(
            queries.filter(f"crowd != asked OR crowd = {NO_GROUP}"), entries
        )

    def _tally(self, asks: DataFrame, entries: DataFrame) -> DataFrame:
        min_similarity = self._least
        tiles = _tile_rows(asks, entries, self._shared).join(
            self._sets.select("node", "n_rows", "grams"), "node"
        )
        return tiles.groupBy("low", "high").applyInArrow(
            lambda tile: _multiply_tile(tile, min_similarity), LINK_COUNTS_SCHEMA
        )


def _tile_rows(asks: DataFrame, entries: DataFrame, shared: DataFrame) -> DataFrame:
    """Return the ``node`` and ``block`` of every row needed by each tile of blocks ``low`` and ``high``.

    Each row of ``asks`` is a query entry, matched against the ``entries`` of the group in its ``asked`` column.
    """
    block_index = entries.groupBy(
        "gram", col("crowd").alias("asked"), col("block").alias("other")
    ).agg(
        count("*").alias("n_offers"),
        F.min("size").alias("min_size"),
        F.max("reach").alias("max_reach"),
    )
    asks, block_index = with_salts(asks, block_index, "gram", shared)
    return (
        asks.join(block_index, ["gram", "asked", "_salt"])
        .filter(
            "min_size <= reach AND size <= max_reach AND (block != other OR n_offers > 1)"
        )
        .selectExpr(
            "node",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .distinct()
    )


def _prefix_entries(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return each row's prefix ``entries`` and its blocking key, ``hub``.

    The entries are the grams that could be the rarest one shared with a match. An entry's ``reach`` is the
    size of the largest set that can still match using only the grams from that position onwards.
    The blocking key is the rarest prefix gram whose frequency is close to that of the last one.
    Near-duplicates usually share it regardless of their individual edits.
    """
    n_sets, n_grams = sets.selectExpr("count(*)", "nvl(sum(size(grams)), 1)").first()
    bands = sets.selectExpr(
        "node", "grams", f"node div {max(1, BAND_GRAMS * n_sets // n_grams)} AS band"
    )
    schema = "node long, size long, entries array<struct<n_rows: long, gram: long, reach: long>>"
    blocking_key = expr(
        "array_min(filter(entries, e -> 2 * e.n_rows > element_at(entries, -1).n_rows)).gram"
    )
    with WorkingTables() as tables:
        prefixes = map_with_counts(
            bands, n_grams, partial(_build_prefix_rows, least=least), schema
        )
        prefixes = stage(prefixes.withColumn("hub", blocking_key), "leading")
        tables.keep_only(prefixes)
    return prefixes


def _build_prefix_rows(sets: pa.Table, n_rows: np.ndarray, least: Fraction) -> pa.Table:
    """Select the shared grams among each set's slack + 1 rarest, breaking frequency ties by hash order."""
    grams, offsets = flatten_grams(sets)
    sizes = np.diff(offsets)
    row_idx = np.repeat(np.arange(len(sizes)), sizes)
    frequency_order = np.lexsort((n_rows, row_idx))
    grams = grams[frequency_order]
    n_rows = n_rows[frequency_order]
    remaining = offsets[row_idx + 1] - np.arange(len(row_idx))
    prefix_idx = np.flatnonzero(
        (n_rows > 1) & (remaining >= _min_overlap(sizes, least)[row_idx])
    )
    max_match_size = (
        remaining[prefix_idx] * (least.numerator + least.denominator) // least.numerator
        - sizes[row_idx[prefix_idx]]
    )
    entries = pa.StructArray.from_arrays(
        [n_rows[prefix_idx], grams[prefix_idx], max_match_size],
        ["n_rows", "gram", "reach"],
    )
    offsets = np.searchsorted(prefix_idx, offsets)
    entries = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)
    return append_columns(sets.select(["node"]), size=sizes, entries=entries).filter(
        np.diff(offsets) > 0
    )


def _multiply_tile(tile: pa.Table, least: Fraction) -> pa.Table:
    """Count the links in one tile. A diagonal tile compares a block with itself."""
    blocks = tile["block"].to_numpy()
    grams = tile["grams"].combine_chunks()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    sizes = np.diff(grams.offsets).astype(np.int64)
    overlap = overlap_counts(grams.take(left), grams.take(right))
    union = sizes[left, None] + sizes[right] - overlap
    is_linked = overlap * least.denominator >= union * least.numerator
    left_idx, right_idx = np.nonzero(
        np.triu(is_linked, 1) if low == high else is_linked
    )
    counter = LinkCounter(tile["node"].to_numpy(), tile["n_rows"].to_numpy())
    counter.add(left[left_idx], right[right_idx])
    return counter.table()
