"""Exact substring deduplication: use suffix arrays to remove long byte strings that occur more than once.

The corpus does not fit in one task, and a row per suffix would be many times its size. Suffixes are therefore
partitioned into shards by their *anchor*, a minimizer computed only from their first ``min_bytes`` bytes.
Suffixes that share that prefix have the same anchor. Consecutive suffixes usually do too, so they are
shuffled together as one *segment* of text. Segments whose anchor occurs only once are filtered out. Each
shard's suffix array is built blockwise (:mod:`fadeout.llm.suffix_sort`), and adjacent entries with equal
prefixes are the duplicates. Hashes only partition the text; matches are confirmed by comparing bytes.

An anchor with too much text for one shard is a hot key, flagged as ``crowded``. Its segments are deduplicated
and repartitioned by longer anchors, and finally by the full ``min_bytes`` prefix.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    collect_set,
    count,
    lit,
    nvl,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from fadeout.functions.frames import union_all
from fadeout.llm.batches import (
    split_batches_by_bytes,
    to_byte_buffer,
    run_start_mask,
    append_columns,
    ranges,
    mix_hash64,
)
from fadeout.llm.staging import (
    DOCUMENT_KEY,
    join_to_documents,
    key_columns,
    stage,
    unique_column_name,
    text_or_empty,
)
from fadeout.llm.suffix_sort import MIN_DEPTH, SuffixSorter
from fadeout.operators.skew import salted_join

SHARD_BYTES = 2 * 2**20
SCAN_BYTES = 2**17
RUN_SUFFIXES = 256
SEGMENT_ROWS = 2**14

_PASSAGE_KEY = [*DOCUMENT_KEY, "origin"]
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``removed`` (maximal repeated spans of the text's UTF-8 bytes) and ``remaining`` (all other bytes).

    A byte is removed if it is part of a ``min_bytes``-long substring that also occurs at another position, in
    any document. All occurrences are removed, so duplicate rows lose all their text. Matches never cross
    document boundaries, and nothing is removed from null or shorter texts. Span ends are exclusive. Spans may
    split a multi-byte character, which is why ``remaining`` is binary.
    """
    if min_bytes < MIN_DEPTH:
        raise ValueError(f"min_bytes must be at least {MIN_DEPTH}")
    content = text_or_empty().cast("binary")
    passages = documents.select(
        *key_columns(), lit(0).cast("long").alias("origin"), content.alias("bytes")
    )
    spans_col = unique_column_name(documents, "found")
    repeats = _find_repeated_spans(passages, min_bytes, shard_bytes).groupBy(
        *DOCUMENT_KEY
    )
    repeats = stage(
        repeats.agg(sort_array(collect_set(struct("start", "end"))).alias(spans_col)),
        "repeats",
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, f"removed {_SPANS_TYPE}, remaining binary"
    )
    return (
        join_to_documents(documents, repeats)
        .withColumn(
            spans_col,
            remove_spans_udf(when(col(spans_col).isNotNull(), content), spans_col),
        )
        .withColumns(
            {
                "removed": col(spans_col).removed,
                "remaining": nvl(col(spans_col).remaining, content),
            }
        )
        .drop(spans_col)
    )


def find_anchor_runs(
    text: np.ndarray, offsets: np.ndarray, length: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of consecutive suffixes that share an anchor.

    The arrays hold each run's start offset, suffix count, anchor hash and whether the anchor recurs within it.
    Every suffix with at least ``length`` bytes left in its passage belongs to one run. Its anchor starts at
    the 8-byte word with the smallest hash, with ties broken by leftmost position.
    """
    for base in range(0, len(text) - length + 1, SCAN_BYTES):
        block = text[base : base + SCAN_BYTES + length - 1]
        words = np.ndarray(len(block) - 7, "<u8", block, strides=(1,)).copy()
        anchor_offsets = _sliding_argmin(
            words[: len(block) - anchor_bytes + 1], length - anchor_bytes + 1
        )

        boundaries = np.concatenate([offsets, offsets - length + 1]) - base
        is_start = run_start_mask(anchor_offsets)
        is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
        starts = np.flatnonzero(is_start)
        ends = np.append(starts[1:], len(is_start))
        in_bounds = (
            base + starts + length
            <= offsets[np.searchsorted(offsets, base + starts, "right")]
        )
        starts, ends = starts[in_bounds], ends[in_bounds]

        anchors = np.zeros(len(starts), np.uint64)
        anchor_offsets = anchor_offsets[starts]
        for shift in [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]:
            anchors = mix_hash64(anchors + words[anchor_offsets + shift])

        # Periodic text repeats the same anchor, so merge those runs, then split them every RUN_SUFFIXES suffixes.
        is_start = run_start_mask(anchors) | (starts != np.roll(ends, 1))
        is_end = np.roll(is_start, -1)
        starts = starts[is_start]
        ends = ends[is_end]
        anchors = anchors[is_start]
        recurs = ~is_end[is_start]
        n_chunks = -((starts - ends) // RUN_SUFFIXES)
        starts = np.repeat(starts, n_chunks) + ranges(0, n_chunks) * RUN_SUFFIXES
        counts = np.minimum(np.repeat(ends, n_chunks) - starts, RUN_SUFFIXES)
        yield base + starts, counts, np.repeat(anchors, n_chunks).view(
            np.int64
        ), np.repeat(recurs, n_chunks)


def _sliding_argmin(words: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window of ``width`` words."""
    index_mask = np.uint64(2**32 - 1)
    keys = words * np.uint64(0x9E3779B97F4A7C15) & ~index_mask | np.arange(
        len(words), dtype=np.uint64
    )
    current_width = 1
    while step := min(current_width, width - current_width):
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return (keys & index_mask).view(np.int64)


def _find_repeated_spans(
    passages: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return spans (``DOCUMENT_KEY``, ``start``, ``end``) that together cover exactly the repeated substrings."""
    segment_dfs, span_dfs = [], []
    for anchor_bytes in (length // 2, length - length // 8, length):
        segments = _find_candidate_segments(passages, length, anchor_bytes, shard_bytes)
        segment_dfs.append(segments.filter("NOT crowded"))
        if segments.filter("crowded").isEmpty():
            break
        passages, duplicate_spans = _deduplicate_segments(segments.filter("crowded"))
        span_dfs.append(duplicate_spans)
    else:
        segment_dfs.append(passages)

    segments = union_all(segment_dfs)
    n_shards = (segments.agg(F.sum("n_bytes")).first()[0] or 0) // shard_bytes + 1
    shards = segments.select(
        *_PASSAGE_KEY, "bytes", pmod("anchor", lit(n_shards)).alias("shard")
    )
    shard_spans = shards.groupBy("shard").applyInArrow(
        lambda shard: _find_repeats_in_shard(shard, length),
        "id_key long, text_key long, start long, end long",
    )
    return union_all([shard_spans, *span_dfs])


def _find_candidate_segments(
    passages: DataFrame, length: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, in a schema that can be reprocessed as passages."""
    passages = passages.select(*_PASSAGE_KEY, "bytes")
    runs = passages.mapInArrow(
        partial(_list_runs, length=length, anchor_bytes=anchor_bytes),
        "id_key long, text_key long, origin long, start long, n_bytes long, anchor long, recurs boolean",
    )
    runs = stage(runs, "runs")
    anchor_stats = runs.groupBy("anchor").agg(
        count("*").alias("n_rows"),
        bool_or("recurs").alias("recurs"),
        (F.sum("n_bytes") > shard_bytes).alias("crowded"),
    )
    repeated_anchors = stage(
        anchor_stats.filter("n_rows > 1 OR recurs").drop("recurs"), "anchors"
    )
    candidate_runs = (
        salted_join(runs, repeated_anchors, "anchor")
        .groupBy(*_PASSAGE_KEY)
        .agg(
            sort_array(
                collect_set(struct("start", "n_bytes", "anchor", "crowded"))
            ).alias("runs")
        )
    )
    segments = passages.join(stage(candidate_runs, "wanted"), _PASSAGE_KEY).mapInArrow(
        _extract_segments,
        "id_key long, text_key long, origin long, n_bytes long, anchor long, crowded boolean, bytes binary",
    )
    return stage(segments, "segments")


def _list_runs(
    batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "bytes", SHARD_BYTES):
        text, offsets = to_byte_buffer(batch["bytes"])
        if runs := list(find_anchor_runs(text, offsets, length, anchor_bytes)):
            starts, counts, anchors, recurs = map(np.concatenate, zip(*runs))
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            yield append_columns(
                batch.select(_PASSAGE_KEY).take(row_indices),
                start=starts - offsets[row_indices],
                n_bytes=counts + length - 1,
                anchor=anchors,
                recurs=recurs,
            )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "bytes", SHARD_BYTES):
        texts, all_runs = batch["bytes"].to_pylist(), batch["runs"].flatten()
        all_row_indices = np.repeat(
            np.arange(len(texts)), np.diff(batch["runs"].offsets)
        )
        for first in range(0, len(all_runs), SEGMENT_ROWS):
            runs = all_runs[first : first + SEGMENT_ROWS]
            row_indices = all_row_indices[first : first + SEGMENT_ROWS]
            starts = runs.field("start").to_numpy()
            sizes = runs.field("n_bytes").to_numpy()
            slices = zip(
                row_indices.tolist(), starts.tolist(), (starts + sizes).tolist()
            )
            yield append_columns(
                batch.select(DOCUMENT_KEY).take(row_indices),
                origin=batch["origin"].to_numpy()[row_indices] + starts,
                n_bytes=sizes,
                anchor=runs.field("anchor"),
                crowded=runs.field("crowded"),
                bytes=pa.array(
                    [texts[row_index][start:end] for row_index, start, end in slices],
                    pa.binary(),
                ),
            )


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the segments deduplicated by content, and the spans of all segments that occur more than once."""
    segments = segments.withColumn("digest", unhex(sha2("bytes", 256)))
    canonical_row = F.min(
        struct(*(name for name in segments.columns if name != "digest"))
    )
    groups = stage(
        segments.groupBy("digest").agg(
            count("*").alias("n_rows"), canonical_row.alias("one")
        ),
        "kinds",
    )
    spans = segments.selectExpr(
        *DOCUMENT_KEY, "origin AS start", "origin + n_bytes AS end", "digest"
    )
    return groups.select("one.*"), salted_join(
        spans, groups.filter("n_rows > 1"), "digest", "semi"
    ).drop("digest")


def _find_repeats_in_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return spans covering the ``length``-byte prefixes shared by adjacent entries in the shard's suffix array."""
    text, offsets = to_byte_buffer(shard["bytes"].combine_chunks())
    is_repeated = np.zeros(len(text), bool)
    for sorted_suffixes, is_group_start in SuffixSorter(
        text, offsets, length
    ).buckets():
        is_repeated[sorted_suffixes] = ~(is_group_start & np.roll(is_group_start, -1))
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = shard["origin"].to_numpy()[row_indices] - offsets[row_indices]
    return append_columns(
        shard.select(DOCUMENT_KEY).take(row_indices),
        start=starts + shift,
        end=ends + shift + length - 1,
    )


def _remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's sorted spans where they overlap or touch, and concatenate the bytes outside them."""
    merged, remaining = [], []
    for content, doc_spans in zip(contents.to_pylist(), spans):
        if content is None:
            merged.append([])
            remaining.append(None)
            continue
        starts, ends = (
            doc_spans.values.field(name).to_numpy() for name in ("start", "end")
        )
        max_ends = np.maximum.accumulate(ends)
        is_start = starts > np.append(-1, max_ends[:-1])
        starts, ends = (
            starts[is_start].tolist(),
            max_ends[np.roll(is_start, -1)].tolist(),
        )
        merged.append(list(zip(starts, ends)))
        remaining.append(
            b"".join(content[a:b] for a, b in zip([0, *ends], [*starts, None]))
        )
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    columns = [pa.array(merged, span_type), pa.array(remaining, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["removed", "remaining"])
