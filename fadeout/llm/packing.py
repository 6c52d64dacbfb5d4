"""Pack documents into context windows using best-fit decreasing (Ding et al., 2024).

Only documents longer than a window are split, into full-window chunks plus a remainder. The chunks are
hash-partitioned into shards of a few thousand documents, and each shard is packed in descending length order
using one segment tree. Sharding wastes less than one window per shard. Token ids are shuffled once, and a
task tracks only the remaining capacity of its windows.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from fadeout.llm.batches import (
    to_binary_array,
    split_batches_by_bytes,
    to_byte_buffer,
    append_columns,
    lengths_to_offsets,
    ranges,
)
from fadeout.llm.staging import text_or_empty
from fadeout.llm.tokens import TextEncoder

CONTEXT_WINDOW = 4096
SHARD_DOCUMENTS = 4096
BATCH_BYTES = 4 * 2**20
# Caching tokenized words only pays off when a task processes many documents.
TASK_DOCUMENTS = 50_000
# Number of low bits in a sequence id that hold the window index. The high bits hold the shard id.
WINDOW_BITS = 32

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long"


class BestFitPacker:
    """Best-fit bin packer that indexes open windows by remaining capacity in a max segment tree."""

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window)]
        self._n_windows = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting window, or a new one, and return the window index and offset."""
        if self._largest[1] >= length:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._largest[2 * node] < length)
            capacity = node - self._leaves
            window_index = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            window_index = self._n_windows
            capacity = self._window
            self._n_windows += 1
        if capacity > length:
            self._with_room[capacity - length].append(window_index)
            self._refresh(capacity - length)
        return window_index, self._window - capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._largest[node] != max_capacity:
            self._largest[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._largest[node ^ 1])


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = CONTEXT_WINDOW,
    by_word: bool = False,
    docs_per_shard: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most ``window`` tokens.

    The columns are ``doc_id``, ``start`` within the document's ``doc_tokens``, ``length``, ``sequence_id``,
    ``offset`` within the sequence, and the token ``ids`` as little-endian uint32 values. Sequence ids are
    unique but not consecutive. ``end_id`` is appended to every document, so a null or empty text yields only
    that token. Duplicate rows are each packed; without duplicates, the result is independent of partitioning.
    See :class:`TextEncoder` for ``by_word``. The tokenizer file only needs to exist on the driver.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    n_documents = documents.count()
    n_shards = n_documents // docs_per_shard + 1
    row_key = xxhash64("doc_id", "text").alias("row_key")
    texts = documents.select(
        col("doc_id").cast("long"), row_key, text_or_empty().alias("text")
    )
    if by_word:
        texts = texts.coalesce(
            max(sc.defaultParallelism, n_documents // TASK_DOCUMENTS)
        )
    chunks = texts.mapInArrow(
        lambda batches: _chunk_documents(
            batches, TextEncoder(tokenizer_json.value, by_word), end_id, window
        ),
        f"{_CHUNK_SCHEMA}, row_key long, copy_no long, low_halves binary, high_halves binary",
    )
    return (
        chunks.withColumn("draw", xxhash64("row_key", "start", "copy_no"))
        .withColumn("shard", pmod("draw", lit(n_shards)))
        .repartition("shard")
        .sortWithinPartitions("shard", desc("length"), "draw")
        .mapInArrow(
            partial(_pack_chunks, window=window),
            f"{_CHUNK_SCHEMA}, sequence_id long, offset long, ids binary",
        )
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Concatenate chunks into one row per sequence, with ``sequence_id``, ``n_tokens`` and ``ids``.

    ``ids`` is padded to ``window`` tokens unless ``n_tokens`` is a power of two.
    """
    padding = lit(pad_id.to_bytes(4, "little").hex())
    n_pad_tokens = expr(f"if(bit_count(n_tokens) = 1, 0, int({window} - n_tokens))")
    sorted_chunks = sort_array(
        collect_list(struct("offset", F.hex("ids").alias("digits")))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            array_join(sorted_chunks.digits, "").alias("ids"),
        )
        .withColumn("ids", unhex(concat("ids", repeat(padding, n_pad_tokens))))
    )


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them into chunks of at most ``window`` tokens.

    The low and high 16 bits of the ids go in separate columns because the high bits compress well in the shuffle.
    """
    key_counts = Counter()
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        n_chunks = -(-doc_lengths // window)
        row_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
        starts = ranges(0, n_chunks) * window
        chunk_lengths = np.minimum(doc_lengths[row_indices] - starts, window)
        yield append_columns(
            batch.select(["doc_id"]).take(row_indices),
            start=starts,
            length=chunk_lengths,
            doc_tokens=doc_lengths[row_indices],
            row_key=batch["row_key"].take(row_indices),
            copy_no=np.fromiter(
                _duplicate_indexes(batch["row_key"].to_pylist(), key_counts), np.int64
            )[row_indices],
            low_halves=to_binary_array(
                ids.astype("<u2"), lengths_to_offsets(chunk_lengths)
            ),
            high_halves=to_binary_array(
                (ids >> 16).astype("<u2"), lengths_to_offsets(chunk_lengths)
            ),
        )


def _duplicate_indexes(row_keys: list[int], key_counts: Counter) -> Iterator[int]:
    """Yield each row's occurrence index within the task, used as a salt to spread duplicates across shards.

    Only identical rows can swap indices, so a task retried in a different row order produces the same shards.
    """
    for row_key in row_keys:
        yield key_counts[row_key]
        key_counts[row_key] += 1


def _pack_chunks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    current_shard, packer = None, None
    for batch in split_batches_by_bytes(batches, "low_halves", BATCH_BYTES):
        shards, placements = batch["shard"].to_numpy(), []
        for shard, length in zip(shards.tolist(), batch["length"].to_numpy().tolist()):
            if shard != current_shard:
                current_shard = shard
                packer = BestFitPacker(window)
            placements.append(packer.place(length))
        window_indices, offsets = np.array(placements, np.int64).T
        low, high = (
            to_byte_buffer(batch[column])[0].view("<u2")
            for column in ("low_halves", "high_halves")
        )
        yield append_columns(
            batch.select(["doc_id", "start", "length", "doc_tokens"]),
            sequence_id=shards << WINDOW_BITS | window_indices,
            offset=offsets,
            ids=to_binary_array(
                high.astype("<u4") << 16 | low,
                lengths_to_offsets(batch["length"].to_numpy()),
            ),
        )
