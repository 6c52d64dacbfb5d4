"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = TypeVar("Rows", pa.RecordBatch, pa.Table)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, excluding its last row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        boundaries = [
            *np.flatnonzero(run_start_mask(byte_offsets // max_bytes)),
            batch.num_rows,
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def append_columns(batch: Rows, **columns: np.ndarray | pa.Array) -> Rows:
    """Return the batch or table with the given columns appended."""
    for name, values in columns.items():
        batch = batch.append_column(
            name, values if isinstance(values, pa.Array) else pa.array(values)
        )
    return batch


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``values`` split at ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``values`` split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, each word's index in it and per-text word offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    indices = words.indices.to_numpy()
    empty_positions = np.flatnonzero(indices == pc.index(words.dictionary, "").as_py())
    offsets = word_lists.offsets.to_numpy()
    return (
        words.dictionary,
        np.delete(indices, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return a 64-bit hash of each word and per-text word offsets."""
    data, offsets = to_byte_buffer(texts)
    # Insert a space before each text as a separator, and append eight so that 8-byte reads stay in bounds.
    data = np.insert(data, np.pad(offsets, (0, 7), "edge"), 0x20)
    boundaries = np.flatnonzero(
        run_start_mask((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    )
    starts = boundaries[1::2]
    lengths = boundaries[2::2] - boundaries[1::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        remaining_bytes = remaining_bytes.view(np.uint64)
        chunks = uint64_view[positions] << (64 - 8 * np.minimum(remaining_bytes, 8))
        return mix_hash64(chunks + remaining_bytes * np.uint64(0xD1B54A32D192ED03))

    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_indices] - 1) // 8
    indices = np.repeat(long_word_indices, n_extra_chunks)
    chunk_offsets = 8 * ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        indices,
        hash_chunks(starts[indices] + chunk_offsets, lengths[indices] - chunk_offsets),
    )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
