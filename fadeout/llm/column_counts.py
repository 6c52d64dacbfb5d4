"""Count the rows containing each column of a sparse matrix, without shuffling one record per entry.

Rows are grouped into *bands*, and columns (64-bit hashes) are partitioned into *buckets*. Each band emits
one list of distinct columns and partial counts per bucket. Each bucket sums the counts and returns the columns
that occur in more than one row. A column present in every row therefore costs one entry per band and causes no skew.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fadeout.llm.batches import (
    run_start_mask,
    append_columns,
    to_list_array,
    lengths_to_offsets,
)
from fadeout.llm.staging import stage

BUCKET_GRAMS = 2**20

_COUNTS_SCHEMA = "band long, grams array<long>, n_rows array<long>"


def map_with_counts(
    df: DataFrame,
    n_grams: float,
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each ``band`` and the document frequency of each of its flattened ``grams``.

    ``df`` must be a staged table of about ``n_grams`` entries in which each band's rows are contiguous.
    """
    count_by_band = partial(
        _count_grams_by_band, n_buckets=max(1, math.ceil(n_grams / BUCKET_GRAMS))
    )
    partial_counts = df.select("band", "grams").mapInArrow(
        count_by_band, f"bucket long, {_COUNTS_SCHEMA}"
    )
    shared_counts = stage(
        partial_counts.groupBy("bucket").applyInArrow(
            _count_shared_grams, _COUNTS_SCHEMA
        ),
        "shared",
    )

    def apply_with_counts(band: pa.Table, counts: pa.Table) -> pa.Table:
        indices = pc.index_in(
            _flatten_column(band, "grams"), _flatten_column(counts, "grams")
        )
        return func(
            band,
            _flatten_column(counts, "n_rows").take(indices).fill_null(1).to_numpy(),
        )

    return (
        df.groupBy("band")
        .cogroup(shared_counts.groupBy("band"))
        .applyInArrow(apply_with_counts, schema)
    )


def flatten_grams(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ``grams`` column and each row's offset into it."""
    return _flatten_column(table, "grams").to_numpy(), lengths_to_offsets(
        pc.list_value_length(table["grams"]).to_numpy()
    )


def _flatten_column(table: pa.Table, column: str) -> pa.Array:
    return table[column].combine_chunks().flatten()


def _count_grams_by_band(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bands = batch["band"].to_numpy()
        boundaries = [*np.flatnonzero(run_start_mask(bands)), len(bands)]
        for start, end in zip(boundaries, boundaries[1:]):
            grams, n_rows = np.unique(
                batch["grams"][start:end].flatten().to_numpy(), return_counts=True
            )
            buckets = (((grams >> 32) + 2**31) * n_buckets) >> 32
            run_starts = np.flatnonzero(run_start_mask(buckets))
            offsets = np.append(run_starts, len(grams))
            keys = pa.record_batch(
                {
                    "bucket": buckets[run_starts],
                    "band": np.full(len(run_starts), bands[start]),
                }
            )
            yield append_columns(
                keys,
                grams=to_list_array(grams, offsets),
                n_rows=to_list_array(n_rows, offsets),
            )


def _count_shared_grams(bucket: pa.Table) -> pa.Table:
    grams, offsets = flatten_grams(bucket)
    gram_indices = pa.array(grams).dictionary_encode().indices.to_numpy()
    n_rows = np.bincount(
        gram_indices, _flatten_column(bucket, "n_rows").to_numpy()
    ).astype(np.int64)[gram_indices]
    is_shared = n_rows > 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    columns = {
        "grams": to_list_array(grams[is_shared], offsets),
        "n_rows": to_list_array(n_rows[is_shared], offsets),
    }
    return append_columns(bucket.select(["band"]), **columns).filter(
        np.diff(offsets) > 0
    )
