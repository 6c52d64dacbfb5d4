"""Fixed-depth blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions, a difference cover modulo v guarantees a shift smaller than v that moves both onto
sampled positions. The sampled suffixes are ranked first. All suffixes are then sorted one bucket at a
time: directly on their first v bytes, with ties broken by looking up two sample ranks. Besides the text
and the ranks, only one bucket's sort keys are held in memory.
"""

from collections.abc import Iterator

import numpy as np

from fadeout.llm.batches import run_start_mask, ranges

# Perfect difference sets by modulus: every residue is the difference of two members.
DIFFERENCE_COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
MIN_DEPTH = 3 * min(DIFFERENCE_COVERS)
BUCKET_SUFFIXES = 2**15


class SuffixSorter:
    """Sorts suffixes by their first ``depth`` bytes, skipping those with fewer bytes left in their segment."""

    def __init__(self, text: np.ndarray, offsets: np.ndarray, depth: int):
        self._text, self._depth = text, depth
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        self._period = period = max(
            modulus for modulus in DIFFERENCE_COVERS if 3 * modulus <= depth
        )
        in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
        shifted_in_cover = in_cover[
            np.add.outer(np.arange(period), np.arange(period)) % period
        ]
        self._shift = (shifted_in_cover[:, None] & shifted_in_cover[None, :]).argmax(
            axis=2
        )
        self._cover_index = np.cumsum(in_cover) - 1

        # Limit the ranked prefix length so that a shifted comparison never goes past the sort depth.
        self._rank_depth = depth - (period - 1)
        sample = self._positions(self._rank_depth)
        sample, is_run_start = self._sort_directly(
            sample[in_cover[sample % period]], self._rank_depth
        )
        self._ranks = np.zeros(
            (len(text) // period + 1) * len(DIFFERENCE_COVERS[period]), np.int32
        )
        self._ranks[self._slot(sample)] = np.cumsum(is_run_start)

    def buckets(
        self, size: int = BUCKET_SUFFIXES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array by bucket, with a mask of the suffixes that differ from their predecessor."""
        suffixes = self._positions(self._depth)
        prefixes = (
            self._text[suffixes].astype(np.uint16) << 8 | self._text[suffixes + 1]
        )
        bucket_ids = np.cumsum(
            run_start_mask(np.cumsum(np.bincount(prefixes)) // size), dtype=np.int32
        )[prefixes]
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            suffix_array, is_run_start = self._sort_directly(
                suffixes[bucket_ids == bucket_id], self._period
            )
            self._resolve_ties(suffix_array, is_run_start)
            yield suffix_array, is_run_start

    def _positions(self, length: int) -> np.ndarray:
        return ranges(self._starts, np.maximum(self._lengths - length + 1, 0)).astype(
            np.int32
        )

    def _read(self, positions: np.ndarray, dtype: str) -> np.ndarray:
        count = len(self._text) - np.dtype(dtype).itemsize + 1
        return np.ndarray(count, dtype, self._text, strides=(1,))[positions]

    def _slot(self, positions: np.ndarray) -> np.ndarray:
        cycle = positions // self._period
        return (
            cycle * len(DIFFERENCE_COVERS[self._period])
            + self._cover_index[positions - cycle * self._period]
        )

    def _sort_directly(
        self, positions: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # Presort on the first eight bytes as integers so the string merge sort gets nearly sorted input.
        positions = positions[
            np.argsort(self._read(positions, ">u8").astype(np.uint64))
        ]
        prefixes = self._read(positions, f"S{length}")
        order = np.argsort(prefixes, kind="stable")
        return positions[order], run_start_mask(prefixes[order])

    def _resolve_ties(self, suffix_array: np.ndarray, is_run_start: np.ndarray) -> None:
        """Sort all groups of tied suffixes in place with a vectorised three-way quicksort."""
        active = np.arange(len(suffix_array))
        while len(
            active := active[
                ~(is_run_start[active] & np.roll(is_run_start[active], -1))
            ]
        ):
            run_starts = np.flatnonzero(is_run_start[active])
            run_lengths = np.diff(run_starts, append=len(active))
            suffixes = suffix_array[active]
            signs = self._compare(
                suffixes,
                np.repeat(suffixes[run_starts + run_lengths // 2], run_lengths),
            )
            sort_keys = np.repeat(3 * run_starts, run_lengths) + signs
            order = np.argsort(sort_keys, kind="stable")
            suffix_array[active], is_run_start[active] = suffixes[
                order
            ], run_start_mask(sort_keys[order])
            active = active[signs[order] != 0]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return -1, 0 or 1 for suffix pairs tied on the first period, comparing ranks, then remaining bytes."""
        shift = self._shift[left % self._period, right % self._period]
        signs = np.sign(
            self._ranks[self._slot(left + shift)]
            - self._ranks[self._slot(right + shift)]
        )
        tied = np.flatnonzero((signs == 0) & (left != right))
        left_tail, right_tail = (
            self._read(s[tied] + self._rank_depth, f"S{self._period - 1}")
            for s in (left, right)
        )
        differs = left_tail != right_tail
        signs[tied[differs]] = np.where(left_tail[differs] > right_tail[differs], 1, -1)
        return signs
