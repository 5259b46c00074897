"""Shingle sets and their parity sketches.

A parity sketch is an array of cells, with each shingle XORed into the cell selected by its hash. Shingles
shared by two sets cancel out, so the number of cells in which two sketches differ (their Hamming distance)
is at most the size of the sets' symmetric difference. Sketches with 64-bit cells provide the join keys, and
sketches with one-bit cells prune most candidate pairs before the exact set comparison.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

# Band b holds the sets of up to FIRST_BAND_SIZE * BAND_RATIO ** b shingles.
FIRST_BAND_SIZE = 256
BAND_RATIO = 4
# The low bits of a signature encode its band.
BAND_MASK = 31
# Sketches are sized so that a band's largest sets occupy this multiple of the number of cells that may differ.
CELL_COUNT_FACTOR = 1.25
MIN_JACCARD_PERCENT = 60

# An odd 64-bit constant derived from the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WORD_BATCH_SIZE = 1 << 16
VALUE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not MIN_JACCARD_PERCENT <= self.percent <= 100:
            raise ValueError(
                f"words must be positive, and percent from {MIN_JACCARD_PERCENT} to 100"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A non-blank text shorter than a shingle gives one hash."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.words, len(word_hashes))
        n_shingles = len(word_hashes) - width + 1
        hashes = word_hashes[:n_shingles].copy()
        for offset in range(1, width):
            hashes *= HASH_MULTIPLIER
            hashes += word_hashes[offset : offset + n_shingles]
        hashes.sort()
        return hashes[_find_run_starts(hashes)]

    def max_difference(
        self, size: int | np.ndarray, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def tolerances(self, size: int) -> dict[int, int]:
        """Map each band in which a set of ``size`` may have a match to the maximum number of differing cells.

        A pair is compared in the band of its smaller set.
        """
        min_size = -(-size * self.percent // 100)
        max_size = size * 100 // self.percent
        own_band = _band_for_size(size)
        lower_tolerances = {
            band: self.max_difference(size, _band_size(band))
            for band in range(_band_for_size(min_size), own_band)
        }
        return {**lower_tolerances, own_band: self.max_difference(size, max_size)}

    def signatures(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each of the set's bands, yield its tolerance and one join key per occupied sketch cell.

        By the pigeonhole principle, every matching set shares at least one of any ``tolerance + 1`` of these keys.
        Sets that occupy too few cells for this guarantee get a sentinel key, so they all join with each other.
        """
        for band, tolerance in self.tolerances(len(shingles)).items():
            cells = shingles >> np.uint64(64 - self._cell_bits(band))
            run_starts = np.flatnonzero(_find_run_starts(cells))
            keys = (
                np.bitwise_xor.reduceat(shingles, run_starts)
                + cells[run_starts] * HASH_MULTIPLIER
            )
            if len(keys) <= tolerance:
                keys = np.append(keys, np.uint64(0))
            yield tolerance, keys.view(np.int64) & ~BAND_MASK | band

    def linked(self, sets: Sequence[np.ndarray], pairs: np.ndarray) -> np.ndarray:
        """Filter ``pairs``, a 2 x N array of indices into ``sets``, to the columns whose sets match."""
        sizes = np.array([len(shingles) for shingles in sets])
        distances = _count_bits(_build_bit_sketches(sets, sizes), pairs, np.bitwise_xor)
        pairs = pairs[:, distances <= self.max_difference(*sizes[pairs])]
        intersection_sizes = compute_intersection_sizes(sets, pairs)
        return pairs[
            :,
            100 * intersection_sizes
            >= self.percent * (sizes[pairs].sum(axis=0) - intersection_sizes),
        ]

    def _cell_bits(self, band: int) -> int:
        size, bits = _band_size(band), 1
        min_occupied_cells = (
            CELL_COUNT_FACTOR * size * (100 - self.percent) / self.percent
        )
        while -(2**bits) * math.expm1(-size / 2**bits) < min_occupied_cells:
            bits += 1
        return bits


def compute_intersection_sizes(
    sets: Sequence[np.ndarray], pairs: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each given pair of ``sets``, using bitmaps of values found in multiple sets."""
    intersection_sizes = np.zeros(pairs.shape[1], np.int64)
    if not len(intersection_sizes):
        return intersection_sizes
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    _, value_ids, value_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = value_counts > 1
    set_ids = set_ids[is_shared[value_ids]]
    bit_indices = (np.cumsum(is_shared) - 1)[value_ids[is_shared[value_ids]]]
    n_shared = int(is_shared.sum())
    for start in range(0, n_shared, VALUE_BATCH_SIZE):
        width = min(VALUE_BATCH_SIZE, n_shared - start)
        in_batch = (bit_indices >= start) & (bit_indices < start + width)
        intersection_sizes += _count_bits(
            _build_parity_bitmaps(
                len(sets), width, set_ids[in_batch], bit_indices[in_batch] - start
            ),
            pairs,
            np.bitwise_and,
        )
    return intersection_sizes


def _band_size(band: int) -> int:
    return FIRST_BAND_SIZE * BAND_RATIO**band


def _band_for_size(size: int) -> int:
    return next(band for band in range(BAND_MASK + 1) if size <= _band_size(band))


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def _build_bit_sketches(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    width = 2 * int(sizes.max())
    bit_indices = (np.concatenate(sets) % np.uint64(width)).astype(np.int64)
    return _build_parity_bitmaps(
        len(sets), width, np.repeat(np.arange(len(sets)), sizes), bit_indices
    )


def _build_parity_bitmaps(
    n_rows: int, width: int, row_indices: np.ndarray, bit_indices: np.ndarray
) -> np.ndarray:
    """Build ``width``-bit bitmaps, packed into 64-bit words, by toggling each given (row, bit) position."""
    bitmaps = np.zeros((n_rows, -(-width // 64)), np.uint64)
    bit_masks = np.uint64(1) << (bit_indices & 63).astype(np.uint64)
    np.bitwise_xor.at(
        bitmaps.reshape(-1),
        row_indices * bitmaps.shape[1] + (bit_indices >> 6),
        bit_masks,
    )
    return bitmaps


def _count_bits(
    bitmaps: np.ndarray, pairs: np.ndarray, bitwise_op: Callable
) -> np.ndarray:
    counts = np.empty(pairs.shape[1], np.int64)
    step = max(1, WORD_BATCH_SIZE // bitmaps.shape[1])
    for i in range(0, len(counts), step):
        counts[i : i + step] = np.bitwise_count(
            bitwise_op(*bitmaps.take(pairs[:, i : i + step], axis=0))
        ).sum(axis=1)
    return counts
