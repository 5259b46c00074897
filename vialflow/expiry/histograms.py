"""Executor-side forest training: build label histograms by node and bin, and find the best splits.

Each row has one bin per column. A cell is a global bin index across all columns. For each node and cell, a
histogram stores the row count as the real part and the label sum as the imaginary part. Labels are whole days,
so the sums are exact regardless of aggregation order.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from vialflow.expiry.routes import (
    pack_bitmap,
    lookup_by_path,
    traverse_depth_first,
    unpack_bitmap,
    decode_row_paths,
    compute_branch_bitmaps,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A split sends a row right if its bin is above ``cell`` (numeric) or equal to it (categorical). ``node`` is 2k
# for the left child of the previous level's k-th split, and 2k + 1 for the right child.
SPLIT_DTYPE = np.dtype(
    [("node", "i4"), ("cell", "i4"), ("left", "c16"), ("right", "c16")]
)

# Maps a row's 16-bit random draw to its bootstrap weight, which is Poisson with mean 1.
POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)
_IN_BAG_THRESHOLD = int(POISSON_LOOKUP.searchsorted(1))

# Adjacent columns are bundled into a joint histogram as long as there are at least this many rows per entry.
ROWS_PER_HISTOGRAM_ENTRY = 2
COLUMNS_PER_BUNDLE = 8


class BinLayout(NamedTuple):
    """Each column's bin offset, followed by the total bin count. The first ``ordered`` columns are numeric."""

    starts: np.ndarray
    ordered: int

    def inputs(self) -> np.ndarray:
        """Map each cell to the index of its numeric or one-hot feature in the feature vector."""
        numeric_indices = np.repeat(
            np.arange(self.ordered), np.diff(self.starts)[: self.ordered]
        )
        return np.append(
            numeric_indices,
            self.ordered + np.arange(self.starts[-1] - len(numeric_indices)),
        )

    def bundles(self, max_bins: int) -> Iterator[range]:
        """Yield column ranges with at most ``max_bins`` joint bins. A single column may exceed the limit."""
        num_bins, start = np.diff(self.starts).tolist(), 0
        for end in range(1, len(num_bins) + 1):
            if (
                end == len(num_bins)
                or end - start == COLUMNS_PER_BUNDLE
                or math.prod(num_bins[start : end + 1]) > max_bins
            ):
                yield range(start, end)
                start = end


class Route(NamedTuple):
    """Traversal ``steps`` to the smaller children of a tree's deepest splits, and the ``paths`` of those splits."""

    steps: np.ndarray
    paths: np.ndarray

    @classmethod
    def of(cls, levels: Sequence[np.ndarray]) -> "Route":
        """Build the route through ``levels``. If there are none, all rows stay at the root."""
        if not levels:
            return cls(np.zeros((0, 4), int), np.zeros(1, int))
        splits = np.concatenate(levels)
        offsets = np.cumsum([0, *map(len, levels)])
        children = np.full(2 * len(splits), -1)
        for parent_offset, offset, level in zip(offsets, offsets[1:], levels[1:]):
            children[2 * parent_offset + level["node"]] = offset + np.arange(len(level))
        order, depths, paths = np.array(
            traverse_depth_first(children.reshape(-1, 2).tolist())
        ).T
        selects_right = np.append(
            np.ones(offsets[-2], int), get_smaller_children(levels[-1]) % 2
        )
        steps = np.column_stack(
            [splits["cell"][order], depths, paths, selects_right[order]]
        )
        return cls(steps, paths[order.argsort()[offsets[-2] :]])


def draw_bootstrap_bits(seed: Sequence[int], num_rows: int) -> np.ndarray:
    """Draw a random 16-bit integer for each row."""
    return (
        np.random.SFC64(seed).random_raw(num_rows // 4 + 1).view(np.uint16)[:num_rows]
    )


def accumulate_histograms(
    histograms: dict[int, np.ndarray],
    routes: dict[int, Route],
    layout: BinLayout,
    blocks: Sequence[tuple],
    seed: int,
) -> None:
    """Add ``blocks`` to each tree's histogram in place. A histogram has one row per path in the tree's route.

    Each block is a ``(block_id, labels, bins)`` tuple.
    """
    block_ids, block_labels, block_bins = zip(*blocks)
    labels = np.concatenate(block_labels, dtype=np.int64)
    bins = np.hstack(block_bins)
    num_rows = len(labels)
    num_bins = np.diff(layout.starts).tolist()
    min_label = int(labels.min())
    # Pack the row count (low bits) and label sum (high bits) into one integer. Split wide label ranges into digits.
    count_bits = (num_rows * int(POISSON_LOOKUP[-1])).bit_length()
    digit_bits = 63 - 2 * count_bits
    digits = {
        shift: (labels - min_label >> shift & (1 << digit_bits) - 1) << count_bits | 1
        for shift in range(
            0, max(int(labels.max()) - min_label, 1).bit_length(), digit_bits
        )
    }

    @cache
    def get_right_bitmap(cell: int) -> np.ndarray:
        column = np.searchsorted(layout.starts, cell, "right") - 1
        bin_index = int(cell - layout.starts[column])
        return pack_bitmap(
            bins[column] > bin_index
            if column < layout.ordered
            else bins[column] == bin_index
        )

    @cache
    def get_joint_bins(bundle: range) -> np.ndarray:
        joint_bins = np.zeros(
            num_rows,
            np.min_scalar_type(math.prod(num_bins[column] for column in bundle)),
        )
        for column in bundle:
            joint_bins *= num_bins[column]
            joint_bins += bins[column]
        return joint_bins

    for tree, (steps, paths) in routes.items():
        draws = np.concatenate(
            [
                draw_bootstrap_bits([seed, block_id, tree], len(y))
                for block_id, y in zip(block_ids, block_labels)
            ]
        )
        bitmaps, mask, num_nodes = (
            compute_branch_bitmaps(steps, get_right_bitmap, num_rows),
            draws >= _IN_BAG_THRESHOLD,
            len(paths),
        )
        if len(bitmaps):
            mask &= unpack_bitmap(bitmaps[-1])[:num_rows]
        rows = np.flatnonzero(mask)
        shapes = {
            bundle: num_bins[bundle.start : bundle.stop]
            for bundle in layout.bundles(
                len(rows) // (ROWS_PER_HISTOGRAM_ENTRY * num_nodes)
            )
        }
        stride = max(map(math.prod, shapes.values()))
        offsets = lookup_by_path(
            paths,
            stride * np.arange(num_nodes),
            decode_row_paths(bitmaps[:-1], num_rows).take(rows),
        )
        for shift, values in digits.items():
            weighted = values.take(rows) * POISSON_LOOKUP.take(draws.take(rows))
            packed = []
            for bundle, shape in shapes.items():
                joint_hist = np.zeros((num_nodes, stride), np.int64)
                np.add.at(
                    joint_hist.reshape(-1),
                    offsets + get_joint_bins(bundle).take(rows),
                    weighted,
                )
                joint_hist = joint_hist[:, : math.prod(shape)].reshape(
                    num_nodes, *shape
                )
                packed += [
                    np.einsum(joint_hist, range(joint_hist.ndim), [0, axis])
                    for axis in range(1, joint_hist.ndim)
                ]
            packed = np.hstack(packed)
            histograms[tree].imag += packed >> count_bits << shift
            if not shift:
                histograms[tree] += (packed & (1 << count_bits) - 1) * complex(
                    1, min_label
                )


def get_smaller_children(level: np.ndarray) -> np.ndarray:
    """Return the index of the child with fewer rows for each split."""
    return 2 * np.arange(len(level)) + (level["right"].real < level["left"].real)


def find_best_splits(
    histograms: np.ndarray, layout: BinLayout, subset_size: int, seed: Sequence[int]
) -> np.ndarray:
    """Find each node's highest-gain split among ``subset_size`` random features, omitting nodes with no gain."""
    totals = histograms[:, : layout.starts[1]].sum(axis=1, keepdims=True)
    right = histograms.copy()
    for start, end in zip(layout.starts, layout.starts[1 : layout.ordered + 1]):
        right[:, start:end] = totals - histograms[:, start:end].cumsum(axis=1)
    left = totals - right
    feature_indices = layout.inputs()
    gains = compute_split_gain(left, right)
    if subset_size <= feature_indices[-1]:
        random_ranks = (
            np.random.default_rng(seed)
            .random((len(histograms), feature_indices[-1] + 1))
            .argsort(axis=1)
        )
        gains *= (random_ranks < subset_size)[:, feature_indices]
    nodes = np.flatnonzero(gains.max(axis=1) > 0)
    best_cells = gains.argmax(axis=1)[nodes]
    return np.rec.fromarrays(
        [nodes, best_cells, left[nodes, best_cells], right[nodes, best_cells]],
        SPLIT_DTYPE,
    )


def compute_split_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the reduction in squared error from a split, or 0 if either child is empty."""
    weighted_diff = left.imag * right.real - right.imag * left.real
    return (
        weighted_diff
        * weighted_diff
        / np.maximum(left.real * right.real * (left.real + right.real), 1)
    )
