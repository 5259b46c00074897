"""Vectorized decision tree traversal using bitmaps.

The rows at a node are stored as a bitmap, so applying a split takes three bitwise operations. Splits are visited
depth first, which keeps the few active bitmaps in the CPU cache. A row's path is encoded with one bit per level,
with the root in the least significant bit. A bit is set if the row took the right branch at that level.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Use a lookup table when all encoded paths are below this limit, and binary search otherwise.
MAX_PATH_LOOKUP_SIZE = 1 << 16


def pack_bitmap(mask: np.ndarray) -> np.ndarray:
    """Pack a boolean mask into a bitmap with 64 rows per word."""
    packed = np.packbits(mask)
    return np.append(packed, np.zeros(-len(packed) % 8, np.uint8)).view(np.uint64)


def unpack_bitmap(bitmap: np.ndarray) -> np.ndarray:
    """Unpack a bitmap into a boolean mask, including the padding bits of the last word."""
    return np.unpackbits(bitmap.view(np.uint8)).view(bool)


def traverse_depth_first(
    children: Sequence[Sequence[int]],
) -> list[tuple[int, int, int]]:
    """Return the index, depth and path of each split in depth-first order, visiting right children first.

    ``children`` holds the indexes of each split's child splits, with -1 for a leaf.
    """
    steps = []
    stack = [(0, 0, 0)] if len(children) else []
    while stack:
        steps.append(stack.pop())
        split, depth, path = steps[-1]
        stack += [
            (child, depth + 1, path | side << depth)
            for side, child in enumerate(children[split])
            if child >= 0
        ]
    return steps


def compute_branch_bitmaps(
    steps: np.ndarray, get_right_bitmap: Callable[[int], np.ndarray], num_rows: int
) -> np.ndarray:
    """Return one bitmap per level of the rows that take the marked branch of their split.

    ``steps`` must be in ``traverse_depth_first`` order. Each step holds a split's condition, depth and path, and
    whether its right branch is the marked one. Only a split with no child splits may mark its left branch.
    ``get_right_bitmap`` returns the bitmap of the rows that a condition sends right.
    """
    branch_bitmaps = np.zeros(
        (steps[:, 1].max(initial=-1) + 1, -(-num_rows // 64)), np.uint64
    )
    levels = list(branch_bitmaps)
    node_bitmaps = list(
        ~np.zeros((len(branch_bitmaps) + 1, branch_bitmaps.shape[1]), np.uint64)
    )
    for condition, depth, path, marks_right in steps.tolist():
        node_bitmap = node_bitmaps[depth]
        child_bitmap = node_bitmaps[depth + 1]
        if depth and not path >> depth - 1:
            # The buffer still holds the right sibling's rows, so XOR with the parent gives the left child's.
            node_bitmap ^= node_bitmaps[depth - 1]
        np.bitwise_and(node_bitmap, get_right_bitmap(condition), child_bitmap)
        if not marks_right:
            child_bitmap ^= node_bitmap
        levels[depth] |= child_bitmap
    return branch_bitmaps


def decode_row_paths(branch_bitmaps: np.ndarray, num_rows: int) -> np.ndarray:
    """Decode each row's path from the output of ``compute_branch_bitmaps``."""
    paths = np.zeros(num_rows, np.min_scalar_type((1 << len(branch_bitmaps)) - 1))
    for start_level in range(0, len(branch_bitmaps), 8):
        # Each word holds one path byte for each of eight rows.
        words = np.zeros(8 * branch_bitmaps.shape[1], np.uint64)
        for bitmap in branch_bitmaps[start_level : start_level + 8][::-1]:
            words += words
            words |= unpack_bitmap(bitmap).view(np.uint64)
        paths |= words.view(np.uint8)[:num_rows].astype(paths.dtype, copy=False) * (
            1 << start_level
        )
    return paths


def lookup_by_path(
    known_paths: np.ndarray, values: np.ndarray, paths: np.ndarray
) -> np.ndarray:
    """Look up each of ``paths`` in the mapping from ``known_paths`` to ``values``."""
    if known_paths.max() >= MAX_PATH_LOOKUP_SIZE:
        order = known_paths.argsort()
        return values[order].take(
            known_paths[order].searchsorted(paths.astype(known_paths.dtype))
        )
    lookup_table = np.zeros(known_paths.max() + 1, values.dtype)
    lookup_table[known_paths] = values
    return lookup_table.take(paths)
