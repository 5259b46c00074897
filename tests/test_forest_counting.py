"""Tests for label histograms by node and bin, validated against a naive per-column aggregation."""

import numpy as np
import pytest

from vialflow.expiry.histograms import (
    SPLIT_DTYPE,
    POISSON_LOOKUP,
    BinLayout,
    Route,
    accumulate_histograms,
    draw_bootstrap_bits,
)

BIN_COUNTS = (4, 1, 6, 300, 3)
BIN_LAYOUT = BinLayout(np.cumsum([0, *BIN_COUNTS]), 3)


def test_low_cardinality_columns_are_bundled():
    assert list(BIN_LAYOUT.bundles(24)) == [range(3), range(3, 4), range(4, 5)]
    assert list(BIN_LAYOUT.bundles(0)) == [
        range(column, column + 1) for column in range(5)
    ]


@pytest.mark.parametrize("spread", [1, 1000, 2**31 - 1])
@pytest.mark.parametrize("rows", [3, 20_001])
def test_histograms_are_exact_for_any_label_range(spread, rows):
    rng = np.random.default_rng(0)
    labels = rng.integers(-spread, spread, rows, np.int32)
    bins = np.array(
        [rng.integers(0, num_bins, rows) for num_bins in BIN_COUNTS], np.uint16
    )
    blocks = [(5, labels[:2], bins[:, :2]), (9, labels[2:], bins[:, 2:])]
    weights = np.concatenate(
        [
            POISSON_LOOKUP[draw_bootstrap_bits([7, block_id, 0], len(block_labels))]
            for block_id, block_labels, _ in blocks
        ]
    )
    levels = [
        np.array([(0, 1, 5, 5)], SPLIT_DTYPE),
        np.array([(0, 7, 1, 4), (1, 312, 4, 1)], SPLIT_DTYPE),
    ]
    histograms = {0: np.zeros((2, sum(BIN_COUNTS)), complex)}
    accumulate_histograms(histograms, {0: Route.of(levels)}, BIN_LAYOUT, blocks, 7)

    expected = np.zeros_like(histograms[0])
    for node, node_mask in enumerate(
        [(bins[0] <= 1) & (bins[2] <= 2), (bins[0] > 1) & (bins[4] == 1)]
    ):
        for offset, column_bins in zip(BIN_LAYOUT.starts, bins):
            np.add.at(
                expected[node],
                offset + column_bins,
                node_mask * weights * (1 + 1j * labels),
            )
    assert (histograms[0] == expected).all()
