"""Tests for forest scoring with branch bitmaps."""

import numpy as np
import pyarrow as pa
import pytest

from vialflow.expiry import scoring
from vialflow.expiry.routes import (
    pack_bitmap,
    traverse_depth_first,
    decode_row_paths,
    compute_branch_bitmaps,
)
from vialflow.session import with_settings


def test_each_split_is_evaluated_once_for_all_rows():
    values, evaluated = np.arange(100), []
    steps = np.array(
        [(*step, 1) for step in traverse_depth_first([(1, 2), (-1, -1), (-1, -1)])]
    )
    bitmaps = compute_branch_bitmaps(
        steps,
        lambda split: evaluated.append(split)
        or pack_bitmap(values >= (50, 25, 75)[split]),
        100,
    )
    assert (
        evaluated == [0, 2, 1]
        and decode_row_paths(bitmaps, 100).tolist()
        == np.repeat([0, 2, 1, 3], 25).tolist()
    )


@pytest.mark.parametrize("depth", [0, 1, 9, 30])
def test_scoring_handles_any_tree_depth_across_batches(spark, monkeypatch, depth):
    monkeypatch.setattr(scoring, "ROWS_AT_ONCE", 20)
    nodes = [
        (0, 2 * level, 2 * level + 1, 2 * level + 2, 0, level + 0.5, -1.0)
        for level in range(depth)
    ]
    nodes += [
        (0, min(2 * level + 1, 2 * depth), -1, -1, -1, -1.0, float(level))
        for level in range(depth + 1)
    ]
    node_table = pa.table(
        list(zip(*nodes)),
        ["tree", "id", "left", "right", "input", "threshold", "prediction"],
    )
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        scored_df = spark.range(0, 100, 1, 2).select(
            "id", scoring.forest_prediction(node_table, ["id"], [], [(0.0, 1.0)])
        )
        assert scored_df.collect() == [
            (value, min(value, depth)) for value in range(100)
        ]
