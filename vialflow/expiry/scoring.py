"""Vectorized random forest scoring that evaluates one tree at a time over a batch of rows.

Predictions match those of the Spark ML pipeline. Spark ML builds a dense vector per row and traverses every tree
with it, which causes a CPU cache miss on almost every node.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from vialflow.expiry.routes import (
    pack_bitmap,
    lookup_by_path,
    traverse_depth_first,
    decode_row_paths,
    compute_branch_bitmaps,
)
from vialflow.operators.blocks import in_blocks

# Approximate batch size in rows. It is reduced if rows times split conditions would exceed MAX_OUTCOMES_PER_BATCH.
ROWS_AT_ONCE = 1 << 18
MAX_OUTCOMES_PER_BATCH = 1 << 28


def forest_prediction(
    nodes: pa.Table,
    columns: Sequence[Column | str],
    categories: Sequence[Sequence[str]],
    scales: Sequence[tuple[float, float]],
) -> Column:
    """Return a column with the mean prediction of the trees in ``nodes``.

    ``columns`` lists the imputed numeric columns, followed by one string column per list in ``categories``.
    ``scales`` holds the mean and scale factor used to standardize each numeric feature and one-hot indicator.
    """
    sorted_nodes = nodes.sort_by([("tree", "ascending"), ("id", "ascending")])
    ids, left_children, right_children, feature_indexes, thresholds, predictions = (
        sorted_nodes[name].to_numpy()
        for name in ("id", "left", "right", "input", "threshold", "prediction")
    )
    is_split = left_children >= 0
    condition_ids = np.zeros(len(ids), int)
    conditions, inverse = np.unique(
        np.column_stack([feature_indexes, thresholds])[is_split],
        axis=0,
        return_inverse=True,
    )
    condition_ids[is_split] = inverse.ravel()
    node_arrays = (
        condition_ids,
        np.column_stack([left_children, right_children]).astype(int),
        predictions,
    )
    trees = [
        _build_tree_traversal(*tree)
        for tree in zip(
            *(np.split(array, np.flatnonzero(ids == 0)[1:]) for array in node_arrays)
        )
    ]
    num_numeric = len(columns) - len(categories)
    feature_sources = [(col_idx, None) for col_idx in range(num_numeric)]
    feature_sources += [
        (col_idx, cat_idx)
        for col_idx, labels in enumerate(categories, num_numeric)
        for cat_idx in range(len(labels))
    ]
    predicates = [
        (*feature_sources[int(idx)], *scales[int(idx)], threshold)
        for idx, threshold in conditions.tolist()
    ]
    batch_size = min(ROWS_AT_ONCE, MAX_OUTCOMES_PER_BATCH // max(len(predicates), 1))

    def score_batch(batch: pa.Table) -> np.ndarray:
        categorical_cols = zip(batch.columns[num_numeric:], categories)
        encoded_cols = (
            pc.index_in(column, pa.array(labels)).fill_null(-1)
            for column, labels in categorical_cols
        )
        arrays = [
            column.to_numpy()
            for column in (*batch.columns[:num_numeric], *encoded_cols)
        ]
        bitmaps = []
        for (col_idx, cat_idx, mean, factor), feature_predicates in groupby(
            predicates, lambda predicate: predicate[:-1]
        ):
            scaled = (
                (arrays[col_idx] if cat_idx is None else arrays[col_idx] == cat_idx)
                - mean
            ) * factor
            bitmaps += [
                pack_bitmap(scaled > predicate[-1]) for predicate in feature_predicates
            ]
        total = np.zeros(len(batch))
        for steps, leaf_paths, leaf_values in trees:
            total += lookup_by_path(
                leaf_paths,
                leaf_values,
                decode_row_paths(
                    compute_branch_bitmaps(steps, bitmaps.__getitem__, len(batch)),
                    len(batch),
                ),
            )
        return total / len(trees)

    @F.arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in in_blocks(
            map(pa.RecordBatch.from_struct_array, batches), batch_size
        ):
            yield pa.array(score_batch(batch))

    return predict(F.struct(*columns))


def _build_tree_traversal(
    condition_ids: np.ndarray, children: np.ndarray, predictions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build the traversal steps, leaf paths and leaf predictions for one tree."""
    is_split = children[:, 0] >= 0
    split_nodes = np.flatnonzero(is_split)
    split_indexes = np.where(is_split, is_split.cumsum() - 1, -1)
    order, depths, paths = (
        np.array(
            traverse_depth_first(split_indexes[children[split_nodes]].tolist()), int
        )
        .reshape(-1, 3)
        .T
    )
    node_paths = np.zeros(len(children), int)
    node_paths[children[split_nodes[order]]] = np.column_stack(
        [paths, paths | 1 << depths]
    )
    steps = np.column_stack(
        [condition_ids[split_nodes[order]], depths, paths, np.ones_like(paths)]
    )
    return steps, node_paths[~is_split], predictions[~is_split]
