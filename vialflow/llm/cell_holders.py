"""Compute the document frequency of each sketch cell signature.

A document has hundreds of cells, and nearly all are distinct. They are therefore shuffled as packed arrays, one
per signature range, and counted by sorting, which is much cheaper than a hash aggregate with one row per cell.
A document's cells span more tasks as the corpus grows, so the counts are also shuffled back as packed arrays,
partitioned by hashed document ID.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vialflow.llm.parity_sketches import BAND_MASK, HASH_MULTIPLIER
from vialflow.llm.tasks import map_partitions
from vialflow.operators.parallelism import get_shuffle_partitions

# A task aggregates one range at a time. This minimum is rounded up to a multiple of the shuffle partition count.
MIN_RANGES = 2048
CELLS_SENT_AT_ONCE = 1 << 19
CELLS_PASSED_AT_ONCE = 1 << 21

_RANGE_SCHEMA = "range_no int, cells binary"


def map_signature_counts(
    table: DataFrame,
    sketch_fn: Callable[..., Iterable[tuple[np.ndarray, int]]],
    map_fn: Callable[
        [np.ndarray, np.ndarray, np.ndarray], Iterable[Sequence[np.ndarray]]
    ],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to arrays of signatures, their document counts and their minimum document IDs.

    ``sketch_fn`` takes a row's values and yields (signatures, document ID) pairs. ``map_fn`` receives each distinct
    signature exactly once and yields the output columns.
    """
    n_ranges = _range_count(table)
    column_names = StructType.fromDDL(schema).names

    def partition_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in _batch_by_size(
            (sketch for row in rows for sketch in sketch_fn(*row)), CELLS_SENT_AT_ONCE
        ):
            signature_arrays, doc_ids = zip(*batch)
            doc_ids = np.repeat(
                doc_ids, [len(signatures) for signatures in signature_arrays]
            )
            cells = _aggregate_signatures(
                np.concatenate(signature_arrays), np.ones_like(doc_ids), doc_ids
            )
            yield from _split_by_range(cells, _assign_range_ids(cells[0], n_ranges))

    def aggregate_and_map(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        aggregated = (
            _aggregate_signatures(*cells) for cells in _merge_range_parts(batches)
        )
        for batch in _batch_by_size(aggregated, CELLS_PASSED_AT_ONCE):
            yield from (
                pa.record_batch(list(columns), column_names)
                for columns in map_fn(*np.hstack(batch))
            )

    return _shuffle_by_range(
        map_partitions(table, partition_signatures, _RANGE_SCHEMA)
    ).mapInArrow(aggregate_and_map, schema)


def count_exclusive_signatures(
    table: DataFrame, sketch_fn: Callable[..., Iterable[tuple[np.ndarray, int]]]
) -> DataFrame:
    """Return each document (``holder``) that has exclusive signatures, with their count per band (``own_cells``)."""
    n_ranges = _range_count(table)

    def partition_by_document(
        signatures: np.ndarray, doc_counts: np.ndarray, min_doc_ids: np.ndarray
    ) -> Iterator[tuple]:
        bands = signatures[doc_counts == 1] & BAND_MASK
        doc_ids = min_doc_ids[doc_counts == 1]
        band_counts = []
        for band in np.flatnonzero(np.bincount(bands)):
            unique_ids, counts = np.unique(doc_ids[bands == band], return_counts=True)
            band_counts.append([unique_ids, np.full_like(unique_ids, band), counts])
        if band_counts:
            partial_counts = np.hstack(band_counts)
            range_ids = _assign_range_ids(
                (partial_counts[0].view(np.uint64) * HASH_MULTIPLIER).view(np.int64),
                n_ranges,
            )
            sort_order = range_ids.argsort()
            part_range_ids, parts = zip(
                *_split_by_range(partial_counts[:, sort_order], range_ids[sort_order])
            )
            yield pa.array(part_range_ids, pa.int32()), pa.array(parts)

    def sum_band_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, bands, counts in _merge_range_parts(batches):
            unique_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
            sums = np.zeros((len(unique_ids), bands.max() + 1), np.int64)
            np.add.at(sums.reshape(-1), doc_indices * sums.shape[1] + bands, counts)
            offsets = np.append(0, np.count_nonzero(sums, axis=1).cumsum()).astype(
                np.int32
            )
            exclusive_counts = pa.MapArray.from_arrays(
                offsets, sums.nonzero()[1], sums[sums > 0]
            )
            yield pa.record_batch({"holder": unique_ids, "own_cells": exclusive_counts})

    packed_counts = map_signature_counts(
        table, sketch_fn, partition_by_document, _RANGE_SCHEMA
    )
    return _shuffle_by_range(packed_counts).mapInArrow(
        sum_band_counts, "holder long, own_cells map<long, long>"
    )


def _range_count(table: DataFrame) -> int:
    n_partitions = get_shuffle_partitions(table.sparkSession)
    return n_partitions * -(-MIN_RANGES // n_partitions)


def _assign_range_ids(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    return ((hashes >> 32) + (1 << 31)) * n_ranges >> 32


def _split_by_range(
    cells: np.ndarray, range_ids: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Split a (3, n) array, already sorted by range ID, into one serialized slice per non-empty range."""
    bounds = pairwise(range_ids.searchsorted(np.arange(range_ids[-1] + 2)).tolist())
    return (
        (range_id, cells[:, start:end].tobytes())
        for range_id, (start, end) in enumerate(bounds)
        if start < end
    )


def _shuffle_by_range(parts: DataFrame) -> DataFrame:
    return parts.repartitionById(
        get_shuffle_partitions(parts.sparkSession), "range_no"
    ).sortWithinPartitions("range_no")


def _merge_range_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Deserialize and concatenate each range's shuffled parts into one (3, n) array."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, parts in groupby(rows, lambda row: row[0]):
        yield np.hstack(
            [np.frombuffer(cells, np.int64).reshape(3, -1) for _, cells in parts]
        )


def _aggregate_signatures(
    signatures: np.ndarray, doc_counts: np.ndarray, min_doc_ids: np.ndarray
) -> np.ndarray:
    """Return a (3, n) array of sorted distinct signatures, their summed ``doc_counts`` and minimum document IDs."""
    sort_order = signatures.argsort()
    sorted_signatures = signatures.take(sort_order)
    is_first = np.append(True, sorted_signatures[1:] != sorted_signatures[:-1])
    first_indices = sort_order[is_first]
    duplicate_positions = np.flatnonzero(~is_first)
    cells = np.array(
        [
            sorted_signatures[is_first],
            doc_counts.take(first_indices),
            min_doc_ids.take(first_indices),
        ],
        np.int64,
    )
    group_indices = duplicate_positions - np.arange(1, len(duplicate_positions) + 1)
    np.add.at(cells[1], group_indices, doc_counts.take(sort_order[duplicate_positions]))
    np.minimum.at(
        cells[2], group_indices, min_doc_ids.take(sort_order[duplicate_positions])
    )
    return cells


def _batch_by_size(items: Iterable[Sequence], cells: int) -> Iterator[list]:
    """Group items into batches of about ``cells`` signatures. Each item's first element is its signature array."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += len(item[0])
        if size >= cells:
            yield batch
            batch, size = [], 0
    if size:
        yield batch
