"""Work on whole blocks of rows at a time inside tasks."""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from vialflow.operators.parallelism import MERGE_GROUPS

# The code that runs inside tasks travels with them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 1 << 16


def in_blocks(
    batches: Iterator[pa.RecordBatch], size: int = BLOCK_ROWS
) -> Iterator[pa.Table]:
    """A task's batches, joined into blocks of about ``size`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= size:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def compress_block(block: pa.Table) -> bytes:
    """The block as one value, to be stored."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_table(block.combine_chunks())
    return sink.getvalue().to_pybytes()


def decompress_block(content: bytes) -> pa.RecordBatch:
    """The rows of a ``compressed`` block."""
    return pa.ipc.open_stream(
        content, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def estimate_quantiles(
    table: DataFrame, columns: Sequence[str], steps: int
) -> dict[str, list[float]]:
    """For non-empty double columns without nulls: the values at ``steps + 1`` even ranks, the least first.

    Every row counts. Sorting blocks takes a fraction of the time of ``percentile_approx``, and the partitions'
    quantiles are merged exactly, so the order in which they arrive does not matter.
    """
    return _compute_quantiles(table.select(*columns), in_blocks, columns, steps)


def estimate_quantiles_from_blocks(
    contents: DataFrame, columns: Sequence[str], steps: int
) -> dict[str, list[float]]:
    """As ``estimated_quantiles``, for a table whose one column holds ``compressed`` blocks."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            decompress_block(content.as_py()).select(columns)
            for batch in batches
            for content in batch.column(0)
        )

    return _compute_quantiles(contents, blocks, columns, steps)


def _compute_quantiles(
    table: DataFrame, blocks: Callable, columns: Sequence[str], steps: int
) -> dict[str, list[float]]:
    if not columns:
        return {}
    shares = np.linspace(0, 1, steps + 1)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = []
        for block in blocks(batches):
            ranks = np.rint(shares * (len(block) - 1)).astype(int)
            values = (np.sort(column.to_numpy())[ranks] for column in block.columns)
            points.append([np.full(len(shares), len(block)), *values])
            if len(points) == MERGE_GROUPS:
                points = [_merged(np.hstack(points), shares)]
        if points:
            yield pa.record_batch(
                _merged(np.hstack(points), shares), ["_rows", *columns]
            )

    schema = ", ".join(f"`{name}` double" for name in ("_rows", *columns))
    summaries = table.coalesce(MERGE_GROUPS).mapInArrow(summarise, schema).toArrow()
    _, *quantiles = _merged([column.to_numpy() for column in summaries.columns], shares)
    return {name: values.tolist() for name, values in zip(columns, quantiles)}


def _merged(points: Sequence[np.ndarray], shares: np.ndarray) -> list[np.ndarray]:
    """One summary for several that lie end to end. A summary is its number of rows, then each column's quantiles."""
    weights, *columns = points
    merged = [np.full(len(shares), weights.sum() / len(shares))]
    for values in columns:
        order = values.argsort()
        up_to = weights[order].cumsum()
        merged.append(values[order[up_to.searchsorted(shares * up_to[-1])]])
    return merged
