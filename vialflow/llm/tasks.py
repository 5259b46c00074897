"""Helpers that apply Python functions to DataFrame rows, streaming Arrow batches to limit memory use."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from sys import getsizeof

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vialflow.operators.parallelism import get_shuffle_partitions

ROWS_AT_ONCE = 512
MAX_BATCH_BYTES = 1 << 22
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless a limit is already configured.

    With full document texts, Spark's 64 MB default uses hundreds of megabytes of off-heap memory per executor.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, MAX_BATCH_BYTES)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator and return the rows it yields."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(func(_rows(batches)))
        while batch_rows := _next_batch(results):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*batch_rows), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing each row's values as positional arguments."""
    return map_partitions(
        df, lambda rows: (result for row in rows for result in func(*row)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each group's key and its rows' non-key values, and return the rows it yields.

    The caller must bound the group size. This is much cheaper than ``applyInPandas`` for many small groups.
    """
    n_keys = len(keys)

    def process_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group_rows in groupby(rows, lambda row: row[:n_keys]):
            yield from func(key, [row[n_keys:] for row in group_rows])

    reordered = df.select(*keys, *(name for name in df.columns if name not in keys))
    # Set the partition count explicitly, or AQE would coalesce by byte size, a poor proxy for compute cost here.
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return map_partitions(
        reordered.repartition(n_partitions, *keys).sortWithinPartitions(*keys),
        process_groups,
        schema,
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, ROWS_AT_ONCE).columns
                )
            )


def _next_batch(results: Iterator[tuple]) -> list[tuple]:
    batch_rows, batch_bytes = [], 0
    while batch_bytes < MAX_BATCH_BYTES and (row := next(results, None)):
        batch_rows.append(row)
        batch_bytes += sum(
            sum(map(getsizeof, value)) if isinstance(value, list) else getsizeof(value)
            for value in row
        )
    return batch_rows


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")
