"""Tests that streaming jobs match their batch results regardless of file arrival or restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    read_parquet_rows,
    write_tables,
)
from vialflow.sources.tables import stream_table
from vialflow.streaming import queries
from vialflow.streaming.spikes import RunningSpikes

STREAMED_TABLES = {
    queries.stream_order_features: "drug_orders",
    queries.stream_monthly_demand: "drug_orders",
    queries.stream_month_close: "drug_orders",
    queries.stream_geo_heat: "drug_orders",
    queries.stream_running_spikes: "drug_orders",
    queries.stream_stage_positions: "order_updates",
    queries.stream_spike_alerts: "order_updates",
}
# Number of tables written per micro-batch. Jobs not listed here write one.
TABLE_WRITES = {
    queries.stream_order_features: 0,
    queries.stream_running_spikes: 2,
    queries.stream_stage_positions: 2,
}
LATE_ORDERS_SQL = """SELECT row_id, order_qty FROM drug_orders
    WHERE medicine_name IS NOT NULL AND received_at >= last_day(order_date) + 8"""


class FileStreamSource:
    """A test data directory that simulates a stream by delivering one table a file at a time."""

    def __init__(
        self,
        base_dir: Path,
        source_dir: str,
        table: str,
        num_files: int,
        in_order: bool,
    ):
        static_tables = {
            name: read_parquet_rows(source_dir, name)
            for name in {"drug_orders", "cities"} - {table}
        }
        self.data_dir = write_tables(base_dir, **static_tables)
        self.table = table
        self.folder = base_dir / f"{table}.parquet"
        self.folder.mkdir()
        rows = read_parquet_rows(source_dir, table)
        random.Random(1).shuffle(rows)
        if in_order:
            rows.sort(key=lambda row: (row["received_at"], row["row_id"]))
        chunk_size = -(-len(rows) // num_files)
        self.waiting = [
            rows[start : start + chunk_size][::-1]
            for start in range(0, len(rows), chunk_size)
        ]

    def deliver(self) -> None:
        path = self.folder / f"{len(self.waiting)}.parquet"
        pq.write_table(make_arrow_table(self.table, self.waiting.pop(0)), path)
        mtime = 1_700_000_000 - len(self.waiting)
        os.utime(path, (mtime, mtime))


def test_running_spikes_rejects_out_of_order_files(spark, awkward_dir, tmp_path):
    source = FileStreamSource(tmp_path, awkward_dir, "drug_orders", 2, in_order=False)
    source.deliver()
    source.deliver()
    with pytest.raises(StreamingQueryException, match="files arrived out of order"):
        queries.stream_running_spikes(spark, source.data_dir, files_per_batch=1)


@pytest.mark.usefixtures("as_if_large")
def test_running_spikes_is_independent_of_batch_boundaries(
    spark, awkward_dir, tmp_path
):
    source = FileStreamSource(
        tmp_path / "in", awkward_dir, "drug_orders", 5, in_order=True
    )
    while source.waiting:
        source.deliver()
    orders = stream_table(spark, source.data_dir, "drug_orders", files_per_batch=1)
    job = RunningSpikes(orders, str(tmp_path / "out"))
    actual = job.run().collect()
    assert job.figures.next_version() == 5
    assert sorted(actual) == sorted(
        queries.stream_running_spikes(spark, awkward_dir).collect()
    )


def test_late_orders_are_written_to_separate_table(spark, awkward_dir, tmp_path):
    queries.stream_month_close(spark, awkward_dir, str(tmp_path))
    late_orders = spark.read.parquet(f"{tmp_path}/late_orders")
    assert_matches_sql(
        late_orders.select("row_id", "order_qty"), LATE_ORDERS_SQL, awkward_dir
    )


@pytest.mark.parametrize("query", STREAMED_TABLES)
def test_empty_source_returns_no_rows(spark, awkward_dir, tmp_path, query):
    source = FileStreamSource(
        tmp_path, awkward_dir, STREAMED_TABLES[query], 1, in_order=False
    )
    assert query(spark, source.data_dir).collect() == []
