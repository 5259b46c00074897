"""Helpers for building small test tables and comparing results."""

import csv
import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vialflow.functions.months import shift_month
from vialflow.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` with the schema of ``table_name``; missing columns are null."""
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table to ``data_dir`` as a Parquet file and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def order_book(*groups: Iterable[Mapping]) -> list[dict]:
    """Concatenate groups of orders, adding a sequential ``row_id`` and a default ``received_at`` where missing."""
    orders = [order for group in groups for order in group]
    return [
        {"row_id": i, "received_at": datetime(2025, 1, 1), **order}
        for i, order in enumerate(orders, 1)
    ]


def make_monthly_orders(
    name: str, quantities: Iterable[float], first_month: date = date(2020, 1, 1)
) -> list[dict]:
    """Build one order per month, starting at ``first_month``."""
    return [
        {
            "medicine_name": name,
            "order_date": shift_month(first_month, offset),
            "order_qty": round(quantity),
        }
        for offset, quantity in enumerate(quantities)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_csv_rows(csv_dir: Path) -> list[dict[str, str]]:
    """Read the rows of all CSV files in ``csv_dir`` as dicts keyed by header."""
    texts = (path.read_text(encoding="utf-8") for path in sorted(csv_dir.glob("*.csv")))
    return [row for text in texts for row in csv.DictReader(io.StringIO(text))]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with each input table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of ``sql`` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.dtypes == [
        (name, _to_spark_type(str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _values_match(
            got, wanted
        ), f"got {got}, expected {wanted} ({len(actual)} against {len(expected)} rows)"
    assert len(actual) == len(expected)


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted
