"""Tests for ingesting CSV files and exports. The malformed lines are synthetic test data."""

import csv
import os
from datetime import date

import pytest

from tests.helpers import assert_matches_sql
from vialflow.ingest.csv_orders import OrderLoader
from vialflow.ingest.exports import InvalidDatesError
from vialflow.ingest.queries import csv_order_ingest
from vialflow.plans.queries import feature_table_job
from vialflow.schema import CSV_HEADERS
from vialflow.sources.csv_files import (
    _read_as_text,
    read_cities,
    read_csv_lines,
    read_export,
)
from vialflow.sources.tables import read_table


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_ingest_is_idempotent_and_quarantines_invalid_lines(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    header = '\ufeffExpiry Date, Name ,"Order Date",Name\r\n'
    (input_dir / "a.csv").write_text(
        header + 'soon,"A, ""B""",2024-01-05,x\r\n1,2\r\n1,2,3,4,5\r\n1,"2,3,4\r\n'
    )
    (input_dir / "b.csv").write_text("Name,order date,Expiry Date\nC,,\n")
    (input_dir / "c.csv").write_text('"Name,Order Date,Expiry Date\nD,,\n')

    def ingest() -> list:
        orders = csv_order_ingest(
            spark, str(tmp_path), output_dir, csv_path=str(input_dir)
        )
        return sorted(
            orders.select(
                "line_no", "medicine_name", "order_date", "expiry_date", "stage"
            ).collect()
        )

    initial_rows = [(2, 'A, "B"', date(2024, 1, 5), None, None)]
    assert ingest() == ingest() == initial_rows
    with (input_dir / "a.csv").open("a") as file:
        file.write(',"",,\n')
    (input_dir / "d.csv").write_text("Order Date,Expiry Date\n\n, 2025-02-03\n")
    assert ingest() == [
        *initial_rows,
        (3, None, None, date(2025, 2, 3), None),
        (6, None, None, None, None),
    ]
    assert sorted(
        OrderLoader(spark, output_dir)
        .quarantine.read()
        .select("line_text", "reason")
        .collect()
    ) == [
        ("", "too_few_fields"),
        ('1,"2,3,4', "malformed_line"),
        ("1,2", "too_few_fields"),
        ("1,2,3,4,5", "too_many_fields"),
        ("C,,", "required_column_absent"),
        ("D,,", "malformed_header"),
    ]


def test_ingest_handles_replaced_truncated_appended_and_redelivered_files(
    spark, tmp_path
):
    def write_and_ingest(dir_name: str, *order_ids: int) -> list[int]:
        (tmp_path / dir_name).mkdir(exist_ok=True)
        lines = [
            "Order ID,Order Date,Expiry Date",
            *(f"{order_id},," for order_id in order_ids),
        ]
        (tmp_path / dir_name / "a.csv").write_text("\n".join(lines))
        rows = csv_order_ingest(
            spark, "", f"{tmp_path}/out", csv_path=f"{tmp_path}/{dir_name}"
        ).collect()
        assert len({row[:2] for row in rows}) == len(rows)
        return sorted(int(row.order_id) for row in rows)

    assert write_and_ingest("inbox", 1, 2) == [1, 2]
    assert write_and_ingest("inbox", 3, 4, 5) == [1, 2, 3, 4, 5]
    assert write_and_ingest("inbox", 3, 4) == [1, 2, 3, 4, 5]
    assert write_and_ingest("inbox", 3, 4, 5, 6) == [1, 2, 3, 4, 5, 6]
    assert write_and_ingest("elsewhere", 1, 2) == [1, 2, 3, 4, 5, 6]
    assert write_and_ingest("inbox", 7) == [1, 2, 3, 4, 5, 6, 7]


def test_unchanged_files_are_skipped(spark, tmp_path):
    input_dir = tmp_path / "in box"
    output_dir = f"{tmp_path}/out"
    input_dir.mkdir()
    for name in ("a", "b"):
        (input_dir / f"{name}.csv").write_text(f"Order Date,Expiry Date\n{name},\n")
    csv_order_ingest(spark, "", output_dir, csv_path=str(input_dir))
    seen_files = OrderLoader(spark, output_dir).files.read()
    assert read_csv_lines(spark, str(input_dir), seen_files).isEmpty()
    os.utime(input_dir / "b.csv", (1, 1))
    assert [
        row.line_text
        for row in read_csv_lines(spark, str(input_dir), seen_files)
        .filter("line_no = 2")
        .collect()
    ] == ["b,"]


@pytest.mark.usefixtures("tiny_splits")
def test_feature_table_job_handles_multiline_fields_and_padded_headers(spark, tmp_path):
    descriptions = {
        "a.csv": ["one\ntwo", 'a "b",\n\n"c', "\\", "x\ry\r\nz"] * 30,
        "b.csv": ['plain, "quoted"'] * 100,
    }
    for (name, texts), padding in zip(descriptions.items(), ("", "  ")):
        with (tmp_path / name).open("w", newline="") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(
                f"{padding}{header}{padding}" for header in CSV_HEADERS.values()
            )
            writer.writerows(
                [text if column == "description" else "1" for column in CSV_HEADERS]
                for text in texts
            )
    assert (
        feature_table_job(
            spark, "", f"{tmp_path}/out", export_path=f"{tmp_path}/*.csv"
        ).count()
        == 220
    )
    features = spark.read.parquet(f"{tmp_path}/out/features").orderBy("export_id")
    assert [row.description for row in features.collect()] == [
        *descriptions["a.csv"],
        *descriptions["b.csv"],
    ]


def test_retry_after_failure_loads_or_quarantines_each_line_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    lines = read_table(spark, awkward_dir, "order_csv_lines")
    loader = OrderLoader(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(loader.files, "append", lambda *_: 1 / 0)
        loader.load(lines.filter("file_id < 20"))
    loader.load(lines)
    processed = loader.orders.read().unionByName(
        loader.quarantine.read(), allowMissingColumns=True
    )
    expected_sql = """SELECT file_id, line_no FROM order_csv_lines
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)"""
    assert_matches_sql(
        processed.select("file_id", "line_no"), expected_sql, awkward_dir
    )


@pytest.mark.usefixtures("tiny_splits")
def test_row_order_is_preserved_across_splits(spark, tmp_path):
    for name, order_ids in (("b.csv", range(701, 1001)), ("a.csv", range(1, 701))):
        (tmp_path / name).write_text(
            " Order ID ,Name\n" + "".join(f"{order_id},x\n" for order_id in order_ids)
        )
    export = read_export(spark, str(tmp_path))
    assert sorted(export.select("export_id", "order_id").collect()) == [
        (i, str(i)) for i in range(1, 1001)
    ]
    lines = read_csv_lines(spark, str(tmp_path)).filter("line_no > 1").collect()
    assert len(lines) == 1000 and len({line.file_id for line in lines}) == 2
    assert all(
        line.line_no - 2 == (int(line.line_text[:-2]) - 1) % 700 for line in lines
    )


@pytest.mark.usefixtures("tiny_splits", "as_if_large")
def test_multiline_csv_is_parsed_in_multiple_splits(spark, tmp_path):
    texts = [
        "one\ntwo",
        'a "b",\n\n"c',
        "\\",
        "x\ry\r\nz",
        " plain ",
        "long\n" * 400,
    ] * 20
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("Order ID", "Note"), (), *enumerate(texts, 1)])
    assert (
        _read_as_text(spark, str(tmp_path))[1].select("split_start").distinct().count()
        > 1
    )
    rows = (
        read_export(spark, str(tmp_path))
        .select("export_id", "order_id", "Note")
        .collect()
    )
    assert sorted(rows) == [(i, str(i), text) for i, text in enumerate(texts, 1)]


def test_unescaped_quotes_do_not_merge_records(spark, tmp_path):
    # The malformed export is synthetic test data.
    (tmp_path / "a.csv").write_text(
        'Order ID,Note\n1,5" vial\n2,"one\ntwo"\n3,6" vial\n'
    )
    rows = read_export(spark, str(tmp_path)).select("export_id", "Note").collect()
    assert sorted(rows) == [(1, '5" vial'), (2, "one\ntwo"), (3, '6" vial')]


def test_read_export_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Order ID,Name\n1,x\n")
    (tmp_path / "b.csv").write_text("Name,Order ID\nx,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, str(tmp_path)).collect()


def test_read_cities_parses_csv(spark, tmp_path):
    (tmp_path / "cities.csv").write_text(
        'Longitude, Location ,Latitude\n77.5,"Brae, East",-12\nn/a,Half,3\n'
    )
    assert read_cities(spark, f"{tmp_path}/cities.csv").collect() == [
        ("Brae, East", -12, 77.5),
        ("Half", 3, None),
    ]


def test_strict_mode_rejects_invalid_dates_before_writing(spark, awkward_dir, tmp_path):
    with pytest.raises(InvalidDatesError, match="not valid yyyy-MM-dd"):
        feature_table_job(spark, awkward_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
