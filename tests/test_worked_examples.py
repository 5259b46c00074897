"""Tests that check queries against hand-calculated results on small synthetic datasets."""

import math
from datetime import date, datetime

import pytest

from tests.helpers import (
    assert_same_rows,
    make_monthly_orders,
    order_book,
    write_tables,
)
from vialflow.catalog import get_all_queries

JAN, EXPIRY = date(2024, 1, 1), date(2025, 1, 10)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: get_all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    ).collect()


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_orders_by_city(city_col: str, series: dict) -> list[dict]:
    return [
        order | {city_col: city}
        for city, demand in series.items()
        for order in make_monthly_orders("A", demand)
    ]


def test_order_rule_audit(run):
    valid = {
        "stage": "Man",
        "order_date": JAN,
        "expiry_date": EXPIRY,
        "days_to_expiry": 10,
        "distributor_stock": 0,
    }
    overrides = [
        {},
        {"stage": "man", "sales_qty": 1},
        {"stage_location": "Elsewhere", "days_to_expiry": 11},
        {"distributor_stock": 5, "sales_qty": 1, "sale_date": date(2023, 12, 31)},
        {
            "stage": "Dis",
            "order_qty": 99_999,
            "stock_status": "Optimal",
            "order_date": date(2024, 12, 1),
        },
        {"stage": "RMS", "days_to_expiry": None, "days_in_stage": 364},
    ]
    violations = {
        2: "unknown_stage",
        3: "stage_location days_to_expiry",
        4: "stray_stock stray_sales sale_before_order",
        5: "stock_status shelf_life",
        6: "days_in_stage",
    }
    actual = run(
        "order_rule_audit",
        drug_orders=order_book(valid | override for override in overrides),
    )
    assert_same_rows(
        actual,
        [
            (row_id, rule)
            for row_id, rules in violations.items()
            for rule in rules.split()
        ],
    )


def test_batch_number_conflicts(run):
    batches = [
        ("A", "B-2"),
        ("A", "B-1"),
        ("A", "B-1"),
        ("A", None),
        ("A", "B-3"),
        ("B", "B-1"),
        ("B", "B-1"),
    ]
    orders = rows(
        "medicine_name batch_number expiry_date",
        *((*batch, EXPIRY) for batch in batches),
    )
    assert run("batch_number_conflicts", drug_orders=order_book(orders)) == [
        ("A", EXPIRY, "B-2", 3, 4, 3)
    ]


def test_repeated_order_ids(run):
    resent = [("O-1", 5, "x")] * 3
    reused = [("O-2", 5, ""), ("O-2", 5, None)]
    others = [
        ("O-3", 7, "x"),
        ("O-3", 7, "x"),
        ("O-3", 8, "x"),
        ("O-4", 1, "x"),
        (None, 1, "x"),
        (None, 1, "x"),
    ]
    orders = order_book(
        rows("order_id order_qty description", *resent, *reused, *others)
    )
    expected = [
        ("O-1", 3, 1, 1, "resent", 10),
        ("O-2", 2, 2, 4, "reused", 0),
        ("O-3", 3, 2, 6, "both", 7),
    ]
    assert sorted(run("repeated_order_ids", drug_orders=orders)) == expected


def test_catalog_mismatches(run):
    columns = "medicine_name medicine_id description"
    orders = rows(columns, ("A", "M-1", "d"), (None, "M-1", "d"), ("a", "M-1", "d"))
    orders += rows(columns, ("A", None, "x"), ("A", "M-1", None))
    assert sorted(
        run("catalog_mismatches", drug_orders=order_book(orders), medicines=orders[:1])
    ) == [
        (2, None, "M-1", None, "no_name"),
        (3, "a", "M-1", None, "unknown_name"),
        (4, "A", None, "M-1", "wrong_id"),
        (5, "A", "M-1", "M-1", "wrong_description"),
    ]


def test_batch_assignment(run):
    entries = [
        (1, "A", EXPIRY, None),
        (3, "A", EXPIRY, 7),
        (2, "A", EXPIRY, 9),
        (4, "A", JAN, 5),
        (5, None, JAN, 6),
    ]
    actual = run(
        "batch_assignment",
        order_entries=rows("entry_id medicine_name expiry_date batch_no", *entries),
    )
    assert [row[3:] for row in sorted(actual)] == [
        *[("B-9", 2)] * 3,
        ("B-5", 4),
        (None, None),
    ]


def test_seasonal_order_quantity(run):
    entries = [
        (1, "A", JAN, 1019),
        (2, "A", date(2024, 2, 1), 100),
        (3, "B", JAN, -15),
        (4, "A", None, 12_345),
    ]
    actual = run(
        "seasonal_order_quantity",
        order_entries=rows(
            "entry_id medicine_name order_date base_qty", *entries, (5, "A", JAN, None)
        ),
        seasonal_factors=rows(
            "medicine_name month_no factor", ("A", 1, 1.05), ("A", 2, 1.15)
        ),
    )
    expected = [
        (1010, 1.05, 1060),
        (100, 1.15, 114),
        (-20, 1, -20),
        (12_340, 1, 12_340),
        (None, 1.05, None),
    ]
    assert [row[1:] for row in sorted(actual)] == expected


def test_medicine_id_dimension(run):
    entries = rows("entry_id medicine_name", (7, "A"), (2, "B"), (1, None), (9, "B"))
    assert sorted(run("medicine_id_dimension", order_entries=entries)) == [
        ("M-1000", "B", 2, 2),
        ("M-1001", "A", 7, 1),
    ]


def test_monthly_spikes(run):
    # Eight months of 0 and one of 90 give a mean of 10 and a standard deviation of 30.
    sparse_orders = make_monthly_orders("A", [0]) + make_monthly_orders(
        "A", [90], date(2020, 9, 1)
    )
    orders = order_book(sparse_orders, make_monthly_orders("B", [5] * 9))
    assert_same_rows(
        run("monthly_spikes", drug_orders=orders),
        [("A", date(2020, 9, 1), 90, 10.0, 70.0)],
    )


def test_retail_city_spikes(run):
    # Fifteen months of 10 and one of 170 give a mean of 20 and a standard deviation of 40.
    series = {
        "Here": [10] * 15 + [170],
        "Unlisted": [10] * 15 + [170],
        "Too short": [10] * 10 + [170],
    }
    orders = make_orders_by_city("retailer_loc", series)
    cities = rows("city latitude longitude", ("Here", 1.5, -2.5))
    spike = date(2021, 4, 1), 170, 100.0
    actual = run("retail_city_spikes", drug_orders=order_book(orders), cities=cities)
    assert_same_rows(
        actual,
        [("A", "Here", *spike, 1.5, -2.5), ("A", "Unlisted", *spike, None, None)],
    )


def test_forecast_backtest(run):
    # After two years of constant demand, every model forecasts 100, giving errors of 36 and -12.
    actual = run(
        "forecast_backtest",
        drug_orders=order_book(make_monthly_orders("A", [100] * 34 + [136, 88])),
    )
    models = "seasonal_naive", "trend_season", "holt_winters"
    assert_same_rows(
        actual, [("A", model, 4.0, math.sqrt(120), 2.0) for model in models]
    )


def test_distributor_demand_forecast(run):
    series = {
        "North": [60] * 24,
        "South": [0] * 12 + [20] * 12,
        "Closed": [20] * 12,
        None: range(24),
    }
    orders = make_orders_by_city("distributor_loc", series)
    shares = {"North": 0.75, "South": 0.25}
    expected = [
        ("A", city, date(2022, month, 1), share, share * (103 + month))
        for city, share in shares.items()
        for month in range(1, 13)
    ]
    assert_same_rows(
        run("distributor_demand_forecast", drug_orders=order_book(orders)), expected
    )


def test_lane_lead_times(run):
    sale_dates = [None, date(2023, 12, 1), date(2024, 1, 11), date(2024, 1, 31)]
    lanes = [("D", "R", JAN, sale_date) for sale_date in sale_dates] + [
        ("D", None, JAN, JAN)
    ]
    orders = order_book(
        rows("distributor_loc retailer_loc order_date sale_date", *lanes)
    )
    assert_same_rows(
        run("lane_lead_times", drug_orders=orders), [("D", "R", 4, 2, 10.0, 5.0, 24.0)]
    )


def test_csv_quarantine_report(run):
    files = {
        1: ["Order Date,Expiry Date", "a,b", "a", '"a,b', "", "a,b,c"],
        2: ["Name", "x", "y"],
    }
    lines = [
        (file_id, line_no, text)
        for file_id, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    assert sorted(
        run(
            "csv_quarantine_report",
            order_csv_lines=rows("file_id line_no line_text", *lines),
        )
    ) == [
        (1, "malformed_line", 1, 4),
        (1, "too_few_fields", 2, 3),
        (1, "too_many_fields", 1, 6),
        (2, "required_column_absent", 2, 2),
    ]


def test_order_book_import_sets_received_at_and_counts_coercions(spark, tmp_path):
    raw = [
        (1, "2024-01-01", "12.5", "3e9"),
        (2, "soon", "13.5", " 7 "),
        (3, " 2024-01-01", "n/a", ""),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        order_exports=rows("export_id order_date order_qty days_in_stage", *raw),
    )
    orders = get_all_queries()["order_book_import"](spark, data_dir, str(tmp_path))
    assert sorted(
        orders.select("row_id", "order_qty", "days_in_stage", "received_at").collect()
    ) == [
        (1, 12, None, datetime(2024, 1, 1)),
        (2, 14, 7, datetime(2024, 12, 31)),
        (3, None, None, datetime(2024, 1, 1)),
    ]
    assert sorted(spark.read.parquet(f"{tmp_path}/import_changes").collect()) == [
        ("days_in_stage", "too_large", 1),
        ("order_date", "unreadable", 1),
        ("order_qty", "rounded", 2),
        ("order_qty", "unreadable", 1),
    ]
