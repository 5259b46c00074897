"""Tests for queries with non-default dates and thresholds, checked against hand-calculated results."""

from datetime import date

import pytest

from tests.helpers import make_monthly_orders, order_book, write_tables
from vialflow.demand.queries import (
    calendar_month_totals,
    medicine_demand_pivot,
    top_medicines_by_month,
)
from vialflow.forecast.queries import (
    dashboard_forecast_table,
    forecast_interval_breaches,
)
from vialflow.orders.queries import distributor_stock_status, order_lifecycle_columns
from vialflow.supply.queries import expiry_waste_projection, stock_cover


def make_stock_row(units: int, expiry_date: date, **overrides) -> dict:
    return {
        "medicine_name": "A",
        "stage": "Dis",
        "distributor_stock": units,
        "expiry_date": expiry_date,
        **overrides,
    }


def test_stock_status_uses_custom_thresholds(spark, tmp_path):
    entries = [
        {"entry_id": units, "stage": "Dis", "base_qty": 19, "counted_stock": units}
        for units in range(4)
    ]
    data_dir = write_tables(tmp_path, order_entries=entries, seasonal_factors=[])
    rows = sorted(
        distributor_stock_status(
            spark, data_dir, understock_below=11, overstock_above=12
        ).collect()
    )
    assert [row[3:] for row in rows] == [
        (10, "Understock"),
        (11, "Optimal"),
        (12, "Optimal"),
        (13, "Overstock"),
    ]


def test_lifecycle_columns_use_custom_as_of_date(spark, tmp_path):
    dates = {
        "order_date": date(2022, 1, 1),
        "expiry_date": date(2022, 1, 5),
        "sale_date": date(2021, 1, 1),
    }
    entries = [
        {"entry_id": 1, "stage": "RMS", **dates},
        {"entry_id": 2, "stage_days": 3, **dates},
    ]
    result = order_lifecycle_columns(
        spark, write_tables(tmp_path, order_entries=entries), as_of=date(2022, 1, 11)
    )
    assert sorted(result.collect()) == [
        (1, None, 10, None, 0, None, date(2022, 1, 2)),
        (2, None, 3, -6, 0, None, date(2022, 1, 2)),
    ]


def test_waste_projection_uses_trailing_year_of_sales(spark, tmp_path):
    daily_qty = {
        date(2022, 6, 30): 9999,
        date(2022, 7, 1): 700,
        date(2023, 6, 30): 30,
        date(2023, 7, 1): 9999,
    }
    sales = [
        {"medicine_name": "A", "stage": "Ret", "sale_date": day, "sales_qty": n}
        for day, n in daily_qty.items()
    ]
    batches = [
        make_stock_row(5, date(2023, 6, 30)),
        make_stock_row(50, date(2023, 7, 10)),
        make_stock_row(5, date(2023, 7, 20)),
    ]
    data_dir = write_tables(
        tmp_path,
        drug_orders=order_book(sales, batches, [make_stock_row(40, date(2023, 7, 30))]),
    )
    rows = sorted(
        expiry_waste_projection(spark, data_dir, as_of=date(2023, 6, 30)).collect()
    )
    assert [row[2:] for row in rows] == [(50, 20, 30), (5, 5, 0), (40, 35, 5)]


def test_stockout_is_in_fourth_month_when_stock_covers_exactly_three(spark, tmp_path):
    stock_row = make_stock_row(300, date(2030, 1, 1), order_date=date(2023, 1, 1))
    data_dir = write_tables(
        tmp_path,
        drug_orders=order_book(make_monthly_orders("A", [100] * 30), [stock_row]),
    )
    cover = stock_cover(spark, data_dir, as_of=date(2022, 6, 30)).first()
    assert tuple(cover) == ("A", 300, pytest.approx(1200), date(2022, 10, 1))


def test_actuals_after_cutoff_do_not_leak_into_forecast(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, drug_orders=order_book(make_monthly_orders("A", [*range(25), 900]))
    )
    forecast_params = {"cutoff": date(2021, 12, 31), "months": 3}
    rows = sorted(
        dashboard_forecast_table(spark, data_dir, **forecast_params).collect()
    )
    assert [row.actual_qty for row in rows] == [24, 900, 0]
    assert [row.forecast_qty for row in rows] == pytest.approx([24, 25, 26])
    breaches = sorted(
        forecast_interval_breaches(spark, data_dir, **forecast_params).collect()
    )
    assert [(row.month_start.month, row.direction) for row in breaches] == [
        (2, "above"),
        (3, "below"),
    ]


def test_months_without_orders_are_zero_filled(spark, tmp_path):
    orders = order_book(
        [
            {"order_date": date(2024, 1, 31), "order_qty": 4},
            {"order_date": date(2024, 3, 1)},
        ]
    )
    assert sorted(
        calendar_month_totals(
            spark, write_tables(tmp_path, drug_orders=orders)
        ).collect()
    ) == [
        (date(2024, 1, 31), 1, 4, 0, 0),
        (date(2024, 2, 29), 0, 0, 0, 0),
        (date(2024, 3, 31), 1, 0, 0, 0),
    ]


def test_ranking_handles_ties_and_zero_monthly_total(spark, tmp_path):
    orders = order_book(
        make_monthly_orders("a", [5]),
        make_monthly_orders("Z", [5]),
        make_monthly_orders("B", [-10]),
    )
    top = top_medicines_by_month(
        spark, write_tables(tmp_path, drug_orders=orders), limit=2
    )
    assert [row[1:] for row in sorted(top.collect())] == [
        (1, "Z", 5, None),
        (2, "a", 5, None),
    ]


def test_pivot_rejects_colliding_column_names(spark, small_dir):
    with pytest.raises(ValueError, match="distinct column names"):
        medicine_demand_pivot(spark, small_dir, ["Abc 5", "ABC-5"])
