"""Tests for the forecasting models, using NumPy reference implementations and series with known results."""

import itertools
import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    make_dataframe,
    make_monthly_orders,
    order_book,
    write_tables,
)
from vialflow.catalog import get_reference_sql
from vialflow.demand.monthly import monthly_demand
from vialflow.demand.queries import calendar_demand_series, expiry_month_demand_matrix
from vialflow.forecast import holt_winters, queries
from vialflow.forecast.series import build_demand_series
from vialflow.functions.months import shift_month
from vialflow.plans.queries import demand_forecast_job, spike_analysis_job
from vialflow.sources.tables import read_orders

SEASONAL_PATTERN = [120, 80, 95, 150, 300, 410, 380, 260, 170, 110, 90, 200]
DATA_DIR_FIXTURES = ["small_dir", "medium_dir", "awkward_dir"]


def load_series_by_medicine(
    data_dir, query=calendar_demand_series
) -> dict[str, dict[date, int]]:
    series = defaultdict(dict)
    for name, month, quantity, *_ in sorted(
        connect_duckdb(data_dir).sql(get_reference_sql(query)).fetchall()
    ):
        series[name][month] = quantity
    return series


def reference_holt_winters(values, alpha, beta, gamma):
    """Return the sum of squared one-step-ahead errors and a function mapping a horizon to its forecast."""
    level = np.mean(values[:12])
    trend = (np.mean(values[12:24]) - level) / 12
    seasonals = [value - level for value in values[:12]]
    sse = 0.0
    for step, value in enumerate(values):
        error = value - level - trend - seasonals[step % 12]
        sse += error**2
        level, trend = level + trend + alpha * error, trend + alpha * beta * error
        seasonals[step % 12] += gamma * error
    return (
        sse,
        lambda horizon: level
        + horizon * trend
        + seasonals[(len(values) + horizon - 1) % 12],
    )


def test_holt_winters_accepts_custom_params_and_horizon(spark, awkward_dir):
    series = load_series_by_medicine(awkward_dir)
    rows = queries.holt_winters_forecast(
        spark, awkward_dir, alpha=0.6, beta=0.4, gamma=1, horizon=15
    ).collect()
    assert {row.horizon for row in rows} == set(range(1, 16))
    for row in rows:
        _, forecast = reference_holt_winters(
            list(series[row.medicine_name].values()), 0.6, 0.4, 1
        )
        assert row.forecast_qty == pytest.approx(forecast(row.horizon), abs=1e-6)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_tuned_params_are_saved_and_no_worse_than_grid_search(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    series = {
        name: list(history.values())
        for name, history in load_series_by_medicine(data_dir).items()
    }
    fits = queries.holt_winters_parameter_fit(spark, data_dir, str(tmp_path)).collect()
    forecast_rows = holt_winters.forecast(
        spark.read.parquet(f"{tmp_path}/smoothing_models")
    ).collect()
    forecasts = {
        (row.medicine_name, row.horizon): row.forecast_qty for row in forecast_rows
    }
    grid = list(
        itertools.product((0.1, 0.3, 0.5, 0.7, 0.9), (0, 0.1, 0.3), (0, 0.2, 0.5))
    )

    assert {fit.medicine_name for fit in fits} == {
        name for name in series if len(series[name]) >= 24
    }
    for name, month_count, *params, reported_sse in fits:
        sse, forecast = reference_holt_winters(series[name], *params)
        assert month_count == len(series[name]) and all(
            0 <= param <= 1 for param in params
        )
        assert reported_sse == pytest.approx(sse, rel=1e-12, abs=1e-6)
        assert (
            sse
            <= min(reference_holt_winters(series[name], *point)[0] for point in grid)
            * (1 + 1e-9)
            + 1e-9
        )
        for horizon in range(1, 13):
            assert forecasts[name, horizon] == pytest.approx(
                forecast(horizon), abs=1e-5
            )


def test_incremental_updates_match_full_fit(spark, awkward_dir, tmp_path):
    orders = read_orders(spark, awkward_dir)
    store = holt_winters.ModelStore(spark, str(tmp_path))
    store.open_with(orders, date(2022, 8, 15))
    assert store.read().agg(F.max("last_month")).first()[0] == date(2022, 7, 1)
    store.roll_forward(orders.filter("order_date < '2024-03-01'"))
    store.roll_forward(orders)
    version = store.table.next_version()
    store.roll_forward(orders)

    assert store.table.next_version() == version
    full_fit_df = holt_winters.fit(build_demand_series(monthly_demand(orders))).select(
        *holt_winters.MODEL_COLUMN_TYPES
    )
    assert_same_rows(store.read().collect(), full_fit_df.collect())


def test_incremental_update_requires_only_new_orders(spark, tmp_path):
    orders = make_dataframe(
        spark, "drug_orders", order_book(make_monthly_orders("A", range(10, 50)))
    )
    store = holt_winters.ModelStore(spark, str(tmp_path))
    store.open_with(orders, date(2022, 6, 30))
    store.roll_forward(orders.filter("order_date > '2022-06-30'"))
    _, forecast = reference_holt_winters(range(10, 50), *holt_winters.SmoothingParams())
    assert holt_winters.forecast(store.read(), 1).first().forecast_qty == pytest.approx(
        forecast(1)
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES[:2])
def test_dashboard_forecast_error_is_within_tolerance_of_seasonal_naive(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    series = load_series_by_medicine(data_dir)
    rows = queries.dashboard_forecast_table(spark, data_dir).collect()
    naive_forecasts = [
        series[row.medicine_name].get(shift_month(row.month_start, -12), 0)
        for row in rows
    ]
    naive_error = sum(
        abs(row.actual_qty - value) for row, value in zip(rows, naive_forecasts)
    )
    assert (
        sum(abs(row.actual_qty - row.forecast_qty) for row in rows)
        <= 1.25 * naive_error
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_demand_forecast_in_sample_fit_and_interval_coverage(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    series = load_series_by_medicine(data_dir, expiry_month_demand_matrix)
    rows = {row[:2]: row for row in demand_forecast_job(spark, data_dir).collect()}
    expected_keys = {
        (name, month) for name in series for month in series[name] if month.year <= 2025
    }
    assert rows.keys() == expected_keys
    assert all(
        row.actual_qty == series[name][month] for (name, month), row in rows.items()
    )

    linear_sse = 0.0
    for history in series.values():
        steps = np.array([month.year * 12 + month.month for month in history])
        values = list(history.values())
        linear_sse += ((values - np.polyval(np.polyfit(steps, values, 1), steps)) ** 2)[
            steps <= 2026 * 12
        ].sum()
    actual, forecast, lower, upper = np.array([row[2:] for row in rows.values()]).T
    assert (
        np.isfinite([lower, upper]).all()
        and (lower <= forecast).all()
        and (forecast <= upper).all()
    )
    assert ((lower <= actual) & (actual <= upper)).mean() >= 0.7
    assert ((actual - forecast) ** 2).sum() <= 1.05 * linear_sse
    assert (upper - lower).mean() <= 6 * np.abs(actual - forecast).mean()


@pytest.mark.parametrize("months", [1, 2, 13, 24])
def test_demand_forecast_handles_short_history(spark, tmp_path, months):
    data_dir = write_tables(
        tmp_path, drug_orders=order_book(make_monthly_orders("A", [50] * months))
    )
    rows = demand_forecast_job(spark, data_dir, date_column="order_date").collect()
    assert [row.forecast_qty for row in rows] == pytest.approx([50] * (months + 12))
    assert all(row.lower_qty <= 50 <= row.upper_qty for row in rows)


@pytest.mark.parametrize("months", [14, 23])
def test_demand_forecast_fits_seasonality_with_under_two_years_of_history(
    spark, tmp_path, months
):
    data_dir = write_tables(
        tmp_path,
        drug_orders=order_book(
            make_monthly_orders("A", (SEASONAL_PATTERN * 2)[:months])
        ),
    )
    rows = sorted(
        demand_forecast_job(spark, data_dir, date_column="order_date").collect()
    )
    assert [row.forecast_qty for row in rows] == pytest.approx(
        (SEASONAL_PATTERN * 3)[: months + 12]
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_spike_analysis_matches_orders_and_is_no_worse_than_seasonal_naive(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    series = load_series_by_medicine(data_dir)
    orders = defaultdict(list)
    sql = "SELECT medicine_name, order_date, coalesce(order_qty, 0) FROM drug_orders WHERE order_date NOTNULL"
    for name, order_date, quantity in connect_duckdb(data_dir).sql(sql).fetchall():
        orders[name].append((shift_month(order_date), quantity))
    rows = spike_analysis_job(spark, data_dir).collect()
    predictions = {row[:2]: row.model_qty for row in rows}

    expected, model_sse, naive_sse = [], 0.0, 0.0
    for name, history in series.items():
        if len(orders[name]) < 12 or len(history) < 24:
            continue
        quantities = [quantity for _, quantity in orders[name]]
        threshold = np.mean(quantities) + 2 * np.std(quantities, ddof=1)
        spike_months = [
            month for month, quantity in orders[name] if quantity > threshold
        ]
        expected += [
            (name, month, "history", value, spike_months.count(month))
            for month, value in history.items()
        ]
        expected += [
            (name, shift_month(max(history), horizon), "forecast", None, None)
            for horizon in range(1, 13)
        ]
        for month in list(history)[12:]:
            model_sse += (history[month] - predictions[name, month]) ** 2
            naive_sse += (history[month] - history[shift_month(month, -12)]) ** 2
    assert_same_rows([row[:5] for row in rows], expected)
    assert np.isfinite(list(predictions.values())).all() and model_sse <= naive_sse


def test_spike_analysis_extrapolates_periodic_series(spark, tmp_path):
    orders = order_book(
        make_monthly_orders("A", (SEASONAL_PATTERN * 3)[:31], date(2021, 4, 1))
    )
    rows = sorted(
        spike_analysis_job(spark, write_tables(tmp_path, drug_orders=orders)).collect()
    )
    assert [row.model_qty for row in rows] == pytest.approx((SEASONAL_PATTERN * 4)[:43])
