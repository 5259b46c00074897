"""Tests for approximate aggregations and clustering, validated against exact results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import connect_duckdb, make_monthly_orders, order_book, write_tables
from vialflow.demand.queries import demand_profile_clusters
from vialflow.expiry.queries import approx_imputation_medians
from vialflow.supply.queries import approx_distinct_batches, approx_lead_time_quantiles


@pytest.fixture(params=["sf0.001", "sf0.1", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def is_within_rank_error(
    estimate: float, sorted_values: list, quantile: float, tolerance: float
) -> bool:
    min_rank = math.floor((quantile - tolerance) * len(sorted_values))
    max_rank = math.ceil((quantile + tolerance) * len(sorted_values)) + 1
    return (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, len(sorted_values)) - 1]
    )


def test_approx_medians_are_within_rank_error(spark, data_dir):
    derived_exprs = {
        "time_since_sale": "sale_date - order_date",
        "turnover_ratio": "sales_qty / if(order_qty = 0, 1, order_qty)",
    }
    rows = approx_imputation_medians(spark, data_dir).collect()
    assert len(rows) == 5
    for name, value_count, null_count, median in rows:
        column = (
            connect_duckdb(data_dir)
            .sql(f"SELECT {derived_exprs.get(name, name)} FROM drug_orders")
            .fetchall()
        )
        values = sorted(value for (value,) in column if value is not None)
        assert (value_count, null_count) == (len(values), len(column) - len(values))
        assert is_within_rank_error(median, values, 0.5, 0.001)


def test_approx_lead_time_quantiles_are_within_rank_error(spark, data_dir):
    sql = """SELECT medicine_name, list_sort(list(greatest(coalesce(sale_date - order_date, 0), 0)))
        FROM drug_orders WHERE medicine_name IS NOT NULL GROUP BY ALL"""
    lead_times = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    rows = approx_lead_time_quantiles(spark, data_dir).collect()
    assert len(rows) == len(lead_times)
    for name, count, *estimates in rows:
        assert count == len(lead_times[name]) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert is_within_rank_error(estimate, lead_times[name], quantile, 0.005)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = """SELECT retailer_loc, coalesce(year(order_date)::VARCHAR, 'all'), count(*),
            count(DISTINCT (medicine_name, expiry_date)), count(DISTINCT medicine_name)
        FROM drug_orders
        WHERE retailer_loc NOTNULL AND order_date NOTNULL AND medicine_name NOTNULL AND expiry_date NOTNULL
        GROUP BY retailer_loc, ROLLUP (year(order_date))"""
    exact = {row[:2]: row[2:] for row in connect_duckdb(data_dir).sql(sql).fetchall()}
    estimated = {
        row[:2]: row[2:] for row in approx_distinct_batches(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key][0] == counts[0]
        assert estimated[key] == pytest.approx(counts, rel=0.05, abs=3)


def test_clusters_converge_with_inertia_no_worse_than_peak_quarter_baseline(
    spark, data_dir
):
    sql = """SELECT medicine_name, month(order_date), sum(coalesce(order_qty, 0)) FROM drug_orders
        WHERE order_date NOTNULL AND medicine_name IN (
            SELECT medicine_name FROM drug_orders WHERE order_date NOTNULL GROUP BY ALL
            HAVING count(*) >= 12 AND sum(order_qty) > 0
                AND date_diff('month', min(order_date), max(order_date)) >= 23
        ) GROUP BY ALL"""
    monthly_units = defaultdict(lambda: np.zeros(12))
    for name, month_no, quantity in connect_duckdb(data_dir).sql(sql).fetchall():
        monthly_units[name][month_no - 1] = quantity
    rows = demand_profile_clusters(spark, data_dir).collect()
    assert sorted(row.medicine_name for row in rows) == sorted(monthly_units)

    profiles = np.array(
        [
            monthly_units[row.medicine_name] / monthly_units[row.medicine_name].sum()
            for row in rows
        ]
    )
    peak_months, clusters, distances = np.array([row[1:] for row in rows]).T

    def distance_to_centroid(groups: np.ndarray) -> np.ndarray:
        return np.linalg.norm(
            profiles - [profiles[groups == group].mean(0) for group in groups], axis=1
        )

    all_distances = [
        np.linalg.norm(profiles - profiles[clusters == cluster].mean(0), axis=1)
        for cluster in set(clusters)
    ]
    assert (peak_months == profiles.argmax(1) + 1).all() and set(clusters) == {
        0,
        1,
        2,
        3,
    }
    assert np.allclose(distances, distance_to_centroid(clusters))
    assert np.isclose(distances, np.min(all_distances, axis=0)).mean() >= 0.99
    assert (distances**2).sum() <= (
        distance_to_centroid((peak_months - 1) // 3) ** 2
    ).sum() + 1e-12


def test_clusters_separate_profiles_peaking_in_same_quarter(spark, tmp_path):
    def make_seasonal_orders(peak: int, scale: int) -> list[dict]:
        return make_monthly_orders(
            f"{peak}/{scale}",
            [scale * (9 if step % 12 == peak else 1) for step in range(24)],
        )

    orders = order_book(
        *(make_seasonal_orders(peak, scale) for peak in range(3) for scale in (10, 70))
    )
    rows = demand_profile_clusters(
        spark, write_tables(tmp_path, drug_orders=orders)
    ).collect()
    assert len({row.cluster_id for row in rows}) == len({row[1:3] for row in rows}) == 3
    assert [row.distance for row in rows] == pytest.approx([0] * 6)
