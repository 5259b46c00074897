"""Tests for spike detection edge cases and iterative spike removal."""

import pytest

from tests.helpers import assert_matches_sql, make_dataframe, order_book
from vialflow.catalog import get_reference_sql
from vialflow.sources.tables import read_orders
from vialflow.spikes.baseline import compute_spike_free_baselines
from vialflow.spikes.detection import classify_seasonal_spikes, detect_order_spikes
from vialflow.spikes.queries import spike_free_baseline


def make_orders_df(spark, **quantities):
    groups = (
        [{"medicine_name": name, "order_qty": qty} for qty in values]
        for name, values in quantities.items()
    )
    return make_dataframe(spark, "drug_orders", order_book(*groups)).repartition(5)


def test_only_values_strictly_above_threshold_are_spikes(spark):
    orders = make_orders_df(
        spark,
        spiking=[10] * 9 + [100],
        alone=[100],
        equal=[333_333] * 50,
        on_threshold=[1000] * 7 + [994, 1006],
        on_zero=[-6] * 7 + [-12, None],
    )
    assert [row[1:] for row in detect_order_spikes(orders).collect()] == [
        ("spiking", None, 100, pytest.approx(75.921, abs=1e-3))
    ]
    classified_spikes = classify_seasonal_spikes(
        orders, make_dataframe(spark, "seasonal_factors", [])
    )
    assert [row[1:] for row in classified_spikes.collect()] == [
        ("spiking", 100, 100, "unexplained")
    ]
    assert [
        row.medicine_name
        for row in compute_spike_free_baselines(orders).collect()
        if row.rounds
    ] == ["spiking"]


def test_iterative_removal_detects_masked_spikes(spark):
    orders = make_orders_df(
        spark, masked=[5] * 20 + [10**power for power in range(2, 18)], alone=[3]
    )
    baselines = sorted(compute_spike_free_baselines(orders).collect())
    assert baselines == [
        ("alone", 1, 1, 0, 3, None, 3),
        ("masked", 36, 20, 16, 5, 0, 5),
    ]


@pytest.mark.parametrize("cuts_per_stretch", [7, 60])
def test_baselines_are_independent_of_chunk_size(spark, awkward_dir, cuts_per_stretch):
    baselines = compute_spike_free_baselines(
        read_orders(spark, awkward_dir), cuts_per_stretch
    )
    assert_matches_sql(baselines, get_reference_sql(spike_free_baseline), awkward_dir)
