"""Test the group-mean shelf life baselines: metrics across group sizes and shuffle behavior."""

import re
from datetime import date, timedelta

import pytest

from tests.helpers import (
    assert_matches_sql,
    make_dataframe,
    order_book,
    get_physical_plan,
    write_tables,
)
from vialflow.catalog import get_reference_sql
from vialflow.expiry.evaluation import BASELINE_COLUMNS, compute_baseline_metrics
from vialflow.expiry.inputs import LABEL_COL
from vialflow.expiry.queries import expiry_baseline_metrics

DAY = date(2024, 1, 1)


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory) -> str:
    """Write synthetic orders with one hot medicine key and many rare ones. Nulls are rare in names, common in locations."""
    names = (
        ["Hot"] * 20_000
        + [f"Rare {i}" for i in range(5_000)] * 3
        + [None, "", " ", "hot"] * 3
    )
    orders = [
        {
            "medicine_name": name,
            "manufacturer_loc": (None, "", "Hot")[i % 3],
            "rms_loc": "Pune" if i % 1_000 else f"Rare {i // 2_000}",
            "order_date": DAY,
            "expiry_date": DAY + timedelta(i * i % 701 - 30),
        }
        for i, name in enumerate(names)
    ]
    unlabeled = [
        {},
        {"medicine_name": "Hot", "order_date": DAY},
        {"medicine_name": "Unseen", "expiry_date": DAY},
    ]
    return write_tables(
        tmp_path_factory.mktemp("long_tail"),
        drug_orders=order_book(orders, orders[::50], unlabeled),
    )


@pytest.fixture(params=["all means broadcast", "too many to broadcast"])
def either_way(request):
    if request.param == "too many to broadcast":
        request.getfixturevalue("as_if_large")


def find_label_shuffles(plan: str) -> list[str]:
    return [
        columns
        for columns in re.findall(r"\) Exchange\nInput.*", plan)
        if LABEL_COL in columns
    ]


def test_labels_are_not_shuffled_for_low_cardinality_keys(spark, small_dir):
    assert (
        find_label_shuffles(
            get_physical_plan(expiry_baseline_metrics(spark, small_dir))
        )
        == []
    )


@pytest.mark.usefixtures("as_if_large")
def test_only_small_groups_are_shuffled_and_only_once(spark, small_dir, long_tail_dir):
    plan = get_physical_plan(expiry_baseline_metrics(spark, long_tail_dir))
    assert len(find_label_shuffles(plan)) == 1 and "BroadcastHashJoin LeftAnti" in plan
    assert (
        find_label_shuffles(
            get_physical_plan(expiry_baseline_metrics(spark, small_dir))
        )
        == []
    )


@pytest.mark.usefixtures("as_if_large")
def test_small_groups_with_fixed_shelf_life_are_aggregated_before_shuffle(
    spark, tmp_path
):
    spark.range(132_000).selectExpr(
        "string(nullif(id % 11000, 0)) AS medicine_name",
        "string(id % 3) AS manufacturer_loc",
        "string(id % 7) AS rms_loc",
        f"DATE '{DAY}' AS order_date",
        f"DATE '{DAY}' + int(id % 500 + int(id % 3 = 0)) AS expiry_date",
    ).write.parquet(f"{tmp_path}/drug_orders.parquet")
    result = expiry_baseline_metrics(spark, str(tmp_path))
    label_shuffles = find_label_shuffles(get_physical_plan(result))
    assert label_shuffles and all(
        re.search("count#|orders#", columns) for columns in label_shuffles
    )
    assert_matches_sql(
        result, get_reference_sql(expiry_baseline_metrics), str(tmp_path)
    )


@pytest.mark.usefixtures("either_way")
def test_matches_reference_sql_with_skew_nulls_and_duplicates(spark, long_tail_dir):
    result = expiry_baseline_metrics(spark, long_tail_dir)
    assert_matches_sql(
        result, get_reference_sql(expiry_baseline_metrics), long_tail_dir
    )


@pytest.mark.usefixtures("either_way")
def test_returns_one_row_per_baseline_for_unlabeled_input(spark):
    unlabeled = make_dataframe(spark, "drug_orders", order_book([{"order_date": DAY}]))
    expected = [(name, 0, None, None, None, None) for name in sorted(BASELINE_COLUMNS)]
    for orders in (unlabeled, unlabeled.limit(0)):
        assert sorted(compute_baseline_metrics(orders).collect()) == expected
