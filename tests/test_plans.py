"""Tests for query execution: column pruning, predicate pushdown, shuffles and fault tolerance."""

import re

import pytest

from tests.helpers import assert_matches_sql, get_physical_plan
from vialflow.catalog import get_all_queries, get_reference_sql
from vialflow.defaults import CUTOFF
from vialflow.demand.monthly import get_demand_history
from vialflow.operators import lookup
from vialflow.sources.stored_tables import RangePartitionedTable
from vialflow.sources.tables import read_orders


def test_history_prunes_columns_and_pushes_down_cutoff_filter(spark, small_dir):
    plan = get_physical_plan(get_demand_history(read_orders(spark, small_dir), CUTOFF))
    assert (
        "ReadSchema: struct<medicine_name:string,order_date:date,order_qty:bigint>"
        in plan
    )
    assert "LessThanOrEqual(order_date,2024-06-30)" in plan


def test_medicine_filter_is_pushed_down_to_scan(spark, small_dir):
    plan = get_physical_plan(
        get_all_queries()["medicine_order_history"](spark, small_dir, "Ombrathex")
    )
    assert "EqualTo(medicine_name,Ombrathex)" in plan and "Exchange" not in plan


@pytest.mark.parametrize("name", ["holt_winters_forecast", "stock_cover"])
def test_forecasts_scan_once_shuffle_aggregates_twice_and_fit_once(
    spark, small_dir, name
):
    nodes = re.findall(
        r"^\(\d+\) (\w+)",
        get_physical_plan(get_all_queries()[name](spark, small_dir)),
        re.MULTILINE,
    )
    assert (
        nodes.count("Scan") == 1
        and nodes.count("Exchange") == 2
        and nodes.count("ArrowEvalPython") <= 1
    )
    assert nodes.index("HashAggregate") < nodes.index("Exchange")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["order_record_build", "feature_table_job", "geo_heat_job"]
)
def test_hot_key_detection_does_not_execute_upstream_joins(
    spark, small_dir, monkeypatch, name
):
    fact_dfs, original = [], lookup._spread_hot_keys
    monkeypatch.setattr(
        lookup,
        "_spread_hot_keys",
        lambda facts, on: fact_dfs.append(facts) or original(facts, on),
    )
    get_all_queries()[name](spark, small_dir)
    assert len(fact_dfs) > 1 and not any(
        re.search("Join|Exchange", get_physical_plan(facts)) for facts in fact_dfs
    )


@pytest.mark.usefixtures("as_if_large")
def test_revision_shuffles_full_order_rows_only_for_merge(
    spark, small_dir, monkeypatch
):
    plans, save = [], RangePartitionedTable._save
    monkeypatch.setattr(
        RangePartitionedTable,
        "_save",
        lambda *args: plans.append(get_physical_plan(args[1])) or save(*args),
    )
    get_all_queries()["revised_orders_publish_job"](spark, small_dir)
    initial_plan, merge_plan = plans
    assert "Exchange" not in initial_plan and not re.search(
        "Sort|ENSURE_REQUIREMENTS|REBALANCE", merge_plan
    )


def test_repeated_order_ids_does_not_shuffle_description_column(spark, small_dir):
    plan = get_physical_plan(get_all_queries()["repeated_order_ids"](spark, small_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs and not any(
        "description" in columns for columns in shuffle_inputs
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["order_spikes", "medicine_directory", "spike_free_baseline"]
)
def test_queries_recover_from_lost_shuffle_output_and_cached_blocks(
    spark, small_dir, name
):
    query = get_all_queries()[name]
    result = query(spark, small_dir)
    result.collect()

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_matches_sql(result, get_reference_sql(query), small_dir)
