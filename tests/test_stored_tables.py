"""Tests for mutable tables under replayed, out-of-order and interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows, get_physical_plan
from vialflow.catalog import get_reference_sql
from vialflow.demand.queries import monthly_demand_refresh
from vialflow.orders.queries import location_ids_extend, order_updates_merge
from vialflow.orders.versions import OrderStore, VersionedTotals
from vialflow.sources import stored_tables
from vialflow.sources.stored_tables import (
    AppendTable,
    KeyedTable,
    RangePartitionedTable,
)
from vialflow.sources.tables import read_orders, read_table
from vialflow.sources.workspace import get_checkpoint_dir

SCHEMA = "key int, value string"


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {}
    assert not table.exists() and table.read().collect() == []
    for changes in (
        {1: "a", 2: "b", 9: None},
        {2: None, 3: "c"},
        {2: "d", 1: None},
        {3: "e"},
        {4: "f", 2: None},
    ):
        previous_state = expected
        table.upsert(
            spark.createDataFrame(changes.items(), SCHEMA), removed=F.isnull("value")
        )
        expected = {
            key: value for key, value in (previous_state | changes).items() if value
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert (
            dict(table.read(before=table.next_version() - 1).collect())
            == previous_state
        )
    unused_dirs = sorted(Path(path).name for path in table.unused_folders())
    assert unused_dirs == [
        "v00000000-0-whole",
        "v00000001-0-changes",
        "v00000002-0-changes",
    ]


def test_append_is_idempotent_for_latest_version_and_rejects_older_versions(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for version, row in ((0, (1, "a")), (1, (2, "first try")), (1, (2, "b"))):
        table.append(spark.createDataFrame([row], SCHEMA), version)
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError, match="cannot be written again"):
        table.append(table.read(), 0)


def test_append_table_compacts_version_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "MERGE_WIDTH", 2)
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for version, expected_dir_count in zip(
        (0, 1, 2, 3, 3, 4, 5), (1, 1, 2, 1, 1, 2, 2)
    ):
        table.append(spark.sql(f"SELECT {version} AS key, 'x' AS value"), version)
        assert sorted(row.key for row in table.read().collect()) == list(
            range(version + 1)
        )
        assert (
            len({Path(file).parent for file in table.read().inputFiles()})
            == expected_dir_count
        )


def test_range_partitioned_table_reads_and_writes_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "RANGE_KEYS", 10)
    table = RangePartitionedTable(spark, str(tmp_path), SCHEMA, "key")
    table.upsert(spark.range(50).selectExpr("int(id) AS key", "'old' AS value"))
    changes = spark.createDataFrame([(12, "new"), (75, "new")], SCHEMA)
    table.upsert(changes)

    assert sorted(path.name for path in tmp_path.glob("v00000001-*/part=*")) == [
        "part=1",
        "part=7",
    ]
    assert sorted(table.read().collect()) == [
        (key, "new" if key in (12, 75) else "old") for key in (*range(50), 75)
    ]
    assert sorted(row.key for row in table.read(near=changes).collect()) == [
        *range(10, 20),
        75,
    ]
    assert table.read(before=1).filter("value = 'old'").count() == 50


@pytest.mark.usefixtures("as_if_large")
def test_reading_merged_orders_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_physical_plan(order_updates_merge(spark, small_dir))


@pytest.mark.usefixtures("as_if_large")
def test_upsert_shuffles_existing_rows_once_and_initial_load_only_if_unclustered(
    spark, tmp_path, monkeypatch
):
    plans, save = [], RangePartitionedTable._save
    monkeypatch.setattr(
        RangePartitionedTable,
        "_save",
        lambda *args: plans.append(get_physical_plan(args[1])) or save(*args),
    )
    monkeypatch.setattr(stored_tables, "RANGE_KEYS", 100)
    monkeypatch.setattr(stored_tables, "WRITER_ROWS", 50)
    initial_df = spark.range(0, 300, 1, 3).selectExpr(
        "int(id) AS key", "'old' AS value"
    )
    RangePartitionedTable(spark, f"{tmp_path}/scattered", SCHEMA, "key").upsert(
        initial_df.repartition(20)
    )
    table = RangePartitionedTable(spark, f"{tmp_path}/ranged", SCHEMA, "key")
    table.upsert(initial_df)
    table.upsert(spark.range(0, 400, 2).selectExpr("int(id) AS key", "'new' AS value"))

    unclustered_plan, clustered_plan, merge_plan = plans
    assert "Exchange" in unclustered_plan and "Exchange" not in clustered_plan
    assert not any(
        keyword in merge_plan
        for keyword in ("Sort", "ENSURE_REQUIREMENTS", "REBALANCE")
    )
    expected = dict.fromkeys(range(300), "old") | dict.fromkeys(range(0, 400, 2), "new")
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(spark.createDataFrame([(1, "a")], SCHEMA))
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    spark.createDataFrame([(1, "half")], SCHEMA).write.options(**options).parquet(
        f"{tmp_path}/v00000001-0-whole"
    )
    assert table.read().collect() == [(1, "a")]
    table.upsert(spark.createDataFrame([(2, "b")], SCHEMA))
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_merge_handles_out_of_order_and_duplicate_updates(spark, awkward_dir, tmp_path):
    store = OrderStore(spark, str(tmp_path))
    updates = read_table(spark, awkward_dir, "order_updates")
    store.open_with(read_orders(spark, awkward_dir))
    for predicate in (
        "update_id % 3 = 2",
        "day(changed_at) = 3",
        "true",
        "day(changed_at) = 1",
    ):
        store.merge(updates.filter(predicate))
    assert_matches_sql(
        store.read(), get_reference_sql(order_updates_merge), awkward_dir
    )


@pytest.mark.parametrize(
    "query", [order_updates_merge, monthly_demand_refresh, location_ids_extend]
)
def test_incremental_queries_are_idempotent(spark, awkward_dir, tmp_path, query):
    query(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        query(spark, awkward_dir, str(tmp_path)), get_reference_sql(query), awkward_dir
    )


def test_incremental_totals_match_full_recompute_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    orders = read_orders(spark, awkward_dir)
    updates = read_table(spark, awkward_dir, "order_updates")
    versioned_totals = VersionedTotals(
        spark, str(tmp_path), "by_order", {"order_id": "string"}
    )
    versioned_totals.open_with(orders)
    versioned_totals.apply(updates.filter("update_id % 2 = 0"), orders)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(versioned_totals.totals, "upsert", lambda *_, **__: 1 / 0)
        versioned_totals.apply(updates, orders)
    versioned_totals.apply(updates.filter("day(changed_at) = 2"), orders)
    versioned_totals.apply(updates, orders)

    merged = order_updates_merge(spark, awkward_dir).dropna(subset="order_id").fillna(0)
    recomputed = merged.groupBy("order_id").agg(F.count("*"), F.sum("order_qty"))
    assert_same_rows(versioned_totals.totals.read().collect(), recomputed.collect())


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.usefixtures("as_if_large")
def test_upsert_does_not_shuffle_unchanged_rows(spark, tmp_path, monkeypatch):
    table = RangePartitionedTable(spark, str(tmp_path), SCHEMA, "key")
    table.upsert(
        spark.range(0, 50_000, 1, 2).selectExpr("int(id) AS key", "'old' AS value")
    )
    changes = spark.range(0, 50_000, 500, 1).selectExpr(
        "int(id) AS key", "'new' AS value"
    )
    shuffled_dfs = []
    repartition = type(changes).repartition
    monkeypatch.setattr(
        type(changes),
        "repartition",
        lambda *args: shuffled_dfs.append(args[0]) or repartition(*args),
    )
    table.upsert(changes)
    assert [df.count() for df in shuffled_dfs] == [100, 100]
    assert table.read().selectExpr("count(*)", "count_if(value = 'new')").first() == (
        50_000,
        100,
    )


@pytest.mark.parametrize("places", [7, stored_tables.MARK_PLACES])
def test_upsert_handles_key_bitmap_collisions(spark, tmp_path, monkeypatch, places):
    monkeypatch.setattr(stored_tables, "MARK_PLACES", places)
    schema = "key long, value string"
    changed_keys = [-(2**63), -1, 0, 63, 4096, 10**12]
    initial_keys = {
        -(2**63),
        2**63 - 1,
        *range(-70, 70),
        *(key + places for key in changed_keys),
    }
    table = RangePartitionedTable(spark, str(tmp_path), schema, "key")
    for batch_keys, value in ((initial_keys, "old"), (changed_keys, "new")):
        table.upsert(
            spark.createDataFrame(
                [(key, value) for key in batch_keys], schema
            ).coalesce(1)
        )
    expected = dict.fromkeys(initial_keys, "old") | dict.fromkeys(changed_keys, "new")
    assert sorted(table.read().collect()) == sorted(expected.items())
