"""Tests that skew-resistant operators match their native Spark equivalents and spread hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan
from vialflow.operators.columns import compute_once
from vialflow.operators.lookup import Lookup
from vialflow.operators.medians import exact_medians
from vialflow.operators.ranking import top_per_group
from vialflow.operators.running import with_row_number, with_running_totals


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are 'hot' and another third are null."""
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 50) END AS key"
    )
    return spark.range(6000).selectExpr(
        "id", key_expr, "id * 7919 % 1000 - 300 AS amount"
    )


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    ("how", "match_nulls"), [("left", False), ("inner", False), ("left", True)]
)
def test_lookup_matches_native_join(spark, skewed, how, match_nulls):
    lookup_df = spark.createDataFrame(
        [("hot", 1), (None, 2), ("5", 3), ("unused", 4)], "key string, found int"
    )
    join_condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if match_nulls
        else skewed.key == lookup_df.key
    )
    joined = Lookup.of(lookup_df).join(skewed, ["key"], ["id"], how, match_nulls)
    assert joined.columns == ["id", "key", "amount", "found"]
    assert_same_rows(
        joined.collect(),
        skewed.join(lookup_df, join_condition, how).drop(lookup_df.key).collect(),
    )


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, skewed):
    def join_with_text_length(length: int):
        lookup_df = spark.range(20).selectExpr(
            "string(id) AS key", f"repeat('x', {length}) AS text"
        )
        return Lookup.of(lookup_df).join(skewed, ["key"], ["id"])

    assert "SortMergeJoin" not in get_physical_plan(join_with_text_length(10))
    assert "SortMergeJoin" in get_physical_plan(join_with_text_length(1_000_000))


@pytest.mark.usefixtures("as_if_large")
def test_large_lookup_salts_only_hot_keys(skewed):
    joined = Lookup.of(skewed.groupBy("key").count()).join(skewed, ["key"], ["id"])
    partitions_per_key = Counter(
        key for key, _ in set(joined.select("key", F.spark_partition_id()).collect())
    )
    assert partitions_per_key.pop("hot") > 1 and partitions_per_key.pop(None) > 1
    assert set(partitions_per_key.values()) == {1}


@pytest.mark.usefixtures("either_size")
def test_running_totals_match_window_sum(skewed):
    running_total = F.sum("amount").over(
        Window.partitionBy("key").orderBy("amount", "id")
    )
    totals = with_running_totals(
        skewed, ["key"], ["amount", "id"], {"so_far": F.col("amount")}
    )
    assert_same_rows(
        totals.collect(), skewed.withColumn("so_far", running_total).collect()
    )


@pytest.mark.usefixtures("either_size")
def test_rows_are_numbered_without_gaps(skewed):
    numbered = with_row_number(skewed, [], ["amount", "id"], "no").collect()
    assert [
        row.no for row in sorted(numbered, key=lambda row: (row.amount, row.id))
    ] == list(range(1, 6001))
    assert with_row_number(skewed.filter("id < 0"), [], ["id"], "no").isEmpty()


@pytest.mark.usefixtures("either_size")
def test_exact_medians_match_native_median(skewed):
    column_exprs = {
        "even": "id",
        "odd": "nullif(id, 0)",
        "repeated": "greatest(amount, 350)",
        "empty": "NULL",
    }
    df = skewed.selectExpr(
        *(f"double({expr}) AS {name}" for name, expr in column_exprs.items())
    )
    expected = df.agg(
        *(F.median(name).alias(name) for name in ("even", "odd", "repeated"))
    ).first()
    assert exact_medians(df, df.columns) == expected.asDict()


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    top = top_per_group(skewed, ["key"], [F.desc("id")], 2, "rank")
    assert "Partial" in get_physical_plan(top)
    assert top.filter("key = 'hot'").select("id", "rank").collect() == [
        (5997, 1),
        (5994, 2),
    ]


def test_compute_once_prevents_inlining_into_filters(skewed):
    computed = compute_once(skewed, "digest", F.sha1("key")).filter(
        "digest > '8' OR digest < '2'"
    )
    assert get_physical_plan(computed).count("sha1(") == 1
