"""Tests for shelf-life forest training and scoring, validated against row-level references and Spark ML."""

import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import RandomForestRegressor

from tests.helpers import get_physical_plan
from vialflow.expiry import evaluation, forest, growth
from vialflow.expiry.forest import PREDICTION_COL, ShelfLifeModel, TrainingSet
from vialflow.expiry.growth import BinnedRows
from vialflow.expiry.histograms import POISSON_LOOKUP, draw_bootstrap_bits
from vialflow.expiry.inputs import labelled
from vialflow.operators.blocks import estimate_quantiles


@pytest.fixture(scope="module")
def orders(spark):
    return spark.range(0, 900, 1, 3).selectExpr(
        "id AS row_id",
        "date_add(DATE '2024-01-01', int(id % 61)) AS order_date",
        "pmod(hash(id), 500) AS order_qty",
        "nullif(string(id % 5), '4') AS manufacturer_loc",
        "string(id % 7) AS rms_loc",
        "date_add(order_date, int(order_qty / 3 + 90 * (id % 5) + pmod(hash(id, 1), 40))) AS expiry_date",
    )


@pytest.fixture(scope="module")
def training(orders):
    return TrainingSet.of(orders)


@pytest.fixture(scope="module")
def model(training):
    return training.fit(3, 4)


def collect_predictions(scored_df) -> dict[int, float]:
    return dict(scored_df.select("row_id", PREDICTION_COL).collect())


def test_every_split_minimizes_squared_error(training, monkeypatch):
    monkeypatch.setattr(growth, "TASK_ROWS", 400)
    binned = BinnedRows.of(training.rows, training.encoding.stages[1].labelsArray)
    blocks, (offsets, num_numeric) = binned.blocks.collect(), binned.cells
    labels = np.concatenate([np.frombuffer(block.labels, np.int32) for block in blocks])
    bins = np.hstack(
        [
            np.frombuffer(block.bins, np.uint8).reshape(-1, block.rows)
            for block in blocks
        ]
    )
    bin_counts = enumerate(np.diff(offsets))
    right_masks = [
        bins[col] > bin_id if col < num_numeric else bins[col] == bin_id
        for col, num_bins in bin_counts
        for bin_id in range(num_bins)
    ]
    assert len(labels) == 900

    def compute_sse(weights) -> float:
        return (
            weights @ (labels - np.average(labels, weights=weights)) ** 2
            if weights.any()
            else 0
        )

    for tree, levels in enumerate(binned.grow(2, 4, choices=99, seed=7, memory_mb=1)):
        node_weights = [
            np.concatenate(
                [
                    POISSON_LOOKUP[
                        draw_bootstrap_bits([7, block.block, tree], block.rows)
                    ]
                    for block in blocks
                ]
            )
        ]
        assert [len(level) for level in levels] == [1, 2, 4, 8]
        for level in levels:
            parent_weights, node_weights = node_weights, []
            for node, split_bin, *child_stats in level.tolist():
                child_weights = (
                    parent_weights[node] * ~right_masks[split_bin],
                    parent_weights[node] * right_masks[split_bin],
                )
                min_sse = min(
                    compute_sse(parent_weights[node] * ~mask)
                    + compute_sse(parent_weights[node] * mask)
                    for mask in right_masks
                )
                assert sum(map(compute_sse, child_weights)) == pytest.approx(min_sse)
                assert child_stats == [
                    complex(weights.sum(), weights @ labels)
                    for weights in child_weights
                ]
                node_weights += child_weights


def test_quantiles_weight_partitions_by_row_count(spark):
    df = (
        spark.range(0, 150_000, 1, 1)
        .union(spark.range(150_000, 160_000, 1, 4))
        .selectExpr("double(id) AS value")
    )
    quantiles = estimate_quantiles(df, ["value"], 1000)["value"]
    assert (quantiles[0], quantiles[-1]) == (0, 159_999) and quantiles == pytest.approx(
        np.linspace(0, 159_999, 1001), abs=320
    )


def test_all_depths_share_one_training_run(orders, training, model, monkeypatch):
    trained_depths = []
    original_grow = BinnedRows.grow
    monkeypatch.setattr(
        BinnedRows,
        "grow",
        lambda *args: trained_depths.append(args[2]) or original_grow(*args),
    )
    assert training.fit_depths([3, 5], 4)[3].nodes.equals(model.nodes)
    errors_df, _ = evaluation.tune_max_depth(orders, [1, 2])
    assert trained_depths == [5, 2] and errors_df.count() == 2


def test_monthly_errors_avoid_per_row_feature_vectors(orders, model):
    model_errors_df = evaluation.compute_monthly_errors(model.predict(labelled(orders)))
    pipeline_errors_df = evaluation.compute_monthly_errors(
        model.pipeline.transform(forest._add_raw_features(labelled(orders)))
    )
    assert "UDF(" in get_physical_plan(
        pipeline_errors_df
    ) and "UDF(" not in get_physical_plan(model_errors_df)
    actual, expected = (
        dict(df.select("month_start", "rmse").collect())
        for df in (model_errors_df, pipeline_errors_df)
    )
    assert actual == pytest.approx(expected)


def test_feature_importances_equal_normalized_split_gain(training):
    model = training.fit(3, 1)
    nodes = model.nodes.to_pylist()
    gains = {True: 0, False: 0}
    for node in (node for node in nodes if node["left"] > 0):
        children = nodes[int(node["left"])], nodes[int(node["right"])]
        gain = sum(
            child["rows"] * (child["prediction"] - node["prediction"]) ** 2
            for child in children
        )
        gains[node["input"] == 0] += gain
    assert (
        0
        < model.importances()["order_qty"]
        == pytest.approx(gains[True] / sum(gains.values()))
    )


def test_scaling_from_counts_matches_standard_scaler(orders, training):
    features_df = training.encoding.transform(forest._add_raw_features(orders))
    expected = StandardScaler(inputCol="inputs__assembled", withMean=True).fit(
        features_df
    )
    assert training.scaling.mean.toArray() == pytest.approx(expected.mean.toArray())
    assert training.scaling.std.toArray() == pytest.approx(expected.std.toArray())
    assert "vector" not in dict(training.rows.dtypes).values()


@pytest.mark.parametrize("grown_by", ["library", "spark ml"])
def test_reloaded_model_matches_pipeline_predictions(orders, model, tmp_path, grown_by):
    pipeline = model.pipeline
    if grown_by == "spark ml":
        features_df = PipelineModel(pipeline.stages[:-1]).transform(
            forest._add_raw_features(labelled(orders))
        )
        column_params = {
            "featuresCol": "inputs__scaled",
            "labelCol": forest.LABEL_COL,
            "predictionCol": PREDICTION_COL,
        }
        pipeline = PipelineModel(
            [
                *pipeline.stages[:-1],
                RandomForestRegressor(numTrees=3, **column_params).fit(features_df),
            ]
        )
    pipeline.save(f"{tmp_path}/shelf_life_model")
    input_df = orders.replace("2", "unseen").replace(7, None, "order_qty")
    scored_df = ShelfLifeModel.load(str(tmp_path)).predict(input_df)
    assert collect_predictions(scored_df) == collect_predictions(
        pipeline.transform(forest._add_raw_features(input_df))
    )
    assert "UDF(" not in get_physical_plan(scored_df)


def test_training_partitions_are_bounded_and_compactly_encoded(training, monkeypatch):
    monkeypatch.setattr(growth, "TASK_ROWS", 300)
    blocks_df = BinnedRows.of(
        training.rows, training.encoding.stages[1].labelsArray
    ).blocks
    assert blocks_df.rdd.getNumPartitions() == 3
    assert blocks_df.selectExpr("sum(length(labels) + length(bins))").first()[
        0
    ] == 900 * (4 + 6)


@pytest.mark.parametrize("partitions, trees", [(1, 7), (10, 2)])
def test_histogram_bytes_per_task_are_bounded_for_any_row_or_tree_count(
    spark, monkeypatch, partitions, trees
):
    monkeypatch.setattr(growth, "TASK_ROWS", 200)
    df = spark.range(0, 200 * partitions, 1, partitions).selectExpr(
        "int(id % 8 * 9 + id % 3 * 20 + pmod(hash(id), 5)) AS label",
        "double(id % 8) AS size",
        "string(id % 3) AS city",
    )
    binned = BinnedRows.of(df, [["0", "1", "2"]])
    bytes_read = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    original_rows_fn = growth._rows

    def grow_trees() -> list[list]:
        return [
            [level.tolist() for level in levels]
            for levels in binned.grow(trees, 2, 99, seed=7, memory_mb=1)
        ]

    def record_bytes_read(batches):
        rows = list(original_rows_fn(batches))
        bytes_read.add(
            (
                sum(
                    len(row["places"]) + len(row["sums"])
                    for row in rows
                    if "sums" in row
                ),
            )
        )
        return rows

    expected = grow_trees()
    three_histograms_bytes = 3 * (8 + 3) * (4 + 16)
    monkeypatch.setattr(growth, "TASK_SUMS_BYTES", three_histograms_bytes)
    monkeypatch.setattr(growth, "_rows", record_bytes_read)
    assert (
        grow_trees() == expected
        and [list(map(len, levels)) for levels in expected] == [[1, 2]] * trees
    )
    assert 0 < max(bytes_read.value) <= three_histograms_bytes


def test_training_rows_are_computed_once_for_thresholds_and_binning(spark, training):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    counted_df = training.rows.mapInArrow(count_rows, training.rows.schema)
    numeric_col = training.rows.columns[1]
    binned = BinnedRows.of(counted_df, training.encoding.stages[1].labelsArray)
    quantiles = estimate_quantiles(training.rows, [numeric_col], growth.NUM_QUANTILES)[
        numeric_col
    ]
    assert (
        rows_read.value == 900
        and binned.thresholds[0].tolist()
        == growth._compute_bin_thresholds(np.array(quantiles)).tolist()
    )


@pytest.mark.parametrize(
    "cores, partitions, groups", [(8, 1, 8), (8, 5, 3), (12, 4, 3), (12, 12, 1)]
)
def test_tree_grouping_saturates_cores_with_minimal_scans(
    monkeypatch, cores, partitions, groups
):
    monkeypatch.setattr(BinnedRows, "_cores", cores)
    binned = BinnedRows(
        None, [], growth.BinLayout(np.array([0, 1 << 16]), 1), 0j, partitions
    )
    active_trees = {tree: [] for tree in range(100)}
    tree_groups = binned._in_groups(active_trees, 512)
    assert len(tree_groups) == groups and sorted(
        tree for group in tree_groups for tree in group
    ) == list(active_trees)
    assert max(map(len, binned._in_groups(active_trees, 5))) <= 5
