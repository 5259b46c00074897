"""Tests for the shelf-life random forest: holdout accuracy, model persistence and feature preparation."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_dataframe,
    order_book,
    read_csv_rows,
    write_tables,
)
from vialflow.expiry import preparation, queries
from vialflow.expiry.evaluation import regression_metrics
from vialflow.expiry.forest import PREDICTION_COL, ShelfLifeModel, TrainingSet
from vialflow.expiry.inputs import LABEL_COL
from vialflow.plans.queries import expiry_prediction_job
from vialflow.schema import LOCATION_COLUMNS, MissingColumnsError
from vialflow.sources.tables import read_orders, read_table

LABELS_SQL = """(
    SELECT *, (expiry_date - order_date)::INT AS days, coalesce(manufacturer_loc, 'missing') AS plant,
        day(order_date) % 5 = 0 AS held_out
    FROM drug_orders WHERE days IS NOT NULL
)"""


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("expiry")
    return output_dir, expiry_prediction_job(spark, small_dir, str(output_dir))


@pytest.fixture(scope="module")
def plant_error(small_dir) -> float:
    residuals_sql = (
        f"SELECT days - avg(days) OVER (PARTITION BY plant) AS e FROM {LABELS_SQL}"
    )
    return (
        connect_duckdb(small_dir)
        .sql(f"SELECT avg(e * e) FROM ({residuals_sql})")
        .fetchall()[0][0]
    )


def test_job_scores_all_labelled_orders_and_beats_plant_mean_baseline(
    trained, small_dir, plant_error
):
    _, predictions_df = trained
    expected_sql = f"SELECT row_id, order_date, expiry_date, days AS shelf_life_days FROM {LABELS_SQL}"
    assert_matches_sql(
        predictions_df.select(predictions_df.columns[:4]), expected_sql, small_dir
    )
    label, predicted, error = np.array([row[3:] for row in predictions_df.collect()]).T
    assert label.min() <= predicted.min() and predicted.max() <= label.max()
    assert np.allclose(error, label - predicted) and (error**2).mean() < plant_error


def test_job_writes_metrics_and_csv(spark, trained):
    output_dir, predictions_df = trained
    errors = np.array([row.prediction_error for row in predictions_df.collect()])
    metrics = spark.read.parquet(f"{output_dir}/expiry_metrics").first()
    assert (metrics.mse, metrics.mae) == pytest.approx(
        ((errors**2).mean(), np.abs(errors).mean())
    )
    csv_rows = read_csv_rows(output_dir / "expiry_predictions_csv")
    assert list(csv_rows[0]) == [
        "Order Date",
        "Expiry Date",
        "Predicted_Days_to_Expiry",
        "Prediction_Error",
    ]
    assert sorted(float(row["Prediction_Error"]) for row in csv_rows) == sorted(errors)


def test_reloaded_model_matches_original_predictions(spark, trained, small_dir):
    output_dir, predictions_df = trained
    model = ShelfLifeModel.load(str(output_dir))
    forest = model.pipeline.stages[-1]
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getSeed()) == (100, 10, 42)
    assert forest.getFeatureSubsetStrategy() == "all"
    rescored_df = model.predict(read_orders(spark, small_dir)).dropna(subset=LABEL_COL)
    assert dict(rescored_df.select("row_id", PREDICTION_COL).collect()) == dict(
        predictions_df.select("row_id", PREDICTION_COL).collect()
    )


def test_saved_model_scores_every_update(spark, trained, small_dir):
    scored_rows = queries.expiry_saved_model_scoring(
        spark, small_dir, model_dir=str(trained[0])
    ).collect()
    baseline_rows = (
        connect_duckdb(small_dir)
        .sql(f"""SELECT DISTINCT update_id, row_id, (expiry_date - order_date)::INT,
            coalesce(mean, (SELECT avg(days) FROM {LABELS_SQL}))
        FROM order_updates
        LEFT JOIN (SELECT plant, avg(days) AS mean FROM {LABELS_SQL} GROUP BY ALL)
            ON plant = coalesce(manufacturer_loc, 'missing')""")
        .fetchall()
    )

    def sum_squared_errors(rows) -> float:
        return sum(
            (label - prediction) ** 2
            for *_, label, prediction in rows
            if label is not None
        )

    assert_same_rows(
        [row[:3] for row in scored_rows], [row[:3] for row in baseline_rows]
    )
    assert all(math.isfinite(row[PREDICTION_COL]) for row in scored_rows)
    assert sum_squared_errors(scored_rows) < sum_squared_errors(baseline_rows)


def test_error_by_month(spark, trained, small_dir, plant_error):
    monthly_df = queries.expiry_error_by_month(
        spark, small_dir, model_dir=str(trained[0])
    )
    expected_sql = f"""SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_count,
        avg(days) AS avg_shelf_life FROM {LABELS_SQL} GROUP BY ALL"""
    assert_matches_sql(
        monthly_df.select(monthly_df.columns[:3]), expected_sql, small_dir
    )
    count, label, predicted, error, mae, rmse = np.array(
        [row[1:] for row in monthly_df.collect()]
    ).T
    assert (
        np.allclose(error, label - predicted)
        and (abs(error) <= mae).all()
        and (mae <= rmse).all()
    )
    assert np.average(rmse**2, weights=count) < plant_error


def test_feature_importance_ranks_predictive_features_higher(spark, trained, small_dir):
    rows = queries.expiry_feature_importance(
        spark, small_dir, model_dir=str(trained[0])
    ).collect()
    ranks = {row.input_name: row.importance_rank for row in rows}
    assert sorted(ranks.values()) == list(range(1, 18))
    assert [row.kind for row in rows].count("location") == 5
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert max(ranks["order_qty"], ranks["manufacturer_loc"]) < min(
        ranks["retailer_loc"], ranks["distributor_loc"]
    )


def test_forest_beats_plant_mean_baseline_on_holdout(spark, small_dir):
    rows = queries.expiry_holdout_metrics(spark, small_dir).collect()
    expected = connect_duckdb(small_dir).sql(
        f"""SELECT if(held_out, 'holdout', 'train'), count(*), var_pop(days), avg((days - mean) ** 2)
        FROM (
            SELECT *, coalesce(
                avg(days) FILTER (NOT held_out) OVER (PARTITION BY plant), avg(days) FILTER (NOT held_out) OVER ()
            ) AS mean
            FROM {LABELS_SQL}
        ) GROUP BY ALL"""
    )
    assert_same_rows([row[:4] for row in rows], expected.fetchall())
    for row in rows:
        assert row.mse < row.baseline_mse and row.mae <= row.rmse == pytest.approx(
            math.sqrt(row.mse)
        )
        assert row.r2 == pytest.approx(1 - row.mse / row.label_variance)


def test_depth_search_saves_best_model(spark, small_dir, tmp_path):
    rows = sorted(
        queries.expiry_depth_search(spark, small_dir, str(tmp_path)).collect()
    )
    best = min(rows, key=lambda row: row.validation_rmse)
    assert [row.max_depth for row in rows] == [4, 7, 10]
    assert rows[0].train_rmse > rows[1].train_rmse > rows[2].train_rmse
    assert all(
        row.validation_rmse < row.baseline_rmse and row.is_best == (row is best)
        for row in rows
    )
    assert (
        ShelfLifeModel.load(str(tmp_path)).pipeline.stages[-1].getMaxDepth()
        == best.max_depth
    )
    expected = connect_duckdb(small_dir).sql(
        f"""SELECT count(*) FILTER (NOT held_out), count(*) FILTER (held_out),
            sqrt(avg((days - (SELECT avg(days) FROM {LABELS_SQL} WHERE NOT held_out)) ** 2) FILTER (held_out))
        FROM {LABELS_SQL}"""
    )
    assert_same_rows([row[1:4] for row in rows], expected.fetchall() * 3)


def test_edge_case_model_is_reproducible_and_scores_every_update(spark, awkward_dir):
    orders = read_orders(spark, awkward_dir)
    updates = read_table(spark, awkward_dir, "order_updates")
    first_run, second_run = (
        dict(
            ShelfLifeModel.train(orders, 4, 5)
            .predict(updates)
            .select("update_id", PREDICTION_COL)
            .collect()
        )
        for _ in range(2)
    )
    assert len(first_run) == 300 and all(map(math.isfinite, first_run.values()))
    assert first_run == pytest.approx(second_run)


def test_model_handles_missing_optional_columns(spark):
    order_date = date(2024, 1, 1)
    rows = [
        {
            "order_date": order_date,
            "expiry_date": order_date + timedelta(days),
            "manufacturer_loc": plant,
            "order_qty": 1,
        }
        for plant, days in (("", 200), (None, 500), ("B", 800)) * 20
    ]
    orders = make_dataframe(spark, "drug_orders", rows).select(
        "order_date", "expiry_date", "manufacturer_loc", "order_qty"
    )
    model = ShelfLifeModel.train(orders, trees=1)
    assert model.importances()["manufacturer_loc"] == pytest.approx(1)
    assert all(
        row[LABEL_COL] == row[PREDICTION_COL] for row in model.predict(orders).collect()
    )
    assert {
        row[PREDICTION_COL]
        for row in model.predict(orders.select("manufacturer_loc")).collect()
    } == {200, 500, 800}


def test_high_cardinality_locations_are_fully_encoded_with_warning(spark, caplog):
    location_exprs = (f"string(id) AS {column}" for column in LOCATION_COLUMNS)
    date_exprs = "DATE '2024-01-01' AS order_date", "DATE '2025-01-01' AS expiry_date"
    orders = spark.range(5000).selectExpr(*date_exprs, *location_exprs)
    assert TrainingSet.of(orders).scaling.mean.size == 25_000
    assert "training will be slow" in caplog.text


@pytest.mark.parametrize("column", ["order_date", "expiry_date"])
def test_training_requires_both_date_columns(spark, small_dir, column):
    with pytest.raises(MissingColumnsError, match=column):
        ShelfLifeModel.train(read_orders(spark, small_dir).drop(column))


def test_regression_metrics_match_known_values(spark):
    scored_df = spark.createDataFrame(
        [(1, 1.0), (2, 2.0), (3, 3.0), (4, 2.0)], [LABEL_COL, PREDICTION_COL]
    )
    assert tuple(scored_df.agg(*regression_metrics()).first()) == pytest.approx(
        (4, 1.25, 1, 1, 0.5, 0.2)
    )


def test_median_imputation_handles_even_counts_and_all_null_columns(spark, tmp_path):
    orders = order_book({"order_qty": quantity} for quantity in (1, 2, None, 10, 20))
    imputed_rows = sorted(
        queries.median_imputation(
            spark, write_tables(tmp_path, drug_orders=orders)
        ).collect()
    )
    assert [row.order_qty for row in imputed_rows] == [1, 2, 6, 10, 20]
    assert {row.turnover_ratio for row in imputed_rows} == {None}


def test_saved_scaling_applies_to_new_orders(spark, tmp_path):
    day = date(2024, 1, 1)
    orders = order_book(
        {"order_date": day, "expiry_date": day, "order_qty": q, "sales_qty": 7}
        for q in (1, 2, 3)
    )
    data_dir = write_tables(tmp_path / "in", drug_orders=orders)
    scaled_rows = sorted(
        queries.feature_standardization(spark, data_dir, str(tmp_path)).collect()
    )
    assert [row.order_qty_z for row in scaled_rows] == pytest.approx(
        [-1.2247, 0, 1.2247], abs=1e-4
    )
    assert {row.stock_turnover_rate_z for row in scaled_rows} == {0}

    scaling_df = spark.read.parquet(f"{tmp_path}/input_scaling")
    new_df = make_dataframe(spark, "drug_orders", [{"order_qty": 4}]).select(
        *preparation.standard_scores(scaling_df, ["order_qty"])
    )
    assert new_df.first().order_qty_z == pytest.approx(2.4495, abs=1e-4)


def test_one_hot_encoding_saves_vocabulary_and_ignores_unseen_locations(
    spark, tmp_path
):
    update = {"update_id": 1, "row_id": 1, "changed_at": datetime(2025, 1, 1)}
    data_dir = write_tables(
        tmp_path / "in",
        drug_orders=order_book([{"stage_location": "b"}, {"stage_location": "Z"}]),
        order_updates=[{**update, "stage_location": "b", "retailer_loc": "b"}],
    )
    assert tuple(queries.location_one_hot(spark, data_dir, str(tmp_path)).first()) == (
        1,
        6,
        [1, 3, 4, 5],
    )
    vocabulary = spark.read.parquet(f"{tmp_path}/vocabulary").orderBy("slot").take(3)
    assert vocabulary == [
        ("stage_location", "Z", 0),
        ("stage_location", "b", 1),
        ("retailer_loc", "missing", 2),
    ]
