"""Shelf-life model queries over a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vialflow.expiry import evaluation, inputs, preparation
from vialflow.expiry.forest import PREDICTION_COL, ShelfLifeModel
from vialflow.sources.sinks import publish
from vialflow.sources.tables import read_orders, read_table
from vialflow.sources.workspace import resolve_output_dir

_SCALED_FEATURES = (
    "order_qty",
    "days_in_stage",
    "distributor_stock",
    "lead_time",
    "stock_turnover_rate",
)


def expiry_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shelf-life model's training table: the label and twelve numeric features."""
    return inputs.build_training_table(read_orders(spark, data_dir))


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in numeric features with each feature's exact median instead of zero."""
    raw_df = inputs.select_raw_features(read_orders(spark, data_dir))
    return preparation.impute_medians(raw_df, raw_df.drop("row_id").columns)


def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the imputation medians in a single pass over the orders."""
    raw_df = inputs.select_raw_features(read_orders(spark, data_dir))
    return preparation.estimate_medians(raw_df, raw_df.drop("row_id").columns)


def feature_standardization(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale features to mean 0 and standard deviation 1, and save the scaling parameters for new orders."""
    orders = inputs.labelled(read_orders(spark, data_dir))
    features_df = orders.withColumns(inputs.numeric_features(orders))
    output_path = resolve_output_dir(spark, output_dir, "input-scaling")
    scaler_df = publish(
        preparation.fit_scaler(features_df, _SCALED_FEATURES),
        output_path,
        "input_scaling",
    )
    return features_df.select(
        "row_id", *preparation.standard_scores(scaler_df, _SCALED_FEATURES)
    )


def location_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the location vocabulary on stored orders, save it, and one-hot encode incoming orders."""
    output_path = resolve_output_dir(spark, output_dir, "location-vocabulary")
    vocabulary = publish(
        preparation.fit_vocabulary(read_orders(spark, data_dir)),
        output_path,
        "vocabulary",
    )
    return preparation.encode_locations(
        read_table(spark, data_dir, "order_updates"), vocabulary, "update_id"
    )


def expiry_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate group-mean predictions of shelf life as a baseline for the forest."""
    return evaluation.compute_baseline_metrics(read_orders(spark, data_dir))


def expiry_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the shelf-life forest on the training and holdout sets."""
    return evaluation.compute_holdout_metrics(read_orders(spark, data_dir))


def expiry_saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Load the saved shelf-life model and score incoming orders, including those without an expiry date.

    ``model_dir`` is the output directory of a previous training run. If omitted, a model is first trained on the
    stored orders and saved.
    """
    if model_dir is None:
        model_dir = resolve_output_dir(spark, output_dir, "shelf-life")
        ShelfLifeModel.train(read_orders(spark, data_dir)).save(model_dir)
    updates = read_table(spark, data_dir, "order_updates").dropDuplicates(["update_id"])
    scored_df = ShelfLifeModel.load(model_dir).predict(updates)
    return scored_df.select("update_id", "row_id", inputs.LABEL_COL, PREDICTION_COL)


def expiry_error_by_month(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the monthly prediction error of a newly trained forest, or the one saved in ``model_dir``."""
    orders = read_orders(spark, data_dir)
    return evaluation.compute_monthly_errors(
        _load_or_train_model(orders, model_dir).predict(inputs.labelled(orders))
    )


def expiry_feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank features by importance for a newly trained forest, or the one saved in ``model_dir``."""
    return evaluation.rank_feature_importances(
        spark, _load_or_train_model(read_orders(spark, data_dir), model_dir)
    )


def expiry_depth_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = (4, 7, 10),
) -> DataFrame:
    """Tune the forest's maximum depth on the holdout set and save the best model."""
    metrics_df, best_model = evaluation.tune_max_depth(
        read_orders(spark, data_dir), depths
    )
    best_model.save(resolve_output_dir(spark, output_dir, "shelf-life"))
    return metrics_df


def _load_or_train_model(orders: DataFrame, model_dir: str | None) -> ShelfLifeModel:
    return ShelfLifeModel.load(model_dir) if model_dir else ShelfLifeModel.train(orders)
