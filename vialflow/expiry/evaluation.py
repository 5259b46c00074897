"""Evaluation of shelf-life predictions from the random forest and group-mean baselines."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialflow.expiry.forest import PREDICTION_COL, ShelfLifeModel, TrainingSet
from vialflow.expiry.inputs import LABEL_COL, NUMERIC_FEATURES, is_held_out, labelled
from vialflow.functions.numbers import total
from vialflow.functions.text import or_missing
from vialflow.operators.lookup import Lookup
from vialflow.sources.workspace import materialize_with_metrics

BASELINE_COLUMNS = ("medicine_name", "manufacturer_loc", "rms_loc")
# A large group holds at least 1 / MAX_LARGE_GROUPS of all orders, which bounds the number of them per column.
MAX_LARGE_GROUPS = 10_000
# Pre-aggregating duplicate labels costs an extra shuffle, so require at least this many repeats on average.
MIN_REPEATS_TO_COUNT = 4
# Spark's sort compares a prefix of the first key before full rows, so the higher-cardinality key goes first.
_GROUP_KEYS = ("value", "baseline")


def prediction_error() -> Column:
    """Return the residual: label minus prediction."""
    return F.col(LABEL_COL) - F.col(PREDICTION_COL)


def regression_metrics(weight_expr: str = "1L") -> list[Column]:
    """Return aggregate expressions for ``row_count``, ``label_variance``, ``mse``, ``rmse``, ``mae`` and ``r2``.

    ``weight_expr`` gives the number of orders each row represents. R-squared is null if the labels are constant.
    """

    def mean(value: Column) -> Column:
        return F.sum(F.expr(weight_expr) * value) / F.sum(F.expr(weight_expr))

    label = F.col(LABEL_COL).cast("double")
    error = prediction_error()
    variance = F.when(F.min(LABEL_COL) == F.max(LABEL_COL), 0.0).otherwise(
        mean(label * label) - mean(label) ** 2
    )
    mse = mean(error * error)
    return [
        total(F.expr(weight_expr)).alias("row_count"),
        variance.alias("label_variance"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        mean(F.abs(error)).alias("mae"),
        (1 - F.try_divide(mse, variance)).alias("r2"),
    ]


def compute_baseline_metrics(
    orders: DataFrame, columns: Sequence[str] = BASELINE_COLUMNS
) -> DataFrame:
    """Compute regression metrics for a group-mean baseline on each of ``columns``.

    Absolute errors depend on the means, so ``orders`` is scanned once to compute the means and again for scoring.
    """
    labels = labelled(orders).unpivot(LABEL_COL, list(columns), "baseline", "value")
    all_baselines = orders.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(columns))).alias("baseline")
    )
    return (
        _predict_group_means(labels)
        .unionByName(all_baselines, allowMissingColumns=True)
        .groupBy("baseline")
        .agg(*regression_metrics("orders"))
        .drop("label_variance")
    )


def _predict_group_means(labels: DataFrame) -> DataFrame:
    """Predict each label as the mean of its (``baseline``, ``value``) group, treating null as a group key.

    If the means table is too large to broadcast, only the large groups' means are broadcast, and the small groups
    need a separate pass and one shuffle. If labels in the small groups repeat often, the affected baselines are
    pre-aggregated by value and label instead. ``orders`` is the number of labels each output row represents.
    """
    span = (F.max(LABEL_COL).cast("long") - F.min(LABEL_COL) + 1).alias("span")
    means = Lookup.of(
        labels.groupBy(*_GROUP_KEYS).agg(
            F.avg(LABEL_COL).alias(PREDICTION_COL), F.count("*").alias("size"), span
        )
    )
    if means.fits_broadcast or not means.row_count:
        return _join_group_means(labels, means)

    num_orders = (
        means.rows.groupBy("baseline").agg(F.sum("size").alias("orders")).first().orders
    )
    is_large = F.col("size") >= num_orders / MAX_LARGE_GROUPS
    large_means = replace(means, rows=means.rows.filter(is_large), fits_broadcast=True)
    has_many_repeats = F.sum("size") >= MIN_REPEATS_TO_COUNT * F.sum(
        F.least("size", "span")
    )
    baselines, preaggregate = (
        means.rows.filter(~is_large)
        .agg(F.collect_set("baseline"), has_many_repeats)
        .first()
    )
    has_small_groups = F.col("baseline").isin(baselines)
    if preaggregate:
        label_counts = _count_labels_with_means(labels.filter(has_small_groups))
        return _join_group_means(
            labels.filter(~has_small_groups), large_means
        ).unionByName(label_counts)

    small_groups = large_means.join(
        labels.filter(has_small_groups),
        _GROUP_KEYS,
        spread_by=[LABEL_COL],
        how="left_anti",
        match_nulls=True,
    )
    small_groups = small_groups.withColumns(
        {
            PREDICTION_COL: F.avg(LABEL_COL).over(Window.partitionBy(*_GROUP_KEYS)),
            "orders": F.lit(1),
        }
    )
    return _join_group_means(labels, large_means).unionByName(small_groups)


def _join_group_means(labels: DataFrame, means: Lookup) -> DataFrame:
    joined = means.join(
        labels, _GROUP_KEYS, spread_by=[LABEL_COL], how="inner", match_nulls=True
    )
    return joined.select(*labels.columns, PREDICTION_COL, F.lit(1).alias("orders"))


def _count_labels_with_means(labels: DataFrame) -> DataFrame:
    """Count orders per group and label, and add the group mean as the prediction.

    Labels are whole days, so after aggregation each window partition is bounded by the label range in days.
    """
    window = Window.partitionBy(*_GROUP_KEYS)
    mean = F.sum(F.expr(f"orders * {LABEL_COL}")).over(window) / F.sum("orders").over(
        window
    )
    return (
        labels.groupBy(*_GROUP_KEYS, LABEL_COL)
        .agg(F.count("*").alias("orders"))
        .withColumn(PREDICTION_COL, mean)
    )


def compute_holdout_metrics(orders: DataFrame) -> DataFrame:
    """Fit on the training split and report train and holdout metrics alongside a manufacturer-mean baseline."""
    labelled_df = labelled(orders).withColumn("plant", or_missing("manufacturer_loc"))
    train_df = labelled_df.filter(~is_held_out())
    predictions = ShelfLifeModel.train(train_df).predict(labelled_df)

    plant_stats = Lookup.of(
        train_df.groupBy("plant").agg(
            F.sum(LABEL_COL).alias("days"), F.count("*").alias("orders")
        )
    )
    overall_mean = plant_stats.rows.agg(F.expr("sum(days) / sum(orders)")).first()[0]
    baseline_error = F.col(LABEL_COL) - F.coalesce(
        F.expr("days / orders"), F.lit(overall_mean)
    )
    return (
        plant_stats.join(predictions, ["plant"], spread_by=["row_id"])
        .groupBy(
            F.when(is_held_out(), "holdout").otherwise("train").alias("data_split")
        )
        .agg(*regression_metrics(), F.avg(baseline_error**2).alias("baseline_mse"))
        .select(
            "data_split",
            "row_count",
            "label_variance",
            "baseline_mse",
            "mse",
            "rmse",
            "mae",
            "r2",
        )
    )


def compute_monthly_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean label, mean prediction and error metrics for each order month."""
    return (
        predictions.groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(
            F.avg(LABEL_COL).alias("avg_shelf_life"),
            F.avg(PREDICTION_COL).alias("avg_predicted"),
            *regression_metrics(),
        )
        .selectExpr(
            "month_start",
            "row_count AS order_count",
            "avg_shelf_life",
            "avg_predicted",
            "avg_shelf_life - avg_predicted AS avg_error",
            "mae",
            "rmse",
        )
    )


def rank_feature_importances(spark: SparkSession, model: ShelfLifeModel) -> DataFrame:
    """Rank the model's features by importance, breaking ties by name."""
    ranked = sorted(
        model.importances().items(), key=lambda entry: (-entry[1], entry[0])
    )
    rows = [
        (name, "numeric" if name in NUMERIC_FEATURES else "location", importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return spark.createDataFrame(
        rows, "input_name string, kind string, importance double, importance_rank int"
    )


def tune_max_depth(
    orders: DataFrame, depths: Sequence[int]
) -> tuple[DataFrame, ShelfLifeModel]:
    """Fit one forest per depth on the training split; return the metrics and the best model by validation RMSE."""
    df = labelled(orders)
    is_validation = is_held_out()
    training_set = TrainingSet.of(df.filter(~is_validation))
    models = training_set.fit_depths(depths)
    baseline_error = (
        F.col(LABEL_COL) - training_set.rows.agg(F.avg(LABEL_COL)).first()[0]
    )

    def rmse(error: Column, condition: Column) -> Column:
        return F.sqrt(F.avg(F.when(condition, error * error)))

    predictions = (
        model.predict(df).withColumn("max_depth", F.lit(depth))
        for depth, model in models.items()
    )
    metrics, best = materialize_with_metrics(
        reduce(DataFrame.union, predictions)
        .groupBy("max_depth")
        .agg(
            F.count_if(~is_validation).alias("train_rows"),
            F.count_if(is_validation).alias("validation_rows"),
            rmse(baseline_error, is_validation).alias("baseline_rmse"),
            rmse(prediction_error(), ~is_validation).alias("train_rmse"),
            rmse(prediction_error(), is_validation).alias("validation_rmse"),
        ),
        depth=F.expr("min_by(max_depth, (validation_rmse, max_depth))"),
    )
    return (
        metrics.withColumn("is_best", F.col("max_depth") == best["depth"]),
        models[best["depth"]],
    )
