"""Holt-Winters exponential smoothing with additive trend and additive 12-month seasonality.

Each model is one row: ``alpha``, ``beta``, ``gamma``, the ``last_month`` observed, and the ``level``,
``trend`` and ``seasonals`` (January first) after that month. Models are saved and reloaded as tables.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.defaults import HORIZON, MIN_MONTHS
from vialflow.demand.monthly import monthly_demand
from vialflow.forecast import kernels
from vialflow.forecast.series import build_demand_series
from vialflow.functions.months import last_complete_month, months_apart, shift_month
from vialflow.operators.columns import compute_once
from vialflow.sources.stored_tables import KeyedTable
from vialflow.sources.workspace import materialize_with_metrics

MODEL_COLUMN_TYPES = {
    "medicine_name": "string",
    "alpha": "double",
    "beta": "double",
    "gamma": "double",
    "last_month": "date",
    "level": "double",
    "trend": "double",
    "seasonals": "array<double>",
}


class SmoothingParams(NamedTuple):
    """Weights of the forecast error in the level (alpha), trend (alpha * beta) and seasonal (gamma) updates."""

    alpha: float = 0.3
    beta: float = 0.1
    gamma: float = 0.2


def fit(series: DataFrame, weights: SmoothingParams = SmoothingParams()) -> DataFrame:
    """Fit each series with the given smoothing ``weights`` and add the model columns."""
    param_cols = {
        name: F.lit(float(weight)) for name, weight in weights._asdict().items()
    }
    return update_models(_initialize_state(series).withColumns(param_cols))


def update_models(models: DataFrame) -> DataFrame:
    """Update each model's state with its ``quantities``, which must start in the month after ``last_month``."""
    smooth_udf = F.pandas_udf(kernels.smoothed_state, kernels.STATE_SCHEMA)
    return _apply_final_state(
        models, smooth_udf("quantities", _state_struct(*SmoothingParams._fields))
    ).drop("found")


def tune(series: DataFrame, try_flat_start: bool = False) -> DataFrame:
    """Add the model that minimizes one-step-ahead squared error, with its ``sse`` and ``one_step`` estimates.

    With ``try_flat_start``, the search also tries a zero initial trend. This makes the seasonal naive forecast
    a candidate, so the result is never worse than that baseline.
    """
    tune_udf = F.pandas_udf(kernels.tuned_smoothing, kernels.TUNED_SCHEMA)
    initial_state = _state_struct(F.lit(try_flat_start).alias("try_flat_start"))
    tuned_df = _apply_final_state(
        _initialize_state(series), tune_udf("quantities", initial_state)
    )
    result_cols = {
        name: F.col(f"found.{name}")
        for name in (*SmoothingParams._fields, "sse", "one_step")
    }
    return tuned_df.withColumns(result_cols).drop("found")


def estimate() -> Column:
    """Return the point forecast for ``horizon`` months after the model's ``last_month``."""
    return F.expr(
        "level + horizon * trend + seasonals[pmod(month(last_month) - 1 + horizon, 12)]"
    )


def forecast(models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast up to ``horizon`` months ahead from fitted or reloaded models, with one row per model and month."""
    future_df = models.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon), F.lit(1)))
    )
    month = F.expr("add_months(last_month, horizon) AS month_start")
    return future_df.select(
        "medicine_name", "horizon", month, estimate().alias("forecast_qty")
    )


class ModelStore:
    """Persisted models, each updated incrementally from its own last month.

    The last month's quantity is stored so that the state can be corrected for late-arriving orders.
    A hash of the earlier months detects changes to older history, which trigger a full refit.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        weights: SmoothingParams = SmoothingParams(),
    ):
        columns = {
            **MODEL_COLUMN_TYPES,
            "fitted_from": "date",
            "last_qty": "double",
            "digest": "bigint",
        }
        schema = ", ".join(
            f"{column} {data_type}" for column, data_type in columns.items()
        )
        self.table = KeyedTable(
            spark, f"{output_dir}/smoothing_states", schema, ["medicine_name"]
        )
        self.weights = weights

    def read(self) -> DataFrame:
        """Read the current models."""
        return self.table.read().select(*MODEL_COLUMN_TYPES)

    def open_with(self, orders: DataFrame, cutoff: date) -> None:
        """Initialize the table, if it does not exist, with models fitted on the months complete as of ``cutoff``."""
        if not self.table.exists():
            training_df = orders.where(
                F.col("order_date") < shift_month(last_complete_month(cutoff), 1)
            )
            self.table.replace(
                self._fitted(build_demand_series(monthly_demand(training_df)))
            )

    def roll_forward(self, orders: DataFrame) -> None:
        """Update the saved models with new months, and fit medicines that now have enough history.

        ``orders`` must contain either the full order history or all orders from a given month onward.
        """
        series = build_demand_series(monthly_demand(orders), min_months=1).join(
            self.table.read(), "medicine_name", "left"
        )
        history_changed_sql = (
            f"size(quantities) < seen OR digest != {_history_digest_sql('seen')}"
        )
        new_quantities_sql = "concat(array_repeat(0, -seen), slice(quantities, greatest(seen, 0) + 1, size(quantities)))"
        changes_df = series.withColumn(
            "seen", months_apart("first_month", "last_month") + 1
        ).selectExpr(
            "*",
            f"last_month IS NULL OR (first_month <= fitted_from AND ({history_changed_sql})) AS from_start",
            "coalesce(get(quantities, seen - 1) - last_qty, 0) AS revision",
            f"{new_quantities_sql} AS unseen",
            "quantities AS known",
        )
        pending_df, metrics = materialize_with_metrics(
            changes_df.where(
                f"if(from_start, size(quantities) >= {MIN_MONTHS}, revision != 0 OR size(unseen) > 0)"
            ),
            rows=F.count("*"),
        )
        if metrics["rows"]:
            updated_df = update_models(
                _apply_revision(pending_df.where("NOT from_start")).withColumn(
                    "quantities", F.col("unseen")
                )
            )
            self.table.upsert(
                self._stored(updated_df, "known").union(
                    self._fitted(pending_df.where("from_start"))
                )
            )

    def _fitted(self, series: DataFrame) -> DataFrame:
        return self._stored(
            fit(series, self.weights).withColumn("fitted_from", F.col("first_month")),
            "quantities",
        )

    def _stored(self, models: DataFrame, history: str) -> DataFrame:
        tracking_cols = {
            "last_qty": F.element_at("quantities", -1),
            "digest": F.expr(_history_digest_sql("size(quantities)")),
        }
        return (
            models.withColumn("quantities", F.col(history))
            .withColumns(tracking_cols)
            .select(*self.table.schema.names)
        )


def _history_digest_sql(months: str) -> str:
    """Build SQL that hashes the first ``months`` - 1 months, always including those used for the initial state."""
    return f"xxhash64(first_month, slice(quantities, 1, greatest({months} - 1, {MIN_MONTHS})))"


def _apply_revision(models: DataFrame) -> DataFrame:
    """Correct each model's state for a change of ``revision`` in its last month's quantity.

    The smoothing update is linear in that quantity, so no refit is needed.
    """
    seasonals = "transform(seasonals, (seasonal, at) -> seasonal + if(at = month(last_month) - 1, gamma * revision, 0))"
    updates = {
        "level": "level + alpha * revision",
        "trend": "trend + alpha * beta * revision",
        "seasonals": seasonals,
    }
    return models.withColumns({name: F.expr(sql) for name, sql in updates.items()})


def _initialize_state(series: DataFrame) -> DataFrame:
    """Add the initial state (before the first month), derived from the means of the first two years."""
    first_year_mean, second_year_mean = (
        F.expr(
            f"aggregate(slice(quantities, {start}, 12), 0D, (so_far, qty) -> so_far + qty) / 12"
        )
        for start in (1, 13)
    )
    calendar_order_sql = _rotate_seasonals_sql(
        "slice(quantities, 1, 12)", "1 - month(first_month)"
    )
    return compute_once(series, "level", first_year_mean).withColumns(
        {
            "last_month": F.add_months("first_month", -1),
            "trend": (second_year_mean - F.col("level")) / 12,
            "seasonals": F.expr(f"transform({calendar_order_sql}, qty -> qty - level)"),
        }
    )


def _state_struct(*extra_cols: Column | str) -> Column:
    return F.struct(
        "level",
        "trend",
        F.expr(_rotate_seasonals_sql("seasonals", "month(last_month)")).alias("coming"),
        *extra_cols,
    )


def _apply_final_state(models: DataFrame, final_state: Column) -> DataFrame:
    last_month = F.expr("add_months(last_month, size(quantities))")
    seasonals = F.expr(_rotate_seasonals_sql("found.coming", "-month(last_month)"))
    return (
        compute_once(models, "found", final_state)
        .withColumn("last_month", last_month)
        .withColumns(
            {
                "level": F.col("found.level"),
                "trend": F.col("found.trend"),
                "seasonals": seasonals,
            }
        )
    )


def _rotate_seasonals_sql(seasonals_sql: str, places: str) -> str:
    return (
        f"slice(flatten(array_repeat({seasonals_sql}, 2)), pmod({places}, 12) + 1, 12)"
    )
