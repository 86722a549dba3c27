"""Checking models against history that was held back from training."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsky.forecasting import arima, regressor
from fairsky.forecasting.profiles import hourly_profile_mean
from fairsky.functions.times import epoch_hour, hour_start
from fairsky.operators.forecast_table import LOWER_BOUND_COLUMN, UPPER_BOUND_COLUMN
from fairsky.operators.panel import TRAINING_START, unpivot_panel, build_training_panel
from fairsky.parameters import SERIES_KEY
from fairsky.session import checkpointed


def backtest_series_models(weather: DataFrame, split: datetime) -> DataFrame:
    """Each value from `split` on beside its series' forecast and the `baseline`, its hour-of-day mean."""
    actual = checkpointed(_get_holdout_actuals(weather, split))
    reach = actual.groupBy(*SERIES_KEY).agg(F.max("hour").alias("final_hour"))
    models = arima.train_models(build_training_panel(weather, before=split)).join(
        reach, list(SERIES_KEY)
    )
    forecasts = arima.forecast(
        models.withColumn("steps", F.col("final_hour") - epoch_hour("last_ts")), "steps"
    )
    return (
        forecasts.select(
            *SERIES_KEY,
            "hour",
            "forecast_value",
            LOWER_BOUND_COLUMN,
            UPPER_BOUND_COLUMN,
            hourly_profile_mean().alias("baseline"),
        )
        # Size estimates do not know that one model row became many, and could pick a broadcast.
        .join(actual.hint("merge"), [*SERIES_KEY, "hour"]).select(
            *SERIES_KEY,
            hour_start("hour").alias("ts"),
            "actual",
            "forecast_value",
            LOWER_BOUND_COLUMN,
            UPPER_BOUND_COLUMN,
            "baseline",
        )
    )


def backtest_regressors(weather: DataFrame, split: datetime) -> DataFrame:
    """Each value from `split` on beside the shared model's prediction and the `baseline`, the training mean."""
    models = checkpointed(
        regressor.train_regressors(build_training_panel(weather, before=split))
    )
    inputs = _get_holdout_actuals(weather, split).withColumns(
        regressor.calendar_features("hour")
    )
    # There is one model per parameter, so six rows at most.
    baselines = F.broadcast(models.selectExpr("parameter", "mean AS baseline"))
    return (
        regressor.predict(inputs, models)
        .join(baselines, "parameter")
        .select(
            *SERIES_KEY,
            hour_start("hour").alias("ts"),
            "actual",
            "forecast_value",
            "baseline",
        )
    )


def compute_error_metrics(backtest: DataFrame) -> DataFrame:
    """Per parameter, the errors of forecast and baseline and, where there are intervals, their coverage."""
    measures = [
        "count(*) AS n_values",
        "avg(abs(forecast_value - actual)) AS mae",
        "avg(abs(baseline - actual)) AS baseline_mae",
        "sqrt(avg(pow(forecast_value - actual, 2))) AS rmse",
        "sqrt(avg(pow(baseline - actual, 2))) AS baseline_rmse",
    ]
    if LOWER_BOUND_COLUMN in backtest.columns:
        measures.append(
            f"avg(int(actual BETWEEN {LOWER_BOUND_COLUMN} AND {UPPER_BOUND_COLUMN})) AS coverage"
        )
    return backtest.groupBy("parameter").agg(*map(F.expr, measures))


def _get_holdout_actuals(weather: DataFrame, split: datetime) -> DataFrame:
    return unpivot_panel(
        build_training_panel(weather, since=max(split, TRAINING_START))
    ).withColumnRenamed("value", "actual")
