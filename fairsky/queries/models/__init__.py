"""Queries for time series diagnostics, model training, forecasting and backtesting."""

from pyspark.sql import DataFrame, SparkSession

from fairsky.forecasting import (
    automatic,
    autoregression,
    backtest,
    profiles,
    regressor,
    series_fits,
)
from fairsky.operators.panel import build_training_panel
from fairsky.operators.requests import validate_requests, build_request_targets
from fairsky.parameters import PARAMETER_NAMES, SERIES_KEY
from fairsky.queries import settings
from fairsky.sources.tables import read_table, read_tables
from fairsky.sources.warehouse import Warehouse


def trend_season_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' daily seasonality after removing the day-to-day trend."""
    return series_fits.fit_hourly_effects(
        build_training_panel(_read_weather(spark, data_dir))
    )


def moving_average_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-fitting ARIMA(0,1,1) coefficient for each series."""
    return series_fits.fit_moving_average_models(
        build_training_panel(_read_weather(spark, data_dir))
    )


def seasonal_profile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks ahead from each series' typical daily profile, as a baseline for other models."""
    return profiles.profile_forecast(
        build_training_panel(_read_weather(spark, data_dir))
    )


def autoregressive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks ahead with each series' best autoregressive model."""
    return autoregression.autoregressive_forecast(
        build_training_panel(_read_weather(spark, data_dir))
    )


def auto_arima_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected seasonality, cleaning statistics and selected seasonal ARIMA model per trainable series."""
    models = automatic.search_models(
        build_training_panel(_read_weather(spark, data_dir))
    ).filter("trained")
    seasonality_cols = [
        "seasonal_periods",
        *(f"{period.name}_strength" for period in automatic.SEASONAL_PERIODS),
    ]
    cleaning_cols = ["n_missing_hours", "n_spikes", "step_ts", "step_size"]
    fit_cols = [
        "p",
        "d",
        "q",
        "seasonal_p",
        "seasonal_d",
        "seasonal_q",
        "ar",
        "ma",
        "variance",
        "aic",
        "n_candidates",
    ]
    return models.select(
        *SERIES_KEY, "n_hours", *seasonality_cols, *cleaning_cols, *fit_cols
    )


def auto_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks ahead with the full seasonal models fitted to the cleaned series."""
    return automatic.forecast(
        automatic.search_models(build_training_panel(_read_weather(spark, data_dir)))
    )


def future_feature_scaffold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features that the global models use to predict the next two weeks."""
    return regressor.build_future_frame(_read_weather(spark, data_dir))


def regressor_request_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict temperature at each request's coordinates using the global model, with no distance limit."""
    weather, requests = read_tables(
        spark, data_dir, "weather_data", "activity_requests"
    )
    model = regressor.train_regressors(build_training_panel(weather, ["temperature"]))
    targets = build_request_targets(validate_requests(requests))
    predictions = regressor.predict_for_targets(
        targets, model, regressor.get_latest_hour(weather)
    )
    return predictions.selectExpr(
        "request_id",
        "forecast_timestamp",
        "lat AS latitude",
        "lon AS longitude",
        "forecast_value AS temperature_c",
    )


def _read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_data")
