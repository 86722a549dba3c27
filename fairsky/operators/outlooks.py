"""Common weather alerts and outlooks, computed directly from the forecast points without interpolation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsky.functions import labels
from fairsky.functions.times import (
    day_name,
    hour_start,
    utc_date,
    utc_hour,
    within_days,
)
from fairsky.functions.values import round_half_up, null_if_nan
from fairsky.operators.forecast_table import (
    LOWER_BOUND_COLUMN,
    UPPER_BOUND_COLUMN,
    with_display_columns,
    pivot_forecasts,
    filter_valid_forecasts,
)
from fairsky.operators.ranking import get_top_n_per_group
from fairsky.parameters import POINT_COLUMNS, SERIES_KEY

ALERT_THRESHOLD = 5.0


def get_top_values(
    forecasts: DataFrame, limit: int, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the top `limit` values above `threshold` for each parameter, ranked in `alert_rank`."""
    candidates = filter_valid_forecasts(forecasts).filter(
        F.col("forecast_value") > threshold
    )
    order_by = [F.desc("forecast_value"), "forecast_timestamp", *POINT_COLUMNS]
    return get_top_n_per_group(candidates, ["parameter"], order_by, limit, "alert_rank")


def get_heavy_rain_alerts(
    forecasts: DataFrame, limit: int = 20, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the highest hourly precipitation forecasts above `threshold` across all points."""
    return get_top_values(
        filter_valid_forecasts(forecasts, "precipitation"), limit, threshold
    ).select(
        "alert_rank",
        "forecast_timestamp",
        *POINT_COLUMNS,
        round_half_up(F.col("forecast_value")).alias("precip_mm_per_hour"),
        day_name("forecast_timestamp").alias("day_name"),
    )


def aggregate_daily_rain(
    forecasts: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Compute the mean and maximum hourly precipitation per point and date for the next `days` days."""
    return (
        filter_valid_forecasts(forecasts, "precipitation")
        .filter(within_days("forecast_timestamp", as_of, days))
        .groupBy(utc_date("forecast_timestamp").alias("forecast_date"), *POINT_COLUMNS)
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("forecast_value").alias("avg_daily_precip_mm"),
            F.max("forecast_value").alias("max_hourly_precip_mm"),
        )
    )


def get_location_forecasts(
    locations: DataFrame, forecasts: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return each location's forecasts from `start` to `end` inclusive, rounded for display."""
    time_filtered = filter_valid_forecasts(forecasts).filter(
        F.col("forecast_timestamp").between(start, end)
    )
    return with_display_columns(
        time_filtered.join(locations, list(POINT_COLUMNS)), "forecast"
    ).select(
        "location_id",
        "forecast_timestamp",
        "parameter",
        "name",
        "forecast",
        "lower_bound",
        "upper_bound",
    )


def rain_risk(forecasts: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Classify the rain risk for each point and hour from `start` to `end` inclusive."""
    return (
        filter_valid_forecasts(forecasts, "precipitation")
        .filter(F.col("forecast_timestamp").between(start, end))
        .select(
            *POINT_COLUMNS,
            "forecast_timestamp",
            F.col("forecast_value").alias("rain_mm_per_hour"),
            null_if_nan(LOWER_BOUND_COLUMN).alias(LOWER_BOUND_COLUMN),
            null_if_nan(UPPER_BOUND_COLUMN).alias(UPPER_BOUND_COLUMN),
            labels.rain_risk("forecast_value").alias("rain_risk"),
        )
    )


def label_event_forecasts(
    forecasts: DataFrame, as_of: datetime, day_of_week: int, hour: int
) -> DataFrame:
    """Round and label all forecasts for the given UTC hour and day of week (1 is Sunday), starting at `as_of`."""
    event_forecasts = filter_valid_forecasts(forecasts).filter(
        (F.col("forecast_timestamp") >= as_of)
        & (utc_hour("forecast_timestamp") == hour)
        & (F.dayofweek(utc_date("forecast_timestamp")) == day_of_week)
    )
    assessment = labels.planning_label("parameter", "forecast_value").alias(
        "assessment"
    )
    formatted = with_display_columns(event_forecasts, "value")
    return formatted.select(
        *SERIES_KEY,
        "forecast_timestamp",
        "value",
        "lower_bound",
        "upper_bound",
        assessment,
    )


def heat_risk(
    forecasts: DataFrame, first_hour: int = 14, last_hour: int = 17
) -> DataFrame:
    """Compute the heat index and risk level for the given UTC hours where both temperature and humidity exist."""
    afternoon_forecasts = forecasts.filter(
        utc_hour("forecast_timestamp").between(first_hour, last_hour)
    )
    return (
        pivot_forecasts(afternoon_forecasts, ["temperature", "humidity"])
        .dropna()
        .withColumn("heat_index", labels.heat_index("temperature", "humidity"))
        .withColumn("compared", F.round("heat_index", 6))
        .select(
            *POINT_COLUMNS,
            hour_start("hour").alias("forecast_timestamp"),
            F.col("temperature").alias("temperature_c"),
            F.col("humidity").alias("humidity_pct"),
            "heat_index",
            labels.heat_risk("compared").alias("heat_risk_level"),
        )
    )


def build_cycling_outlook(forecasts: DataFrame, n_hours: int = 24) -> DataFrame:
    """Return cycling advice for each point's first `n_hours` hours with precipitation, temperature and wind values."""
    complete_hours = pivot_forecasts(
        forecasts, ["precipitation", "temperature", "wind"]
    ).dropna()
    return get_top_n_per_group(
        complete_hours, POINT_COLUMNS, ["hour"], n_hours, "place"
    ).select(
        *POINT_COLUMNS,
        hour_start("hour").alias("forecast_timestamp"),
        F.col("precipitation").alias("rain_mm"),
        F.col("temperature").alias("temp_c"),
        F.col("wind").alias("wind_ms"),
        labels.cycling_advice("precipitation", "temperature", "wind").alias(
            "recommendation"
        ),
    )
