"""Basic views of the long-format forecast table, which has at most one row per point, parameter and hour."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairsky.functions.geo import haversine_km, in_bounding_box
from fairsky.functions.times import epoch_hour, forecast_calendar
from fairsky.functions.values import (
    FILL_CUTOFF,
    null_if_non_finite,
    is_valid,
    round_half_up,
)
from fairsky.functions.wide import per_parameter_exprs
from fairsky.parameters import PARAMETER_NAMES, POINT_COLUMNS, SERIES_KEY

LOWER_BOUND_COLUMN = "prediction_interval_lower"
UPPER_BOUND_COLUMN = "prediction_interval_upper"
UNCERTAINTY_COLUMNS = (LOWER_BOUND_COLUMN, UPPER_BOUND_COLUMN, "standard_error")


def filter_valid_forecasts(
    forecasts: DataFrame, *parameters: str, cutoff: float = FILL_CUTOFF
) -> DataFrame:
    """Return rows with a valid forecast value, optionally restricted to the given parameters."""
    valid_forecasts = forecasts.filter(is_valid("forecast_value", cutoff))
    return (
        valid_forecasts.filter(F.col("parameter").isin(*parameters))
        if parameters
        else valid_forecasts
    )


def format_for_publishing(forecasts: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, and add calendar and uncertainty columns for downstream consumers."""
    numeric_columns = ("forecast_value", *UNCERTAINTY_COLUMNS, "confidence_level")
    return (
        forecasts.withColumns(
            {column: null_if_non_finite(column) for column in numeric_columns}
            | forecast_calendar()
        )
        .withColumn(
            "interval_width", F.col(UPPER_BOUND_COLUMN) - F.col(LOWER_BOUND_COLUMN)
        )
        .withColumn("uncertainty_margin", F.col("interval_width") / 2)
    )


def pivot_forecasts(
    forecasts: DataFrame,
    parameters: Sequence[str] = PARAMETER_NAMES,
    figures: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Pivot valid forecasts into a wide hourly panel, using one shuffle instead of a self-join per parameter.

    Each extra value column in `figures` is pivoted to `<parameter>_<column>`, with non-finite values set to null.
    The `carried` columns are passed through and must be constant within a point and hour.
    """
    templates = ["max(if(parameter = '{p}', forecast_value, NULL)) AS {p}"]
    templates += [
        f"max(if(parameter = '{{p}}', {column}, NULL)) AS {{p}}_{column}"
        for column in figures
    ]
    return (
        filter_valid_forecasts(forecasts, *parameters)
        .withColumns({column: null_if_non_finite(column) for column in figures})
        .groupBy(
            *carried, *POINT_COLUMNS, epoch_hour("forecast_timestamp").alias("hour")
        )
        .agg(*per_parameter_exprs(*templates, names=parameters))
    )


def with_lead_hours(forecasts: DataFrame) -> DataFrame:
    """Add `lead_hours`: the whole hours since the first row of the series, whether or not that row is valid."""
    epoch_seconds = F.unix_seconds("forecast_timestamp")
    elapsed_seconds = epoch_seconds - F.min(epoch_seconds).over(
        Window.partitionBy(*SERIES_KEY)
    )
    return forecasts.withColumn("lead_hours", F.floor(elapsed_seconds / 3600))


def with_display_columns(forecasts: DataFrame, value_alias: str) -> DataFrame:
    """Add the value as `value_alias`, plus `lower_bound` and `upper_bound`, all rounded to two decimals or null if non-finite."""
    source_columns = {
        value_alias: "forecast_value",
        "lower_bound": LOWER_BOUND_COLUMN,
        "upper_bound": UPPER_BOUND_COLUMN,
    }
    return forecasts.withColumns(
        {
            alias: round_half_up(null_if_non_finite(column))
            for alias, column in source_columns.items()
        }
    )


def filter_forecasts_near(
    forecasts: DataFrame,
    lat: float,
    lon: float,
    radius_km: float,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return valid rows within `radius_km` of a location from `start` to `end` inclusive, with their `distance_km`.

    The time range and bounding box filters are pushed down to the scan, so only files with nearby points are read.
    """
    candidates = filter_valid_forecasts(forecasts).filter(
        in_bounding_box(lat, lon, radius_km)
    )
    return (
        candidates.filter(F.col("forecast_timestamp").between(start, end))
        .withColumn(
            "distance_km",
            haversine_km(f"({float(lat)}D)", f"({float(lon)}D)", "lat", "lon"),
        )
        .filter(F.col("distance_km") <= radius_km)
    )


def preview_point_forecasts(
    forecasts: DataFrame, lat: float, lon: float, since: datetime, limit: int = 30
) -> DataFrame:
    """Return a point's first `limit` forecasts at or after `since`, ordered by parameter and time, to spot-check a run."""
    point_forecasts = forecasts.filter(
        (F.col("lat") == lat)
        & (F.col("lon") == lon)
        & (F.col("forecast_timestamp") >= since)
    )
    return (
        with_display_columns(point_forecasts, "forecast")
        .select(
            "parameter", "forecast_timestamp", "forecast", "lower_bound", "upper_bound"
        )
        .orderBy("parameter", "forecast_timestamp")
        .limit(limit)
    )
