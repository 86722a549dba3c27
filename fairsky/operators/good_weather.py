"""Safe weather windows and rankings of the best days and forecast points for each activity class."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsky.functions.safety import ACTIVITY_CLASSES, UNSAFE, apply_safety_rules
from fairsky.functions.times import hour_date, hour_start, within_days
from fairsky.operators.forecast_table import pivot_forecasts
from fairsky.operators.ranking import get_top_n_per_group
from fairsky.operators.risk import clear_runs
from fairsky.parameters import POINT_COLUMNS

_POINT_AND_CLASS = (*POINT_COLUMNS, "activity_class")


def find_safe_windows(forecasts: DataFrame) -> DataFrame:
    """Find all runs of consecutive clear hours per point and activity class."""
    return clear_runs(
        _assess_hours_for_all_classes(forecasts), _POINT_AND_CLASS
    ).select(
        *_POINT_AND_CLASS,
        hour_start("run_start").alias("window_start"),
        hour_start("run_end").alias("window_end"),
        F.expr("run_end - run_start + 1 AS n_hours"),
    )


def rank_best_days(
    forecasts: DataFrame, start: datetime, days: int = 7, limit: int = 3
) -> DataFrame:
    """Return the top dates per point and activity class, ranked by most clear hours, then fewest unsafe hours."""
    daily_counts = _count_assessed_hours(
        forecasts, start, days, hour_date("hour").alias("forecast_date")
    )
    order_by = [F.desc("clear_hours"), "unsafe_hours", "forecast_date"]
    top_days = get_top_n_per_group(
        daily_counts, _POINT_AND_CLASS, order_by, limit, "day_rank"
    )
    return top_days.select(
        *_POINT_AND_CLASS, "day_rank", "forecast_date", "clear_hours", "unsafe_hours"
    )


def rank_best_points(
    forecasts: DataFrame, start: datetime, days: int = 2, limit: int = 10
) -> DataFrame:
    """Return the top points per activity class in a period, ranked by most clear hours, then fewest unsafe hours."""
    order_by = [F.desc("clear_hours"), "unsafe_hours", *POINT_COLUMNS]
    top_points = get_top_n_per_group(
        _count_assessed_hours(forecasts, start, days),
        ["activity_class"],
        order_by,
        limit,
        "point_rank",
    )
    return top_points.select(
        "activity_class", "point_rank", *POINT_COLUMNS, "clear_hours", "unsafe_hours"
    )


def _assess_hours_for_all_classes(forecasts: DataFrame) -> DataFrame:
    return apply_safety_rules(
        pivot_forecasts(forecasts).withColumn(
            "activity_class", F.explode(F.lit(list(ACTIVITY_CLASSES)))
        )
    )


def _count_assessed_hours(
    forecasts: DataFrame, start: datetime, days: int, *extra_group_columns: Column
) -> DataFrame:
    return (
        _assess_hours_for_all_classes(
            forecasts.filter(within_days("forecast_timestamp", start, days))
        )
        .groupBy(*_POINT_AND_CLASS, *extra_group_columns)
        .agg(
            F.expr("count_if(clear) AS clear_hours"),
            F.expr(f"count_if(severity = {UNSAFE}) AS unsafe_hours"),
        )
        .filter("clear_hours > 0")
    )
