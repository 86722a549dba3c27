"""Queries that interpolate forecasts to requested coordinates."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsky.operators import coverage, interpolation, neighbours, places
from fairsky.operators.forecast_table import (
    UNCERTAINTY_COLUMNS,
    filter_forecasts_near,
    filter_valid_forecasts,
)
from fairsky.operators.interpolation import ForecastInterpolator
from fairsky.operators.requests import (
    REQUEST_KEY,
    validate_requests,
    find_request_hotspots,
    build_request_targets,
)
from fairsky.parameters import POINT_COLUMNS
from fairsky.queries.settings import AS_OF, HOME_POINT
from fairsky.session import checkpointed
from fairsky.sources.tables import read_table, read_tables
from fairsky.sources.warehouse import Warehouse


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's parsed timestamps or its rejection reason."""
    validated_df = validate_requests(read_table(spark, data_dir, "activity_requests"))
    return validated_df.select(
        "request_id", "valid", "reason", "start_ts", "end_ts", "duration_hours"
    )


def frequent_request_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations requested often enough to make caching their responses worthwhile."""
    hotspots = find_request_hotspots(read_table(spark, data_dir, "activity_requests"))
    return hotspots.withColumnRenamed("n_requests", "approx_requests")


def place_suggestion_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suggested place with its coordinates and type, for use in a forecast request."""
    searches, gazetteer = read_tables(spark, data_dir, "place_searches", "places")
    return places.suggest_points(places.validate_searches(searches), gazetteer)


def home_radius_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coming week's forecasts within the search radius of the home point, nearest first."""
    forecasts = read_table(spark, data_dir, "issued_forecasts")
    time_range = (AS_OF, AS_OF + timedelta(days=7))
    nearby_df = filter_forecasts_near(
        forecasts, *HOME_POINT, interpolation.SEARCH_RADIUS_KM, *time_range
    )
    sort_cols = ["distance_km", "forecast_timestamp", "parameter", *POINT_COLUMNS]
    return nearby_df.select(*sort_cols, "forecast_value").orderBy(*sort_cols)


def request_radius_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast coverage around each request's location."""
    return coverage.compute_radius_coverage(
        *_load_targets_and_forecasts(spark, data_dir), REQUEST_KEY
    )


def nearest_forecast_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's three nearest forecast points, with no distance limit."""
    targets, forecasts = _load_targets_and_forecasts(spark, data_dir)
    points = filter_valid_forecasts(forecasts).select(*POINT_COLUMNS).distinct()
    nearest = neighbours.find_nearest_points(
        targets.select("request_id", *POINT_COLUMNS),
        points,
        REQUEST_KEY,
        interpolation.NEIGHBOURS,
    )
    ranked = nearest.selectExpr(
        "request_id",
        "neighbour_rank",
        "site_lat AS lat",
        "site_lon AS lon",
        "distance_km",
    )
    return ranked.withColumn(
        "is_exact", F.col("distance_km") < interpolation.EXACT_MATCH_KM
    )


def request_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interpolated forecast per request, hour and parameter."""
    targets, forecasts = _load_targets_and_forecasts(spark, data_dir)
    hourly_df = ForecastInterpolator.around(
        targets, forecasts, UNCERTAINTY_COLUMNS
    ).interpolate(targets, REQUEST_KEY)
    return interpolation.unpivot_forecast(hourly_df, REQUEST_KEY, UNCERTAINTY_COLUMNS)


def place_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily forecast for each place in the gazetteer."""
    gazetteer, forecasts = read_tables(spark, data_dir, "places", "issued_forecasts")
    return interpolation.aggregate_daily_forecast_by_place(
        gazetteer, ForecastInterpolator(forecasts)
    )


def idw_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out interpolation error at each forecast point."""
    return interpolation.compute_leave_one_out_errors(
        ForecastInterpolator(read_table(spark, data_dir, "issued_forecasts"))
    )


def _load_targets_and_forecasts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests, forecasts = read_tables(
        spark, data_dir, "activity_requests", "issued_forecasts"
    )
    return checkpointed(build_request_targets(validate_requests(requests))), forecasts
