"""Tests for forecasts without an activity, and for pruning forecasts and locations to those a batch needs."""

from pyspark.sql import functions as F

from fairsky.operators.interpolation import (
    ForecastInterpolator,
    filter_candidate_forecasts,
)
from fairsky.operators.requests import (
    REQUEST_KEY,
    validate_requests,
    build_request_targets,
)
from fairsky.session import checkpointed
from fairsky.sources.tables import read_table, read_tables
from tests.building import timestamp_at_hour, forecast, rows, table
from tests.comparing import assert_same_rows

STATION = (7.0, 125.0)


def test_time_filter_is_pushed_down_and_distant_cells_are_pruned(
    spark, small_data, capsys
):
    forecasts_df = read_table(spark, small_data, "issued_forecasts")
    point_df = forecasts_df.select("lat", "lon").orderBy("lat").limit(1)
    first_hour = int(timestamp_at_hour(0).timestamp()) // 3600
    candidates_df = filter_candidate_forecasts(
        forecasts_df, checkpointed(point_df), 300.0, first_hour, first_hour + 1
    )
    candidates_df.explain("formatted")
    (pushed_filters,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert (
        "GreaterThanOrEqual(forecast_timestamp," in pushed_filters
        and "LessThanOrEqual(forecast_timestamp," in pushed_filters
    )
    assert (
        0
        < candidates_df.count()
        < forecasts_df.filter(
            F.col("forecast_timestamp").between(
                timestamp_at_hour(0), timestamp_at_hour(1)
            )
        ).count()
        / 2
    )


def test_skewed_location_is_interpolated_once_with_identical_results(
    spark, tiny_data, as_if_large
):
    requests_df, forecasts_df = read_tables(
        spark, tiny_data, "activity_requests", "issued_forecasts"
    )
    lat, lon = forecasts_df.select("lat", "lon").first()
    skewed_location = {"lat": lat, "lon": lon + 0.1}
    skewed_columns = {
        axis: F.expr(f"if(request_id % 2 = 0, {degrees}D, {axis})")
        for axis, degrees in skewed_location.items()
    }
    targets_df = checkpointed(
        build_request_targets(
            validate_requests(requests_df), "activity_class"
        ).withColumns(skewed_columns)
    )
    optimized = ForecastInterpolator.around(targets_df, forecasts_df)
    baseline = ForecastInterpolator(forecasts_df)
    assert optimized.share_places
    assert_same_rows(
        *(
            interpolator.interpolate(targets_df, REQUEST_KEY).toArrow()
            for interpolator in (optimized, baseline)
        )
    )
