"""Test report outputs against hand-calculated expected values using synthetic data."""

import math
from datetime import date

import pytest
from fairsky.operators import areas, climate, history, panel, quality
from fairsky.plans import publishing
from tests import building
from tests.building import (
    INF,
    NAN,
    timestamp_at_hour,
    collect_by_key,
    forecast,
    make_reading,
    rows,
    table,
)

POINT = (7.0, 125.0)


def values(df, columns):
    return [
        tuple(row.values())
        for row in rows(df.select(*columns.split()), columns.split()[0])
    ]


def make_temperature_df(spark, temperatures):
    return table(spark, "weather_data", building.make_history(temperatures))


def make_wind_forecasts_df(spark, wind_by_hour):
    return table(
        spark,
        "issued_forecasts",
        [forecast(hour, POINT, "wind", value) for hour, value in wind_by_hour.items()],
    )


def make_daily_grid_df(spark, daily_temps):
    return table(
        spark,
        "grid_daily",
        [
            {"obs_date": day, "lat": 1.0, "lon": 1.0, "t2m": t2m}
            for day, t2m in daily_temps
        ],
    )


def test_gaps_are_detected_and_interpolated_only_between_valid_readings(spark):
    weather_df = make_temperature_df(
        spark, [NAN, 10.0, None, -999.0, 16.0, *[None] * 99, 116.0, INF]
    )
    gaps = values(panel.find_gaps(weather_df), "gap_start gap_end missing_hours")
    assert gaps == [
        (timestamp_at_hour(2), timestamp_at_hour(3), 2),
        (timestamp_at_hour(5), timestamp_at_hour(103), 99),
    ]
    filled_rows = values(
        panel.fill_gaps(panel.build_training_panel(weather_df)), "ts value filled"
    )
    assert filled_rows[:4] == [
        (timestamp_at_hour(1), 10, False),
        (timestamp_at_hour(2), 12, True),
        (timestamp_at_hour(3), 14, True),
        (timestamp_at_hour(4), 16, False),
    ]
    assert (len(filled_rows), filled_rows[53]) == (
        104,
        (timestamp_at_hour(54), 66, True),
    )


def test_record_highs_count_distinct_timestamps(spark):
    readings = [
        make_reading(hour, wind=wind)
        for hour, wind in ((0, 3.0), (1, 9.0), (1, 9.0), (2, INF), (4.5, 9.0))
    ]
    record_highs_df = history.find_record_highs(
        table(spark, "weather_data", readings).repartition(3)
    )
    assert values(
        record_highs_df, "parameter record_value first_ts last_ts times_reached"
    ) == [("wind", 9, timestamp_at_hour(1), timestamp_at_hour(4.5), 2)]


def test_exceedance_probability_window_spans_seven_days_each_side_and_wraps_year_boundary(
    spark,
):
    daily_temps = [
        (date(2020, 12, 30), 30.0),
        (date(2022, 1, 6), 26.67),
        (date(2023, 1, 6), NAN),
    ]
    exceedance_by_day = collect_by_key(
        climate.compute_exceedance_probability(make_daily_grid_df(spark, daily_temps)),
        "month",
        "day_of_month",
    )
    actual = [
        (exceedance_by_day[day]["n_days"], exceedance_by_day[day]["p_hot"])
        for day in ((12, 23), (12, 30), (1, 6), (1, 7), (1, 13))
    ]
    assert (len(exceedance_by_day), actual) == (
        22,
        [(1, 1), (3, 0.5), (3, 0.5), (2, 0), (2, 0)],
    )


def test_exceedance_trend_excludes_years_with_too_few_days(spark):
    day_counts_by_year = {2020: (20, 5), 2022: (20, 10), 2023: (19, 19)}
    daily_temps = [
        (date(year, 7, i + 1), 30.0 * (i < n_hot))
        for year, (n_observed, n_hot) in day_counts_by_year.items()
        for i in range(n_observed)
    ]
    trend = values(
        climate.compute_exceedance_trend(make_daily_grid_df(spark, daily_temps)),
        "hazard n_years mean_share change_per_decade",
    )
    assert trend == [("hot", 2, 0.375, pytest.approx(1.25))]


def test_stage_report_samples_thirty_rows_for_one_point(spark):
    forecasts_df = make_wind_forecasts_df(
        spark, {hour: hour + 0.126 for hour in range(40)}
    )
    sample = publishing.report_stages(
        make_temperature_df(spark, [1.0]), forecasts_df, timestamp_at_hour(5)
    ).report["sample"]
    assert [row["forecast"] for row in sample] == pytest.approx(
        [hour + 0.13 for hour in range(5, 35)]
    )


def test_forecast_plausibility_uses_only_prior_history(spark):
    cases = {
        "plausible": [0.0, 30.0],
        "unrealistic": [15.0, 30.01],
        "flat": [15.0, 15.0],
        "short_history": [1.0, 1.0],
    }
    readings, forecasts = [], []
    for lat, (verdict, forecast_values) in enumerate(cases.items()):
        point, start_hour = (float(lat), 0.0), 47 if verdict == "short_history" else 48
        readings += building.make_history([10.0, 20.0] * 24 + [500.0], point)
        forecasts += [
            forecast(hour, point, "temperature", value)
            for hour, value in enumerate([NAN, *forecast_values], start_hour)
        ]
    weather_df = table(spark, "weather_data", readings)
    plausibility_df = quality.check_forecast_plausibility(
        table(spark, "issued_forecasts", forecasts), weather_df
    )
    assert values(
        plausibility_df, "lat verdict n_history history_max n_outliers is_flat"
    ) == [
        (0, "plausible", 48, 20, 0, False),
        (1, "unrealistic", 48, 20, 1, False),
        (2, "flat", 48, 20, 0, True),
        (3, "short_history", 47, 20, None, None),
    ]


def test_large_area_uses_few_tiles_and_ignores_outlier_outside_bounding_box(spark):
    date_sql = "DATE '2024-01-01'"
    cells_df = spark.range(64 * 64).selectExpr(
        "(id div 64) / 4 AS lat", "id % 64 / 4 AS lon", f"{date_sql} AS obs_date"
    )
    precipitation_df = cells_df.selectExpr(
        "*", "if(lat = 0 AND lon = 0, 1e300, lat) AS prectotcorr"
    )
    bbox_sql = "0.1D AS lat_min, 99D AS lat_max, 0D AS lon_min, 99D AS lon_max"
    area_df = spark.sql(
        f"SELECT 1L AS area_id, {bbox_sql}, {date_sql} AS start_date, {date_sql} AS end_date"
    )
    assert values(
        areas.area_series(area_df, precipitation_df), "n_cells prectotcorr_mm"
    ) == [(63 * 64, 8)]
    points_df = cells_df.drop("obs_date")
    assert (
        areas.cover_with_tiles(
            areas.find_points_in_boxes(area_df, points_df), points_df
        ).count()
        == 64 + 32 + 16 + 8 + 4 + 2
    )
