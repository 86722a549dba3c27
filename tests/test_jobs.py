"""Tests for jobs that persist models and forecasts, and for end-to-end runs."""

import json
from datetime import date
from pathlib import Path

import pytest
from fairsky.operators.panel import build_training_panel
from fairsky.plans import archive, inventory, publishing
from fairsky.queries import models
from tests.building import (
    INF,
    NAN,
    timestamp_at_hour,
    collect_by_key,
    forecast,
    make_history,
    rows,
    table,
    read_output_lines,
)

PERIODIC_SERIES = [20 + hour % 24 / 4 + hour * 7 % 11 / 5 for hour in range(120)]


def test_describe_tables_returns_metadata_and_flags_unknown_tables(spark, warehouse):
    df = spark.range(5).selectExpr("array(id) AS ids", "int(id % 2) AS part")
    warehouse.write("full", df, ["part"])
    warehouse.replace_table("hollow", df.limit(0), ["part"])
    table_names = ["full", "hollow", "unknown"]
    populated, empty, unknown = descriptions = rows(
        inventory.describe_tables(warehouse, table_names), "table_name"
    )
    fields = [tuple(field.values()) for field in populated["fields"]]
    assert fields == [("ids", "array", "REPEATED"), ("part", "int", "NULLABLE")]
    assert (populated["row_count"], empty["row_count"], empty["fields"]) == (
        5,
        0,
        populated["fields"],
    )
    assert populated["size_bytes"] == sum(
        file.stat().st_size for file in Path(warehouse.path("full")).rglob("*.parquet")
    )
    assert populated["created_at"] <= populated["modified_at"] <= empty["created_at"]
    assert (populated["error"], unknown["error"], unknown["row_count"]) == (
        None,
        "there is no table unknown",
        None,
    )
    assert (
        rows(inventory.describe_tables(warehouse, table_names), "table_name")
        == descriptions
    )


def test_trip_odds_export_includes_thresholds_and_averages(spark, warehouse):
    daily_temps = {
        date(2020, 2, 29): 36.0,
        date(2024, 2, 29): 35.0,
        date(2021, 3, 1): 4.0,
        date(2021, 3, 2): 9.0,
    }
    grid_df = table(
        spark,
        "grid_daily",
        [
            {"obs_date": day, "lat": 1.0, "lon": 1.0, "t2m": t}
            for day, t in daily_temps.items()
        ],
    )
    boundary = [
        {"lat": lat, "lon": lon} for lat, lon in ((0.0, 0.0), (3.0, 0.0), (0.0, 3.0))
    ]
    trip = {
        "area_id": 1,
        "boundary": boundary,
        "start_date": date(2028, 2, 28),
        "end_date": date(2028, 3, 1),
    }
    archive.export_trip_odds(table(spark, "areas", [trip]), grid_df, warehouse)
    lines = set(read_output_lines(warehouse.path(archive.TRIP_ODDS_CSV)))
    assert (
        len(lines) == 3
        and {"1,2,29,2,2,0.5,0.0,,35.5,", "1,3,1,1,1,0.0,1.0,,4.0,"} < lines
    )
    (metadata,) = map(
        json.loads,
        read_output_lines(warehouse.path(f"{archive.TRIP_ODDS_CSV}_metadata")),
    )
    assert metadata["query_parameters"]["cold_threshold"] == "t2m < 4.44"
    (conditions,) = rows(warehouse.read(archive.TRIP_CONDITIONS))
    assert (conditions["n_days"], conditions["avg_temperature"]) == (2, 19.75)


def test_csv_export_round_trip(spark, warehouse):
    point = (1e-5, -179.123456789012)
    records = [
        forecast(0, point, "temperature", -999.0),
        forecast(
            167,
            point,
            "temperature",
            0.1 + 0.2,
            prediction_interval_lower=NAN,
            prediction_interval_upper=INF,
        ),
        forecast(168, point, "temperature", 1.0),
        forecast(
            200,
            point,
            "solar_radiation",
            1e-300,
            prediction_interval_lower=-INF,
            prediction_interval_upper=None,
        ),
    ]
    exported_df = publishing.export_forecasts(
        table(spark, "issued_forecasts", records), warehouse, "issued"
    ).rows
    assert [tuple(row.values()) for row in rows(exported_df, "forecast_timestamp")] == [
        (timestamp_at_hour(167), *point, "temperature", 0.1 + 0.2, None, INF, "°C"),
        (timestamp_at_hour(200), *point, "solar_radiation", 1e-300, -INF, None, "W/m²"),
    ]
    assert any(
        line.startswith("2025-10-07T23:00:00Z,")
        for line in read_output_lines(warehouse.path(publishing.CSV_EXPORT))
    )
    (metadata,) = map(
        json.loads,
        read_output_lines(warehouse.path(f"{publishing.CSV_EXPORT}_metadata")),
    )
    assert (metadata["units"]["wind"], metadata["source_table"]) == ("m/s", "issued")
    assert (
        metadata["query_parameters"]["lead_hours"] == "168" and metadata["exported_at"]
    )


def test_publishing_overwrites_table_and_reports_completeness(spark, warehouse):
    publishing.publish_forecasts(
        table(spark, "issued_forecasts", [forecast(99, (1.0, 1.0), "humidity", 1.0)]),
        warehouse,
    )
    records = [
        forecast(0, (1.0, 1.0), "wind", INF),
        forecast(24, (1.0, 1.0), "wind", -999.0, prediction_interval_lower=60.0),
    ]
    result = publishing.publish_forecasts(
        table(spark, "issued_forecasts", records), warehouse
    )
    published = rows(result.rows, "forecast_timestamp")
    assert [
        (row["forecast_value"], row["uncertainty_margin"]) for row in published
    ] == [(None, 25), (-999, -5)]
    assert (result.report["row_count"], result.report["expected_rows"]) == (2, 6 * 336)
    assert (
        warehouse.read(
            f"{publishing.PUBLISHED_TABLE}/parameter=wind/forecast_date=2025-10-02"
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    ("extremes", "failed"), [(9, []), (10, ["extreme_precipitation"])]
)
def test_quality_gate_reports_failed_checks(spark, extremes, failed):
    weather_df = table(
        spark,
        "weather_data",
        make_history([NAN, 500.0] + [501.0] * extremes, parameter="precipitation"),
    )
    records = [
        forecast(hour, (1.0, 1.0), "wind", 1.0, prediction_interval_lower=NAN)
        for hour in range(336)
    ]
    result = publishing.run_quality_gate(
        weather_df, table(spark, "issued_forecasts", records)
    )
    assert result.report == {"passed": not failed, "failed_checks": failed}
    assert len(collect_by_key(result.rows, "check_name")) == 6
