"""Tests for request assessment at a single station: verdicts, alternatives, documents and narratives."""

import pytest

from fairsky.forecasting.profiles import profile_forecast
from fairsky.functions.safety import apply_safety_rules
from fairsky.operators.panel import build_training_panel
from fairsky.parameters import PARAMETER_NAMES
from tests.building import (
    FAIR_WEATHER,
    NAN,
    timestamp_at_hour,
    read_json_documents,
    forecast,
    make_request,
    rows,
    table,
)

STATION = (7.0, 125.0)
STORM_HOURS = (6, 10, 11, 12, 15, 19)


@pytest.fixture(scope="module")
def forecasts(spark):
    """Return three days of fair-weather forecasts with several storm hours, one hot hour and one missing wind value."""
    weather_by_hour = {hour: {**FAIR_WEATHER, "cloud_cover": 5.0} for hour in range(72)}
    for hour in STORM_HOURS:
        weather_by_hour[hour]["precipitation"] = 12.5
    weather_by_hour[11]["temperature"] = 33.0
    del weather_by_hour[30]["wind"]
    records = [
        forecast(hour, STATION, name, value)
        for hour, values in weather_by_hour.items()
        for name, value in values.items()
    ]
    return table(spark, "issued_forecasts", records)


@pytest.fixture(scope="module")
def requests(spark):
    records = [
        make_request(1, STATION, 0, 2, "xyzzy"),
        make_request(2, STATION, 9.5, 12),
        make_request(2, STATION, 9.5, 12),
        make_request(3, (7.5, 125.0), 15, 16, "morning run"),
        make_request(4, (35.68, 139.69)),
        make_request(5, STATION, 0.25, 0.75),
        make_request(6, (NAN, 125.0)),
        make_request(7, STATION, 2, 2),
        make_request(8, STATION, activity_type=None, start_time="soon"),
    ]
    return table(spark, "activity_requests", records)


def test_safety_rules_at_threshold_boundaries(spark):
    cases = [
        ("hiking", {"temperature": 32.0000004}, 0),
        ("hiking", {"temperature": 32.0000006}, 1),
        ("hiking", {"temperature": 10.0}, 1),
        ("hiking", {"temperature": 9.99}, 2),
        ("hiking", {"humidity": 99.0}, 0),
        ("hiking", {"wind": 1e300}, 2),
        ("event", {"precipitation": 0.5}, 0),
        ("general", {"precipitation": 0.4999999}, 1),
        ("endurance", {"temperature": 60.0}, 1),
        ("beach", {"cloud_cover": 100.0}, 0),
        ("hiking", {"temperature": 33.0, "humidity": 76.0}, 1),
    ]
    schema = "id int, activity_class string, " + ", ".join(
        f"{name} double" for name in PARAMETER_NAMES
    )
    records = (
        {"id": i, "activity_class": activity, **values}
        for i, (activity, values, _) in enumerate(cases)
    )
    results = rows(apply_safety_rules(table(spark, schema, records)), "id")
    assert [row["severity"] for row in results] == [
        severity for _, _, severity in cases
    ]
    assert results[-1]["n_concerns"] == 2
    assert not any(row["clear"] for row in results)
