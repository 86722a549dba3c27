"""Compare neighbour search and interpolation with brute-force results on geographic edge cases."""

import math
import random
from collections import defaultdict

import pytest

from fairsky.operators.coverage import compute_radius_coverage
from fairsky.operators.forecast_table import (
    LOWER_BOUND_COLUMN,
    UNCERTAINTY_COLUMNS,
    filter_forecasts_near,
)
from fairsky.operators.interpolation import (
    ForecastInterpolator,
    compute_leave_one_out_errors,
    unpivot_forecast,
)
from fairsky.operators.neighbours import find_nearest_points
from tests.building import (
    INF,
    NAN,
    START,
    timestamp_at_hour,
    collect_by_key,
    distance_km,
    forecast,
    rows,
    table,
)

DAVAO = (7.07, 125.61)
CEBU = (10.32, 123.90)
MANILA = (14.60, 120.98)
FIRST_HOUR = int(START.timestamp()) // 3600


def generate_points(rng, count):
    """Generate random points: a third in one dense cluster, the rest around it, by the date line, at a pole or anywhere."""
    samplers = [
        lambda: (rng.gauss(48, 0.02), rng.gauss(11, 0.02)),
        lambda: (rng.gauss(48, 0.02), rng.gauss(11, 0.02)),
        lambda: (rng.uniform(46, 50), rng.uniform(8, 14)),
        lambda: (rng.uniform(-2, 2), rng.choice([-1, 1]) * rng.uniform(178, 180)),
        lambda: (rng.uniform(88, 90), rng.uniform(-180, 180)),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    return [samplers[i % len(samplers)]() for i in range(count)]


def make_targets_df(spark, targets):
    records = (
        {
            "id": target_id,
            "lat": lat,
            "lon": lon,
            "first_hour": FIRST_HOUR + first,
            "last_hour": FIRST_HOUR + last,
        }
        for target_id, ((lat, lon), first, last) in enumerate(targets)
    )
    return table(
        spark,
        "id int, lat double, lon double, first_hour bigint, last_hour bigint",
        records,
    )


def find_nearest_brute_force(target, points, k, radius_km):
    ranked = sorted(
        points, key=lambda point: (round(distance_km(target, point), 6), point)
    )
    return [point for point in ranked[:k] if distance_km(target, point) <= radius_km]


def interpolate_brute_force(target, values, radius_km):
    neighbours = find_nearest_brute_force(target, values, 3, radius_km)
    if not neighbours or distance_km(target, neighbours[0]) < 0.01:
        return values[neighbours[0]] if neighbours else None
    weights = {point: distance_km(target, point) ** -2 for point in neighbours}
    return sum(weight * values[point] for point, weight in weights.items()) / sum(
        weights.values()
    )


@pytest.fixture(scope="module")
def patchy(spark):
    """Return forecasts with different gaps at each point, their valid values by (hour, parameter), and targets."""
    rng = random.Random(7)
    points = generate_points(rng, 90)
    records = []
    valid_values = defaultdict(dict)
    for point in points:
        for hour in range(-3 if point == points[5] else 0, 11):
            for parameter, valid_fraction in (
                ("temperature", 0.9),
                ("cloud_cover", 0.3),
            ):
                value = (
                    rng.uniform(0, 40)
                    if rng.random() < valid_fraction
                    else rng.choice([None, NAN, INF, -999.0])
                )
                records.append(forecast(hour, point, parameter, value))
                if value is not None and -900 < value < INF:
                    valid_values[hour, parameter][point] = value
    locations = generate_points(rng, 48) + points[:6] + [(48.0, 11.0)] * 24
    targets = [
        (location, first, first + rng.choice([-1, 0, 3, 9, 99999]))
        for location in locations
        for first in [rng.randint(-6, 12)]
    ]
    return table(spark, "issued_forecasts", records), valid_values, targets


@pytest.mark.parametrize(
    ("radius_km", "capacity"), [(300, 1000), (300, 8), (math.inf, 1000), (math.inf, 8)]
)
def test_nearest_points_match_brute_force(spark, radius_km, capacity):
    rng = random.Random(3)
    ties = [(lat / 4, lon / 4) for lat in range(-2, 3) for lon in range(-2, 3)] + [
        (90.0, 0.0),
        (90.0, 90.0),
        (0.0, 180.0),
    ]
    points = generate_points(rng, 240) + ties
    targets = generate_points(rng, 120) + [
        (0.125, 0.125),
        (0.0, 0.0),
        (90.0, -45.0),
        (-90.0, 0.0),
        (0.0, -180.0),
    ]
    neighbours_df = find_nearest_points(
        make_targets_df(spark, [(target, 0, 0) for target in targets]),
        table(
            spark,
            "lat double, lon double",
            ({"lat": lat, "lon": lon} for lat, lon in points),
        ),
        ["id"],
        3,
        radius_km,
        capacity,
    )
    assert [
        (row["id"], (row["site_lat"], row["site_lon"]))
        for row in rows(neighbours_df, "id", "neighbour_rank")
    ] == [
        (target_id, point)
        for target_id, target in enumerate(targets)
        for point in find_nearest_brute_force(target, points, 3, radius_km)
    ]


@pytest.mark.parametrize(
    ("radius_km", "capacity"), [(300, 1000), (300, 12), (math.inf, 12)]
)
def test_neighbours_are_selected_per_hour_and_parameter(
    spark, as_if_large, patchy, radius_km, capacity
):
    forecasts_df, valid_values, targets = patchy
    hourly_df = ForecastInterpolator(forecasts_df, cell_capacity=capacity).interpolate(
        make_targets_df(spark, targets), ["id"], radius_km
    )
    actual = collect_by_key(
        unpivot_forecast(hourly_df, ["id"]), "id", "forecast_timestamp", "parameter"
    )
    expected = {
        (target_id, timestamp_at_hour(hour), parameter): interpolate_brute_force(
            location, values, radius_km
        )
        for target_id, (location, first, last) in enumerate(targets)
        for (hour, parameter), values in valid_values.items()
        if first <= hour <= last
    }
    expected = {key: value for key, value in expected.items() if value is not None}
    assert {key: row["forecast_value"] for key, row in actual.items()} == pytest.approx(
        expected
    )


def test_leave_one_out_excludes_held_out_point(patchy):
    forecasts_df, valid_values, _ = patchy
    errors = defaultdict(list)
    for (_, parameter), values in valid_values.items():
        for point, value in values.items():
            estimate = interpolate_brute_force(
                point, {other: v for other, v in values.items() if other != point}, 300
            )
            if estimate is not None:
                errors[(*point, parameter)].append(abs(estimate - value))
    actual = collect_by_key(
        compute_leave_one_out_errors(
            ForecastInterpolator(forecasts_df, cell_capacity=12)
        ),
        "lat",
        "lon",
        "parameter",
    )
    expected = {
        series: sum(abs_errors) / len(abs_errors)
        for series, abs_errors in errors.items()
    }
    assert {series: row["mae"] for series, row in actual.items()} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("capacity", [1000, 12])
def test_radius_coverage_matches_brute_force(spark, as_if_large, patchy, capacity):
    forecasts_df, valid_values, targets = patchy
    actual = rows(
        compute_radius_coverage(
            make_targets_df(spark, targets),
            forecasts_df,
            ["id"],
            cell_capacity=capacity,
        ),
        "id",
    )
    for row, (location, first, last) in zip(actual, targets, strict=True):
        in_window = [
            point
            for (hour, _), values in valid_values.items()
            if first <= hour <= last
            for point in values
        ]
        in_radius = [
            point for point in in_window if distance_km(location, point) <= 300
        ]
        distances = [distance_km(location, point) for point in in_radius]
        expected = [
            len(in_radius),
            len(set(in_radius)),
            min(distances, default=None),
            max(distances, default=None),
        ]
        assert [
            row["n_records"],
            row["n_points"],
            row["nearest_km"],
            row["furthest_km"],
        ] == pytest.approx(expected)


@pytest.mark.parametrize("radius_km", [0, 300, 9000])
def test_bounding_box_filter_keeps_all_points_within_radius(patchy, radius_km):
    forecasts_df, valid_values, _ = patchy
    points = list(valid_values[0, "temperature"])
    for centre in (points[0], (0.0, 179.9), (1.0, -179.0), (89.0, 0.0), (86.5, 170.0)):
        actual = rows(
            filter_forecasts_near(
                forecasts_df.filter("parameter = 'temperature'"),
                *centre,
                radius_km,
                timestamp_at_hour(0),
                timestamp_at_hour(0),
            )
        )
        assert {(row["lat"], row["lon"]) for row in actual} == {
            p for p in points if distance_km(centre, p) <= radius_km
        }


def test_interpolation_methods_and_missing_uncertainty_at_known_locations(spark):
    records = [
        forecast(
            0,
            DAVAO,
            "temperature",
            30.0,
            prediction_interval_lower=NAN,
            standard_error=None,
        ),
        forecast(
            0,
            CEBU,
            "temperature",
            26.0,
            prediction_interval_lower=21.0,
            standard_error=INF,
        ),
        forecast(0, MANILA, "temperature", 10.1),
    ]
    locations = [DAVAO, (6.987, 125.273), (8.695, 124.755), (35.68, 139.69)]
    interpolator = ForecastInterpolator(
        table(spark, "issued_forecasts", records), UNCERTAINTY_COLUMNS
    )
    hourly_df = interpolator.interpolate(
        make_targets_df(spark, [(location, 0, 5) for location in locations]), ["id"]
    )
    exact, nearest, midpoint = rows(
        unpivot_forecast(hourly_df, ["id"], UNCERTAINTY_COLUMNS), "id"
    )
    assert (
        exact["method"],
        exact["forecast_value"],
        exact[LOWER_BOUND_COLUMN],
        exact["nearest_km"],
    ) == ("exact_match", 30, None, 0)
    assert (nearest["method"], nearest["forecast_value"], nearest["n_points"]) == (
        "nearest_point",
        30,
        1,
    )
    assert (midpoint["method"], midpoint["n_points"], midpoint["standard_error"]) == (
        "idw",
        2,
        None,
    )
    assert (midpoint["forecast_value"], midpoint[LOWER_BOUND_COLUMN]) == pytest.approx(
        (27.998153, 21)
    )


def test_multi_year_forecast_gaps_produce_no_rows(spark):
    records = [forecast(hour, DAVAO, "wind", 1.0) for hour in (-500_000, 0, 9)]
    interpolator = ForecastInterpolator(table(spark, "issued_forecasts", records))
    targets_df = make_targets_df(spark, [(DAVAO, -900_000, 900_000)])
    assert (
        interpolator.periods.target_layers(targets_df).count()
        == interpolator.interpolate(targets_df, ["id"]).count()
        == 3
    )


def test_empty_forecast_table_produces_no_rows(spark):
    interpolator = ForecastInterpolator(table(spark, "issued_forecasts", []))
    assert interpolator.interpolate(
        make_targets_df(spark, [(DAVAO, 0, 5)]), ["id"], math.inf
    ).isEmpty()
