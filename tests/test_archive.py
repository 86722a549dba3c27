"""Tests for the manifest, area queries and climate probabilities, with edge-case geometries and dates."""

import random
from datetime import date, timedelta

import pytest

from fairsky.operators import areas, climate
from fairsky.operators.requests import validate_requests
from fairsky.plans import archive
from fairsky.plans.reporting import JobError
from tests.building import (
    INF,
    NAN,
    collect_by_key,
    make_request,
    rows,
    table,
    read_output_lines,
)

DAY = date(2024, 6, 1)


def make_grid_cell(obs_date, lat=0.0, lon=0.0, **values):
    return {"obs_date": obs_date, "lat": lat, "lon": lon, **values}


@pytest.mark.parametrize("folder", ["a.z", "a.z/"])
def test_manifest_lists_folder_objects_in_code_point_order(spark, warehouse, folder):
    matching_keys = ["a.z/é", "a.z/", "a.z/Z 1", "a.z/\U0001f327", "a.z/Ａ", "a.z/b"]
    objects_df = table(
        spark,
        "store_objects",
        (
            {"object_key": key}
            for key in [*matching_keys, "a.z", "a.z.old/b", "A.Z/b", "a_z/b"]
        ),
    )
    result = archive.write_manifest(
        objects_df, warehouse, folder, "https://store.example/"
    )
    expected = [
        archive.MANIFEST_HEADER,
        *(f"https://store.example/{key}" for key in sorted(matching_keys)),
    ]
    assert read_output_lines(warehouse.path(archive.MANIFEST_NAME)) == expected
    assert [tuple(row.values()) for row in rows(result.rows, "line_no")] == list(
        enumerate(expected, start=1)
    )
    assert result.report == {"object_count": len(matching_keys)}
    with pytest.raises(JobError, match="no object"):
        archive.write_manifest(objects_df, warehouse, "elsewhere", "")


def test_bounding_box_join_matches_brute_force_for_any_box_size(spark, as_if_large):
    rng = random.Random(2)
    points = [(lat / 4, lon / 4) for lat in range(-6, 7) for lon in range(-6, 7)] + [
        (90.0, 180.0),
        (-90.0, -180.0),
    ]
    boxes = [
        (-INF, INF, -INF, INF),
        (0, 0, 0.25, 0.25),
        (1, -1, 0, 1),
        (0, NAN, 0, 1),
        (NAN, NAN, 0, 1),
        (None, 1, 0, 1),
        (95, 99, 0, 1),
    ]
    for _ in range(60):
        lat, lon, height, width = (
            rng.uniform(-2, 1),
            rng.uniform(-2, 1),
            *(10 ** rng.uniform(-1, 2.5) for _ in "hw"),
        )
        boxes.append((lat, lat + height, lon, lon + width))
    records = (
        dict(
            zip(
                ("area_id", "lat_min", "lat_max", "lon_min", "lon_max"), (area_id, *box)
            )
        )
        for area_id, box in enumerate(boxes)
    )
    points_df = table(
        spark,
        "lat double, lon double",
        ({"lat": lat, "lon": lon} for lat, lon in points),
    )
    matches = rows(
        areas.find_points_in_boxes(table(spark, "areas", records), points_df),
        "area_id",
        "lat",
        "lon",
    )
    assert [(row["area_id"], row["lat"], row["lon"]) for row in matches] == [
        (area_id, lat, lon)
        for area_id, box in enumerate(boxes)
        for lat, lon in sorted(points)
        if None not in box and box[0] <= lat <= box[1] and box[2] <= lon <= box[3]
    ]


def test_polygons_use_even_odd_rule_and_include_boundary_points(spark, as_if_large):
    concave_polygon = [(0, 0), (0, 4), (4, 4), (1, 2), (4, 0)]
    concave_cell_count = 5 + 5 + 4 + 2 + 2
    polygon_cases = {
        "notched": (concave_polygon, concave_cell_count),
        "reversed and closed": (
            [concave_polygon[0], *concave_polygon[::-1]],
            concave_cell_count,
        ),
        "with broken vertices": (
            [None, *concave_polygon, (NAN, 1), (1, INF), (None, 2)],
            concave_cell_count,
        ),
        "wound twice": ([(0, 0), (0, 4), (4, 4), (4, 0)] * 2, 16),
        "flat": ([(0, 0), (2, 2), (4, 4)], 5),
        "just off a cell": ([(1e-10, 0), (0.5, 0), (0.5, 0.5)], 1),
        "between cells": ([(1e-8, 0), (0.5, 0), (0.5, 0.5)], 0),
        "too short": ([(0, 0), (4, 4), None], None),
    }
    records = [
        {
            "area_id": area_id,
            "start_date": DAY,
            "end_date": DAY if area_id else None,
            "boundary": [v and {"lat": v[0], "lon": v[1]} for v in vertices],
        }
        for area_id, (vertices, _) in enumerate(polygon_cases.values())
    ]
    grid = [
        make_grid_cell(DAY + timedelta(n), lat, lon, t2m=lat + 100.0 * n, ws10m=NAN)
        for lat in range(5)
        for lon in range(5)
        for n in (0, 1)
    ]
    means = rows(
        areas.compute_polygon_means(
            table(spark, "areas", records), table(spark, "grid_daily", grid)
        ),
        "area_id",
    )
    assert [row["n_cells"] for row in means] == [
        count for _, count in polygon_cases.values() if count is not None
    ]
    assert (
        means[0]["avg_temperature"],
        means[4]["avg_temperature"],
        means[4]["avg_wind"],
    ) == (None, 2, None)


def test_leap_day_is_counted_only_for_requests_spanning_one(spark):
    days = [
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2023, 3, 1),
        date(2024, 3, 1),
        date(2023, 12, 31),
    ]
    expected_day_counts = {
        ("2026-02-28", "2026-03-01"): 3,
        ("2028-02-28T23:00:00", "2028-03-01"): 4,
        ("2025-01-01", "2027-12-31"): 4,
        ("2096-03-01", "9999-12-31"): 5,
        ("2026-01-01T05:00:00+08:00", "2026-01-02"): 1,
        ("2026-07-01", "2026-07-02"): 0,
    }
    requests = [
        make_request(i, (0.5, 0.5), start_time=start, end_time=end)
        for i, (start, end) in enumerate(expected_day_counts)
    ]
    validated_df = validate_requests(
        table(spark, "activity_requests", [*requests, make_request(99, (40.0, 0.0))])
    )
    probabilities = rows(
        climate.compute_request_hazard_probabilities(
            validated_df,
            table(spark, "grid_daily", [make_grid_cell(day, t2m=30.0) for day in days]),
        ),
        "request_id",
    )
    assert [row["n_days"] for row in probabilities] == list(
        expected_day_counts.values()
    )
    assert [
        (row["p_hot"], row["p_wet"]) for row in (probabilities[0], probabilities[-1])
    ] == [(1, None), (None, None)]


def test_heat_wave_ends_at_missing_date_and_year_boundary(spark):
    hot_days = {
        date(2023, 12, 30),
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 2),
        date(2024, 1, 4),
    }
    days = (date(2023, 12, 1) + timedelta(n) for n in range(62))
    grid = [
        make_grid_cell(
            day,
            t2m=NAN if day == date(2024, 1, 3) else 40.0 if day in hot_days else 20.0,
        )
        for day in days
    ]
    stats_by_year = collect_by_key(
        climate.compute_extreme_heat_stats(table(spark, "grid_daily", grid)), "year"
    )
    actual = {
        year: (row["extreme_days"], row["longest_run"])
        for year, row in stats_by_year.items()
    }
    assert actual == {2023: (2, 2), 2024: (3, 2)}
