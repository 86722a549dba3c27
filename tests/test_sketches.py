"""Test that approximate aggregates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from fairsky.operators import history
from fairsky.parameters import PARAMETERS
from fairsky.sources.tables import read_table
from tests.building import INF, collect_by_key, rows, table


@pytest.fixture(scope="module")
def weather(spark, small_data):
    return read_table(spark, small_data, "weather_data").repartition(8)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(weather):
    series = defaultdict(list)
    for row in rows(weather):
        for parameter in PARAMETERS:
            if row[parameter.column] is not None and -900 < row[parameter.column] < INF:
                series[row["lat"], row["lon"], parameter.name].append(
                    row[parameter.column]
                )
    estimates = collect_by_key(
        history.estimate_reading_percentiles(weather), "lat", "lon", "parameter"
    )
    assert estimates.keys() == series.keys()
    for key, row in estimates.items():
        readings = sorted(series[key])
        assert row["n_readings"] == len(readings)
        for column, quantile in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            min_rank = bisect_left(readings, row[column]) + 1
            max_rank = bisect_right(readings, row[column])
            tolerance = 0.01 * len(readings) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(readings)
                <= max_rank + tolerance
            )


def test_approx_coverage_is_close_to_exact_counts(weather):
    point_hours_by_period = defaultdict(list)
    for row in rows(weather):
        for period in ("all", row["ts"].strftime("%Y-%m")):
            point_hours_by_period[period].append(
                (row["lat"], row["lon"], row["ts"].timestamp() // 3600)
            )
    estimates = collect_by_key(history.estimate_panel_coverage(weather), "period")
    assert estimates.keys() == point_hours_by_period.keys()
    for period, point_hours in point_hours_by_period.items():
        assert estimates[period]["row_count"] == len(point_hours)
        assert estimates[period]["approx_point_hours"] == pytest.approx(
            len(set(point_hours)), rel=0.05, abs=2
        )
        assert estimates[period]["approx_points"] == pytest.approx(
            len({key[:2] for key in point_hours}), rel=0.05, abs=2
        )


def test_empty_history_returns_only_zero_total_row(spark):
    assert rows(history.estimate_panel_coverage(table(spark, "weather_data", []))) == [
        {"period": "all", "row_count": 0, "approx_points": 0, "approx_point_hours": 0}
    ]
