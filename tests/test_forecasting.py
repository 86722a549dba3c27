"""Tests for forecasting models against brute-force references, simulated ground truth and held-out history."""

from collections import defaultdict

import numpy as np
import pytest

from fairsky.forecasting import (
    automatic,
    autoregression,
    backtest,
    regressor,
    series_fits,
)
from fairsky.forecasting.least_squares import fit_linear_models
from fairsky.operators.panel import unpivot_hourly_means, build_training_panel
from fairsky.operators.requests import validate_requests
from fairsky.queries import models as queries
from fairsky.queries.settings import HOLDOUT_START
from fairsky.sources.tables import read_table
from tests.building import timestamp_at_hour, collect_by_key, make_history, rows, table


def simulate_series(num_hours, ar=0.0, ma=0.0, seed=0):
    """Simulate a daily cycle plus an ARMA(1, 1) process with unit-variance shocks."""
    shocks = np.random.default_rng(seed).normal(size=num_hours + 1)
    state = [0.0]
    for t in range(1, num_hours + 1):
        state.append(ar * state[-1] + shocks[t] + ma * shocks[t - 1])
    return 20 + 5 * np.sin(np.arange(num_hours) * np.pi / 12) + state[1:]


def with_gaps(values, is_gap):
    return [None if is_gap(hour) else value for hour, value in enumerate(values)]


def make_hourly_panel(spark, *series):
    """Build an hourly panel from temperature series, using the index of each series as its latitude."""
    readings = [
        row
        for i, values in enumerate(series)
        for row in make_history(values, (float(i), 0.0))
    ]
    return build_training_panel(table(spark, "weather_data", readings))


EDGE_CASE_SERIES = [
    with_gaps(
        simulate_series(400, ar=0.8, ma=0.3),
        lambda hour: hour % 24 == 5 or 100 < hour < 170 or hour == 398,
    ),
    with_gaps(
        simulate_series(300, ar=0.5, seed=1),
        lambda hour: (hour % 24 < 12) == (hour // 24 % 2 == 0),
    ),
    list(simulate_series(48, seed=2)),
    list(simulate_series(500, ar=1.0, ma=0.7, seed=3)),
]
CONSTANT = [3.3] * 60
TOO_SHORT = list(simulate_series(47))


def get_observed_points(values):
    hours = np.array([hour for hour, value in enumerate(values) if value is not None])
    return hours, np.array([values[hour] for hour in hours])


def fit_autoregression_brute_force(values):
    hours, y = get_observed_points(values)
    n = len(y)
    hourly_means = defaultdict(
        y.mean,
        {
            hour_of_day: y[hours % 24 == hour_of_day].mean()
            for hour_of_day in set(hours % 24)
        },
    )
    residuals = {hour: value - hourly_means[hour % 24] for hour, value in zip(hours, y)}
    autocov = np.array(
        [
            sum(r * residuals.get(hour - lag, 0) for hour, r in residuals.items()) / n
            for lag in range(6)
        ]
    )
    fits = []
    for p in range(6):
        phi = np.linalg.solve(
            autocov[abs(np.arange(p)[:, None] - np.arange(p))], autocov[1 : p + 1]
        )
        sigma2 = autocov[0] - phi @ autocov[1 : p + 1]
        fits.append(
            (n * np.log(sigma2) + 2 * n * (p + 1) / (n - p - 2), list(phi), sigma2)
        )
    aicc, phi, sigma2 = min(fits)
    psi, forecasts = {0: 1.0}, []
    for step, hour in enumerate(range(hours[-1] + 1, hours[-1] + 337), start=1):
        residuals[hour] = sum(
            weight * residuals.get(hour - lag, 0)
            for lag, weight in enumerate(phi, start=1)
        )
        forecasts.append(
            (
                hourly_means[hour % 24] + residuals[hour],
                np.sqrt(sigma2 * sum(weight**2 for weight in psi.values())),
            )
        )
        psi[step] = sum(
            weight * psi.get(step - lag, 0) for lag, weight in enumerate(phi, start=1)
        )
    return [*phi, sigma2, aicc], forecasts


def test_ar_fits_and_forecasts_match_brute_force(spark):
    panel_df = make_hourly_panel(spark, *EDGE_CASE_SERIES, CONSTANT, TOO_SHORT)
    fits = rows(autoregression.select_ar_models(panel_df), "lat")
    forecasts = rows(
        autoregression.autoregressive_forecast(panel_df), "lat", "forecast_timestamp"
    )
    for fit, values in zip(fits, EDGE_CASE_SERIES, strict=True):
        expected_fit, expected_forecasts = fit_autoregression_brute_force(values)
        assert [*fit["phi"], fit["sigma2"], fit["aicc"]] == pytest.approx(
            expected_fit, rel=1e-9
        )
        actual_forecasts = [
            (row["forecast_value"], row["standard_error"])
            for row in forecasts
            if row["lat"] == fit["lat"]
        ]
        np.testing.assert_allclose(actual_forecasts, expected_forecasts, rtol=1e-9)


def test_fitted_moving_average_coefficient_minimizes_sse(spark):
    def compute_sse(values, thetas):
        error = sse = np.zeros_like(thetas)
        for diff in np.diff(get_observed_points(values)[1]):
            error = diff - thetas * error
            sse = sse + error**2
        return sse

    noise = np.random.default_rng(5).normal(size=5000)
    series = [
        *EDGE_CASE_SERIES,
        CONSTANT,
        list(noise),
        list(np.arange(99.0)),
        [0.0, 1.0] * 40,
        [0.0] * 70 + [900.0],
    ]
    fits = rows(
        series_fits.fit_moving_average_models(
            make_hourly_panel(spark, *series, TOO_SHORT)
        ),
        "lat",
    )
    for fit, values in zip(fits, series, strict=True):
        assert abs(fit["theta"]) <= 0.99
        assert fit["sse"] == pytest.approx(
            compute_sse(values, np.array(fit["theta"])), rel=1e-9
        )
        assert (
            fit["sse"]
            <= 1.0001 * compute_sse(values, np.linspace(-0.99, 0.99, 3961)).min()
        )


def test_hourly_effects_match_least_squares_solution(spark):
    noiseless_series = with_gaps(
        [900 + hour // 24 * 7.1 + hour % 24 * 30.3 for hour in range(200)],
        lambda hour: hour % 7 == 0,
    )
    series = [
        *EDGE_CASE_SERIES,
        CONSTANT,
        noiseless_series,
        with_gaps(simulate_series(1500), lambda hour: hour % 25),
    ]
    for fit, values in zip(
        rows(series_fits.fit_hourly_effects(make_hourly_panel(spark, *series)), "lat"),
        series,
        strict=True,
    ):
        hours, y = get_observed_points(values)
        design_matrix = np.hstack(
            [np.eye(24)[hours % 24], np.eye(hours[-1] // 24 + 1)[hours // 24]]
        )
        optimal_rms = np.sqrt(
            np.mean((y - design_matrix @ np.linalg.lstsq(design_matrix, y)[0]) ** 2)
        )
        assert fit["remainder_rms"] == (
            pytest.approx(optimal_rms) if optimal_rms > 1e-6 else 0
        )
        assert [effect is not None for effect in fit["hour_effects"]] == [
            hour_of_day in hours % 24 for hour_of_day in range(24)
        ]
        assert sum(filter(None, fit["hour_effects"])) == pytest.approx(0, abs=1e-9)
        day_indicators = design_matrix[:, 24:]
        deseasonalized = y - [fit["hour_effects"][hour % 24] for hour in hours]
        actual_rms = np.sqrt(
            np.mean(
                (
                    deseasonalized
                    - day_indicators
                    @ np.linalg.lstsq(day_indicators, deseasonalized)[0]
                )
                ** 2
            )
        )
        assert actual_rms == pytest.approx(optimal_rms, abs=1e-6)


def test_model_search_detects_seasonality_spikes_and_level_shifts(spark):
    hours = np.arange(2 * 8766 + 500)
    base_series = simulate_series(2000, ar=0.5)
    anomalous_series = (
        base_series + 40 * np.isin(hours[:2000], [0, 700]) + 8 * (hours[:2000] >= 1200)
    )
    weekly_series = simulate_series(2336, ar=0.5, seed=1) + 6 * (
        hours[:2336] // 24 % 7 >= 5
    )
    yearly_series = simulate_series(len(hours), ar=0.5, seed=2) + 10 * np.sin(
        hours * 2 * np.pi / 8766
    )
    trend_series = with_gaps(
        base_series + hours[:2000] / 100, lambda hour: 50 <= hour < 60
    )
    models_df = automatic.search_models(
        make_hourly_panel(
            spark,
            base_series,
            anomalous_series,
            weekly_series[:2000],
            yearly_series,
            trend_series,
            CONSTANT,
            [1.0],
        )
    )
    models = rows(models_df, "lat")
    expected_periods = [
        ["daily"],
        ["daily"],
        ["daily", "weekly"],
        ["daily", "yearly"],
        ["daily"],
        [],
        [],
    ]
    assert [model["seasonal_periods"] for model in models] == expected_periods
    assert [model["n_spikes"] for model in models] == [0, 2, 0, 0, 0, 0, 0]
    assert [model["step_ts"] for model in models] == [
        None,
        timestamp_at_hour(1200),
        None,
        None,
        None,
        None,
        None,
    ]
    assert (models[1]["step_size"], models[1]["variance"]) == pytest.approx(
        (8, 1), abs=0.3
    )
    assert models[4]["n_missing_hours"] == 10

    forecasts = rows(
        automatic.forecast(models_df.filter("lat = 2")), "forecast_timestamp"
    )
    assert (
        np.mean(
            abs(weekly_series[2000:] - [row["forecast_value"] for row in forecasts])
        )
        < 1.2
    )


@pytest.mark.parametrize(("per_point", "hours"), [(False, [5, 5]), (True, [2, 5])])
def test_future_frame_starts_after_global_or_per_point_latest_hour(
    spark, per_point, hours
):
    weather_df = table(
        spark,
        "weather_data",
        make_history([1.0] * 2, (0.0, 0.0)) + make_history([1.0] * 5, (1.0, 0.0)),
    )
    future_rows = rows(regressor.build_future_frame(weather_df, 1, per_point), "lat")
    assert [row["forecast_timestamp"] for row in future_rows] == [
        timestamp_at_hour(hour) for hour in hours
    ]


def test_grouped_least_squares_matches_numpy(spark):
    data = np.random.default_rng(4).uniform(0.1, 2, size=(60, 4))
    records = [{"key": i % 2, **dict(zip("abwy", row))} for i, row in enumerate(data)]
    df = table(spark, "key int, a double, b double, w double, y double", records)
    for key, model in collect_by_key(
        fit_linear_models(df, ["key"], ["a", "a * b"], "y", "w", penalty=0), "key"
    ).items():
        a, b, w, y = data[key::2].T
        expected = np.linalg.lstsq(
            np.column_stack([np.ones(30), a, a * b]) * np.sqrt(w)[:, None],
            y * np.sqrt(w),
        )[0]
        assert model["coefficients"] == pytest.approx(expected)


def test_regressors_outperform_baseline_on_held_out_history(spark, small_data):
    backtest_df = backtest.backtest_regressors(
        read_table(spark, small_data, "weather_data"), HOLDOUT_START
    )
    metrics = collect_by_key(backtest.compute_error_metrics(backtest_df), "parameter")
    for parameter in ("temperature", "solar_radiation"):
        assert metrics[parameter]["mae"] <= 0.8 * metrics[parameter]["baseline_mae"]


def test_regressor_forecasts_every_valid_request_within_horizon(spark, tiny_data):
    weather_df = read_table(spark, tiny_data, "weather_data")
    min_temp, max_temp = (
        build_training_panel(weather_df)
        .selectExpr("min(temperature)", "max(temperature)")
        .first()
    )
    origin_hour = regressor.get_latest_hour(weather_df)
    predictions = rows(queries.regressor_request_forecast(spark, tiny_data))
    assert (
        np.mean(
            [
                2 * min_temp - max_temp
                <= row["temperature_c"]
                <= 2 * max_temp - min_temp
                for row in predictions
            ]
        )
        >= 0.99
    )
    valid_requests = rows(
        validate_requests(read_table(spark, tiny_data, "activity_requests")).filter(
            "valid"
        )
    )
    assert sorted(
        (row["request_id"], row["forecast_timestamp"].timestamp())
        for row in predictions
    ) == sorted(
        (request["request_id"], hour * 3600)
        for request in valid_requests
        for hour in range(origin_hour + 1, origin_hour + 337)
        if request["start_ts"].timestamp()
        <= hour * 3600
        <= request["end_ts"].timestamp()
    )
    distinct_predictions = {
        (
            row["latitude"],
            row["longitude"],
            row["forecast_timestamp"],
            row["temperature_c"],
        )
        for row in predictions
    }
    assert len(distinct_predictions) == len(
        {prediction[:3] for prediction in distinct_predictions}
    )
