"""Per-series fits that cannot be expressed as aggregations: an ARIMA(0,1,1) grid search and two-way least squares."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsky.forecasting.per_series import map_series
from fairsky.forecasting.profiles import HOURS_PER_DAY, MIN_OBSERVATIONS
from fairsky.functions.values import snap_to_zero

MAX_THETA = 0.99

# Search grid for theta. It is densest near +/-1, where the sum of squared errors changes fastest.
_THETAS = np.tanh(np.arctanh(MAX_THETA) * np.linspace(-1, 1, 801)).clip(
    -MAX_THETA, MAX_THETA
)

# Powers of -theta, factored into 64 blocks of 64. Higher powers are negligible at double precision.
_POWER_BLOCK_SIZE = 64
_THETA_POWERS = (-_THETAS[:, None]) ** np.arange(_POWER_BLOCK_SIZE)
_THETA_BLOCK_POWERS = _THETA_POWERS**_POWER_BLOCK_SIZE


def fit_moving_average_models(panel: DataFrame) -> DataFrame:
    """Fit an ARIMA(0,1,1) model per series, selecting the `theta` that minimises the sum of squared errors `sse`."""
    fits = map_series(panel, _fit_theta, "theta double, sse double", MIN_OBSERVATIONS)
    return fits.withColumn("sse", snap_to_zero(F.col("sse")))


def fit_hourly_effects(panel: DataFrame) -> DataFrame:
    """Fit hour-of-day effects per series, jointly with a fixed effect for each date."""
    schema = "n_days bigint, hour_effects array<double>, remainder_rms double"
    fits = map_series(panel, _fit_effects, schema, MIN_OBSERVATIONS)
    return fits.withColumn("remainder_rms", snap_to_zero(F.col("remainder_rms"), 1e-6))


def _fit_theta(_: np.ndarray, values: np.ndarray) -> dict:
    """Find the theta with the lowest SSE, evaluating all candidates at once without running the error recursion.

    The errors are a geometric filter of the first differences, so their infinite sum of squares can be computed from
    the lag products of the differences. The tail beyond the last observation is derived from the last error and subtracted.
    """

    def evaluate_power_series(coefficients: np.ndarray) -> np.ndarray:
        blocks = np.pad(
            coefficients, (0, -len(coefficients) % _POWER_BLOCK_SIZE)
        ).reshape(-1, _POWER_BLOCK_SIZE)[:_POWER_BLOCK_SIZE]
        return (_THETA_POWERS @ blocks.T * _THETA_BLOCK_POWERS[:, : len(blocks)]).sum(
            axis=1
        )

    diffs = np.diff(values)
    spectrum = np.fft.rfft(diffs, 1 << (2 * len(diffs)).bit_length())
    lag_products = np.fft.irfft(abs(spectrum) ** 2)[: len(diffs)]
    tail_correction = (_THETAS * evaluate_power_series(diffs[::-1])) ** 2
    sse = (
        2 * evaluate_power_series(lag_products) - lag_products[0] - tail_correction
    ) / (1 - _THETAS**2)
    return {"theta": _THETAS[sse.argmin()], "sse": sse.min()}


def _fit_effects(hours: np.ndarray, values: np.ndarray) -> dict:
    """Fit two-way fixed effects by least squares. Demeaning by date removes the date effects, leaving 24 unknowns."""
    _, day_index, day_counts = np.unique(
        hours // HOURS_PER_DAY, return_inverse=True, return_counts=True
    )
    hour_of_day = hours % HOURS_PER_DAY

    def demean_by_day(x: np.ndarray) -> np.ndarray:
        return x - (np.bincount(day_index, x) / day_counts)[day_index]

    incidence = np.zeros((len(day_counts), HOURS_PER_DAY))
    incidence[day_index, hour_of_day] = 1
    normal_matrix = (
        np.diag(incidence.sum(axis=0)) - (incidence.T / day_counts) @ incidence
    )
    effects = np.linalg.lstsq(
        normal_matrix,
        np.bincount(hour_of_day, demean_by_day(values), HOURS_PER_DAY),
        rcond=1e-10,
    )[0]
    is_observed = incidence.any(axis=0)
    return {
        "n_days": len(day_counts),
        "hour_effects": np.where(
            is_observed, effects - effects[is_observed].mean(), None
        ).tolist(),
        "remainder_rms": np.sqrt(
            np.mean(demean_by_day(values - effects[hour_of_day]) ** 2)
        ),
    }
