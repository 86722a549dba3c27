"""Automatic model selection: detect seasonality, clean the series, then search seasonal ARIMA orders.

`arima.train_models` assumes daily seasonality and uses the raw values. This module also detects weekly and
yearly seasonality, replaces spikes and dips, and corrects a level shift, such as one caused by moving a sensor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from fairsky.forecasting import arima
from fairsky.forecasting.moments import Cleaning
from fairsky.forecasting.profiles import HOURS_PER_DAY
from fairsky.functions.times import hour_start
from fairsky.functions.values import FLOAT_TOLERANCE
from fairsky.parameters import CONFIDENCE_LEVEL, HORIZON_HOURS


@dataclass(frozen=True)
class SeasonalPeriod:
    """A seasonal period of length `hours`, split into `parts` segments with separate hour-of-day means.

    This lets the daily profile vary through the year, as it does for solar radiation.
    """

    name: str
    hours: int
    parts: int

    @property
    def phase_sql(self) -> str:
        return f"int(pmod(hour, {self.hours}) * {self.parts} div {self.hours} * {HOURS_PER_DAY} + pmod(hour, {HOURS_PER_DAY}))"

    def phases(self, hours: np.ndarray) -> np.ndarray:
        return (
            hours % self.hours * self.parts // self.hours * HOURS_PER_DAY
            + hours % HOURS_PER_DAY
        )

    def effect_sql(self) -> str:
        return f"coalesce(get({self.name}_effects, {self.phase_sql}), 0)"


DAILY = SeasonalPeriod("daily", 24, 1)
WEEKLY = SeasonalPeriod("weekly", 168, 7)
YEARLY = SeasonalPeriod("yearly", 8766, 24)
SEASONAL_PERIODS = (DAILY, WEEKLY, YEARLY)

# A period is detected if the series spans it twice and it explains this multiple of the variance expected by chance.
SEASONALITY_THRESHOLD = 4

# A spike is more than this many standard deviations above or below both of its neighbours.
SPIKE_THRESHOLD_DEVIATIONS = 6

# Minimum fraction of the deseasonalised variance that a level shift must explain.
LEVEL_SHIFT_THRESHOLD = 0.5

_SEASONALITY_FIELDS = ", ".join(
    f"{period.name}_strength double, {period.name}_effects array<double>"
    for period in SEASONAL_PERIODS
)
_CLEANING_FIELDS = (
    "n_missing_hours bigint, n_spikes bigint, step_hour bigint, step_size double"
)


def search_models(panel: DataFrame, max_order: int = arima.MAX_ORDER) -> DataFrame:
    """Return one model row per series, with its `seasonal_periods`, cleaning statistics and best seasonal order."""
    cleaning = Cleaning(
        _clean_series,
        f"{_SEASONALITY_FIELDS}, seasonal_periods array<string>, {_CLEANING_FIELDS}",
    )
    models = arima.train_models(
        panel, max_order=max_order, seasonal=True, cleaning=cleaning
    )
    return models.withColumn("step_hour", hour_start("step_hour")).withColumnRenamed(
        "step_hour", "step_ts"
    )


def forecast(
    models: DataFrame,
    horizon: int = HORIZON_HOURS,
    confidence_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast from the output of `search_models`, adding back the detected seasonal effects."""
    seasonality_sql = " + ".join(period.effect_sql() for period in SEASONAL_PERIODS)
    return arima.forecast(models, horizon, confidence_level, seasonality_sql).select(
        *arima.FORECAST_COLUMNS
    )


def _clean_series(hours: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, dict]:
    """Remove seasonality, spikes and a level shift. Runs in the same task that summarises the series."""
    seasonality = _detect_seasonality(hours, values)
    values, n_spikes = _replace_spikes(_remove_seasonality(hours, values, seasonality))
    values, level_shift = _remove_level_shift(hours, values)
    return values, seasonality | level_shift | {
        "n_missing_hours": hours[-1] - hours[0] + 1 - len(hours),
        "n_spikes": n_spikes,
    }


def _detect_seasonality(hours: np.ndarray, values: np.ndarray) -> dict:
    """Return the detected `seasonal_periods`, their effects, and the strength of every candidate period.

    The baseline is the series mean for the daily period and the daily profile for longer periods. Strength is
    the fraction of the variance around that baseline that the period explains.
    """
    seasonality = {"seasonal_periods": []}
    deviations = values - values.mean()
    n_baseline_means = 1
    for period in SEASONAL_PERIODS:
        phases = period.phases(hours)
        counts = np.bincount(phases)
        effects = np.bincount(phases, deviations) / np.maximum(counts, 1)
        total_variance = np.mean(deviations**2)
        strength = (
            counts @ effects**2 / len(values) / total_variance
            if total_variance > FLOAT_TOLERANCE
            else 0.0
        )
        chance_strength = (np.count_nonzero(counts) - n_baseline_means) / len(values)
        spans_two_periods = hours[-1] - hours[0] + 1 >= 2 * (
            period.hours - period.hours % HOURS_PER_DAY
        )
        seasonality[f"{period.name}_strength"] = strength
        if spans_two_periods and strength > min(
            SEASONALITY_THRESHOLD * chance_strength, 0.9
        ):
            seasonality["seasonal_periods"].append(period.name)
            seasonality[f"{period.name}_effects"] = effects
        if period.hours == HOURS_PER_DAY:
            deviations = deviations - effects[phases]
            n_baseline_means = np.count_nonzero(counts)
    return seasonality


def _remove_seasonality(
    hours: np.ndarray, values: np.ndarray, seasonality: dict
) -> np.ndarray:
    """Subtract the detected seasonal effects from the values."""
    for period in SEASONAL_PERIODS:
        if period.name in seasonality["seasonal_periods"]:
            values = (
                values - seasonality[f"{period.name}_effects"][period.phases(hours)]
            )
    return values


def _replace_spikes(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Replace each spike with the neighbour closest in value, and return the values and the spike count.

    The series is padded with its mean so that the first and last values also have two neighbours.
    """
    padded = np.concatenate([[values.mean()], values, [values.mean()]])
    prev_values, next_values = padded[:-2], padded[2:]
    median = values.clip(
        np.minimum(prev_values, next_values), np.maximum(prev_values, next_values)
    )
    is_spike = (
        abs(values - median)
        > SPIKE_THRESHOLD_DEVIATIONS * values.std() + FLOAT_TOLERANCE
    )
    return np.where(is_spike, median, values), is_spike.sum()


def _remove_level_shift(
    hours: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Align values before the strongest level shift with the later level, and report the shift's hour and size.

    A gradual trend also produces different means on either side of a split, so most of the difference must occur
    between two consecutive values to count as a level shift.
    """
    n = len(values)
    n_before = np.arange(HOURS_PER_DAY, len(values) - HOURS_PER_DAY + 1)
    n_pairs = n_before * (n - n_before)
    shifts = (values.mean() - values).cumsum()[n_before - 1] * n / n_pairs
    explained_variance = (shifts / n) ** 2 * n_pairs
    is_abrupt = (values[n_before] - values[n_before - 1]) * np.sign(shifts) > 0.5 * abs(
        shifts
    )
    candidates = np.flatnonzero(
        is_abrupt
        & (explained_variance > LEVEL_SHIFT_THRESHOLD * values.var() + FLOAT_TOLERANCE)
    )[::-1]
    if not len(candidates):
        return values, {}
    best_index = candidates[explained_variance[candidates].argmax()]
    shift_hour = hours[n_before[best_index]]
    shift = shifts[best_index]
    return values + shift * (hours < shift_hour), {
        "step_hour": shift_hour,
        "step_size": shift,
    }
