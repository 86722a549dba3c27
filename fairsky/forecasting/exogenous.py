"""Per-point temperature models that use the other weather parameters as exogenous features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsky.forecasting.least_squares import fit_linear_models, linear_prediction
from fairsky.functions.times import hour_start
from fairsky.operators.partitioning import spread
from fairsky.parameters import POINT_COLUMNS

MODEL_PARAMETERS = ("temperature", "wind", "humidity", "solar_radiation", "cloud_cover")
MIN_COMPLETE_HOURS = 168

# Sample weights decay to 1/4 this many hours before the training cutoff, so the fitted level tracks the season.
_MEMORY_HOURS = 21 * 24

_FEATURES = (
    "wind / 10",
    "humidity / 20",
    "solar_radiation / 500",
    "cloud_cover / 50",
    "cos(pmod(hour, 24) * pi() / 12)",
    "sin(pmod(hour, 24) * pi() / 12)",
    "cos(pmod(hour, 24) * pi() / 6)",
    "sin(pmod(hour, 24) * pi() / 6)",
)


def train_temperature_models(panel: DataFrame, before_hour: int) -> DataFrame:
    """Fit a model per point on complete rows before epoch hour `before_hour`, dropping points with too few rows."""
    history = spread(
        _filter_complete_hours(panel).filter(F.col("hour") < before_hour),
        *POINT_COLUMNS,
    )
    recency_weight = f"pow(1 + ({before_hour} - hour) / {_MEMORY_HOURS}, -2)"
    models = fit_linear_models(
        history,
        POINT_COLUMNS,
        _FEATURES,
        "temperature",
        weight=recency_weight,
        penalty=1e-3,
    )
    return models.filter(F.col("n_rows") >= MIN_COMPLETE_HOURS)


def predict_temperature(panel: DataFrame, models: DataFrame) -> DataFrame:
    """Return the `actual` and `predicted` temperature for every complete hour at each point that has a model."""
    return (
        _filter_complete_hours(panel)
        .join(models, list(POINT_COLUMNS))
        .select(
            *POINT_COLUMNS,
            hour_start("hour").alias("ts"),
            F.col("temperature").alias("actual"),
            linear_prediction(_FEATURES).alias("predicted"),
        )
    )


def _filter_complete_hours(panel: DataFrame) -> DataFrame:
    return panel.select(*POINT_COLUMNS, "hour", *MODEL_PARAMETERS).dropna()
