"""One global regression model per parameter, using only coordinates and calendar features.

The models can predict at any location, even without a nearby station, but provide no prediction intervals. They are
linear in features that encode solar geometry and seasonality, which a generic model would have to learn from raw inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsky.forecasting.least_squares import fit_linear_models, linear_prediction
from fairsky.forecasting.profiles import clip_prediction
from fairsky.functions.times import epoch_hour, hour_date, hour_start
from fairsky.functions.wide import (
    per_parameter_exprs,
    unpivot_parameters,
    get_parameter_columns,
)
from fairsky.operators.partitioning import spread
from fairsky.parameters import HORIZON_HOURS, POINT_COLUMNS

_BASE_FEATURES = {
    "polar": "abs(lat) / 90",
    "hemisphere": "greatest(least(lat / 10, 1), -1)",
    "season": "(week * 7 + 14) * 2 * pi() / 365.25D",
    "solar_time": "radians(hour_of_day * 15 + lon - 180)",
}

# `season` is 0 at the December solstice and `solar_time` is 0 at local noon; 0.409 is Earth's axial tilt in radians.
_FEATURES = {
    "poleward": "polar",
    "poleward_squared": "polar * polar",
    "north": "lat / 90",
    "winter": "hemisphere * cos(season)",
    "spring": "hemisphere * sin(season)",
    "polar_winter": "lat / 90 * cos(season)",
    "polar_spring": "lat / 90 * sin(season)",
    "noon": "cos(solar_time)",
    "afternoon": "sin(solar_time)",
    "daytime": "greatest(cos(solar_time), 0)",
    "sun_height": (
        "greatest(cos(radians(lat)) * cos(0.409D * cos(season)) * cos(solar_time)"
        " - sin(radians(lat)) * sin(0.409D * cos(season)), 0)"
    ),
}


def calendar_features(hour_expr: str) -> dict[str, Column]:
    """Build calendar feature columns from an epoch hour. Day of week ranges from 1 (Sunday) to 7."""
    date_col = hour_date(hour_expr)
    return {
        "ts_unix": F.expr(f"{hour_expr} * 3600L"),
        "hour_of_day": F.expr(f"int(pmod({hour_expr}, 24))"),
        "day_of_week": F.dayofweek(date_col),
        "day_of_year": F.dayofyear(date_col),
        "month": F.month(date_col),
    }


def get_latest_hour(weather: DataFrame) -> int | None:
    """Return the table's latest epoch hour, used as the forecast origin for all points."""
    return weather.agg(F.max("ts").alias("ts")).select(epoch_hour("ts")).first()[0]


def build_future_frame(
    weather: DataFrame, horizon: int = HORIZON_HOURS, per_point: bool = False
) -> DataFrame:
    """Build calendar features for every point and each of the `horizon` hours after the table's latest hour.

    With `per_point`, each point uses its own latest hour as the forecast origin, even if it stopped reporting early.
    """
    points = weather.groupBy(*POINT_COLUMNS).agg(F.max("ts").alias("ts"))
    origin = (
        epoch_hour("ts") if per_point else points.agg(F.max(epoch_hour("ts"))).scalar()
    )
    return (
        spread(points.select(*POINT_COLUMNS, origin.alias("origin")))
        .withColumn("hour_offset", F.expr(f"explode(sequence(1, {horizon}))"))
        .withColumn("hour", F.expr("origin + hour_offset"))
        .select(
            *POINT_COLUMNS,
            hour_start("hour").alias("forecast_timestamp"),
            "hour_offset",
            "hour",
        )
        .withColumns(calendar_features("hour"))
        .drop("hour")
    )


def train_regressors(panel: DataFrame) -> DataFrame:
    """Train one model for each parameter that has values in the hourly panel.

    Features are constant for a given point, week and hour of day, so each such group is pre-aggregated into one
    weighted row. This gives the same fit from at most 1,272 rows per point, regardless of history length.
    """
    parameter_columns = get_parameter_columns(panel)
    aggregated_df = (
        panel.withColumns(calendar_features("hour"))
        .groupBy(*POINT_COLUMNS, _week_index().alias("week"), "hour_of_day")
        .agg(
            *per_parameter_exprs(
                "avg({p}) AS {p}", "count({p}) AS {p}_hours", names=parameter_columns
            )
        )
    )
    training_df = _with_features(aggregated_df).select(
        *_FEATURES,
        unpivot_parameters(parameter_columns, value="{p}", hours="{p}_hours"),
    )
    return fit_linear_models(
        training_df.filter("hours > 0"),
        ["parameter"],
        list(_FEATURES),
        "value",
        weight="hours",
    )


def predict_all(inputs: DataFrame, models: DataFrame) -> DataFrame:
    """Apply every model to each row of coordinates and calendar features.

    Return one row per input row and model, adding `parameter` and `forecast_value`.
    """
    model_map = _models_by_parameter(models)
    features_df = _with_features(inputs.withColumn("week", _week_index()))
    scoring_df = features_df.select(
        "*", F.explode(model_map).alias("parameter", "model")
    )
    return _with_prediction(scoring_df).select(
        *inputs.columns, "parameter", "forecast_value"
    )


def predict(inputs: DataFrame, models: DataFrame) -> DataFrame:
    """Add `forecast_value` using the model for each row's `parameter`. Rows without a model are dropped."""
    features_df = _with_features(inputs.withColumn("week", _week_index()))
    scoring_df = features_df.withColumn(
        "model", F.try_element_at(_models_by_parameter(models), "parameter")
    ).filter("model IS NOT NULL")
    return _with_prediction(scoring_df).select(*inputs.columns, "forecast_value")


def predict_for_targets(
    targets: DataFrame,
    models: DataFrame,
    origin: int | None,
    horizon: int = HORIZON_HOURS,
) -> DataFrame:
    """Predict at each interpolation target's coordinates, for its requested hours within the horizon after `origin`."""
    origin_hour = F.lit(origin).cast("bigint")
    first_hour = F.greatest("first_hour", origin_hour + 1)
    last_hour = F.least("last_hour", origin_hour + horizon)
    target_hours = targets.withColumn(
        "hour",
        F.explode(
            F.when(
                origin_hour.isNotNull() & (first_hour <= last_hour),
                F.sequence(first_hour, last_hour),
            )
        ),
    )
    inputs = target_hours.withColumns(
        {"forecast_timestamp": hour_start("hour"), **calendar_features("hour")}
    )
    return predict_all(inputs, models)


def _week_index() -> Column:
    return F.expr("(day_of_year - 1) div 7")


def _with_features(df: DataFrame) -> DataFrame:
    for feature_exprs in (_BASE_FEATURES, _FEATURES):
        df = df.withColumns({name: F.expr(sql) for name, sql in feature_exprs.items()})
    return df


def _models_by_parameter(models: DataFrame) -> Column:
    """Return a parameter-to-model map (at most six entries) as a scalar subquery available to every task."""
    entries = F.expr("collect_list(struct(parameter, struct(coefficients, mean)))")
    return models.agg(F.map_from_entries(entries)).scalar()


def _with_prediction(df: DataFrame) -> DataFrame:
    prediction = clip_prediction(linear_prediction(list(_FEATURES)))
    return df.select("*", "model.*").withColumn("forecast_value", prediction)
