"""Hour-of-day profiles for each series, and the seasonal baseline forecast built from them."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsky.functions.times import hour_start
from fairsky.functions.values import snap_to_zero
from fairsky.functions.wide import (
    per_parameter_exprs,
    unpivot_parameters,
    get_parameter_columns,
)
from fairsky.operators.forecast_table import LOWER_BOUND_COLUMN, UPPER_BOUND_COLUMN
from fairsky.operators.partitioning import spread
from fairsky.parameters import (
    CONFIDENCE_LEVEL,
    HORIZON_HOURS,
    NON_NEGATIVE_PARAMETERS,
    POINT_COLUMNS,
    SERIES_KEY,
)

HOURS_PER_DAY = 24

# Two full days is the minimum needed to distinguish daily seasonality from noise.
MIN_OBSERVATIONS = 48


def profile_forecast(
    panel: DataFrame,
    horizon: int = HORIZON_HOURS,
    confidence_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast each series from its last observation using hour-of-day means, with a constant-width interval.

    Series with fewer than `MIN_OBSERVATIONS` values are dropped. Hours of day with no data use the series mean.
    """
    parameter_columns = get_parameter_columns(panel)
    profiles = (
        spread(panel.select(*POINT_COLUMNS, "hour", *parameter_columns), *POINT_COLUMNS)
        .groupBy(*POINT_COLUMNS, F.expr(f"int(pmod(hour, {HOURS_PER_DAY})) AS phase"))
        .agg(
            *per_parameter_exprs(
                "count({p}) AS {p}_n",
                "avg({p}) AS {p}_mean",
                "var_pop({p}) AS {p}_variance",
                "max(nvl2({p}, hour, NULL)) AS {p}_last",
                names=parameter_columns,
            )
        )
        .select(
            *POINT_COLUMNS,
            "phase",
            unpivot_parameters(
                parameter_columns,
                n="{p}_n",
                mean="{p}_mean",
                variance="{p}_variance",
                last="{p}_last",
            ),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("sum(n) AS n_hours"),
            F.expr("max(last) AS last_hour"),
            F.expr("try_divide(sum(n * mean), sum(n)) AS mean"),
            F.expr("sum(n * variance) AS residual_squares"),
            F.expr("map_from_entries(collect_list(struct(phase, mean))) AS hour_means"),
        )
        .filter(F.col("n_hours") >= MIN_OBSERVATIONS)
        .select(
            *SERIES_KEY,
            "last_hour",
            F.expr(
                f"transform(sequence(0, {HOURS_PER_DAY - 1}), phase -> coalesce(hour_means[phase], mean)) AS profile"
            ),
            snap_to_zero(F.expr("sqrt(residual_squares / (n_hours - 1))")).alias(
                "standard_error"
            ),
        )
    )
    return (
        spread(profiles)
        .withColumn(
            "hour", F.expr(f"explode(sequence(last_hour + 1, last_hour + {horizon}))")
        )
        .select(
            *SERIES_KEY,
            hour_start("hour").alias("forecast_timestamp"),
            hourly_profile_mean().alias("forecast_value"),
            "standard_error",
        )
        .transform(with_interval, confidence_level)
    )


def hourly_profile_mean() -> Column:
    """Look up the mean for a row's `hour` in its 24-element `profile`."""
    return F.expr(f"profile[int(pmod(hour, {HOURS_PER_DAY}))]")


def clip_prediction(prediction: Column) -> Column:
    """Clip a prediction at zero if the row's `parameter` cannot be negative and its training `mean` is non-negative."""
    should_clip = F.col("parameter").isin(*NON_NEGATIVE_PARAMETERS) & (
        F.col("mean") >= 0
    )
    return F.greatest(prediction, F.when(should_clip, 0.0))


def with_interval(forecasts: DataFrame, confidence_level: float) -> DataFrame:
    """Add the bounds of the normal prediction interval at the given confidence level."""
    if not 0 < confidence_level < 1:
        raise ValueError(
            f"the confidence level must lie between 0 and 1, not {confidence_level}"
        )
    margin = F.col("standard_error") * NormalDist().inv_cdf((1 + confidence_level) / 2)
    return forecasts.withColumns(
        {
            LOWER_BOUND_COLUMN: F.col("forecast_value") - margin,
            UPPER_BOUND_COLUMN: F.col("forecast_value") + margin,
        }
    )
