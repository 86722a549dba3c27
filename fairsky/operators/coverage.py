"""Forecast coverage within a radius of each target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairsky.functions.times import epoch_hour
from fairsky.operators.forecast_table import filter_valid_forecasts
from fairsky.operators.interpolation import SEARCH_RADIUS_KM
from fairsky.operators.layers import (
    BITS_PER_HOUR,
    LAYER_HOURS,
    TARGET_COLUMNS,
    ForecastPeriods,
    aggregate_site_layers,
)
from fairsky.operators.neighbours import CELL_CAPACITY, SiteIndex
from fairsky.operators.partitioning import lookup_join
from fairsky.parameters import POINT_COLUMNS
from fairsky.session import checkpointed

# An epoch hour earlier than any representable timestamp; unlike null, it can be used as a join key.
_NO_HOUR_SENTINEL = -(2**40)

_HOURLY_COUNT_COLUMNS = [f"rows_{offset}" for offset in range(LAYER_HOURS)]


def compute_radius_coverage(
    targets: DataFrame,
    forecasts: DataFrame,
    keys: Sequence[str],
    radius_km: float = SEARCH_RADIUS_KM,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Count the valid forecast rows and points within each target's radius and time range, with min and max distances.

    Targets with identical queries are deduplicated before the search. A point is counted only in the first layer
    where it has a row in range, so the distinct point count is additive and can be pre-aggregated per cell.
    """
    index = SiteIndex(_count_rows_by_site_layer(forecasts), cell_capacity)
    targets = checkpointed(targets.select(*keys, *TARGET_COLUMNS))
    query_layers = ForecastPeriods.of(index.sites).target_layers(
        checkpointed(targets.select(*TARGET_COLUMNS).distinct())
    )
    in_range_count_sql = " + ".join(
        f"bit_get(wanted, {hour * BITS_PER_HOUR}) * {column}"
        for hour, column in enumerate(_HOURLY_COUNT_COLUMNS)
    )
    coverage = (
        index.within(
            query_layers,
            TARGET_COLUMNS,
            radius_km,
            ["previous_hour"],
            ["points", *_HOURLY_COUNT_COLUMNS],
        )
        .groupBy(*TARGET_COLUMNS)
        .agg(
            F.expr(f"sum({in_range_count_sql}) AS n_records"),
            F.expr("sum(if(previous_hour < first_hour, points, 0)) AS n_points"),
            F.expr("min(distance_km) AS nearest_km"),
            F.expr("max(distance_km) AS furthest_km"),
        )
    )
    target_coverage = lookup_join(
        targets, checkpointed(coverage), TARGET_COLUMNS, keys, "left"
    )
    return target_coverage.drop(*TARGET_COLUMNS).fillna(0, ["n_records", "n_points"])


def _count_rows_by_site_layer(forecasts: DataFrame) -> DataFrame:
    """Count valid rows by hour for each point and layer, and add the last hour with valid data before the layer."""
    valid_forecasts = filter_valid_forecasts(forecasts).withColumn(
        "hour", epoch_hour("forecast_timestamp")
    )
    hourly_counts = [
        F.count_if(F.pmod("hour", LAYER_HOURS) == hour).alias(name)
        for hour, name in enumerate(_HOURLY_COUNT_COLUMNS)
    ]
    layers = aggregate_site_layers(
        valid_forecasts, "1", F.max("hour").alias("latest_hour"), *hourly_counts
    )
    previous_hour = F.lag("latest_hour", default=_NO_HOUR_SENTINEL).over(
        Window.partitionBy(*POINT_COLUMNS).orderBy("layer")
    )
    return layers.withColumns({"previous_hour": previous_hour, "points": F.expr("1L")})
