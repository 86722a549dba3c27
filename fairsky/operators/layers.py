"""Encode forecast hours and parameters as the layers and slots used by the neighbour search.

A layer is an eight-hour bucket with one slot (bit) per hour and parameter, so its 48 slots fit in one bitmask.

A *target* is a row with key columns, `lat`, `lon`, and `first_hour` and `last_hour` in hours since the Unix epoch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsky.parameters import PARAMETER_NAMES, POINT_COLUMNS

LAYER_HOURS = 8
BITS_PER_HOUR = len(PARAMETER_NAMES)
PARAMETER_BITS = {
    name: 1 << bit_index for bit_index, name in enumerate(PARAMETER_NAMES)
}
TARGET_COLUMNS = ("lat", "lon", "first_hour", "last_hour")


@dataclass(frozen=True)
class ForecastPeriods:
    """The first and last layer of each contiguous period in which any point has a forecast.

    Targets are clipped to these periods, so a multi-year request or a single stale forecast cannot inflate the
    row count.
    """

    spans: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, sites: DataFrame) -> ForecastPeriods:
        """Build the periods by collecting the distinct layers to the driver (at most 1,098 per year)."""
        layers = {row.layer for row in sites.select("layer").distinct().collect()}
        span_starts = sorted(layer for layer in layers if layer - 1 not in layers)
        span_ends = sorted(layer for layer in layers if layer + 1 not in layers)
        return cls(tuple(zip(span_starts, span_ends)) or ((0, -1),))

    def as_targets(self, points: DataFrame) -> DataFrame:
        """Convert points to targets that cover every forecast hour."""
        first_hour = self.spans[0][0] * LAYER_HOURS
        last_hour = (self.spans[-1][1] + 1) * LAYER_HOURS - 1
        return points.selectExpr(
            "*", f"{first_hour}L AS first_hour", f"{last_hour}L AS last_hour"
        )

    def target_layers(self, targets: DataFrame) -> DataFrame:
        """Explode each target to one row per `layer`, with a bitmask of its requested slots in `wanted`."""
        spans_sql = ", ".join(f"struct({start}L, {end}L)" for start, end in self.spans)
        first_layer = f"greatest(floor(first_hour / {LAYER_HOURS}), span_first)"
        last_layer = f"least(floor(last_hour / {LAYER_HOURS}), span_last)"
        start_offset = f"int(greatest(first_hour - layer * {LAYER_HOURS}, 0))"
        end_offset = f"int(least(last_hour + 1 - layer * {LAYER_HOURS}, {LAYER_HOURS}))"
        requested_mask_sql = f"shiftleft(1L, {end_offset} * {BITS_PER_HOUR}) - shiftleft(1L, {start_offset} * {BITS_PER_HOUR})"
        return (
            targets.selectExpr(
                "*", f"inline(array({spans_sql})) AS (span_first, span_last)"
            )
            .filter(f"first_hour <= last_hour AND {first_layer} <= {last_layer}")
            .selectExpr(
                *targets.columns,
                f"explode(sequence({first_layer}, {last_layer})) AS layer",
            )
            .withColumn("wanted", F.expr(requested_mask_sql))
        )


def hour_to_layer(hour: Column) -> Column:
    """Return the layer that contains an epoch hour."""
    return F.floor(hour / LAYER_HOURS)


def aggregate_site_layers(
    hourly: DataFrame,
    presence_mask_sql: str,
    *extra_aggs: Column,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Aggregate hourly rows into a `slots` bitmask and any `extra_aggs` per point and `layer`.

    `presence_mask_sql` computes the bitmask of parameters present in one hourly row.
    """
    slots_agg = F.expr(
        f"bit_or(shiftleft(bigint({presence_mask_sql}), int(pmod(hour, {LAYER_HOURS})) * {BITS_PER_HOUR})) AS slots"
    )
    return hourly.groupBy(
        *carried, *POINT_COLUMNS, hour_to_layer(F.col("hour")).alias("layer")
    ).agg(slots_agg, *extra_aggs)


def explode_layers_to_hours(layers: DataFrame, *extra_mask_columns: str) -> DataFrame:
    """Explode each layer to one row per `hour` with any `slots` set, extracting that hour's bits from each mask."""
    hourly_masks = {
        column: F.expr(
            f"shiftright({column}, offset * {BITS_PER_HOUR}) & {(1 << BITS_PER_HOUR) - 1}"
        )
        for column in ("slots", *extra_mask_columns)
    }
    return (
        layers.selectExpr("*", f"explode(sequence(0, {LAYER_HOURS - 1})) AS offset")
        .withColumns(
            {"hour": F.expr(f"layer * {LAYER_HOURS} + offset"), **hourly_masks}
        )
        .filter("slots != 0")
        .drop("layer", "offset")
    )
