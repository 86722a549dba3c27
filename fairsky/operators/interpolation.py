"""Interpolate forecasts at any coordinate using inverse distance weighting (IDW) of the nearest forecast points.

Neighbours are selected per hour and parameter, since a point may have missing values. See `layers` for the
definition of a target and the bitmask encoding that keeps the row count low.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairsky.functions.geo import to_cartesian_km
from fairsky.functions.times import epoch_hour, hour_date, hour_start
from fairsky.functions.values import snap_to_zero
from fairsky.functions.wide import per_parameter_exprs, unpivot_parameters
from fairsky.operators import cells
from fairsky.operators.forecast_table import pivot_forecasts
from fairsky.operators.layers import (
    PARAMETER_BITS,
    TARGET_COLUMNS,
    ForecastPeriods,
    hour_to_layer,
    aggregate_site_layers,
    explode_layers_to_hours,
)
from fairsky.operators.neighbours import CELL_CAPACITY, SiteIndex
from fairsky.operators.partitioning import (
    DECOMPRESSION_FACTOR,
    batched_lookup_join,
    fits_broadcast,
    lookup_join,
    spread,
    repartition_by_hash,
)
from fairsky.parameters import PARAMETER_NAMES, POINT_COLUMNS
from fairsky.session import checkpointed, checkpoint_preserving_partitioning

SEARCH_RADIUS_KM = 300.0
NEIGHBOURS = 3
DISTANCE_POWER = 2

# A forecast point within this distance is an exact match, so its value is used without weighting.
EXACT_MATCH_KM = 0.01

# Deduplicate target locations when the ratio of distinct locations to targets is below this threshold.
_MAX_DISTINCT_RATIO = 0.75
_MARGIN_HOURS = 48
_DOUBLE_BYTES = 8
_SITE_LAYER_KEY = ["site_lat", "site_lon", "layer"]


class ForecastInterpolator:
    """A forecast table indexed for interpolation, reusable across target sets.

    `figures` lists additional columns to interpolate, such as the interval bounds. With `share_places`, targets
    are deduplicated by location and hour before interpolation. This adds a shuffle and does not affect the
    results.
    """

    def __init__(
        self,
        forecasts: DataFrame,
        figures: Sequence[str] = (),
        cell_capacity: int = CELL_CAPACITY,
        share_places: bool = False,
    ):
        self.figures = tuple(figures)
        self.share_places = share_places
        # Repartition once by site and layer, the join key that every interpolation uses.
        partitioned = repartition_by_hash(
            forecasts,
            *POINT_COLUMNS,
            hour_to_layer(epoch_hour("forecast_timestamp")),
            growth=DECOMPRESSION_FACTOR,
        )
        panel = pivot_forecasts(partitioned, figures=figures, carried=["key_hash"])
        presence_mask_sql = " + ".join(
            f"nvl2({name}, {bit}, 0)" for name, bit in PARAMETER_BITS.items()
        )
        # Store values and figures in separate maps, so queries that only read values can prune the figures.
        column_groups = {
            "values": PARAMETER_NAMES,
            "figures": panel.drop(
                "key_hash", *POINT_COLUMNS, "hour", *PARAMETER_NAMES
            ).columns,
        }
        self._parts = [part for part, columns in column_groups.items() if columns]
        hourly_map_aggs = (
            F.map_from_entries(
                F.collect_list(F.struct("hour", F.struct(*column_groups[part])))
            ).alias(part)
            for part in self._parts
        )
        self._layers = checkpoint_preserving_partitioning(
            aggregate_site_layers(
                panel, presence_mask_sql, *hourly_map_aggs, carried=["key_hash"]
            )
        )
        hourly = self._layers.selectExpr(
            *POINT_COLUMNS, *self._parts, "explode(map_keys(values)) AS hour"
        )
        self.panel = self._unpacked(hourly)
        self._index = SiteIndex(
            self._layers.drop("key_hash", *self._parts), cell_capacity
        )
        self.periods = ForecastPeriods.of(self._index.sites)
        self._panel_is_small = fits_broadcast(self.panel)

    @classmethod
    def around(
        cls,
        targets: DataFrame,
        forecasts: DataFrame,
        figures: Sequence[str] = (),
        radius_km: float = SEARCH_RADIUS_KM,
    ) -> ForecastInterpolator:
        """Build an interpolator over only the forecasts needed for these targets and same- or next-day alternatives."""
        stats_sql = (
            "min(first_hour)",
            "max(last_hour)",
            "count(*)",
            "approx_count_distinct(xxhash64(lat, lon))",
        )
        first_hour, last_hour, n_targets, n_places = (
            targets.selectExpr(*stats_sql).fillna(0).first()
        )
        candidates = filter_candidate_forecasts(
            forecasts,
            targets,
            radius_km,
            first_hour - _MARGIN_HOURS,
            last_hour + _MARGIN_HOURS,
        )
        return cls(
            candidates, figures, share_places=n_places < _MAX_DISTINCT_RATIO * n_targets
        )

    def interpolated_bytes(self, targets: DataFrame) -> int:
        """Estimate the size in bytes of the values and figures from `interpolate`, assuming none are missing."""
        (n_values,) = (
            self.periods.target_layers(targets)
            .selectExpr("coalesce(sum(bit_count(wanted)), 0)")
            .first()
        )
        return n_values * (1 + len(self.figures)) * _DOUBLE_BYTES

    def interpolate(
        self,
        targets: DataFrame,
        keys: Sequence[str],
        radius_km: float = SEARCH_RADIUS_KM,
        n_neighbours: int = NEIGHBOURS,
        power: float = DISTANCE_POWER,
        skip_own: bool = False,
    ) -> DataFrame:
        """Return one wide row per target and `hour` with a forecast in range. A target's rows share a partition.

        Each parameter has its value, the `figures`, `<parameter>_points` (the number of contributing points)
        and `<parameter>_km` (the distance to the nearest one). Each row also has `n_parameters`, the
        `nearest_km` and `furthest_km` over all neighbours, and an `interpolated` flag that is true if any
        value is not an exact match. Additional columns of `targets` are passed through.
        """
        passthrough_columns = [
            column
            for column in targets.columns
            if column in keys or column not in TARGET_COLUMNS
        ]
        layers = self.periods.target_layers(targets)
        find_nearest = (
            self._index.nearest
            if self._panel_is_small
            else self._index.nearest_by_point
        )
        if not self.share_places:
            return self._blend(
                find_nearest(layers, keys, n_neighbours, radius_km, skip_own),
                keys,
                passthrough_columns,
                power,
            )

        layers = checkpointed(
            layers.withColumn("place", F.concat_ws(" ", *POINT_COLUMNS))
        )
        place_key = ["place"]
        distinct_places = layers.groupBy(*place_key, *POINT_COLUMNS, "layer").agg(
            F.bit_or("wanted").alias("wanted")
        )
        interpolated = self._blend(
            find_nearest(distinct_places, place_key, n_neighbours, radius_km, skip_own),
            place_key,
            place_key,
            power,
        )
        requested_hours = explode_layers_to_hours(
            layers.selectExpr(
                *passthrough_columns, *place_key, "layer", "wanted AS slots"
            )
        ).drop("slots")
        joined = lookup_join(
            requested_hours, checkpointed(interpolated), [*place_key, "hour"], keys
        )
        return spread(
            joined.select(*passthrough_columns, *interpolated.drop(*place_key).columns),
            *keys,
        )

    def _blend(
        self,
        pairs: DataFrame,
        keys: Sequence[str],
        passthrough_columns: Sequence[str],
        power: float,
    ) -> DataFrame:
        neighbour_forecasts, batch_columns = self._with_forecasts(
            _with_interpolation_masks(pairs, keys), keys, passthrough_columns
        )
        weights = {
            f"{name}_weight": F.expr(
                f"CASE WHEN copied & {bit} != 0 THEN 1 WHEN blended & {bit} != 0 THEN 1 / pow(distance_km, {power}) END"
            )
            for name, bit in PARAMETER_BITS.items()
        }
        column_templates = ["{p}", *(f"{{p}}_{figure}" for figure in self.figures)]
        weighted_means = [
            f"sum({{p}}_weight * {c}) / sum(nvl2({c}, {{p}}_weight, NULL)) AS {c}"
            for c in column_templates
        ]
        provenance = [
            "count({p}_weight) AS {p}_points",
            "min(nvl2({p}_weight, distance_km, NULL)) AS {p}_km",
        ]
        return (
            self._unpacked(
                explode_layers_to_hours(neighbour_forecasts, "copied", "blended")
            )
            .withColumns(weights)
            .groupBy(*batch_columns, *passthrough_columns, "hour")
            .agg(
                *per_parameter_exprs(*weighted_means, *provenance),
                F.expr("bit_count(bit_or(slots)) AS n_parameters"),
                F.expr("min(distance_km) AS nearest_km"),
                F.expr("max(distance_km) AS furthest_km"),
                F.expr(
                    f"bool_or(copied | blended != 0 AND distance_km >= {EXACT_MATCH_KM}D) AS interpolated"
                ),
            )
            .drop(*batch_columns)
        )

    def _with_forecasts(
        self, pairs: DataFrame, keys: Sequence[str], passthrough_columns: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Return the pairs joined to their site's forecast maps, and any partition columns in addition to `keys`."""
        columns = (
            *passthrough_columns,
            *_SITE_LAYER_KEY,
            "distance_km",
            "slots",
            "copied",
            "blended",
        )
        layers = self._layers.selectExpr(
            "lat AS site_lat", "lon AS site_lon", "layer", "key_hash", *self._parts
        )
        if self._panel_is_small:
            return (
                spread(pairs.select(*columns), *keys).join(
                    F.broadcast(layers.drop("key_hash")), _SITE_LAYER_KEY
                ),
                [],
            )
        cell_id = cells.get_cell_id(cells.get_level_for_radius(SEARCH_RADIUS_KM)).alias(
            "cell"
        )
        pairs_with_cell = checkpointed(
            pairs.withColumns(to_cartesian_km("lat", "lon")).select(*columns, cell_id)
        )
        return batched_lookup_join(
            pairs_with_cell, layers, _SITE_LAYER_KEY, F.col("cell"), keys
        ), ["batch"]

    def _unpacked(self, hourly: DataFrame) -> DataFrame:
        """Look up each row's `hour` in the layer's forecast maps and flatten the structs into columns."""
        hourly_structs = hourly.withColumns(
            {part: F.expr(f"{part}[hour]") for part in self._parts}
        )
        return hourly_structs.select("*", *(f"{part}.*" for part in self._parts)).drop(
            *self._parts
        )


def filter_candidate_forecasts(
    forecasts: DataFrame,
    points: DataFrame,
    radius_km: float,
    first_hour: int,
    last_hour: int,
) -> DataFrame:
    """Filter forecasts to an inclusive range of epoch hours and to cells within the radius of any point.

    The time filter is pushed down to the scan. Cells are hundreds of kilometres wide, so at most a few thousand
    are broadcast.
    """
    time_filtered = forecasts.filter(
        F.col("forecast_timestamp").between(
            hour_start(str(first_hour)), hour_start(str(last_hour))
        )
    )
    if math.isinf(radius_km):
        return time_filtered
    effective_radius_km = max(radius_km, SEARCH_RADIUS_KM)
    cartesian_columns = to_cartesian_km("lat", "lon")
    candidate_cells = cells.explode_candidate_cells(
        cells.with_bounding_box(
            points.select(*POINT_COLUMNS).withColumns(cartesian_columns)
        ),
        effective_radius_km,
    )
    forecasts_with_cell = time_filtered.withColumns(cartesian_columns).withColumn(
        "cell", cells.get_cell_id(cells.get_level_for_radius(effective_radius_km))
    )
    return forecasts_with_cell.join(
        F.broadcast(candidate_cells.select("cell").distinct()), "cell", "semi"
    ).select(*forecasts.columns)


def unpivot_forecast(
    interpolated: DataFrame, keys: Sequence[str], figures: Sequence[str] = ()
) -> DataFrame:
    """Unpivot interpolated forecasts to one row per target, hour and parameter, with the interpolation method."""
    method_sql = (
        f"CASE WHEN {{p}}_km < {EXACT_MATCH_KM}D THEN 'exact_match' "
        "WHEN {p}_points = 1 THEN 'nearest_point' ELSE 'idw' END"
    )
    unpivot_expr = unpivot_parameters(
        forecast_value="{p}",
        **{figure: f"{{p}}_{figure}" for figure in figures},
        method=method_sql,
        n_points="int({p}_points)",
        nearest_km="{p}_km",
    )
    return interpolated.select(
        *keys, hour_start("hour").alias("forecast_timestamp"), unpivot_expr
    ).filter("forecast_value IS NOT NULL")


def aggregate_daily_forecast_by_place(
    places: DataFrame, interpolator: ForecastInterpolator
) -> DataFrame:
    """Compute the count, min, max and mean of the interpolated hourly values per place, date and parameter."""
    interpolated = interpolator.interpolate(
        interpolator.periods.as_targets(
            places.select("place_id", "name", *POINT_COLUMNS)
        ),
        ["place_id"],
    )
    daily_aggs = per_parameter_exprs(
        "count({p}) AS {p}_hours",
        "min({p}) AS {p}_min",
        "max({p}) AS {p}_max",
        "avg({p}) AS {p}_avg",
    )
    unpivot_expr = unpivot_parameters(
        name="name",
        n_hours="{p}_hours",
        min_value="{p}_min",
        max_value="{p}_max",
        avg_value="{p}_avg",
    )
    return (
        interpolated.groupBy(
            "place_id", "name", hour_date("hour").alias("forecast_date")
        )
        .agg(*daily_aggs)
        .select("place_id", "forecast_date", unpivot_expr)
        .filter("n_hours > 0")
    )


def compute_leave_one_out_errors(interpolator: ForecastInterpolator) -> DataFrame:
    """Compute the MAE and RMSE of each series against values interpolated from its neighbours only."""
    # Integer keys preserve partitioning across steps; Spark reshuffles floating-point keys for each window.
    point_id_sql = (
        "monotonically_increasing_id() AS point_id",
        "lat AS own_lat",
        "lon AS own_lon",
    )
    points = checkpointed(
        interpolator.panel.select(*POINT_COLUMNS)
        .distinct()
        .selectExpr("*", *point_id_sql)
    )
    interpolated = interpolator.interpolate(
        interpolator.periods.as_targets(points), ["point_id"], skip_own=True
    )
    point_columns = F.expr("own_lat AS lat"), F.expr("own_lon AS lon")
    estimates = interpolated.select(
        *point_columns, "hour", *per_parameter_exprs("{p} AS {p}_estimate", "{p}_km")
    )
    error_aggs = per_parameter_exprs(
        "count({p} - {p}_estimate) AS {p}_hours",
        "avg(abs({p} - {p}_estimate)) AS {p}_mae",
        "sqrt(avg(pow({p} - {p}_estimate, 2))) AS {p}_rmse",
        "min(nvl2({p}, {p}_km, NULL)) AS {p}_km",
    )
    return (
        estimates.join(interpolator.panel, [*POINT_COLUMNS, "hour"])
        .groupBy(*POINT_COLUMNS)
        .agg(*error_aggs)
        .select(
            *POINT_COLUMNS,
            unpivot_parameters(
                n_hours="{p}_hours", mae="{p}_mae", rmse="{p}_rmse", nearest_km="{p}_km"
            ),
        )
        .filter("n_hours > 0")
        .withColumns(
            {metric: snap_to_zero(F.col(metric)) for metric in ("mae", "rmse")}
        )
    )


def _with_interpolation_masks(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add bitmasks of the slots where a site is `copied` (only neighbour or exact match) or `blended` (IDW)."""
    target_window = Window.partitionBy(*keys, "layer")
    multi_neighbour_mask = F.expr("bit_or(slots & ~nearest_slots)").over(target_window)
    exact_match_mask = F.expr(
        f"bit_or(if(distance_km < {EXACT_MATCH_KM}D, nearest_slots, 0))"
    ).over(target_window)
    return pairs.withColumns(
        {"shared": multi_neighbour_mask, "exact": exact_match_mask}
    ).selectExpr(
        "*",
        "nearest_slots & (exact | ~shared) AS copied",
        "slots & shared & ~exact AS blended",
    )
