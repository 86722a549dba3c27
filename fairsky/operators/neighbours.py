"""Exact geospatial k-nearest-neighbour and radius joins that avoid a cross join in dense regions.

*Targets* are the query points and *sites* are the indexed points. Sites may have missing data, so the nearest
sites can differ by hour and parameter. Requests are bucketed into numbered `layer`s of up to 63 slots. A site
row has a bitmask of its available `slots`, and a target row has a bitmask of its requested slots in `wanted`.
One row per target, layer and site therefore resolves all slots of the layer at once.

If no cell is dense, targets are joined directly to the sites in nearby cells. Otherwise the search traverses
the grid from coarse to fine, using the cells' bounding boxes to prune candidates at each level.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fairsky.functions.geo import chord_km, haversine_km, to_cartesian_km
from fairsky.functions.values import to_millionths
from fairsky.operators import cells
from fairsky.operators.cells import (
    CHORD_LENGTH_SQL,
    MAX_CHORD_LENGTH_SQL,
    MIN_CHORD_LENGTH_SQL,
    SITE_PREFIX,
    get_cell_id,
)
from fairsky.operators.partitioning import lookup_join, spread
from fairsky.session import checkpointed

# Cells are subdivided until none has more sites than this. Affects performance only, never the results.
CELL_CAPACITY = 48

# A radius filter cheaply discards most sites in nearby cells, so a direct join allows this multiple of the capacity.
_DIRECT_JOIN_FACTOR = 3

# Added to upper bounds, so that sites which tie at six decimals are never pruned.
_TIE_TOLERANCE_KM = 1e-5

_MATCH_COLUMNS = ("site_lat", "site_lon", "distance_km")


class SiteIndex:
    """A reusable spatial index of sites (`lat`, `lon`, `layer`, `slots`).

    Targets must have their `keys`, `lat`, `lon`, `layer` and `wanted`; other columns are passed through.
    """

    def __init__(self, sites: DataFrame, cell_capacity: int = CELL_CAPACITY):
        sites_xyz = sites.withColumns(to_cartesian_km("lat", "lon", SITE_PREFIX))
        self.sites = checkpointed(
            sites_xyz.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"})
        )
        self._fullest = cells.get_max_cell_counts(self.sites)
        self._capacity = cell_capacity

    def nearest(
        self,
        targets: DataFrame,
        keys: Sequence[str],
        k: int,
        radius_km: float = math.inf,
        skip_own: bool = False,
    ) -> DataFrame:
        """Join each target row to the sites that are among the `k` nearest for at least one slot.

        Each pair has `site_lat`, `site_lon`, `distance_km`, the `slots` for which the site is in the top `k`,
        and the `nearest_slots` for which it ranks first. Distance ties at six decimals are broken by latitude,
        then longitude. With `skip_own`, a site at the target's own coordinates is excluded.
        """
        targets_xyz = spread(targets, *keys).withColumns(to_cartesian_km("lat", "lon"))
        if levels := self._levels_to_walk(radius_km):
            targets_xyz = checkpointed(targets_xyz)
            tile_level = min(levels[-1] + 1, cells.FINEST_LEVEL)
            tile_candidates = checkpointed(
                self._shortlists(
                    targets_xyz, levels, tile_level, k + skip_own, radius_km
                )
            )
            targets_with_tile = spread(targets_xyz, *keys).withColumn(
                "tile", get_cell_id(tile_level)
            )
            candidates = lookup_join(
                targets_with_tile, tile_candidates, ["layer", "tile"], keys
            )
        else:
            candidates = self._in_nearby_cells(targets_xyz, keys, radius_km)

        pairs = _filter_within_radius(candidates, radius_km).selectExpr(
            *targets.columns, *_MATCH_COLUMNS, "slots & wanted AS offered"
        )
        if skip_own:
            pairs = pairs.filter("site_lat != lat OR site_lon != lon")
        distance_window = Window.partitionBy(*keys, "layer").orderBy(
            "closeness", "site_lat", "site_lon"
        )
        ranked = _with_filled_slots(
            pairs.withColumn("closeness", to_millionths("distance_km")),
            distance_window,
            k,
        )
        return ranked.selectExpr(
            *targets.columns, *_MATCH_COLUMNS, *_assigned_slots_sql(k)
        ).filter("slots != 0")

    def nearest_by_point(
        self,
        targets: DataFrame,
        keys: Sequence[str],
        k: int,
        radius_km: float = math.inf,
        skip_own: bool = False,
    ) -> DataFrame:
        """Return the same pairs as `nearest`, searching once per target instead of once per target and layer.

        A target's `2k` nearest points fill nearly all its slots. If a slot is still unfilled and another point is
        in range, that target and layer fall back to a full search, so the result is exact.
        """
        points, point_index, available_slots = self._by_point
        target_columns = [
            column for column in targets.columns if column not in ("layer", "wanted")
        ]
        n_candidates = 2 * k + 1
        grouped_targets = targets.groupBy(*target_columns).agg(
            F.expr("collect_list(struct(layer, wanted)) AS asked")
        )
        nearest_points = point_index.nearest(
            grouped_targets.selectExpr("*", "0L AS layer", "1L AS wanted"),
            keys,
            n_candidates,
            radius_km,
            skip_own,
        )
        layer_masks_sql = "transform(asked, a -> struct(a.layer, a.wanted, a.wanted & nvl(by_layer[a.layer], 0) AS offered))"
        candidates = lookup_join(
            checkpointed(
                nearest_points.select(*target_columns, *_MATCH_COLUMNS, "asked")
            ),
            points,
            _MATCH_COLUMNS[:2],
            keys,
        )
        candidates = spread(
            candidates.selectExpr(
                *target_columns, *_MATCH_COLUMNS, f"{layer_masks_sql} AS offers"
            ),
            *keys,
        )
        pairs = candidates.select(
            *target_columns, *_MATCH_COLUMNS, F.inline("offers")
        ).withColumn("closeness", to_millionths("distance_km"))

        distance_window = Window.partitionBy(*keys, "layer").orderBy(
            "closeness", "site_lat", "site_lon"
        )
        unbounded_window = distance_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        needs_full_search = (
            F.row_number().over(distance_window) == n_candidates
        ) & F.expr(f"wanted & fillable & ~filled_{k} != 0")
        first_pass = checkpointed(
            _with_filled_slots(
                pairs.join(F.broadcast(available_slots), "layer"), distance_window, k
            )
            .withColumn("open_beyond", needs_full_search)
            .withColumn("unsettled", F.bool_or("open_beyond").over(unbounded_window))
            .selectExpr(
                *targets.columns,
                *_MATCH_COLUMNS,
                *_assigned_slots_sql(k),
                "unsettled",
                "open_beyond",
            )
            .filter("if(unsettled, open_beyond, slots != 0)")
        )
        resolved_pairs = first_pass.filter("NOT unsettled").drop(
            "unsettled", "open_beyond"
        )
        unresolved_targets = first_pass.filter("unsettled").select(*targets.columns)
        if unresolved_targets.isEmpty():
            return resolved_pairs
        return resolved_pairs.unionByName(
            self.nearest(checkpointed(unresolved_targets), keys, k, radius_km, skip_own)
        )

    @cached_property
    def _by_point(self) -> tuple[DataFrame, SiteIndex, DataFrame]:
        """The distinct points with a `by_layer` slot map, their single-layer index, and `fillable` slots per layer."""
        slot_map_agg = F.expr(
            "map_from_entries(collect_list(struct(layer, slots))) AS by_layer"
        )
        points = checkpointed(
            self.sites.groupBy("site_lat", "site_lon").agg(slot_map_agg)
        )
        single_layer_sites = points.selectExpr(
            "site_lat AS lat", "site_lon AS lon", "0L AS layer", "1L AS slots"
        )
        available_slots = checkpointed(
            self.sites.groupBy("layer").agg(F.bit_or("slots").alias("fillable"))
        )
        return points, SiteIndex(single_layer_sites, self._capacity), available_slots

    def within(
        self,
        targets: DataFrame,
        keys: Sequence[str],
        radius_km: float,
        attribute_columns: Sequence[str],
        count_columns: Sequence[str],
    ) -> DataFrame:
        """Join each target row to all sites within the radius that have at least one of its requested slots.

        A result row is either one site or an aggregate of a cell fully inside the radius, grouped by `slots`
        and `attribute_columns`. Summing any of `count_columns` over a target's rows counts each site once.
        `distance_km` is null for aggregates, but the nearest and furthest sites always have their own rows.
        """
        group_columns = ["slots", *attribute_columns]
        output_columns = [*targets.columns, *group_columns, *count_columns]
        targets_xyz = spread(targets, *keys).withColumns(to_cartesian_km("lat", "lon"))
        levels = self._levels_to_walk(radius_km)
        if not levels:
            return _filter_within_radius(
                self._in_nearby_cells(targets_xyz, keys, radius_km), radius_km
            ).select(*output_columns, "distance_km")

        candidate_cells = cells.explode_candidate_cells(
            cells.with_bounding_box(targets_xyz), radius_km
        )
        frontier = candidate_cells.selectExpr(
            *targets_xyz.columns, "cell AS parent_cell", "false AS counted"
        )
        parent_level = levels[0]
        join_keys = ["layer", "parent_cell"]
        contained_cells = []
        for level in levels:
            sites_by_cell = self.sites.groupBy(
                "layer",
                *group_columns,
                *_cell_and_parent_ids("cell", level, parent_level, SITE_PREFIX),
            )
            cell_stats = checkpointed(
                sites_by_cell.agg(
                    *cells.bounding_box_aggs(SITE_PREFIX),
                    *(F.sum(c).alias(c) for c in count_columns),
                )
            )
            cell_pairs = cells.with_bounding_box(
                lookup_join(frontier, cell_stats, join_keys, keys)
            )
            cell_pairs = _classify_cells_by_radius(cell_pairs, keys, radius_km)
            cell_pairs = checkpointed(
                cell_pairs.select(
                    *targets_xyz.columns,
                    *group_columns,
                    *count_columns,
                    "cell",
                    "counted",
                    "inside",
                    "open",
                )
            )
            contained_cells.append(
                cell_pairs.filter("inside AND NOT counted").selectExpr(
                    *output_columns, "double(NULL) AS distance_km"
                )
            )
            frontier = cell_pairs.filter("open").selectExpr(
                *targets_xyz.columns,
                *group_columns,
                "cell AS parent_cell",
                "inside AS counted",
            )
            parent_level = level
            join_keys = ["layer", "parent_cell", *group_columns]

        leaf_sites = self.sites.withColumn(
            "parent_cell", get_cell_id(parent_level, SITE_PREFIX)
        )
        pairs = _filter_within_radius(
            lookup_join(frontier, leaf_sites, join_keys, keys), radius_km
        )
        pairs = pairs.withColumns(
            {column: F.expr(f"if(counted, 0, {column})") for column in count_columns}
        )
        return reduce(
            DataFrame.unionByName,
            contained_cells,
            pairs.select(*output_columns, "distance_km"),
        )

    def _levels_to_walk(self, radius_km: float) -> range:
        """Return the grid levels to traverse, from the one that covers the radius to the first within capacity.

        The range is empty if a direct join is sufficient.
        """

        def find_coarsest_level(capacity: int) -> int:
            effective_capacity = max(capacity, min(self._fullest.values(), default=0))
            return min(
                (
                    level
                    for level, count in self._fullest.items()
                    if count <= effective_capacity
                ),
                default=0,
            )

        top_level = cells.get_level_for_radius(radius_km)
        capacity_factor = _DIRECT_JOIN_FACTOR if math.isfinite(radius_km) else 1
        is_dense = find_coarsest_level(capacity_factor * self._capacity) > top_level
        return range(
            top_level,
            find_coarsest_level(self._capacity) + 1 if is_dense else top_level,
        )

    def _in_nearby_cells(
        self, targets_xyz: DataFrame, keys: Sequence[str], radius_km: float
    ) -> DataFrame:
        sites_with_cell = self.sites.withColumn(
            "cell", get_cell_id(cells.get_level_for_radius(radius_km), SITE_PREFIX)
        )
        return lookup_join(
            cells.explode_candidate_cells(
                cells.with_bounding_box(targets_xyz), radius_km
            ),
            sites_with_cell,
            ["layer", "cell"],
            keys,
        )

    def _shortlists(
        self,
        targets_xyz: DataFrame,
        levels: range,
        tile_level: int,
        k: int,
        radius_km: float,
    ) -> DataFrame:
        """Return the candidate nearest sites for each *tile* (a cell that contains targets).

        Tiles and site cells are subdivided together. Pruning leaves a few cells per tile, whether the tile is
        inside a dense cluster or far from it, so the cost scales with the number of tiles rather than targets.
        """

        def aggregate_tiles(level: int, parent_level: int) -> DataFrame:
            grouped = targets_xyz.groupBy(
                "layer", *_cell_and_parent_ids("tile", level, parent_level)
            )
            return grouped.agg(
                F.expr("bit_or(wanted) AS wanted"), *cells.bounding_box_aggs()
            )

        def aggregate_site_cells(level: int, parent_level: int) -> DataFrame:
            grouped = self.sites.groupBy(
                "layer", *_cell_and_parent_ids("cell", level, parent_level, SITE_PREFIX)
            )
            return grouped.agg(
                F.expr("bit_or(slots) AS slots"), *cells.bounding_box_aggs(SITE_PREFIX)
            )

        def refine_pairs(
            parent_pairs: DataFrame, child_tiles: DataFrame, child_cells: DataFrame
        ) -> DataFrame:
            parent_ids = parent_pairs.selectExpr(
                "layer", "tile AS parent_tile", "cell AS parent_cell"
            )
            child_pairs = parent_ids.join(child_tiles, ["layer", "parent_tile"]).join(
                child_cells, ["layer", "parent_cell"]
            )
            return _prune_candidate_cells(child_pairs, k, radius_km)

        top_level, leaf_level = levels[0], levels[-1]
        candidate_cells = cells.explode_candidate_cells(
            aggregate_tiles(top_level, top_level), radius_km
        )
        pairs = _prune_candidate_cells(
            candidate_cells.join(
                aggregate_site_cells(top_level, top_level), ["layer", "cell"]
            ),
            k,
            radius_km,
        )
        for level in levels[1:]:
            pairs = refine_pairs(
                pairs,
                aggregate_tiles(level, level - 1),
                aggregate_site_cells(level, level - 1),
            )
        leaf_sites = cells.with_bounding_box(self.sites, SITE_PREFIX).withColumn(
            "parent_cell", get_cell_id(leaf_level, SITE_PREFIX)
        )
        return refine_pairs(
            pairs, aggregate_tiles(tile_level, leaf_level), leaf_sites
        ).select("tile", *self.sites.columns)


def find_nearest_points(
    targets: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    k: int,
    radius_km: float = math.inf,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Join each target to its `k` nearest points, ranked from 1 in `neighbour_rank`. `points` must be distinct."""
    index = SiteIndex(
        points.selectExpr("lat", "lon", "0L AS layer", "1L AS slots"), cell_capacity
    )
    pairs = index.nearest(
        targets.selectExpr("*", "0L AS layer", "1L AS wanted"), keys, k, radius_km
    )
    distance_window = Window.partitionBy(*keys).orderBy(
        to_millionths("distance_km"), "site_lat", "site_lon"
    )
    return pairs.select(
        *targets.columns,
        F.row_number().over(distance_window).alias("neighbour_rank"),
        *_MATCH_COLUMNS,
    )


def _cell_and_parent_ids(
    name: str, level: int, parent_level: int, prefix: str = ""
) -> tuple[Column, Column]:
    return get_cell_id(level, prefix).alias(name), get_cell_id(
        parent_level, prefix
    ).alias(f"parent_{name}")


def _filter_within_radius(candidates: DataFrame, radius_km: float) -> DataFrame:
    within_radius = candidates.filter(
        f"slots & wanted != 0 AND {CHORD_LENGTH_SQL} <= {chord_km(radius_km)}D"
    )
    return within_radius.withColumn(
        "distance_km", haversine_km("lat", "lon", "site_lat", "site_lon")
    )


def _with_filled_slots(df: DataFrame, window: WindowSpec, k: int) -> DataFrame:
    """Add `filled_1` to `filled_<k>`, where `filled_<n>` is the mask of slots `offered` by at least n preceding rows."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    mask_sql = "offered"
    for n in range(1, k + 1):
        filled_mask = F.coalesce(
            F.expr(f"bit_or({mask_sql})").over(preceding_window), F.lit(0)
        )
        df = df.withColumn(f"filled_{n}", filled_mask)
        mask_sql = f"offered & filled_{n}"
    return df


def _assigned_slots_sql(k: int) -> tuple[str, str]:
    return f"offered & ~filled_{k} AS slots", "offered & ~filled_1 AS nearest_slots"


def _filter_boxes_within_radius(pairs: DataFrame, radius_km: float) -> DataFrame:
    """Keep the bounding box pairs that may contain a match, adding the distance bounds `least` and `greatest`."""
    pairs_with_bounds = pairs.selectExpr(
        "*",
        f"{MIN_CHORD_LENGTH_SQL} AS least",
        f"{MAX_CHORD_LENGTH_SQL} + {_TIE_TOLERANCE_KM} AS greatest",
    )
    return pairs_with_bounds.filter(
        f"slots & wanted != 0 AND least <= {chord_km(radius_km)}D"
    )


def _prune_candidate_cells(pairs: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Keep the (tile, cell) pairs where the cell may contain a nearest neighbour.

    Sweeps by distance from the tile, with one event at each cell's lower distance bound and one at its upper bound.
    A cell is pruned if each requested slot it has is covered by `k` cells whose upper bounds precede its lower bound.
    """
    sweep_events = _filter_boxes_within_radius(pairs, radius_km).selectExpr(
        "*", "stack(2, least, 0L, greatest, slots) AS (at, offered)"
    )
    distance_window = Window.partitionBy("layer", "tile").orderBy("at")
    return _with_filled_slots(sweep_events, distance_window, k).filter(
        f"offered = 0 AND slots & wanted & ~filled_{k} != 0"
    )


def _classify_cells_by_radius(
    pairs: DataFrame, keys: Sequence[str], radius_km: float
) -> DataFrame:
    """Flag the cells that are fully `inside` a target's radius and those that need subdividing (`open`).

    A cell needs subdividing if it crosses the radius boundary or may contain the nearest or furthest site.
    """
    target_window = Window.partitionBy(*keys)
    nearest_upper_bound = F.expr("min(if(inside, greatest, NULL))").over(target_window)
    furthest_lower_bound = F.expr("max(if(inside, least, NULL))").over(target_window)
    needs_subdivision = (
        ~F.col("inside")
        | (F.col("least") <= nearest_upper_bound)
        | (F.col("greatest") >= furthest_lower_bound)
    )
    candidates = _filter_boxes_within_radius(pairs, radius_km).selectExpr(
        "*", f"greatest <= {chord_km(radius_km)}D AS inside"
    )
    return candidates.withColumn("open", needs_subdivision)
