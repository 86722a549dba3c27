"""Bounding box and polygon aggregations over the gridded archive and the forecast."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsky.functions.geo import EDGE_TOLERANCE_DEGREES, in_polygon, polygon_edges
from fairsky.functions.times import day_start, within_days
from fairsky.functions.values import round_half_up, null_if_invalid
from fairsky.functions.wide import per_parameter_exprs
from fairsky.operators.forecast_table import filter_valid_forecasts
from fairsky.operators.partitioning import DECOMPRESSION_FACTOR, lookup_join, spread
from fairsky.operators.ranking import with_descending_rank
from fairsky.operators.tiles import cover_with_tiles, assign_rows_to_tiles
from fairsky.parameters import POINT_COLUMNS
from fairsky.session import checkpointed

# Maps each archive variable to the output column for its time series.
SERIES_COLUMNS = {"prectotcorr": "prectotcorr_mm", "t2m": "t2m_c", "ws10m": "ws10m_ms"}

_BBOX_COLUMNS = ("lat_min", "lat_max", "lon_min", "lon_max")
_TILE_DEGREES = tuple(4.0**power for power in range(-3, 5))
_BLOCK_GROWTH = 8
_BLOCK_DAYS = tuple(_BLOCK_GROWTH**power for power in range(4))


@dataclass(frozen=True)
class BoundingBox:
    """A latitude and longitude range with inclusive bounds."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


def box_series(
    grid: DataFrame, variable: str, bbox: BoundingBox, start_date: date, end_date: date
) -> DataFrame:
    """Compute the daily spatial mean of a variable in a bounding box. All filters are pushed down to the scan."""
    if variable not in SERIES_COLUMNS:
        raise ValueError(
            f"unknown variable {variable!r}; choose from {', '.join(SERIES_COLUMNS)}"
        )
    in_bbox = F.col("lat").between(bbox.lat_min, bbox.lat_max) & F.col("lon").between(
        bbox.lon_min, bbox.lon_max
    )
    return (
        grid.filter(in_bbox & F.col("obs_date").between(start_date, end_date))
        .groupBy(day_start("obs_date").alias("ts"))
        .agg(F.avg(null_if_invalid(variable)).alias(SERIES_COLUMNS[variable]))
    )


def area_series(
    areas: DataFrame, grid: DataFrame, variable: str = "prectotcorr"
) -> DataFrame:
    """Compute `box_series` for each area's bounding box and date range in one pass over the archive's values."""
    all_cells = get_grid_cells(grid)
    area_cells = find_points_in_boxes(
        areas.select("area_id", *_BBOX_COLUMNS, "start_date", "end_date"),
        all_cells.select(*POINT_COLUMNS),
    )
    area_tiles = cover_with_tiles(area_cells, all_cells)
    value = null_if_invalid(variable)
    daily_totals = assign_rows_to_tiles(grid, area_tiles, all_cells).groupBy(
        "tile", F.unix_date("obs_date").alias("day")
    )
    daily_totals = daily_totals.agg(
        F.count("*").alias("n_rows"),
        F.count(value).alias("n_valid"),
        F.sum(value).alias("total"),
    )
    area_days = _clip_to_archive_period(area_tiles, all_cells).selectExpr(
        "area_id", "tile", "explode(sequence(first, stop - 1)) AS day"
    )
    return (
        lookup_join(area_days, checkpointed(daily_totals), ["tile", "day"], ["area_id"])
        .groupBy("area_id", F.date_from_unix_date("day").alias("obs_date"))
        .agg(
            F.sum("n_rows").alias("n_cells"),
            F.sum("n_valid").alias("n_valid"),
            F.try_divide(F.sum("total"), F.sum("n_valid")).alias(
                SERIES_COLUMNS[variable]
            ),
        )
    )


def compute_polygon_means(areas: DataFrame, grid: DataFrame) -> DataFrame:
    """For each area with a polygon, count the cells inside it and average their weather over its date range.

    Cells are grouped into tiles and date ranges are split into a few aligned blocks, so all areas share partial aggregates.
    """
    all_cells = get_grid_cells(grid)
    polygons = get_valid_polygons(areas)
    area_tiles = cover_with_tiles(
        find_cells_in_polygons(polygons, all_cells), all_cells
    )
    mean_columns = {
        "avg_precipitation": "prectotcorr",
        "avg_temperature": "t2m",
        "avg_wind": "ws10m",
    }
    partial_aggs = {
        f"{name}_total": F.sum(null_if_invalid(variable))
        for name, variable in mean_columns.items()
    }
    partial_aggs |= {
        f"{name}_count": F.count(null_if_invalid(variable))
        for name, variable in mean_columns.items()
    }
    block_sizes = F.explode(F.lit(list(_BLOCK_DAYS)))
    daily_totals = (
        spread(
            assign_rows_to_tiles(grid, area_tiles, all_cells),
            "tile",
            "obs_date",
            growth=2 * DECOMPRESSION_FACTOR,
        )
        .groupBy("tile", "obs_date")
        .agg(*(agg.alias(name) for name, agg in partial_aggs.items()))
        .withColumn(
            "longest_block", F.expr(f"floor(unix_date(obs_date) / {_BLOCK_DAYS[-1]})")
        )
    )
    block_totals = (
        spread(daily_totals, "tile", "longest_block", growth=DECOMPRESSION_FACTOR)
        .withColumn("days", block_sizes)
        .groupBy(
            "tile",
            "longest_block",
            "days",
            F.expr("floor(unix_date(obs_date) / days) AS block"),
        )
        .agg(*(F.sum(name).alias(name) for name in partial_aggs))
        .drop("longest_block")
    )
    area_blocks = _clip_to_archive_period(area_tiles, all_cells).withColumn(
        "days", block_sizes
    )
    area_blocks = area_blocks.select(
        "area_id", "tile", "days", F.explode(_maximal_date_blocks()).alias("block")
    )
    by_area = lookup_join(
        area_blocks, checkpointed(block_totals), ["tile", "days", "block"], ["area_id"]
    ).groupBy("area_id")
    means = by_area.agg(
        *per_parameter_exprs(
            "try_divide(sum({p}_total), sum({p}_count)) AS {p}",
            names=list(mean_columns),
        )
    )
    return (
        polygons.select("area_id")
        .join(
            area_tiles.groupBy("area_id").agg(F.sum("n_cells").alias("n_cells")),
            "area_id",
            "left",
        )
        .join(means, "area_id", "left")
        .fillna(0, ["n_cells"])
    )


def get_grid_cells(grid: DataFrame) -> DataFrame:
    """Return the archive's distinct cells with their `oldest` and `newest` observation dates."""
    return checkpointed(
        grid.groupBy(*POINT_COLUMNS).agg(
            F.min("obs_date").alias("oldest"), F.max("obs_date").alias("newest")
        )
    )


def get_valid_polygons(areas: DataFrame) -> DataFrame:
    """Return the ID, date range and finite `vertices` of each area with at least three finite vertices."""
    finite_vertices_sql = "filter(boundary, v -> abs(v.lat) < double('inf') AND abs(v.lon) < double('inf'))"
    return areas.selectExpr(
        "area_id", "start_date", "end_date", f"{finite_vertices_sql} AS vertices"
    ).filter("size(vertices) >= 3")


def find_cells_in_polygons(polygons: DataFrame, all_cells: DataFrame) -> DataFrame:
    """Join each ID and date range from `get_valid_polygons` to the cells inside the polygon or on its boundary."""
    margin = 2 * EDGE_TOLERANCE_DEGREES
    bounds = {
        f"{axis}_min": F.array_min(f"vertices.{axis}") - margin
        for axis in POINT_COLUMNS
    }
    bounds |= {
        f"{axis}_max": F.array_max(f"vertices.{axis}") + margin
        for axis in POINT_COLUMNS
    }
    boxes = polygons.withColumns({**bounds, "edges": polygon_edges("vertices")}).drop(
        "vertices"
    )
    return (
        find_points_in_boxes(boxes, all_cells.select(*POINT_COLUMNS))
        .filter(in_polygon("lat", "lon", "edges"))
        .drop("edges")
    )


def rank_areas_by_rainfall(
    areas: DataFrame, forecasts: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Rank areas by mean forecast rainfall over the next `days` days, wettest first. Hours are pre-aggregated per point."""
    point_rainfall = (
        filter_valid_forecasts(forecasts, "precipitation")
        .filter(within_days("forecast_timestamp", as_of, days))
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.expr("count(*) AS hours"),
            F.expr("sum(forecast_value) AS total"),
            F.expr("max(forecast_value) AS peak"),
        )
    )
    area_rainfall = (
        find_points_in_boxes(
            areas.select("area_id", *_BBOX_COLUMNS), checkpointed(point_rainfall)
        )
        .groupBy("area_id")
        .agg(
            F.expr("count(*) AS n_points"),
            F.expr("sum(total) / sum(hours) AS avg_rain_mm"),
            F.expr("max(peak) AS max_rain_mm"),
        )
    )
    return with_descending_rank(
        area_rainfall,
        round_half_up(F.col("avg_rain_mm"), 6),
        ["area_id"],
        "wetness_rank",
    )


def find_points_in_boxes(boxes: DataFrame, points: DataFrame) -> DataFrame:
    """Join bounding boxes, keyed by `area_id`, to the points inside them. Null, NaN or reversed bounds match nothing.

    Each box uses a tile size at which it covers at most three tiles per axis, and points are indexed at
    every tile size. This keeps the number of join keys per box small regardless of its extent.
    """
    valid_bounds_sql = " AND ".join(
        f"{axis}_min <= {axis}_max AND NOT isnan({axis}_max)" for axis in POINT_COLUMNS
    )
    clipped_bounds = {}
    for axis, limit in zip(POINT_COLUMNS, (90, 180)):
        clipped_bounds[f"{axis}_min"] = F.expr(f"greatest({axis}_min, -{limit})")
        clipped_bounds[f"{axis}_max"] = F.expr(f"least({axis}_max, {limit})")
    all_sizes_sql = f"array({', '.join(f'{size}D' for size in _TILE_DEGREES)})"
    tile_size_sql = f"get(filter({all_sizes_sql}, size -> 2 * size >= greatest(lat_max - lat_min, lon_max - lon_min)), 0)"

    tiled_boxes = spread(
        boxes.filter(valid_bounds_sql)
        .withColumns(clipped_bounds)
        .filter(valid_bounds_sql),
        "area_id",
    ).withColumn("size", F.expr(tile_size_sql))
    tiled_points = points.withColumn("size", F.expr(f"explode({all_sizes_sql})"))
    for axis in POINT_COLUMNS:
        tile_range_sql = f"sequence(floor({axis}_min / size), floor({axis}_max / size))"
        tiled_boxes = tiled_boxes.withColumn(
            f"{axis}_tile", F.expr(f"explode({tile_range_sql})")
        )
        tiled_points = tiled_points.withColumn(
            f"{axis}_tile", F.expr(f"floor({axis} / size)")
        )
    join_keys = ["size", "lat_tile", "lon_tile"]
    return (
        lookup_join(tiled_boxes, tiled_points, join_keys, ["area_id"])
        .filter("lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max")
        .drop(*join_keys, *_BBOX_COLUMNS)
    )


def _clip_to_archive_period(area_tiles: DataFrame, all_cells: DataFrame) -> DataFrame:
    """Add each date range's overlap with the archive as epoch days `first` (inclusive) and `stop` (exclusive)."""
    min_day, max_day = (
        all_cells.selectExpr("unix_date(min(oldest))", "unix_date(max(newest))")
        .fillna(0)
        .first()
    )
    bounds = (
        f"greatest(unix_date(start_date), {min_day}) AS first",
        f"least(unix_date(end_date), {max_day}) + 1 AS stop",
    )
    return spread(
        area_tiles.filter("start_date <= end_date")
        .selectExpr("*", *bounds)
        .filter("first < stop"),
        "area_id",
    )


def _maximal_date_blocks() -> Column:
    """Return the blocks of length `days` within a date range, excluding those whose parent block also fits in it."""

    def range_sql(start: str, stop: str) -> str:
        return f"if({start} < {stop}, sequence({start}, {stop} - 1), array())"

    start = "ceil(first / days)"
    stop = "floor(stop / days)"
    parent_days = f"(days * {_BLOCK_GROWTH})"
    parent_bounds = (
        f"ceil(first / {parent_days}) * {_BLOCK_GROWTH}",
        f"floor(stop / {parent_days}) * {_BLOCK_GROWTH}",
    )
    edge_blocks = f"concat({range_sql(start, parent_bounds[0])}, {range_sql(parent_bounds[1], stop)})"
    return F.expr(
        f"if(days < {_BLOCK_DAYS[-1]} AND {parent_bounds[0]} < {parent_bounds[1]}, {edge_blocks}, {range_sql(start, stop)})"
    )
