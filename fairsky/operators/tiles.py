"""Quadtree tiling of each area's grid cells, so that overlapping areas share partial sums.

Grid cells are the leaves of the quadtree. An area is covered by the largest tiles it fully contains, so the tile
count scales with its perimeter rather than its surface area. Each tile is aggregated once, regardless of how many
areas use it. Sums are never subtracted, so an extreme value cannot corrupt neighboring sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsky.operators.partitioning import lookup_join
from fairsky.parameters import POINT_COLUMNS
from fairsky.session import checkpointed

_TILE_SIZES_DEGREES = tuple(2.0**power for power in range(-1, 8))


def cover_with_tiles(area_cells: DataFrame, all_cells: DataFrame) -> DataFrame:
    """Replace each area's `lat`/`lon` cells with covering tiles (`tile`, `n_cells`); other columns identify the area."""
    area_columns = [
        column for column in area_cells.columns if column not in POINT_COLUMNS
    ]
    tile_sizes = (
        all_cells.select(F.explode(_enclosing_tile_ids()).alias("tile"))
        .groupBy("tile")
        .agg(F.count("*").alias("n_cells"))
    )
    candidate_tiles = (
        area_cells.withColumn("tiles", _enclosing_tile_ids())
        .select(*area_columns, "tiles", F.posexplode("tiles").alias("level", "tile"))
        .groupBy(*area_columns, "tile", F.expr("get(tiles, level + 1) AS parent"))
        .agg(F.count("*").alias("n_cells"))
    )
    contained_tiles = checkpointed(
        candidate_tiles.join(checkpointed(tile_sizes), ["tile", "n_cells"], "semi")
    )
    contained_parents = contained_tiles.selectExpr("area_id", "tile AS parent")
    return checkpointed(
        contained_tiles.join(contained_parents, ["area_id", "parent"], "anti").drop(
            "parent"
        )
    )


def assign_rows_to_tiles(
    grid: DataFrame, covering_tiles: DataFrame, all_cells: DataFrame
) -> DataFrame:
    """Return each grid row once per covering `tile` that contains its cell."""
    cell_tiles = all_cells.select(
        *POINT_COLUMNS, F.explode(_enclosing_tile_ids()).alias("tile")
    )
    matched_cell_tiles = cell_tiles.join(
        covering_tiles.select("tile").distinct(), "tile", "semi"
    )
    return lookup_join(
        grid, checkpointed(matched_cell_tiles), POINT_COLUMNS, ["obs_date"]
    )


def _enclosing_tile_ids() -> Column:
    """Return the ids of the tiles containing a cell, ordered from the cell itself to the largest tile."""
    tile_id_exprs = (
        f"xxhash64({tile_size}D, floor(lat / {tile_size}D), floor(lon / {tile_size}D))"
        for tile_size in _TILE_SIZES_DEGREES
    )
    return F.expr(f"array(xxhash64(lat, lon), {', '.join(tile_id_exprs)})")
