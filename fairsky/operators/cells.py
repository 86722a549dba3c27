"""A hierarchical global grid that turns spatial searches into equi-joins.

Cells are cubes in earth-centred Cartesian coordinates, so the antimeridian and the poles need no special handling.
Each level's cubes are a quarter as wide as those of the previous level. Target coordinates are in the columns
`x`, `y` and `z`; site coordinates use the same names with the prefix `site_`. Distances are chord lengths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsky.functions.geo import EARTH_RADIUS_KM, chord_km

AXES = ("x", "y", "z")
SITE_PREFIX = "site_"

# Cell edge lengths, from one cube per octant down to nine metres.
CELL_SIZES_KM = tuple(9600 / 4**level for level in range(11))
FINEST_LEVEL = len(CELL_SIZES_KM) - 1


def _euclidean_norm_sql(component_template: str) -> str:
    return (
        "sqrt("
        + " + ".join(f"pow({component_template.format(axis=axis)}, 2)" for axis in AXES)
        + ")"
    )


# SQL for the target-to-site distance, and for its lower and upper bounds between target and site bounding boxes.
CHORD_LENGTH_SQL = _euclidean_norm_sql("{axis} - site_{axis}")
MIN_CHORD_LENGTH_SQL = _euclidean_norm_sql(
    "greatest({axis}_min - site_{axis}_max, site_{axis}_min - {axis}_max, 0)"
)
MAX_CHORD_LENGTH_SQL = _euclidean_norm_sql(
    "greatest({axis}_max - site_{axis}_min, site_{axis}_max - {axis}_min)"
)


def get_cell_id(level: int, prefix: str = "") -> Column:
    """Return the ID of the cell containing a position at the given level."""
    return _pack_cell_id(
        [f"floor({prefix}{axis} / {CELL_SIZES_KM[level]}D)" for axis in AXES]
    )


def get_level_for_radius(radius_km: float) -> int:
    """Return the finest level at which a sphere of this radius intersects at most two cells per axis."""
    return max(
        (
            level
            for level, cell_size in enumerate(CELL_SIZES_KM)
            if cell_size >= 2 * radius_km
        ),
        default=0,
    )


def get_max_cell_counts(sites: DataFrame) -> dict[int, int]:
    """Return the maximum number of distinct site positions per cell at each level."""
    cell_ids = F.array(
        *(get_cell_id(level, SITE_PREFIX) for level in range(len(CELL_SIZES_KM)))
    )
    positions = sites.select(*(SITE_PREFIX + axis for axis in AXES)).distinct()
    cell_counts = (
        positions.select(F.posexplode(cell_ids).alias("level", "cell"))
        .groupBy("level", "cell")
        .count()
    )
    return dict(cell_counts.groupBy("level").max("count").collect())


def bounding_box_aggs(prefix: str = "") -> list[Column]:
    """Return aggregate expressions for the minimum bounding box of a group of positions."""
    return [
        F.expr(f"{bound}({prefix}{axis}) AS {prefix}{axis}_{bound}")
        for axis in AXES
        for bound in ("min", "max")
    ]


def with_bounding_box(positions: DataFrame, prefix: str = "") -> DataFrame:
    """Add bounding box columns with both bounds set to each row's position."""
    bounds = (
        f"{prefix}{axis} AS {prefix}{axis}_{bound}"
        for axis in AXES
        for bound in ("min", "max")
    )
    return positions.selectExpr("*", *bounds)


def explode_candidate_cells(boxes: DataFrame, radius_km: float) -> DataFrame:
    """Return one row per box and `cell` that may contain a site within the radius, at the `get_level_for_radius` level."""
    chord_radius = f"{chord_km(radius_km)}D"
    cell_size = f"{CELL_SIZES_KM[get_level_for_radius(radius_km)]}D"
    earth_radius = f"{EARTH_RADIUS_KM}D"
    index_columns = [f"{axis}_index" for axis in AXES]
    for axis, index_column in zip(AXES, index_columns):
        min_index = f"floor(greatest({axis}_min - {chord_radius}, -{earth_radius}) / {cell_size})"
        max_index = (
            f"floor(least({axis}_max + {chord_radius}, {earth_radius}) / {cell_size})"
        )
        boxes = boxes.selectExpr(
            "*", f"explode(sequence({min_index}, {max_index})) AS {index_column}"
        )
    return boxes.withColumn("cell", _pack_cell_id(index_columns)).drop(*index_columns)


def _pack_cell_id(indices: Sequence[str]) -> Column:
    """Pack three axis indices into one integer. Each index fits in 21 bits at every level."""
    return F.expr("shiftleft({}, 42) + shiftleft({}, 21) + {}".format(*indices))
