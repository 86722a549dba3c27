"""Great-circle distance, bounding-box and point-in-polygon expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
EDGE_TOLERANCE_DEGREES = 1e-9


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build the SQL for the great-circle distance in km between two points given in degrees."""
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lon_term = f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    # For antipodal points, rounding error can push the asin argument just above 1.
    return (
        f"2 * {EARTH_RADIUS_KM}D * nanvl(asin(sqrt({lat_term} + {lon_term})), pi() / 2)"
    )


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance in km between two points in degrees, or null if any coordinate is null."""
    return F.expr(haversine_sql(lat1, lon1, lat2, lon2))


def is_valid_coordinate(lat: str, lon: str) -> Column:
    """Check that latitude and longitude are in range. Returns false for null and NaN."""
    return F.expr(f"coalesce(abs({lat}) <= 90 AND abs({lon}) <= 180, false)")


def to_cartesian_km(lat: str, lon: str, prefix: str = "") -> dict[str, Column]:
    """Convert a point to Earth-centred x, y and z, which avoids special cases at the antimeridian and the poles."""
    axis_distance = f"{EARTH_RADIUS_KM}D * cos(radians({lat}))"
    return {
        f"{prefix}x": F.expr(f"{axis_distance} * cos(radians({lon}))"),
        f"{prefix}y": F.expr(f"{axis_distance} * sin(radians({lon}))"),
        f"{prefix}z": F.expr(f"{EARTH_RADIUS_KM}D * sin(radians({lat}))"),
    }


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length.

    For half the circumference or more, the result exceeds every possible chord, so it acts as "no limit".
    """
    half_angle = distance_km / (2 * EARTH_RADIUS_KM)
    return (
        2 * EARTH_RADIUS_KM * math.sin(half_angle)
        if half_angle < math.pi / 2
        else 3 * EARTH_RADIUS_KM
    )


def in_bounding_box(lat: float, lon: float, radius_km: float) -> Column:
    """Build a bounding-box filter on `lat` and `lon` that covers the radius and supports predicate pushdown."""
    angle = radius_km / EARTH_RADIUS_KM + 1e-9
    dlat = math.degrees(angle)
    in_lat = F.col("lat").between(lat - dlat, lat + dlat)
    if abs(lat) + dlat >= 90:
        return in_lat
    dlon = math.degrees(
        math.asin(min(math.sin(angle) / math.cos(math.radians(lat)), 1))
    )
    wrapped_lon = lon - math.copysign(360, lon)
    in_lon, in_wrapped_lon = (
        F.col("lon").between(centre - dlon, centre + dlon)
        for centre in (lon, wrapped_lon)
    )
    return in_lat & (in_lon | in_wrapped_lon)


def polygon_edges(vertices: str) -> Column:
    """Build the edges of a closed polygon from an array of (lat, lon) vertices."""
    next_vertices = (
        f"concat(slice({vertices}, 2, size({vertices})), slice({vertices}, 1, 1))"
    )
    return F.expr(
        f"zip_with({vertices}, {next_vertices}, (a, b) -> named_struct("
        "'x', a.lon, 'y', a.lat, 'end_y', b.lat, 'dx', b.lon - a.lon, 'dy', b.lat - a.lat))"
    )


def in_polygon(lat: str, lon: str, edges: str) -> Column:
    """Check whether a point is inside a polygon (even-odd rule) or on its boundary, given its `polygon_edges`."""
    crosses = f"(e.y > {lat}) != (e.end_y > {lat}) AND {lon} < e.x + try_divide(e.dx * ({lat} - e.y), e.dy)"
    projection = f"try_divide(({lon} - e.x) * e.dx + ({lat} - e.y) * e.dy, e.dx * e.dx + e.dy * e.dy)"
    clamped = f"least(greatest({projection}, 0D), 1D)"
    dist = f"hypot({lon} - e.x - {clamped} * e.dx, {lat} - e.y - {clamped} * e.dy)"
    return F.expr(
        f"size(filter({edges}, e -> {crosses})) % 2 = 1 OR exists({edges}, e -> {dist} <= {EDGE_TOLERANCE_DEGREES})"
    )
