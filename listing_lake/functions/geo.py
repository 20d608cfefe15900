"""Geospatial expressions over latitude and longitude in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_lake.functions.columns import ColumnOrName, is_true

# All published distances use this radius, slightly below the mean radius of 6,371 km.
EARTH_RADIUS_M = 6_367_000.0


def is_valid_point(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check whether both coordinates are within range. False for null and NaN."""
    return is_true((F.abs(lat) <= 90) & (F.abs(lon) <= 180))


def is_finite_point(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check whether both coordinates are finite, regardless of range. False for null and NaN."""
    return is_true((F.abs(lat) < math.inf) & (F.abs(lon) < math.inf))


def haversine_m(
    lat_a: ColumnOrName,
    lon_a: ColumnOrName,
    lat_b: ColumnOrName,
    lon_b: ColumnOrName,
    radius_m: float = EARTH_RADIUS_M,
) -> Column:
    """Return the great-circle distance in metres between finite points; null for null input."""
    phi_a, phi_b = F.radians(lat_a), F.radians(lat_b)
    lat_term = F.sin((phi_b - phi_a) / 2) ** 2
    lon_term = F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2) ** 2
    half_chord = F.sqrt(F.abs(lat_term + F.cos(phi_a) * F.cos(phi_b) * lon_term))
    # For antipodal points, rounding error can push the half chord above 1, where asin is NaN.
    return F.nanvl(F.asin(half_chord), F.lit(math.pi / 2)) * (2 * radius_m)


def stored_distance(distance_m: ColumnOrName) -> Column:
    """Round a distance to the centimetre and cast it to the curated layer's 32-bit float."""
    return F.round(distance_m, 2).cast("float")


def cartesian(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Return Earth-centred Cartesian coordinates ``x``, ``y`` and ``z`` in metres.

    Euclidean distance in this space ranks points the same way as great-circle distance, with no
    discontinuity at the poles or the antimeridian.
    """
    return {
        "x": F.expr(f"{EARTH_RADIUS_M}D * cos(radians({lat})) * cos(radians({lon}))"),
        "y": F.expr(f"{EARTH_RADIUS_M}D * cos(radians({lat})) * sin(radians({lon}))"),
        "z": F.expr(f"{EARTH_RADIUS_M}D * sin(radians({lat}))"),
    }


def chord_m(arc_m: Column) -> Column:
    """Convert the great-circle distance ``arc_m`` to a chord length in metres."""
    half_angle = F.least(arc_m / (2 * EARTH_RADIUS_M), F.lit(math.pi / 2))
    return F.sin(half_angle) * (2 * EARTH_RADIUS_M)


def grid_cell(cells_per_degree: float) -> dict[str, Column]:
    """Return the regular grid indices ``cell_y`` and ``cell_x`` for a valid ``lat`` and ``lon``."""
    return {
        "cell_y": F.expr(f"CAST(floor(lat * {cells_per_degree}D) AS INT)"),
        "cell_x": F.expr(f"CAST(floor(lon * {cells_per_degree}D) AS INT)"),
    }


def z_order(lat: str = "lat", lon: str = "lon") -> Column:
    """Return a Z-order key that clusters nearby points, at a resolution of a few centimetres."""

    def spread_bits(degrees: str) -> str:
        # Parsing binary digits as base 4 interleaves them with zero bits.
        quantized = f"floor(pmod({degrees} + 180, 360) / 360 * {2**30})"
        return f"CAST(conv(bin({quantized}), 4, 10) AS BIGINT)"

    return F.expr(f"2 * {spread_bits(lat)} + {spread_bits(lon)}")
