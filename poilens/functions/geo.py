"""Great-circle distance, coordinate checks and web-map cells."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Web Mercator is undefined at the poles; maps clamp latitude to this value.
MERCATOR_MAX_LAT = 85.0511


@dataclass(frozen=True)
class BBox:
    """A map extent in degrees; edges belong to the box."""

    lon_min: float
    lon_max: float
    lat_min: float
    lat_max: float

    @property
    def lon_span(self) -> float:
        # Rounded so that a box given in decimal degrees has its decimal span
        # (-122.0 - -123.3 is 1.2999999999999972 in binary floating point).
        return round(self.lon_max - self.lon_min, 9)

    @property
    def lat_span(self) -> float:
        return round(self.lat_max - self.lat_min, 9)


# The study area: a metropolitan region of about 94 x 42 km.
STUDY_AREA = BBox(lon_min=-123.3, lon_max=-122.0, lat_min=49.0, lat_max=49.38)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km.

    Uses a = sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2), which keeps
    centimetre precision, and caps ``a`` at 1 with ``when`` so that a null
    coordinate gives a null distance rather than the antipodal one.
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    s_lat = F.sin(F.radians(lat2 - lat1) / 2)
    s_lon = F.sin(F.radians(lon2 - lon1) / 2)
    a = s_lat * s_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * s_lon * s_lon
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """Point on the unit sphere; chord lengths between them order like distances."""
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def valid_coordinates(lat="lat", lon="lon") -> Column:
    """Non-null, not NaN, latitude in [-90, 90] and longitude in [-180, 180]."""
    lat, lon = _col(lat), _col(lon)
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def in_bbox(bbox: BBox, lat="lat", lon="lon") -> Column:
    """Inside ``bbox``, edges included; null and NaN are outside."""
    lat, lon = _col(lat), _col(lon)
    return (~F.isnan(lat) & ~F.isnan(lon)
            & lon.between(bbox.lon_min, bbox.lon_max)
            & lat.between(bbox.lat_min, bbox.lat_max))


def mercator_x(lon, zoom: int) -> Column:
    """Web Mercator pixel x at ``zoom`` (256-pixel tiles)."""
    world = 256.0 * (2 ** zoom)
    return F.lit(world) * (_col(lon) + 180.0) / 360.0


def mercator_y(lat, zoom: int) -> Column:
    """Web Mercator pixel y at ``zoom``; latitude clamped to +-85.0511."""
    world = 256.0 * (2 ** zoom)
    lat = _col(lat)
    clamped = (F.when(lat > MERCATOR_MAX_LAT, F.lit(MERCATOR_MAX_LAT))
               .when(lat < -MERCATOR_MAX_LAT, F.lit(-MERCATOR_MAX_LAT))
               .otherwise(lat))
    return F.lit(world) * (1.0 - F.asinh(F.tan(F.radians(clamped))) / math.pi) / 2.0


def mercator_cell(lat, lon, zoom: int, cell_px: int) -> tuple[Column, Column]:
    """Cell indices (cx, cy) of square ``cell_px`` cells at ``zoom``."""
    cx = F.floor(mercator_x(lon, zoom) / cell_px).cast("bigint")
    cy = F.floor(mercator_y(lat, zoom) / cell_px).cast("bigint")
    return cx, cy
