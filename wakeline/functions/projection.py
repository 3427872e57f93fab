"""Ellipsoidal Mercator projection as column arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84-like ellipsoid semi-axes in metres, and the standard parallel and
# central meridian (radians) of the projection.
SEMI_MAJOR = 6378137.0
SEMI_MINOR = 6356752.3142
STANDARD_PARALLEL = 0.0
CENTRAL_MERIDIAN = 0.0


def mercator_constants(a: float = SEMI_MAJOR, b: float = SEMI_MINOR,
                       b0: float = STANDARD_PARALLEL) -> tuple[float, float]:
    """Scale ``k`` and first eccentricity ``e``, folded once on the driver."""
    e = math.sqrt(a * a - b * b) / a
    e2 = math.sqrt(a * a - b * b) / b
    k = a * a * math.cos(b0) / (b * math.sqrt(1 + (e2 * math.cos(b0)) ** 2))
    return k, e


def mercator_x(lon: Column | str, a: float = SEMI_MAJOR, b: float = SEMI_MINOR,
               b0: float = STANDARD_PARALLEL, lon0: float = CENTRAL_MERIDIAN) -> Column:
    """Easting in metres: ``k * (lambda - lon0)``."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    k, _ = mercator_constants(a, b, b0)
    return F.lit(k) * (F.radians(lon) - F.lit(lon0))


def mercator_y(lat: Column | str, a: float = SEMI_MAJOR, b: float = SEMI_MINOR,
               b0: float = STANDARD_PARALLEL) -> Column:
    """Northing in metres: ``k * (atanh(sin phi) - e * atanh(e * sin phi))``.

    Null at and beyond the poles, where the projection is unbounded.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    k, e = mercator_constants(a, b, b0)
    s = F.sin(F.radians(lat))
    return F.when(F.abs(lat) < 90, F.lit(k) * (F.atanh(s) - F.lit(e) * F.atanh(F.lit(e) * s)))
