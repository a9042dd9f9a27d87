"""Coordinates and great-circle distance as Catalyst expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used for every distance, in kilometres.
EARTH_RADIUS_KM = 6373.0

# A plain decimal with a dot, optionally signed and with an exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
WHITE_SPACE = " \t\n\v\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_degrees(text, limit: float) -> Column:
    """Text degrees to a double, or NULL when unusable.

    Surrounding white space is removed; NULL, '', 'N/A', 'NaN', infinities,
    comma decimals, anything else that is not a number, and values outside
    [-limit, limit] all become NULL. Never raises, also under ANSI mode.
    """
    t = F.trim(_col(text), F.lit(WHITE_SPACE))
    value = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    return F.when(F.abs(value) <= F.lit(limit), value)


def parse_latitude(text) -> Column:
    return parse_degrees(text, 90.0)


def parse_longitude(text) -> Column:
    return parse_degrees(text, 180.0)


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    NULL if any input is NULL. The haversine term is clamped to [0, 1] so that
    rounding near antipodes cannot give NaN; the clamp keeps NULLs NULL.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
