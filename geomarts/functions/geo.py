"""Geometry on the sphere, as plain Spark column arithmetic (codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every great-circle distance, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_comma(c: Column | str) -> Column:
    """Parse a coordinate written with a decimal comma ("-33,8688") or a dot.

    Blanks are trimmed; empty, NULL or unparsable text gives NULL instead of
    failing the job under ANSI mode.
    """
    return F.regexp_replace(F.trim(_col(c)), ",", ".").try_cast("double")


def haversine_km(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance in km between two points given in degrees.

    2R * asin(sqrt(sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2))).
    The asin argument is capped at 1 so rounding never yields NaN; a NULL
    coordinate gives NULL (``least`` would have turned NULL into 1).
    """
    phi1, lam1 = F.radians(_col(lat1)), F.radians(_col(lon1))
    phi2, lam2 = F.radians(_col(lat2)), F.radians(_col(lon2))
    a = F.sqrt(
        F.pow(F.sin((phi1 - phi2) / 2), 2)
        + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin((lam1 - lam2) / 2), 2)
    )
    capped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.asin(capped)


def unit_vector(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """3-D unit vector of a point given in degrees (for grid bucketing)."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)
