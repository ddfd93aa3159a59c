"""Great-circle distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees (Columns or column names)."""
    lat1, lon1, lat2, lon2 = (F.col(c) if isinstance(c, str) else c for c in (lat1, lon1, lat2, lon2))
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    half_dphi = F.radians(lat2 - lat1) / 2
    half_dlam = F.radians(lon2 - lon1) / 2
    a = (F.sin(half_dphi) * F.sin(half_dphi)
         + F.cos(phi1) * F.cos(phi2) * F.sin(half_dlam) * F.sin(half_dlam))
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))
