"""Geographic column expressions, all native Spark (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.config import ServiceBox, Zones


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = 6371.0) -> Column:
    """Great-circle distance in km; NULL when any coordinate is NULL."""
    lat1, lon1, lat2, lon2 = map(_c, (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    present = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    # least() keeps rounding noise from pushing asin past its domain; it is only
    # applied to non-NULL input because least(1, NULL) is 1.
    return F.when(present, 2 * radius_km * F.asin(F.sqrt(F.least(F.lit(1.0), a))))


def in_box(lat="latitude", lon="longitude", box: ServiceBox = ServiceBox()) -> Column:
    """True inside the service box (bounds inclusive); NULL coordinates give NULL."""
    lat, lon = _c(lat), _c(lon)
    return lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max)


def region_of(lat="latitude", lon="longitude", zones: Zones = Zones()) -> Column:
    """Quadrant label from a north line and an east line."""
    lat, lon = _c(lat), _c(lon)
    north = lat >= zones.north_lat
    east = lon >= zones.east_lon
    return (F.when(north & east, zones.north_east)
            .when(~north & east, zones.south_east)
            .when(north & ~east, zones.north_west)
            .otherwise(zones.south_west))


def planar_heading(dlat, dlon) -> Column:
    """Compass-like planar angle of a move, in degrees 0 <= h < 360."""
    return F.pmod(F.degrees(F.atan2(_c(dlon), _c(dlat))), F.lit(360.0))
