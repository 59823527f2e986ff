"""Geospatial distance and grid indexing functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asin, cos, floor, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    from_latitude: Column | str,
    from_longitude: Column | str,
    to_latitude: Column | str,
    to_longitude: Column | str,
) -> Column:
    """Return the great-circle distance in km between two points given in degrees."""

    def haversine(start: Column | str, end: Column | str) -> Column:
        return F.pow(sin((radians(end) - radians(start)) / 2), 2)

    cos_lat_product = cos(radians(from_latitude)) * cos(radians(to_latitude))
    half_chord = sqrt(
        haversine(from_latitude, to_latitude)
        + cos_lat_product * haversine(from_longitude, to_longitude)
    )
    # For antipodal points, floating-point error can push the value past 1, where asin is undefined.
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def spatial_grid_cell(
    latitude: Column | str, longitude: Column | str, cell_size_km: float
) -> Column:
    """Return the point's x, y and z cell indices in an Earth-centred 3D grid.

    Points at most ``cell_size_km`` apart fall in the same or adjacent cells. Unlike with a
    latitude/longitude grid, this also holds at the poles and across the antimeridian.
    """
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return array(
        *(floor(coord * (EARTH_RADIUS_KM / cell_size_km)) for coord in unit_vector)
    )
