"""Distance, speed and drive-time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
ROAD_FACTOR = 1.4  # road distance over great-circle distance
MIN_TRAVEL_MIN = 2.0  # no trip is expected to take less

# Speeds by hour of day, km/h: rush hours, night hours, and the rest.
RUSH_SPEED_KMH = 16.0
NIGHT_SPEED_KMH = 34.0
DAY_SPEED_KMH = 24.0
RAIN_SPEED_FACTOR = 0.65


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def speed_kmh(hour: Column, raining: Column) -> Column:
    """Expected driving speed for a trip starting in `hour`, slower in rain.

    Rush hours are 8-11 and 17-21, night hours 23 and 0-5. A null rain flag
    counts as dry.
    """
    base = (
        F.when(hour.between(8, 11) | hour.between(17, 21), F.lit(RUSH_SPEED_KMH))
        .when((hour == 23) | hour.between(0, 5), F.lit(NIGHT_SPEED_KMH))
        .otherwise(F.lit(DAY_SPEED_KMH))
    )
    return F.when(F.coalesce(raining, F.lit(False)), base * F.lit(RAIN_SPEED_FACTOR)).otherwise(base)


def travel_minutes(km: Column, speed: Column) -> Column:
    """Expected drive minutes over `km` of great-circle distance at `speed` km/h."""
    return F.greatest(F.lit(MIN_TRAVEL_MIN), km * F.lit(ROAD_FACTOR) / speed * F.lit(60.0))
