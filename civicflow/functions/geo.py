"""Flat distance to the station and arrival estimates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The station every bus heads for.
STATION_LAT = 47.560
STATION_LON = 7.590
# Kilometres per degree used by the flat distance (no cosine-of-latitude term).
KM_PER_DEGREE = 111.32

NOTICE_TEMPLATE = "Bus %s will arrive in approximately %s minutes."


def distance_km(location="location") -> Column:
    """sqrt(dlat^2 + dlon^2) * 111.32; null for a null location."""
    loc = F.col(location)
    dlat = loc.getField("lat") - F.lit(STATION_LAT)
    dlon = loc.getField("lon") - F.lit(STATION_LON)
    return F.sqrt(dlat * dlat + dlon * dlon) * F.lit(KM_PER_DEGREE)


def arrival_minutes(distance: Column, speed="speed") -> Column:
    """distance / speed * 60; +Infinity when the bus does not move forward."""
    spd = F.col(speed)
    return (F.when(distance.isNull() | spd.isNull(), F.lit(None).cast("double"))
            .when(spd <= 0, F.lit(float("inf")))
            .otherwise(distance / spd * F.lit(60.0)))


def arrival_notice(minutes: Column, bus_id="bus_id") -> Column:
    """Passenger notice; a missing id prints 'None' and infinity prints 'inf'."""
    text = F.when(minutes == F.lit(float("inf")), F.lit("inf")).otherwise(
        F.format_string("%.2f", minutes))
    who = F.coalesce(F.col(bus_id), F.lit("None"))
    return F.when(minutes.isNotNull(), F.format_string(NOTICE_TEMPLATE, who, text))


def destination() -> Column:
    return F.struct(F.lit(STATION_LAT).alias("lat"), F.lit(STATION_LON).alias("lon"))
