"""Air-quality index, restriction flag and alert texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Index above which an area is restricted (exactly this value is not).
RESTRICTED_INDEX = 180.0

# Alert texts sent to bus drivers; {location} is the reading's location verbatim.
RESTRICTED_TEMPLATE = "Air quality at %s is too bad, the area is restricted. Find alternative routes."
CLOSED_DOWN_TEMPLATE = "Air quality at %s is too bad, the area is closed down. Find alternative routes."

# Topics of the framed transport.
TOPIC_AIR = "AirQualityData"
TOPIC_PROCESSED = "ProcessedAirQualityData"
TOPIC_ALERTS = "RestrictedAreaAlerts"
TOPIC_BUS = "BusData"

# Keys of the keyed store.
KEY_PROCESSED = "environment/air_quality/processed_data"
KEY_ALERTS = "environment/air_quality/restricted_areas"


def air_index(pm2_5="pm2_5", pm10="pm10", o3="o3") -> Column:
    """(pm2_5 + pm10) + o3, in that order of addition."""
    return (F.col(pm2_5) + F.col(pm10)) + F.col(o3)


def is_restricted(index: Column) -> Column:
    """True above the limit, otherwise null (never false)."""
    return F.when(index > F.lit(RESTRICTED_INDEX), F.lit(True))


def restricted_message(location="location") -> Column:
    return F.format_string(RESTRICTED_TEMPLATE, F.col(location))


def closed_down_message(location="location") -> Column:
    return F.format_string(CLOSED_DOWN_TEMPLATE, F.col(location))
