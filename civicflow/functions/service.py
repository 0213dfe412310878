"""Maintenance score of a bus message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring presets: the per-bus clock resets at 0.6; the shared fleet clock at
# 0.5 (0.8 in the uncontainerised copy). Elapsed time is scaled by 10 seconds.
PER_BUS_THRESHOLD = 0.6
SHARED_THRESHOLD = 0.5
SHARED_THRESHOLD_ALT = 0.8
HORIZON_SECONDS = 10.0


def technical(temperature="engine_temperature", speed="driving_speed") -> Column:
    """(temperature / 120 + (1 - speed / 100)) / 2, not clamped."""
    return (F.col(temperature) / F.lit(120.0) + (F.lit(1.0) - F.col(speed) / F.lit(100.0))) / F.lit(2.0)


def probability(tech: Column, seconds: Column, horizon_seconds: float = HORIZON_SECONDS) -> Column:
    """0.5 * technical + 0.5 * (seconds / horizon), evaluated in that order."""
    return F.lit(0.5) * tech + F.lit(0.5) * (seconds / F.lit(float(horizon_seconds)))


def micros(seconds: Column) -> Column:
    """Epoch seconds (double) rounded to whole microseconds."""
    return F.round(seconds * F.lit(1e6)).cast("bigint")


def reaches(p: Column, threshold: float) -> Column:
    """p >= threshold, false for null or NaN (Spark orders NaN above all numbers)."""
    return F.coalesce(~F.isnan(p) & (p >= F.lit(float(threshold))), F.lit(False))
