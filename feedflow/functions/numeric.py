"""Numeric and range expressions with the null, NaN and bound rules the jobs share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def nan_to_null(c: Column) -> Column:
    """NaN counts as no value: Spark orders NaN above every number, so max() would pick it."""
    return F.when(~F.isnan(c), c)


def is_value(c: Column) -> Column:
    """Non-null and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def half_open(c: Column, low, high) -> Column:
    """low <= c < high, so adjacent ranges neither overlap nor leave gaps."""
    return (c >= F.lit(low)) & (c < F.lit(high))


def collision_seconds(distance: Column, velocity: Column) -> Column:
    """Distance in km over velocity in km/s, only for positive, non-NaN velocity and distance.

    Spark treats NaN as larger than any number, so ``velocity > 0`` alone would let NaN in.
    """
    ok = is_value(velocity) & (velocity > 0) & is_value(distance)
    return F.when(ok, distance / velocity)


def min_collision_hours(distance: Column, velocity: Column) -> Column:
    """Aggregate: the smallest distance / velocity, then divided by 3600 (hours)."""
    return F.min(collision_seconds(distance, velocity)) / SECONDS_PER_HOUR


def decade(c: Column) -> Column:
    """floor(log10(c)) for positive non-NaN values, else null."""
    return F.when(is_value(c) & (c > 0), F.floor(F.log10(c)).cast("int"))
