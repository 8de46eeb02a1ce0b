"""Summary metrics over approach rows: counts, maxima, first row at the maximum and
the shortest time to collision. All are single aggregations that Spark computes
partially in every task and combines in one small exchange."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.numeric import is_value, min_collision_hours, nan_to_null


def argmax_first(label: str, measure: str, order: Sequence[str]) -> Column:
    """Aggregate: ``label`` of the first row (by ``order``) holding the largest ``measure``.

    NaN and null measures never win. Ties go to the smallest ``order`` tuple; the
    result is null when no row has a value.
    """
    m = F.col(measure)
    key = F.when(is_value(m), F.struct((-m).alias("neg"), *[F.col(c) for c in order]))
    return F.min_by(F.col(label), key)


def approach_metrics(df: DataFrame, order: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Hazardous row count, name at the largest maximum diameter, shortest collision hours.

    ``order`` decides ties for the name. With ``by`` the metrics are per group.
    Empty input gives (0, null, null) when ungrouped.
    """
    aggs = [
        F.count_if(F.col("is_potentially_hazardous_asteroid")).cast("long").alias(
            "potentially_hazardous_count"
        ),
        argmax_first("name", "estimated_diameter_max_km", order).alias(
            "name_with_max_estimated_diam"
        ),
        min_collision_hours(F.col("miss_distance_km"), F.col("relative_velocity_km_sec")).alias(
            "min_collision_hours"
        ),
    ]
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


def value_counts(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Rows per non-null value of ``column``."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_name)
    )


def global_max(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: the largest value of ``column``, NaN ignored; null when none."""
    return df.agg(F.max(nan_to_null(F.col(column))).alias(alias))


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` equals its largest non-NaN value (ties all kept).

    The maximum is a one-row aggregate, so the semi join broadcasts a single row.
    """
    top = global_max(df, column, "_top")
    return df.join(F.broadcast(top), F.col(column) == F.col("_top"), "left_semi")
