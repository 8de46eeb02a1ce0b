"""Jobs over the stored approach table (``neo_approaches``): range reads, summaries,
bands, rankings and per-object histories.

Each job is declared with the DataFrame API so that Catalyst pushes filters and
column selections into the Parquet scan. Some jobs carry a DuckDB statement of the
same result (``*_SQL``), which the tests use as an independent check. Those
statements recognise NaN by its text form ('nan'): DuckDB's isnan() misses NaN read
from Parquet when the query also filters another column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.functions.feed import APPROACH_COLUMNS
from feedflow.functions.numeric import (
    decade,
    half_open,
    is_value,
    min_collision_hours,
    nan_to_null,
)
from feedflow.operators import metrics, ranking
from feedflow.sources.tables import APPROACHES, read_table



def _approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, APPROACHES)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored approach row with its eight columns."""
    return _approaches(spark, tables_dir).select(*APPROACH_COLUMNS)


TABLE_SCAN_SQL = "SELECT * FROM neo_approaches"


def select_names(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2021-01-01",
    end: str = "2021-07-01",
    low: float = 25_000_000,
    high: float = 50_000_000,
) -> DataFrame:
    """Names of stored approaches with start <= searching_date < end and
    low <= miss_distance_km < high; null names and repeats kept. Both ranges are
    half-open, so adjacent ranges neither overlap nor leave gaps. The bounds reach
    the Parquet scan as pushed filters (and partition filters on a date-partitioned store)."""
    df = _approaches(spark, tables_dir)
    cond = half_open(F.col("searching_date"), F.lit(start).cast("date"), F.lit(end).cast("date"))
    cond = cond & half_open(F.col("miss_distance_km"), float(low), float(high))
    return df.filter(cond).select("name")


SELECT_NAMES_SQL = """
SELECT name FROM neo_approaches
WHERE searching_date >= DATE '2021-01-01' AND searching_date < DATE '2021-07-01'
  AND miss_distance_km >= 25000000 AND miss_distance_km < 50000000
"""


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored approaches per non-null hazard flag value."""
    return metrics.value_counts(_approaches(spark, tables_dir), "is_potentially_hazardous_asteroid")


VALUE_COUNTS_SQL = """
SELECT is_potentially_hazardous_asteroid, count(*) AS rows FROM neo_approaches
WHERE is_potentially_hazardous_asteroid IS NOT NULL GROUP BY 1
"""


def global_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest maximum diameter estimate; NaN is no value."""
    return metrics.global_max(
        _approaches(spark, tables_dir), "estimated_diameter_max_km", "max_estimated_diameter_km"
    )


GLOBAL_MAX_SQL = """
SELECT max(estimated_diameter_max_km) FILTER (WHERE NOT (CAST(estimated_diameter_max_km AS VARCHAR) LIKE '%nan'))
       AS max_estimated_diameter_km
FROM neo_approaches
"""


def rows_at_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored rows at the largest non-NaN maximum diameter estimate."""
    return metrics.rows_at_max(table_scan(spark, tables_dir), "estimated_diameter_max_km")


ROWS_AT_MAX_SQL = """
SELECT * FROM neo_approaches
WHERE estimated_diameter_max_km = (
  SELECT max(estimated_diameter_max_km) FROM neo_approaches
  WHERE NOT (CAST(estimated_diameter_max_km AS VARCHAR) LIKE '%nan'))
"""


def approach_metrics_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three approach metrics for every stored date; diameter ties go to the smallest id."""
    df = _approaches(spark, tables_dir)
    return metrics.approach_metrics(df, order=["id"], by=["searching_date"])


APPROACH_METRICS_BY_DATE_SQL = """
WITH ranked AS (
  SELECT searching_date, name,
         row_number() OVER (PARTITION BY searching_date
                            ORDER BY estimated_diameter_max_km DESC, id) AS rn
  FROM neo_approaches
  WHERE estimated_diameter_max_km IS NOT NULL AND NOT (CAST(estimated_diameter_max_km AS VARCHAR) LIKE '%nan')
), agg AS (
  SELECT searching_date,
         CAST(count(*) FILTER (WHERE is_potentially_hazardous_asteroid) AS BIGINT)
           AS potentially_hazardous_count,
         min(miss_distance_km / relative_velocity_km_sec) FILTER (
           WHERE relative_velocity_km_sec > 0 AND NOT (CAST(relative_velocity_km_sec AS VARCHAR) LIKE '%nan')
             AND NOT (CAST(miss_distance_km AS VARCHAR) LIKE '%nan')) / 3600 AS min_collision_hours
  FROM neo_approaches GROUP BY searching_date
)
SELECT a.searching_date, a.potentially_hazardous_count,
       r.name AS name_with_max_estimated_diam, a.min_collision_hours
FROM agg a LEFT JOIN ranked r ON r.searching_date = a.searching_date AND r.rn = 1
"""


def hazardous_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of searching_date: approaches, hazardous approaches, distinct hazardous ids."""
    df = _approaches(spark, tables_dir)
    hazardous = F.col("is_potentially_hazardous_asteroid")
    return df.groupBy(F.date_format("searching_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("approaches"),
        F.count_if(hazardous).cast("long").alias("hazardous"),
        F.count_distinct(F.when(hazardous, F.col("id"))).alias("hazardous_objects"),
    )


HAZARDOUS_COUNTS_BY_MONTH_SQL = """
SELECT strftime(searching_date, '%Y-%m') AS month, count(*) AS approaches,
       CAST(count(*) FILTER (WHERE is_potentially_hazardous_asteroid) AS BIGINT) AS hazardous,
       count(DISTINCT id) FILTER (WHERE is_potentially_hazardous_asteroid) AS hazardous_objects
FROM neo_approaches GROUP BY 1
"""


def closest_approaches_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` stored approaches with the smallest miss distance (NaN left out)."""
    df = _approaches(spark, tables_dir).filter(is_value(F.col("miss_distance_km")))
    order = [F.col("miss_distance_km").asc(), F.col("id").asc(), F.col("searching_date").asc()]
    out = ranking.top_k(df, order, k)
    return out.select("rank", "id", "searching_date", "name", "miss_distance_km")


CLOSEST_APPROACHES_TOP_K_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY miss_distance_km, id, searching_date) AS INTEGER) AS rank,
         id, searching_date, name, miss_distance_km
  FROM neo_approaches
  WHERE miss_distance_km IS NOT NULL AND NOT (CAST(miss_distance_km AS VARCHAR) LIKE '%nan'))
WHERE rank <= 100
"""


def fastest_approaches_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` stored approaches with the highest relative velocity (NaN left out)."""
    df = _approaches(spark, tables_dir).filter(is_value(F.col("relative_velocity_km_sec")))
    order = [F.col("relative_velocity_km_sec").desc(), F.col("id").asc(), F.col("searching_date").asc()]
    out = ranking.top_k(df, order, k)
    return out.select("rank", "id", "searching_date", "name", "relative_velocity_km_sec")


FASTEST_APPROACHES_TOP_K_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY relative_velocity_km_sec DESC, id, searching_date)
              AS INTEGER) AS rank,
         id, searching_date, name, relative_velocity_km_sec
  FROM neo_approaches
  WHERE relative_velocity_km_sec IS NOT NULL AND NOT (CAST(relative_velocity_km_sec AS VARCHAR) LIKE '%nan'))
WHERE rank <= 100
"""


def min_collision_hours_per_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object: stored approaches and its shortest distance / velocity in hours."""
    df = _approaches(spark, tables_dir)
    return df.groupBy("id").agg(
        F.count(F.lit(1)).alias("approaches"),
        min_collision_hours(F.col("miss_distance_km"), F.col("relative_velocity_km_sec")).alias(
            "min_collision_hours"
        ),
    )


MIN_COLLISION_HOURS_PER_OBJECT_SQL = """
SELECT id, count(*) AS approaches,
       min(miss_distance_km / relative_velocity_km_sec) FILTER (
         WHERE relative_velocity_km_sec > 0 AND NOT (CAST(relative_velocity_km_sec AS VARCHAR) LIKE '%nan')
           AND NOT (CAST(miss_distance_km AS VARCHAR) LIKE '%nan')) / 3600 AS min_collision_hours
FROM neo_approaches GROUP BY id
"""


def object_approach_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object: approaches stored, first and last date, distinct non-null names."""
    df = _approaches(spark, tables_dir)
    return df.groupBy("id").agg(
        F.count(F.lit(1)).alias("approaches"),
        F.min("searching_date").alias("first_date"),
        F.max("searching_date").alias("last_date"),
        F.count_distinct("name").alias("names"),
    )


OBJECT_APPROACH_HISTORY_SQL = """
SELECT id, count(*) AS approaches, min(searching_date) AS first_date,
       max(searching_date) AS last_date, count(DISTINCT name) AS names
FROM neo_approaches GROUP BY id
"""


def diameter_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approaches per decade of maximum diameter (null band for no value), with hazardous share."""
    df = _approaches(spark, tables_dir)
    out = df.groupBy(decade(F.col("estimated_diameter_max_km")).alias("band")).agg(
        F.count(F.lit(1)).alias("approaches"),
        F.count_if(F.col("is_potentially_hazardous_asteroid")).cast("long").alias("hazardous"),
    )
    return out.withColumn("hazardous_share", F.col("hazardous") / F.col("approaches"))


DIAMETER_BAND_COUNTS_SQL = """
SELECT band, approaches, hazardous, hazardous / approaches AS hazardous_share FROM (
  SELECT CASE WHEN estimated_diameter_max_km > 0 AND NOT (CAST(estimated_diameter_max_km AS VARCHAR) LIKE '%nan')
              THEN CAST(floor(log10(estimated_diameter_max_km)) AS INTEGER) END AS band,
         count(*) AS approaches,
         CAST(count(*) FILTER (WHERE is_potentially_hazardous_asteroid) AS BIGINT) AS hazardous
  FROM neo_approaches GROUP BY 1)
"""


BAND_KM = 5_000_000.0


def distance_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approaches per half-open 5-million-km miss-distance band; NaN and null give a null band."""
    df = _approaches(spark, tables_dir)
    d = nan_to_null(F.col("miss_distance_km"))
    band = (F.floor(d / BAND_KM) * BAND_KM).cast("double")
    return df.groupBy(band.alias("band_start_km")).agg(F.count(F.lit(1)).alias("approaches"))


DISTANCE_BAND_COUNTS_SQL = """
SELECT CASE WHEN NOT (CAST(miss_distance_km AS VARCHAR) LIKE '%nan')
            THEN CAST(floor(miss_distance_km / 5000000.0) * 5000000.0 AS DOUBLE) END AS band_start_km,
       count(*) AS approaches
FROM neo_approaches GROUP BY 1
"""


def hazard_share_by_size_and_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hazardous share per diameter decade and 10 km/s velocity band."""
    df = _approaches(spark, tables_dir)
    v = F.col("relative_velocity_km_sec")
    speed = F.when(is_value(v), (F.floor(v / 10) * 10).cast("int"))
    out = df.groupBy(
        decade(F.col("estimated_diameter_max_km")).alias("band"), speed.alias("speed_band")
    ).agg(
        F.count(F.lit(1)).alias("approaches"),
        F.count_if(F.col("is_potentially_hazardous_asteroid")).cast("long").alias("hazardous"),
    )
    return out.withColumn("share", F.col("hazardous") / F.col("approaches"))


HAZARD_SHARE_BY_SIZE_AND_SPEED_SQL = """
SELECT band, speed_band, approaches, hazardous, hazardous / approaches AS share FROM (
  SELECT CASE WHEN estimated_diameter_max_km > 0 AND NOT (CAST(estimated_diameter_max_km AS VARCHAR) LIKE '%nan')
              THEN CAST(floor(log10(estimated_diameter_max_km)) AS INTEGER) END AS band,
         CASE WHEN NOT (CAST(relative_velocity_km_sec AS VARCHAR) LIKE '%nan')
              THEN CAST(floor(relative_velocity_km_sec / 10) * 10 AS INTEGER) END AS speed_band,
         count(*) AS approaches,
         CAST(count(*) FILTER (WHERE is_potentially_hazardous_asteroid) AS BIGINT) AS hazardous
  FROM neo_approaches GROUP BY 1, 2)
"""


def rolling_7day_approach_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored date: its approaches and those of the seven days ending on it.

    Rows are first reduced to one count per date; the calendar window then runs
    over those few daily rows (days without rows count zero).
    """
    daily = _approaches(spark, tables_dir).groupBy("searching_date").agg(
        F.count(F.lit(1)).alias("day_approaches")
    )
    day_no = F.unix_date("searching_date")
    w = Window.orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "searching_date",
        "day_approaches",
        F.sum("day_approaches").over(w).cast("long").alias("week_approaches"),
    )


ROLLING_7DAY_APPROACH_COUNTS_SQL = """
WITH daily AS (SELECT searching_date, count(*) AS day_approaches FROM neo_approaches GROUP BY 1)
SELECT a.searching_date, a.day_approaches, CAST(sum(b.day_approaches) AS BIGINT) AS week_approaches
FROM daily a JOIN daily b
  ON b.searching_date BETWEEN a.searching_date - INTERVAL 6 DAY AND a.searching_date
GROUP BY a.searching_date, a.day_approaches
"""


def object_rank_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of objects by their largest non-NaN maximum diameter (1 = largest)."""
    df = _approaches(spark, tables_dir)
    sizes = df.groupBy("id").agg(F.max(nan_to_null(F.col("estimated_diameter_max_km"))).alias("size"))
    sizes = sizes.filter(F.col("size").isNotNull())
    return ranking.dense_rank_global(sizes, "size", "size_rank").select("id", "size", "size_rank")


OBJECT_RANK_BY_SIZE_SQL = """
WITH s AS (
  SELECT id, max(estimated_diameter_max_km) FILTER (WHERE NOT (CAST(estimated_diameter_max_km AS VARCHAR) LIKE '%nan')) AS size
  FROM neo_approaches GROUP BY id)
SELECT id, size, CAST(dense_rank() OVER (ORDER BY size DESC) AS INTEGER) AS size_rank
FROM s WHERE size IS NOT NULL
"""


def consecutive_day_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object, maximal runs of two or more consecutive stored dates.

    Consecutive dates of one id share ``date - row_number``; a key repeats at most
    once per (id, date), so one object's window is bounded by the calendar. Rows are
    hash-partitioned by id once; the de-duplication and the window reuse that.
    """
    df = _approaches(spark, tables_dir).select("id", "searching_date").repartition("id").distinct()
    w = Window.partitionBy("id").orderBy("searching_date")
    island = F.date_sub(F.col("searching_date"), F.row_number().over(w))
    runs = df.withColumn("_island", island).groupBy("id", "_island").agg(
        F.min("searching_date").alias("streak_start"),
        F.max("searching_date").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )
    return runs.filter("days >= 2").select("id", "streak_start", "streak_end", "days")


CONSECUTIVE_DAY_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT id, searching_date FROM neo_approaches),
i AS (SELECT id, searching_date,
             searching_date - CAST(row_number() OVER (PARTITION BY id ORDER BY searching_date) AS INTEGER)
               AS island
      FROM d)
SELECT id, min(searching_date) AS streak_start, max(searching_date) AS streak_end,
       CAST(count(*) AS INTEGER) AS days
FROM i GROUP BY id, island HAVING count(*) >= 2
"""


def first_seen_objects_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: objects first stored on it, and objects first stored on or before it."""
    first = _approaches(spark, tables_dir).groupBy("id").agg(F.min("searching_date").alias("d"))
    daily = first.groupBy(F.col("d").alias("searching_date")).agg(
        F.count(F.lit(1)).alias("new_objects")
    )
    w = Window.orderBy("searching_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_objects", F.sum("new_objects").over(w).cast("long"))


FIRST_SEEN_OBJECTS_PER_DATE_SQL = """
WITH f AS (SELECT id, min(searching_date) AS d FROM neo_approaches GROUP BY id),
n AS (SELECT d AS searching_date, count(*) AS new_objects FROM f GROUP BY 1)
SELECT searching_date, new_objects,
       CAST(sum(new_objects) OVER (ORDER BY searching_date) AS BIGINT) AS cumulative_objects
FROM n
"""



QUANTILES = (0.5, 0.9, 0.99)
# Relative rank error of the quantile summaries: 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def velocity_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stored velocities (NaN left out).

    Each value is an input value whose rank is within n / 10,000 of the exact one;
    the summaries are built per task and merged, so no task sees all values.
    """
    v = F.col("relative_velocity_km_sec")
    df = _approaches(spark, tables_dir).filter(is_value(v))
    q = df.agg(F.percentile_approx(v, list(QUANTILES), QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("q"), F.col("v").alias("value"))
    return q.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("value").cast("double"))


# Months whose estimate is below this are counted exactly (cheap: they are small).
EXACT_BELOW = 1_000


def distinct_objects_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct objects per month (HyperLogLog++, 1% standard error).

    Months whose estimate is under 1,000 are recounted exactly, so small counts are
    always right; only those months' (month, id) pairs are shuffled for it.
    """
    df = _approaches(spark, tables_dir).select(
        F.date_format("searching_date", "yyyy-MM").alias("month"), "id"
    )
    est = df.groupBy("month").agg(F.approx_count_distinct("id", 0.01).alias("est"))
    # At most one row per calendar month, so broadcasting the list is bounded.
    small = est.filter(F.col("est") < EXACT_BELOW).select("month")
    exact = df.join(F.broadcast(small), "month", "left_semi").groupBy("month").agg(
        F.count_distinct("id").alias("exact")
    )
    return est.join(exact, "month", "left").select(
        "month", F.coalesce("exact", "est").cast("long").alias("objects")
    )
