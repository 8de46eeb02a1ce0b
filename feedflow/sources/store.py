"""The approach store: a Parquet table partitioned by ``searching_date`` at a path.

The key (id, searching_date) includes the partition column, so a row never moves
between partitions and an upsert only rewrites the dates it touches. Writes are
staged first: the complete new content of every touched date is written to a
staging folder, and only then published into the store with dynamic partition
overwrite. A publish that stops part way can be repeated from the staged copy.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions import feed as ff
from feedflow.operators.merge import merge_into

# The stored columns and their types, in table order: the approach columns.
COLUMN_TYPES = tuple(zip(ff.APPROACH_COLUMNS, ff.APPROACH_TYPES))
COLUMNS = ff.APPROACH_COLUMNS
STORE_DDL = ", ".join(f"{c} {t}" for c, t in COLUMN_TYPES)
PARTITION = "searching_date"
# Written once all rows of a new store are in place; readers of the table skip it.
COMPLETE = "_complete"


def exists(spark: SparkSession, location: str) -> bool:
    """Whether a creation was completed at ``location``. Files alone don't make a store: a
    creation that was stopped leaves some behind."""
    for marker in (COMPLETE, "_SUCCESS"):
        try:
            spark.read.text(f"{location}/{marker}")
            return True
        except AnalysisException:
            pass
    return False


def read_store(spark: SparkSession, location: str) -> DataFrame:
    """The store's rows with the declared schema (empty when it has no partitions)."""
    return spark.read.schema(STORE_DDL).parquet(location).select(*COLUMNS)


def _writers(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _write(df: DataFrame, location: str) -> None:
    """Replace the dates of ``df`` at ``location``; rows are written by the tasks that hold them."""
    writer = df.select(*COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PARTITION).parquet(location)


def _by_date(df: DataFrame) -> DataFrame:
    # Range-partition on (date, id): each task writes a contiguous run of dates, so a
    # date lands in one or a few files, and a date holding a large share of the rows
    # is split across several tasks by the sampled range bounds. The explicit count
    # keeps adaptive execution from merging all writers into one task.
    return df.repartitionByRange(_writers(df), PARTITION, "id")


def _require_keys(seed: DataFrame) -> None:
    """Raise unless every row has an id and a date that no other row shares."""
    rows = seed.groupBy("id", PARTITION).agg(F.count("*").alias("rows"))
    bad = rows.filter(F.col("id").isNull() | F.col(PARTITION).isNull() | (F.col("rows") > 1)).first()
    if bad is not None:
        raise ValueError(f"seed has {bad['rows']} rows of id {bad['id']} and date {bad[PARTITION]}; keys are required and unique")


def create_table(spark: SparkSession, location: str, seed: DataFrame | None = None) -> DataFrame:
    """Create the typed store at ``location`` if absent and return its rows.

    An existing store is left as it is, so running this twice equals running it once.
    A new store starts empty, or with the rows of ``seed`` (an existing approach table
    moved into the partitioned layout). A seed with a null id or date, or with a repeated
    key, raises before anything is written.
    """
    if not exists(spark, location):
        if seed is None:
            seed = spark.createDataFrame([], STORE_DDL)
        _require_keys(seed)
        # replaces the same dates that a stopped creation may have written
        _write(_by_date(seed), location)
        spark.range(1).select(F.lit("complete")).write.mode("overwrite").text(f"{location}/{COMPLETE}")
    return read_store(spark, location)


def stage(df: DataFrame, staging: str) -> None:
    """Write the complete new content of some store partitions to a staging folder: one plain
    table in date order, as only the store needs a folder for each date."""
    _by_date(df.select(*COLUMNS)).write.mode("overwrite").parquet(staging)


def publish(spark: SparkSession, staging: str, location: str) -> None:
    """Replace the store partitions present in ``staging``; other dates keep their files.

    Staged files hold whole runs of dates already, so they are copied without a shuffle.
    """
    staged = spark.read.schema(STORE_DDL).parquet(staging)
    _write(staged, location)


def dates_of(df: DataFrame) -> list:
    """The distinct partition dates of ``df`` (one value per calendar day, a short list)."""
    return [r[0] for r in df.select(PARTITION).distinct().collect()]


def partitions(spark: SparkSession, location: str, dates: list) -> DataFrame:
    """Store rows of the given dates only. The dates become one glob over their folders,
    so only those partitions are listed and read; dates without a folder give no rows."""
    folders = sorted({_partition_value(d) for d in dates})
    empty = spark.createDataFrame([], STORE_DDL)
    if not folders:
        return empty
    pattern = f"{location}/{PARTITION}={{{','.join(folders)}}}"
    try:
        rows = spark.read.schema(STORE_DDL).option("basePath", location).parquet(pattern)
    except AnalysisException:
        return empty
    wanted = F.col(PARTITION).isin([d for d in dates if d is not None])
    if None in dates:
        wanted = F.col(PARTITION).isNull() | wanted
    return rows.select(*COLUMNS).filter(wanted)


def _partition_value(d) -> str:
    """The folder value Spark writes for a partition date (null dates have their own)."""
    return "__HIVE_DEFAULT_PARTITION__" if d is None else d.isoformat()


def upsert_rows(spark: SparkSession, location: str, new_rows: DataFrame, staging: str) -> list:
    """Insert ``new_rows`` or replace whole rows by key; returns the dates rewritten.

    Only the partitions of the dates in ``new_rows`` are read, merged, staged and
    published.
    """
    dates = dates_of(new_rows)
    if not dates:
        return []
    merged = merge_into(partitions(spark, location, dates), new_rows)
    stage(merged, staging)
    publish(spark, staging, location)
    return dates


def range_layout(spark: SparkSession, source: DataFrame, location: str) -> DataFrame:
    """Write ``source`` partitioned by date and sorted by miss distance inside each
    date, so Parquet min/max statistics let range reads on both columns skip data."""
    (
        source.select(*COLUMNS)
        .repartitionByRange(_writers(source), PARTITION, "miss_distance_km")
        .sortWithinPartitions(PARTITION, "miss_distance_km")
        .write.mode("errorifexists")
        .partitionBy(PARTITION)
        .parquet(location)
    )
    return read_store(spark, location)


def clear_partitions(spark: SparkSession, location: str, dates: list) -> None:
    """Empty the given date partitions of the store (static partition overwrite with no
    rows), for dates whose every row was withdrawn. Rows without a date have a partition of
    their own. Other dates are untouched."""
    if not dates:
        return
    name = f"feedflow_store_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} ({STORE_DDL}) USING parquet PARTITIONED BY ({PARTITION}) "
              f"LOCATION '{location}'")
    try:
        nulls = ", ".join(f"CAST(NULL AS {t})" for c, t in COLUMN_TYPES if c != PARTITION)
        for d in dates:
            value = "NULL" if d is None else f"DATE'{d.isoformat()}'"
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION ({PARTITION} = {value}) "
                f"SELECT {nulls} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
