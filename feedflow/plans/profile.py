"""Profiles of tables that are read by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.sources.tables import PRICE_PAID, RESORTS, STREET_CODES, publish_tables

DATABASE = "blogs"


def database_profile(spark: SparkSession, tables_dir: str, database: str = DATABASE) -> DataFrame:
    """Publish the resort, sale and street-code tables in ``database`` and profile every column."""
    names = publish_tables(spark, tables_dir, database, [RESORTS, PRICE_PAID, STREET_CODES])
    return reduce(DataFrame.unionAll, [profile_table(spark, name) for name in names])


def profile_table(spark: SparkSession, name: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every column of table ``name``; a name without a
    database is looked up in the current one.

    The table is read once. Its values are counted by column and value, with partial counts in
    every task, so neither a common value nor a column of distinct ones fills a task.
    """
    table = spark.table(name)
    values = [F.struct(F.lit(i).alias("at"), F.col(f"`{c}`").cast("string").alias("value")) for i, c in enumerate(table.columns)]
    counted = table.select(F.inline(F.array(*values))).groupBy("at", "value").agg(F.count("*").alias("n"))
    rows = counted.groupBy("at").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    columns = spark.createDataFrame(list(enumerate(table.columns)), "at int, column_name string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_count", "distinct_count")]
    return columns.join(rows, "at", "left").select(F.lit(name).alias("table_name"), "column_name", *counts)


DATABASE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT 'blogs.{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count FROM {table}"
    for table, columns in {
        RESORTS: ("resort_name", "state"),
        PRICE_PAID: ("transaction_id", "price", "date_of_transfer", "postcode", "type", "is_new", "duration", "paon", "street",
                     "town", "county", "record_status"),
        STREET_CODES: ("name", "code"),
    }.items()
    for column in columns
)
