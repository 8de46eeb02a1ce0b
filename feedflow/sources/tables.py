"""Named warehouse tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED = "neo_feed"
SERVICE = "neo_service"
APPROACHES = "neo_approaches"
STAGED = "neo_staged"
PRICE_PAID = "price_paid"
STREET_CODES = "street_codes"
RESORTS = "resorts"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder ``tables_dir`` with its stored schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def publish_tables(spark: SparkSession, tables_dir: str, database: str, names: list[str]) -> list[str]:
    """Make tables of the folder readable as ``database.name`` by everyone who uses the session's
    catalog, and return these names. Nothing is copied: they are views of the files, and
    publishing again points them at the folder given last. The current database stays as it is.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in names:
        path = table_path(tables_dir, name).replace("`", "``")
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{path}`")
    return [f"{database}.{name}" for name in names]
