"""Streaming jobs over the tables read as streams: each runs to the end of the
available input and returns what it wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedflow.session import run_dir
from feedflow.sources import store
from feedflow.sources.tables import APPROACHES, FEED, PRICE_PAID, STAGED, STREET_CODES, read_table, table_path
from feedflow.streaming import jobs


def _stream_source(tables_dir: str, name: str) -> str:
    """The table's file as a stream source: a glob matching exactly that file (the
    file stream source watches folders and patterns)."""
    path = table_path(tables_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def _schema(spark: SparkSession, tables_dir: str, name: str):
    return read_table(spark, tables_dir, name).schema


def feed_stream_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed flattened as a stream; returns the appended clean rows."""
    base = run_dir(spark, "feed_stream_flatten")
    jobs.flatten_stream(
        spark, _stream_source(tables_dir, FEED), _schema(spark, tables_dir, FEED),
        f"{base}/out", f"{base}/checkpoint",
    )
    return spark.read.parquet(f"{base}/out/clean").drop("epoch")


def stream_dedupe_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The response stream without repeated landings: one row per response_id."""
    base = run_dir(spark, "stream_dedupe_feed")
    jobs.dedupe_feed(
        spark, _stream_source(tables_dir, FEED), _schema(spark, tables_dir, FEED),
        f"{base}/out", f"{base}/checkpoint",
    )
    return spark.read.parquet(f"{base}/out")


def stream_hazard_counts_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running approach and hazardous counts per feed date, final result."""
    base = run_dir(spark, "stream_hazard_counts_by_date")
    jobs.hazard_counts_stream(
        spark, _stream_source(tables_dir, FEED), _schema(spark, tables_dir, FEED),
        f"{base}/out", f"{base}/checkpoint",
    )
    return spark.read.parquet(f"{base}/out")


def stream_fetch_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running fetch and accepted counts per day of fetch time, final result."""
    base = run_dir(spark, "stream_fetch_counts_by_day")
    jobs.fetch_counts_stream(
        spark, _stream_source(tables_dir, FEED), _schema(spark, tables_dir, FEED),
        f"{base}/out", f"{base}/checkpoint",
    )
    return spark.read.parquet(f"{base}/out")


def stream_price_totals_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running flat and terraced totals per code, sales streaming, lookup fixed."""
    base = run_dir(spark, "stream_price_totals_by_code")
    jobs.price_totals_stream(
        spark, _stream_source(tables_dir, PRICE_PAID), _schema(spark, tables_dir, PRICE_PAID),
        read_table(spark, tables_dir, STREET_CODES), f"{base}/out", f"{base}/checkpoint",
    )
    return spark.read.parquet(f"{base}/out")


def staged_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged batches merged into the store as a stream; returns the store."""
    base = run_dir(spark, "staged_stream_upsert")
    location = f"{base}/store"
    seed = read_table(spark, tables_dir, APPROACHES)
    store.create_table(spark, location, seed=seed)
    jobs.staged_upsert_stream(
        spark, _stream_source(tables_dir, STAGED), _schema(spark, tables_dir, STAGED),
        seed, location, base,
    )
    return store.read_store(spark, location)
