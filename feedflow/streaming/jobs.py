"""Streaming versions of the feed, sales and merge jobs.

Sources are Parquet folders or glob patterns watched by Spark's file stream source.
The jobs run with ``trigger(availableNow=True)``: they process everything present,
possibly in several micro-batches, and stop; run again, they continue from the
checkpoint. Repeated deliveries of a response are removed with streaming
de-duplication on response_id, whose state holds one key per response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedflow.operators import feed as feed_ops
from feedflow.operators import merge
from feedflow.operators.joins import broadcast_if_small
from feedflow.sources import store


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _start(df: DataFrame, checkpoint: str, batch_fn=None, mode: str = "append", path: str | None = None):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).trigger(availableNow=True)
    if batch_fn is not None:
        return run_to_end(w.foreachBatch(batch_fn).start())
    return run_to_end(w.format("parquet").start(path))


def distinct_responses(feed_stream: DataFrame) -> DataFrame:
    """Drop repeated landings of one response (copies share a response_id)."""
    return feed_stream.dropDuplicates(["response_id"])


def dedupe_feed(spark: SparkSession, source: str, schema, output: str, checkpoint: str) -> None:
    """Write each response once to a Parquet folder (file sink, exactly once)."""
    _start(distinct_responses(read_stream(spark, source, schema)), checkpoint, path=output)


def flatten_stream(spark: SparkSession, source: str, schema, output: str, checkpoint: str) -> None:
    """Flatten responses as they arrive: approach rows of accepted responses to
    ``output/clean``, rejected responses with their reason to ``output/rejected``,
    each micro-batch to its own folder (a replayed batch overwrites its folder)."""

    def write_batch(batch: DataFrame, epoch: int) -> None:
        parsed = feed_ops.parse_responses(batch, dedupe=False).persist()
        feed_ops.flatten_accepted(parsed).write.mode("overwrite").parquet(f"{output}/clean/epoch={epoch}")
        rejected = parsed.filter("not accepted").select(
            "response_id", F.coalesce("reason", F.lit("rejected")).alias("reason")
        )
        rejected.write.mode("overwrite").parquet(f"{output}/rejected/epoch={epoch}")
        parsed.unpersist()

    _start(distinct_responses(read_stream(spark, source, schema)), checkpoint, write_batch)


def _overwrite_result(output: str):
    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return write_batch


def hazard_counts_stream(spark: SparkSession, source: str, schema, output: str, checkpoint: str) -> None:
    """Running approaches and hazardous approaches per feed date (complete results;
    late responses update old dates, nothing is dropped)."""
    parsed = feed_ops.parse_responses(distinct_responses(read_stream(spark, source, schema)), dedupe=False)
    flat = feed_ops.flatten_accepted(parsed)
    counts = flat.groupBy("searching_date").agg(
        F.count(F.lit(1)).alias("approaches"),
        F.count_if(F.col("is_potentially_hazardous_asteroid")).cast("long").alias("hazardous"),
    )
    _start(counts, checkpoint, _overwrite_result(output), mode="complete")


def fetch_counts_stream(spark: SparkSession, source: str, schema, output: str, checkpoint: str) -> None:
    """Running responses and accepted responses per calendar day of fetch time."""
    parsed = feed_ops.parse_responses(distinct_responses(read_stream(spark, source, schema)), dedupe=False)
    counts = parsed.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("accepted")).cast("long").alias("accepted"),
    )
    _start(counts, checkpoint, _overwrite_result(output), mode="complete")


def price_totals_stream(
    spark: SparkSession, source: str, schema, codes: DataFrame, output: str, checkpoint: str
) -> None:
    """Running flat and terraced sale totals per code, sales streaming against a fixed
    lookup.

    The stream keeps one total per street. Codes are joined to those totals when a
    micro-batch is written, so a street with many codes multiplies one row, not its sales.
    """
    sales = read_stream(spark, source, schema).filter(
        F.col("type").isin("flat", "terraced") & F.col("street").isNotNull()
    )
    lookup = broadcast_if_small(codes.filter(F.col("name").isNotNull()).select("name", "code"))
    per_street = sales.groupBy("street").agg(F.sum("price").alias("street_price"))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        pairs = batch.join(lookup, batch["street"] == lookup["name"])
        totals = pairs.groupBy("code").agg(F.sum("street_price").cast("long").alias("total_price"))
        totals.write.mode("overwrite").parquet(output)

    _start(per_street, checkpoint, write_batch, mode="complete")


def staged_upsert_stream(
    spark: SparkSession,
    source: str,
    schema,
    base: DataFrame,
    location: str,
    work: str,
    max_files: int | None = None,
) -> None:
    """Merge staged batches into the store at ``location`` as they are staged.

    Each micro-batch is appended to a staged log, partitioned by batch_id, one folder
    per micro-batch (a replay overwrites its own folder). A date's content depends
    only on the original table ``base`` and the log rows of that date, and a batch's
    verdict on all of its rows. So for the dates the new rows touch, the batches with
    rows on those dates are read back from the log (their folders only), and those
    dates are recomputed and rewritten; a date left with no rows is emptied. The store
    equals the batches applied in ascending batch_id whatever their arrival order or
    split into micro-batches, and the work per micro-batch grows with the batches it
    touches, not with the whole log.
    """
    log_dir = f"{work}/staged_log"

    def apply(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").partitionBy("batch_id").parquet(f"{log_dir}/epoch={epoch}")
        log = spark.read.parquet(log_dir).drop("epoch")
        dates = store.dates_of(log.join(batch.select("batch_id").distinct(), "batch_id", "left_semi"))
        if not dates:
            return
        on_dates = F.col("searching_date").isin([d for d in dates if d is not None]) | (
            F.col("searching_date").isNull() if None in dates else F.lit(False)
        )
        relevant = log.filter(on_dates).select("batch_id").distinct()
        kept = merge.kept_rows(log.join(relevant, "batch_id", "left_semi"))
        verdicts = merge.batch_verdicts(kept)
        winners = merge.winners(merge.applied_rows(kept.filter(on_dates), verdicts))
        content = merge.merge_into(base.filter(on_dates), winners).persist()
        present = set(store.dates_of(content))
        store.stage(content, f"{work}/staging/epoch={epoch}")
        store.publish(spark, f"{work}/staging/epoch={epoch}", location)
        store.clear_partitions(spark, location, [d for d in dates if d not in present])
        content.unpersist()

    _start(read_stream(spark, source, schema, max_files), f"{work}/checkpoint", apply)
