"""What the landed feed says over time: versions of objects, approaches it withdrew, and the later
approaches that the flat table leaves out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions import feed as ff
from feedflow.operators import feed as feed_ops
from feedflow.operators.dedupe import keep_last
from feedflow.operators.ranking import running_count, with_predecessor
from feedflow.session import shared_dir
from feedflow.sources.tables import FEED, read_table

# What makes a new version of an object when it changes.
VERSIONED = ff.APPROACH_COLUMNS[1:5]


def object_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each object's name, hazard flag and diameters changed over the responses that list it,
    with the time each version held.

    Nulls are equal, and so are NaNs. A value that comes back later is a new version. The
    responses of all objects lie in one order over range partitions, and each is compared with
    the one before it, so an object in very many responses is shared by several tasks.
    """
    rows = feed_ops.flatten_feed(read_table(spark, tables_dir, FEED), keep_order=True)
    last = keep_last(
        rows.select("id", "response_id", "requested_at", "date_pos", "object_pos", *VERSIONED),
        ["id", "response_id", "requested_at"], ["date_pos", "object_pos"],
    ).drop("date_pos", "object_pos")
    laid = with_predecessor(last, ["id", "requested_at", "response_id"], ["id", *VERSIONED])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_prev_{c}")) for c in ("id", *VERSIONED)])
    numbered = running_count(laid.withColumn("_new", ~(F.col("_has_prev") & same)), "_new", "_nth")
    first = F.min(F.struct("requested_at", "response_id", *VERSIONED)).alias("first")
    versions = numbered.groupBy("id", "_nth").agg(first, F.count("*").alias("responses"))
    shared_dir(spark)
    versions = versions.select(
        "id", "_nth", *[F.col("first")[c].alias(c) for c in VERSIONED], F.col("first.requested_at").alias("valid_from"), "responses"
    ).checkpoint()
    # numbers run on from one object to the next, so an object's versions have successive ones
    onward = versions.select("id", (F.col("_nth") - 1).alias("_nth"), F.col("valid_from").alias("valid_to"))
    start = versions.groupBy("id").agg(F.min("_nth").alias("_start"))
    return versions.join(onward, ["id", "_nth"], "left").join(start, "id").select(
        "id", (F.col("_nth") - F.col("_start") + 1).cast("long").alias("version"), *VERSIONED, "valid_from", "valid_to", "responses"
    )


def withdrawn_approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approaches that some accepted response lists but the latest one for their date does not, with
    the last response that lists them.

    Every date of a response gives a row for each id and one without, so one grouping finds the
    latest listing of every approach and, under the null id, the date's latest response.
    """
    parsed = feed_ops.parse_responses(read_table(spark, tables_dir, FEED))
    days = parsed.select("requested_at", "response_id", F.explode(F.when(F.col("accepted"), F.col("neo"))).alias("key", "objects"))
    none = F.array(F.lit(None).cast("long"))
    ids = F.concat(none, F.coalesce(F.transform("objects", lambda o: o["id"].try_cast("long")), F.array().cast("array<bigint>")))
    listed = days.select("requested_at", "response_id", ff.parse_date_key(F.col("key")).alias("searching_date"), F.explode(ids).alias("id"))
    shared_dir(spark)
    latest = listed.groupBy("searching_date", "id").agg(F.max(F.struct("requested_at", "response_id")).alias("at")).checkpoint()
    by_date = latest.filter("id IS NULL").select("searching_date", F.col("at").alias("latest"))
    return latest.filter("id IS NOT NULL").join(by_date, "searching_date").filter("at < latest").select(
        "id", "searching_date", F.col("at.response_id").alias("last_response_id"), F.col("latest.response_id").alias("latest_response_id")
    )


def later_earth_approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approaches to Earth that accepted responses announce for dates after the one they list an
    object under; the latest response that names an object and date counts, and in it the last
    mention.

    Only an object's first approach is checked on loading. All are therefore read as text
    here, and what doesn't convert is null.
    """
    parsed = feed_ops.parse_responses(read_table(spark, tables_dir, FEED), keep_body=True)
    raw = ff.parse_envelope(F.when(F.col("accepted"), F.col("body")), F.col("http_status"), ff.DAYS_ENVELOPE_DDL)
    days = parsed.select("requested_at", "response_id", F.posexplode(raw["response"]["near_earth_objects"]).alias("date_pos", "key", "day"))
    objects = days.select(
        "requested_at", "response_id", "date_pos", ff.parse_date_key(F.col("key")).alias("listed"),
        F.posexplode(F.from_json("day", "array<struct<id:string,close_approach_data:array<string>>>")).alias("object_pos", "o"),
    )
    order = ["requested_at", "response_id", "date_pos", "object_pos", "approach_pos"]
    named = objects.select(
        *order[:4], "listed", F.col("o.id").try_cast("long").alias("id"),
        F.posexplode("o.close_approach_data").alias("approach_pos", "text"),
    ).withColumn("a", F.from_json("text", "struct<close_approach_date:string,orbiting_body:string,relative_velocity:string,miss_distance:string>"))
    later = named.select(
        *order, "id", "listed", F.col("a.orbiting_body").alias("body"), ff.parse_date_key(F.col("a.close_approach_date")).alias("approach_date"),
        ff.to_double(F.get_json_object("a.relative_velocity", "$.kilometers_per_second")).alias("relative_velocity_km_sec"),
        ff.to_double(F.get_json_object("a.miss_distance", "$.kilometers")).alias("miss_distance_km"),
    ).filter((F.col("body") == "Earth") & (F.col("approach_date") > F.col("listed"))).drop("body", "listed")
    return keep_last(later, ["id", "approach_date"], order).drop(*order)
