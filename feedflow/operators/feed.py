"""Feed operators: parse landed responses, validate them, flatten them into approach rows.

Every response is parsed once against the declared schema. Whether a response is
accepted is decided inside its own row with higher-order functions over the date map,
so validation and flattening need no shuffle. Landed copies of one response (equal
response_id) are identical; they are removed before parsing by shuffling only the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions import feed as ff
from feedflow.operators.dedupe import drop_copies_wide

RESPONSE_COLUMNS = ("response_id", "requested_at", "start_date", "end_date", "http_status")
FLAT_KEY = ("response_id", "date_pos", "object_pos")


def parse_responses(feed: DataFrame, dedupe: bool = True, keep_body: bool = False) -> DataFrame:
    """One row per response: the response columns, the whole-response ``reason``
    (null if the date map is usable), the parsed map ``neo`` and ``accepted``.

    With ``dedupe``, landed copies of a response (equal response_id) are removed
    first, without shuffling the bodies (see ``drop_copies_wide``); a stream removes
    them with its own state and passes ``dedupe=False``. ``keep_body`` adds the ``body``,
    for what the declared schema leaves out.
    """
    if dedupe:
        feed = drop_copies_wide(feed, ["response_id"])
    doc = ff.parse_envelope(F.col("body"), F.col("http_status"))
    parsed = feed.select(*RESPONSE_COLUMNS, "body", doc.alias("doc"))
    columns = [*RESPONSE_COLUMNS, "body"] if keep_body else RESPONSE_COLUMNS
    mapped = parsed.select(
        *columns, F.col("doc.whole").alias("whole"), ff.date_map(F.col("doc"), F.col("body")).alias("neo")
    )
    reason = ff.response_reason(F.col("http_status"), F.col("whole"), F.col("neo"))
    staged = mapped.select(*columns, reason.alias("reason"), F.when(reason.isNull(), F.col("neo")).alias("neo"))
    return staged.withColumn(
        "accepted", F.col("reason").isNull() & ff.map_is_valid(F.col("neo"))
    )


def flatten_accepted(parsed: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per object of every accepted response of ``parsed``.

    Columns: response_id, date_pos, object_pos, the eight approach columns and, with
    ``keep_order``, requested_at (the fetch time, which orders rows across responses).
    """
    # Explode the map of accepted responses only. A filter on ``accepted`` would be
    # pushed below the parse and make Spark parse every body twice.
    days = parsed.select(
        "response_id",
        "requested_at",
        F.posexplode(F.when(F.col("accepted"), F.col("neo"))).alias("date_pos", "date_key", "objects"),
    )
    objects = days.select(
        "response_id",
        "requested_at",
        "date_pos",
        "date_key",
        F.posexplode("objects").alias("object_pos", "o"),
    )
    flat = objects.select(
        "response_id",
        "requested_at",
        "date_pos",
        "object_pos",
        *ff.approach_columns(F.col("o"), F.col("date_key")),
    )
    cols = list(FLAT_KEY) + list(ff.APPROACH_COLUMNS)
    if keep_order:
        cols = ["requested_at"] + cols
    return flat.select(*cols)


def flatten_with_summary(parsed: DataFrame) -> DataFrame:
    """One generator over each parsed response: a summary row (date_pos and
    object_pos null) with ``accepted``, then, for an accepted response, one row per
    object with the approach columns. One parse serves both the merge of the objects
    and the per-response bookkeeping."""
    def objects_of(e, date_pos):
        return F.transform(
            F.coalesce(e["value"], F.array().cast(f"array<{ff.OBJECT_DDL}>")),
            lambda o, pos: F.struct(
                date_pos.cast("int").alias("date_pos"),
                pos.cast("int").alias("object_pos"),
                *ff.approach_columns(o, e["key"]),
            ),
        )

    objects = F.flatten(F.transform(F.map_entries(F.col("neo")), objects_of))
    summary = F.struct(
        F.lit(None).cast("int").alias("date_pos"),
        F.lit(None).cast("int").alias("object_pos"),
        *[F.lit(None).cast(t).alias(c) for c, t in zip(ff.APPROACH_COLUMNS, ff.APPROACH_TYPES)],
    )
    rows = F.when(F.col("accepted"), F.concat(F.array(summary), objects)).otherwise(F.array(summary))
    return parsed.select("response_id", "requested_at", "accepted", F.inline(rows))


def flatten_feed(feed: DataFrame, keep_order: bool = False) -> DataFrame:
    """Strict flatten: rows of accepted responses only (see ``flatten_accepted``)."""
    return flatten_accepted(parse_responses(feed), keep_order)


def _equals(value: str):
    return lambda x: x == F.lit(value)


def reason_counts(parsed: DataFrame) -> DataFrame:
    """Failures per (response_id, reason), counted inside each response row.

    Each failing item counts once, under its first reason. Accepted responses give
    no rows.
    """
    entries = F.map_entries(F.col("neo"))
    good_days = F.filter(entries, lambda e: ff.parse_date_key(e["key"]).isNotNull())
    object_reasons = F.flatten(
        F.transform(
            good_days,
            lambda e: F.coalesce(
                F.transform(e["value"], lambda o: ff.object_reason(o)),
                F.array().cast("array<string>"),
            ),
        )
    )
    bad_keys = F.size(F.filter(entries, lambda e: ff.parse_date_key(e["key"]).isNull()))
    per_reason = [F.struct(F.lit("bad_date_key").alias("reason"), bad_keys.alias("failures"))]
    for r in ff.ITEM_REASONS[1:]:
        n = F.size(F.filter(object_reasons, _equals(r)))
        per_reason.append(F.struct(F.lit(r).alias("reason"), n.alias("failures")))
    counts = F.when(
        F.col("reason").isNotNull(),
        F.array(F.struct(F.col("reason").alias("reason"), F.lit(1).alias("failures"))),
    ).otherwise(F.array(*per_reason))
    exploded = parsed.select("response_id", F.inline(counts)).filter("failures > 0")
    return exploded.select(
        "response_id", "reason", F.col("failures").cast("long").alias("failures")
    )


def accepted_days(parsed: DataFrame) -> DataFrame:
    """One row per date key of every accepted response: response_id, requested_at,
    date_pos, searching_date, objects (list length)."""
    days = parsed.select(
        "response_id",
        "requested_at",
        F.posexplode(F.when(F.col("accepted"), F.col("neo"))).alias("date_pos", "date_key", "objects"),
    )
    days = days.select(
        "response_id",
        "requested_at",
        "date_pos",
        ff.parse_date_key(F.col("date_key")).alias("searching_date"),
        F.when(F.col("objects").isNull(), F.lit(0)).otherwise(F.size("objects"))
        .cast("long").alias("objects"),
    )
    return days


def response_outcomes(parsed: DataFrame) -> DataFrame:
    """One row per response: the response columns, whole-response reason and accepted."""
    return parsed.select(*RESPONSE_COLUMNS, "reason", "accepted")
