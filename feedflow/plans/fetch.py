"""Jobs that ask the feed service: fetch a window, load it into the store, fill gaps.

The service is any that ``sources.feed_service`` can ask. Run over tables, the jobs play back its
recorded answers (``neo_service``), each feed of which is asked for every sub-window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions import feed as ff
from feedflow.operators import feed as feed_ops
from feedflow.operators import merge
from feedflow.operators.dedupe import keep_last
from feedflow.session import run_dir
from feedflow.sources import store
from feedflow.sources.feed_service import WINDOW_DAYS, ask_service, record_answers
from feedflow.sources.steps import StepLog
from feedflow.sources.tables import APPROACHES, FEED, SERVICE, read_table

START, END = "2021-01-01", "2021-12-31"
# Batches apply by the first date of their window, then by feed; later rows of a batch win.
BATCH_ORDER = ("requested_at", "response_id", "date_pos", "object_pos")


def recorded_service(spark: SparkSession, tables_dir: str, folder: str) -> dict:
    """The options that make the data source play back ``neo_service``, and its feeds (a list of
    ids as short as the service's own catalogue)."""
    service = read_table(spark, tables_dir, SERVICE)
    record_answers(service, f"{folder}/recorded")
    feeds = sorted(r["feed_id"] for r in service.select("feed_id").distinct().collect())
    return {"recorded": f"{folder}/recorded", "feeds": feeds}


def feed_api_scan(spark: SparkSession, tables_dir: str, start: str = START, end: str = END) -> DataFrame:
    """The last answer to every request for the window: one row for each feed and sub-window of
    four dates, with how many answers it took. A request that nothing answers has none."""
    service = recorded_service(spark, tables_dir, run_dir(spark, "feed_api_scan"))
    return ask_service(spark, start, end, **service)


def judge_answers(answers: DataFrame) -> DataFrame:
    """``answers`` parsed as responses, ``accepted`` being whether they may enter the store: all that
    a strict load asks for, a list under every date, and no name that the store can't hold.

    ``response_id`` is the feed and ``requested_at`` the first date of the window, so the order of
    fetches is the order in which batches apply.
    """
    responses = answers.select(
        F.col("feed_id").alias("response_id"), F.col("start_date").cast("timestamp_ntz").alias("requested_at"),
        F.col("start_date").cast("string").alias("start_date"), F.col("end_date").cast("string").alias("end_date"),
        "http_status", "body",
    )
    parsed = feed_ops.parse_responses(responses, dedupe=False)
    fits = lambda o: F.coalesce(F.length(o["name"]) <= merge.NAME_MAX_CHARS, F.lit(True))
    listed = F.forall(F.map_values("neo"), lambda day: day.isNotNull() & F.forall(day, fits))
    return parsed.withColumn("accepted", F.coalesce(F.col("accepted") & listed, F.lit(False)))


def load_window(
    spark: SparkSession, answers: DataFrame, workspace: str, window: str, seed: DataFrame | None = None, until: str | None = None
) -> DataFrame:
    """Land ``answers`` once, judge each, and merge the usable ones into the store of ``workspace``.

    Finished steps are recorded under the name ``window``. A run that stopped goes on from there,
    with the answers it had landed, and ends in the same store; a finished one changes nothing.
    Nothing is written to the store if no answer is usable. The requests without a usable
    answer are written to ``unanswered``. ``until`` stops after a step.
    """
    run, location = f"{workspace}/windows/{window}", f"{workspace}/store"
    log = StepLog(spark, f"{run}/steps")
    judged = lambda: spark.read.parquet(f"{run}/judged")

    def judge() -> None:
        judge_answers(spark.read.parquet(f"{run}/answers")).write.mode("overwrite").parquet(f"{run}/judged")
        if judged().filter("accepted").isEmpty():
            raise ValueError(f"no usable answer for {window}; the store is left as it was")

    def report() -> None:
        missing = judged().filter("NOT accepted").select(F.col("response_id").alias("feed_id"), "start_date", "end_date")
        missing.write.mode("overwrite").parquet(f"{run}/unanswered")

    def stage() -> None:
        rows = feed_ops.flatten_accepted(judged(), keep_order=True)
        last = keep_last(rows.select(*BATCH_ORDER, *merge.ROW_COLUMNS), merge.KEY, BATCH_ORDER).select(*merge.ROW_COLUMNS)
        last.write.mode("overwrite").parquet(f"{run}/rows")
        new = spark.read.schema(store.STORE_DDL).parquet(f"{run}/rows")
        store.stage(merge.merge_into(store.partitions(spark, location, store.dates_of(new)), new), f"{run}/staging")

    steps = {
        "fetch": lambda: answers.write.mode("overwrite").parquet(f"{run}/answers"),
        "judge": judge,
        "report": report,
        "create": lambda: store.create_table(spark, location, seed=seed),
        "stage": stage,
        "publish": lambda: store.publish(spark, f"{run}/staging", location),
    }
    for name, action in steps.items():
        if not log.done(name):
            action()
            log.mark(name)
        if name == until:
            break
    return store.read_store(spark, location) if store.exists(spark, location) else spark.createDataFrame([], store.STORE_DDL)


def fetch_to_store(spark: SparkSession, tables_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Fetch the window from the service and merge it into the store, which starts as the approach
    table. Returns the store."""
    workspace = run_dir(spark, "fetch_to_store")
    answers = ask_service(spark, start, end, **recorded_service(spark, tables_dir, workspace))
    return load_window(spark, answers, workspace, f"{start}_{end}", seed=read_table(spark, tables_dir, APPROACHES))


def bodies_under_several_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies that the store holds under several ids once the service's answers are in it."""
    return shared_designations(fetch_to_store(spark, tables_dir))


def shared_designations(stored: DataFrame) -> DataFrame:
    """Designations found under two ids or more. An object gets a new id with its number and keeps
    its designation, the text in the first brackets of its name.

    ``surplus_approaches`` are those beyond one for each date. Rows are counted by date and by id
    first, so a designation with very many of them is no burden to one task.
    """
    named = stored.select(
        F.regexp_extract("name", r"^[^(]*\(([^)]*)\)", 1).alias("designation"), "id", "searching_date"
    ).filter("designation <> ''")
    by_id = named.groupBy("designation", "id").agg(F.count("*").alias("n")).groupBy("designation").agg(
        F.count("*").alias("ids"), F.min("id").alias("first_id"), F.sum("n").alias("approaches")
    ).filter("ids > 1")
    dates = named.select("designation", "searching_date").distinct().groupBy("designation").agg(F.count("*").alias("dates"))
    return by_id.join(dates, "designation").select(
        "designation", "ids", "first_id", "approaches", (F.col("approaches") - F.col("dates")).alias("surplus_approaches")
    )


def feed_gap_refill(spark: SparkSession, tables_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Dates of the window that no accepted landed response holds, and what the service has for
    them: how many feeds list the date, and how many objects. See ``refill``."""
    folder = run_dir(spark, "feed_gap_refill")
    service = recorded_service(spark, tables_dir, folder)
    return refill(spark, read_table(spark, tables_dir, FEED), start, end, folder, **service)


def refill(spark: SparkSession, landed: DataFrame, start: str, end: str, folder: str, **service) -> DataFrame:
    """Ask ``service`` for the sub-windows that contain a date missing from ``landed``, and for no
    others. The usable answers are landed in ``folder``/landed."""
    first = F.lit(start).cast("date")
    held = feed_ops.accepted_days(feed_ops.parse_responses(landed)).select("searching_date").distinct()
    calendar = spark.range(1).select(F.explode(F.sequence(first, F.lit(end).cast("date"))).alias("searching_date"))
    into = F.date_add(first, (F.floor(F.datediff("searching_date", first) / WINDOW_DAYS) * WINDOW_DAYS).cast("int"))
    calendar.join(held, "searching_date", "left_anti").withColumn("window", into).write.parquet(f"{folder}/missing")
    missing = spark.read.parquet(f"{folder}/missing")
    # one entry for each sub-window of the calendar at most
    only = ",".join(r["window"].isoformat() for r in missing.select("window").distinct().collect())
    ask_service(spark, start, end, only=only, window_days=WINDOW_DAYS, **service).write.parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    judge_answers(answers).filter("accepted").write.parquet(f"{folder}/judged")
    usable = spark.read.parquet(f"{folder}/judged")
    keys = usable.select(F.col("response_id").alias("feed_id"), F.col("start_date").cast("date").alias("start_date"))
    answers.join(keys, ["feed_id", "start_date"], "left_semi").write.parquet(f"{folder}/landed")

    days = usable.select("response_id", F.to_date("requested_at").alias("window"), F.explode("neo").alias("key", "objects")).select(
        "response_id", "window", ff.parse_date_key(F.col("key")).alias("searching_date"),
        F.explode_outer(F.transform("objects", lambda o: o["id"].try_cast("long"))).alias("id"),
    )
    by_date = ["searching_date", "window"]
    feeds = days.select(*by_date, "response_id").distinct().groupBy(*by_date).agg(F.count("*").alias("feeds"))
    objects = days.select(*by_date, "id").distinct().groupBy(*by_date).agg(F.count("id").alias("objects"))
    return missing.join(feeds, by_date, "left").join(objects, by_date, "left").select(
        "searching_date", F.coalesce("feeds", F.lit(0)).alias("feeds"), F.coalesce("objects", F.lit(0)).alias("objects")
    )
