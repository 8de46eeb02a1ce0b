"""Jobs that create, merge into and lay out the approach store.

The store starts as the existing approach table (``neo_approaches``), moved into a
date-partitioned Parquet table under a fresh run folder of the shared folder; the
staged batches (``neo_staged``) are then merged into it by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators import merge
from feedflow.operators.joins import broadcast_if_small
from feedflow.session import run_dir
from feedflow.sources import store
from feedflow.sources.tables import APPROACHES, STAGED, read_table


def _seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, APPROACHES)


def _plan(spark: SparkSession, tables_dir: str, staged_until: str | None = None):
    """Kept rows, batch verdicts and applied rows of the staged batches.

    The kept rows are written once to a run folder and read back, so the verdicts and
    the applied rows do not aggregate the staged table again each.
    """
    staged = read_table(spark, tables_dir, STAGED)
    if staged_until is not None:
        staged_at = staged.groupBy("batch_id").agg(F.max("staged_at").alias("_at"))
        early = staged_at.filter(F.col("_at") <= F.lit(staged_until).cast("timestamp_ntz"))
        staged = staged.join(broadcast_if_small(early.select("batch_id")), "batch_id", "left_semi")
    folder = f"{run_dir(spark, 'kept_rows')}/kept"
    merge.kept_rows(staged).write.parquet(folder)
    kept = spark.read.parquet(folder)
    verdicts = merge.batch_verdicts(kept)
    applied = merge.applied_rows(kept, verdicts)
    return kept, verdicts, applied


def create_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the partitioned store from the approach table, then run the creation
    again: the second run finds the table and keeps its rows."""
    location = f"{run_dir(spark, 'create_table')}/store"
    store.create_table(spark, location, seed=_seed(spark, tables_dir))
    return store.create_table(spark, location)


def upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all staged batches into the store by key, in ascending batch order, last
    row per key winning; invalid batches are rejected whole. Only the dates the
    applied batches touch are rewritten. Returns the store afterwards."""
    base = run_dir(spark, "upsert")
    location = f"{base}/store"
    store.create_table(spark, location, seed=_seed(spark, tables_dir))
    _kept, verdicts, applied = _plan(spark, tables_dir)
    rejected = verdicts.filter("not applied").select("batch_id")
    rejected.write.mode("overwrite").parquet(f"{base}/rejected_batches")
    store.upsert_rows(spark, location, merge.winners(applied), f"{base}/staging")
    return store.read_store(spark, location)


UPSERT_SQL = """
WITH s AS (SELECT DISTINCT ON (batch_id, seq) * FROM neo_staged),
k AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id, id, searching_date ORDER BY seq DESC) AS rn
        FROM s) WHERE rn = 1),
bad AS (SELECT batch_id FROM k GROUP BY batch_id
        HAVING bool_or(id IS NULL OR coalesce(length(name) > 256, false))),
a AS (SELECT * FROM k WHERE batch_id NOT IN (SELECT batch_id FROM bad)),
w AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id, searching_date ORDER BY batch_id DESC) AS rn2
        FROM a) WHERE rn2 = 1)
SELECT id, name, is_potentially_hazardous_asteroid, estimated_diameter_min_km,
       estimated_diameter_max_km, relative_velocity_km_sec, miss_distance_km, searching_date
FROM w
UNION ALL
SELECT * FROM neo_approaches n
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.id = n.id AND w.searching_date = n.searching_date)
"""


def upsert_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged batch: applied or rejected, and how many keys it inserted or updated."""
    _kept, verdicts, applied = _plan(spark, tables_dir)
    return merge.change_counts(_seed(spark, tables_dir), applied, verdicts)


UPSERT_CHANGE_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT ON (batch_id, seq) * FROM neo_staged),
k AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id, id, searching_date ORDER BY seq DESC) AS rn
        FROM s) WHERE rn = 1),
v AS (SELECT batch_id, NOT bool_or(id IS NULL OR coalesce(length(name) > 256, false)) AS applied
      FROM k GROUP BY batch_id),
a AS (SELECT k.* FROM k JOIN v USING (batch_id) WHERE v.applied),
f AS (SELECT id, searching_date, min(batch_id) AS first_batch FROM a GROUP BY 1, 2),
m AS (SELECT a.batch_id,
             (a.batch_id = f.first_batch AND NOT EXISTS (
                SELECT 1 FROM neo_approaches n WHERE n.id = a.id AND n.searching_date = a.searching_date))
               AS ins
      FROM a JOIN f USING (id, searching_date))
SELECT v.batch_id, v.applied,
       CAST(coalesce(sum(CASE WHEN m.ins THEN 1 ELSE 0 END), 0) AS BIGINT) AS inserted,
       CAST(coalesce(sum(CASE WHEN NOT m.ins THEN 1 ELSE 0 END), 0) AS BIGINT) AS updated
FROM v LEFT JOIN m USING (batch_id)
GROUP BY v.batch_id, v.applied
"""


def store_change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys the staged merge inserts or changes, with old and new miss distance."""
    _kept, _verdicts, applied = _plan(spark, tables_dir)
    return merge.changed_keys(_seed(spark, tables_dir), merge.winners(applied))


def point_in_time_store(
    spark: SparkSession, tables_dir: str, as_of_time: str = "2022-01-01 00:00:00"
) -> DataFrame:
    """The store as it stood after the batches staged on or before ``as_of_time`` (a
    batch counts as staged at its latest staged_at)."""
    _kept, _verdicts, applied = _plan(spark, tables_dir, staged_until=as_of_time)
    return merge.merge_into(_seed(spark, tables_dir), merge.winners(applied))


def range_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the approach table partitioned by date and sorted by miss distance."""
    location = f"{run_dir(spark, 'range_layout')}/store"
    return store.range_layout(spark, _seed(spark, tables_dir), location)
