"""The keyed store: creation, staged upserts, change counts and layouts."""

import datetime as dt
import os

import duckdb

import compare
from feedflow.plans import store as store_jobs
from feedflow.sources import store
from tables import APPROACH_DDL

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def row(id_, d, name):
    return (id_, name, False, 1.0, 2.0, 3.0, 4.0, d)


def files_of(folder):
    out = {}
    for root, _dirs, names in os.walk(folder):
        for n in names:
            p = os.path.join(root, n)
            out[p] = os.stat(p).st_mtime_ns
    return out


def test_create_table_keeps_rows_and_is_idempotent(spark, tmp_path):
    loc = str(tmp_path / "store")
    empty = store.create_table(spark, loc)
    assert empty.count() == 0 and empty.columns == list(store.COLUMNS)
    seeded = str(tmp_path / "seeded")
    store.create_table(spark, seeded, seed=spark.createDataFrame([row(1, D1, "a")], APPROACH_DDL))
    assert store.create_table(spark, seeded).count() == 1
    assert os.path.isdir(os.path.join(seeded, "searching_date=2024-01-01"))


def test_clear_partitions_empties_only_those_dates(spark, tmp_path):
    loc = str(tmp_path / "store")
    store.create_table(spark, loc, seed=spark.createDataFrame([row(1, D1, "a"), row(2, D2, "b")], APPROACH_DDL))
    store.clear_partitions(spark, loc, [D1])
    assert [(r.id, r.searching_date) for r in store.read_store(spark, loc).collect()] == [(2, D2)]


def test_change_counts_agree_with_change_capture(spark, sf001):
    counts = store_jobs.upsert_change_counts(spark, sf001).collect()
    changes = store_jobs.store_change_capture(spark, sf001).collect()
    assert sum(r.inserted for r in counts) == sum(1 for r in changes if r.change == "insert")
    assert all(r.inserted == 0 and r.updated == 0 for r in counts if not r.applied)


def test_point_in_time_bounds(spark, sf001):
    con = compare.duck(sf001)
    past = store_jobs.point_in_time_store(spark, sf001, "1990-01-01 00:00:00")
    assert compare.diff(compare.rows_of_spark(past), compare.rows_of_duck(con, "SELECT * FROM neo_approaches")) == []
    future = store_jobs.point_in_time_store(spark, sf001, "2999-01-01 00:00:00")
    assert compare.diff(compare.rows_of_spark(future), compare.rows_of_duck(con, store_jobs.UPSERT_SQL)) == []


def test_point_in_time_matches_sql(spark, sf001):
    sql = store_jobs.UPSERT_SQL.replace(
        "FROM neo_staged)",
        "FROM neo_staged WHERE batch_id IN (SELECT batch_id FROM neo_staged GROUP BY 1 "
        "HAVING max(staged_at) <= TIMESTAMP '2022-01-01 00:00:00'))",
    )
    got = compare.rows_of_spark(store_jobs.point_in_time_store(spark, sf001))
    assert compare.diff(got, compare.rows_of_duck(compare.duck(sf001), sql)) == []


def test_range_layout_sorted_and_pruned(spark, sf001):
    out = store_jobs.range_layout(spark, sf001)
    con = compare.duck(sf001)
    assert compare.diff(compare.rows_of_spark(out), compare.rows_of_duck(con, "SELECT * FROM neo_approaches")) == []
    location = out.inputFiles()[0].split("/searching_date=")[0].replace("file:", "")
    for path in out.inputFiles()[:50]:
        p = path.replace("file:", "")
        values = [r[0] for r in duckdb.sql(f"SELECT miss_distance_km FROM read_parquet('{p}')").fetchall()]
        assert values == sorted(values)
    narrow = store.read_store(spark, location).filter(
        "searching_date >= DATE'2021-01-01' AND searching_date < DATE'2021-01-08' "
        "AND miss_distance_km >= 1e7 AND miss_distance_km < 2e7")
    plan = narrow._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "miss_distance_km" in plan.split("PushedFilters")[1]
