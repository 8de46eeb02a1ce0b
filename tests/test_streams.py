"""Streaming jobs equal their batch counterparts, across several micro-batches,
out-of-order arrival and restarts."""

import datetime as dt
from collections import Counter

import duckdb

import brute_feed as bf
import compare
from feedflow.plans import sales, streams
from feedflow.sources import store
from feedflow.streaming import jobs
from tables import APPROACH_DDL, STAGED_DDL


def same(a, b):
    return compare.diff(compare.rows_of_spark(a), compare.rows_of_spark(b)) == []


def test_stream_dedupe_feed(spark, sf001):
    got = streams.stream_dedupe_feed(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/neo_feed.parquet")
    assert same(got.select(*raw.columns), raw.dropDuplicates(["response_id"]))


def test_stream_price_totals_equal_batch(spark, sf001):
    assert same(streams.stream_price_totals_by_code(spark, sf001), sales.totals_by_code(spark, sf001))


def test_stream_fetch_counts(spark, sf001):
    got = {r.day: (r.responses, r.accepted) for r in streams.stream_fetch_counts_by_day(spark, sf001).collect()}
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{sf001}/neo_feed.parquet')").df().to_dict("records")
    day = lambda r: r["requested_at"].date()
    responses = Counter(map(day, bf.distinct_responses(rows)))
    accepted = Counter(day(r) for r, _neo in bf.accepted_responses(rows))
    assert got == {d: (n, accepted[d]) for d, n in responses.items()}


D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
T = dt.datetime(2024, 1, 5)


def staged(batch, seq, id_, d, name):
    return (batch, seq, T, id_, name, False, 1.0, 2.0, 3.0, float(seq), d)


def test_staged_stream_upsert_restart_continues(spark, tmp_path):
    base = spark.createDataFrame([(1, "a", False, 1.0, 2.0, 3.0, 0.0, D1)], APPROACH_DDL)
    src = tmp_path / "staged"
    schema = spark.createDataFrame([], STAGED_DDL).schema
    location, work = str(tmp_path / "store"), str(tmp_path / "work")
    store.create_table(spark, location, seed=base)
    spark.createDataFrame([staged(2, 1, 1, D1, "two")], STAGED_DDL).write.parquet(str(src / "part=0"))
    jobs.staged_upsert_stream(spark, str(src / "part=*"), schema, base, location, work)
    spark.createDataFrame([staged(1, 1, 1, D1, "one"), staged(1, 2, 5, D2, "five")], STAGED_DDL).write.parquet(
        str(src / "part=1"))
    jobs.staged_upsert_stream(spark, str(src / "part=*"), schema, base, location, work)
    got = sorted((r.id, r.name) for r in store.read_store(spark, location).collect())
    assert got == [(1, "two"), (5, "five")]


def test_rows_without_a_date_go_when_their_batch_is_rejected(spark, tmp_path):
    # Made-up batch in two files: the second part's null id rejects the first part's row.
    for i, row in enumerate([staged(1, 1, 7, None, "no-date"), staged(1, 2, None, D1, "bad")]):
        spark.createDataFrame([row], STAGED_DDL).coalesce(1).write.parquet(str(tmp_path / "staged" / f"part={i}"))
    base, location = spark.createDataFrame([(1, "a", False, 1.0, 2.0, 3.0, 0.0, D1)], APPROACH_DDL), str(tmp_path / "store")
    store.create_table(spark, location, seed=base)
    schema = spark.createDataFrame([], STAGED_DDL).schema
    jobs.staged_upsert_stream(spark, str(tmp_path / "staged" / "part=*"), schema, base, location, str(tmp_path / "work"), max_files=1)
    assert same(store.read_store(spark, location), base)
