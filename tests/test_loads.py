"""Landing, export, quarantine, the daily load and the history rebuild."""

import datetime as dt
import json

import duckdb
import pytest

import brute_feed as bf
import compare
from feedflow.sources import landing
from pyspark.sql import functions as F

from tables import body, small_feed_map, write_tables


@pytest.fixture(scope="module")
def feed_rows(sf001):
    return duckdb.sql(f"SELECT * FROM read_parquet('{sf001}/neo_feed.parquet')").df().to_dict("records")


def test_landed_lines_reparse_equal(spark, sf001, tmp_path, feed_rows):
    rows = [r for r in bf.distinct_responses(feed_rows) if r["http_status"] == 200][:5]
    ids = [r["response_id"] for r in rows]
    df = spark.read.parquet(f"{sf001}/neo_feed.parquet").filter(F.col("response_id").isin(ids))
    df = df.dropDuplicates(["response_id"]).orderBy("response_id")
    folder = str(tmp_path / "landed")
    landing.land_json(df, folder)
    landing.land_json(df.limit(2), folder)
    lines = [json.loads(r.value) for r in spark.read.text(folder).collect()]
    assert len(lines) == 2
    originals = {r["response_id"]: json.loads(r["body"])["near_earth_objects"] for r in rows}
    for line in lines:
        assert line["near_earth_objects"] == originals[line["response_id"]]


def _expected_daily_store(con, feed_rows):
    accepted = bf.accepted_responses(feed_rows)
    last = max(accepted, key=lambda t: (t[0]["requested_at"], t[0]["response_id"]))[0]
    as_of = dt.date.fromisoformat(last["end_date"])
    start = (as_of - dt.timedelta(days=3)).isoformat()
    cands = [r for r in bf.distinct_responses(feed_rows)
             if r["start_date"] == start and r["end_date"] == as_of.isoformat() and r["http_status"] == 200]
    batch = max(cands, key=lambda r: (r["requested_at"], r["response_id"]))
    rows = sorted(bf.flatten([batch]), key=lambda r: (r["date_pos"], r["object_pos"]))
    final = {(r[0], r[7]): r for r in con.execute("SELECT * FROM neo_approaches").fetchall()}
    for r in rows:
        final[(r["id"], r["searching_date"])] = tuple(r[c] for c in landing.CSV_COLUMNS)
    return [tuple(compare._norm(v) for v in r) for r in final.values()]


STEPS = ["fetch", "validate", "land", "flatten", "export", "metrics", "create", "stage", "publish", "select"]


@pytest.fixture()
def small_feed(spark, tmp_path):
    b = body(small_feed_map())
    rows = [(1, dt.datetime(2024, 1, 4, 9), "2024-01-01", "2024-01-04", 200, b)]
    return spark.read.parquet(write_tables(spark, tmp_path / "t", neo_feed=rows) + "/neo_feed.parquet")


def _expected_backfill(feed_rows):
    best = {}
    for r, _neo in sorted(bf.accepted_responses(feed_rows), key=lambda t: (t[0]["requested_at"], t[0]["response_id"])):
        rows = sorted(bf.flatten([r]), key=lambda x: (x["date_pos"], x["object_pos"]))
        kept = {}
        for x in rows:
            kept[(x["id"], x["searching_date"])] = x
        if any(x["name"] is not None and len(x["name"]) > 256 for x in kept.values()):
            continue
        best.update(kept)
    return [tuple(compare._norm(x[c]) for c in landing.CSV_COLUMNS) for x in best.values()]
