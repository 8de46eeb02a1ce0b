"""The feed data source, replaying recorded responses from a folder."""

import datetime as dt
import json

import duckdb
import pytest

from feedflow.operators import feed as feed_ops
from feedflow.sources.feed_api import read_feed_window, sub_windows
from tables import body


def test_sub_windows_cover_the_range_without_overlap():
    w = sub_windows(dt.date(2024, 1, 1), dt.date(2024, 1, 17), 7)
    assert w == [(dt.date(2024, 1, 1), dt.date(2024, 1, 7)), (dt.date(2024, 1, 8), dt.date(2024, 1, 14)),
                 (dt.date(2024, 1, 15), dt.date(2024, 1, 17))]


def test_folder_replay_feeds_the_flatten(spark, sf001, tmp_path):
    rows = duckdb.sql(
        f"SELECT DISTINCT ON (start_date, end_date) start_date, end_date, body "
        f"FROM read_parquet('{sf001}/neo_feed.parquet') WHERE http_status = 200 "
        f"ORDER BY start_date, end_date, requested_at DESC").fetchall()
    # Record three consecutive 4-day windows and leave a gap for a missing answer.
    first = dt.date.fromisoformat(rows[0][0])
    chosen = {}
    for k in range(3):
        lo = first + dt.timedelta(days=4 * k)
        hi = lo + dt.timedelta(days=3)
        match = [b for s, e, b in rows if s == lo.isoformat() and e == hi.isoformat()]
        body = match[0] if match else json.dumps({"near_earth_objects": {}})
        (tmp_path / f"{lo}_{hi}.json").write_text(body, encoding="utf-8")
        chosen[(lo.isoformat(), hi.isoformat())] = body
    end = first + dt.timedelta(days=15)
    got = read_feed_window(spark, first.isoformat(), end.isoformat(), fetcher="folder", folder=str(tmp_path),
                           window_days=4)
    out = {(r.start_date, r.end_date): (r.http_status, r.body) for r in got.collect()}
    assert len(out) == 4
    for key, body in chosen.items():
        assert out[key] == (200, body)
    missing = [v for k, v in out.items() if k not in chosen]
    assert missing == [(404, "")]
    parsed = feed_ops.parse_responses(got)
    assert parsed.filter("accepted").count() == 3


def test_http_fetch_failure_is_a_row_not_an_error():
    from feedflow.sources.feed_api import fetch

    # Port 9 on the local host is closed here, so the request is refused at once.
    status, text = fetch({"url": "http://127.0.0.1:9/feed", "timeout_seconds": "5"}, "2024-01-01", "2024-01-07")
    assert status == 0 and text
