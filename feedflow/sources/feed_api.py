"""A Spark data source that fetches the feed for a date window from the feed service.

The window [start, end] (both ends included) is cut into sub-windows of at most
``window_days`` dates; each sub-window is one input partition, fetched by an
executor. Rows have the landed-feed schema (response_id, requested_at, start_date,
end_date, http_status, body), so every feed job can run on the result, and landing it
with ``json_landing``'s sink keeps later actions from fetching again.

Fetchers:
- ``http`` (default): GET ``url`` with ``start_date``, ``end_date`` and ``api_key``
  query parameters; failures are kept as rows with their status (0 when no answer).
- ``folder``: reads ``<folder>/<start>_<end>.json``; a missing file is status 404.
  It replays recorded responses, for tests and for re-runs without the service.

Usage::

    spark.dataSource.register(FeedSource)
    spark.read.format("neo_feed_api").option("start", "2024-01-01").option("end", "2024-01-31")
         .option("url", "https://...").option("api_key", key).load()
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FEED_SCHEMA = (
    "response_id BIGINT, requested_at TIMESTAMP_NTZ, start_date STRING, end_date STRING, "
    "http_status INT, body STRING"
)
DEFAULT_WINDOW_DAYS = 7


def sub_windows(start: dt.date, end: dt.date, days: int) -> list[tuple[dt.date, dt.date]]:
    """Consecutive closed windows of at most ``days`` dates covering [start, end]."""
    out = []
    lo = start
    while lo <= end:
        hi = min(lo + dt.timedelta(days=days - 1), end)
        out.append((lo, hi))
        lo = hi + dt.timedelta(days=1)
    return out


def response_id(start: dt.date, end: dt.date, fetched_at: dt.datetime) -> int:
    """A 63-bit id of one fetch, stable for the same window and fetch time."""
    digest = hashlib.sha256(f"{start}|{end}|{fetched_at.isoformat()}".encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 1


class WindowPartition(InputPartition):
    def __init__(self, start: str, end: str):
        super().__init__((start, end))
        self.start = start
        self.end = end


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.start = dt.date.fromisoformat(options["start"])
        self.end = dt.date.fromisoformat(options["end"])
        self.days = int(options.get("window_days", DEFAULT_WINDOW_DAYS))
        if self.end < self.start or self.days < 1:
            raise ValueError("need start <= end and window_days >= 1")

    def partitions(self):
        return [WindowPartition(a.isoformat(), b.isoformat()) for a, b in sub_windows(self.start, self.end, self.days)]

    def read(self, partition: WindowPartition):
        fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        status, body = fetch(self.options, partition.start, partition.end)
        rid = response_id(dt.date.fromisoformat(partition.start), dt.date.fromisoformat(partition.end), fetched_at)
        yield (rid, fetched_at, partition.start, partition.end, status, body)


def fetch(options: dict, start: str, end: str, feed: int | None = None) -> tuple[int, str]:
    """One fetch of [start, end], of one feed where ``feed`` names it; returns (status, body text)."""
    kind = options.get("fetcher", "http")
    if kind == "folder":
        path = os.path.join(options["folder"], f"{start}_{end}.json")
        if not os.path.exists(path):
            return 404, ""
        with open(path, encoding="utf-8") as f:
            return 200, f.read()
    if kind != "http":
        raise ValueError(f"unknown fetcher {kind!r}")
    asked = {"start_date": start, "end_date": end, "api_key": options.get("api_key", "")}
    query = urllib.parse.urlencode(asked if feed is None else {"feed_id": feed, **asked})
    timeout = float(options.get("timeout_seconds", "60"))
    try:
        with urllib.request.urlopen(f"{options['url']}?{query}", timeout=timeout) as r:
            return r.status, r.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError) as e:
        return 0, str(e)


class FeedSource(DataSource):
    """``spark.read.format("neo_feed_api")``: the feed for a date window, fetched in parallel."""

    @classmethod
    def name(cls):
        return "neo_feed_api"

    def schema(self):
        return FEED_SCHEMA

    def reader(self, schema):
        return FeedReader(self.options)


def read_feed_window(spark, start: str, end: str, **options):
    """Fetch [start, end] through the feed source (registering it on first use)."""
    spark.dataSource.register(FeedSource)
    reader = spark.read.format(FeedSource.name()).option("start", start).option("end", end)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
