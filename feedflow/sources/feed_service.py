"""A Spark data source that asks a feed service for a date window, feed by feed.

The window is cut into sub-windows, fetched in parallel: an input partition is one sub-window of
up to ``feeds_per_task`` feeds. A refused request is repeated until it is answered with status
200 or the service has nothing more to say. The bodies are returned as received.

Options: ``start`` and ``end`` (both included), ``window_days``, ``feeds`` (ids, comma-separated),
``only`` (start dates of the sub-windows to ask for, by default all), and the service:

- ``url``: a web service, asked up to ``attempts`` times with growing pauses of
  ``wait_seconds``. An answer that never came is not counted.
- ``recorded``: a folder of answers written by ``record_answers``, played back in order.

Usage::

    spark.dataSource.register(FeedService)
    spark.read.format("feed_service").options(start="2024-01-01", end="2024-01-31", feeds="1,2", url="https://...").load()
"""

from __future__ import annotations

import datetime as dt
import time
from collections import defaultdict
from collections.abc import Iterator

from pyarrow import dataset, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from feedflow.sources.feed_api import fetch, sub_windows

ANSWERS_DDL = "feed_id BIGINT, start_date DATE, end_date DATE, attempts INT, http_status INT, body STRING"
WINDOW_DAYS = 4
FEEDS_PER_TASK = 100
OK = 200


class WebService:
    """Answers from a web address."""

    def __init__(self, options: dict):
        self.options = options
        self.attempts = int(options.get("attempts", 5))
        self.wait = float(options.get("wait_seconds", 1))

    def answers(self, feed: int, start: dt.date, end: dt.date) -> Iterator[tuple[int, str]]:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.wait * 2 ** (attempt - 1))
            status, body = fetch(self.options, start.isoformat(), end.isoformat(), feed)
            if status:
                yield status, body


class RecordedService:
    """Recorded answers, in the order in which the service gave them."""

    def __init__(self, folder: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.day, self.recorded = None, {}

    def answers(self, feed: int, start: dt.date, end: dt.date) -> Iterator[tuple[int, str]]:
        if self.day != start:
            self.day, self.recorded = start, self._read(start)
        for _, status, body in sorted(self.recorded.get((feed, end), [])):
            yield status, body

    def _read(self, start: dt.date) -> dict:
        """All answers for windows that begin on ``start``, by feed and end."""
        at, found = f"{self.folder}/start={start.isoformat()}", defaultdict(list)
        if self.files.get_file_info(at).type == fs.FileType.Directory:
            for row in dataset.dataset(at, filesystem=self.files, format="parquet").to_table().to_pylist():
                found[row["feed_id"], row["end_date"]].append((row["attempt"], row["http_status"], row["body"]))
        return found


def record_answers(service: DataFrame, folder: str) -> None:
    """Write the answers in ``service`` (``feed_id``, ``start_date``, ``end_date``, ``attempt``,
    ``http_status``, ``body``) to ``folder``, laid out by the first date of their window."""
    answers = service.select(
        "feed_id", "end_date", "attempt", "http_status", "body", F.date_format("start_date", "yyyy-MM-dd").alias("start")
    )
    # a window's answers are spread by feed as well, so a popular date has several writers
    spread = answers.repartition("start", F.floor(F.col("feed_id") / FEEDS_PER_TASK))
    spread.write.mode("overwrite").partitionBy("start").parquet(folder)


class Requests(InputPartition):
    def __init__(self, start: dt.date, end: dt.date, feeds: list[int]):
        super().__init__((start, end))
        self.start, self.end, self.feeds = start, end, feeds


class ServiceReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        if not ("url" in options) ^ ("recorded" in options):
            raise ValueError("name one service: url or recorded")
        self.start, self.end = (dt.date.fromisoformat(options[k]) for k in ("start", "end"))
        self.days = int(options.get("window_days", WINDOW_DAYS))
        if self.end < self.start or self.days < 1:
            raise ValueError("need start <= end and window_days >= 1")

    def partitions(self) -> list[Requests]:
        feeds = [int(f) for f in self.options.get("feeds", "").split(",") if f]
        size = int(self.options.get("feeds_per_task", FEEDS_PER_TASK))
        only = self.options.get("only")
        wanted = None if only is None else set(only.split(","))
        asked = [w for w in sub_windows(self.start, self.end, self.days) if wanted is None or w[0].isoformat() in wanted]
        # Spark reads a source without partitions as one that was never asked
        return [Requests(*w, feeds[i : i + size]) for w in asked for i in range(0, len(feeds), size)] or [
            Requests(self.start, self.end, [])
        ]

    def read(self, partition: Requests) -> Iterator[tuple]:
        service = WebService(self.options) if "url" in self.options else RecordedService(self.options["recorded"])
        for feed in partition.feeds:
            attempts, status, body = 0, None, None
            for status, body in service.answers(feed, partition.start, partition.end):
                attempts += 1
                if status == OK:
                    break
            yield feed, partition.start, partition.end, attempts, status, body


class FeedService(DataSource):
    """``spark.read.format("feed_service")``: the last answer to every request of a window."""

    @classmethod
    def name(cls) -> str:
        return "feed_service"

    def schema(self) -> str:
        return ANSWERS_DDL

    def reader(self, schema) -> ServiceReader:
        return ServiceReader(self.options)


def ask_service(spark: SparkSession, start: str, end: str, feeds: list[int], **options: str) -> DataFrame:
    """The answers for ``start`` to ``end``. Every action asks again, so land them first."""
    spark.dataSource.register(FeedService)
    named = {"start": start, "end": end, "feeds": ",".join(map(str, feeds)), **options}
    return spark.read.format(FeedService.name()).options(**named).load()
