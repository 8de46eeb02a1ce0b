"""A step log kept as small marker tables in a job's folder, so a stopped job can be
started again and skip the steps that finished."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

MARKER_DDL = "step STRING, finished_at TIMESTAMP"


class StepLog:
    """Markers under ``folder``, one sub-folder per finished step.

    The finished steps are read once, in one listing, when the log is opened; a
    marker only counts once its write has committed (a half-written one reads empty).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.finished = self._read_finished()

    def _read_finished(self) -> set[str]:
        try:
            rows = self.spark.read.schema(MARKER_DDL).json(f"{self.folder}/*").select("step").collect()
        except AnalysisException:
            return set()
        return {r.step for r in rows}

    def done(self, step: str) -> bool:
        return step in self.finished

    def mark(self, step: str) -> None:
        row = [(step, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, MARKER_DDL).coalesce(1).write.mode("overwrite").json(
            f"{self.folder}/{step}"
        )
        self.finished.add(step)
