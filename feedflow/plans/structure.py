"""The structure of landed bodies, whatever it is: a change of the feed's format shows here first."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators.dedupe import drop_copies_wide
from feedflow.sources.tables import FEED, read_table

# Keys right below this member are dates and count as one.
BY_DATE = "$.near_earth_objects"
TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
VALUES = "requested_at timestamp_ntz, path string, json_type string, n long"


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def value_counts(body: str | None) -> Counter:
    """How many values of each (path, type) a body holds; none unless it is one JSON value."""
    found: Counter = Counter()
    try:
        # numbers stay text: only their type matters, and some are too long to convert
        waiting = [("$", json.loads(body or "", parse_constant=_no_constant, parse_int=len, parse_float=len))]
    except (ValueError, RecursionError):
        return found
    while waiting:
        path, value = waiting.pop()
        found[path, TYPES[type(value)]] += 1
        if isinstance(value, dict):
            waiting += ((f"{path}.*" if path == BY_DATE else f"{path}.{k}", v) for k, v in value.items())
        elif isinstance(value, list):
            waiting += ((f"{path}[]", v) for v in value)
    return found


def feed_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path in the landed bodies with the types of its values: how many there are, in how many
    responses, and when the first and last of these were fetched.

    A body is reduced to its distinct paths where it is read, so no text is shuffled.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, body in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                if found := value_counts(body):
                    paths, types = zip(*found, strict=True)
                    columns = [pa.array([at.as_py()] * len(found), batch.schema.field(0).type), pa.array(paths), pa.array(types), pa.array(found.values())]
                    yield pa.RecordBatch.from_arrays(columns, names=["requested_at", "path", "json_type", "n"])

    once = drop_copies_wide(read_table(spark, tables_dir, FEED), ["response_id"])
    return once.select("requested_at", "body").mapInArrow(profile, VALUES).groupBy("path", "json_type").agg(
        F.sum("n").alias("occurrences"), F.count("*").alias("responses"),
        F.min("requested_at").alias("first_seen"), F.max("requested_at").alias("last_seen"),
    )
