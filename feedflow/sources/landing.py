"""Landing and export sinks for the feed.

Landed JSON: one document per line, ``{"response_id": ..., "near_earth_objects": {...}}``,
holding the response's date map exactly as fetched (every field, unknown ones and bad
records included). CSV export: the eight approach columns with a header line.
Both sinks replace earlier output in their folder and are read back typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions import feed as ff

LANDED_DDL = "response_id BIGINT, near_earth_objects MAP<STRING, STRING>"
CSV_COLUMNS = ff.APPROACH_COLUMNS
CSV_DDL = ", ".join(f"{c} {t}" for c, t in zip(ff.APPROACH_COLUMNS, ff.APPROACH_TYPES))
# CSV settings for an exact round trip: RFC-style quote doubling, no white-space
# trimming (Spark trims on write by default), and multi-line records for names
# holding line breaks. Nulls are written as unquoted empty fields and empty strings
# as "". On reading, the parser turns an unquoted empty field into the null marker
# U+0000 and a quoted one into "", so only real nulls come back null (a name that is
# exactly U+0000 is the one value that does not survive).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}
CSV_READ_OPTIONS = {
    **CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "nullValue": "\u0000", "emptyValue": "",
}


def raw_date_map(body: Column, status: Column) -> Column:
    """The text of the body's ``near_earth_objects`` value, for status 200 bodies whose
    value is a JSON object; null otherwise."""
    doc = ff.parse_envelope(body, status, ff.RAW_ENVELOPE_DDL)
    raw = doc["response"]["near_earth_objects"]
    return F.when(doc["whole"] & F.json_object_keys(raw).isNotNull(), raw)


def landed_lines(responses: DataFrame) -> DataFrame:
    """One JSON line per response with a usable date map (column ``value``)."""
    raw = raw_date_map(F.col("body"), F.col("http_status"))
    rows = responses.select("response_id", raw.alias("raw")).filter(F.col("raw").isNotNull())
    line = F.concat(
        F.lit('{"response_id":'), F.col("response_id").cast("string"),
        F.lit(',"near_earth_objects":'), F.col("raw"), F.lit("}"),
    )
    return rows.select(line.alias("value"))


def land_json(responses: DataFrame, folder: str) -> None:
    """Write the landed lines of ``responses`` to ``folder``, replacing earlier output."""
    landed_lines(responses).write.mode("overwrite").text(folder)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed documents parsed back: response_id and the date map (days as raw text)."""
    text = spark.read.text(folder)
    doc = F.from_json(F.col("value"), LANDED_DDL, {"mode": "FAILFAST"})
    return text.select(doc.alias("d")).select("d.response_id", "d.near_earth_objects")


def export_csv(rows: DataFrame, folder: str) -> None:
    """Write the eight approach columns as CSV with a header, replacing earlier output."""
    writer = rows.select(*CSV_COLUMNS).write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(folder)


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The exported CSV read back with the approach schema."""
    reader = spark.read.schema(CSV_DDL)
    for k, v in CSV_READ_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(folder)
