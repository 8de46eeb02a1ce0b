"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.session import run_dir
from feedflow.sources.tables import read_table

# Words are runs of anything but the six ASCII blanks.
BLANK = r"[\x20\x09-\x0D]"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def number_rows(docs: DataFrame) -> DataFrame:
    """``row``, a number that no other row has, and ``doc``, the columns of ``docs``.

    Ids may be null or repeat. The rows are written to a folder of this run, so that each
    keeps its number however often they are read.
    """
    path = run_dir(docs.sparkSession, "rows")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often it is used.

    A plain Python variable would repeat the expression at each use, and inside a
    lambda once for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole(text: str | Column) -> Column:
    """The text, or the empty text for null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words_of(pieces: Column) -> Column:
    """The words among the pieces of a text split at each blank."""
    return F.array_remove(pieces, "")
