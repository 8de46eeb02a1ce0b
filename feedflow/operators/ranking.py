"""Ranking operators: global top-k, top-k per group and a global dense rank that does
not funnel every row through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    The partition numbers of a layout are used twice (per-partition results and the
    offsets between partitions); the checkpoint fixes them once, survives the loss of
    an executor, and holds nothing in executor memory.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by a total ``order``, numbered 1..k.

    ``orderBy().limit()`` becomes a per-partition top-k merged on one node, so only
    k rows per task move; the numbering then runs over those k rows alone.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k within it.

    The ``row_number() <= k`` filter lets Spark insert a group limit before the
    shuffle, so a group's excess rows are dropped in the map tasks.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def dense_rank_global(df: DataFrame, value: str, rank_name: str, descending: bool = True) -> DataFrame:
    """``df`` with the dense rank of ``value`` over the whole table (1 = largest when
    ``descending``); rows with a null value must be filtered out first.

    A window without a partition would move every row into one task. Instead the distinct
    values are laid out in order and numbered, and joined back. Rows that share a value
    are never sorted, so a common value costs no more than a rare one.
    """
    laid = lay_out(df.select(value).distinct(), [value])
    ranked = running_sum(laid.withColumn("_one", F.lit(1)), "_one", "_nth")
    nth = F.lit(laid.count() + 1) - F.col("_nth") if descending else F.col("_nth")
    return df.join(ranked.select(value, nth.cast("int").alias(rank_name)), value).select(*df.columns, rank_name)


def lay_out(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` range-partitioned and numbered in the global order of ``order`` (nulls
    first): ``_part`` is the partition, ``_pos`` the 1-based position inside it.

    Rows with equal ``order`` values share a partition; no task holds more than its
    range, however the rows are distributed over any leading column.
    """
    cols = [F.col(c).asc_nulls_first() for c in order]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(parts, *cols).withColumn("_part", F.spark_partition_id())
    w = Window.partitionBy("_part").orderBy(*cols)
    return _cut(spread.withColumn("_pos", F.row_number().over(w)))


def with_predecessor(df: DataFrame, order: list[str], carry: list[str]) -> DataFrame:
    """``df`` laid out by ``lay_out`` with ``_prev_<c>`` for each column in ``carry``: its
    value in the row just before, in the global order (null for the first row), and
    ``_has_prev``.

    Each partition looks back within itself; the first row of a partition takes the
    last row of the nearest non-empty partition before it (a table of one row per
    partition, broadcast).
    """
    local = lay_out(df, order)
    w = Window.partitionBy("_part").orderBy("_pos")
    local = local.select("*", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in carry])
    last = local.groupBy("_part").agg(F.max_by(F.struct(*carry), F.col("_pos")).alias("_last"))
    before = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_before"))
    out = local.join(F.broadcast(before), "_part")
    for c in carry:
        out = out.withColumn(
            f"_prev_{c}", F.when(F.col("_pos") == 1, F.col("_before")[c]).otherwise(F.col(f"_prev_{c}"))
        )
    return out.withColumn("_has_prev", (F.col("_pos") > 1) | F.col("_before").isNotNull()).drop("_before")


def running_sum(df: DataFrame, value: str, name: str) -> DataFrame:
    """For rows laid out by ``lay_out``, the sum of ``value`` over all rows up to and
    including this one in the global order: a running sum inside each partition plus
    the totals of the partitions before it (one row per partition, broadcast)."""
    w = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_run", F.sum(F.col(value)).over(w))
    totals = local.groupBy("_part").agg(F.max_by("_run", "_pos").alias("_t"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_run") + F.col("_off")).drop("_run", "_off")


def running_count(df: DataFrame, flag: str, name: str) -> DataFrame:
    """For rows laid out by ``lay_out``, how many rows up to this one have ``flag`` set."""
    counted = running_sum(df.withColumn("_flag", F.col(flag).cast("long")), "_flag", name)
    return counted.drop("_flag")
