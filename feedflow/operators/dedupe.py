"""Removal of repeated deliveries and keep-last-per-key selection.

Both are grouped aggregations, so Spark combines rows map-side before the shuffle:
a key or a group of copies holding a large share of the rows is collapsed in each
map task and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables where rows equal in ``keys`` are identical copies."""
    return df.dropDuplicates(list(keys))


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row with the largest ``order`` tuple; the order must be unique per key.

    Implemented as ``max(struct(order..., row...))`` per key: a partial aggregate that
    stays bounded however many rows share one key.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], F.struct(*payload).alias("_row"))
    last = df.groupBy(*keys).agg(F.max(packed).alias("_last"))
    return last.select(
        *keys,
        *[F.col("_last")[c].alias(c) for c in order],
        *[F.col("_last._row")[c].alias(c) for c in payload],
    ).select(*df.columns)

# Largest number of repeated keys sent to every task as a broadcast set.
REPEATED_KEYS_BROADCAST_MAX = 1_000_000


def _file_positions(df: DataFrame):
    """(file path, row index) of every row when ``df`` reads Parquet files directly."""
    try:
        probe = df.select("_metadata.file_path", "_metadata.row_index")
        probe.schema  # resolves the columns now, so other inputs fall back here
        return F.col("_metadata.file_path"), F.col("_metadata.row_index"), probe
    except Exception:
        return None


def drop_copies_wide(df: DataFrame, keys: Sequence[str], max_broadcast: int = REPEATED_KEYS_BROADCAST_MAX) -> DataFrame:
    """``drop_copies`` for rows with large payloads (such as response bodies).

    Only the key columns are shuffled to find keys that occur more than once; that
    set is broadcast once its size is checked by counting it. Rows with a unique key
    pass through untouched. For a repeated key, when the rows come straight from
    Parquet files, the copy at the smallest (file, row index) is chosen from the key
    and position columns alone and joined back by broadcast, so no payload is
    shuffled; for other inputs the repeated rows go through a de-duplicating
    aggregation, copies collapsing in each task before the shuffle. A repeated-key
    set too large to broadcast sends every row through that aggregation.
    """
    keys = list(keys)
    repeated = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")).filter("_copies > 1").select(*keys)
    )
    n = repeated.count()
    if n == 0:
        return df
    if n > max_broadcast:
        return df.dropDuplicates(keys)
    positions = _file_positions(df)
    if positions is not None:
        path, index, _probe = positions
        located = df.select("*", F.struct(path.alias("f"), index.alias("i")).alias("_at"))
        first = (
            located.join(F.broadcast(repeated), keys, "left_semi")
            .groupBy(*keys)
            .agg(F.min("_at").alias("_keep"))
        )
        tagged = located.join(F.broadcast(first), keys, "left")
        kept = tagged.filter(F.col("_keep").isNull() | (F.col("_at") == F.col("_keep")))
        return kept.select(*df.columns)
    tagged = df.join(F.broadcast(repeated.withColumn("_repeated", F.lit(True))), keys, "left")
    single = tagged.filter(F.col("_repeated").isNull()).drop("_repeated")
    multi = tagged.filter(F.col("_repeated")).drop("_repeated").dropDuplicates(keys)
    return single.unionByName(multi).select(*df.columns)
