"""Sharding by extendible hashing: a directory of hash prefixes, split only where needed.

Rows are dealt by the leading bits of a hash of their key. A shard that exceeds the byte
limit is split on one more bit, the others keep their prefix, so shards stay few and new
rows only ever split the shard they fall into. The last bits come from the rest of the row,
so a key of very many rows, such as null, is split over shards as well.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.text import read_documents, whole
from feedflow.operators.joins import BROADCAST_MAX_ROWS
from feedflow.session import run_dir, shared_dir

# Bits of the hash in use, and how many bits finer than an even split the sizes are taken.
HASH_BITS = 60
KEY_BITS = 40
FINER_BITS = 6


def _prefix(place: Column, depth: int) -> Column:
    return F.shiftrightunsigned(place, HASH_BITS - depth)


def build_directory(sized: DataFrame, limit: int) -> DataFrame:
    """The shards (``depth``, ``prefix``, ``shard_bytes``) for rows of ``place`` (the hash)
    and ``bytes``: every one holds at most ``limit`` bytes and its parent more.

    Bytes are summed by prefixes somewhat finer than an even split needs, and from those
    for all shorter ones. Only cells that are still too large are summed again by further
    bits. A cell that no bit can split, because all its rows are equal, stays whole.
    """
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    depth = min(HASH_BITS, max(0, math.ceil(math.log2(max(total / limit, 1)))) + FINER_BITS)
    root, found, open_cells = 0, [], None
    shared_dir(sized.sparkSession)
    while True:
        rows = sized.withColumn("cell", _prefix(F.col("place"), depth))
        if open_cells is not None:
            rows = rows.join(open_cells, _prefix(F.col("place"), root) == F.col("open_cell"), "left_semi")
        cells = rows.groupBy("cell").agg(F.sum("bytes").alias("bytes"))
        levels = F.explode(F.sequence(F.lit(root), F.lit(depth))).alias("depth")
        nodes = (
            cells.select("cell", "bytes", levels)
            .groupBy("depth", F.expr(f"shiftrightunsigned(cell, {depth} - depth)").alias("prefix"))
            .agg(F.sum("bytes").alias("shard_bytes"))
            .checkpoint()
        )
        full = nodes.filter(F.col("shard_bytes") > limit)
        parents = full.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        fits = nodes.filter(F.col("shard_bytes") <= limit).withColumn("parent", F.shiftright("prefix", 1))
        found.append(fits.join(parents, ["depth", "parent"], "left_semi").drop("parent"))
        if root == 0:
            found.append(fits.filter(F.col("depth") == 0).drop("parent"))
        left = full.filter(F.col("depth") == depth)
        if depth == HASH_BITS:
            found.append(left)
            break
        if left.isEmpty():
            break
        open_cells = left.select(F.col("prefix").alias("open_cell"))
        root, depth = depth, min(HASH_BITS, depth + FINER_BITS)
    directory = found[0]
    for more in found[1:]:
        directory = directory.unionByName(more)
    return directory


def assign_shards(
    docs: DataFrame, keys: list[str], size: Column, limit: int, max_broadcast: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """``docs`` with ``shard``, a "p" and the leading bits of its key's hash, and
    ``shard_bytes``.

    ``size`` gives a row's bytes. Rows with equal keys, nulls included, share a shard unless they
    exceed ``limit``; then they are split by their other columns. Only a single row, or copies
    equal in every column, can exceed it by themselves. Existing columns of these names are
    replaced.
    """
    docs = docs.drop("shard", "shard_bytes")
    others = [F.xxhash64(c) for c, kind in docs.dtypes if "map<" not in kind]
    key, row = F.xxhash64(*keys), F.xxhash64(*others) if others else F.lit(0).cast("long")
    place = F.shiftleft(F.shiftrightunsigned(key, 64 - KEY_BITS), HASH_BITS - KEY_BITS).bitwiseOR(
        F.shiftrightunsigned(row, 64 - HASH_BITS + KEY_BITS)
    )
    docs = docs.withColumn("_place", place)
    directory = build_directory(docs.select(F.col("_place").alias("place"), size.cast("long").alias("bytes")), limit)
    bits = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    named = directory.select(
        F.struct("depth", "prefix").alias("_node"), F.concat(F.lit("p"), bits).alias("shard"), "shard_bytes"
    ).checkpoint()
    depths = sorted(r[0] for r in named.select("_node.depth").distinct().collect()) or [0]
    nodes = [F.struct(F.lit(d).alias("depth"), _prefix(F.col("_place"), d).alias("prefix")) for d in depths]
    # shards don't overlap, so one of a row's prefixes is in the directory
    if named.count() <= max_broadcast:
        placed = docs.withColumn("_node", F.explode(F.array(*nodes)))
        return placed.join(F.broadcast(named), "_node").drop("_node", "_place")
    # too many shards to send to every task: the places alone are looked up, then the rows follow
    places = docs.select("_place").distinct().withColumn("_node", F.explode(F.array(*nodes)))
    return docs.join(places.join(named, "_node").drop("_node"), "_place").drop("_place")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write every shard to its own folder ``shard=<name>`` under ``path``. Spark deals the shards to
    tasks of about even size, so a large one may have several files."""
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def documents_by_shard(spark: SparkSession, tables_dir: str, limit: int = 64 << 20) -> DataFrame:
    """The documents written in shards of at most ``limit`` bytes of text, and for each the
    shard that it is read back from."""
    docs = read_documents(spark, tables_dir)
    path = run_dir(spark, "shards")
    sharded = assign_shards(docs, ["doc_id"], F.octet_length(whole("text")), limit)
    write_shards(sharded, path)
    return spark.read.schema(sharded.schema).parquet(path).select("doc_id", "shard", "shard_bytes", F.octet_length(whole("text")).alias("bytes"))
