"""SimHash near-duplicates: tiles of fingerprints compared exactly, bit by bit.

Two fingerprints that differ in three bits at most agree in two of five blocks of bits.
Each pair of blocks deals the distinct fingerprints into tiles; inside a tile, sorted by
population count, numpy compares every pair whose counts are close enough to match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.components import connected_components
from feedflow.llm.text import number_rows, read_documents
from feedflow.session import shared_dir

SEED = 42
# Fingerprints in a tile; larger ones are cut up.
TILE = 4096
# Hashes whose bits are counted at a time.
CHUNK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """The fingerprint as a signed 64-bit number: a bit is set if it is in over half the
    hashes of the text's word shingles, repeats included. Only A-Z are lower-cased."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False))
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        part = hashes[at : at + CHUNK]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def add_simhash(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with ``fp``, the fingerprint of its whole text (zero without words)."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fp", fingerprint(text))


def _blocks(radius: int) -> list[int]:
    """Masks of two blocks each, out of ``radius`` + 2."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _tiles(prints: DataFrame, radius: int) -> DataFrame:
    """Distinct ``fp`` dealt to tiles: ``tile``, ``ones`` (its population count), ``fp``.

    A tile of more than ``TILE`` is cut by population count and a hash. Its parts meet in
    pairs, each a tile of its own, but for pairs whose counts differ beyond the radius.
    """
    fp = F.col("fp")
    keys = F.array(*[F.xxhash64(F.lit(i), fp.bitwiseAND(_signed(m))) for i, m in enumerate(_blocks(radius))])
    dealt = prints.select("fp", F.bit_count("fp").alias("ones"), F.explode(keys).alias("tile"))
    counted = dealt.groupBy("tile", "ones").agg(F.count("*").alias("n"))
    large = (
        counted.groupBy("tile").agg(F.sum("n").alias("all"), F.max("n").alias("most")).filter(F.col("all") > TILE)
        .select("tile", F.ceil(F.col("most") / TILE).cast("int").alias("parts"))
    )
    marked = dealt.join(large, "tile", "left")
    own = F.struct("ones", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int").alias("part"))
    near = F.explode(F.sequence(F.col("ones") - radius, F.col("ones") + radius)).alias("near")
    pairs = (
        marked.filter(F.col("parts").isNotNull()).select("tile", "ones", "fp", "parts", own.alias("own"), near)
        .select("tile", "ones", "fp", "own", "near", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        .withColumn("met", F.struct(F.col("near").alias("ones"), "part"))
        .select(F.xxhash64("tile", F.least("own", "met"), F.greatest("own", "met")).alias("tile"), "ones", "fp")
    )
    return marked.filter(F.col("parts").isNull()).select("tile", "ones", "fp").union(pairs)


def _linked(tile: np.ndarray, ones: np.ndarray, fp: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links that join what is within the radius, for rows sorted by tile and count.

    Each row is compared with the next one, the one after, and so on, all rows at once; it
    drops out when its tile ends or counts lie too far apart. A link between rows that
    earlier links have joined is left out, so a group of copies gives few.
    """
    root, at, step, found = np.arange(len(fp)), np.arange(len(fp)), 0, []
    while len(at):
        step += 1
        at = at[at + step < len(fp)]
        to = at + step
        at = at[(tile[at] == tile[to]) & (ones[to] - ones[at] <= radius)]
        to = at + step
        match = np.bitwise_count(fp[at] ^ fp[to]) <= radius
        a, b = at[match], to[match]
        fresh = root[a] != root[b]
        if fresh.any():
            a, b = a[fresh], b[fresh]
            found.append((fp[a], fp[b]))
            while (apart := root[a] != root[b]).any():
                high, low = np.maximum(root[a], root[b])[apart], np.minimum(root[a], root[b])[apart]
                np.minimum.at(root, high, low)
                while (root[root] != root).any():
                    root = root[root]
    none = np.empty(0, np.uint64)
    a, b = (np.concatenate([none, *(pair[i] for pair in found)]).view(np.int64) for i in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def link_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) between the distinct ``fp`` of ``prints`` that join exactly those
    which chains of pairs at most ``radius`` bits apart join."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([r, c.to_numpy(zero_copy_only=False)]) for r, c in zip(rest, batch.columns, strict=True)]
            cut = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
            whole, rest = [c[:cut] for c in rows], [c[cut:] for c in rows]
            yield _linked(whole[0], whole[1], whole[2].view(np.uint64), radius)
        yield _linked(rest[0], rest[1], rest[2].astype(np.int64).view(np.uint64), radius)

    tiles = _tiles(prints, radius).select(F.col("tile"), F.col("ones").cast("long"), "fp")
    return tiles.repartition("tile").sortWithinPartitions("tile", "ones").mapInArrow(compare, "a long, b long")


def _rooted(classes: DataFrame, radius: int) -> DataFrame:
    """``classes``, one row for each ``fp``, with ``root``, the same for all in reach."""
    members = connected_components(link_fingerprints(classes.select("fp"), radius)).withColumnRenamed("node", "fp")
    return classes.join(members, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` (the least ``doc_id`` in reach over links of at
    most ``radius`` differing bits) for every row of ``docs``.

    Documents without words share the zero fingerprint and are linked like any other. A
    null ``doc_id`` names a component only if nothing else in it has an id.
    """
    shared_dir(docs.sparkSession)
    prints = add_simhash(docs.select("doc_id", "text"), "text", shingle).select("doc_id", "fp").checkpoint()
    rooted = _rooted(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), radius)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.select("fp", "root").join(named, "root").select("fp", "component_id"), "fp")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Exactly one row of ``docs`` for each group of near-duplicates: the one with the least
    ``doc_id``, or any if none has an id.

    Rows are told apart by number, so different texts stay even if their ids are null or
    equal.
    """
    shared_dir(docs.sparkSession)
    rows = number_rows(docs)
    texts = rows.select("row", "doc.doc_id", "doc.text")
    prints = add_simhash(texts, "text", shingle).select("row", "doc_id", "fp").checkpoint()
    lead = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("lead")
    rooted = _rooted(prints.groupBy("fp").agg(lead), radius)
    leads = rooted.groupBy("root").agg(F.min("lead").alias("lead")).select("lead.row")
    return rows.join(leads, "row", "left_semi").select("doc.*")


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates it belongs to."""
    groups = near_duplicate_groups(read_documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
