"""Best-fit packing of token sequences, in bulk.

Pieces of one length are interchangeable, and so are sequences with the same gap. Pieces
are sorted by length over the cluster, longest first, and all of one length make a step:
each takes the smallest gap that holds it, the first ranks where many want the same gap;
gaps shrink, and what found none opens new sequences. A step needs only how many
pieces and gaps there are of each size, at most one entry for each length up to the
capacity, so the sweep over gaps is a search in a short sorted list however many
pieces there are. Every task then looks up the places of its own pieces by rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedflow.llm.text import read_documents
from feedflow.llm.tokens import encoder, tokenizer_path
from feedflow.operators.ranking import lay_out
from feedflow.session import shared_dir

CAPACITY = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def match_gaps(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go, given how many there are of each length: rows of (length, first
    rank, first sequence, offset), each for a run of ranks in as many sequences."""
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: runs of (first sequence, count)
    sizes: list[int] = []
    places, opened = [], 0

    def leave(size: int, first: int, n: int) -> None:
        if size and not gaps[size]:
            insort(sizes, size)
        if size:
            gaps[size].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total and (at := bisect_left(sizes, length)) < len(sizes):
            size = sizes[at]
            first, n = gaps[size].pop()
            taken = min(n, total - rank)
            places.append((length, rank, first, capacity - size))
            if taken < n:
                gaps[size].append((first + taken, n - taken))
            elif not gaps[size]:
                sizes.pop(at)
            rank += taken
            leave(size - length, first, taken)
        each = capacity // length
        while rank < total:  # whole new sequences first, then one for what is left
            n = max(1, (total - rank) // each)
            used = min(each, total - rank)
            places.extend((length, rank + k * n, opened, k * length) for k in range(used))
            leave(capacity - used * length, opened, n)
            rank, opened = rank + used * n, opened + n
    return np.array(places, np.int64).reshape(-1, 4)


def pack_best_fit(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``capacity`` tokens,
    filled without gaps from offset 0.

    ``length`` must lie between 1 and ``capacity``. ``order`` names columns that tell pieces
    of one length apart, so that none of them, however many, land in one task. Existing
    columns of the result's names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    sorted_pieces = lay_out(pieces, ["length", *order])
    here = sorted_pieces.groupBy("_part", "length").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each length and partition that has it, of which few share a length
    starts = here.select("_part", "length", "_n", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    counts = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if any(not 1 <= n <= capacity for n in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    places = match_gaps(counts, capacity)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    most = max(counts.values(), default=0) + 1
    keys = places[:, 0] * most + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            at = np.searchsorted(keys, length * most + rank, "right") - 1
            found = places[at]
            columns = [c for name, c in zip(batch.schema.names, batch.columns, strict=True) if name != "_rank"]
            found = [pa.array(found[:, 2] + rank - found[:, 1]), pa.array(found[:, 3])]
            yield pa.RecordBatch.from_arrays([*columns, *found], names=[*names, "sequence_id", "offset"])

    ranked = sorted_pieces.join(starts, ["_part", "length"]).select(
        *names, (F.col("_pos") + F.col("_shift")).cast("long").alias("_rank")
    )
    shape = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(place, shape)


def tokenize_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Every text's ids and ``end_id``, cut into pieces of ``capacity``; only the last piece may
    be shorter. Gives ``doc_id``, ``piece``, ``start``, ``length`` and a checksum; a null text is
    empty and has its end alone."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode.encode_all(batch.column(1)), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for i, at in enumerate(range(0, len(ids), capacity)):
                    piece = ids[at : at + capacity]
                    rows.append((doc_id, i, at, len(piece), zlib.crc32(piece)))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents with their place in a sequence."""
    shared_dir(docs.sparkSession)
    # written once: sorting would otherwise tokenize everything again to sample it
    pieces = tokenize_pieces(docs, tokenizer, end_id, capacity).checkpoint()
    return pack_best_fit(pieces, ["doc_id", "piece"], capacity)


def documents_packed(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, tables_dir), tokenizer_path("word_bpe_49k.json", tokenizer_dir))
