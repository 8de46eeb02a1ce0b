"""Benchmark passages in training documents, found through a positional inverted index.

The index is a table of segments. Each holds a run of whole documents: their distinct words
and, word by word, all places where it stands. A phrase is looked up by its rarest word in the
segment; the list of places, moved back by the word's offset in the phrase, is intersected
with the lists of the other words, rarest first. A tolerance turns the same intersection
into a proximity search. A common word never gathers its places in one task, since a
document's places stay in its segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.text import read_documents, whole, words_of
from feedflow.llm.words import byte_classes, chunks, split_words
from feedflow.session import run_dir, shared_dir
from feedflow.sources.tables import read_table

# Words are runs of digits, ASCII letters and anything beyond ASCII.
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
# Words of a phrase may stand this far from their places in a near match.
NEAR = 2
# Bytes of text in a segment; a longer document is a segment of its own.
SEGMENT = 1 << 21
# Unused places between documents: phrases and their tolerance must fit in.
APART = 64
# Phrases sent to every task at a time, and candidate places compared at a time.
PHRASES, CANDIDATES = 100_000, 1 << 20
SEGMENTS = "segment long, doc_ids array<long>, lengths array<int>, terms binary, counts binary, places binary"
MATCHES = "segment long, doc int, start long, width int, shift int, labels array<string>"
# A row is a few MB, so row groups are closed after few of them.
LAYOUT = {"parquet.block.size": str(1 << 25), "parquet.page.size.row.check.min": "4"}


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the segments of ``docs`` (``doc_id``, ``text``) under ``path`` and return them. A null
    text has no words."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin, texts in chunks(batch.column(1), SEGMENT):
                found = split_words(texts, ALPHANUMERIC)
                coded = found.values.dictionary_encode()
                term = coded.indices.to_numpy().astype(np.int64)
                lengths = np.diff(found.first)
                places = np.arange(len(term)) + np.repeat(np.arange(1, len(texts) + 1) * APART, lengths)
                posted = np.sort(term << 32 | places) & 0xFFFFFFFF
                row = {
                    "segment": number,
                    "doc_ids": batch.column(0).slice(begin, len(texts)).to_pylist(),
                    "lengths": lengths,
                    "terms": pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), b" ")[0].as_py(),
                    "counts": np.bincount(term, minlength=len(coded.dictionary)).astype("<i4").tobytes(),
                    "places": posted.astype("<u4").tobytes(),
                }
                number += 1
                yield pa.RecordBatch.from_pylist([row], schema=shape)

    shape = pa.schema([
        ("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
        ("terms", pa.binary()), ("counts", pa.binary()), ("places", pa.binary()),
    ])
    rows = docs.select("doc_id", whole("text")).mapInArrow(segments, SEGMENTS)
    rows.write.options(**LAYOUT).parquet(path)
    return docs.sparkSession.read.schema(SEGMENTS).parquet(path)


class Phrases:
    """Phrases as rows of word numbers, filled up with -1."""

    def __init__(self, rows: list):
        numbers: dict[str, int] = {}
        coded = [[numbers.setdefault(w, len(numbers)) for w in r["words"]] for r in rows]
        self.labels = [r["labels"] for r in rows]
        self.widths = np.array([len(c) for c in coded], np.int64)
        self.table = np.full((len(coded), self.widths.max(initial=1)), -1, np.int64)
        for i, c in enumerate(coded):
            self.table[i, : len(c)] = c
        self.words = pa.array([w.encode() for w in numbers], pa.binary())

    def find(self, terms: list[bytes], counts: np.ndarray, places: np.ndarray, near: int) -> Iterator[tuple]:
        """(phrase, place of its rarest word, place where it starts, largest shift of a word)."""
        at = pc.index_in(self.words, value_set=pa.array(terms, pa.binary())).fill_null(-1).to_numpy()
        n = np.where(at >= 0, counts[at], 0) if len(counts) else np.zeros(len(at), np.int64)
        often = np.where(self.table >= 0, n[self.table], np.iinfo(np.int64).max)
        asked = np.flatnonzero(often.min(axis=1) > 0)
        if not len(asked):
            return
        # the lists of all words that phrases have, one after another, as sorted (word, place)
        ends = np.cumsum(n)
        firsts = np.cumsum(counts)[at] - counts[at]
        posted = places[np.repeat(firsts - (ends - n), n) + np.arange(ends[-1])].astype(np.int64)
        lists = np.concatenate([[-(1 << 62)], np.repeat(np.arange(len(n)) << 40, n) + posted, [1 << 62]])
        rarest_first = np.argsort(often[asked], axis=1, kind="stable")
        total = np.cumsum(often[asked].min(axis=1))
        for part in np.split(np.arange(len(asked)), np.flatnonzero(np.diff(total // CANDIDATES)) + 1):
            order = rarest_first[part]
            word = self.table[asked[part], order[:, 0]]
            row = np.repeat(np.arange(len(part)), n[word])
            within = np.arange(len(row)) - np.repeat(np.cumsum(n[word]) - n[word], n[word])
            anchor = posted[(ends - n)[word[row]] + within]
            start, shift = anchor - order[row, 0], np.zeros(len(row), np.int64)
            for k in range(1, self.table.shape[1]):
                offset = order[row, k]
                word = self.table[asked[part[row]], offset]
                key = (word << 40) + start + offset
                after = np.searchsorted(lists, key)
                apart = np.where(word < 0, 0, np.minimum(lists[after] - key, key - lists[after - 1]))
                kept = apart <= near
                row, anchor, start, shift = row[kept], anchor[kept], start[kept], np.maximum(shift, apart)[kept]
            yield asked[part[row]], anchor, start, shift


def find_phrases(index: DataFrame, phrases: DataFrame, near: int = 0) -> DataFrame:
    """Where ``phrases`` (distinct ``words``, with ``labels``) stand in the documents of ``index``.

    One row for each match: the document as ``segment`` and place ``doc`` in it, the phrase's
    first word ``start`` (from 0), its ``width``, ``labels``, and ``shift``: 0 for the exact
    phrase, else how far the word that is farthest out lies from its place, at most ``near``.
    Phrases are sent to the tasks in blocks of about ``PHRASES``, each searched in the whole
    index, so there may be any number of them.
    """
    spark = index.sparkSession
    asked, path = phrases.select("words", "labels").checkpoint(), run_dir(spark, "matches")
    blocks = -(-asked.count() // PHRASES)
    for block in range(blocks):
        mine = asked.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast(Phrases(mine.collect()))
        if sent.value.table.shape[1] + near >= APART:
            raise ValueError(f"a phrase and its tolerance must have fewer than {APART} words")

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    lengths = np.array(row["lengths"], np.int64)
                    first = np.cumsum(lengths) - lengths + np.arange(1, len(lengths) + 1) * APART
                    counts, places = np.frombuffer(row["counts"], "<i4").astype(np.int64), np.frombuffer(row["places"], "<u4")
                    for which, anchor, start, shift in sent.value.find(row["terms"].split(), counts, places, near):
                        doc = np.searchsorted(first, anchor, "right") - 1
                        columns = [np.full(len(doc), row["segment"]), doc.astype(np.int32), np.maximum(start - first[doc], 0),
                                   sent.value.widths[which].astype(np.int32), shift.astype(np.int32)]
                        labels = pa.array([sent.value.labels[i] for i in which.tolist()], pa.list_(pa.string()))
                        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), labels], schema=shape)

        shape = pa.schema([("segment", pa.int64()), ("doc", pa.int32()), ("start", pa.int64()), ("width", pa.int32()),
                           ("shift", pa.int32()), ("labels", pa.list_(pa.string()))])
        columns = ["segment", "lengths", "terms", "counts", "places"]
        index.select(columns).mapInArrow(search, MATCHES).write.mode("append").parquet(path)
        sent.unpersist()
    return spark.read.schema(MATCHES).parquet(path) if blocks else spark.createDataFrame([], MATCHES)


def windows(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """The distinct runs of ``width`` words (``words``) in the ``text`` of ``items``, with the
    ``item_id`` of all items that have them, as text (``labels``). An item of fewer words is one
    run; a null text or one without words has none, and an item without an id has no label."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.translate(whole("text"), letters, letters.lower())
    worded = items.select(F.col("item_id").cast("string").alias("item"), words_of(F.split(lower, SEPARATORS)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - width + 1))
    runs = worded.filter(F.size("w") > 0).select("item", "w", F.explode(starts).alias("at"))
    return runs.groupBy(F.slice("w", F.col("at"), F.lit(width)).alias("words")).agg(F.collect_set("item").alias("labels"))


def find_contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW, near: int = NEAR) -> DataFrame:
    """One row for each of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any run of
    ``width`` words that an item has as well), ``items`` (the items with such runs, sorted as
    text) and ``near_items`` (items with a run whose words stand in the document at most
    ``near`` places from theirs)."""
    spark = docs.sparkSession
    shared_dir(spark)
    index = build_index(docs, f"{run_dir(spark, 'index')}/segments")
    matches = find_phrases(index, windows(items, width), near)
    exact = F.col("shift") == 0
    span = F.when(exact, F.struct("start", (F.col("start") + F.col("width")).alias("stop")))
    named = lambda labels: F.array_sort(F.array_distinct(F.flatten(F.collect_set(labels))))
    found = matches.groupBy("segment", "doc").agg(
        F.array_sort(F.collect_set(span)).alias("spans"), named(F.when(exact, F.col("labels"))).alias("items"),
        named("labels").alias("near_items"),
    )
    none = F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("n"))
    hit = F.aggregate("spans", none, lambda done, s: F.struct(
        F.greatest(done["stop"], s["stop"]).alias("stop"),
        (done["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(done["stop"], s["start"]))).alias("n"),
    ))["n"]
    each = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("doc", "d"))
    no_items = F.array().cast("array<string>")
    return each.join(found, ["segment", "doc"], "left").select(
        F.col("d.doc_ids").alias("doc_id"), F.col("d.lengths").cast("long").alias("n_words"),
        F.coalesce(hit, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", no_items).alias("items"), F.coalesce("near_items", no_items).alias("near_items"),
    )


def documents_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_contamination(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
