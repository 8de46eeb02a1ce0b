"""Phrases whose words belong together, scored from sorted streams of phrase counts.

Only phrases as frequent as ``LEAST`` are of use, and a phrase is at most as frequent as any
part of it. The texts are therefore read three times: for the words, for pairs of frequent words,
and for phrases all of whose pairs are frequent. What is frequent goes to the tasks as a bit
map of fixed size. It may let a rare phrase through, whose exact count then drops it.

The counts are kept in two orders, by first words and by last words. In the first, the
phrases that begin another one stand before it, nested like folders, so one pass along the
stream meets the counts of all its beginnings. The other order gives the counts of its ends, and
a merge join of the two streams has all parts of every phrase side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.llm.text import read_documents, whole
from feedflow.llm.words import byte_classes, chunks, split_words
from feedflow.operators.ranking import lay_out, top_k_per_group
from feedflow.session import shared_dir

PHRASING = byte_classes(b" \t", b".,;:!?\n\x0b\x0c\r")
LEAST, LONGEST, TOP = 100, 5, 2000
# Bits of the map that marks frequent words or pairs, a power of two. Too few cost time, not results.
MAP_BITS = 1 << 26
MIX = np.uint64(0x9E3779B97F4A7C15)


class Tokens:
    """The words of some texts as numbers: ``word`` in the dictionary ``known``, ``lang`` in
    ``langs``, ``piece``, and ``mark``, a hash of word and language."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        found = split_words(texts, PHRASING)
        coded, spoken = found.values.dictionary_encode(), langs.dictionary_encode()
        self.word, self.known = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        self.lang = np.repeat(spoken.indices.to_numpy().astype(np.int64), np.diff(found.first))
        self.langs, self.piece = spoken.dictionary, found.piece

    @property
    def mark(self) -> np.ndarray:
        of = lambda values: np.array([xxhash.xxh3_64_intdigest(v) for v in values.to_pylist()], np.uint64)
        return of(self.known)[self.word] ^ of(self.langs)[self.lang]

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        """The ``size`` words from each place in ``at`` on, with blanks between them."""
        words = self.known.take(pa.array(self.word[(at[:, None] + np.arange(size)).ravel()]))
        starts = pa.array(np.arange(len(at) + 1, dtype=np.int32) * size)
        return pc.binary_join(pa.ListArray.from_arrays(starts, words), b" ").cast(pa.string())


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    for batch in batches:
        for begin, texts in chunks(batch.column(1)):
            yield Tokens(texts, batch.column(0).slice(begin, len(texts)))


def _pair_marks(mark: np.ndarray) -> np.ndarray:
    """Marks of 40 bits for neighbours. Pairs with one mark are counted together, which can
    only let more of them through, and short marks make the shuffle smaller."""
    return (mark[:-1] * MIX ^ mark[1:]) >> np.uint64(24)


def _marked(bits: np.ndarray, mark: np.ndarray) -> np.ndarray:
    place = mark % np.uint64(64 * len(bits))
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bit_map(marks: DataFrame) -> np.ndarray:
    """A map with the bit of every ``mark`` set. Rows for one word of the map are joined first,
    so the driver gets at most ``MAP_BITS`` / 64 of them however many marks there are."""
    place = F.col("mark").bitwiseAND(F.lit(MAP_BITS - 1))
    bit = F.expr("shiftleft(1L, cast(mark & 63 as int))")
    rows = marks.groupBy(F.shiftrightunsigned(place, 6).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(MAP_BITS // 64, np.uint64)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bits


def _rows(tokens: Tokens, at: np.ndarray, size: int, n: np.ndarray) -> pa.RecordBatch:
    langs = tokens.langs.take(pa.array(tokens.lang[at]))
    sizes = pa.array(np.full(len(at), size, np.int32))
    return pa.RecordBatch.from_arrays([langs, tokens.phrases(at, size), sizes, pa.array(n)], names=["lang", "phrase", "size", "n"])


COUNTS = "lang string, phrase string, size int, n long"


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language (``lang``, ``phrase``, ``size`` 1, ``n``), and how
    many there are in all (an empty ``phrase`` of ``size`` 0)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokens(batches):
            _, at, n = np.unique(tokens.lang * len(tokens.known) + tokens.word, return_index=True, return_counts=True)
            yield _rows(tokens, at, 1, n)
            _, at, n = np.unique(tokens.lang, return_index=True, return_counts=True)
            yield _rows(tokens, at, 0, n)

    return texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def _frequent_pairs(texts: DataFrame, words: np.ndarray, least: int) -> DataFrame:
    """The marks of all pairs of frequent words that occur ``least`` times or more."""
    sent = texts.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokens(batches):
            mark, piece = tokens.mark, tokens.piece
            frequent = _marked(sent.value, mark)
            pairs = _pair_marks(mark)[frequent[:-1] & frequent[1:] & (piece[:-1] == piece[1:])]
            pairs, n = np.unique(pairs, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], names=["mark", "n"])

    counted = texts.mapInArrow(count, "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"))
    return counted.filter(F.col("n") >= least).select("mark")


def _phrases_of_pairs(texts: DataFrame, pairs: np.ndarray, longest: int) -> DataFrame:
    """Exact counts of all phrases of two words or more whose neighbours are marked pairs."""
    sent = texts.sparkSession.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokens(batches):
            piece, known = tokens.piece, len(tokens.known)
            joined = np.append(_marked(sent.value, _pair_marks(tokens.mark)) & (piece[:-1] == piece[1:]), False)
            at = np.flatnonzero(joined)
            label = tokens.lang[at] * known + tokens.word[at]
            for size in range(2, longest + 1):
                # a phrase is the number of its beginning and its last word, so none are confused
                label = np.unique(label, return_inverse=True)[1] * known + tokens.word[at + size - 1]
                _, first, n = np.unique(label, return_index=True, return_counts=True)
                yield _rows(tokens, at[first], size, n)
                onward = joined[at + size - 1]
                at, label = at[onward], label[onward]

    return texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language
    (``lang``, ``phrase``, ``size``, ``n``), and the number of all word occurrences by ``lang``.

    A-Z are lower-cased. Phrases end at punctuation and line ends. A null text has no words, a
    null language is ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")), whole("text"))
    words = count_words(texts).filter((F.col("n") >= least) | (F.col("size") == 0)).checkpoint()
    totals = words.filter("size = 0").select("lang", F.col("n").alias("total"))
    frequent = words.filter("size = 1")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, word = ([xxhash.xxh3_64_intdigest(v) for v in c.to_pylist()] for c in batch.columns)
            marks = np.array(lang, np.uint64) ^ np.array(word, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64))], names=["mark"])

    marked = _bit_map(frequent.select("lang", "phrase").mapInArrow(mark, "mark long"))
    pairs = _bit_map(_frequent_pairs(texts, marked, least))
    phrases = _phrases_of_pairs(texts, pairs, longest).filter(F.col("n") >= least)
    return frequent.unionByName(phrases).checkpoint(), totals


def _beginnings(counts: DataFrame, longest: int, name: str) -> DataFrame:
    """``counts`` with the counts of the first 1, 2, ... words of ``words`` as the array ``name``.

    In the order of ``words`` a phrase follows its beginnings, with only their other
    continuations between. Of each size the last one met is therefore its own. What
    begins the first row of a partition is repeated in front of it: at most ``longest`` - 1
    rows, so a common first word needs no task for itself.
    """
    stream = lay_out(counts, ["lang", "words"]).drop("_pos")
    heads = stream.groupBy("_part").agg(F.min(F.struct("lang", "words")).alias("head"))
    starts = heads.select(
        F.col("_part").alias("into"), F.col("head.lang").alias("lang"),
        F.explode(F.transform(F.sequence(F.lit(1), F.size("head.words")), lambda i: F.slice("head.words", 1, i))).alias("words"),
    )
    before = stream.join(F.broadcast(starts), ["lang", "words"]).filter(F.col("_part") < F.col("into"))
    before = before.withColumn("_part", F.col("into")).drop("into").withColumn("_own", F.lit(False))
    nested = Window.partitionBy("_part").orderBy("lang", "words").rowsBetween(Window.unboundedPreceding, 0)
    met = [F.last(F.when(F.col("size") == i, F.col("n")), ignorenulls=True).over(nested) for i in range(1, longest)]
    both = stream.withColumn("_own", F.lit(True)).unionByName(before)
    return both.withColumn(name, F.array(*met)).filter("_own").drop("_part", "_own")


def score_phrases(counts: DataFrame, totals: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Every phrase of two words or more in ``counts``, which must hold all its parts as well.

    ``score`` is 1000 times how much more often the words stand together than two parts of
    these counts would by chance, rounded down, for the cut where that is least; ``l`` and ``r``
    are the counts of the parts there. ``longer`` is the largest count of a phrase with one
    more word at either end, null if there is none. Every longer phrase around this one is at
    most as frequent as that.
    """
    words = counts.withColumn("words", F.split("phrase", " "))
    left = _beginnings(words, longest, "left").filter("size > 1")
    right = _beginnings(words.withColumn("words", F.reverse("words")), longest, "right").filter("size > 1")
    streams = left.join(right.select("lang", "phrase", "right").hint("merge"), ["lang", "phrase"])
    part = lambda at: F.array_join(F.slice("words", at, F.col("size") - 1), " ").alias("phrase")
    longer = (
        left.filter("size > 2").select("lang", "n", F.explode(F.array(part(1), part(2))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    )
    # decimals hold the products: up to 10^15 words and as many of a phrase
    cuts = F.expr("""transform(sequence(1, size - 1), k -> struct(
        cast(1000 * n as decimal(22, 0)) * cast(total as decimal(15, 0))
            div (cast(left[k - 1] as decimal(18, 0)) * cast(right[size - k - 1] as decimal(18, 0))) as score,
        k, left[k - 1] as l, right[size - k - 1] as r))""")
    scored = streams.join(F.broadcast(totals), "lang").withColumn("cut", F.array_min(cuts))
    return scored.join(longer.hint("merge"), ["lang", "phrase"], "left").select(
        "lang", "phrase", "n", "cut.l", "cut.r", "total", "cut.score", "longer"
    )


def find_collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score, without those that occur only as a part
    of a longer one."""
    shared_dir(docs.sparkSession)
    counts, totals = count_phrases(docs, least, longest)
    free = score_phrases(counts, totals, longest).filter("longer IS NULL OR longer < n")
    return top_k_per_group(free, ["lang"], [F.desc("score"), F.desc("n"), F.asc("phrase")], top)


def documents_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2000 collocations of every language in the documents."""
    return find_collocations(read_documents(spark, tables_dir)).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score"
    )
