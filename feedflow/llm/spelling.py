"""Spelling variants: words one edit apart, found by products of letter-count blocks.

Two words that differ by one edit share a half: cut the shorter one in the middle, and the
edit lies on one side only. Words are dealt to groups by length and half. Inside a group,
rows of letter counts are multiplied block by block, which gives the squared distances
between all of them at once. One edit moves at most two counts by one, so pairs at most two
apart, in equal or adjacent lengths, are kept and their edit is verified letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.text import read_documents, whole
from feedflow.llm.words import byte_classes, chunks, split_words
from feedflow.session import shared_dir

# Letters: A-Z, a-z, and the characters that the byte 0xC3 begins, U+00C0 to U+00FF.
LETTERS = byte_classes(bytes(b for b in range(256) if not (65 <= b <= 90 or 97 <= b <= 122)))
LATIN_LEAD = 0xC3
SHORTEST, RAREST = 5, 3
# One run of letters in so many is misspelt by ``misspell``.
MISSPELT = 97
# Columns of letter counts; characters that share one only make pairs look closer.
COLUMNS = 96
# Rows multiplied at a time, and words in a group before it is cut up.
BLOCK, GROUP = 256, 4096
PAIRS = "word string, other string, other_n long"


@cache
def _carried(length: int) -> np.ndarray:
    """How each byte of a checksum so far shows in the checksum after ``length`` more bytes."""
    zeros = bytes(length)
    return np.array([[crc32(zeros, v << s) ^ crc32(zeros) for v in range(256)] for s in (0, 8, 16, 24)], np.uint32)


def checksums(before: np.ndarray, words: list[bytes], at: np.ndarray) -> np.ndarray:
    """CRC-32 of a prefix and a word, for prefixes with the checksums ``before`` and the words
    at the places ``at``. A checksum is linear in what came before, so each distinct word is
    read once."""
    lengths, kind = np.unique([len(w) for w in words], return_inverse=True)
    table = np.array([_carried(int(n)) for n in lengths]).reshape(-1, 4, 256)
    found, kind = np.array([crc32(w) for w in words], np.uint32)[at], kind[at]
    for i in range(4):
        found ^= table[kind, i, before >> np.uint32(8 * i) & np.uint32(255)]
    return found


def count_words(docs: DataFrame, every: int = MISSPELT) -> DataFrame:
    """``word`` and ``n`` for the runs of Latin letters in ``text`` of at least ``SHORTEST``
    letters, A-Z lower-cased.

    One run in ``every`` loses a letter before it is counted: a run is chosen, and so is the
    letter, by the checksum of its document's id, a colon and the run. This gives every
    corpus misspellings whose right form is known. A null text has no words, and a null id
    counts as the empty text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = np.array([crc32(i + b":") for i in batch.column(0).cast(pa.binary()).to_pylist()], np.uint32)
            for begin, texts in chunks(batch.column(1)):
                runs = split_words(texts, LETTERS, LATIN_LEAD)
                coded = runs.values.dictionary_encode()
                at, known = coded.indices.to_numpy(), coded.dictionary.to_pylist()
                if not known:
                    continue
                before = np.repeat(prefixes[begin : begin + len(texts)], np.diff(runs.first))
                sums = checksums(before, known, at)
                lossy = sums % np.uint32(every) == 0
                misspelt = Counter()
                for i, h in zip(at[lossy].tolist(), sums[lossy].tolist(), strict=True):
                    word = known[i].decode()
                    misspelt[word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
                n = np.bincount(at[~lossy], minlength=len(known))
                words = pa.concat_arrays([coded.dictionary.cast(pa.string()), pa.array(list(misspelt), pa.string())])
                n = pa.array(np.concatenate([n, np.array(list(misspelt.values()), np.int64)]))
                rows = pa.RecordBatch.from_arrays([words, n], names=["word", "n"])
                yield rows.filter(pc.and_(pc.greater_equal(pc.utf8_length(words), SHORTEST), pc.greater(n, 0)))

    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), whole("text"))
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _groups(words: DataFrame, limit: int) -> DataFrame:
    """``words`` dealt to groups: ``group``, ``level`` (the shorter length in it), ``side`` (the
    shared half), ``part``, ``mixed``, ``word`` and ``n``.

    A word meets those of its own length and one more at its own level, and those one
    shorter at the level below. A group of more than ``limit`` is cut into parts that
    meet in pairs, so no task holds a whole group, whatever its size.
    """
    length, word = F.length("word"), F.col("word")
    keys = []
    for level in (length, length - 1):
        half = F.floor(level / 2).cast("int")
        for side, shared in ((0, F.substring(word, F.lit(1), half)), (1, F.substring(word, length - level + half + 1, level - half))):
            group = F.xxhash64(level, F.lit(side), shared)
            keys.append(F.struct(group.alias("group"), level.alias("level"), F.lit(side).alias("side")))
    dealt = words.select("word", "n", F.inline(F.array(*keys)))
    large = (
        dealt.groupBy("group").agg(F.count("*").alias("members")).filter(F.col("members") > limit)
        .select("group", F.ceil(2 * F.col("members") / limit).cast("int").alias("parts"))
    )
    own = F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("met")
    pairs = dealt.join(large, "group", "left").select("*", own.alias("part")).select("*", met)
    key = F.when(F.col("parts").isNull(), F.col("group")).otherwise(
        F.xxhash64("group", F.least("part", "met"), F.greatest("part", "met"))
    )
    return pairs.select(key.alias("group"), "level", "side", "part", (F.col("part") != F.col("met")).alias("mixed"), "word", "n")


def _letter_counts(words: list[str]) -> np.ndarray:
    lengths = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32) % COLUMNS
    cells = np.repeat(np.arange(len(words)) * COLUMNS, lengths) + letters
    return np.bincount(cells, minlength=len(words) * COLUMNS).reshape(-1, COLUMNS).astype(np.float32)


def _compare(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Near pairs, in both directions, among ``rows`` of whole groups in order."""
    group, level, side, part = (rows.column(i).to_numpy() for i in range(4))
    mixed = rows.column("mixed").to_numpy(zero_copy_only=False)
    words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    length = np.array([len(w) for w in words])
    ends = np.searchsorted(group, group, "right")
    found = []
    for at in range(0, len(words), BLOCK):
        to = min(at + BLOCK, len(words))
        counts = _letter_counts(words[at : ends[to - 1]])
        squares, one = (counts**2).sum(1, keepdims=True), np.ones((len(counts), 1), np.float32)
        left, right = np.hstack([counts, squares, one])[: to - at], np.hstack([-2 * counts, one, squares])
        a, b = np.divmod(np.flatnonzero(left @ right.T <= 2.5), len(counts))
        a, b = a + at, b + at
        # one word at least has the group's own length; parts of a group meet once
        near = (a < b) & (group[a] == group[b]) & (np.minimum(length[a], length[b]) == level[a])
        near &= mixed[a] == (part[a] != part[b])
        for i, j in zip(a[near].tolist(), b[near].tolist(), strict=True):
            half = level[i] // 2
            # an edit right in the middle leaves both halves: the first half's group reports it
            if one_edit(words[i], words[j]) and not (side[i] and words[i][:half] == words[j][:half]):
                found += (i, j), (j, i)
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    word = rows.column("word")
    return pa.RecordBatch.from_arrays([word.take(pa.array(a)), word.take(pa.array(b)), pa.array(n[b])], names=["word", "other", "other_n"])


def near_words(words: DataFrame, limit: int = GROUP) -> DataFrame:
    """``word``, ``other``, ``other_n``: every pair of the distinct ``word`` that one edit
    separates, in both directions; ``n`` of ``words`` rides along."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks().to_batches()
            if not rows:
                continue
            group = rows[0].column("group").to_numpy()
            cut = int(np.searchsorted(group, group[-1]))
            rest = rows[0].slice(cut)
            if cut:
                yield _compare(rows[0].slice(0, cut))
        if rest is not None:
            yield _compare(rest)

    dealt = _groups(words.select("word", "n"), limit)
    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(compare, PAIRS)


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each pass doubles the steps taken;
    counts at least double with every form, so chains are short."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further").checkpoint()
        if steps.filter("further IS NOT NULL").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("further")


def group_spellings(words: DataFrame) -> DataFrame:
    """``words`` (distinct ``word``, ``n``) with the near words of each: how many (``n_near``), the
    commonest as its ``form`` if it is at least twice as common (with ``form_n``), and the
    ``root`` that following forms leads to, the word itself without a form."""
    shared_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.n") >= 2 * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    roots = _roots(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def documents_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among all words of the documents that occur at least three times."""
    return group_spellings(count_words(read_documents(spark, tables_dir)).filter(F.col("n") >= RAREST))
