"""Toxicity of texts whose words may be disguised.

Disguised words (digits and signs for letters, letters spaced out or drawn out) pass a noisy
channel: every character may stand for several letters or for nothing, and a Viterbi search
under a character language model picks the likeliest word. Restored words are then scored
by evidence learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.text import read_documents
from feedflow.session import shared_dir
from feedflow.sources.tables import read_table

# Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}
FILLERS = ".-_*'~^"
EDGES = ".,;:!?\"'()[]{}<>#*$%&|-_"
SPACED = re.compile(r"(?<!\S)(?:\S[ .*_-]+){3,}\S(?!\S)")
LETTER = re.compile(r"[^\W\d_]")
SIGN = re.compile(rf"[\d{re.escape(''.join(LOOKALIKES))}._~^-]")
DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
DOUBLED = re.compile(r"(.)\1")
# Log-costs of the channel: a sign for a letter, a dropped filler, a repeated letter.
SIGN_COST, FILLER_COST, REPEAT_COST = 1.0, 0.5, 0.2

STEMS = (4, 5, 6)
# Labelled documents to learn from, about; all are taken where there are fewer.
TRAINING_DOCUMENTS = 20_000
# Documents that a sign of toxicity must appear in, and the share of them that is toxic.
LEAST_SUPPORT, LEAST_PRECISION = 5, 0.9
# How many signs of a document are looked for before it counts as explained.
COVERS = 3
KEPT_WORDS = 500_000


@dataclass
class CharacterModel:
    """Bigrams of letters; "^" starts a word and "$" ends it."""

    pairs: dict[str, float]
    unseen: float = -9.0

    def restore(self, word: str, shorten: bool = True) -> str:
        """The likeliest word behind ``word``, by Viterbi over its lattice of letters. A
        repeated letter may be dropped only to ``shorten`` drawn-out words."""
        best = {"^": (0.0, "")}
        before = ""
        for c in word:
            options = [(c, 0.0)] if c.isalpha() else [(x, SIGN_COST) for x in LOOKALIKES.get(c, "")]
            skip = REPEAT_COST if shorten and c == before else FILLER_COST if c in FILLERS else None
            after: dict[str, tuple[float, str]] = {}
            for last, (score, path) in best.items():
                steps = [(x, score + self.pairs.get(last + x, self.unseen) - cost, path + x) for x, cost in options]
                if skip is not None or not options:
                    steps.append((last, score - (skip or FILLER_COST), path))
                for state, value, letters in steps:
                    if state not in after or value > after[state][0]:
                        after[state] = (value, letters)
            best, before = after, c
        return max((v + self.pairs.get(s + "$", self.unseen), p) for s, (v, p) in best.items())[1]


@dataclass
class ToxicityModel:
    """``evidence``: log-odds by sign, a whole word ("=word") or the start of one."""

    evidence: dict[str, float]
    letters: CharacterModel
    prior: float
    unmarked: float
    seen: dict[str, float] = field(default_factory=dict)

    def _word(self, token: str) -> float:
        bare = token.strip(EDGES)
        forms = {bare}
        for w in {bare, token.rstrip(".,;:?")}:  # a sign at the edge is a letter or punctuation
            if LETTER.search(w) and SIGN.search(w) or DRAWN_OUT.search(w):
                forms.add(self.letters.restore(w))
                if DOUBLED.search(w):
                    forms.add(self.letters.restore(w, shorten=False))
        return max((self.evidence.get(s, 0.0) for w in forms for s in signs(w)), default=0.0)

    def score(self, text: str | None) -> float:
        """From 0 to 1; what each distinct word shows adds up."""
        text = (text or "").lower()
        seen, total = self.seen, 0.0
        if len(seen) > KEPT_WORDS:
            seen.clear()
        for token in set(text.split()):
            value = seen.get(token)
            if value is None:
                value = seen[token] = self._word(token)
            total += value
        for run in SPACED.findall(text):
            letters = re.sub(r"[ .*_-]", "", run)
            total += max(self._word(letters), self._word(letters[1:]))  # the first may be a word, as "a" is
        logit = self.prior + total if total else self.unmarked
        return 1 / (1 + exp(-max(-50.0, min(50.0, logit))))


def signs(word: str) -> list[str]:
    """What a word may be known by: itself and its first letters."""
    return ["=" + word, *(word[:n] for n in STEMS if len(word) >= n)] if word else []


def _signs_of(sample: DataFrame) -> DataFrame:
    """``doc``, ``toxic`` and each distinct ``sign`` of the document."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = sorted({s for w in set((text or "").lower().split()) for s in signs(w.strip(EDGES))})
                columns = [pa.array([doc] * len(found), pa.int64()), pa.array([toxic] * len(found), pa.int32()), found]
                yield pa.RecordBatch.from_arrays([*columns[:2], pa.array(found, pa.string())], names=["doc", "toxic", "sign"])

    return sample.select("doc", "text", F.col("toxic").cast("int")).mapInArrow(
        split, "doc long, toxic int, sign string"
    )


def _cover(signs_by_doc: dict[int, list[str]]) -> set[str]:
    """The fewest signs, greedily, that explain each toxic document ``COVERS`` times or as
    often as it can be; so words that toxic documents share by chance stay out."""
    docs = defaultdict(set)
    for doc, found in signs_by_doc.items():
        for s in found:
            docs[s].add(doc)
    need, chosen = dict.fromkeys(signs_by_doc, COVERS), set()
    while docs:
        best = max(docs, key=lambda s: (len(docs[s]), -len(s), s))
        explained = docs.pop(best)
        if len(explained) < LEAST_SUPPORT:
            break
        chosen.add(best)
        for doc in explained:
            need[doc] -= 1
        done = {d for d in explained if need[d] == 0}
        # what the same words show again, as a shorter or longer sign, explains nothing new
        same = [s for s in docs if s.lstrip("=").startswith(best.lstrip("=")) or best.lstrip("=").startswith(s.lstrip("="))]
        for s in same:
            del docs[s]
        if done:
            docs = {s: left for s, d in docs.items() if (left := d - done)}
    return chosen


def fit_toxicity(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from rows of ``text`` and ``toxic`` (0 or 1; other rows are left out).

    About ``most`` rows are used, chosen by a hash of the text; equal texts count once.
    """
    shared_dir(labelled.sparkSession)
    labelled = labelled.filter(F.col("toxic").isin(0, 1)).select("text", "toxic")
    share = int(min(1.0, most / max(labelled.count(), 1)) * 1_000_000)
    sample = (
        labelled.withColumn("doc", F.xxhash64("text"))
        .filter(F.pmod(F.xxhash64("doc"), F.lit(1_000_000)) < share)
        .dropDuplicates(["doc"]).checkpoint()
    )
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    found = _signs_of(sample)
    counted = found.groupBy("sign").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).checkpoint()
    telling = counted.filter((F.col("bad") >= LEAST_SUPPORT) & (F.col("bad") >= LEAST_PRECISION * F.col("all")))
    # At most ``most`` documents with the few signs that pass come to the driver.
    marked = found.filter("toxic = 1").join(telling, "sign").groupBy("doc").agg(F.collect_set("sign").alias("signs"))
    by_doc = {r["doc"]: r["signs"] for r in marked.collect()}
    chosen = _cover(by_doc)
    counts = {r["sign"]: (r["bad"], r["all"]) for r in telling.collect() if r["sign"] in chosen}
    evidence = {
        s: log((bad + 0.5) / (toxic + 1)) - log((n - bad + 0.5) / (clean + 1)) for s, (bad, n) in counts.items()
    }
    missed = toxic - sum(any(s in chosen for s in found) for found in by_doc.values())
    word = F.concat(F.lit("^"), F.substring("sign", F.lit(2), F.length("sign")), F.lit("$"))
    pairs = (
        counted.filter(F.col("sign").rlike(r"^=\p{L}+$")).select(word.alias("w"), "all")
        .select("all", F.explode(F.transform(F.sequence(F.lit(1), F.length("w") - 1), lambda i: F.substring(F.col("w"), i, F.lit(2)))).alias("pair"))
        .groupBy("pair").agg(F.sum("all").alias("n")).filter(F.length("pair") == 2)
    )
    table = {r["pair"]: r["n"] for r in pairs.orderBy(F.desc("n"), "pair").limit(10_000).collect()}
    after = defaultdict(int)
    for pair, k in table.items():
        after[pair[0]] += k
    letters = CharacterModel({pair: log(k / after[pair[0]]) for pair, k in table.items()})
    prior = log((toxic + 0.5) / (clean + 0.5))
    return ToxicityModel(evidence, letters, prior, min(-0.1, log((missed + 0.5) / (clean + 0.5))))


def add_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of its whole text; null and empty texts show no sign.
    A column called ``name`` is replaced."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, score(text))


def labelled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    return read_documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(labels, "doc_id")


def documents_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(labelled_documents(spark, tables_dir).filter(~held_out))
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return add_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
