"""Document fingerprints: SimHash over weighted terms, searched through block tables.

A term is a word with its successor, weighted by its length, since long terms tell more.
It counts once however often it occurs, so that a passage of one repeated word can't
outvote a text. Each term's hash votes on every bit; 32-bit lanes hold two votes per long,
so 128 bits take 64 sums in one hash aggregation over exploded terms.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.text import BLANK, read_documents, whole, words_of
from feedflow.operators.ranking import with_predecessor
from feedflow.session import shared_dir

LANES = 0x0000000100000001
BITS = 128
SMALLEST = -(2**63)


def _votes(term: Column, weight: Column) -> list[Column]:
    """Sums whose low and high halves are the votes for bits k and k + 32."""
    return [
        F.sum(F.shiftrightunsigned(term, k).bitwiseAND(F.lit(LANES)) * weight).alias(f"{k}") for k in range(32)
    ]


def _majority(votes: list[Column], total: Column) -> Column:
    """A long with each bit set that won over half of ``total``."""
    bits = []
    for k, v in enumerate(votes):
        halves = (v.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(v, 32))
        for place, won in zip((k, k + 32), halves, strict=True):
            value = (1 << place) - (1 << 64 if place == 63 else 0)
            bits.append(F.when(2 * won > total, F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def add_fingerprints(rows: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per distinct ``keys`` with the 128-bit fingerprint of its text as two longs,
    ``fp_hi`` and ``fp_lo``.

    Texts under equal keys vote together, so ``keys`` should name a row. Null and empty
    texts get zero. No text enters a shuffle: only one row of sums per key and task does,
    and none where ``rows`` is already partitioned by one of the keys.
    """
    words = rows.select(*keys, words_of(F.split(whole(text), BLANK)).alias("_words"))
    w = F.col("_words")

    def term(word: Column, i: Column) -> Column:
        """A hash with the weight, 31 at most, in its five lowest bits."""
        after = F.get(w, i + 1)
        weight = F.least(F.lit(31), F.length(word) + F.coalesce(F.length(after), F.lit(0)))
        return F.xxhash64(word, after).bitwiseAND(F.lit(~31).cast("long")).bitwiseOR(weight.cast("long"))

    terms = words.select(*keys, F.explode_outer(F.array_distinct(F.transform(w, term))).alias("_t"))
    n = F.col("_t").bitwiseAND(F.lit(31).cast("long"))
    first = F.xxhash64("_t")
    second = F.xxhash64(first)
    sums = terms.groupBy(*keys).agg(
        F.sum(n).alias("_total"),
        *[v.alias(f"_a{k}") for k, v in enumerate(_votes(first, n))],
        *[v.alias(f"_b{k}") for k, v in enumerate(_votes(second, n))],
    )
    total = F.col("_total")
    return sums.select(
        *keys,
        _majority([F.col(f"_a{k}") for k in range(32)], total).alias("fp_hi"),
        _majority([F.col(f"_b{k}") for k in range(32)], total).alias("fp_lo"),
    )


def distance(a_hi: Column, a_lo: Column, b_hi: Column, b_lo: Column) -> Column:
    """How many bits differ."""
    return F.bit_count(a_hi.bitwiseXOR(b_hi)) + F.bit_count(a_lo.bitwiseXOR(b_lo))


def likeness(bits: Column) -> Column:
    """The share of terms that two texts have in common, as estimated from differing bits:
    the cosine of the angle they stand for, 0 from a right angle on."""
    return F.greatest(F.lit(0.0), F.cos(F.lit(3.141592653589793) * bits / BITS))


def as_hex(hi: Column, lo: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(hi), 16, "0"), F.lpad(F.hex(lo), 16, "0")))


def _block(hi: Column, lo: Column, at: int, width: int) -> Column:
    """Bits ``at`` to ``at + width`` of the 128, at most 32 of them, as a number."""
    mask = F.lit((1 << width) - 1)
    if at + width <= 64:
        return F.shiftrightunsigned(lo, at).bitwiseAND(mask)
    if at >= 64:
        return F.shiftrightunsigned(hi, at - 64).bitwiseAND(mask)
    low = 64 - at
    high = F.shiftleft(hi.bitwiseAND(F.lit((1 << (width - low)) - 1)), low)
    return F.shiftrightunsigned(lo, at).bitwiseOR(high)


def find_within(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a query and a fingerprint at most ``radius`` bits apart.

    Both tables hold distinct (``fp_hi``, ``fp_lo``); the result has ``query_hi``,
    ``query_lo``, ``fp_hi``, ``fp_lo`` and ``bits``. The 128 bits are cut into
    ``radius`` + 1 blocks. Differing bits can't touch all of them, so each pair agrees in
    a block, and the table led by that block brings it together. A pair that agrees in
    several is reported by the first alone, so nothing has to be made distinct.
    """
    if not 3 <= radius < BITS:
        raise ValueError("radius must be from 3 to 127")
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    spans = [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]

    def tables(df: DataFrame, hi: str, lo: str) -> DataFrame:
        blocks = F.array(*[_block(F.col(hi), F.col(lo), at, width) for at, width in spans])
        return df.select(hi, lo, F.posexplode(blocks).alias("table", "block"))

    asked = queries.select(F.col("fp_hi").alias("query_hi"), F.col("fp_lo").alias("query_lo"))
    q_hi, q_lo, hi, lo = (F.col(c) for c in ("query_hi", "query_lo", "fp_hi", "fp_lo"))
    agree = F.array(*[_block(q_hi, q_lo, *s) == _block(hi, lo, *s) for s in spans])
    met = tables(asked, "query_hi", "query_lo").join(tables(fingerprints, "fp_hi", "fp_lo"), ["table", "block"])
    return (
        met.withColumn("bits", distance(q_hi, q_lo, hi, lo))
        .filter((F.col("bits") <= radius) & (F.array_position(agree, True) == F.col("table") + 1))
        .select("query_hi", "query_lo", "fp_hi", "fp_lo", "bits")
    )


def _successors(keyed: DataFrame) -> DataFrame:
    """For every distinct ``key``: the ``key`` before it (for the first one, the last) as
    ``for_key``, that one's longest text as ``for_n``, and the least text hash under the
    key, which says whose text is taken where a key repeats."""
    ids = keyed.groupBy("key").agg(F.min(F.xxhash64("text")).alias("text_hash"), F.max(F.length("text")).alias("n"))
    linked = with_predecessor(ids, ["key"], ["key", "n"])
    last = linked.agg(F.max(F.struct("key", "n")).alias("last")).first()["last"]
    key, n = (last["key"], last["n"]) if last else (None, None)
    return linked.select(
        "key", "text_hash",
        F.when(F.col("_has_prev"), F.col("_prev_key")).otherwise(F.lit(key).cast("long")).alias("for_key"),
        F.when(F.col("_has_prev"), F.col("_prev_n")).otherwise(F.lit(n).cast("int")).alias("for_n"),
    )


def edited_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, whose last quarter comes from
    the document after it, and how alike they are.

    Documents follow each other by ``doc_id``, null first. Rows under one id share the
    next id's text; each keeps a row of its own.
    """
    keyed = read_documents(spark, tables_dir).select(
        F.coalesce("doc_id", F.lit(SMALLEST)).alias("key"), whole("text").alias("text")
    )
    after = _successors(keyed)
    # as a plain equality the hash would join the key, and texts would be dealt out a second time
    taken = F.coalesce(F.xxhash64("text") == F.col("text_hash"), F.lit(False))
    heads = (
        keyed.join(after, "key")
        .filter(taken)
        .groupBy(F.col("for_key").alias("key"))
        .agg(F.first(F.left("text", F.floor(F.col("for_n") / 4).cast("int"))).alias("head"))
    )
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    both = keyed.join(heads, "key").select(
        "key", "text", F.concat(F.left("text", n - quarter), F.left("head", quarter)).alias("edited"),
        F.monotonically_increasing_id().alias("row"),
    )
    forms = both.select(
        "key", "row", n.cast("long").alias("n_chars"), F.unhex(F.sha2("edited", 256)).alias("sha"),
        F.posexplode(F.array("text", "edited")).alias("form", "text"),
    )
    prints = add_fingerprints(forms, ["key", "row", "n_chars", "sha", "form"])
    own, edited = F.col("form") == 0, F.col("form") == 1
    shared_dir(spark)
    by_row = prints.groupBy("key", "row", "n_chars", "sha").agg(
        *[F.max(F.when(which, F.col(c))).alias(f"{name}_{c[3:]}")
          for name, which in (("own", own), ("edited", edited)) for c in ("fp_hi", "fp_lo")]
    ).checkpoint()
    following = (
        by_row.groupBy("key").agg(F.min(F.struct("own_hi", "own_lo")).alias("next"))
        .join(after.select("key", "for_key"), "key").select(F.col("for_key").alias("key"), "next")
    )
    own_fp, edited_fp = ("own_hi", "own_lo"), ("edited_hi", "edited_lo")
    cols = lambda names: [F.col(c) for c in names]
    return by_row.join(following, "key").select(
        F.when(F.col("key") != SMALLEST, F.col("key")).alias("doc_id"), "n_chars",
        F.lower(F.hex("sha")).alias("edited_sha256"),
        as_hex(*cols(own_fp)).alias("fingerprint"), as_hex(*cols(edited_fp)).alias("edited_fingerprint"),
        likeness(distance(*cols(own_fp), *cols(edited_fp))).alias("near_edited"),
        likeness(distance(*cols(own_fp), F.col("next.own_hi"), F.col("next.own_lo"))).alias("near_next"),
    )
