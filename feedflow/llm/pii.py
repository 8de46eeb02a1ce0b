"""Personal data: patterns propose spans, checksums confirm them, context adjusts scores.

All of it is column expressions. A text is cut at the matches of a kind's pattern; the
pieces and matches alternate, so running lengths give code-point offsets, and the piece
before a match is its context. Kinds whose telltale character is absent cost one search.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.text import bind, read_documents, whole

CONTEXT_CHARS = 40
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# What a secret is called.
SECRET_NAMES = "token|password|passwd|secret|key"
# How many characters an IBAN has in all, by the countries that use that length.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO DZ GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit counts double,
    less 9 when over 9, and the sum is a multiple of ten."""

    def value(i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    places = F.transform(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), value)
    return F.aggregate(places, F.lit(0), lambda a, x: a + x) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an IBAN leaves 1 modulo 97 once its first four characters are moved to the
    end and letters are read as 10 to 35."""
    compact = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _card(match: Column) -> Column:
    d = _digits(match)
    return F.length(d).between(16, 19) & luhn_valid(d)


def _iban_pattern() -> str:
    """Each country's length exactly, so what follows an account is never taken for a part of it."""
    ends = (f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items())
    return rf"\b(?:{'|'.join(ends)})\b"


@dataclass(frozen=True)
class Kind:
    """What a kind of personal data looks like.

    ``hint`` is a cheap pattern that every text with a match contains. ``confirm`` drops
    false matches. ``score`` is what a confirmed span is worth alone; a word of
    ``context`` just before it adds 0.3.
    """

    name: str
    hint: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


# A pattern may start where the last match ended or where no longer match could start;
# without that, a long run of fitting characters would be searched again from each of
# them. Possessive quantifiers keep every match free of backtracking.
KINDS = (
    Kind(
        "email", "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True), 0.9, "mail|contact|write",
    ),
    Kind(
        "ip", r"[0-9]\.[0-9]",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"), 0.6, r"\bip\b|address|host|server",
    ),
    Kind("card", "[0-9](?:[ -]?[0-9]){15}", "[0-9](?:[ -]?[0-9]){15,}+", _card, 0.8, "card|visa|credit|payment"),
    Kind(
        "phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(8, 15), 0.7, "phone|call|tel|mobile|fax",
    ),
    Kind("iban", "[A-Z]{2}[0-9]{2}", _iban_pattern(), mod97_valid, 0.9, "iban|account|bank"),
    Kind("access_key", "AKIA", r"\bAKIA[0-9A-Z]{16}\b", lambda m: F.lit(True), 0.9, "key|aws|access"),
    Kind(
        "secret", rf"(?i)(?:{SECRET_NAMES})[\"']?\s*+[=:]",
        # the first two tests are cheap and leave few places to look back from
        rf"(?<=[=:\s\"'])\b(?=[A-Za-z0-9+/_-]{{12}})(?<=[=:]\s{{0,{CONTEXT_CHARS}}}[\"']?)[A-Za-z0-9+/_-]++",
        lambda m: m.rlike("[0-9]"), 0.3, rf"(?:{SECRET_NAMES})[\"']?\s*[=:]\s*[\"']?$",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")
THRESHOLD = 0.5


def _cut(text: Column, kind: Kind) -> tuple[Column, Column]:
    return F.split(text, kind.pattern), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))


def _score(kind: Kind, before: Column) -> Column:
    near = F.lower(F.right(before, F.lit(CONTEXT_CHARS)))
    return F.lit(kind.score) + F.when(near.rlike(kind.context), 0.3).otherwise(0.0)


def _spans(text: Column, kind: Kind, threshold: float) -> Column:
    """Confirmed spans of one kind, in text order."""
    shape = "struct<kind:string,start:bigint,end:bigint,score:double>"
    none = F.array().cast(f"array<{shape}>")
    pieces, matches = _cut(text, kind)

    def one(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["match"])
        score = _score(kind, pair["before"])
        span = F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score")
        ).cast(shape)
        good = kind.confirm(pair["match"]) & (score >= threshold)
        found = F.when(good, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.cast("bigint").alias("at"), found.alias("found"))

    pairs = F.filter(F.arrays_zip(pieces.alias("before"), matches.alias("match")), lambda p: p["match"].isNotNull())
    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("found"))
    return F.when(text.rlike(kind.hint), F.aggregate(pairs, start, one, lambda s: s["found"])).otherwise(none)


def find_personal_data(
    docs: DataFrame, text: str = "text", kinds: Sequence[Kind] = KINDS, threshold: float = THRESHOLD
) -> DataFrame:
    """``docs`` with ``findings``: an array of (kind, start, end, score), by kind as listed,
    then by position; offsets count code points and ``end`` is exclusive.

    Matches of one kind don't overlap; spans of different kinds may. A null or empty text
    has no findings. An existing column ``findings`` is replaced.
    """
    t = whole(text)
    return docs.withColumn("findings", F.concat(*[_spans(t, k, threshold) for k in kinds]))


def _redacted(text: Column, kind: Kind, threshold: float) -> Column:
    def shown(before: Column, match: Column) -> Column:
        good = kind.confirm(match) & (_score(kind, before) >= threshold)
        mark = F.when(good, F.lit(f"<{kind.name.upper()}>")).otherwise(match)
        return F.when(match.isNull(), before).otherwise(F.concat(before, mark))

    whole_again = F.array_join(F.zip_with(*_cut(text, kind), shown), "")
    return F.when(text.rlike(kind.hint), whole_again).otherwise(text)


def redact_personal_data(
    docs: DataFrame, text: str = "text", kinds: Sequence[Kind] = KINDS, threshold: float = THRESHOLD
) -> DataFrame:
    """``docs`` with every confirmed span of ``text`` replaced by its kind, as ``<EMAIL>``.

    Kinds are replaced one after another, so where two overlap the first listed wins.
    Texts without findings, and null texts, stay as they are.
    """
    for kind in kinds:
        docs = docs.withColumn(text, _redacted(F.col(text), kind, threshold))
    return docs


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read_documents(spark, tables_dir).select("doc_id", "text")).select("doc_id", "findings")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.col("findings")
    counts = [count(k) for k in BASE_KINDS]
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))
