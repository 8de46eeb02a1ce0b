"""Spelling variants against a brute-force version. All texts are made up for the tests."""

import os
import re
from collections import Counter
from zlib import crc32

import pytest

from feedflow.llm import spelling

TEXTS = [
    None, "", "12 34", "x" * 6000, "x" * 6001, "colour color colour, COLOUR colour colour", "colour coloúr Color color",
    "naïve naive naîve naïve NAÏVE", "letter lettr lettter latter", "letter letter latter lettre", "stone stones tones stone stone",
    "ÀÉ×÷ç àé_x ÀÉ×÷ça", "stone stonee stoned", "aéb" * 5000,
] * 4


def counted(rows):
    words = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            words[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    return {w: n for w, n in words.items() if len(w) >= 5}


def grouped(words):
    """Near words by a letter opened in every place: plain, and slow only for long words."""
    near, opened = {w: set() for w in words}, {}
    for w in words:
        for i in range(len(w) + 1):
            opened.setdefault((w[:i], w[i:]), set()).add(w)  # w may be the shorter one
            if i < len(w):
                opened.setdefault((w[:i], w[i + 1 :]), set()).add(w)
    for together in opened.values():
        for w in together:
            near[w] |= {v for v in together if v != w and abs(len(v) - len(w)) < 2}
    near = {w: {v for v in others if spelling.one_edit(w, v)} for w, others in near.items()}
    best = {w: min(((-words[v], v) for v in others), default=None) for w, others in near.items()}
    form = {w: b[1] if b and -b[0] >= 2 * words[w] else None for w, b in best.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def test_one_edit():
    yes = [("abc", "abd"), ("abc", "ab"), ("abc", "abcc"), ("abc", "xabc"), ("aa", "a"), ("abc", "axbc")]
    no = [("abc", "abc"), ("abc", "acb"), ("abc", "a"), ("abcd", "abdc"), ("abc", "bcx"), ("ab", "ba")]
    assert all(spelling.one_edit(a, b) and spelling.one_edit(b, a) for a, b in yes)
    assert not any(spelling.one_edit(a, b) or spelling.one_edit(b, a) for a, b in no)


def test_counts_and_misspelt_runs(spark):
    rows = [(None if i % 7 == 0 else i % 40, t) for i, t in enumerate(TEXTS)]
    got = spelling.count_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["word"]: r["n"] for r in got} == counted(rows)


@pytest.mark.parametrize("limit", [4, 4096])
def test_near_words_with_whole_and_cut_groups(spark, limit):
    words = sorted(counted(enumerate(TEXTS)))
    words += [a + b + c for a in ("stone", "ston", "letter") for b in ("", "s", "x") for c in "abcde"]
    table = spark.createDataFrame([(w, i) for i, w in enumerate(sorted(set(words)))], "word string, n long")
    got = sorted((r["word"], r["other"]) for r in spelling.near_words(table, limit).collect())
    assert got == [(a, b) for a in sorted(set(words)) for b in sorted(set(words)) if spelling.one_edit(a, b)]


def test_groups_of_all_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    expected = grouped({w: n for w, n in counted(rows).items() if n >= 3})
    got = [tuple(r) for r in spelling.documents_spellings(spark, tables).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_no_words(spark):
    none = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    assert spelling.group_spellings(spelling.count_words(none)).count() == 0
