"""Collocations against a brute-force version. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from feedflow.llm import collocations


def expected(rows, least, longest=5, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, n in total.items():
        f = counts[lang]
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


def got(found):
    rows = [(r["lang"], r["rank"], r["phrase"], r["n"], r["l"], r["r"], r["total"], r["score"]) for r in found.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("bits", [1 << 26, 64])
def test_random_texts(spark, monkeypatch, bits):
    monkeypatch.setattr(collocations, "MAP_BITS", bits)
    rng = random.Random(7)
    words = ["New", "york", "city", "hall", "é", "Ünder", "a", "a\x00b", "日本", "x-1", "😀", "the", "the", "the"]
    rows = [(rng.choice([None, "en", "de", "und"]), "".join(rng.choice(words) + rng.choice([" "] * 9 + ["\t ", ", ", "\n", ".", " ; "])
                                                           for _ in range(rng.randrange(60)))) for _ in range(300)]
    rows += [("en", None), (None, ""), ("de", " ,. "), ("fr", "one two"), ("en", "a a a a a a a a"), ("en", "new york city hall " * 400)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    assert got(collocations.find_collocations(docs, least=4)) == expected(rows, 4)
    assert got(collocations.find_collocations(docs, least=9, longest=3, top=5)) == expected(rows, 9, 3, 5)


def test_products_beyond_64_bits(spark):
    big = 10**13
    counts = [("en", "of", 1, big), ("en", "the", 1, big - 1), ("en", "of the", 2, big - 7)]
    rows = spark.createDataFrame(counts, collocations.COUNTS)
    (r,) = collocations.score_phrases(rows, spark.createDataFrame([("en", 9 * big)], "lang string, total long")).collect()
    assert r["score"] == 1000 * (big - 7) * 9 * big // (big * (big - 1))


def test_all_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("lang", "text").collect()]
    found = {tuple(r) for r in collocations.documents_collocations(spark, tables).collect()}
    assert found == expected(rows, 100) and found


def test_no_rows(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
