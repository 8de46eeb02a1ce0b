"""Benchmark passages against a brute-force search. All texts are made up for the tests."""

import os
import re
from collections import Counter
from hashlib import sha256

import pytest

from feedflow.llm import decontamination

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_in(text):
    return re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, width=10):
    runs = {}
    for item_id, text in items:
        words = words_in(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            runs.setdefault(tuple(words[i : i + width]), set()).add(item_id)
    out = []
    for doc_id, text in docs:
        words, hit, found = words_in(text), set(), set()
        for n in {len(r) for r in runs}:
            for i in range(len(words) - n + 1):
                if (items_of := runs.get(tuple(words[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= items_of
        names = ",".join(sorted(str(i) for i in found if i is not None))
        out.append((doc_id, len(words), len(hit), len(found - {None}), sha256(names.encode()).hexdigest(), len(hit) > 0))
    return Counter(out)


def got(found):
    rows = found.collect()
    digest = lambda names: sha256(",".join(names).encode()).hexdigest()
    return Counter((r["doc_id"], r["n_words"], r["n_hit"], len(r["items"]), digest(r["items"]), r["n_hit"] > 0) for r in rows)


PASSAGE = "When the river rises the 12 old mills at Überlingen begin to turn again, and nobody sleeps."
ITEMS = [(1, PASSAGE), (10, PASSAGE.upper().replace("Ü", "ü")), (2, "short one"), (3, None), (4, "..."), (None, "again, and nobody"),
         (5, "a a a a a a a a a a a a"), (6, "x"), (6, "only here once")]
DOCS = [
    None, "", "-- !", PASSAGE, f"before {PASSAGE} after", PASSAGE.replace(" ", "\n"), PASSAGE.replace("mills", "windmills"),
    PASSAGE[:40], PASSAGE[40:], "a " * 30, "a", "SHORT... one short", "one short", "x", "again and nobody", "ÜBERLINGEN", f"{PASSAGE} " * 50,
]


@pytest.mark.parametrize("sizes", [(1 << 21, 100_000, 1 << 20), (60, 7, 5)])
def test_every_passage_is_found(spark, monkeypatch, sizes):
    for name, size in zip(("SEGMENT", "PHRASES", "CANDIDATES"), sizes, strict=True):
        monkeypatch.setattr(decontamination, name, size)
    docs = [(None if i % 5 == 0 else i // 2, t) for i, t in enumerate(DOCS)]
    found = decontamination.find_contamination(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, items string"),
        spark.createDataFrame(ITEMS, "item_id long, text string"),
    )
    assert got(found) == expected(docs, ITEMS)


def test_near_matches(spark, tmp_path):
    texts = ["one two three four", "one two and three four", "one two and and and three four", "four three two one", "two three four"]
    index = decontamination.build_index(spark.createDataFrame(enumerate(texts), "doc_id long, text string").coalesce(1), str(tmp_path / "i"))
    phrase = spark.createDataFrame([(["one", "two", "three", "four"], ["p"])], "words array<string>, labels array<string>")
    found = {r["doc"]: r["shift"] for r in decontamination.find_phrases(index, phrase, near=1).collect()}
    assert found == {0: 0, 1: 1}
    assert [r["doc"] for r in decontamination.find_phrases(index, phrase).collect()] == [0]


def test_all_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(*columns).collect()]
    rows = decontamination.documents_contamination(spark, tables).drop("n_near_items").collect()
    want = expected(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))
    assert Counter(map(tuple, rows)) == want and any(r["contaminated"] for r in rows)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert got(decontamination.find_contamination(docs, items.limit(0))) == expected([(1, "a b")], [])
    assert decontamination.find_contamination(docs.limit(0), items).count() == 0
