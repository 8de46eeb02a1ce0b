"""The text operators against brute force, the tokenizer libraries and labelled documents.

All texts, addresses and numbers here are made up for the tests.
"""

import os
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedflow.llm import (
    fingerprints, language_model, neardup, packing, pieces, pii, quality, sharding, token_files, tokens, toxicity,
)

WORDS = r"[^\x20\x09-\x0D]+"
TEXTS = [
    None, "", "   ", "one", "a b a b a b a b c d e", "x\n\ny \n y\n", " lead\x0b trail ", "Écrit À la main. " * 30,
    "mail a.b@c-d.org, x@y.com_z@w.net", "host 10.0.0.255 or 999.1.1.1", "card 4111 1111-1111 1111, not 4111111111111112",
    "call +1 (555) 010-9999 now", "the same text here", "the same text here", "w" * 5000, "日本 😀 ▁ q  r",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Two columns that clash with results ride along; one id is null, one repeats."""
    ids = [None, 1, 1, *range(3, len(TEXTS))]
    rows = [(i, t, "src", 0) for i, t in zip(ids, TEXTS, strict=True)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words int").cache()


def test_quality_counts(docs):
    for r in quality.apply_quality_rules(docs).collect():
        text = r["text"] or ""
        words, windows = re.findall(WORDS, text), defaultdict(list)
        lines = [x for x in text.split("\n") if re.search(WORDS, x)]
        for i in range(len(words) - 4):
            windows[tuple(words[i : i + 5])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == expected
    assert quality.apply_quality_rules(docs).filter("kept").count() <= docs.count()


def test_personal_data_spans_and_redaction(docs):
    found = {r["text"]: [r["text"][s["start"] : s["end"]] for s in r["findings"]]
             for r in pii.find_personal_data(docs).collect() if r["findings"]}
    assert found == {
        TEXTS[8]: ["a.b@c-d.org", "x@y.com", "_z@w.net"], TEXTS[9]: ["10.0.0.255"],
        TEXTS[10]: ["4111 1111-1111 1111"], TEXTS[11]: ["+1 (555) 010-9999"],
    }
    redacted = [r["text"] for r in pii.redact_personal_data(docs).collect()]
    assert redacted[:8] == TEXTS[:8] and redacted[11] == "call <PHONE> now"


def spans_of(spark, texts):
    """What is found in each text, in order."""
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = pii.find_personal_data(rows).orderBy("doc_id").collect()
    return [[(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["findings"]] for r in found]


def test_accounts_end_where_their_country_says(spark):
    # published sample accounts, in made-up sentences
    accounts = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO9386011117947", "FR1420041010050500013M02606"]
    texts = [f"{a}{rest}" for a in accounts for rest in ("", " Bitte", " BITTE ZAHLEN", " A1 now", ", thanks")]
    found = [[span for kind, span in spans if kind == "iban"] for spans in spans_of(spark, texts)]
    assert found == [[a] for a in accounts for _ in range(5)]
    assert spans_of(spark, ["DE89370400440532013001 Bitte", "DE8937040044053201300 Bitte"]) == [[], []]


def test_secrets_after_every_name_separator_and_quote(spark):
    secret = "a1b2c3d4e5f6g7"  # made up for the test
    names = ["token", "PASSWORD", "passwd", "client_secret", "api_key"]
    forms = ["{} = {}", "{}={}", "{}: {}", "{}:{}", "{}='{}'", "{} = '{}'", '"{}":"{}"', '"{}" : "{}"', "{}:  {}", "{} =\n\t{}"]
    texts = [form.format(name, secret) for name in names for form in forms]
    assert spans_of(spark, texts) == [[("secret", secret)]] * len(texts)
    assert spans_of(spark, [f"see {secret}", f"page = {secret}", "key = short1"]) == [[], [], []]


def test_near_duplicates_match_all_pairs(spark, docs, monkeypatch):
    monkeypatch.setattr(neardup, "TILE", 40)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**62, 10)
    flips = [sum(1 << int(b) for b in set(rng.integers(0, 62, rng.integers(0, 5)))) for _ in range(400)]
    prints = np.unique([int(centres[i % 10]) ^ f for i, f in enumerate(flips)])
    roots = np.arange(len(prints))
    for _ in prints:
        before = roots.copy()
        for i, p in enumerate(prints):
            near = np.bitwise_count(prints ^ p) <= 3
            roots[near] = roots[near].min()
        if (before == roots).all():
            break
    links = neardup.link_fingerprints(spark.createDataFrame([(int(p),) for p in prints], "fp long"))
    got = {r["node"]: r["root"] for r in neardup.connected_components(links).collect()}
    pairs = {(int(r), got.get(int(p), int(p))) for r, p in zip(roots, prints, strict=True)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    one = neardup.simhash("The same  TEXT")
    assert one & (2**64 - 1) == xxhash.xxh64_intdigest(b"the same text", 42)
    kept = neardup.keep_one_of_each_group(docs)
    assert kept.filter(F.col("text") == "the same text here").count() == 1
    assert neardup.near_duplicate_groups(docs).count() == len(TEXTS)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    texts = ["red apples fall early", "nine boats left port", "cold rain all week", "she sold old maps", "nine boats left port"]
    rows = list(zip([None, None, 7, 7, 3], texts, strict=True))
    kept = neardup.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in kept) == sorted(set(texts))
    assert (3, texts[1]) in [tuple(r) for r in kept]


def test_fingerprints_and_search(spark, docs):
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "text")
    prints = fingerprints.add_fingerprints(rows, ["row"]).join(rows, "row").collect()
    by_text = defaultdict(set)
    for r in prints:
        by_text[r["text"]].add((r["fp_hi"], r["fp_lo"]))
    assert len(prints) == len(TEXTS) and all(len(x) == 1 for x in by_text.values())
    rng = np.random.default_rng(3)
    some = [(int(a), int(b)) for a, b in rng.integers(-(2**62), 2**62, (60, 2))]
    some += [(a ^ (1 << int(i)), b ^ (1 << int(j)) ^ 1) for (a, b), i, j in zip(some, rng.integers(0, 60, 60), rng.integers(1, 60, 60))]
    table = spark.createDataFrame(some, "fp_hi long, fp_lo long")
    found = {tuple(r)[:4] for r in fingerprints.find_within(table, table, 3).collect()}
    bits = lambda x, y: ((x[0] ^ y[0]) & (2**64 - 1)).bit_count() + ((x[1] ^ y[1]) & (2**64 - 1)).bit_count()
    assert found == {(*x, *y) for x in some for y in some if bits(x, y) <= 3}


def test_token_files_round_trip(docs, tmp_path):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encode = tokens.Encoder(path).encode
    for text in [*TEXTS, "a  b \n c", "it's  we'll \t x", "end ", "1 2 3.4"]:
        assert encode(text).tolist() == library.encode(text or "", add_special_tokens=False).ids
    manifest = token_files.write_token_files(docs, str(tmp_path), path, end_id=2)
    got = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r["start"])
    whole = Counter(zlib.crc32(np.array([*encode(t), 2], "<u4")) for t in TEXTS)
    assert Counter(r["ids_crc32"] for r in got) == whole
    assert [r["start"] for r in got] == np.cumsum([0, *(r["n_tokens"] for r in got[:-1])]).tolist()
    for bits in (1, 7, 16, 17, 32):
        ids = np.random.default_rng(bits).integers(0, 2**bits, 999).astype(np.uint32)
        assert (token_files.unpack(token_files.pack(ids, bits), bits, 999) == ids).all()


@pytest.mark.parametrize("limit, sent", [(100, 10**6), (100, 0), (1000, 10**6), (10**9, 10**6)])
def test_shards_fit_their_limit(spark, limit, sent):
    # a third of the rows have no key; thirty are equal in every column
    texts = ["x" * 9] * 30 + [f"{i:09}" for i in range(120)]
    rows = [(None, t) for t in texts] + [(i, "y" * (i % 70)) for i in range(300)]
    size = F.octet_length("text")
    sharded = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"], size, limit, sent)
    shards = sharded.groupBy("shard", "shard_bytes").agg(
        F.sum(size).alias("bytes"), F.count("*").alias("n"), F.count_distinct("text").alias("texts")).collect()
    assert sum(r["n"] for r in shards) == len(rows)
    assert all(r["bytes"] == r["shard_bytes"] and (r["bytes"] <= limit or r["texts"] == 1) for r in shards)


def test_written_shards(spark, tmp_path):
    for n in (0, 200):
        docs = spark.createDataFrame([(i // 2 or None, "z" * i) for i in range(n)], "doc_id long, text string")
        docs.write.parquet(str(tmp_path / f"{n}/documents.parquet"))
        got = sharding.documents_by_shard(spark, str(tmp_path / str(n)), limit=3000).collect()
        assert sorted(r["bytes"] for r in got) == list(range(n))
        assert len({r["shard"] for r in got}) >= n * n / 2 // 3000


def test_pieces_equal_the_library():
    path = tokens.tokenizer_path("piece_bpe_32k.model")
    library, coder = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceCoder(path)
    texts = [*TEXTS, "aaaa aaaaaaa", " " * 40 + "z", "abab" * 30, "<0x41> <s>"]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text or "")
        assert coder.decode(ids) == (text or "").replace("▁", " ")


def test_only_pairs_beside_a_join_are_looked_up_again(monkeypatch):
    coder = pieces.PieceCoder(tokens.tokenizer_path("piece_bpe_32k.model"))
    find, looked_up = pieces.PieceCoder._find, []

    def counted(self, *args):
        looked_up.append(len(args[-1]))
        return find(self, *args)

    monkeypatch.setattr(pieces.PieceCoder, "_find", counted)
    words = ["internationalisation" * 5] + [f"{a}{b}ation" for a in "abcdefghij" for b in "aeiou"]
    coder.encode([" ".join(words)])
    assert sum(looked_up) < 4 * sum(len(w) + 1 for w in words)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_marks_and_line_breaks_between_words(name):
    path = tokens.tokenizer_path(name)
    texts = ["one, two.\nThree;four\n\nFive: don't! I'LL? a<|endoftext|>. é, É.ß #x$$$ ×, U.S.A.", "a.\u0308b", "a", ",", None]
    library = Tokenizer.from_file(path)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in tokens.Encoder(path).encode_all(pa.array(texts))] == expected


def test_an_encoder_keeps_few_words():
    encoder = tokens.Encoder(tokens.tokenizer_path("word_bpe_49k.json"))
    for at in range(0, 500_000, 50_000):
        letters = str.maketrans("0123456789", "abcdefghij")
        encoder.encode(" ".join(str(i).translate(letters) for i in range(at, at + 50_000)))
    assert len({*encoder.young, *encoder.old}) <= 300_000


def test_packing_fills_sequences(spark):
    lengths = np.random.default_rng(2).integers(1, 65, 500)
    rows = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "id int, length long")
    sequences = defaultdict(list)
    for r in packing.pack_best_fit(rows, ["id"], 64).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(placed)]).tolist()]
        assert [at for at, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 64
    assert sum(map(len, sequences.values())) == 500 and len(sequences) <= -(-lengths.sum() // 64) * 1.02 + 1


def test_language_scores(docs):
    learn = F.coalesce(F.col("doc_id") % 4 != 0, F.lit(True))
    got = language_model.score_texts(docs.select("doc_id", "text", learn.alias("learn"))).collect()
    split = lambda t: [*re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"]
    ids = [None, 1, 1, *range(3, len(TEXTS))]
    counts = Counter(w for i, t in zip(ids, TEXTS, strict=True) if i is None or i % 4 for w in split(t))
    price = lambda w: log10((counts[w] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
    expected = sorted((len(split(t)), sum(w in counts for w in split(t)), round(sum(map(price, split(t))), 6)) for t in TEXTS)
    assert sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in got) == expected
    assert all(r["score"] < 0 for r in got)


def test_toxicity_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.documents_toxicity(spark, tables).filter("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["toxic"] for r in scored) > 0.97 * len(scored)


def test_disguised_words_are_restored():
    counted = Counter("^the$ ^idiot$ ^loser$ ^stupid$ ^other$ ^solid$ ^tide$".replace(" ", ""))
    pairs = {a + b: log10(n) - 1 for word in ("^idiot$", "^loser$", "^stupid$") for a, b in zip(word, word[1:]) for n in [counted[a]]}
    model = toxicity.CharacterModel(pairs)
    assert [model.restore(w) for w in ("1d10t", "l0s3r", "s.t.u.p.i.d", "stuuupid")] == ["idiot", "loser", "stupid", "stupid"]


def test_words_with_signs_after_their_last_letter_are_scored():
    pairs = {a + b: -1.0 for word in ("^idiot$", "^bullshit$") for a, b in zip(word, word[1:])}
    model = toxicity.ToxicityModel({"=idiot": 5.0, "=bullshit": 5.0}, toxicity.CharacterModel(pairs), -1.0, -1.0)
    assert all(model.score(f"what an {w} here") > 0.5 for w in ("idi07", "idi07!", "bullsh!7", "(idi0t)", "1d10t"))
    assert all(model.score(w) < 0.5 for w in ("great!", "the 70", "10th", "mp3"))


def test_empty_tables(docs):
    none = docs.limit(0)
    assert quality.apply_quality_rules(none).count() == pii.find_personal_data(none).count() == 0
    assert neardup.near_duplicate_groups(none).count() == neardup.keep_one_of_each_group(none).count() == 0
    assert packing.pack_documents(none, tokens.tokenizer_path("word_bpe_49k.json")).count() == 0
    assert sharding.assign_shards(none, ["doc_id"], F.octet_length("text"), 10).count() == 0
    assert language_model.score_texts(none.select("doc_id", "text", F.lit(True).alias("learn"))).count() == 0
