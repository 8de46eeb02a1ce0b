"""Fingerprints of documents and their edited forms against a brute-force version. All texts
are made up for the tests."""

import math
import re
import struct
from hashlib import sha256

import xxhash

from feedflow.llm import fingerprints, tokens

TEXTS = {
    None: "null comes first", 1: "", 2: None, 3: "one", 4: "the quick brown fox jumps over the lazy dog again and again",
    5: "the quick brown fox jumps over the lazy cat again and again", 9: "😀 é " * 50, 10: "the quick brown fox jumps over the lazy dog again and again",
    12: "w" * 3000, 13: "a b\x0bc \n d\t\te",
}


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    terms = set()
    for word, after in zip(words, [*words[1:], None]):
        h = xxhash.xxh64_intdigest(word.encode(), 42)
        h = h if after is None else xxhash.xxh64_intdigest(after.encode(), h)
        terms.add(h & ~31 | min(31, len(word) + len(after or "")))
    votes = [0] * 128
    for t in terms:
        low = xxhash.xxh64_intdigest(struct.pack("<Q", t), 42)
        high = xxhash.xxh64_intdigest(struct.pack("<Q", low), 42)
        for k in range(128):
            votes[k] += (t & 31) * ((low << 64 | high) >> k & 1)
    total = sum(t & 31 for t in terms)
    return sum(1 << k for k, v in enumerate(votes) if 2 * v > total)


def test_edited_documents(spark, tmp_path):
    rows = list(TEXTS.items())
    spark.createDataFrame(rows[::-1], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in fingerprints.edited_likeness(spark, str(tmp_path)).collect()}
    assert set(got) == set(TEXTS)
    likeness = lambda a, b: max(0.0, math.cos(math.pi * (a ^ b).bit_count() / 128))
    for (doc_id, text), (_, after) in zip(rows, [*rows[1:], rows[0]]):
        text, after, r = text or "", after or "", got[doc_id]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        own, changed, following = map(fingerprint, (text, edited, after))
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), sha256(edited.encode()).hexdigest())
        assert (r["fingerprint"], r["edited_fingerprint"]) == (f"{own:032x}", f"{changed:032x}")
        assert math.isclose(r["near_edited"], likeness(own, changed), abs_tol=1e-12)
        assert math.isclose(r["near_next"], likeness(own, following), abs_tol=1e-12)


def test_ids_equal_the_library_on_odd_words():
    from tokenizers import Tokenizer

    texts = ["a <|endoftext|> b", "x<|startoftext|>y z", "KARMAİ. end", " İ", "क़. क़", "ﬁn, ß. 한.", "é. é", "ok... !, new wrdz" * 300]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = tokens.tokenizer_path(name)
        library, encode = Tokenizer.from_file(path), tokens.Encoder(path).encode
        assert [encode(t).tolist() for t in texts] == [library.encode(t, add_special_tokens=False).ids for t in texts]
