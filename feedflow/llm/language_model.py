"""Scoring texts by context mixing: the bits of words, and what words follow each other.

A word is spelled bit by bit. Each bit is predicted from what followed the last one, two,
three and four characters and the whole word so far, as counted over the training texts in
a hashed table. The predictions are mixed in the logistic domain, with weights gated by how
many contexts are known and by the place of the bit, then refined by a table of how such
mixtures turned out. Weights and refinement are learned from every distinct word, with one
occurrence taken out of the counts first, so known words don't pass for proof: each task
learns from its share of the words, and what they learned is averaged. A word's own count,
discounted so that new words get their share, joins its spelling.

Texts are then read in order. Before each word stand further bits: does it continue the last
two words as some training text did, or the last word, or does it repeat this text? Each
has log-odds that grow with how often its context occurred, shifted by gated weights which
every text refines online as it is read. Pairs and triples of words are counted in full:
blocks of texts send the hashes of theirs to be summed and get the sums back. Distinct words
travel likewise, packed, and texts stay in the files they were encoded to.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.text import read_documents
from feedflow.session import run_dir, shared_dir

END = b"\n"  # the token that ends a text; no word holds it
SLOTS = 1 << 20
ORDERS = 5
BUCKETS = 24
LEARNING_RATE = 0.1
# Characters between two steps of learning.
STEP = 512
BATCH_BYTES = 200_000
# Characters of text in a block, about; a longer text is a block of its own.
BLOCK = 6_000_000
# Words whose pairs and triples are summed in one group, about.
GROUP = 4_000_000
# Log-odds that a word comes from a context seen once, and what each e-fold more adds: for
# the text so far, the last word, the last two words. Texts start from these.
TRUST = ((-3.6, 0.4), (-1.3, 0.2), (-1.5, 0.3))
# Words read between two refinements of a text's weights, and how far each moves them.
STRETCH, PACE = 16, 0.1
GATES = 4
# Slots whose counts travel together.
SLOT_RANGE = 1 << 16
_MIX = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)
# Characters hashed or priced at a time, so that the numbers of their bits stay in the cache.
NEAR = 2048
_SHIFTS = np.arange(8, dtype=np.uint64)
_BYTES = np.arange(256, dtype=np.uint64)[:, None]
# Of each byte its bits, the highest first, and a hash of the place of each and the bits before it.
BITS = (_BYTES >> (np.uint64(7) - _SHIFTS) & np.uint64(1)).astype(np.int8)
NODES = ((np.uint64(1) << _SHIFTS) | (_BYTES >> (np.uint64(8) - _SHIFTS))) * np.uint64(0xD6E8FEB86659FD93)


def tokens_of(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, then the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def pack(values: np.ndarray) -> bytes:
    """Numbers of one type, equal places of their bytes side by side, compressed."""
    places = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    return zstandard.compress(np.ascontiguousarray(places.T).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def pack_words(words: list[bytes]) -> bytes:
    return zstandard.compress(b" ".join(words), 3)


def unpack_words(data: bytes) -> list[bytes]:
    return zstandard.decompress(data).split(b" ")


def _ascending(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of unsigned ``keys`` in ascending order, equal ones as they come, and the keys so
    ordered. Keys are sorted with their places in the lower bits, much faster than places by keys."""
    up = np.uint64(64 - int(keys.max(initial=0)).bit_length())
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(((keys << up) & ~low) | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    ordered = keys[order]
    if (ordered[1:] < ordered[:-1]).any():  # some differ only in bits that gave way to places
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
    return order, ordered


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands first, by ascending key, and which of those every key is."""
    order, ordered = _ascending(keys)
    fresh = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return order[fresh], place


def _slots(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the bits of each distinct character after a beginning that ``words`` share: its slot
    under each order, and the bit. Then for every character of ``words`` in turn: which of
    those it is, and its word."""
    data = np.frombuffer(b"".join(w + b" " for w in words), np.uint8).astype(np.uint64)
    sizes = np.array([len(w) + 1 for w in words])
    word = np.repeat(np.arange(len(words)), sizes)
    start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.arange(len(data))
    power = np.cumprod(np.full(int(sizes.max(initial=1)), _MIX | np.uint64(1)))
    run = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * power[at - start])])
    whole = run[at] - run[start]
    at, shared = _distinct(_mixed(whole, data))
    start = start[at]
    contexts, known = [], np.zeros(len(at), np.uint64)
    for order in range(1, ORDERS):
        back = np.where(at - order >= start, data[np.maximum(at - order, 0)] + np.uint64(1), np.uint64(0))
        known = known * np.uint64(257) + back
        contexts.append(known * np.uint64(8) + np.uint64(order))
    contexts.append(whole[at])
    data = data[at].astype(np.int64)
    slots = np.empty((ORDERS, len(data), 8), np.int32)
    for near in (slice(i, i + NEAR) for i in range(0, len(data), NEAR)):
        nodes = NODES[data[near]]
        for i, c in enumerate(contexts):
            mixed = (c[near, None] * _MIX) ^ (nodes + np.uint64(i))
            mixed ^= mixed >> np.uint64(31)
            mixed *= _MIX
            slots[i, near] = mixed >> np.uint64(44)
    return slots, BITS[data], shared, word


def _batches(words: Iterator[tuple[bytes, int]]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    held, n, size = [], [], 0
    for w, c in words:
        held.append(w)
        n.append(c)
        size += len(w) + 1
        if size >= BATCH_BYTES:
            yield held, np.array(n, np.float64)
            held, n, size = [], [], 0
    if held:
        yield held, np.array(n, np.float64)


@dataclass
class BitMixer:
    """``leaning``: the log-odds of 1 that follow from the counts of each slot, 0 for a slot
    without any (while learning, ``leaning_of_others``); ``met``: how many bits each row of
    ``weights`` and each cell of ``refined`` was learned from."""

    leaning: np.ndarray
    weights: np.ndarray
    refined: np.ndarray
    met: tuple[np.ndarray, np.ndarray]

    @classmethod
    def untrained(cls, leaning: np.ndarray) -> BitMixer:
        grid = (np.arange(BUCKETS) - BUCKETS / 2 + 0.5) * 0.75
        refined = np.tile(1 / (1 + np.exp(-grid)), (8 * (ORDERS + 1), 1))
        weights = np.zeros((8 * (ORDERS + 1), ORDERS))
        for known in range(1, ORDERS + 1):  # trust the longest known context first
            weights[known * 8 : known * 8 + 8, known - 1] = 1.0
        return cls(leaning, weights, refined, (np.zeros((len(weights), 1)), np.zeros(refined.shape)))

    def _mix(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mixture of the log-odds ``x`` of whole characters' bits, its gate and its bucket."""
        known = (x != 0).sum(axis=0, dtype=np.uint8).astype(np.int64)
        gate = (known.reshape(-1, 8) * 8 + np.arange(8)).ravel()
        mixed = sum(k * w[gate] for k, w in zip(x, np.ascontiguousarray(self.weights.T), strict=True))
        return mixed, gate, np.clip(mixed / 0.75 + BUCKETS / 2, 0, BUCKETS - 1).astype(np.int64)

    def learn(self, words: list[bytes]) -> None:
        """One online pass over single occurrences of ``words``, in an order that no run changes."""
        slots, bits, shared, _ = _slots(words)
        times = np.bincount(shared).astype(np.float64)
        order = np.random.default_rng(7).permutation(len(bits))
        cells = slots * 2 + bits
        for i in range(0, len(order), STEP):
            here = order[i : i + STEP]
            bit, n = bits[here].ravel(), np.repeat(times[here], 8)
            x = self.leaning[cells[:, here].reshape(ORDERS, -1)]
            mixed, gate, bucket = self._mix(x)
            wrong = n * (bit - _chance(mixed))
            seen = np.bincount(gate, n, len(self.weights))[:, None]
            step = np.stack([np.bincount(gate, wrong * k, len(seen)) for k in x], axis=1)
            self.weights += LEARNING_RATE * step / np.maximum(seen, 1)
            cell, size, shape = gate * BUCKETS + bucket, self.refined.size, self.refined.shape
            met, ones = np.bincount(cell, n, size).reshape(shape), np.bincount(cell, bit * n, size).reshape(shape)
            self.refined += (1 - 0.99**met) * (ones / np.maximum(met, 1) - self.refined)
            self.met = self.met[0] + seen, self.met[1] + met
        self.refined = np.clip(self.refined, 1e-6, 1 - 1e-6)

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log-probability of each word with its end."""
        slots, bits, shared, word = _slots(words)
        each = np.empty(len(bits))
        for near in (slice(i, i + NEAR) for i in range(0, len(bits), NEAR)):
            mixed, gate, bucket = self._mix(self.leaning[slots[:, near].reshape(ORDERS, -1)])
            p = ((3 * _chance(mixed) + self.refined[gate, bucket]) / 4).reshape(-1, 8)
            each[near] = np.log10(np.where(bits[near] == 1, p, 1 - p).prod(axis=1))
        return np.bincount(word, each[shared], len(words))


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -18, 18)))


def leaning_of(counts: np.ndarray) -> np.ndarray:
    """The log-odds of 1 for each slot, given how often 0 and 1 followed it."""
    leaning = np.log((counts[1] + 0.02) / (counts[0] + 0.02)).astype(np.float32)
    leaning[(leaning == 0) & (counts[0] > 0)] = 1e-6
    return leaning


def leaning_of_others(counts: np.ndarray) -> np.ndarray:
    """For each slot, once with 0 and once with 1 having followed it, the log-odds of 1 that follow
    from the other times; 0 if there are none."""
    leaning = np.empty((counts.shape[1], 2))
    for bit in (0, 1):
        zeros, ones = (np.maximum(c.astype(np.float64) - (bit == k), 0) for k, c in enumerate(counts))
        x = np.log((ones + 0.02) / (zeros + 0.02))
        leaning[:, bit] = np.where((x == 0) & (zeros > 0), 1e-300, x)
    return leaning.ravel()


def encode_blocks(docs: DataFrame, learn: str = "learn") -> DataFrame:
    """One row for each block of texts: ``block``, its distinct ``words`` and how often each
    occurs where ``learn`` holds (``learned``), ``tokens`` as packed places in ``words``, and for each
    text its ``ids``, ``sizes`` in tokens and ``uses`` (whether it is learned from). ``file`` holds it."""
    names = ["words", "learned", "tokens", "ids", "sizes", "uses"]
    kinds = [pa.list_(pa.binary()), pa.list_(pa.int64()), pa.binary(), *map(pa.list_, (pa.int64(), pa.int32(), pa.bool_()))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def start() -> tuple:
            return defaultdict(count().__next__), [], [], [], []

        def block() -> pa.RecordBatch:
            at, use = np.array(tokens, np.int32), np.repeat(np.array(uses, bool), sizes)
            learned = np.bincount(at[use], minlength=len(places))
            columns = [list(places), learned, pack(at), ids, sizes, uses]
            return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, kinds, strict=True)], names=names)

        (places, tokens, ids, sizes, uses), held = start(), 0
        for batch in batches:
            for doc_id, text, use in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                words = tokens_of(text.as_py())
                tokens.extend(map(places.__getitem__, words))
                ids.append(doc_id)
                sizes.append(len(words))
                uses.append(bool(use))
                held += len(text.as_py() or "") + 1
                if held >= BLOCK:
                    yield block()
                    (places, tokens, ids, sizes, uses), held = start(), 0
        if ids:
            yield block()

    shape = "words array<binary>, learned array<long>, tokens binary, ids array<long>, sizes array<int>, uses array<boolean>"
    path = run_dir(docs.sparkSession, "blocks")
    blocks = docs.select(F.col("doc_id").cast("long"), "text", learn).mapInArrow(encode, shape)
    blocks.withColumn("block", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path).withColumn("file", F.concat(F.lit(f"{path}/"), "_metadata.file_name"))


def _as_words(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _column(batch: pa.RecordBatch | pa.Table, name: str, row: int = 0) -> np.ndarray:
    return batch.column(name)[row].values.to_numpy(zero_copy_only=False)


def _sender(batch: pa.RecordBatch, row: int, n: int) -> list[pa.Array]:
    """The file and the number of a block, for ``n`` rows that it sends."""
    return [pa.repeat(batch.column(name)[row], n) for name in ("file", "block")]


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each ``a`` followed by ``b``."""
    c = (a * _MIX) ^ (b + np.uint64(0xD6E8FEB86659FD93))
    c = (c ^ (c >> np.uint64(32))) * _MIX
    return c ^ (c >> np.uint64(29))


def _sequence_hashes(batch: pa.RecordBatch | pa.Table, row: int) -> np.ndarray:
    """Even hashes of each token's pair and then of each token's triple. Before a text stand two ends."""
    hashes = _hashes(_as_words(batch.column("words")[row].values))
    sizes = _column(batch, "sizes", row)
    first = np.cumsum(sizes) - sizes
    word, end = hashes[unpack(batch.column("tokens")[row].as_py(), np.int32)], np.uint64(xxhash.xxh64_intdigest(END))
    last = np.roll(word, 1)
    last[first] = end
    pair = _mixed(last, word)
    before = np.roll(pair, 1)
    before[first] = _mixed(np.array([end]), np.array([end]))[0]
    return np.concatenate([pair, _mixed(before, word)]) & ~np.uint64(1)


def _sequences(batch: pa.RecordBatch | pa.Table, row: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of a block's pairs and triples, in order, and where among them each
    token's pair and then each token's triple is."""
    hashes = _sequence_hashes(batch, row)
    first, place = _distinct(hashes)
    return hashes[first], place


def _learned_sequences(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    """The same distinct hashes, and how often each occurs in texts that are learned from."""
    used = np.repeat(_column(batch, "uses", row), _column(batch, "sizes", row))
    marked = np.sort(_sequence_hashes(batch, row) | np.tile(used, 2).astype(np.uint64))
    first = np.flatnonzero(np.diff(marked >> np.uint64(1), prepend=~np.uint64(0)))
    return marked[first] & ~np.uint64(1), np.add.reduceat(marked & np.uint64(1), first).astype(np.float32)


def _steps(places: np.ndarray) -> bytes:
    """Ascending numbers of 36 bits, as steps from one to the next. The upper bits of steps are
    nearly always zero, so they take no room."""
    steps = np.diff(places, prepend=np.uint64(0))
    return pack(np.concatenate([steps & LOW, steps >> np.uint64(32)]).astype(np.uint32))


def _places(data: bytes) -> np.ndarray:
    low, high = np.split(unpack(data, np.uint32).astype(np.uint64), 2)
    return np.cumsum(low + (high << np.uint64(32)), dtype=np.uint64)


def count_sequences(blocks: DataFrame, total: int) -> DataFrame:
    """How often each pair and triple of a block occurs in all texts that are learned from:
    ``file``, ``block``, ``part`` and ``counts``, for the block's hashes in order if parts are joined.

    Each group sums one range of hashes. Ranges narrow as the corpus grows, and a block
    sends a hash once however often it occurs, so groups stay small.
    """
    parts = min(1 << 24, total // GROUP + 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, n = _learned_sequences(batch, row)
                # a hash as a share of its whole range, times the parts: the part, and 36 bits of the place in it
                low = (keys & LOW) * np.uint64(parts)
                spread = (keys >> np.uint64(32)) * np.uint64(parts) + (low >> np.uint64(32))
                part = (spread >> np.uint64(32)).astype(np.int64)
                within = ((spread & LOW) << np.uint64(4)) | ((low & LOW) >> np.uint64(28))
                found, at = np.unique(part, return_index=True)
                spans = list(zip(at, [*at[1:], len(keys)], strict=True))
                columns = [
                    *_sender(batch, row, len(found)), pa.array(found),
                    pa.array([_steps(within[a:b]) for a, b in spans], pa.binary()),
                    pa.array([pack(n[a:b]) for a, b in spans], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["file", "block", "part", "keys", "n"])

    def add_up(asked: pa.Table) -> pa.Table:
        n = [unpack(c, np.float32) for c in asked.column("n").to_pylist()]
        keys = np.concatenate([_places(c) for c in asked.column("keys").to_pylist()])
        _, place = _distinct(keys)
        sums = np.bincount(place, np.concatenate(n))[place].astype(np.float32)
        counts = pa.array([pack(c) for c in np.split(sums, np.cumsum([len(c) for c in n])[:-1])], pa.binary())
        return asked.select(["file", "block", "part"]).append_column("counts", counts)

    asked = blocks.select("file", "block", "words", "tokens", "sizes", "uses")
    asked = asked.mapInArrow(ask, "file string, block long, part long, keys binary, n binary")
    return asked.groupBy("part").applyInArrow(add_up, "file string, block long, part long, counts binary")


def read_in_order(sizes: np.ndarray, word: np.ndarray, shares: list[np.ndarray], seen: list[np.ndarray]) -> np.ndarray:
    """Log10-probability of each text, given for all tokens of all texts in turn the
    probability of the ``word`` alone, its share of what followed each context, and how often
    the context was ``seen``. All texts advance together, a stretch at a time."""
    first, longest_first = np.cumsum(sizes) - sizes, np.argsort(-sizes, kind="stable")
    descending = sizes[longest_first]
    shift, total = np.zeros((len(shares), len(sizes) * GATES)), np.zeros(len(sizes))
    gates = [np.minimum(np.log1p(n) / 3, GATES - 1).astype(np.int8) for n in seen]
    starts = [np.where(n > 0, a + b * np.log(np.maximum(n, 1)), -np.inf) for (a, b), n in zip(TRUST, seen, strict=True)]
    for at in range(0, int(sizes.max(initial=0)), STRETCH):
        texts = longest_first[: np.searchsorted(-descending, -at)]
        step = at + np.arange(STRETCH)
        inside = step < sizes[texts][:, None]
        place = np.where(inside, first[texts][:, None] + step, 0)
        p, bits = word[place], []
        for k, share in enumerate(shares):
            gate = texts[:, None] * GATES + gates[k][place]
            chance = 1 / (1 + np.exp(-(starts[k][place] + shift[k][gate])))
            drawn = chance * share[place]
            p = drawn + (1 - chance) * p
            bits.append((gate, chance, drawn / p))
        total[texts] += np.where(inside, np.log10(p), 0).sum(axis=1)
        open_ = inside.astype(np.float64)  # how likely no longer context has given the word
        for k, (gate, chance, given) in reversed(list(enumerate(bits))):
            np.add.at(shift[k], gate.ravel(), (PACE * open_ * (given - chance)).ravel())
            open_ = open_ * (1 - given)
    return total


def _earlier(tokens: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each token occurred in its text before."""
    key = text * (int(tokens.max(initial=0)) + 1) + tokens
    order, ordered = _ascending(key.astype(np.uint64))
    fresh = np.diff(ordered, prepend=~np.uint64(0)) != 0
    at = np.arange(len(key))
    earlier = np.empty(len(key))
    earlier[order] = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return earlier


def _dealt(words: list[bytes], parts: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """``words`` dealt out by their hashes: the parts that get some, the places of all words part
    by part, and where each part's begin and end among those."""
    order, part = _ascending(_hashes(words) % np.uint64(parts))
    found, at = np.unique(part.astype(np.int64), return_index=True)
    return found, order, [*at.tolist(), len(words)]


def word_parts(total: int) -> int:
    """In how many groups the words of ``total`` tokens are counted; a few at least, to share the work."""
    return min(1 << 24, total // GROUP + 8)


def count_words(blocks: DataFrame, parts: int) -> DataFrame:
    """The distinct ``words`` of all blocks and ``n``, how often each occurs where texts are
    learned from, packed in one row for each ``part``.

    ``total``, ``distinct``, ``once`` and ``twice`` sum up ``n``. ``asked`` says which blocks have
    words of the part, and at which places, in the order of ``_dealt``.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, n = _as_words(batch.column("words")[row].values), _column(batch, "learned", row)
                found, order, ends = _dealt(words, parts)
                words, n = [words[i] for i in order.tolist()], n[order]
                columns = [
                    *_sender(batch, row, len(found)), pa.array(found),
                    pa.array([pack_words(words[a:b]) for a, b in pairwise(ends)], pa.binary()),
                    pa.array([pack(n[a:b]) for a, b in pairwise(ends)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["file", "block", "part", "words", "n"])

    def add_up(sent: pa.Table) -> pa.Table:
        sent = sent.sort_by("block")  # so that words are in one order on every run
        n = [unpack(c, np.int64) for c in sent.column("n").to_pylist()]
        words = pa.array([w for c in sent.column("words").to_pylist() for w in unpack_words(c)], pa.binary()).dictionary_encode()
        at = words.indices.to_numpy()
        sums = np.bincount(at, np.concatenate(n), len(words.dictionary)).astype(np.int64)
        places = np.split(at, np.cumsum([len(c) for c in n])[:-1])
        asked = [
            {"block": b, "file": f, "places": pack(p)}
            for f, b, p in zip(sent.column("file").to_pylist(), sent.column("block").to_pylist(), places, strict=True)
        ]
        row = {
            "part": sent.column("part")[0].as_py(), "words": pack_words(_as_words(words.dictionary)), "n": pack(sums), "asked": asked,
            "total": int(sums.sum()), "distinct": int((sums > 0).sum()), "once": int((sums == 1).sum()), "twice": int((sums == 2).sum()),
        }
        return pa.Table.from_pylist([row])

    sent = blocks.select("file", "block", "words", "learned").mapInArrow(ask, "file string, block long, part long, words binary, n binary")
    asked = "array<struct<block: long, file: string, places: binary>>"
    shape = f"part long, words binary, n binary, asked {asked}, total long, distinct long, once long, twice long"
    return sent.groupBy("part").applyInArrow(add_up, shape).checkpoint()


def _known(batch: pa.RecordBatch) -> Iterator[Iterator[tuple[bytes, int]]]:
    """For each part, the words that are learned from and how often they occur."""
    for words, n in zip(batch.column("words").to_pylist(), batch.column("n").to_pylist(), strict=True):
        yield ((w, c) for w, c in zip(unpack_words(words), unpack(n, np.int64).tolist(), strict=True) if c)


def fit_mixer(words: DataFrame) -> BitMixer:
    """Count the contexts of all ``words`` and learn from all of them how to mix these."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * SLOTS)
        for held, n in _batches(pair for b in batches for part in _known(b) for pair in part):
            slots, bits, shared, word = _slots(held)
            times = np.repeat(np.bincount(shared, n[word]), 8)
            counts += np.bincount((slots * 2 + bits).ravel(), np.tile(times, ORDERS), 2 * SLOTS)
        ranges = counts.astype(np.float32).reshape(-1, 2 * SLOT_RANGE)
        columns = [pa.array(np.arange(len(ranges))), pa.array([pack(c) for c in ranges], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["range", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(2 * SLOT_RANGE))
        for batch in batches:
            for at, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[at] += unpack(packed.as_py(), np.float32)
        columns = [pa.array([*sums], pa.int64()), pa.array([pack(c.astype(np.float32)) for c in sums.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["range", "counts"])

    known = words.select("words", "n")
    shape = "range long, counts binary"
    # the whole table has a fixed size, whatever the corpus
    table = known.mapInArrow(contexts, shape).repartition("range").mapInArrow(add_up, shape).toArrow()
    counts = np.zeros((SLOTS // SLOT_RANGE, 2 * SLOT_RANGE), np.float32)
    for at, packed in zip(table["range"].to_pylist(), table["counts"].to_pylist(), strict=True):
        counts[at] = unpack(packed, np.float32)
    counts = np.ascontiguousarray(counts.reshape(-1, 2).T)
    start = BitMixer.untrained(leaning_of(counts))
    sent = words.sparkSession.sparkContext.broadcast(counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others = leaning_of_others(sent.value)
        for part in (part for b in batches for part in _known(b)):
            mixer = BitMixer.untrained(others)
            for held, _ in _batches(part):
                mixer.learn(held)
            met = [np.broadcast_to(m, v.shape).ravel() for m, v in zip(mixer.met, (mixer.weights, mixer.refined), strict=True)]
            values = np.concatenate([mixer.weights.ravel(), mixer.refined.ravel()])
            columns = [np.arange(len(values)), np.concatenate(met), values]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["at", "met", "value"])

    learned = known.mapInArrow(learn, "at long, met double, value double").filter("met > 0")
    # one row for each weight, whatever the corpus
    average = F.sum(F.col("met") * F.col("value")) / F.sum("met")
    learned = learned.groupBy("at").agg(F.sum("met").alias("met"), average.alias("value")).toArrow()
    values, met = np.concatenate([start.weights.ravel(), start.refined.ravel()]), np.zeros(start.weights.size + start.refined.size)
    values[learned["at"].to_numpy()], met[learned["at"].to_numpy()] = learned["value"].to_numpy(), learned["met"].to_numpy()
    shaped = lambda v: (v[: start.weights.size].reshape(start.weights.shape), v[start.weights.size :].reshape(start.refined.shape))
    return BitMixer(start.leaning, *shaped(values), shaped(met))


def score_texts(docs: DataFrame, learn: str = "learn") -> DataFrame:
    """``doc_id``, ``learn`` and for each row of ``docs`` its tokens, those known from the rows
    where ``learn`` holds, all of their tokens, and two log10-probabilities of its text:
    ``base_score`` from smoothed word counts and ``score`` from mixed contexts.

    Null and empty texts consist of their end alone. A null ``learn`` counts as false.
    """
    shared_dir(docs.sparkSession)
    blocks = encode_blocks(docs, learn)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    n_tokens = blocks.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    parts = word_parts(n_tokens)
    counted = count_words(blocks, parts)
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "distinct", "once", "twice")]
    total, distinct, once, twice = counted.agg(*sums).first()
    discount = (once + 0.5) / (once + 2 * twice + 1)
    share = (discount * distinct + 0.5) / (total + 1)
    mixer = docs.sparkSession.sparkContext.broadcast(fit_mixer(counted))
    scale = log10(total + 0.5 * (distinct + 1))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.to_pylist()):
            words, n = unpack_words(part["words"]), unpack(part["n"], np.int64)
            spelled = np.concatenate([mixer.value.log10(held) for held, _ in _batches((w, 1) for w in words)])
            seen = np.maximum(n - discount, 0) / (total + 1)
            p = np.log10(seen + (share if total else 1.0) * 10 ** np.maximum(spelled, -290)).astype(np.float32)
            for to in part["asked"]:
                at = unpack(to["places"], np.int32)
                row = {"file": to["file"], "block": to["block"], "part": part["part"], "n": pack(n[at]), "p": pack(p[at])}
                yield pa.RecordBatch.from_pylist([row])

    def score(found: pa.Table) -> pa.Table:
        """The scores of all texts in one file."""
        files, at = fs.FileSystem.from_uri(found.column("file")[0].as_py())
        found, names = found.sort_by("part"), ["block", "words", "tokens", "ids", "sizes", "uses"]
        with files.open_input_file(at) as file:
            blocks = pq.ParquetFile(file).iter_batches(1, columns=names)
            return pa.concat_tables([score_block(b, found.filter(pc.field("block") == b.column("block")[0])) for b in blocks])

    def score_block(texts: pa.RecordBatch, found: pa.Table) -> pa.Table:
        words = _as_words(texts.column("words")[0].values)
        _, order, _ = _dealt(words, parts)
        n, p = np.empty(len(words)), np.empty(len(words))
        answers = found.filter(pc.field("n").is_valid())
        n[order] = np.concatenate([unpack(c, np.int64) for c in answers.column("n").to_pylist()])
        p[order] = 10 ** np.concatenate([unpack(c, np.float32) for c in answers.column("p").to_pylist()]).astype(np.float64)
        counts = found.filter(pc.field("counts").is_valid()).column("counts").to_pylist()
        _, place = _sequences(texts)
        pair, triple = np.split(np.concatenate([unpack(c, np.float32) for c in counts])[place].astype(np.float64), 2)
        sizes, tokens = _column(texts, "sizes").astype(np.int64), unpack(texts.column("tokens")[0].as_py(), np.int32).astype(np.int64)
        first = np.cumsum(sizes) - sizes
        text = np.repeat(np.arange(len(sizes)), sizes)
        n_ends = n[tokens[first + sizes - 1]]
        one, two = np.roll(n[tokens], 1), np.roll(pair, 1)
        one[first] = two[first] = n_ends
        read = np.arange(len(tokens)) - first[text]
        seen = [read.astype(np.float64), one, two]
        followed = [_earlier(tokens, text), pair, triple]
        shares = [np.minimum(f / np.maximum(s, 1), 1) for f, s in zip(followed, seen, strict=True)]
        add = lambda values: np.bincount(text, values, len(sizes))
        return pa.table({
            "doc_id": texts.column("ids")[0].values, "learn": texts.column("uses")[0].values, "n_tokens": sizes,
            "n_known": add(n[tokens] > 0).astype(np.int64), "base_score": add((np.log10(n + 0.5) - scale)[tokens]),
            "score": read_in_order(sizes, p[tokens], shares, seen),
        })

    priced = counted.select("part", "words", "n", "asked").mapInArrow(price, "file string, block long, part long, n binary, p binary")
    found = count_sequences(blocks, n_tokens).unionByName(priced, allowMissingColumns=True)
    shape = "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double"
    scored = found.groupBy("file").applyInArrow(score, shape)
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def documents_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model of four fifths of them."""
    learn = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 != 1, F.lit(True))
    docs = read_documents(spark, tables_dir).select("doc_id", "text", learn.alias("learn"))
    return score_texts(docs).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
