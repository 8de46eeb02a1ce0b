"""SentencePiece encoding and decoding of whole texts, many words at a time.

A byte-pair model joins the best-ranked neighbours again and again. Here all distinct new
words of a batch advance together as flat numpy arrays: hashes of all neighbouring pairs are
looked up among the sorted hashes of the pieces, a vectorised maximum finds each word's best
pair, and every word joins it in the same step. Only pairs beside a join are looked up again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedflow.llm.text import read_documents
from feedflow.llm.tokens import tokenizer_path

SPACE = "▁"
# Pieces hold the mark for a blank only in front, so no pair is joined across these cuts.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
KEPT_WORDS = 400_000


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64) + np.uint64(1)


class PieceCoder:
    """The pieces of a byte-pair model file with their ids and ranks."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        texts = [model.id_to_piece(i) for i in plain]
        self.longest = max(map(len, texts))
        powers = np.cumprod(np.full(self.longest, BASE))
        keys = np.array([np.sum(_codes(t) * powers[: len(t)]) for t in texts], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain)[order]
        self.ranks = np.array([model.get_score(i) for i in plain])[order]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        spelled = [b""] * len(ids)
        for i, t in zip(plain, texts, strict=True):
            spelled[i] = t.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes.tolist()):
            spelled[i] = bytes([b])
        self.spelled = pa.array(spelled, pa.large_binary())
        self.known: dict[str, bytes] = {}

    def _find(self, sums: np.ndarray, back: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Places among the sorted pieces, -1 for what is none. A stretch's hash is the difference
        of two running ``sums``, brought ``back`` to the first place."""
        hashes = (sums[stop] - sums[start]) * back[start]
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where((stop - start <= self.longest) & (self.keys[at] == hashes), at, -1)

    def _learn(self, words: list[str]) -> None:
        codes = _codes("".join(words))
        sums = np.append(np.uint64(0), np.cumsum(codes * np.cumprod(np.full(len(codes), BASE))))
        back = np.append(np.uint64(1), np.cumprod(np.full(len(codes), INVERSE)))
        sizes = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words)), sizes)
        start = np.arange(len(codes))
        stop = start + 1

        def ranks(at: np.ndarray) -> np.ndarray:
            """Of the pairs that begin at ``at``, none of which is the last."""
            pair = self._find(sums, back, start[at], stop[at + 1])
            return np.where((word[at] == word[at + 1]) & (pair >= 0), self.ranks[pair], -np.inf)

        rank = np.append(ranks(start[:-1]), -np.inf)
        done = []
        while len(start):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.maximum.reduceat(rank, first), np.diff(first, append=len(word)))
            final = best == -np.inf
            joins = (rank == best) & ~final
            # of pairs that overlap, as in "aaa", the first, third and so on are joined
            at = np.flatnonzero(joins)
            edge = np.diff(at, prepend=-2) != 1
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(edge, place, 0))) % 2 == 0]
            stop[at] = stop[at + 1]
            changed = np.zeros(len(start), bool)
            changed[at] = True
            changed[np.maximum(at - 1, 0)] = True
            # the one before may itself have gone into a join
            changed[np.maximum(at - 2, 0)] = True
            done.append((word[final], start[final], stop[final]))
            stay = ~final
            stay[at + 1] = False
            word, start, stop, rank, changed = (x[stay] for x in (word, start, stop, rank, changed))
            if len(start):
                rank[-1] = -np.inf
                again = np.flatnonzero(changed[:-1])
                rank[again] = ranks(again)
        word, start, stop = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(start)
        word, start, stop = word[order], start[order], stop[order]
        piece = self._find(sums, back, start, stop)
        # a character without a piece is spelled in bytes
        spelled = [chr(c - 1).encode("utf-8", "replace") for c in codes[start[piece < 0]].tolist()]
        n = np.ones(len(piece), np.int64)
        n[piece < 0] = [len(b) for b in spelled]
        ids = np.repeat(self.ids[piece], n)
        ids[np.repeat(piece < 0, n)] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        data = ids.astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, n, len(words)))).astype(np.int64).tolist()
        self.known.update((w, data[a:b]) for w, a, b in zip(words, [0, *ends], ends, strict=False))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, none for a null or empty one."""
        cut = [WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        if new := list({w for words in cut for w in words}.difference(self.known)):
            self._learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4") for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text again, without the blank that encoding puts in front."""
        spelled = self.spelled.take(pa.array(ids)).buffers()[2]
        return str(spelled or b"", "utf-8", "replace")[1:]


@cache
def piece_coder(path: str) -> PieceCoder:
    return PieceCoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` of the whole ``text`` and whether decoding them gives it back (it does
    but for the mark that stands for a blank, which becomes one). Null texts are empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = coder.encode(texts)
                same = [coder.decode(i) == t for i, t in zip(ids, texts, strict=True)]
                columns = [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(same)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "restored"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, restored boolean")


def documents_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    return encode_pieces(read_documents(spark, tables_dir), tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
