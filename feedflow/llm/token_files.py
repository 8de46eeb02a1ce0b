"""Token files: ids packed at a fixed width, in blocks that can be read alone.

A file holds a run of documents. Ids take the fewest bits that the vocabulary needs. They
lie in blocks of ``BLOCK``, each starting on a byte that the index names, so any stretch
of ids is read by loading its blocks and unpacking them with numpy. The layout, all
numbers little-endian::

    blocks   packed ids, lowest bit first
    index    block offsets (u64), document ids (i64), null marks (u8), first ids (u64)
    end      bits, blocks, documents, ids, index offset (u64 each), MAGIC
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.llm.text import read_documents
from feedflow.llm.tokens import encoder, tokenizer_path
from feedflow.session import run_dir, shared_dir

BLOCK = 1 << 16
MAGIC = b"FFTOKENS"
END = 5 * 8 + len(MAGIC)
MANIFEST = "part long, path string, n_docs long, n_ids long"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` each. Widths of one, two or four bytes are plain arrays."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(planes[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of a block."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype(np.uint32)
    planes = np.zeros((n, 32), np.uint8)
    planes[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")[: n * bits].reshape(n, bits)
    return np.packbits(planes, axis=1, bitorder="little").view("<u4").ravel()


class TokenWriter:
    """Writes documents one after another; holds a block of ids and the index."""

    def __init__(self, path: str, vocabulary: int):
        files, at = fs.FileSystem.from_uri(path)
        self.out = files.open_output_stream(at)
        self.bits = max(1, int(vocabulary - 1).bit_length())
        self.offsets, self.docs, self.starts = [], [], []
        self.waiting, self.n_waiting, self.written, self.n_ids = [], 0, 0, 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.starts.append(self.n_ids)
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK:
            self._flush(self.n_waiting // BLOCK * BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, np.uint32)
        for i in range(0, n, BLOCK):
            self.offsets.append(self.written)
            block = pack(ids[i : min(i + BLOCK, n)], self.bits)
            self.out.write(block)
            self.written += len(block)
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n

    def close(self) -> None:
        self._flush(self.n_waiting)
        null = np.array([d is None for d in self.docs], np.uint8)
        docs = np.array([d or 0 for d in self.docs], "<i8")
        index = (np.array(self.offsets, "<u8"), docs, null, np.array(self.starts, "<u8"))
        self.out.write(b"".join(a.tobytes() for a in index))
        end = (self.bits, len(self.offsets), len(self.docs), self.n_ids, self.written)
        self.out.write(np.array(end, "<u8").tobytes() + MAGIC)
        self.out.close()


class TokenReader:
    """Reads the documents of a file, or any stretch of its ids."""

    def __init__(self, path: str):
        files, at = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(at)
        size = self.file.size()
        end = self.file.read_at(END, size - END)
        if end[-len(MAGIC) :] != MAGIC:
            raise ValueError(f"{path} is not a whole token file")
        self.bits, blocks, docs, self.n_ids, index = (int(x) for x in np.frombuffer(end, "<u8", 5))
        data, at = self.file.read_at(size - END - index, index), 0
        parts = []
        for kind, n in (("<u8", blocks), ("<i8", docs), ("u1", docs), ("<u8", docs)):
            parts.append(np.frombuffer(data, kind, n, at))
            at += parts[-1].nbytes
        self.offsets, ids, null, starts = parts
        self.offsets = np.append(self.offsets, index).astype(np.int64)
        self.docs = [None if x else int(d) for d, x in zip(ids, null, strict=True)]
        self.starts = np.append(starts, self.n_ids).astype(np.int64)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``, from the blocks that hold them."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK, (stop - 1) // BLOCK
        data = self.file.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first]))
        # whole blocks end on a byte, so what lies between them is one packed run
        ids = unpack(data, self.bits, min((last + 1) * BLOCK, self.n_ids) - first * BLOCK)
        return ids[start - first * BLOCK : stop - first * BLOCK]

    def documents(self, ids: int = 1 << 22) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(document id, first id, ids) in order, reading about ``ids`` at a time."""
        at = 0
        while at < len(self.docs):
            to = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + ids, "right")) - 1)
            to = min(to, len(self.docs))
            run, base = self.read(int(self.starts[at]), int(self.starts[to])), self.starts[at]
            for i in range(at, to):
                yield self.docs[i], int(self.starts[i]), run[self.starts[i] - base : self.starts[i + 1] - base]
            at = to


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, text: str = "text") -> DataFrame:
    """Encode ``text`` of every row, append ``end_id`` and write token files under ``path``, in
    ascending ``doc_id`` order, null first; null texts are empty.

    Returns the manifest: ``part`` (the order of files), ``path``, ``n_docs``, ``n_ids``. A
    task that is run again writes a new file, and only the manifest says which count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out, name = encoder(tokenizer), None, f"{path}/{uuid.uuid4().hex}.tokens"
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode.encode_all(batch.column(1)), strict=True):
                out = out or TokenWriter(name, max(end_id + 1, encode.tokenizer.get_vocab_size()))
                out.add(doc_id, np.append(ids, np.uint32(end_id)))
        if out:
            out.close()
            row = {"part": TaskContext.get().partitionId(), "path": name, "n_docs": len(out.docs), "n_ids": out.n_ids}
            yield pa.RecordBatch.from_pylist([row])

    files, at = fs.FileSystem.from_uri(path)
    files.create_dir(at)
    shared_dir(docs.sparkSession)
    ordered = docs.select("doc_id", text).repartitionByRange(F.col("doc_id").asc_nulls_first())
    return ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), text).mapInArrow(write, MANIFEST).checkpoint()


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    (checksum of the ids as 32-bit numbers) of every document in the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = [
                    (doc_id, row["base"] + start, len(ids), zlib.crc32(ids.astype("<u4")))
                    for doc_id, start, ids in TokenReader(row["path"]).documents()
                ]
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # one row for each file, so the running sum is small
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = manifest.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    return manifest.join(F.broadcast(bases), "part").select("path", "base").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def documents_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document tokenized, written to token files and read back from them."""
    tokenizer = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    path = run_dir(spark, "tokens")
    return read_token_files(write_token_files(read_documents(spark, tables_dir), path, tokenizer, end_id=2))
