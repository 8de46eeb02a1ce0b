"""Words of many texts at once: numpy finds their bounds in the bytes of an Arrow column.

Texts are UTF-8, where every byte from 0x80 on belongs to a character beyond ASCII. A
word pattern over ASCII separators is therefore a table of 256 byte classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text split at a time; a longer text is split alone.
CHUNK = 1 << 23
WORD, BLANK, BREAK = 0, 1, 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z only


def byte_classes(blanks: bytes, breaks: bytes = b"") -> np.ndarray:
    """A table for ``split_words``: what separates words, and what ends a piece as well."""
    table = np.full(256, WORD, np.uint8)
    table[list(blanks)] = BLANK
    table[list(breaks)] = BREAK
    return table


class Words(NamedTuple):
    """``values`` holds the words of all texts in order, A-Z lower-cased. Text ``i`` has those
    from ``first[i]`` to ``first[i + 1]``. Words with one number in ``piece`` follow each other
    without a break."""

    values: pa.BinaryArray
    first: np.ndarray
    piece: np.ndarray


def chunks(texts: pa.Array, size: int = CHUNK) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts with about ``size`` bytes each, and where they begin. No text is cut."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, classes: np.ndarray, lead: int | None = None) -> Words:
    """The words of ``texts``, a string column without nulls.

    ``lead`` is the first byte of two-byte characters that belong to words although their
    bytes are no word bytes in ``classes``.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    bounds = (offsets - offsets[0]).astype(np.int64)
    kind = classes[data]
    word = kind == WORD
    if lead is not None:
        led = data == lead
        word |= led
        word[1:] |= led[:-1]
    # a word begins after anything else and at the start of a text, and ends likewise
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = word[inner]
    ends[inner - 1] = word[inner - 1]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts
    at = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(lengths, out=at[1:])
    letters = LOWER[data[word]]
    values = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(letters)])
    first = np.searchsorted(starts, bounds)
    piece = np.searchsorted(np.sort(np.concatenate([np.flatnonzero(kind == BREAK), bounds[1:-1]])), starts, "right")
    return Words(values, first, piece)
