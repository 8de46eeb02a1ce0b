"""Fast exact encoding of whole texts with a tokenizer file.

Neither byte-level nor word-end BPE merges across a single blank between two words, so
a text's ids are those of its words one after another. Most words repeat; each worker
keeps the ids of those it has met, and the tokenizer only sees new ones. Both kinds also
split letters from the marks after them, so a word is looked up without its comma.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from unicodedata import normalize

import numpy as np
import pyarrow as pa

from feedflow.llm.words import chunks

# Words whose ids a worker keeps, about 200 bytes each; those of the last texts may exceed it.
KEPT_WORDS = 200_000
# Bytes of text encoded at a time.
CHUNK = 1 << 22
# New words encoded as one text.
JOINED = 200


# Bytes: ASCII letters, what follows 0xC3 in a letter, and marks that no special token holds.
LETTERS, LATIN, MARKS = np.zeros((3, 256), bool)
LETTERS[[*range(65, 91), *range(97, 123)]] = True
LATIN[[i for i in range(0x80, 0xC0) if i not in (0x97, 0xB7)]] = True
MARKS[list(b".,!?;:#$%&*")] = True


class Encoder:
    """Encodes texts to arrays of ids, the same as the library gives by default: a special
    token's name in a text becomes its id.

    Two generations of words are kept: when the younger one holds half of what may be
    kept, it replaces the older, so words in steady use stay.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        # Word-end vocabularies mark a word's last token, byte-level ones the blank before it.
        self.closes = any(t.endswith("</w>") for t in vocabulary)
        self.bounds = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.bounds[[i for t, i in vocabulary.items() if (t.endswith("</w>") if self.closes else t.startswith("Ġ"))]] = True
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def _new(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _letters(self, words: list[str]) -> list[bytes]:
        """The ids of each of ``words``, a blank and letters alone. Joined words take the library
        less than half the time; the ids are cut apart at the tokens that bound a word."""
        joined = ["".join(words[i : i + JOINED]) for i in range(0, len(words), JOINED)]
        ids = np.frombuffer(b"".join(self._new(joined)), "<u4")
        at = 4 * (np.flatnonzero(self.bounds[ids]) + self.closes)
        if len(at) != len(words):
            return self._new(words)
        at, data = at.tolist(), ids.tobytes()
        at = [0, *at] if self.closes else [*at, len(data)]
        return [data[a:b] for a, b in pairwise(at)]

    def _ids(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each of ``parts``, which are distinct."""
        if len(self.young) > KEPT_WORDS // 2:
            self.old, self.young = self.young, {}
        old, young = self.old, self.young
        letters, others = [], []
        for p in parts:
            if p not in young:
                if (ids := old.get(p)) is not None:
                    young[p] = ids
                elif p[:1] == b" " and (p[1:].isalpha() or normalize("NFC", p[1:].decode()).lower().isalpha()):
                    letters.append(p)
                else:
                    others.append(p)
        for new, encode in ((letters, self._letters), (others, self._new)):
            young.update(zip(new, encode([p.decode() for p in new]), strict=True))
        return list(map(young.__getitem__, parts))

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each of ``texts``, a string column; a null is empty.

        Numpy cuts the texts at blanks between words and at marks after letters, so each
        distinct word of many texts is looked up once.
        """
        for _, part in chunks(texts.fill_null(""), CHUNK):
            offsets = np.frombuffer(part.buffers()[1], np.int32)[part.offset : part.offset + len(part) + 1]
            data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
            bounds = (offsets - offsets[0]).astype(np.int64)
            starts = _cuts(data, bounds)
            words = pa.BinaryArray.from_buffers(
                pa.binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)]
            ).dictionary_encode()
            found = pa.array(self._ids(words.dictionary.to_pylist()), pa.binary()).take(words.indices)
            ends = np.frombuffer(found.buffers()[1], np.int32)[: len(found) + 1] // 4
            ids = np.frombuffer(found.buffers()[2] or b"", "<u4")
            for a, b in pairwise(ends[np.searchsorted(starts, bounds)].tolist()):
                yield ids[a:b]

    def encode(self, text: str | None) -> np.ndarray:
        return next(self.encode_all(pa.array([text], pa.string())))


def _cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts begin, every single blank between two characters that are surely no white
    space (visible ASCII and the letters that the byte 0xC3 begins), the marks after such letters,
    and letters after a line break that stands alone."""
    visible = (data > 32) & (data < 127)
    latin = data == 0xC3
    before, after = visible.copy(), visible | latin
    before[1:] |= latin[:-1]
    blank = data == 32
    inner = np.zeros(len(data), bool)
    inner[1:-1] = blank[1:-1] & before[:-2] & after[2:]
    letter = LETTERS[data]
    inner[2:] |= visible[:-2] & (data[1:-1] == 10) & letter[2:]
    letter[1:] |= latin[:-1] & LATIN[data[1:]]
    inner[1:] |= letter[:-1] & MARKS[data[1:]]
    filled = bounds[:-1][bounds[:-1] < bounds[1:]]
    inner[bounds[1:][bounds[1:] > 0] - 1] = False  # the next character is another text's
    inner[filled] = True
    return np.flatnonzero(inner)


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each tokenizer file and worker process."""
    return Encoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
