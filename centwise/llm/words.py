"""Words of whole Arrow batches as NumPy arrays, without a Python loop over words.

A word is a longest run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), or of other bytes that the caller chooses. Texts are cut into chunks of a few megabytes
so that a task's memory does not grow with the size of its batches; a text is never
split, so a chunk holds at least one whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
NOT_BLANK = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Chunk:
    """Some whole texts of a batch: rows first .. first + len(text_bounds) - 1.

    data holds the texts' bytes end to end, text i from text_bounds[i] to
    text_bounds[i + 1]. Words are given by the positions starts and ends in data;
    those of text i are words[word_bounds[i]:word_bounds[i + 1]].
    """

    first: int
    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_bounds: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.text_bounds) - 1

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), np.diff(self.word_bounds))

    def word_hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word's bytes, or of its first bytes."""
        padded = np.zeros(len(self.data) + 8, dtype=np.uint8)
        padded[: len(self.data)] = self.data
        eights = np.ndarray(len(self.data) + 1, dtype="<u8", buffer=padded, strides=(1,))  # the 8 bytes from each position
        sizes = self.ends - self.starts
        if first_bytes is not None:
            sizes = np.minimum(sizes, first_bytes)
        out = mix((eights[self.starts] & _FIRST_BYTES[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * _ODD)
        longer, at = np.flatnonzero(sizes > 8), 8
        while len(longer):
            piece = eights[self.starts[longer] + at] & _FIRST_BYTES[np.minimum(sizes[longer] - at, 8)]
            out[longer] = mix(out[longer] * _ODD + piece)
            at += 8
            longer = longer[sizes[longer] > at]
        return out

    def word(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")


def chunks(texts: pa.Array, lower: bool = True, chunk_bytes: int = CHUNK_BYTES, word_bytes: np.ndarray = NOT_BLANK) -> Iterator[Chunk]:
    """Cut a string array into chunks of words; null counts as empty, and lower changes A-Z only.

    word_bytes tells for each of the 256 bytes whether words may hold it.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + chunk_bytes, side="right")) - 1)
        part = raw[bounds[first] : bounds[last]]
        yield _chunk(first, part + ((part - np.uint8(65)) < 26) * np.uint8(32) if lower else part, bounds[first : last + 1] - bounds[first], word_bytes)
        first = last


def _chunk(first: int, data: np.ndarray, text_bounds: np.ndarray, word_bytes: np.ndarray) -> Chunk:
    inside = word_bytes[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = text_bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a word never runs on into the next text
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Chunk(first, data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the len(words) - n + 1 runs of n words; order matters."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out *= _ODD
        out += words[k : k + count]
    return mix(out)
