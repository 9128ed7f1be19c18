"""Words, word hashes and word shingles of whole Arrow text columns, computed with numpy.

A text's words are the maximal runs of bytes other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return), with A-Z lower-cased. Bytes of multi-byte
UTF-8 characters never collide with these, so the text is never decoded. Words are read
eight bytes at a time for all words of a block at once; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # text handled at once, so that it stays in the cache; a longer text is a block of its own

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD = np.random.default_rng(20240501).integers(1 << 62, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one finaliser)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def blocks(batches, column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold about ``max_bytes`` at most, in order."""
    for batch in batches:
        sizes = np.diff(text_buffers(batch.column(column))[1])
        start, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and each text's start in them; null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Words:
    """Words of a block of texts: ``first[i]:first[i + 1]`` are those of text i."""

    lowered: np.ndarray  # the block's bytes, lower-cased, with eight spare zero bytes
    start: np.ndarray
    length: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        raw, at = text_buffers(texts)
        lowered = np.zeros(len(raw) + 8, np.uint8)
        np.take(_LOWER, raw, out=lowered[: len(raw)])
        inside = np.append(~_SPACE[raw], False)
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]  # word bytes after white space
        ends[:-1] &= ~inside[1:]  # word bytes before white space
        heads = at[:-1][at[:-1] < at[1:]]  # a text's first byte begins a word, the byte before it ends one
        begins[heads] = inside[heads]
        ends[heads[1:] - 1] = inside[heads[1:] - 1]
        start = np.flatnonzero(begins)
        length = np.flatnonzero(ends) + 1 - start
        return cls(lowered, start, length, np.searchsorted(start, at))

    def hashes(self, head: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its first ``head`` bytes (at most eight).

        The length is part of it, since a word may end in NUL characters.
        """
        eight = np.ndarray((len(self.lowered) - 7,), "<u8", self.lowered, 0, (1,))
        if head is not None:
            size = np.minimum(self.length, head)
            return mix((eight[self.start] & _MASKS[size]) * _ODD[15] + size.astype(np.uint64) * _ODD[12])
        h = mix((eight[self.start] & _MASKS[np.minimum(self.length, 8)]) * _ODD[14] + self.length.astype(np.uint64) * _ODD[12])
        rest, done = np.flatnonzero(self.length > 8), 8
        while len(rest):
            size = np.minimum(self.length[rest] - done, 8)
            h[rest] = mix(h[rest] * _ODD[13] + (eight[self.start[rest] + done] & _MASKS[size]))
            done += 8
            rest = rest[self.length[rest] > done]
        return h


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word sequences, and where each text's begin (repeats included).

    A text of fewer words has its whole sequence as its only shingle; one without words has none.
    """
    h, first = words.hashes(), words.first
    count = np.diff(first)
    n = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    at = np.concatenate(([0], np.cumsum(n)))
    text = np.repeat(np.arange(len(n)), n)
    word = np.arange(at[-1]) - at[text] + first[text]
    out = np.zeros(at[-1], np.uint64)
    short = np.minimum(count, size)[text]
    padded = np.append(h, np.zeros(size, np.uint64))
    for k in range(size):
        part = padded[word + k] * _ODD[k]
        part[short <= k] = 0
        out += part
    out += short.astype(np.uint64)
    return mix(out), at


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def distinct_shingles(words: Words, size: int = 5) -> list[np.ndarray]:
    """Each text's set of shingle hashes as a sorted array."""
    values, at = shingles(words, size)
    return [distinct(values[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
