"""Hashed character n-grams of whole Arrow text columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from actigrid.llm.words import text_buffers

_LOWER = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(0x600))], np.uint32)


def gram_slots(texts: pa.Array, longest: int, bits: int, lower: bool) -> np.ndarray:
    """``text * 2**bits + slot`` for every run of 1 to ``longest`` characters within a text."""
    raw, at = text_buffers(texts)
    code = np.frombuffer(raw.tobytes().decode(errors="replace").encode("utf-32-le"), np.uint32)
    begins = np.append(0, np.cumsum((raw & 0xC0) != 0x80))[at]
    if lower:
        known = code < len(_LOWER)
        code = np.where(known, _LOWER[np.where(known, code, 0)], code)
    row = np.repeat(np.arange(len(texts), dtype=np.int32) << np.int32(bits), np.diff(begins))
    left = np.repeat(begins[1:].astype(np.int32), np.diff(begins)) - np.arange(len(row), dtype=np.int32)
    out, gram = [], np.zeros(len(code), np.uint32)
    for n in range(1, longest + 1):
        gram = gram[: len(code) - n + 1] * np.uint32(0x9E3779B1) + code[n - 1 :] + np.uint32(n)
        mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        slot = row[: len(gram)] + (mixed >> np.uint32(32 - bits)).astype(np.int32)
        out.append(slot if n == 1 else slot[left[: len(gram)] >= n])
    return np.concatenate(out)


def gram_flags(texts: pa.Array, longest: int, bits: int) -> np.ndarray:
    """Which slots each text's n-grams (case kept) fall in, as 0 and 1."""
    out = np.zeros(len(texts) << bits, np.float32)
    out[gram_slots(texts, longest, bits, lower=False)] = 1
    return out.reshape(len(texts), 1 << bits)


def gram_counts(texts: pa.Array, longest: int, bits: int) -> np.ndarray:
    """How many of each text's lower-cased n-grams fall in each slot."""
    slots = gram_slots(texts, longest, bits, lower=True)
    return np.bincount(slots, minlength=len(texts) << bits).astype(np.float32).reshape(len(texts), 1 << bits)
