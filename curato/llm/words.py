"""Hashes of words and word sequences, computed over the UTF-8 bytes of whole Arrow columns.

A word is a run of bytes other than space and 0x09 to 0x0D. Word hashes are polynomial
hashes modulo 2^64 taken from one running sum per slice of texts, so the work is a few
array operations per byte and never a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of some texts in order: `doc` is the text's index, `start` and `end` are
    byte offsets within that text, and `first` has the index of each text's first word
    (one more entry than texts)."""

    hash: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `size` powers of the step and of its inverse modulo 2^64."""
    out = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[:1] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _running(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=total[1:])
    return total, inverse


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of whole texts of about `size` bytes: (first row, texts)."""
    lengths = np.nan_to_num(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False)).astype(np.int64)
    upto = np.cumsum(lengths)
    at = 0
    while at < len(texts):
        done = upto[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(upto, done + size, side="right")))
        yield at, texts.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one more entry); null is empty."""
    texts = pa.compute.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of `texts`; `lower` folds A-Z before hashing."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~_SPACE[data]
    joint = np.zeros(len(data) + 1, bool)
    joint[offsets] = True
    start = np.flatnonzero(word[1:] & (joint | ~word[:-1]))
    end = np.flatnonzero(word[:-1] & (joint | ~word[1:]))
    total, inverse = _running(_BYTE[data])
    h = mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(h, doc, start - offsets[doc], end - offsets[doc], first)


def word_numbers(texts: pa.Array, words: Words) -> np.ndarray:
    """A number for each of the `words` of `texts`, the same for equal words only."""
    data, _ = text_bytes(texts)
    offsets = np.r_[0, np.cumsum(words.end - words.start)]
    values = pa.Array.from_buffers(pa.large_binary(), len(words.hash), [None, pa.py_buffer(offsets), pa.py_buffer(data[~_SPACE[data]])])
    return values.dictionary_encode().indices.to_numpy()


def gram_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of `n` successive word hashes; runs may span texts."""
    if len(h) < n:
        return np.zeros(0, np.uint64)
    total, inverse = _running(h)
    return mix((total[n:] - total[:-n]) * inverse[: len(h) - n + 1])
