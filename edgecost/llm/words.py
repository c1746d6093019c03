"""Hashes of words and word shingles, computed over whole Arrow batches.

A word is a run of letters and digits; ASCII letters are compared without case
and every byte beyond ASCII counts as a letter. Hashes are functions of the
text alone, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
CHUNK_BYTES = 1 << 21

_letters = np.zeros(256, np.uint64)
for _byte in range(256):
    if _byte >= 128 or chr(_byte).isalnum():
        _letters[_byte] = ord(chr(_byte).lower()) if _byte < 128 else _byte
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, CHUNK_BYTES + 1)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_parts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about CHUNK_BYTES: first row, bytes, offset of each text and the end.

    A text is never cut; one longer than the chunk makes a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK_BYTES, "right")) - 1)
        yield first, raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word, then the total."""
    letters = _letters[data]
    inside = letters != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(data)]
    starts[edges] = inside[edges]
    first = np.flatnonzero(starts)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    sums = np.add.reduceat(letters * powers(BASE, len(data)), first)
    return mix(sums * powers(INVERSE, len(data))[first]), np.searchsorted(first, at)


def shingle_hashes(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `size` words, with offsets as for words.

    A text with fewer words has one shingle of all of them; one without words has none.
    """
    counts = np.diff(at)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    to = np.concatenate([[0], np.cumsum(made)])
    index = np.repeat(at[:-1] - to[:-1], made) + np.arange(to[-1])
    left = np.repeat(at[1:], made) - index
    out = np.zeros(to[-1], np.uint64)
    for k in range(size):
        word = words[np.minimum(index + k, len(words) - 1)] if len(words) else words
        out = out * np.uint64(BASE) + np.where(left > k, word, np.uint64(k))
    return mix(out), to
