"""Vectorised word hashing for Arrow batches of text.

The text operators cut whole texts into words and compare or count the words
(or runs of them) by 64-bit hash.  These helpers do both for a batch of texts
with NumPy, a few megabytes at a time, so a task's memory does not follow the
batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is true for bytes outside the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = False
    return table


#: Words end at ASCII white space only.
SPACED = byte_class((0x09, 0x0D), (0x20, 0x20))
#: Words are runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_BYTE_CODES = np.random.default_rng(20250201).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NGRAM_STEP = np.uint64(0xD6E8FEB86659FD93)
CHUNK_BYTES = 1 << 21


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so it adds no collisions)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _powers(step: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, step, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts of about ``CHUNK_BYTES``.

    Yields first row, end row, the run's bytes lower-cased (A-Z only) and the
    row boundaries within them.  Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        low, high = offsets[row], offsets[end]
        yield row, end, LOWER[data[low:high]], offsets[row:end + 1] - low
        row = end


def hash_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray = SPACED,
               ) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a chunk in order, and each text's word boundaries."""
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]                      # a word never spans two texts
    starts = np.flatnonzero(first)
    per_text = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), per_text
    letters = data[inside]
    heads = np.flatnonzero(first[inside])
    lengths = np.diff(heads, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(heads, lengths)
    codes = _BYTE_CODES[letters] * _powers(_STEP, int(lengths.max()))[place]
    return mix(np.add.reduceat(codes, heads) + lengths.astype(np.uint64)), per_text


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` consecutive words (runs across texts included)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k, power in enumerate(_powers(_NGRAM_STEP, n)):
        total += words[k:len(words) - n + 1 + k] * power
    return mix(total)


def word_hash(word: str) -> int:
    """The hash :func:`hash_words` gives one word."""
    data = LOWER[np.frombuffer(word.encode(), dtype=np.uint8)]
    return int(hash_words(data, np.array([0, len(data)]), np.ones(256, bool))[0][0])
