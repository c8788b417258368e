"""Words and word shingles of texts as 64-bit hashes, computed on whole byte arrays.

The hash of a word depends on its bytes alone, so it agrees between tasks, workers and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

SPACES = b" \t\n\x0b\x0c\r"
# Bytes that belong to words: all but ASCII white space, or letters, digits and all non-ASCII bytes.
NOT_SPACE = np.array([b not in SPACES for b in range(256)])
ALPHANUMERIC = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])

_BLOCK = 1 << 16
_FACTOR = 0x9E3779B97F4A7C15                     # odd, so that it has an inverse modulo 2**64
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = []


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the factor and of its inverse, up to ``size`` of them."""
    if not _powers or len(_powers[0]) < size:
        tables = []
        for base in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
            table = np.full(max(size, _BLOCK + 1), base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[:] = tables
    return _powers


def split_words(text: str, word_bytes: np.ndarray = NOT_SPACE) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The text's bytes with A-Z in lower case, and where each word starts and ends in them."""
    data = text.encode().lower()
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return data, edges[::2], edges[1::2]


def hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``data[start:end]``."""
    codes = np.frombuffer(data, np.uint8)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        size = int(ends[j - 1]) - low
        powers, inverses = _power_tables(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_VALUES[codes[low:low + size]] * powers[:size], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * inverses[a]
        i = j
    return mix(out)


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; none if there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(_FACTOR) + words[i:i + count]
    return mix(total)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all ``size``-word runs; of the whole sequence if it is shorter but not empty."""
    return hash_runs(words, min(size, len(words))) if len(words) else np.zeros(0, np.uint64)


def text_shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted distinct shingle hashes of a text's white-space-separated words."""
    data, starts, ends = split_words(text or "")
    return np.unique(shingles(hash_words(data, starts, ends), size))


def in_parts(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The same rows, a few at a time, so that what is made from their texts stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows].reset_index(drop=True)
