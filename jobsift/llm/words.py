"""Words, word hashes and shingles of text columns as flat numpy arrays.

Tasks receive texts in Arrow batches.  These helpers work on the UTF-8 bytes
of many texts at once, so the cost per word is a few array operations.  Every
separator used here is ASCII, and UTF-8 never uses an ASCII byte inside a
longer character, so splitting bytes equals splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes processed at once; a longer single text still goes through whole.
SLICE_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Words are everything but ASCII white space ...
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
# ... or runs of digits, lower-case letters and non-ASCII characters.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[0x30:0x3A] = LETTERS[0x61:0x7B] = LETTERS[0x80:] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, size: int) -> np.ndarray:
    """Powers 0..size-1 of the hash base ("up") or of its inverse ("down")."""
    if len(_powers[kind]) < size:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        factors = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors, dtype=np.uint64)
    return _powers[kind][:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets, bytes) for runs of whole texts.

    ``offsets`` has one entry more than the run has rows and counts from the
    run's first byte.  NULL counts as the empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(n, max(last, first + 1))
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


@dataclass
class Words:
    """Words of a run of texts; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray  # lower-cased bytes
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(offsets: np.ndarray, data: np.ndarray, is_word: np.ndarray) -> Words:
    """Lower-case A-Z and find the maximal runs of word bytes in each text."""
    data = _LOWER[data]
    mask = is_word[data]
    # A word byte starts a word unless the byte before it, in the same text,
    # is one too; ends are found in the same way from the other side.
    opens, closes = mask.copy(), mask.copy()
    opens[1:] &= ~mask[:-1]
    closes[:-1] &= ~mask[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[heads] = mask[heads]
    closes[tails] = mask[tails]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, span_hashes(data, start, end), np.searchsorted(start, offsets))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes, never 0, of the byte ranges ``start:end`` with A-Z lower-cased."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data]] * _power("up", len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power("down", len(data) + 1)[start])
    return np.maximum(hashes, np.uint64(1))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last ``size - 1`` are
    not runs of that size and must be ignored."""
    out = np.full(len(hashes), size, np.uint64)
    factor = np.uint64(1)
    for j in range(min(size, len(hashes))):
        out[: len(hashes) - j] += hashes[j:] * factor
        factor = np.multiply(factor, _STEP)
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the first index of each text.

    A text with fewer words, but not none, has its whole sequence as its only
    shingle.  Repeated shingles are kept.
    """
    counts = words.counts()
    out = gram_hashes(words.hash, size)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    first = np.zeros(len(n) + 1, np.int64)
    np.cumsum(n, out=first[1:])
    place = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], n)
    out = out[place]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hash[words.first[i] : words.first[i + 1]]
        out[first[i]] = gram_hashes(own, len(own))[0]
    return out, first
