"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Operators that compare texts by words run these functions inside Arrow
tasks.  A batch of texts is one byte array with offsets; its words are found
by looking at neighbouring bytes, and every word and every run of words gets
a 64-bit code from prefix sums, so that the cost per byte is a few vector
operations, whatever the length of the runs.

Equal word runs always have equal codes.  Different runs share a code with a
chance of about one in 2**60; where a result may not rest on that, the caller
compares the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
"""Text whose words are found at once, which takes some forty times its memory."""

MOST_POWERS = 8 << 20
"""The longest list of powers that is kept."""

WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
"""Bytes that end a word: blank, tab, line feed, vertical tab, form feed, return."""

NOT_ALPHANUMERIC = np.array(
    [b < 128 and not (chr(b).isdigit() or "a" <= chr(b) <= "z") for b in range(256)]
)
"""Bytes that end a word of lower-case letters, digits and non-ASCII characters."""

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
"""A-Z to a-z; every other byte stays, so UTF-8 stays valid."""

_BYTE_CODES = np.random.Generator(np.random.PCG64(20240901)).integers(0, 2**64, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest list is kept."""
    kept = _powers.get(int(base))
    if kept is None or len(kept) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        kept = np.cumprod(factors)
        if n <= MOST_POWERS:
            _powers[int(base)] = kept
    return kept[:n]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of the codes over all bits (one to one)."""
    codes = codes ^ (codes >> np.uint64(30))
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


def run_codes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A code for each run ``codes[start:end]``, by content alone."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * _power(_INVERSE, len(codes) + 1)[starts]
    return mix(found + (ends - starts).astype(np.uint64))


def window_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A code for every run of ``length`` codes, as :func:`run_codes` gives it."""
    if len(codes) < length:
        return codes[:0]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=sums[1:])
    found = sums[length:] - sums[:-length]
    found *= _power(_INVERSE, len(found))
    found += np.uint64(length)
    return mix(found)


def bit_table(codes: np.ndarray) -> np.ndarray:
    """Marks for the low bits of the codes, to rule most others out."""
    bits = np.zeros(1 << 20, bool)
    bits[codes & np.uint64(len(bits) - 1)] = True
    return bits


def among(codes: np.ndarray, sought: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Places of the codes that are among the sorted ``sought``."""
    maybe = np.flatnonzero(bits[codes & np.uint64(len(bits) - 1)])
    if not len(maybe) or not len(sought):
        return maybe[:0]
    at = np.minimum(np.searchsorted(sought, codes[maybe]), len(sought) - 1)
    return maybe[sought[at] == codes[maybe]]


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A code for each byte, to be put together by :func:`run_codes`."""
    return _BYTE_CODES[data]


@dataclass
class Words:
    """Words of several texts: ``begin[i]:begin[i+1]`` are those of text i."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    begin: np.ndarray
    codes: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and text of every run of ``size`` words inside one text."""
        counts = np.maximum(np.diff(self.begin) - (size - 1), 0)
        text = np.repeat(np.arange(len(counts)), counts)
        return ranges(self.begin[:-1], counts), text


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start+1, ... for each start, ``count`` of them, in one array."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - np.repeat(before - starts, counts)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, ends_word: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Words of the texts, split at the bytes that ``ends_word`` marks."""
    data, offsets = buffers(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~ends_word[data]
    word, filled = inside[1:-1], offsets[:-1][np.diff(offsets) > 0]
    first, last = word & ~inside[:-2], word & ~inside[2:]
    first[filled] = word[filled]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    last[ends] = word[ends]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), run_codes(byte_codes(data), start, end))


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each part holds about ``most`` bytes of text.

    Bounds a task's memory by the slice, or by one text that is longer.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
