"""Words of many texts at once, found and hashed with numpy.

A word is a run of ASCII letters and digits and of any characters outside
ASCII; A to Z count as a to z. In UTF-8 that is a property of single bytes, so
one pass over the bytes of an Arrow batch finds every word of every text. Each
word gets a 64-bit polynomial hash, taken from prefix sums in constant time
per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer single text is a slice of its own.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 256


def _word_bytes() -> np.ndarray:
    """Each byte in lower case, 0 for bytes that belong to no word."""
    table = np.zeros(256, np.uint8)
    for first, last in ((b"0", b"9"), (b"a", b"z")):
        table[first[0]:last[0] + 1] = np.arange(first[0], last[0] + 1)
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    table[128:] = np.arange(128, 256)
    return table


WORD_BYTES = _word_bytes()


def _spaced_bytes() -> np.ndarray:
    """The same for words that are whatever stands between white space."""
    table = np.arange(256).astype(np.uint8)
    table[0] = ord("A")    # free, since letters are in lower case
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    table[list(b" \t\n\v\f\r")] = 0
    return table


SPACED_BYTES = _spaced_bytes()
BYTE_VALUES = np.random.default_rng(20240506).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def powers(size: int, sign: int = 1) -> np.ndarray:
    """The first ``size`` powers of the base (or of its inverse) modulo 2^64."""
    if len(_powers[sign]) < size:
        step = np.full(max(size, SLICE_BYTES + 2), pow(BASE, sign, 1 << 64), np.uint64)
        step[0] = 1
        _powers[sign] = np.cumprod(step, dtype=np.uint64)
    return _powers[sign][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Words(NamedTuple):
    """Words of a slice of rows; word i of row r is at first[r] + i."""

    rows: range
    start: np.ndarray   # byte offset of each word in its own text
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray   # per row, and one past the last


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[range, list[bytes]]]:
    """Consecutive rows with about ``most`` bytes of text, and not too many; a null counts as empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, min(at + SLICE_ROWS, int(np.searchsorted(ends, done + most, side="right"))))
        part = pc.fill_null(texts.slice(at, to - at).cast(pa.binary()), b"")
        yield range(at, to), part.to_pylist()
        at = to


def joined(texts: list[bytes], between: bytes = b"\0") -> tuple[np.ndarray, np.ndarray]:
    """All texts in one buffer with a byte around each, and where each starts."""
    data = np.frombuffer(between + between.join(texts) + between, np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return data, np.cumsum(sizes + 1) - sizes


def split_words(rows: range, texts: list[bytes], word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """``word_bytes`` gives what each byte counts as, 0 for bytes between words; a space is one."""
    data, text_at = joined(texts, b" ")
    data = word_bytes[data]
    inside = data != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    sums = np.cumsum(BYTE_VALUES[data] * powers(len(data)), dtype=np.uint64)
    hashes = mix((sums[end - 1] - sums[start - 1]) * powers(len(data), -1)[start])
    first = np.append(np.searchsorted(start, text_at), len(start))
    base = np.repeat(text_at, np.diff(first))
    return Words(rows, start - base, end - base, hashes, first)


def word_slices(texts: pa.Array, word_bytes: np.ndarray = WORD_BYTES) -> Iterator[Words]:
    """The words of every row of an Arrow string column, slice by slice."""
    for rows, part in slices(texts):
        yield split_words(rows, part, word_bytes)
