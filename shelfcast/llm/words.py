"""Words and word hashes of whole texts, computed on the UTF-8 bytes of Arrow columns.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``.  All words of a slice of
documents are hashed in a few numpy passes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_KEPT_POWERS: dict[int, np.ndarray] = {}
#: Lower-cases A-Z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Lower-cases A-Z and turns ASCII punctuation into spaces; digits and all other letters stay.
PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


@dataclass
class Words:
    """Words of consecutive documents: ``hashes[offsets[i]:offsets[i + 1]]`` are those of document i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` for i below ``n``, modulo 2 ** 64; those of usual lengths are kept."""
    if len(kept := _KEPT_POWERS.get(int(base), ())) < n:
        out = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        out[0] = 1
        kept = np.multiply.accumulate(out)
        if len(kept) <= 2 * SLICE_BYTES:
            _KEPT_POWERS[int(base)] = kept
    return kept[:n]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data - np.uint8(9)) < 5)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the values, and where each group of equal ones starts in it."""
    order = np.argsort(values)
    held = values[order]
    return order, np.flatnonzero(np.concatenate(([True], held[1:] != held[:-1]))) if len(values) else order


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the texts of one slice take about ``size`` bytes; a longer text gets a slice of its own."""
    for batch in batches:
        column = batch.column(text)
        lengths = np.asarray(pc.binary_length(column).fill_null(0), np.int64)
        ends, start = np.cumsum(lengths), 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column joined by line ends, and where each text starts (one more entry at the end)."""
    texts = column.fill_null("").cast(pa.large_binary())
    lengths = np.asarray(pc.binary_length(texts), np.int64)
    data = np.frombuffer(b"\n".join([*texts.to_pylist(), b""]), np.uint8)
    return data, np.concatenate(([0], np.cumsum(lengths + 1)))


def words_of(column: pa.Array, table: np.ndarray | None = None) -> Words:
    """Words of every text of a string column; a null has none.  ``table`` maps bytes first, see LOWER and PLAIN."""
    data, places = text_bytes(column)
    if table is not None:
        data = table[data]
    space = np.concatenate(([True], is_space(data), [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, np.zeros(len(places), np.int64), data)
    sums = np.cumsum(_BYTE_VALUES[data] * powers(BASE, len(data)), dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[ends - 1] - before) * powers(BASE_INVERSE, len(data))[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, places), data)


def runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words within one document, and the number of its first word."""
    total = len(words.hashes)
    if total < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    scale, inverse = powers(BASE, total), powers(BASE_INVERSE, total)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(words.hashes * scale, dtype=np.uint64)))
    owner = words.owner()
    first = np.flatnonzero(owner[: total - n + 1] == owner[n - 1 :])
    return mix((sums[first + n] - sums[first]) * inverse[first]), first


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every run of ``n`` words; a document of 1 to n - 1 words has one run, of all its words."""
    hashes, first = runs(words, n)
    owner = words.owner()
    counts = np.diff(words.offsets)
    short = np.flatnonzero((counts > 0) & (counts < n))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(words.hashes * powers(BASE, len(words.hashes)), dtype=np.uint64)))
    begins = words.offsets[short]
    whole = mix((sums[words.offsets[short + 1]] - sums[begins]) * powers(BASE_INVERSE, len(sums))[begins])
    return np.concatenate((hashes, whole)), np.concatenate((owner[first], short))
