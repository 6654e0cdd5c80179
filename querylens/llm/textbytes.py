"""Vectorised work on the bytes of an Arrow text column.

Arrow keeps the texts of a batch as one run of UTF-8 bytes plus row offsets.
The helpers here find words and lines in that run and hash any of them with a
few numpy operations per batch, so that Python handles no single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text that one step handles: it bounds the working memory of a task
# whatever the batch size. A single longer text is still handled whole.
STEP_BYTES = 2 << 20

# White space is the ASCII blank and the control characters 9 to 13.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240331)).integers(
    1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Texts:
    """The texts of a batch: their joined bytes, and where each row starts (one more at the end)."""

    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


@dataclass
class Spans:
    """Stretches of the joined bytes, in order, with the row that holds each."""

    begin: np.ndarray
    end: np.ndarray
    row: np.ndarray

    def per_row(self, rows: int, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(self.row, weights, minlength=rows)


def read_texts(column: pa.Array) -> Texts:
    """The bytes and row starts of a string column; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    joined = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(joined[starts[0]:starts[-1]], starts - starts[0])


def steps(batches: Iterator[pa.RecordBatch], text: str, size: int | None = None) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The batches cut into runs of rows with at most about ``size`` bytes of text, or STEP_BYTES."""
    for batch in batches:
        whole = read_texts(batch.column(text))
        at = 0
        while at < len(whole):
            limit = whole.starts[at] + (size or STEP_BYTES)
            to = max(at + 1, int(np.searchsorted(whole.starts, limit, "right")) - 1)
            rows = whole.starts[at:to + 1]
            yield batch.slice(at, to - at), Texts(whole.data[rows[0]:rows[-1]], rows - rows[0])
            at = to


def runs(texts: Texts, inside: np.ndarray) -> Spans:
    """Maximal runs of bytes marked ``inside``, never across two rows."""
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[texts.starts] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    begin = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    return Spans(begin, end, np.searchsorted(texts.starts, begin, "right") - 1)


def words(texts: Texts) -> Spans:
    """Runs of bytes other than white space."""
    return runs(texts, ~IS_SPACE[texts.data])


def lines(texts: Texts) -> Spans:
    """Non-empty stretches between line feeds."""
    return runs(texts, texts.data != 0x0A)


def scramble(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values under which every input bit moves every output bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any stretches of a byte run, equal for equal bytes.

    A polynomial hash kept as running sums: the hash of a stretch is the
    difference of two sums, shifted back to position zero.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        self._reserve(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self._powers[:len(data)], out=self._sums[1:])

    @classmethod
    def _reserve(cls, size: int) -> None:
        if len(cls._powers) < size:
            size = max(size, 2 * len(cls._powers))
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(cls, name, np.cumprod(table))

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scramble((self._sums[end] - self._sums[begin]) * self._inverses[begin])


def windows(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` successive items of a row, and the index of each one's first item."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = np.zeros(count, np.uint64)
    for k in range(size):
        joined = joined * _BASE + hashes[k:k + count]
    first = np.flatnonzero(row[:count] == row[size - 1:])
    return scramble(joined[first]), first
