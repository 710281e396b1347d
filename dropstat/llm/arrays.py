"""Vectorised text primitives for Arrow batches: words, rolling hashes and sliding minima.

Texts are handled as UTF-8 bytes. Words are runs of bytes other than the ASCII blanks (space
and ``\\t \\n \\v \\f \\r``), which never occur inside a multi-byte character. All hashes are
64-bit and depend on content only, so equal sequences meet in the same key on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are handled at a time; one text that is longer is handled alone.
CHUNK_BYTES = 1 << 18

BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IDENTITY = np.arange(256, dtype=np.uint8)
FOLD_ASCII = _IDENTITY.copy()
FOLD_ASCII[65:91] += 32

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over all 64-bit values, one to one."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), CHUNK_BYTES + 4096)
        tables = []
        for base in (_BASE, _INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers, _inverse_powers = tables
    return _powers, _inverse_powers


class RollingHash:
    """Hashes of any slice of a sequence of 64-bit values, from one running sum."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse = _powers_to(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each slice ``[start, end)``."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of every slice of ``width`` values, by its start."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n] + np.uint64(width))


def byte_hash(data: np.ndarray) -> RollingHash:
    return RollingHash(_BYTE_VALUES[data])


def window_anchors(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values, the position of its smallest one (the first such).

    Values are compared by their upper 32 bits. The choice depends only on what is in the
    run, so equal runs choose the same place wherever they stand.
    """
    n = len(values)
    if n < width:
        return np.empty(0, np.int64)
    keyed = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    keyed[:n] = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    blocks = keyed.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(to_right[: n - width + 1], from_left[width - 1 : n])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` (``lengths[i]`` of them) for every ``i``, in one array."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def join_slices(flat: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The slices ``flat[offsets[i]:offsets[i + 1]]`` for each ``i`` in ``which``, end to end."""
    return flat[spread(offsets[which], offsets[which + 1] - offsets[which])]


@dataclass
class Texts:
    """Some consecutive texts as one byte array, each followed by one space."""

    data: np.ndarray
    offsets: np.ndarray  # of each text in data, and the end of data

    def bounds(self, row: int) -> tuple[int, int]:
        return int(self.offsets[row]), int(self.offsets[row + 1]) - 1

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of some texts: where they lie in the bytes, their hashes, and each text's first."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    rows: np.ndarray  # index of each text's first word, and the number of words

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES, rows: int = 1 << 30) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of at most ``rows`` rows whose texts hold about ``limit`` bytes, with these texts as bytes.

    Null texts are empty. Every text is whole; one above the limit makes a slice of its own.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    row = 0
    while row < len(batch):
        base = int(ends[row - 1]) if row else 0
        to = min(row + rows, max(row + 1, int(np.searchsorted(ends, base + limit, "right"))))
        spaced = pc.binary_join_element_wise(texts.slice(row, to - row), pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
        at = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
        data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
        yield batch.slice(row, to - row), Texts(data, at - at[0])
        row = to


def words(texts: Texts, blanks: np.ndarray = BLANKS, fold: bool = False) -> Words:
    """The words of each text; ``fold`` hashes A-Z as a-z. ``blanks`` marks the bytes between words."""
    gap = np.ones(len(texts.data) + 1, bool)
    np.take(blanks, texts.data, out=gap[1:])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edges[::2], edges[1::2]
    values = _BYTE_VALUES[FOLD_ASCII] if fold else _BYTE_VALUES
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):  # byte-wide arrays cover a bounded stretch, or one longer word
        to = max(at + 1, int(np.searchsorted(end, start[at] + CHUNK_BYTES, "right")))
        low = int(start[at])
        rolling = RollingHash(values[texts.data[low : int(end[to - 1])]])
        hashes[at:to] = rolling.slices(start[at:to] - low, end[at:to] - low)
        at = to
    return Words(start, end, hashes, np.searchsorted(start, texts.offsets))
