"""Words of Arrow text columns as numpy arrays.

A word is a run of bytes other than space and the control characters 9 to 13.
Everything works on the UTF-8 buffer of a whole column slice at once, so no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row slices whose texts hold about `most` bytes; a longer text stands alone."""
    for batch in batches:
        size = np.diff(text_buffer(batch.column(column))[1])
        group = (np.cumsum(size) - size) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(size)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and the offset at which each begins and the last ends."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Byte spans of all words; words of text i are first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)


def words(texts: pa.Array, separator: np.ndarray = SPACE, fold: np.ndarray | None = None) -> Words:
    """Words of each text; `separator` marks the bytes between words, `fold` maps bytes first."""
    data, offsets = text_buffer(texts)
    if fold is not None:
        data = fold[data]
    solid = ~separator[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(solid) else solid
    after = np.concatenate((solid[1:], [False])) if len(solid) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOW = 1 << 12


def _powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Tables whose products high[i // _LOW] * low[i % _LOW] are base ** i, for every i up to n."""
    run = lambda b, count: np.concatenate((np.ones(1, np.uint64), np.multiply.accumulate(np.full(count, b, np.uint64))))
    low = run(base, _LOW)
    return run(low[-1], n // _LOW + 1), low[:-1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64 = _BASE) -> np.ndarray:
    """A hash of values[start:end] per span: equal sequences hash alike wherever they stand."""
    n = len(values)
    high, low = _powers(base, n)
    total = np.zeros(n + 1, np.uint64)
    for i in range(0, n, _LOW):  # piece by piece, so that one array of this length is held besides the values
        part = values[i : i + _LOW]
        total[i + 1 : i + 1 + len(part)] = part * (low[: len(part)] * high[i // _LOW])
    np.cumsum(total, out=total)
    high, low = _powers(np.uint64(pow(int(base), -1, 1 << 64)), n)
    back = high[starts // _LOW] * low[starts % _LOW]
    return mix((total[ends] - total[starts]) * back + (ends - starts).astype(np.uint64) * _STEP)
