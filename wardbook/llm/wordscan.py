"""Vectorised word scanning over Arrow text columns.

A word is a maximal run of bytes other than space and the five ASCII control
characters tab to carriage return. Texts are scanned whole. A scan handles a
slice of rows at a time, and hashing walks the slice in short segments, so
memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SEGMENT = 1 << 18

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int) -> np.ndarray:
    out = np.full(SEGMENT + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER, _POWER_BACK = _powers(_BASE), _powers(_INVERSE)


class Words(NamedTuple):
    """Words of a slice: byte ranges, the row each lies in, and where each row's words begin."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive rows holding about 2 MB; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + SLICE_BYTES, side="right")) - 1)
        yield low, raw[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
        low = high


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True, broken where a row begins."""
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    before = np.zeros(len(inside), dtype=bool)
    before[1:] = inside[:-1]
    before[cuts] = False
    after = np.zeros(len(inside), dtype=bool)
    after[:-1] = inside[1:]
    after[cuts - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    start, end = runs(~SPACE[data], offsets)
    first = np.searchsorted(start, offsets)
    return Words(start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each byte range; ranges are in order and don't overlap."""
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        base = start[i]
        j = int(np.searchsorted(end, base + SEGMENT, side="right"))
        if j <= i:
            out[i] = _long_hash(data[base : end[i]])
            i += 1
            continue
        part = data[base : end[j - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _POWER[: len(part)], out=sums[1:])
        s = start[i:j] - base
        out[i:j] = (sums[end[i:j] - base] - sums[s]) * _POWER_BACK[s]
        i = j
    return mix(out)


def _long_hash(data: np.ndarray) -> int:
    total, shift, step = 0, 1, int(_POWER[SEGMENT])
    for low in range(0, len(data), SEGMENT):
        part = data[low : low + SEGMENT].astype(np.uint64) + np.uint64(1)
        total += int((part * _POWER[: len(part)]).sum()) * shift
        shift = shift * step % (1 << 64)
    return total % (1 << 64)


def windows(word_hash: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, rows ignored; shorter than the input by size - 1."""
    count = max(0, len(word_hash) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total += word_hash[k : k + count] * _POWER[2 * k + 1]
    return mix(total)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each row."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[offsets])
