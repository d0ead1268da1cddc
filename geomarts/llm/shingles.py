"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from geomarts.llm.text import row_ranges

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: A random number for each byte; in the second table A-Z have those of a-z.
BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_ANY_CASE = np.concatenate([BYTES[:65], BYTES[97:123], BYTES[91:]])
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_SLICE = 1 << 21


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.cumprod(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a hash's information over all of its bits."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def running_hash(data: np.ndarray, numbers: np.ndarray = BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of ``byte * base**i``, and the inverse powers of the base:
    ``(sums[b] - sums[a]) * inverse[a]`` is the hash of ``data[a:b]``, wherever
    it stands."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(numbers[data] * _powers(_BASE, len(data)), out=sums[1:])
    return sums, _powers(_INVERSE, len(data) + 1)


def _hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and where each text's begin."""
    visible = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets[:-1]] = edge[-1] = True  # words end with their text
    before, after = np.append(False, visible), np.append(visible, False)
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    sums, inverse = running_hash(data, _ANY_CASE)
    words = mix((sums[ends] - sums[starts]) * inverse[starts])
    firsts = np.searchsorted(starts, offsets)  # of each text's words
    counts = np.diff(firsts)
    padded = np.append(words, np.zeros(width, np.uint64))
    size = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.zeros(len(size) + 1, np.int64)
    np.cumsum(size, out=out[1:])
    at = np.arange(out[-1]) + np.repeat(firsts[:-1] - out[:-1], size)
    length = np.repeat(np.minimum(counts, width), size)
    total = length.astype(np.uint64)
    for k in range(width):
        total = total * _BASE + np.where(k < length, padded[at + k], np.uint64(0))
    return mix(total), out


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The ascending distinct shingles of each text.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A text of fewer than ``width`` words has all of them as one shingle; a
    text without words has none.
    """
    for a, b in row_ranges(offsets, _SLICE):
        part = offsets[a : b + 1]
        hashes, firsts = _hashes(data[part[0] : part[-1]], part - part[0], width)
        for i, j in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            own = np.sort(hashes[i:j])
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own
