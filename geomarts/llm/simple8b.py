"""Simple-8b: pack small integers into 64-bit words.

The low four bits of a word select how many integers share its other 60 bits.
Integers are packed in blocks of 128, and no word spans two blocks, so the number
of words of each block tells where every block starts and all can be decoded at
once. Integers of 2**60 and more are kept beside the words; an escape word holds
their position there.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
#: Integers in a word, for selectors 1 to 14; each has 60 // count bits.
COUNTS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = 0
_COUNT_OF = np.array([1, *COUNTS])
#: The first integer too large for each selector, densest selector first.
_TOO_LARGE = np.array([1 << 60 // count for count in COUNTS[::-1]], np.uint64)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the number of words of each block, and the escaped integers."""
    blocks = -(-len(values) // BLOCK)
    # Zeros after a block let its last word be as dense as any.
    padded = np.zeros((blocks, BLOCK + COUNTS[-1]), np.uint64)
    last = np.zeros(blocks * BLOCK, np.uint64)
    last[: len(values)] = values
    padded[:, :BLOCK] = last.reshape(blocks, BLOCK)
    # The densest selector for each integer alone; 0 where it has to be escaped.
    alone = (len(COUNTS) - np.searchsorted(_TOO_LARGE, padded, side="right")).astype(np.int8)
    escaped = padded[alone == ESCAPE]
    padded[alone == ESCAPE] = np.arange(len(escaped), dtype=np.uint64)

    # The densest selector for a word that starts at each integer.
    densest, least, seen = np.minimum(alone[:, :BLOCK], 1), alone[:, :BLOCK].copy(), 1
    for selector, count in enumerate(COUNTS[1:], 2):
        for k in range(seen, count):
            np.minimum(least, alone[:, k : k + BLOCK], out=least)
        seen = count
        if not (fits := least >= selector).any():
            break
        densest[fits] = selector

    # All blocks are walked at once, a word at a time.
    size = np.minimum(len(values) - np.arange(blocks) * BLOCK, BLOCK)
    every, at = np.arange(blocks), np.zeros(blocks, np.int64)
    starts = np.full((BLOCK, blocks), -1)
    for word in range(BLOCK):
        live = at < size
        if not live.any():
            break
        starts[word, live] = at[live]
        at += np.where(live, _COUNT_OF[densest[every, np.minimum(at, BLOCK - 1)]], 0)
    block, word = np.nonzero(starts.T >= 0)
    start = starts[word, block]
    chosen = densest[block, start]
    words, flat, first = chosen.astype(np.uint64), padded.reshape(-1), block * padded.shape[1] + start
    for selector in np.unique(chosen):
        rows, count = np.flatnonzero(chosen == selector), _COUNT_OF[selector]
        packed = words[rows]
        for k in range(count):
            packed |= flat[first[rows] + k] << np.uint64(4 + k * (60 // count))
        words[rows] = packed
    return words, np.bincount(block, minlength=blocks), escaped


def unpack(words: np.ndarray, used: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` integers that ``pack`` was given."""
    selector = (words & np.uint64(15)).astype(np.int64)
    ends = np.cumsum(_COUNT_OF[selector])
    block = np.repeat(np.arange(len(used)), used)
    firsts = np.concatenate([[0], np.cumsum(used)])[:-1]
    before = ends - _COUNT_OF[selector]
    place = block * (BLOCK + COUNTS[-1]) + before - before[firsts][block] if len(words) else before
    out = np.zeros((len(used), BLOCK + COUNTS[-1]), np.uint64)
    flat = out.reshape(-1)
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        if s == ESCAPE:
            flat[place[rows]] = escaped[(words[rows] >> np.uint64(4)).astype(np.int64)]
            continue
        count = COUNTS[s - 1]
        mask = np.uint64((1 << 60 // count) - 1)
        for k in range(count):
            flat[place[rows] + k] = words[rows] >> np.uint64(4 + k * (60 // count)) & mask
    return out[:, :BLOCK].reshape(-1)[:n]
