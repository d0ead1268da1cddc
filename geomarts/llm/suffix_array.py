"""Suffix arrays in numpy, to find strings that occur twice in a set of texts.

Texts are UTF-8, so the byte 0xFF can separate them.
"""

from __future__ import annotations

import numpy as np

from geomarts.llm.shingles import running_hash

#: A shard's positions fit 21 bits, so two ranks and a position fit one integer,
#: which numpy sorts much faster than it sorts by keys.
_BITS = 21
SHARD_BYTES = (1 << _BITS) - 1024


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in ascending order; the last byte must not be 0.

    Larsson-Sadakane refinement: suffixes sorted by h bytes are sorted by up to 2h
    with the ranks h bytes further on; a suffix alone in its group is done.
    """
    n = len(text)
    padded = np.append(text, np.zeros(5, np.uint8)).astype(np.int64)
    key = sum(padded[k : k + n] << 8 * (4 - k) for k in range(5))
    mask = (1 << _BITS) - 1
    packed = np.sort(key << _BITS | np.arange(n))
    order, group = packed & mask, packed >> _BITS
    rank = np.zeros(n, np.int64)
    slots, h = np.arange(n), 5
    while True:
        # A group's rank is its first slot.
        new = np.append(True, group[1:] != group[:-1])
        first = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        rank[order[slots]] = first
        alone = new & np.append(new[1:], True)
        slots = slots[~alone]
        if not len(slots):
            return order
        at = order[slots]
        later = at + h
        packed = np.sort(rank[at] << 2 * _BITS | np.where(later < n, rank[np.minimum(later, n - 1)] + 1, 0) << _BITS | at)
        order[slots], group = packed & mask, packed >> _BITS
        h *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, up to
    ``most``, by text position.

    Kasai's rule: the next position shares at least one byte less. Runs of
    positions are followed side by side.
    """
    n, lane = len(text), 128
    previous = np.full(n, -1)
    previous[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    at = np.arange(0, n, lane)
    stop = np.minimum(at + lane, n)
    length = np.zeros(len(at), np.int64)
    while len(at):
        other = previous[at]
        furthest = np.maximum(at, other) + length
        more = (other >= 0) & (length < most) & (furthest < n)
        more &= text[np.minimum(at + length, n - 1)] == text[np.minimum(other + length, n - 1)]
        done = ~more
        shared[at[done]] = length[done]
        length = np.where(more, length + 1, np.maximum(length - 1, 0))
        at = at + done
        if (left := at < stop).all():
            continue
        at, stop, length = at[left], stop[left], length[left]
    return shared


def repeated_starts(pieces: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each piece, where strings of ``length`` bytes start that also start
    anywhere else in the pieces.

    Pieces are put in shards. Each shard has a suffix array of its own; strings
    that occur once in it are looked up in the shards before by binary search.
    """
    found = [np.zeros(len(p), bool) for p in pieces]
    # A long piece is cut such that each string is whole in exactly one part.
    parts = [(i, a) for i, p in enumerate(pieces) for a in range(0, max(1, len(p) - length + 1), SHARD_BYTES // 2)]
    known: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # sorted hashes, piece, start
    while parts:
        texts, owner, start, size = [], [], [], 0
        while parts and (not texts or size + SHARD_BYTES // 2 + length + 4 <= SHARD_BYTES):
            i, a = parts.pop()
            part = pieces[i][a : a + SHARD_BYTES // 2 + length - 1]
            k = len(texts)
            texts.append(np.append(part, np.array([255, 1 + (k & 127), 1 + (k >> 7 & 127), 1 + (k >> 14)], np.uint8)))
            owner.append(np.full(len(part) + 4, i))
            start.append(np.append(np.where(np.arange(len(part)) + length <= len(part), np.arange(a, a + len(part)), -1), [-1] * 4))
            size += len(part) + 4
        text, owner, start = np.concatenate(texts), np.concatenate(owner), np.concatenate(start)
        order = suffix_array(text)
        again = common_prefixes(text, order, length)[order] >= length
        twice = again | np.append(again[1:], False)
        sums, inverse = running_hash(text)
        whole = start[order] >= 0

        def mark(piece: np.ndarray, at: np.ndarray) -> None:
            for i in np.unique(piece):
                found[i][at[piece == i]] = True

        at = order[twice & whole]
        mark(owner[at], start[at])
        at = order[~again & whole]  # one of each distinct string
        hashes = (sums[at + length] - sums[at]) * inverse[at]
        by_hash = np.argsort(hashes)
        hashes, at = hashes[by_hash], at[by_hash]
        for earlier, piece, place in known:
            near = np.minimum(np.searchsorted(earlier, hashes), max(0, len(earlier) - 1))
            same = earlier[near] == hashes if len(earlier) else np.zeros(len(hashes), bool)
            mark(owner[at[same]], start[at[same]])
            mark(piece[near[same]], place[near[same]])
        if parts:
            known.append((hashes, owner[at], start[at]))
    return found
