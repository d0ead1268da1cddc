"""Encode texts word by word, so that each distinct word is tokenized once."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np

_WORD_START = re.compile(r" (?=\S)")
_WIDE_GAP = re.compile(r" \s")


def take(flat: np.ndarray, starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the pieces ``flat[starts[i]:starts[i + 1]]`` for i in
    ``which``; also where each piece starts in the result."""
    lengths = starts[which + 1] - starts[which]
    offsets = np.zeros(len(which) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return flat[np.arange(offsets[-1]) + np.repeat(starts[which] - offsets[:-1], lengths)], offsets


class WordwiseEncoder:
    """Ids of texts from the ids of their words.

    Byte-level tokenizers never join characters across a space that a visible
    character follows. So a text is cut there, and ``encode`` is called only for
    pieces not seen before. It takes a list of strings and returns their ids in
    one array and the number of ids of each.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], max_words: int = 800_000):
        self._encode, self._max_words = encode, max_words
        # A text's first word is keyed as a 1-tuple; the others lack their space.
        self._index: defaultdict = defaultdict()
        self._index.default_factory = self._index.__len__
        self._ids, self._starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self._uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep only words seen more than once since the last time, half the table at most."""
        again = np.flatnonzero(self._uses > 1)
        kept = np.sort(again[np.argsort(-self._uses[again], kind="stable")[: self._max_words // 2]])
        self._ids, self._starts = take(self._ids, self._starts, kept)
        words = list(self._index)
        self._index.clear()
        self._index.update(zip([words[k] for k in kept.tolist()], range(len(kept)), strict=True))
        self._uses = np.zeros(len(kept), np.int64)

    def _learn(self) -> None:
        known = len(self._starts) - 1
        if len(self._index) > known:
            words = list(self._index)[known:]
            ids, lengths = self._encode([w[0] if isinstance(w, tuple) else " " + w for w in words])
            self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths, dtype=np.int64)])

    def words(self, texts: list[str]) -> list[np.ndarray]:
        """The words of each text, as numbers that ``ids`` takes until the next call."""
        if len(self._index) > self._max_words:
            self._forget()
        found = []
        for text in texts:
            # The plain split is faster, and cuts at the same places if no space
            # has white space after it.
            parts = _WORD_START.split(text) if _WIDE_GAP.search(text) else text.split(" ")
            parts[0] = (parts[0],)
            found.append(np.fromiter(map(self._index.__getitem__, parts), np.int32, len(parts)))
        self._learn()
        if found:
            uses = np.bincount(np.concatenate(found), minlength=len(self._index))
            uses[: len(self._uses)] += self._uses
            self._uses = uses
        return found

    def ids(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text starts in it."""
        ids, offsets = take(self._ids, self._starts, np.concatenate([np.zeros(0, np.int32), *words]))
        firsts = np.zeros(len(words) + 1, np.int64)
        np.cumsum([len(w) for w in words], out=firsts[1:])
        return ids, offsets[firsts]
