"""Find benchmark items that leaked into documents, whole or in part.

An item is found where a document holds a contiguous half of it, up to a few
edits. Every half holds one more whole piece of its item than edits are allowed, so
one piece at least stays unchanged. An automaton of all pieces finds these in one pass
over a text. From each, the match is extended to both sides to tell which half of the
item it could be, and Myers' bit-parallel distance verifies that half. Items of a few
words are only found whole. Case and runs of white space don't count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter items are only found whole: half of one is a common phrase.
WHOLE_BELOW = 32
#: Edits allowed in what is found, as a share of its characters.
ERROR_SHARE = 0.05


def normalize(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def wanted(item: str) -> tuple[int, int]:
    """How many characters of a normalized item must be found, and with how many edits."""
    length = len(item) if len(item) < WHOLE_BELOW else (len(item) + 1) // 2
    return length, int(length * ERROR_SHARE)


def pieces(item: str) -> Iterator[tuple[int, str]]:
    """Offset and text of an item's pieces, all of the same length. Any half, or a
    short item, holds one more of them than edits are allowed."""
    length, edits = wanted(item)
    width = length // (edits + 1) if len(item) < WHOLE_BELOW else (length + 1) // (edits + 2)
    return ((a, item[a : a + width]) for a in range(0, len(item) - width + 1, width)) if item else iter(())


def edit_distance_within(pattern: str, text: str) -> int:
    """Fewest edits that turn ``pattern`` into some substring of ``text``, by Myers'
    bit-parallel algorithm."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance = full, 0, len(pattern)  # vertical differences of +1 and -1
    best = distance
    for c in text:
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right & top) - bool(left & top)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
        best = min(best, distance)
    return best


def reaches(pattern: str, text: str) -> Iterator[int]:
    """How much of ``pattern``, from its start, 0, 1, 2, ... edits turn into a start of ``text``."""
    best, front = 0, {0: 0}  # by place in the text less place in the pattern: the furthest place in the pattern
    while True:
        for shift, i in front.items():
            while i < len(pattern) and i + shift < len(text) and pattern[i] == text[i + shift]:
                i += 1
            front[shift] = i
            best = max(best, i)
        yield best
        after: dict[int, int] = {}
        for shift, i in front.items():
            for s, j in ((shift, i + 1), (shift - 1, i + 1), (shift + 1, i)):
                if j <= len(pattern) and j + s <= len(text) and j > after.get(s, -1):
                    after[s] = j
        front = after


def edits_of_half(item: str, offset: int, text: str, start: int, most: int) -> int | None:
    """Fewest edits, up to ``most``, with which the text holds a half of the item
    that goes over ``offset``, which is at ``start`` in the text. The extension finds
    which half that is, and its distance is then computed."""
    length, _ = wanted(item)
    far = length + most
    left = reaches(item[max(0, offset - length) : offset][::-1], text[max(0, start - far) : start][::-1])
    right = reaches(item[offset : offset + length], text[start : start + far])
    before, behind = [], []
    for edits in range(most + 1):
        before.append(next(left))
        behind.append(next(right))
        reached, to_left = max((a + b, a) for a, b in zip(before, reversed(behind), strict=True))
        if reached >= length:
            half, first = item[offset - to_left :][:length], start - to_left
            found = edit_distance_within(half, text[max(0, first - most) : first + length + most])
            return found if found <= most else None
    return None


def edits_of_whole(item: str, text: str, start: int, most: int) -> int | None:
    """Fewest edits, up to ``most``, that turn the item into whole words of the text
    that begin near ``start``."""
    def edges(near: int) -> list[int]:
        return [i for i in range(max(0, near - most), min(len(text), near + most) + 1)
                if i in (0, len(text)) or not (text[i - 1].isalnum() and text[i].isalnum())]

    around = "\n" * (most + 1)  # not in normalized text, so both ends must fit
    found = [edit_distance_within(f"{around}{item}{around}", f"{around}{text[a:b]}{around}") for a in edges(start) for b in edges(a + len(item))]
    return min((d for d in found if d <= most), default=None)


class Matcher:
    """Searches texts for (item id, item text) pairs."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self._items = [(item, t) for item, text in items if (t := normalize(text))]
        self._automaton = None

    def __getstate__(self):
        return {"_items": self._items, "_automaton": None}  # built again by each task

    def _build(self):
        import ahocorasick

        found: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item) in enumerate(self._items):
            for offset, piece in pieces(item):
                found.setdefault(piece, []).append((k, offset))
        automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            automaton.add_word(piece, (len(piece), places))
        automaton.make_automaton()
        return automaton

    def find(self, text: str | None) -> list[dict[str, int]]:
        """For each item found: its id, the fewest edits, the characters that had to be found."""
        if not self._items:
            return []
        self._automaton = self._automaton or self._build()
        text = normalize(text)
        # For each item, where it would start in the text, and the offsets of its pieces found so.
        hits: dict[int, dict[int, list[int]]] = {}
        for end, (width, places) in self._automaton.iter(text):
            for k, offset in places:
                hits.setdefault(k, {}).setdefault(end + 1 - width - offset, []).append(offset)
        best: dict[int, tuple[int, int]] = {}
        for k, starts in hits.items():
            name, item = self._items[k]
            edits = self._fewest_edits(item, text, starts)
            if edits is not None and (name not in best or edits < best[name][0]):
                best[name] = edits, wanted(item)[0]
        return [{"item_id": i, "edits": d, "n_chars": n} for i, (d, n) in sorted(best.items())]

    @staticmethod
    def _fewest_edits(item: str, text: str, starts: dict[int, list[int]]) -> int | None:
        length, most = wanted(item)
        best = None
        if len(item) < WHOLE_BELOW:
            for start in starts:
                found = edits_of_whole(item, text, start, most)
                if found is not None:
                    best, most = found, found - 1
                if most < 0:
                    break
            return best
        width = (length + 1) // (most + 2)
        for start, offsets in sorted(starts.items()):
            for last, offset in zip([-width - 1, *offsets], offsets, strict=False):
                if offset == last + width:
                    continue  # the match from the piece before goes over this one
                found = edits_of_half(item, offset, text, start + offset, most)
                if found is not None:
                    best, most = found, found - 1
                if most < 0:
                    return best
        return best


def leaks_in(items: list[tuple[int, str | None]]) -> Callable[[Column], Column]:
    """A function of a text column: the items found in it, as an array."""
    matcher = Matcher(items)

    @F.arrow_udf("array<struct<item_id: long, edits: int, n_chars: int>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32(), "n_chars": pa.int32()}))
        return pa.array([matcher.find(t.as_py()) for t in texts], kind)

    return find


def item_blocks(benchmark: DataFrame, block_size: int = 50_000, id_col: str = "item_id", text_col: str = "text") -> Iterator[list]:
    """The benchmark's items in blocks small enough to be sent to every task."""
    block = []
    for row in benchmark.select(F.col(id_col).cast("long"), text_col).dropna().distinct().toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == block_size:
            yield block
            block = []
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document and item found in it: id, item_id, edits, n_chars.

    A document holds an item if it has a contiguous half of it, or all of one under
    32 characters, as whole words. Of these ``n_chars`` characters one in 20 may
    differ; ``edits`` tells how many do. Null and empty texts hold nothing; items
    with a null id or text, or without text, are not searched for. Each copy of a
    repeated document row gives rows of its own. Documents are read once for every
    50,000 items.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    found = None
    for items in [*item_blocks(benchmark)] or [[]]:
        part = rows.select("_id", F.explode(leaks_in(items)(F.col("_text"))).alias("leak"))
        found = part if found is None else found.unionAll(part)
    return found.select(F.col("_id").alias(id_col), "leak.*")


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds at least half of a benchmark item."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
