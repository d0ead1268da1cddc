"""Byte-level BPE by replaying the merges over all distinct words at once.

Words that are not tokens themselves are laid out as one sequence of byte
tokens. An index from merge rank to positions tells where each merge applies.
Ranks are taken in ascending order; each merge is done at all its positions in
one step, and only the pairs with the neighbours of a merged token are looked up
and indexed again.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.memory import give_back
from geomarts.llm.text import row_ranges, utf8
from geomarts.llm.wordwise import WordwiseEncoder, take

#: Splits a text into the words within which bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CORPUS_BYTES, _TEXT_BYTES = 8 << 20, 1 << 20


class Merges:
    """The merges of a rank file: lines of a base64 token and its rank."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
        by_rank = sorted(self.ranks.items(), key=lambda x: x[1])
        self._size = by_rank[-1][1] + 1
        lengths = np.zeros(self._size, np.int64)
        lengths[[r for _, r in by_rank]] = [len(t) for t, _ in by_rank]
        self.token_bytes = np.frombuffer(b"".join(t for t, _ in by_rank), np.uint8)
        self.token_starts = np.concatenate([[0], np.cumsum(lengths)])
        self._byte_rank = np.array([self.ranks[bytes([b])] for b in range(256)])
        pairs = {}
        for token, rank in self.ranks.items():
            for k in range(1, len(token)):
                left, right = self.ranks.get(token[:k]), self.ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left * self._size + right] = rank
        self._pairs = np.array(sorted(pairs))
        self._pair_ranks = np.array([pairs[p] for p in self._pairs.tolist()])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or -1."""
        pair = left * self._size + right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._pair_ranks[at], -1)

    def _one_by_one(self, word: bytes) -> list[int]:
        """Merge the lowest-ranked pair of one word until none is left."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, self._size), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == self._size:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each."""
        whole = np.array([self.ranks.get(w, -1) for w in words], np.int64)
        split = np.flatnonzero(whole < 0)
        word_lengths = np.array([len(words[i]) for i in split], np.int64)
        ids, kept = self._replay(np.frombuffer(b"".join(words[i] for i in split), np.uint8), word_lengths)
        counts = np.ones(len(words), np.int64)
        counts[split] = np.bincount(np.repeat(np.arange(len(split)), word_lengths)[kept], minlength=len(split))
        out = np.empty(counts.sum(), np.int64)
        in_split = np.repeat(whole < 0, counts)
        out[in_split], out[~in_split] = ids, whole[whole >= 0]
        return out, counts

    def _replay(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of concatenated words, and the positions where they start."""
        n = len(data)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        token = np.append(self._byte_rank[data], 0)
        after, before = np.arange(1, n + 2), np.arange(-1, n)  # neighbours; n and -1: none
        ends = np.cumsum(lengths)
        is_last = np.zeros(n + 1, bool)  # the pair that starts here would cross into the next word
        is_last[ends - 1] = True
        rank = np.full(n + 1, -1)  # of the merge with the next token
        inner = np.flatnonzero(~is_last[:n])
        rank[inner] = self._rank(token[inner], token[inner + 1])
        alive = np.ones(n, bool)

        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []
        out_of_order: list[np.ndarray] = []

        def add(at: np.ndarray) -> None:
            at = at[np.argsort(rank[at], kind="stable")]
            found = rank[at]
            cuts = np.flatnonzero(np.diff(found)) + 1
            for r, a, b in zip(found[np.append(0, cuts)].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(at)], strict=True):
                if r not in index:
                    index[r] = []
                    heapq.heappush(queue, r)
                index[r].append(at[a:b])

        if len(start := np.flatnonzero(rank >= 0)):
            add(start)
        while queue:
            r = heapq.heappop(queue)
            at = np.concatenate(index.pop(r))
            at = np.sort(at[(rank[at] == r) & alive[at]])
            if len(at) > 1:
                # Where a token could merge with either neighbour, the left one has it.
                chained = np.append(False, at[1:] == after[at[:-1]])
                if chained.any():
                    place = np.arange(len(at))
                    run_start = np.maximum.accumulate(np.where(chained, 0, place))
                    at = at[(place - run_start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            token[at], rank[at], rank[gone], alive[gone] = r, -1, -1, False
            after[at], is_last[at] = following, is_last[gone]
            inside = following < n
            before[following[inside]] = at[inside]
            previous = before[at]
            previous = previous[previous >= 0]
            previous = previous[~is_last[previous]]
            touched = np.unique(np.concatenate([previous, at[~is_last[at]]]))
            rank[touched] = self._rank(token[touched], token[after[touched]])
            touched = touched[rank[touched] >= 0]
            if len(touched):
                if (early := touched[rank[touched] < r]).size:
                    out_of_order.append(early)
                add(touched)

        kept = np.flatnonzero(alive)
        ids = token[kept]
        if out_of_order:
            # A merge made a pair of lower rank: that word's merges interleave.
            wrong = np.unique(np.searchsorted(ends, np.concatenate(out_of_order), side="right"))
            redone = [self._one_by_one(data[ends[w] - lengths[w] : ends[w]].tobytes()) for w in wrong.tolist()]
            stay = ~np.isin(np.searchsorted(ends, kept, side="right"), wrong)
            places = np.concatenate([kept[stay], *(ends[w] - lengths[w] + np.arange(len(x)) for w, x in zip(wrong, redone, strict=True))])
            order = np.argsort(places)
            ids, kept = np.concatenate([ids[stay], *redone])[order], places[order]
        return ids, kept

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each piece of text: split into words, then encode those."""
        words: dict[str, int] = {}
        found = [[words.setdefault(w, len(words)) for w in _SPLIT.findall(p)] for p in pieces]
        ids, counts = self.encode_words([w.encode() for w in words])
        starts = np.concatenate([[0], np.cumsum(counts)])
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        which = np.fromiter((w for x in found for w in x), np.int64, int(lengths.sum()))
        flat, offsets = take(ids, starts, which)
        return flat, np.diff(offsets[np.concatenate([[0], np.cumsum(lengths)])])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all tokens in one array, and where each token starts."""
        return take(self.token_bytes, self.token_starts, ids.astype(np.int64))


_SPLIT = regex.compile(SPLIT)


@lru_cache(maxsize=1)
def merges_of(rank_file: bytes) -> Merges:
    """The merges of this worker process; indexed once."""
    return Merges(rank_file)


def encode(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: id, the columns in ``keep``, ids, n_tokens,
    ids_sha256 and decoded_sha256.

    ``ids`` holds little-endian unsigned 32-bit integers. The last two columns
    are hashes of these bytes and of the text's bytes as decoded from the ids.
    A null or empty text has no ids.
    """
    blob = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = merges_of(blob.value)
        encoder = WordwiseEncoder(merges.encode_pieces, max_words=250_000)  # its words go when the task ends
        for batch in batches:
            _, offsets = utf8(batch.column("_text"))
            for a, b in row_ranges(offsets, _CORPUS_BYTES):
                texts = [t or "" for t in batch.column("_text")[a:b].to_pylist()]
                words = encoder.words(texts)
                ids, counts, decoded = [], [], []
                for c, d in row_ranges(offsets[a : b + 1], _TEXT_BYTES):
                    flat, starts = encoder.ids(words[c:d])
                    data, ends = merges.decode(flat)
                    flat = flat.astype("<u4")
                    for i, j in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                        ids.append(flat[i:j].tobytes())
                        counts.append(j - i)
                        decoded.append(hashlib.sha256(data[ends[i] : ends[j]]).hexdigest())
                kept = [c[a:b] for k, c in enumerate(batch.columns) if batch.schema.names[k] != "_text"]
                yield pa.RecordBatch.from_arrays([
                    *kept, pa.array(ids, pa.binary()), pa.array(counts, pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids]), pa.array(decoded, pa.string()),
                ], names)
        del encoder
        give_back()

    rows = docs.select(id_col, *keep, F.col(text_col).alias("_text"))
    fields = [f for f in rows.schema.fields if f.name != "_text"]
    names = [*(f.name for f in fields), "ids", "n_tokens", "ids_sha256", "decoded_sha256"]
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in fields)
    return rows.mapInArrow(run, kept + "ids binary, n_tokens long, ids_sha256 string, decoded_sha256 string")


def read_rank_file(tokenizer_dir: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and hash of every document's ids, and the hash of what they decode to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode(docs, read_rank_file(tokenizer_dir)).drop("ids")
