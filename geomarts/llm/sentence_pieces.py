"""SentencePiece encoding and decoding, for vocabularies of merges.

A text is a row of symbols, at first its characters. An agenda holds the adjacent
pairs that form a piece of the vocabulary, best score first. Pairs are merged in this
order until the agenda is empty. What is no piece then is spelled in bytes.

No piece crosses the start of a word, so each distinct word is merged once and then
looked up. In each Arrow batch, new words are checked against the library.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.text import row_ranges, utf8

SPACE = "▁"  # how pieces write a space
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_PART_BYTES, _LONG_WORD, _CACHED_WORDS, _NEVER = 4 << 20, 64, 300_000, float("inf")


class RecentWords(dict):
    """Results of ``make`` by word. When the table is full, words that were not used
    since it was last full are forgotten."""

    def __init__(self, make: Callable[[str], list[int]], size: int):
        self._make, self._size, self._older = make, size, {}

    def __missing__(self, word: str) -> list[int]:
        made = self._older.get(word)
        if made is None:
            made = self._make(word)
        if len(word) <= _LONG_WORD:
            if len(self) >= self._size:
                self._older = dict(self)
                self.clear()
            self[word] = made
        return made


class Pieces:
    """A SentencePiece model that merges by score."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(lib.get_piece_size())
        self.end_id = lib.eos_id()
        bytes_ = {lib.id_to_piece(i): i for i in every if lib.is_byte(i)}
        self._byte_ids = [bytes_.get(f"<0x{b:02X}>", lib.unk_id()) for b in range(256)]
        self._ids = {lib.id_to_piece(i): i for i in every if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))}
        # Merged pieces by rank: better scores are lower.
        self._rank = {piece: -lib.get_score(i) for piece, i in self._ids.items() if len(piece) > 1}
        if lib.normalize("a  b ") != f"{SPACE}a{SPACE}{SPACE}b{SPACE}" or len(bytes_) != 256 or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self._ids):
            raise ValueError("needs a model that keeps spaces, has byte pieces, and has no piece with a space after another character")
        self._new: list[tuple[str, list[int]]] = []
        self._words = RecentWords(self._first_time, _CACHED_WORDS)

    def merge(self, word: str) -> list[int]:
        """Ids of one word, by its agenda."""
        ids: list[int] = []
        for symbol in self._short(word) if len(word) <= _LONG_WORD else self._long(word):
            known = self._ids.get(symbol)
            if known is not None:
                ids.append(known)
            else:
                ids += [self._byte_ids[b] for b in symbol.encode()]
        return ids

    def _short(self, word: str) -> list[str]:
        """Symbols left after merging; the agenda is a plain list, quickest for few pairs."""
        rank, symbols = self._rank.get, list(word)
        agenda = [rank(a + b, _NEVER) for a, b in pairwise(symbols)]
        while agenda and (best := min(agenda)) < _NEVER:
            i = agenda.index(best)  # of equal scores, the first in the text
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + symbols[i], _NEVER)
            if i < len(agenda):
                agenda[i] = rank(symbols[i] + symbols[i + 1], _NEVER)
        return symbols

    def _long(self, word: str) -> list[str]:
        """As ``_short``, with a heap as the agenda, for texts without spaces."""
        rank, symbols, end = self._rank, list(word), len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(rank[a + b], i, a + b) for i, (a, b) in enumerate(pairwise(word)) if a + b in rank]
        heapq.heapify(agenda)
        while agenda:
            _, left, piece = heapq.heappop(agenda)
            right = after[left]
            if not symbols[left] or right == end or len(symbols[left]) + len(symbols[right]) != len(piece):
                continue  # one of the two was merged with another symbol since
            symbols[left], symbols[right] = piece, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (pair := piece + symbols[following]) in rank:
                    heapq.heappush(agenda, (rank[pair], left, pair))
            if (previous := before[left]) >= 0 and (pair := symbols[previous] + piece) in rank:
                heapq.heappush(agenda, (rank[pair], previous, pair))
        return [s for s in symbols if s]

    def _first_time(self, word: str) -> list[int]:
        ids = self.merge(word)
        self._new.append((word, ids))
        return ids

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, without an end id."""
        found = [list(chain.from_iterable(map(self._words.__getitem__, _WORDS.findall(self.library.normalize(t))))) for t in texts]
        self._check()
        return found

    def _check(self) -> None:
        """Compare the words first seen in this batch with the library."""
        # The library puts a space before a text, unless it is empty.
        new, self._new = [(w, ids) for w, ids in self._new if w != SPACE], []
        theirs = self.library.encode([w[1:].replace(SPACE, " ") for w, _ in new], num_threads=1)
        for (word, ids), right in zip(new, theirs, strict=True):
            if ids != right:
                raise ValueError(f"the library encodes {word!r} as {right}, not as {ids}: the model doesn't merge by score alone")


@lru_cache(maxsize=1)
def pieces_of(model: bytes) -> Pieces:
    """The model of this worker process; read once."""
    return Pieces(model)


def encoded(model: bytes) -> Callable[[Column], Column]:
    """A function of a text: ``ids``, with the model's end id last, and ``decoded``,
    the text that the library decodes them to. A null text counts as empty."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode(texts: pa.Array) -> pa.Array:
        pieces, ids, decoded = pieces_of(model), [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.string())]
        for a, b in row_ranges(utf8(texts)[1], _PART_BYTES):
            found = [[*x, pieces.end_id] for x in pieces.encode([t or "" for t in texts[a:b].to_pylist()])]
            ids.append(pa.array(found, pa.list_(pa.int32())))
            decoded.append(pa.array(pieces.library.decode(found, num_threads=1), pa.string()))
        return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(decoded)], ["ids", "decoded"])

    return encode


def read_model(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and hash of every document's ids, and the hash of what they decode to."""
    model = read_model(tokenizer_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", encoded(model)(F.col("text")).alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("found.decoded", 256).alias("decoded_sha256"))
