"""Remove passages that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes around it starts anywhere else too.
Suffix arrays find these strings; they are built only over text that can hold one:

1. Every such string picks an anchor in itself, the string of half its length with
   the smallest hash. Equal strings pick the same anchor, so only text around an
   anchor that occurs twice matters. Exact copies of a text are seen by its hash.
2. Texts with a common anchor send what is around it to one region. Small regions
   are pooled to fill a shard. A region too large for a task is dealt in blocks
   such that every two blocks meet in some task.
3. Each task builds suffix arrays of its shards and merges them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.memory import give_back
from geomarts.llm.shingles import mix, running_hash
from geomarts.llm.similar_texts import sized
from geomarts.llm.suffix_array import repeated_starts
from geomarts.llm.text import row_ranges, utf8
from geomarts.session import materialize

_SLICE, _POOL_BYTES, _TASK_BYTES = 1 << 21, 1 << 20, 16 << 20
_NONE = np.uint64(2**64 - 1)


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of each value and the ``width - 1`` after it."""
    out, span, n = values.copy(), 1, len(values)
    while span < width:
        step = min(span, width - span)
        if step >= n:
            step = n
        out[: n - step] = best(out[: n - step], out[step:])
        span += step or 1
    return out


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors that the texts' strings pick."""
    gram, n = length // 2, len(data)
    width = length - gram + 1
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)  # bytes to the text's end
    sums, inverse = running_hash(data)
    hashes = np.full(n, _NONE)
    hashes[: n - gram + 1] = mix((sums[gram:] - sums[:-gram]) * inverse[: n - gram + 1])
    hashes[left < gram] = _NONE
    least = _sliding(np.minimum, hashes, width)
    least[left < length] = 0
    picked = _sliding(np.maximum, least[::-1], width)[::-1]
    at = np.flatnonzero((picked == hashes) & (hashes != _NONE))
    return at, hashes[at]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Union of spans, as maximal ones in ascending order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1])) if len(starts) else np.zeros(0, np.int64)
    return list(zip(starts[new].tolist(), reach[np.append(new[1:] - 1, len(starts) - 1)].tolist() if len(new) else [], strict=True))


def _identity(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeated_spans(texts: DataFrame, length: int = 200, text_col: str = "text") -> DataFrame:
    """What to remove from each distinct text: identity, spans.

    ``identity`` is the SHA-256 of the text as hexadecimal digits; ``spans`` are
    byte ranges (start, end), which may overlap. Texts with nothing repeated have
    no row, nor do null texts.
    """
    rows = texts.select(F.col(text_col).alias("text")).where(F.octet_length("text") >= length)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for a, b in row_ranges(offsets, _SLICE):
                part = offsets[a : b + 1] - offsets[a]
                own = data[offsets[a] : offsets[b]]
                at, hashes = anchors(own, part, length)
                cuts = np.searchsorted(at, part)
                names = [hashlib.sha256(own[i:j]) for i, j in zip(part[:-1], part[1:], strict=True)]
                found = [np.unique(hashes[i:j].astype(np.int64), return_counts=True) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.record_batch({
                    "identity": pa.array([x.hexdigest() for x in names]),
                    "key": pa.array([int.from_bytes(x.digest()[:8], signed=True) for x in names], pa.int64()),
                    "n_bytes": pa.array(np.diff(part), pa.int64()),
                    "once": pa.array([h[n == 1] for h, n in found], pa.list_(pa.int64())),
                    "again": pa.array([h[n > 1] for h, n in found], pa.list_(pa.int64())),
                })
        give_back()

    described = materialize(rows.mapInArrow(describe, "identity string, key long, n_bytes long, once array<long>, again array<long>"))
    distinct = materialize(described.groupBy("identity").agg(F.count("*").alias("copies"), F.first("key").alias("key"), F.first("n_bytes").alias("n_bytes")))

    having = described.select("key", F.explode("once").alias("anchor"), F.lit(False).alias("again")).unionAll(
        described.select("key", F.explode("again"), F.lit(True)))
    shared = having.groupBy("anchor").agg(F.min("key").alias("region"), F.max("key").alias("last"), F.max("again").alias("again"))
    shared = shared.where("again or region <> last").select("anchor", "region")
    members = having.join(shared, "anchor").groupBy("region", "key").agg(F.collect_set("anchor").alias("anchors"))
    members = materialize(members.join(distinct.select("identity", "key", "n_bytes"), "key").select(
        "region", "identity", "anchors", F.least("n_bytes", F.size("anchors") * F.lit(2 * length - length // 2)).alias("bytes")))

    regions = members.groupBy("region").agg(F.sum("bytes").alias("bytes"))
    pools = max(1, (regions.agg(F.sum("bytes")).first()[0] or 0) // _POOL_BYTES)
    blocks = regions.select("region", F.ceil(F.col("bytes") * 2 / _TASK_BYTES).cast("int").alias("blocks"))
    block, other = F.pmod(F.xxhash64("identity"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = members.join(blocks, "region").select("region", "identity", "anchors", "blocks", block.alias("block"), other.alias("other"))
    task = F.when(F.col("blocks") == 1, F.struct(F.pmod(F.xxhash64("region"), F.lit(pools)).alias("of"), F.lit(-1).alias("i"), F.lit(-1).alias("j"))).otherwise(
        F.struct(F.col("region").alias("of"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    # A text in several regions of one pool is there once, or it would repeat itself.
    where = materialize(dealt.select(task.alias("task"), "identity", "anchors").groupBy("task", "identity").agg(F.flatten(F.collect_list("anchors")).alias("anchors")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What is around the shared anchors of each text."""
        for batch in batches:
            for a in range(0, len(batch), 64):
                part = batch.slice(a, 64)
                data, offsets = utf8(part.column("text"))
                row, start, piece = [], [], []
                for k in range(len(part)):
                    own = data[offsets[k] : offsets[k + 1]]
                    at, hashes = anchors(own, np.array([0, len(own)]), length)
                    at = at[np.isin(hashes.astype(np.int64), part.column("anchors")[k].values.to_numpy())]
                    for i, j in merge_spans(np.maximum(at - length + length // 2, 0), np.minimum(at + length, len(own))):
                        row.append(k), start.append(i), piece.append(own[i:j].tobytes())
                yield pa.RecordBatch.from_arrays([part.column("task").take(pa.array(row, pa.int64())), part.column("identity").take(pa.array(row, pa.int64())),
                                                  pa.array(start, pa.int64()), pa.array(piece, pa.binary())], ["task", "identity", "start", "piece"])
        give_back()

    def search(table: pa.Table) -> pa.Table:
        names, starts = table["identity"].to_pylist(), table["start"].to_pylist()
        found = repeated_starts([np.frombuffer(p, np.uint8) for p in table["piece"].to_pylist()], length)
        spans = [(k, s + i, s + j) for k, (s, own) in enumerate(zip(starts, found, strict=True))
                 for i, j in merge_spans(np.flatnonzero(own), np.flatnonzero(own) + length)]
        give_back()
        return pa.table({"identity": pa.array([names[k] for k, _, _ in spans], pa.string()),
                         "start": pa.array([i for _, i, _ in spans], pa.int64()), "end": pa.array([j for _, _, j in spans], pa.int64())})

    # One row of each distinct text is enough.
    one_each = rows.select(_identity(F.col("text")).alias("identity"), "text").join(sized(where.select("identity").distinct()), "identity", "left_semi")
    pieces = (one_each.dropDuplicates(["identity"]).join(where, "identity").select("task", "identity", "text", "anchors")
              .mapInArrow(cut, "task struct<of: long, i: int, j: int>, identity string, start long, piece binary"))
    spans = pieces.groupBy("task").applyInArrow(search, "identity string, start long, end long")
    whole = distinct.where("copies > 1").select("identity", F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))
    return materialize(spans.unionAll(whole).groupBy("identity").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def _cutter(with_text: bool) -> Callable[[Column, Column], Column]:
    """A function of a text column and its spans: what ``remove_repeated`` returns."""
    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string, text: string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        data, offsets = utf8(texts)
        for k in range(len(texts)):
            own, n_spans = data[offsets[k] : offsets[k + 1]], 0
            size = len(own)
            if spans[k].is_valid:
                ranges = spans[k].values
                merged = merge_spans(ranges.field("start").to_numpy(), ranges.field("end").to_numpy())
                stay = np.ones(size, bool)
                for i, j in merged:
                    stay[i:j] = False
                own, n_spans = own[stay], len(merged)
            out.append((size, size - len(own), n_spans, hashlib.sha256(own).hexdigest(), own.tobytes().decode(errors="ignore") if with_text else None))
        columns = zip(*out, strict=True) if out else [[]] * 5
        types = [pa.int64()] * 3 + [pa.string()] * 2
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    return cut


def remove_repeated(docs: DataFrame, length: int = 200, text_col: str = "text", with_text: bool = False) -> DataFrame:
    """One row per input row: ``row``, with all its columns, and ``result``: n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 (hash of the remaining
    bytes) and, if asked for, the remaining text.

    Strings are judged on the input, not on what is left, and never cross
    documents. A null text is empty. Of exact copies of at least ``length`` bytes
    nothing remains. Bytes are removed, not characters; of a character cut in two,
    ``text`` has nothing.
    """
    spans = repeated_spans(docs, length, text_col).withColumnRenamed("identity", "_identity")
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("_text"), _identity(F.col(text_col)).alias("_identity"))
    return rows.join(sized(spans), "_identity", "left").select("row", _cutter(with_text)(F.col("_text"), F.col("spans")).alias("result"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that recur."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated(docs).select("row.doc_id", "result.n_bytes", "result.n_removed", "result.n_spans", "result.kept_sha256")
