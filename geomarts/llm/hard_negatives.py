"""Hard negatives: for an anchor and its positives, the best-matching rows of other
labels that match no better than the positive.

Scores are inner products of integer vectors, searched exactly. Rows are dealt into
slabs, and every anchor visits every slab. There the rows lie in buckets of about
equally long vectors. A bucket whose longest vector can't reach the score that an
anchor still needs is skipped. In the others, each coordinate has a sorted list of the
values of the scaled vectors. The score needed limits which values can match in the
anchor's focus coordinates, its largest ones, and only rows within all of these
ranges are computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.session import materialize

SLAB_ROWS, BUCKET_ROWS, FOCUS = 8192, 2048, 3
_MOST = 2**62


class Bucket:
    """Rows whose vectors are about equally long, with a sorted list for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors**2).sum(axis=1))
        self.longest = lengths.max()
        scaled = vectors / np.maximum(lengths, 1)[:, None]  # integer vectors are null or at least 1 long
        self._order = np.argsort(scaled, axis=0, kind="stable")
        self._values = np.take_along_axis(scaled, self._order, axis=0)

    def candidates(self, anchor: np.ndarray, length: float, needed: int) -> np.ndarray | None:
        """Rows that can reach the score needed; None stands for all of them."""
        if needed <= 0:
            return None
        angle = needed / (length * self.longest) if length and self.longest else math.inf
        if angle > 1 + 1e-9:
            return np.zeros(0, np.int64)
        apart = math.acos(min(angle, 1.0))  # the widest angle between the anchor and a match
        inside = None
        for at in np.argsort(-np.abs(anchor))[:FOCUS].tolist():
            own = math.acos(max(-1.0, min(1.0, anchor[at] / length)))
            low, high = math.cos(min(math.pi, own + apart)) - 1e-9, math.cos(max(0.0, own - apart)) + 1e-9
            a, b = np.searchsorted(self._values[:, at], [low, high])
            found = np.zeros(len(self.ids), bool)
            found[self._order[a:b, at]] = True
            inside = found if inside is None else inside & found
        return None if inside is None or inside.sum() * 2 > len(inside) else np.flatnonzero(inside)

    def scores(self, anchor: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
        return (self.vectors if rows is None else self.vectors[rows]) @ anchor


def _vectors(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


class Best:
    """The ``k`` best rows of one search so far: highest score, then smallest id."""

    def __init__(self, k: int, floor: int, cap: int):
        self.k, self.floor, self.cap = k, floor, cap
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def needed(self) -> int:
        return max(self.floor, int(self.scores[-1])) if len(self.scores) == self.k else self.floor

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.needed()) & (scores <= self.cap)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits].astype(np.int64)]), np.concatenate([self.ids, ids[fits]])
            best = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[best], ids[best]


def _search(buckets: list[Bucket], anchor_id: int, label: int, vector: np.ndarray, same_label: bool, searches: list[Best]) -> None:
    """Look for an anchor's matches in all buckets, longest vectors first."""
    length = math.sqrt((vector**2).sum())
    for bucket in buckets:
        rows = bucket.candidates(vector, length, min(s.needed() for s in searches))
        if rows is not None and not len(rows):
            continue
        ids, labels = (bucket.ids, bucket.labels) if rows is None else (bucket.ids[rows], bucket.labels[rows])
        allowed = (labels == label) & (ids != anchor_id) if same_label else labels != label
        scores = bucket.scores(vector, rows)[allowed]
        for search in searches:
            search.add(scores, ids[allowed])


def _buckets(rows: list[pa.RecordBatch]) -> list[Bucket]:
    """The rows of a slab in buckets, longest vectors first."""
    slab = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
    ids, labels, vectors = slab.column("id").to_numpy(), slab.column("label").to_numpy(), _vectors(slab.column("v"))
    order = np.argsort(-(vectors**2).sum(axis=1), kind="stable")
    return [Bucket(ids[part], labels[part], vectors[part]) for part in np.split(order, range(BUCKET_ROWS, len(order), BUCKET_ROWS))]


def _search_slabs(batches: Iterator[pa.RecordBatch], k: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """Batches hold the rows of a slab, then the anchors, then those of the next slab."""
    now, rows, buckets = None, [], []
    for batch in batches:
        kind = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("size", "slab", "asks")], axis=1)
        cuts = [0, *(np.flatnonzero((kind[1:] != kind[:-1]).any(axis=1)) + 1).tolist(), len(kind)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            part, (*slab, asks) = batch.slice(a, b - a), kind[a].tolist()
            if slab != now:
                now, rows, buckets = slab, [], []
            if not asks:
                rows.append(part.select(["id", "label", "v"]))
                continue
            if rows:
                buckets, rows = _buckets(rows), []
            yield _search_buckets(buckets, part, k, same_label)


def _search_buckets(buckets: list[Bucket], anchors: pa.RecordBatch, k: int, same_label: bool) -> pa.RecordBatch:
    found: list[tuple[int, int, int, int]] = []
    for anchor, vector in zip(anchors.select(["id", "label", "limits"]).to_pylist(), _vectors(anchors.column("v")), strict=True):
        searches = [Best(k, x["low"], x["high"]) for x in anchor["limits"]]
        _search(buckets, anchor["id"], anchor["label"], vector, same_label, searches)
        found += [(anchor["id"], n, i, s) for n, best in enumerate(searches) for i, s in zip(best.ids.tolist(), best.scores.tolist(), strict=True)]
    columns = np.array(found, np.int64).reshape(-1, 4).T
    return pa.record_batch(dict(zip(("anchor_id", "search", "id", "score"), map(pa.array, columns), strict=True)))


def _best(rows: DataFrame, slabs: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each anchor and each of its ``limits`` (lowest and highest score), the best
    ``k`` rows: anchor_id, search (which limits, from 0), rank, id, score."""
    stored = rows.join(slabs, "size").select("size", F.pmod(F.xxhash64("id"), "slabs").alias("slab"), F.lit(False).alias("asks"), "id", "label", "v")
    asking = anchors.join(slabs, "size").select(
        "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slabs") - 1)).alias("slab"), F.lit(True).alias("asks"), "id", "label", "v", "limits")
    dealt = stored.unionByName(asking, allowMissingColumns=True).repartition("size", "slab").sortWithinPartitions("size", "slab", "asks")
    found = dealt.mapInArrow(lambda batches: _search_slabs(batches, k, same_label), "anchor_id long, search long, id long, score long")
    order = Window.partitionBy("anchor_id", "search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100,
         scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives of the anchors, the rows for which ``is_anchor`` holds.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Scores are inner products of the vectors' components times
    ``scale``, rounded down. An anchor's positives are its best other rows of the same
    label. The negatives of each are the best rows of other labels that score from
    ``low_percent`` to ``high_percent`` of it. Ties go to the smaller id.

    Rows take no part if their id, label or vector is null, or a component is null or
    not finite. Of rows that share an id, the one with the smallest label, then the
    smallest vector, counts. Vectors of different lengths are not compared. Scores are
    exact below 2**53.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    one = rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))).alias("row"))
    rows = materialize(one.select("id", "row.*", F.size("row.v").alias("size")))
    # One row for each length of vector.
    slabs = F.broadcast(rows.groupBy("size").agg(F.ceil(F.count("*") / SLAB_ROWS).alias("slabs")))

    def limits(low: Column, high: Column) -> Column:
        return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))

    anchors = rows.where("asks").drop("asks")
    every = F.array(limits(F.lit(-_MOST), F.lit(_MOST)))
    found = _best(rows, slabs, anchors.withColumn("limits", every), positives, same_label=True)
    # No score lies between two shares of a negative one.
    near = materialize(found.where("score >= 0").select("anchor_id", (F.col("rank") - 1).alias("search"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    score = F.col("positive_score")
    allowed = limits(F.ceil(score * low_percent / 100), F.floor(score * high_percent / 100))
    by_anchor = near.groupBy(F.col("anchor_id").alias("id")).agg(F.transform(F.array_sort(F.collect_list(F.struct("search", allowed.alias("x")))), lambda s: s["x"]).alias("limits"))
    hard = _best(rows, slabs, anchors.join(by_anchor, "id"), negatives, same_label=False)
    return hard.join(near, ["anchor_id", "search"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
