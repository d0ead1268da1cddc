"""Near-duplicate vectors by product quantisation.

Vectors are scaled to length 1. An index is fitted on a bounded sample: the
centres of coarse lists, and codebooks for the parts of what a vector leaves over
from its list's centre. Every vector is stored in its nearest list as a short
code, and searches the nearest lists. There its cosine with each stored vector is
first estimated by table lookup. The length of a vector's coding error bounds how
far the estimate can be off, so only pairs that can reach the threshold are
computed exactly, and none of a searched list is missed.

Two vectors are found if either searches the other's list; this is counted once.
Large lists are split into blocks, each compared in a task of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.components import roots
from geomarts.llm.sampling import about
from geomarts.operators.graph import connected_components
from geomarts.session import materialize

BLOCK = 4096


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def _kmeans(x: np.ndarray, k: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    centres = x[np.random.default_rng(seed).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        own = _nearest(x, centres)
        n = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, column, len(centres)) for column in x.T], axis=1)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


@dataclass
class Index:
    centres: np.ndarray  # list, dimension
    codebooks: list[np.ndarray]  # for each part of the dimensions: code, dimension
    parts: list[slice]
    probes: int

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest lists of each vector, its code, and the length of its coding error."""
        near = np.argsort((self.centres**2).sum(axis=1) - 2 * x @ self.centres.T, axis=1, kind="stable")[:, : self.probes]
        left = x - self.centres[near[:, 0]]
        codes = np.stack([_nearest(left[:, p], book) for p, book in zip(self.parts, self.codebooks, strict=True)], axis=1)
        for k, (p, book) in enumerate(zip(self.parts, self.codebooks, strict=True)):
            left[:, p] -= book[codes[:, k]]
        return near, codes.astype(np.uint8), np.linalg.norm(left, axis=1)

    def estimate(self, queries: np.ndarray, own_list: int, codes: np.ndarray) -> np.ndarray:
        """Cosines of queries with coded vectors of one list."""
        total = np.repeat((queries @ self.centres[own_list])[:, None], len(codes), axis=1)
        for k, (p, book) in enumerate(zip(self.parts, self.codebooks, strict=True)):
            total += (queries[:, p] @ book.T)[:, codes[:, k]]
        return total


def fit_index(sample: np.ndarray, rows: int, list_size: int = 1000, max_lists: int = 4096, probes: int = 8, parts: int = 16, codes: int = 64) -> Index:
    """An index for ``rows`` vectors, fitted on a sample of unit vectors."""
    centres = _kmeans(sample, min(max_lists, max(1, rows // list_size), max(1, len(sample) // 8)))
    left = sample - centres[_nearest(sample, centres)]
    cuts = np.linspace(0, sample.shape[1], min(parts, sample.shape[1]) + 1).astype(int)
    slices = [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
    return Index(centres, [_kmeans(left[:, p], codes) for p in slices], slices, min(probes, len(centres)))


def _unit(column: pa.Array) -> np.ndarray:
    """Unit vectors of a list column whose rows are equally long."""
    x = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # else squares of extreme values overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def link_vectors(vectors: DataFrame, threshold: float = 0.9, sample_rows: int = 20_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per input row: id, n_links, component_id, kept.

    ``n_links`` counts the other rows whose cosine, in double precision, is at
    least ``threshold``; ``component_id`` is the smallest id reachable over such
    links. Vectors that are null, empty, zero, or hold nulls or non-finite numbers
    link with nothing, nor do vectors of another length than the most common one.
    Equal vectors are compared once and counted with their number. Rows with a
    null id are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("id is not null")
    usable = F.coalesce(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    length = rows.where(usable).groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    good = usable & (F.size("v") == (length["n"] if length else 0))
    distinct = materialize(rows.where(good).groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("copies")))

    total = distinct.count()
    lone = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if total == 0:
        return lone.select(F.col("id").alias(id_col), "n_links", "component_id", F.lit(True).alias("kept"))
    index = fit_index(_unit(about(distinct.select("v"), sample_rows, "v").orderBy(F.xxhash64("v")).toArrow()["v"].combine_chunks()), total)
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def place(batches):
        for batch in batches:
            near, codes, error = shared.value.encode(_unit(batch.column("v")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near.astype(np.int32)), pa.list_(pa.int32())),
                                              pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                                             [*batch.schema.names, "near", "code", "error"])

    coded = materialize(distinct.mapInArrow(place, "v array<double>, rep long, copies long, near array<int>, code binary, error double"))
    stored = coded.withColumn("list", F.col("near")[0])
    asking = coded.withColumn("list", F.explode("near"))

    def blocks(x: DataFrame, name: str) -> DataFrame:
        # One row for each list.
        return x.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    sizes = F.broadcast(blocks(stored, "stored_blocks").join(blocks(asking, "asking_blocks"), "list"))

    def dealt(x: DataFrame, asks: bool) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        own, other = ("asking", "stored") if asks else ("stored", "asking")
        return x.join(sizes, "list").select(
            "list", "rep", "copies", "v", "near", "code", "error", F.lit(asks).alias("asks"),
            F.pmod(F.xxhash64("rep"), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"))

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        q, s = (table.filter(pa.array(m)).combine_chunks() for m in (asks, ~asks))
        found = {"id": [], "links": [], "root": []}
        if len(q) and len(s):
            index, own_list = shared.value, table["list"][0].as_py()
            vq, vs = (_unit(t["v"].combine_chunks() if isinstance(t["v"], pa.ChunkedArray) else t["v"]) for t in (q, s))
            idq, ids, nq, ns = (t[c].to_numpy() for c in ("rep", "copies") for t in (q, s))
            codes = np.frombuffer(b"".join(s["code"].to_pylist()), np.uint8).reshape(len(s), -1)
            error = s["error"].to_numpy()
            home = np.array([n[0] for n in q["near"].to_pylist()])
            searched = np.zeros((len(s), len(index.centres)), bool)
            near = np.array(s["near"].to_pylist())
            searched[np.arange(len(s))[:, None], near] = True
            links_q, links_s, pairs = np.zeros(len(q), np.int64), np.zeros(len(s), np.int64), []
            for at in range(0, len(q), 512):
                part = slice(at, at + 512)
                i, j = np.nonzero(index.estimate(vq[part], own_list, codes) + error >= threshold - 1e-9)
                i += at
                for c in range(0, len(i), 1 << 18):
                    a, b = i[c : c + (1 << 18)], j[c : c + (1 << 18)]
                    ok = (np.einsum("ij,ij->i", vq[a], vs[b]) >= threshold) & (idq[a] != ids[b])
                    a, b = a[ok], b[ok]
                    links_q += np.bincount(a, ns[b], len(q)).astype(np.int64)
                    # The stored vector counts the link itself if it searches the other's list.
                    unseen = ~searched[b, home[a]]
                    links_s += np.bincount(b[unseen], nq[a[unseen]], len(s)).astype(np.int64)
                    pairs.append(np.stack([a, b]))
            a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
            every, place_ = np.unique(np.concatenate([idq, ids]), return_inverse=True)
            root = roots(len(every), place_[: len(q)][a], place_[len(q) :][b])
            links = np.bincount(place_, np.concatenate([links_q, links_s]), len(every)).astype(np.int64)
            linked = np.flatnonzero((links > 0) | (root != np.arange(len(every))) | np.isin(np.arange(len(every)), root[root != np.arange(len(every))]))
            found = {"id": every[linked], "links": links[linked], "root": every[root[linked]]}
        return pa.table({k: pa.array(v, pa.int64()) for k, v in found.items()})

    both = dealt(stored, False).unionByName(dealt(asking, True))
    links = materialize(both.groupBy("list", "stored_block", "asking_block").applyInArrow(compare, "id long, links long, root long"))
    counts = links.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links"))
    edges = links.where("id != root").select(F.col("id").alias("src"), F.col("root").alias("dst")).distinct()
    components = connected_components(edges.unionAll(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    by_vector = (distinct.join(counts, "rep", "left").join(components.withColumnRenamed("node", "rep"), "rep", "left")
                 .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "rep").alias("component_id")))
    keyed = rows.select("id", F.when(good, F.col("v")).alias("v"))
    return keyed.join(by_vector, "v", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"), (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
