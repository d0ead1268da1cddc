"""Exact join of texts whose sets of word shingles are nearly the same.

The Jaccard distance is a metric, so a region around a pivot holds everything
near its members, if documents at its boundary are copied into it. Regions start
from rare shingles: two similar sets share one of the rarest few of either, so the
sets that have one in common, and whose sizes allow a link, meet in the region of
that shingle's pivot. Most documents share none and are in no region. A region is
cut again around several of its members, by the triangle inequality, until it is
small enough to compare all pairs in it exactly. One that is too large for a task
is dealt over several, such that every two members meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.components import roots
from geomarts.llm.memory import give_back
from geomarts.llm.shingles import mix, shingle_sets
from geomarts.llm.text import utf8
from geomarts.operators.graph import connected_components
from geomarts.session import materialize

#: Cells of the table that tells common shingles from rare ones; it has a fixed size.
_CELL_BITS, _CHUNK = 20, 1 << 14
_LEAF, _TASK_MEMBERS = 256, 2000
#: Cells of a set's outline.
_OUTLINE = 512


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def shingle_commonness(docs: DataFrame, width: int) -> np.ndarray:
    """For each cell of shingles, the logarithm of their number in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _CELL_BITS, np.int64)
        for batch in batches:
            for own in shingle_sets(*utf8(batch.column("text")), width):
                if len(own):
                    np.add.at(total, _cell(own), 1)
        if total.any():
            rows = total.reshape(-1, _CHUNK)
            yield pa.record_batch({"chunk": pa.array(range(len(rows)), pa.int32()), "n": pa.array([r.tobytes() for r in rows], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(_CHUNK, np.int64)
        for n in table["n"]:
            total += np.frombuffer(n.as_py(), np.int64)
        return pa.table({"chunk": table["chunk"][:1], "n": pa.array([total.tobytes()], pa.binary())})

    schema = "chunk int, n binary"
    total = np.zeros((1 << _CELL_BITS) // _CHUNK * _CHUNK, np.int64).reshape(-1, _CHUNK)
    for row in docs.select("text").mapInArrow(count, schema).groupBy("chunk").applyInArrow(add, schema).collect():
        total[row["chunk"]] = np.frombuffer(row["n"], np.int64)
    return np.log2(total.reshape(-1) + 1).astype(np.uint8)


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each set of ``a`` shares with each of ``b``."""
    owner = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in (*a, *b)])
    _, token, times = np.unique(np.concatenate([*a, *b]), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times[token] > 1)
    number = np.cumsum(times > 1) - 1
    token, owner = number[token[shared]], owner[shared]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    total = np.zeros((len(a), len(b)), np.float32)
    for first in range(0, int(token[-1]) + 1 if len(token) else 0, 8192):  # bounds the table's memory
        part = slice(*np.searchsorted(token, [first, first + 8192]))
        has = np.zeros((len(a) + len(b), 8192), np.float32)
        has[owner[part], token[part] - first] = 1
        total += has[: len(a)] @ has[len(a) :].T
    return total.astype(np.int64)


def outline(own: np.ndarray) -> bytes:
    """How many of a set's shingles fall in each cell, up to 255. Two sets differ
    by at least the sum of the differences of these numbers."""
    return np.minimum(np.bincount((own & np.uint64(_OUTLINE - 1)).astype(np.int64), minlength=_OUTLINE), 255).astype(np.uint8).tobytes()


def may_link(sizes: np.ndarray, outlines: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of a region can be similar to another, going by their outlines."""
    if len(sizes) > _LEAF:
        return np.ones(len(sizes), bool)
    apart = np.abs(outlines[:, None].astype(np.int16) - outlines).sum(axis=2, dtype=np.int64)
    possible = apart * (100 + percent) <= (sizes[:, None] + sizes) * (100 - percent)
    return possible.sum(axis=1) > 1  # each is like itself


def _by_region(table: pa.Table) -> Iterator[pa.Table]:
    table = table.sort_by("region")
    cuts = np.flatnonzero(np.diff(table["region"].to_numpy())) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(table)], strict=True):
        yield table.slice(a, b - a)


def link_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets with a Jaccard similarity of ``percent`` or more."""
    size = np.array([len(s) for s in sets], np.int64)
    found: list[np.ndarray] = []
    reach = 1 - percent / 100

    def pairs(a: np.ndarray, b: np.ndarray) -> None:
        common = _common([sets[i] for i in a], [sets[i] for i in b])
        i, j = np.nonzero(100 * common >= percent * (size[a][:, None] + size[b] - common))
        found.append(np.stack([a[i], b[j]])[:, a[i] < b[j]])

    def join(members: np.ndarray) -> None:
        if len(members) > _LEAF:
            pivots = members[:: len(members) // 16][:16]
            common = _common([sets[i] for i in members], [sets[i] for i in pivots])
            distance = 1 - common / (size[members][:, None] + size[pivots] - common)
            # If x is nearest to a pivot and y within reach of x, y is at most twice
            # the reach further from that pivot than from its own.
            inside = distance <= distance.min(axis=1, keepdims=True) + 2 * reach + 1e-9
            if inside.sum() < len(members) * 8:
                for region in np.unique(inside.T, axis=0):
                    if region.sum() < len(members):
                        join(members[region])
                    else:
                        compare(members)
                return
        compare(members)

    def compare(members: np.ndarray) -> None:
        blocks = [members[i : i + _LEAF] for i in range(0, len(members), _LEAF)]
        for i, a in enumerate(blocks):
            for b in blocks[i:]:
                pairs(a, b)
                if a is not b:
                    pairs(b, a)

    join(np.arange(len(sets)))
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return a, b


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_shingles, component_id.

    Two documents link if their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent``; ``component_id`` is the smallest id
    reachable over links. Words are what ASCII white space separates, with A-Z in
    lower case. Fewer words than ``width`` are one shingle. Null texts, and texts
    without words, have no shingle and link with nothing. Rows that share an id
    are one document to links; rows with a null id have a null component.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    context = docs.sparkSession.sparkContext
    common = context.broadcast(shingle_commonness(rows, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, checks, outlines, rarest = [], [], [], [], []
            for own in shingle_sets(*utf8(batch.column("text")), width):
                ranked = common.value[_cell(own)].astype(np.uint64) << np.uint64(56) | own & np.uint64((1 << 56) - 1)
                count = len(own) - -(-len(own) * percent // 100) + 1 if len(own) else 0
                rarest.append((np.partition(ranked, count - 1)[:count] if count else ranked).astype(np.int64))
                sizes.append(len(own))
                keys.append(int(mix(own).sum().astype(np.int64)))
                outlines.append(outline(own))
                checks.append(int(mix(own ^ np.uint64(0x5555)).sum().astype(np.int64)))
            yield pa.record_batch({"id": batch.column("id"), "size": pa.array(sizes, pa.int64()), "key": pa.array(keys, pa.int64()),
                                   "check": pa.array(checks, pa.int64()), "outline": pa.array(outlines, pa.binary()), "rarest": pa.array(rarest, pa.list_(pa.int64()))})
        give_back()

    described = materialize(rows.mapInArrow(describe, "id long, size long, key long, check long, outline binary, rarest array<long>"))
    # Equal sets are compared once, as one set.
    sets = described.where("size > 0 and id is not null")
    first = materialize(sets.groupBy("key", "check").agg(F.min("id").alias("rep")))

    having = sets.select(F.explode("rarest").alias("shingle"), "key", "size")
    shared = having.groupBy("shingle").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high").select("shingle")
    # Sizes of linked sets differ by the threshold at most, so they fall in one
    # class or in neighbouring ones; every set is also in the next class.
    size_class = F.floor(F.log("size") / -np.log(percent / 100) + 1e-9)
    classes = materialize(having.join(shared, "shingle").distinct().select(
        "shingle", "key", F.explode(F.array(size_class, size_class + 1)).alias("class")))
    pivots = classes.groupBy("shingle", "class").agg(F.min("key").alias("region"), F.max("key").alias("last")).where("region <> last")
    members = materialize(classes.join(pivots, ["shingle", "class"]).select("region", "key").distinct())

    # Small regions are pooled. A large one is dealt in blocks; each pair of blocks
    # is one task's work.
    blocks = members.groupBy("region").agg(F.ceil(F.count("*") * 2 / _TASK_MEMBERS).cast("int").alias("blocks"))
    pools = members.count() // (_TASK_MEMBERS // 4) + 1
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("region"), F.lit(pools)).cast("string")).otherwise(
        F.concat_ws(" ", "region", F.least("block", "other"), F.greatest("block", "other")))
    dealt = members.join(blocks, "region").select("region", "key", "blocks", block.alias("block"), other.alias("other")).select(task.alias("task"), "region", "key")

    def prune(table: pa.Table) -> pa.Table:
        kept = []
        for region in _by_region(table):
            cells = np.frombuffer(b"".join(region["outline"].to_pylist()), np.uint8).reshape(-1, _OUTLINE)
            kept.append(region.filter(pa.array(may_link(region["size"].to_numpy(), cells, percent))))
        return pa.concat_tables(kept).select(["task", "region", "key"])

    # Most documents with a rare shingle in common have little else. Their outlines
    # show it, so that only texts which may link are sent to their regions.
    outlines = described.join(sized(members.select("key").distinct()), "key").select("key", "size", "outline").dropDuplicates(["key"])
    likely = dealt.join(outlines, "key").groupBy("task").applyInArrow(prune, "task string, region long, key long")
    where = materialize(likely.join(first, "key").select("task", "region", "rep"))

    def link(table: pa.Table) -> pa.Table:
        src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for region in _by_region(table):
            ids = region["id"].to_numpy()
            own = list(shingle_sets(*utf8(region["text"].combine_chunks()), width))
            root = roots(len(ids), *link_sets(own, percent))
            linked = np.flatnonzero(root != np.arange(len(root)))
            src.append(ids[linked]), dst.append(ids[root[linked]])
        give_back()
        return pa.table({"src": np.concatenate(src), "dst": np.concatenate(dst)})

    texts = rows.join(sized(where), F.col("id") == F.col("rep")).select("task", "region", "id", "text")
    links = materialize(texts.groupBy("task").applyInArrow(link, "src long, dst long").where("src <> dst").distinct())
    components = connected_components(links.unionAll(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    groups = first.join(components, F.col("rep") == F.col("node"), "left").select("key", "check", F.coalesce("component_id", "rep").alias("component_id"))
    return described.select("id", "size", "key", "check").join(groups, ["key", "check"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def sized(small: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A written table of narrow rows, sent to all tasks if it is small enough."""
    return F.broadcast(small) if small.count() <= most_rows else small


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=4, percent=85)
