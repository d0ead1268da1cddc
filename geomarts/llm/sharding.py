"""Cut a corpus into shards of bounded size with extendible hashing.

A document belongs to the shard whose bit prefix its hash starts with. All
shards start as one; only a shard over the byte limit is split, on one more
bit, until each fits. The directory of prefixes is computed from byte totals of
fine hash cells, so documents are never moved to decide the split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.session import materialize

#: Bits of the hash: 64 from the document id, then 64 from the row itself, so
#: that a third of all rows under one id can still be split.
HASH_BITS = 128


def _bits(column: str, depth) -> F.Column:
    return F.substring(F.col(column), F.lit(1), F.lit(depth))


def _cell_depths(cells: DataFrame, start: int, stop: int, max_bytes: int) -> DataFrame:
    """For each cell, the first depth at which its bucket fits, or null."""
    fits = []
    for depth in range(start, stop + 1):
        bucket = Window.partitionBy(_bits("cell", depth))
        cells = cells.withColumns({
            f"bytes_{depth}": F.sum("bytes").over(bucket),
            f"rows_{depth}": F.sum("rows").over(bucket),
        })
        # One row over the limit cannot be split: it is a shard of its own.
        fits.append(F.when((F.col(f"bytes_{depth}") <= max_bytes) | (F.col(f"rows_{depth}") == 1),
                           F.struct(F.lit(depth).alias("depth"),
                                    F.col(f"bytes_{depth}").alias("shard_bytes"),
                                    F.col(f"rows_{depth}").alias("shard_rows"))))
    return cells.select("cell", F.coalesce(*fits).alias("leaf"))


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_bytes, shard, depth, shard_rows, shard_bytes.

    ``shard`` is the bit prefix shared by the shard's hashes; it is empty if
    everything fits one shard. Null texts have no bytes. Rows with a null id,
    and repeated rows, are placed like any others; rows that share an id stay
    together unless their shard is still too large once the id's bits are used
    up. A single document above the limit gets a shard of its own. An empty
    table gives an empty result.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")

    def binary(hashed):
        return F.lpad(F.bin(hashed), 64, "0")

    rows = materialize(docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64(id_col).alias("by_id"),
        F.xxhash64(F.monotonically_increasing_id()).alias("by_row"),
    ))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    rows = rows.withColumn("bits", F.concat(binary(F.col("by_id")), binary(F.col("by_row"))))

    placed, start = [], 0
    stop = min(HASH_BITS, 2 + max(0, math.ceil(math.log2(max(1, total) / max_bytes))))
    while True:
        cells = rows.groupBy(_bits("bits", stop).alias("cell")).agg(
            F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        leaves = materialize(_cell_depths(cells, start, stop, max_bytes))
        with_leaf = rows.join(leaves, _bits("bits", stop) == F.col("cell")).drop("cell")
        placed.append(with_leaf.where("leaf is not null").select(
            F.col("id").alias(id_col), "n_bytes", F.substring("bits", F.lit(1), F.col("leaf.depth")).alias("shard"), "leaf.*"))
        if stop == HASH_BITS or leaves.where("leaf is null").isEmpty():
            break
        rows = with_leaf.where("leaf is null").drop("leaf")
        start, stop = stop + 1, min(HASH_BITS, stop + 12)
    out = placed[0]
    for part in placed[1:]:
        out = out.unionAll(part)
    return out


def documents_by_shard(spark: SparkSession, sf_dir: str, max_bytes: int = 64 << 20) -> DataFrame:
    """Shard of every document, for shards of at most 64 MiB of text."""
    return assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), max_bytes)
