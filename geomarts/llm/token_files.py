"""Token-id files: a corpus as one long sequence of ids, packed with Simple-8b.

A dataset is a folder of Parquet files, which any Spark storage can hold and
whose commit leaves no partial files if an executor is lost. Each row packs the
ids of consecutive documents:

``part, first``      which file part, and how many ids of the part come before
``doc_ids, lengths`` the documents in the row, with their numbers of ids
``words, used, escaped`` the packed ids, see ``simple8b``
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.llm import simple8b
from geomarts.llm.text import row_ranges, utf8
from geomarts.llm.wordwise import WordwiseEncoder
from geomarts.session import run_folder

END_ID = 2
_ROW_BYTES, _WORDS_AT_ONCE = 2 << 20, 100
_FIELDS = "part int, first long, doc_ids array<long>, lengths array<int>, words binary, used binary, escaped array<long>"
_ENCODERS: dict[int, WordwiseEncoder] = {}


def _encoder(tokenizer_json: str) -> WordwiseEncoder:
    """The tokenizer of this worker process; made once."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        # A token of a byte-level vocabulary has one character for each byte.
        token_bytes = np.array([len(tokenizer.id_to_token(i) or "") for i in range(max(tokenizer.get_vocab().values()) + 1)])

        def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            # Words are tokenized many at a time. A text's first word lacks the space that keeps it apart.
            groups, run = [], []
            for word in words:
                if run and (word[:1] != " " or len(run) == _WORDS_AT_ONCE):
                    groups.append("".join(run))
                    run = []
                run.append(word)
            groups.append("".join(run))
            ids = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(groups, add_special_tokens=False)]
            ids = np.concatenate(ids)
            ends = np.cumsum([len(w.encode()) for w in words])
            return ids, np.diff(np.searchsorted(np.cumsum(token_bytes[ids]), ends, side="right"), prepend=0)

        _ENCODERS[key] = WordwiseEncoder(encode)
    return _ENCODERS[key]


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all texts to the folder ``path``, in ascending id order.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. Every
    document ends with ``end_id``; a null or empty text has only that. Rows with
    a null id come first, and rows that share an id follow each other.
    """
    blob = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = _encoder(blob.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            _, offsets = utf8(batch.column("text"))
            for a, b in row_ranges(offsets, _ROW_BYTES):
                ids, starts = encoder.ids(encoder.words([t or "" for t in batch.column("text")[a:b].to_pylist()]))
                ids = np.insert(ids, starts[1:], end_id)
                words, used, escaped = simple8b.pack(ids)
                yield pa.record_batch({
                    "part": pa.array([part], pa.int32()), "first": pa.array([first], pa.int64()),
                    "doc_ids": pa.array([batch.column("id")[a:b].to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([np.diff(starts) + 1], pa.list_(pa.int32())),
                    "words": pa.array([words.astype("<u8").tobytes()], pa.binary()),
                    "used": pa.array([used.astype(np.uint8).tobytes()], pa.binary()),
                    "escaped": pa.array([escaped.astype(np.int64)], pa.list_(pa.int64())),
                })
                first += len(ids)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, _FIELDS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a token-id dataset: doc_id, start, n_tokens, ids_crc32, ids.

    ``start`` counts the ids of all documents before this one. ``ids_crc32`` is
    the CRC of the ids as little-endian unsigned 32-bit integers, which ``ids``
    holds as binary, unless ``with_ids`` is false.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ids = simple8b.unpack(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["used"], np.uint8).astype(np.int64),
                                      np.array(row["escaped"], np.uint64), int(lengths.sum())).astype("<u4")
                ends = np.cumsum(lengths)
                texts = [ids[e - n : e].tobytes() for n, e in zip(lengths, ends)]
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "within": pa.array(row["first"] + ends - lengths, pa.int64()),
                    "n_tokens": pa.array(lengths, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(t) for t in texts], pa.int64()),
                    "ids": pa.array(texts if with_ids else [None] * len(texts), pa.binary()),
                })

    rows = spark.read.schema(_FIELDS).parquet(path)
    # One row for each file part.
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    parts = rows.groupBy("part").agg(F.sum(size).alias("n"))
    before = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    found = rows.mapInArrow(decode, "doc_id long, part int, within long, n_tokens long, ids_crc32 long, ids binary")
    return found.join(before, "part").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", "ids")


def token_file_index(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token-id files, read them back, and return where
    each document starts, its number of ids and their checksum."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        tokenizer_json = f.read()
    path = run_folder(spark, "token_files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_json)
    return read_token_files(spark, path, with_ids=False).drop("ids")
