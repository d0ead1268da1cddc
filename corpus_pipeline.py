"""From raw documents to token ids: the corpus pipeline.

Each stage takes all documents that the one before it kept, and its result is
written before the next begins, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm import bpe, decontamination, language, repeated_passages, similar_texts
from geomarts.session import materialize, run_folder

#: Row keys sent to all tasks at most: 32 MB.
MOST_KEYS = 4_000_000


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null, or without letters."""
    profiles = language.learn_profiles(docs.where(~language.held_out()))
    if not profiles:  # no labelled text to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    find = language.language_of(profiles)
    return docs.where(find(F.col("text"))["lang_pred"] != language.UNKNOWN)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of rows that share 80 % of their five-word shingles, directly or over others,
    keep the one with the smallest id, or any if none has an id."""
    folder = run_folder(spark, "rows_with_keys")
    # Ids can be null or shared by different texts, so each row gets a key of its
    # own. It is written, as it could differ if it were computed again.
    rows = docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row"))
    rows.write.option("compression", "zstd").parquet(folder)
    keyed = spark.read.parquet(folder)
    groups = similar_texts.similar_groups(keyed.select("row_key", "row.text"), width=5, percent=80, id_col="row_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = groups.join(keyed.select("row_key", "row.doc_id"), "row_key").groupBy("component_id").agg(first.alias("row_key")).select("row_key")
    # Few rows go, so whole texts are only shuffled if even the keys of those are too many to send.
    gone = materialize(keyed.select("row_key").join(kept, "row_key", "left_anti"))
    return keyed.join(similar_texts.sized(gone, MOST_KEYS), "row_key", "left_anti").select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that recur anywhere; drop documents of which
    nothing is left."""
    cut = repeated_passages.remove_repeated(docs, with_text=True).where("result.n_removed = 0 or trim(result.text) <> ''")
    changed = {"text": F.when(F.col("result.n_removed") > 0, F.col("result.text")).otherwise(F.col("row.text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("result.n_removed") > 0, F.length("result.text").cast("long")).otherwise(F.col("row.n_chars"))
    return cut.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold half or more of a benchmark item."""
    for items in decontamination.item_blocks(spark.read.parquet(f"{sf_dir}/benchmark.parquet")):
        docs = docs.where(F.size(decontamination.leaks_in(items)(F.col("text"))) == 0)
    return docs


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left: ids as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs, bpe.read_rank_file()).select("doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256")


STAGES = [
    ("language", known_language),
    ("similar texts", one_of_similar),
    ("repeated passages", without_repeated_passages),
    ("benchmark leaks", without_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
