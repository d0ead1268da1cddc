"""Driving the feed through Structured Streaming with exactly-once results.

Each micro-batch is handled by ``foreachBatch``:

1. parse the raw records and classify rejects;
2. write the rejects to ``quarantine/batch_id=N``;
3. keep the smallest offset per payload within the batch, then drop
   payloads already kept by an earlier batch (anti-join on the payload hash
   against ``kept/batch_id<N``), so a redelivery never counts twice;
4. write the kept events to ``kept/batch_id=N``, partitioned by date;
5. hand the kept events to the job's own handler.

Every write replaces exactly the folders of batch N. The stream's checkpoint
replays an unfinished batch with the same records after a restart, so a
replay overwrites its own output instead of adding to it: no loss and no
double counting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.streaming.feed import FEED_SCHEMA, first_delivery, parse_feed, quarantine_rows

Handler = Callable[[DataFrame, int, "FeedStream"], None]


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream. ``path`` is a folder of Parquet feed files, or
    one such file (its folder is watched, filtered to that file name)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(file).isFile():
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


class FeedStream:
    """State folders and per-batch processing of one streaming job."""

    def __init__(self, spark: SparkSession, work_dir: str, handler: Handler | None = None):
        self.spark = spark
        self.work = work_dir.rstrip("/")
        self.handler = handler

    def table(self, name: str) -> str:
        return f"{self.work}/{name}"

    def batch_path(self, name: str, batch_id: int) -> str:
        return f"{self.work}/{name}/batch_id={batch_id}"

    def has_batch(self, name: str, batch_id: int) -> bool:
        """Whether a batch of a table was written completely."""
        return path_exists(self.spark, f"{self.batch_path(name, batch_id)}/_SUCCESS")

    def earlier(self, name: str, batch_id: int) -> DataFrame | None:
        """Rows written by batches before ``batch_id`` (None if there are none)."""
        df = read_table(self.spark, self.table(name))
        if df is None or "batch_id" not in df.columns:
            return None
        return df.where(F.col("batch_id") < batch_id)

    def write_batch(self, df: DataFrame, name: str, batch_id: int, partition_by: list[str] | None = None) -> DataFrame:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        path = self.batch_path(name, batch_id)
        w.parquet(path)
        # The schema is given because a batch may have no rows, and so no files.
        return self.spark.read.schema(df.schema).option("basePath", path).parquet(path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.write_batch(quarantine_rows(parsed), "quarantine", batch_id)
            fresh = first_delivery(parsed.where(F.col("reason").isNull()).drop("reason"))
            before = self.earlier("kept", batch_id)
            if before is not None:
                # The same payload has the same date, so other dates are not read.
                dates = [r.date for r in fresh.select("date").distinct().collect()]
                known = before.where(F.col("date").isin(dates)).select("payload_key")
                fresh = fresh.join(known, "payload_key", "left_anti")
            kept = self.write_batch(fresh, "kept", batch_id, partition_by=["date"])
            if self.handler is not None:
                self.handler(kept, batch_id, self)
        finally:
            parsed.unpersist()


def run_feed_stream(
    spark: SparkSession,
    feed: DataFrame,
    work_dir: str,
    handler: Handler | None = None,
) -> FeedStream:
    """Run the feed stream until all available records are processed.

    ``availableNow`` processes everything present and stops; a scheduler
    restarting the job resumes from the committed offsets in the checkpoint.
    """
    fs = FeedStream(spark, work_dir, handler)
    q = (
        feed.writeStream.foreachBatch(fs.process)
        .option("checkpointLocation", f"{fs.work}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return fs


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """All batches of a per-batch table, or None if nothing was written."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.option("basePath", path).parquet(path)
    except Exception as e:  # an empty stream writes no data files
        if "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
