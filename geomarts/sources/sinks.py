"""Mart writers. A mart is a Parquet snapshot replaced whole on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_mart(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``.

    Spark's overwrite clears the folder at job start and commits new files
    only when every task has succeeded, so readers never see a mix of old and
    new files; a failed run leaves no committed data and a rerun rebuilds it.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_mart_single_file(df: DataFrame, path: str) -> None:
    """As ``write_mart`` with one data file. ``repartition(1)`` (not
    ``coalesce(1)``) keeps the upstream stages parallel; only the final write
    runs as one task."""
    write_mart(df.repartition(1), path)
