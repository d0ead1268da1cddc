"""Session helpers: a session for local runs and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "geomarts") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # HotSpot does not JIT-compile methods over 8000 bytes of bytecode; past
        # that, Spark's interpreted-expression fallback is faster than a huge
        # whole-stage method (Spark's own advice for this setting on HotSpot).
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, a folder under the SQL warehouse is used and
    registered as the checkpoint folder, so ``checkpoint()`` works.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return str(base).rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_geomarts"
    spark.sparkContext.setCheckpointDir(f"{base}/checkpoints")
    return base


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used where one intermediate feeds two branches of a plan: it is computed
    once, the lineage is cut (a lost executor does not replay the scan), and
    both branches read the written copy.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/runs/{name}/{uuid.uuid4().hex}"
