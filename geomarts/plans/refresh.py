"""Daily refresh: rebuild and write the user, zone and recommendation marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.plans import marts
from geomarts.sources.cities import load_cities, read_cities
from geomarts.sources.events import flatten_events, scan_events
from geomarts.sources.sinks import write_mart, write_mart_single_file

MART_NAMES = ("user_mart", "zone_mart", "recommendation_mart")


def refresh_marts(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    out_dir: str,
    start=None,
    end=None,
    processed_at: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild all three marts and replace their Parquet folders under ``out_dir``.

    User and zone marts cover events dated in [start, end]; recommendations
    always cover all history. Each folder is replaced whole by Spark's
    overwrite commit, so a rerun after a stop leaves the same folders.
    Returns one row per mart with the number of rows written.
    """
    flat = flatten_events(scan_events(spark, events_path))
    zones = load_cities(read_cities(spark, cities_path))
    processed_at = processed_at or dt.datetime.now()
    built = {
        "user_mart": (marts.user_mart(flat, zones, start, end), True),
        "zone_mart": (marts.zone_mart(flat, zones, start, end), True),
        "recommendation_mart": (marts.friend_recommendations(flat, zones, processed_at=processed_at), False),
    }
    counts = []
    for name in MART_NAMES:
        df, single = built[name]
        path = f"{out_dir.rstrip('/')}/{name}"
        (write_mart_single_file if single else write_mart)(df, path)
        # Count from the committed files: Parquet footers, no recomputation.
        counts.append((name, spark.read.parquet(path).count()))
    schema = T.StructType([T.StructField("mart", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


def mart_row_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Row counts of the mart folders currently under ``out_dir``."""
    parts = [
        spark.read.parquet(f"{out_dir.rstrip('/')}/{n}").select(F.lit(n).alias("mart"))
        for n in MART_NAMES
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("mart").agg(F.count(F.lit(1)).alias("rows"))
