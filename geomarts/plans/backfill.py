"""Resumable backfill of daily user and zone mart snapshots.

Each (mart, day) snapshot is written to a hidden staging folder and then
moved into ``<out>/<mart>/snapshot_date=<day>`` with one directory rename,
so a reader sees either the whole snapshot or none of it. A restarted run
skips every snapshot already in place and rebuilds the rest.

Snapshots of neighbouring days hardly differ, so what they share is computed once for
up to ``DAYS_AT_ONCE`` days: the stays within all hours that get no events on those days,
and the activity of each user and week.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import activity, trajectory
from geomarts.plans import marts
from geomarts.session import materialize
from geomarts.sources.cities import load_cities, read_cities
from geomarts.sources.events import flatten_events, scan_events

SNAPSHOT_MARTS = ("user_mart", "zone_mart")
#: Days whose snapshots share one pass over the log.
DAYS_AT_ONCE = 7


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Move a completed staging folder into place with one rename."""
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {staged} to {final}")


def user_marts(flat: DataFrame, zones: DataFrame, first_day: dt.date, last_day: dt.date, min_home_days: int = 27) -> Callable[[dt.date], DataFrame]:
    """The user mart as of any day from ``first_day`` to ``last_day``."""
    rows = trajectory.located_messages(flat, zones, None, last_day)
    hour = ["user_id", "chunk"]
    late = materialize(rows.where(F.col("date") > F.lit(first_day)).select(*hour).distinct())
    settled = materialize(trajectory.stay_pieces(trajectory.reduce_points(rows.join(late, hour, "left_anti"))))
    still_open = materialize(rows.join(late, hour, "left_semi"))

    def as_of(day: dt.date) -> DataFrame:
        known = trajectory.reduce_points(still_open.where(F.col("date") <= F.lit(day)))
        stays = trajectory.joined_stays(settled.unionByName(materialize(trajectory.stay_pieces(known))))
        return trajectory.user_profile(stays, min_home_days).select(*marts.USER_MART_COLUMNS)

    return as_of


def zone_marts(flat: DataFrame, zones: DataFrame, first_day: dt.date, last_day: dt.date) -> Callable[[dt.date], DataFrame]:
    """The zone mart as of any day from ``first_day`` to ``last_day``."""
    rows = activity.zoned_activity(flat, zones, None, last_day).withColumn("known", F.greatest("date", F.lit(first_day)))
    groups = activity.actor_buckets(rows, "known")
    return lambda day: activity.zone_mart_from_groups(groups.where(F.col("known") <= F.lit(day)))


def daily_snapshot_backfill(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    out_dir: str,
    first_day: dt.date,
    last_day: dt.date,
) -> DataFrame:
    """Write user and zone mart snapshots for each day in [first_day, last_day].

    The snapshot for day d covers the log from its earliest date to d.
    Returns one row per (snapshot_date, mart) with the snapshot's row count.
    """
    out = out_dir.rstrip("/")
    flat = flatten_events(scan_events(spark, events_path))
    zones = load_cities(read_cities(spark, cities_path))
    run = uuid.uuid4().hex
    days = [first_day + dt.timedelta(days=n) for n in range((last_day - first_day).days + 1)]
    for mart, built in zip(SNAPSHOT_MARTS, (user_marts, zone_marts), strict=True):
        final = {day: f"{out}/{mart}/snapshot_date={day.isoformat()}" for day in days}
        for some in batched([day for day in days if not path_exists(spark, final[day])], DAYS_AT_ONCE):
            as_of = built(flat, zones, some[0], some[-1])
            for day in some:
                staged = f"{out}/_staging/{run}/{mart}/{day.isoformat()}"
                as_of(day).write.mode("errorifexists").parquet(staged)
                publish(spark, staged, final[day])
    return snapshot_counts(spark, out, first_day, last_day)


def snapshot_counts(spark: SparkSession, out_dir: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Row counts per (snapshot_date, mart) over the published snapshots."""
    parts = []
    for mart in SNAPSHOT_MARTS:
        df = (
            spark.read.option("basePath", f"{out_dir}/{mart}")
            .parquet(f"{out_dir}/{mart}/snapshot_date=*")
            .where(F.col("snapshot_date").between(F.lit(first_day), F.lit(last_day)))
            .groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("snapshot_date").cast("date").alias("snapshot_date"), F.lit(mart).alias("mart"), "rows")
        )
        parts.append(df)
    return parts[0].unionByName(parts[1])
