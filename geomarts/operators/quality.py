"""Data-quality checks on the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.events import content_hash
from geomarts.functions.time import event_time
from geomarts.sources.events import flatten_events


def event_quality_report(events: DataFrame) -> DataFrame:
    """Per date: rows, repeated rows, missing coordinates and times, late rows,
    kind mismatches and points at (0, 0).

    Identical rows are recognised by a SHA-256 of the row's JSON text (which
    names every non-NULL field, so NULLs in different places never collide);
    only that key, the date and a few flags are shuffled, never message
    bodies. Every per-date count is then a weighted sum over distinct rows.
    """
    key = content_hash("event", "event_type", "lat", "lon", "date")
    flat = flatten_events(events.withColumn("__key", key), keep=("__key",))
    t = event_time()
    flags = {
        "unlocated": F.col("lat").isNull() | F.col("lon").isNull(),
        "half_located": F.col("lat").isNull() != F.col("lon").isNull(),
        "no_time": F.col("datetime").isNull() & F.col("message_ts").isNull(),
        "no_actor": F.col("actor").isNull() & F.col("registration_user").isNull(),
        "late": t.isNotNull() & (F.to_date(t) != F.col("date")),
        "kind_mismatch": F.col("kind").isNull()
        | (F.col("event_type").isNotNull() & (F.col("event_type") != F.col("kind"))),
        "null_island": (F.col("lat") == 0) & (F.col("lon") == 0),
    }
    distinct_rows = flat.select(
        "date", "__key", *[F.coalesce(c, F.lit(False)).cast("int").alias(k) for k, c in flags.items()]
    ).groupBy("date", "__key").agg(
        F.count(F.lit(1)).alias("n"), *[F.max(k).alias(k) for k in flags]
    )

    return distinct_rows.groupBy("date").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.col("n") - 1).cast("long").alias("repeated"),
        *[F.sum(F.col(k) * F.col("n")).cast("long").alias(k) for k in flags],
    )


def late_event_audit(flat: DataFrame) -> DataFrame:
    """Rows filed under a date other than their event's UTC date."""
    t = event_time()
    return flat.where(t.isNotNull() & (F.to_date(t) != F.col("date"))).select(
        "message_id", "actor", t.alias("event_time"), "date",
        F.datediff(F.col("date"), F.to_date(t)).alias("lag_days"),
    )
