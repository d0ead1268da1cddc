"""The event log: one nested Parquet fact table of messages, reactions,
subscriptions and registrations, optionally partitioned by ``date``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.functions.events import actor, event_kind

# Payload fields of ``event`` and their types, in log order.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("message_id", T.LongType()),
    ("message_from", T.LongType()),
    ("message_to", T.LongType()),
    ("message_channel_to", T.LongType()),
    ("message_ts", T.TimestampNTZType()),
    ("message_body", T.StringType()),
    ("reaction_from", T.LongType()),
    ("reaction_type", T.StringType()),
    ("subscription_user", T.LongType()),
    ("subscription_channel", T.LongType()),
    ("registration_user", T.LongType()),
    ("datetime", T.TimestampNTZType()),
]

EVENT_STRUCT = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Top-level columns of the log besides ``event``.
ROW_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_type", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("date", T.DateType()),
]

LOG_SCHEMA = T.StructType(
    [T.StructField("event", EVENT_STRUCT, True)]
    + [T.StructField(n, t, True) for n, t in ROW_FIELDS]
)

FLAT_COLUMNS = [n for n, _ in EVENT_FIELDS] + [n for n, _ in ROW_FIELDS] + ["actor", "kind"]


def scan_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the whole nested log with the schema stored in its Parquet footers."""
    return spark.read.parquet(path)


def _as_date(d: dt.date | str | None) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def date_range_filter(df: DataFrame, start=None, end=None) -> DataFrame:
    """Keep rows whose ``date`` lies in [start, end]; either bound may be open.

    On a ``date``-partitioned log this prunes partitions; on a flat file it is
    pushed to the Parquet reader as row-group statistics filters.
    """
    start, end = _as_date(start), _as_date(end)
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end))
    return df


def scan_event_range(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Read the nested log restricted to dates in [start, end] (inclusive)."""
    return date_range_filter(scan_events(spark, path), start, end)


def flatten_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lift the payload fields to columns and add ``actor`` and ``kind``.

    Fields are selected by name, so extra fields in the log are ignored and a
    missing field reads as NULL. Nested-field pruning lets Spark read only the
    struct members a downstream projection uses. ``keep`` names extra
    top-level columns to carry through unchanged.
    """
    have = set(events.schema["event"].dataType.names)
    cols = []
    for name, typ in EVENT_FIELDS:
        c = F.col(f"event.{name}") if name in have else F.lit(None)
        cols.append(c.cast(typ).alias(name))
    for name, typ in ROW_FIELDS:
        cols.append(F.col(name).cast(typ).alias(name))
    flat = events.select(*cols, *keep)
    return flat.withColumn("actor", actor()).withColumn("kind", event_kind())
