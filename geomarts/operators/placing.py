"""A position for every event: its own, or where its actor last wrote from.

Most reactions and subscriptions carry no coordinates. They take those of their
actor's latest located message at or before them, however long ago it was.

An actor's rows are cut into time slices, since one account may send a large share of
the log. Inside a slice a window carries the last position forward. What a slice
starts with comes from a window over one summary row per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.time import event_time
from geomarts.operators.basic import located
from geomarts.operators.trajectory import time_slice
from geomarts.operators.zones import nearest_zone
from geomarts.sources.events import date_range_filter


def carry_positions(rows: DataFrame) -> DataFrame:
    """Add ``last``, the latest position (lat, lon, t) that the row's actor wrote from
    at or before its time t; NULL if there is none. Rows with the same time see each
    other; of several positions at one time the smaller lat, then lon, counts.

    ``rows`` has the columns actor, t, lat, lon and ``sent``: whether the row is a
    message, whose position counts. Rows without an actor or a time find nothing.
    """
    # The greatest of these is the latest, then the one with the smaller lat, then lon.
    counts = F.col("sent") & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    own = F.when(counts, F.struct("t", (-F.col("lat")).alias("south"), (-F.col("lon")).alias("west"), "lat", "lon"))
    timed = F.col("actor").isNotNull() & F.col("t").isNotNull()
    sliced = rows.where(timed).withColumn("__slice", time_slice("t")).withColumn("__own", own)

    earlier = Window.partitionBy("actor").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy("actor", "__slice").agg(F.max("__own").alias("__best")).select("actor", "__slice", F.max("__best").over(earlier).alias("__before"))
    so_far = Window.partitionBy("actor", "__slice").orderBy("t")  # up to and with rows of the same time
    found = sliced.withColumn("__here", F.max("__own").over(so_far)).join(before, ["actor", "__slice"], "left").withColumn("__last", F.coalesce("__here", "__before"))
    last = F.when(F.col("__last").isNotNull(), F.struct("__last.lat", "__last.lon", "__last.t"))
    nothing = F.lit(None).cast("struct<lat: double, lon: double, t: timestamp_ntz>")
    return found.select(*rows.columns, last.alias("last")).unionByName(rows.where(~timed).withColumn("last", nothing))


def locate_every_event(flat: DataFrame, zones: DataFrame, start=None, end=None) -> DataFrame:
    """Every event dated in [start, end] with a position and its zone.

    ``position_source`` is ``own`` for an event with both coordinates and
    ``last_message`` for one that takes its actor's last position, whose time is
    ``position_time``. Events before their actor's first located message, or without
    an actor or a time, have NULL in all of these columns. Positions come from the
    whole log, whatever the range.
    """
    rows = flat.select("message_id", "actor", "kind", event_time().alias("t"), "date", "lat", "lon", F.col("message_from").isNotNull().alias("sent"))
    missing = F.col("lat").isNull() | F.col("lon").isNull()
    # Events with a position of their own need no search.
    own = located(date_range_filter(rows, start, end)).withColumn("position_source", F.lit("own")).withColumn("position_time", F.col("t"))
    carried = date_range_filter(carry_positions(rows.where(missing | F.col("sent"))).where(missing), start, end)
    found = carried.select("message_id", "actor", "kind", "t", "date", "last.lat", "last.lon", "sent",
                           F.when(F.col("last").isNotNull(), "last_message").alias("position_source"), F.col("last.t").alias("position_time"))
    return nearest_zone(own.unionByName(found), zones).select(
        "message_id", "actor", "kind", F.col("t").alias("event_time"), "date", "lat", "lon", "zone_id", "position_source", "position_time")
