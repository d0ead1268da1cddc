"""User trajectories: located messages in time order, compressed into stays.

Skew: one account may send a large share of all rows, so nothing here
partitions by user alone over raw rows. Rows are cut into (user, time chunk)
slices; runs of one city are found inside each slice by a window, and slices
are stitched together through a per-user window over one summary row per
slice (its size is bounded by the time span, not the data). Per-user results
are then plain aggregations over stays, which Spark pre-aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.functions.time import event_time, local_time, stay_days
from geomarts.operators.zones import nearest_zone
from geomarts.session import materialize
from geomarts.sources.events import date_range_filter

# Width of the time slices used to split each user's rows, in hours.
CHUNK_HOURS = 1


def time_slice(t: str = "t", hours: int = CHUNK_HOURS):
    """Index of the ``hours``-wide slice holding a UTC wall-clock time."""
    return _chunk(t, hours)


def previous_value(df: DataFrame, key: str, order: list[str], value: str, t: str = "t",
                   hours: int = CHUNK_HOURS) -> DataFrame:
    """Add ``prev_<value>``: the value of the previous row of the same key under
    ``order`` (NULL for the key's first row), without one window over a whole key.

    Rows are windowed per (key, time slice); a slice's first row takes the
    last value of the key's previous non-empty slice from a per-key window
    over one summary row per slice.
    """
    sl = df.withColumn("__slice", _chunk(t, hours))
    w_row = Window.partitionBy(key, "__slice").orderBy(*order)
    sl = sl.withColumn("__lag", F.lag(value).over(w_row)).withColumn("__first", F.row_number().over(w_row) == 1)
    last = sl.groupBy(key, "__slice").agg(F.max_by(F.col(value), F.struct(*order)).alias("__last"))
    w_sl = Window.partitionBy(key).orderBy("__slice")
    carry = last.withColumn("__carry", F.lag("__last").over(w_sl)).select(key, "__slice", "__carry")
    out = sl.join(carry, [key, "__slice"], "left").withColumn(
        f"prev_{value}", F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__lag"))
    )
    return out.drop("__slice", "__lag", "__first", "__carry")


def _chunk(t: str = "t", hours: int = CHUNK_HOURS):
    # Derived from the wall-clock fields of the NTZ value: independent of the session zone.
    return F.floor((F.unix_date(F.to_date(F.col(t))) * F.lit(24) + F.hour(F.col(t))) / F.lit(hours)).cast("long")


def located_messages(
    flat: DataFrame, zones: DataFrame, start=None, end=None, chunk_hours: int = CHUNK_HOURS
) -> DataFrame:
    """Located messages with time t (datetime, else message_ts; rows with
    neither dropped), nearest city and time slice, before any reduction.
    Columns: user_id, chunk, t, date, lat, lon, zone_id, city, timezone, distance_km.
    """
    rows = (
        date_range_filter(flat, start, end)
        .where(F.col("message_from").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select(F.col("message_from").alias("user_id"), event_time().alias("t"), "date", "lat", "lon")
        .where(F.col("t").isNotNull())
    )
    return nearest_zone(rows, zones).withColumn("chunk", _chunk("t", chunk_hours))


def reduce_points(rows: DataFrame) -> DataFrame:
    """One row per (user, t): the one nearest its city, then the smaller zone
    id, then the earlier date. Hash-partitioned by (user_id, chunk) for the
    windows that follow."""
    best = F.min(
        F.struct("distance_km", "zone_id", "date", "city", "timezone", "lat", "lon")
    ).alias("b")
    return (
        rows.repartition("user_id", "chunk")
        .groupBy("user_id", "chunk", "t")
        .agg(best)
        .select(
            "user_id", "chunk", "t", "b.date", "b.lat", "b.lon", "b.zone_id", "b.city",
            "b.timezone", "b.distance_km",
        )
    )


def user_points(
    flat: DataFrame, zones: DataFrame, start=None, end=None, chunk_hours: int = CHUNK_HOURS
) -> DataFrame:
    """Located messages, one per (sender, time), each with its nearest city.

    Rows: message_from, lat and lon set; time t = datetime, else message_ts,
    rows with neither dropped. Of rows sharing (user, t) the one nearest its
    city wins, then the smaller zone id, then the earlier date.
    Columns: user_id, chunk, t, date, lat, lon, zone_id, city, timezone, distance_km.
    """
    return reduce_points(located_messages(flat, zones, start, end, chunk_hours))


def stays(points: DataFrame) -> DataFrame:
    """Maximal runs of consecutive points in one city (compared by name).

    One row per stay: user_id, run_id (city changes before it, 0 first), city,
    zone_id, timezone, start_date, end_date, days, first_time, last_time,
    points. Silent days do not break a stay.
    """
    # Pieces feed both the slice summaries and the join back; write them once.
    return joined_stays(materialize(stay_pieces(points)))


def stay_pieces(points: DataFrame) -> DataFrame:
    """The stays within each time slice of a user, which depend on that slice alone."""
    w_row = Window.partitionBy("user_id", "chunk").orderBy("t")
    prev = F.lag("city").over(w_row)
    local = points.withColumn(
        "local_run",
        F.sum(F.when(prev.isNotNull() & (F.col("city") != prev), 1).otherwise(0)).over(
            w_row.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    return local.groupBy("user_id", "chunk", "local_run").agg(
        F.min("city").alias("city"),
        F.max_by(F.struct("zone_id", "timezone"), "t").alias("zt"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
        F.count(F.lit(1)).alias("points"),
    )


def joined_stays(piece: DataFrame) -> DataFrame:
    """Stays (see ``stays``) from the pieces of all time slices."""
    per_chunk = piece.groupBy("user_id", "chunk").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.min_by("city", "local_run").alias("first_city"),
        F.max_by("city", "local_run").alias("last_city"),
    )
    w_chunk = Window.partitionBy("user_id").orderBy("chunk")
    prev_last = F.lag("last_city").over(w_chunk)
    offsets = (
        per_chunk.withColumn(
            "boundary", F.when(prev_last.isNotNull() & (F.col("first_city") != prev_last), 1).otherwise(0)
        )
        .withColumn(
            "offset",
            F.coalesce(
                F.sum(F.col("n_runs") - 1).over(w_chunk.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            )
            + F.sum("boundary").over(w_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .select("user_id", "chunk", "offset")
    )
    return (
        piece.join(offsets, ["user_id", "chunk"])
        .withColumn("run_id", (F.col("offset") + F.col("local_run")).cast("long"))
        .groupBy("user_id", "run_id")
        .agg(
            F.min("city").alias("city"),
            F.max_by("zt", "last_time").alias("zt"),
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("points").alias("points"),
        )
        .select(
            "user_id", "run_id", "city", "zt.zone_id", "zt.timezone", "start_date", "end_date",
            stay_days("start_date", "end_date").alias("days"), "first_time", "last_time", "points",
        )
    )


def city_arrivals(st: DataFrame) -> DataFrame:
    """Each arrival in a city: a user's first stay and every later one.

    seq = run_id + 1; from_city is the previous stay's city, found by an
    equi-join on (user, run_id - 1) so no per-user window spans all stays.
    """
    prev = st.select(
        "user_id", (F.col("run_id") + 1).alias("run_id"), F.col("city").alias("from_city")
    )
    return st.join(prev, ["user_id", "run_id"], "left").select(
        "user_id",
        (F.col("run_id") + 1).cast("int").alias("seq"),
        "city",
        "zone_id",
        F.col("first_time").alias("arrived_at"),
        "from_city",
    )


def travel_history(st: DataFrame) -> DataFrame:
    """Per user: travel_count and travel_array (arrival cities in time order)."""
    return st.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("travel_count"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("run_id", "city"))), lambda s: s["city"]
        ).alias("travel_array"),
    )


def current_city(st: DataFrame) -> DataFrame:
    """City, zone and local time of each user's latest located message."""
    last = st.groupBy("user_id").agg(
        F.max_by(F.struct("city", "zone_id", "timezone", "last_time"), "run_id").alias("s")
    )
    return last.select(
        "user_id",
        F.col("s.city").alias("act_city"),
        F.col("s.zone_id").alias("zone_id"),
        F.col("s.last_time").alias("utc_time"),
        local_time(F.col("s.last_time"), F.col("s.timezone")).alias("local_time"),
    )


def home_city(st: DataFrame, min_days: int = 27) -> DataFrame:
    """City of the last stay lasting at least ``min_days`` (latest end, then later run)."""
    return (
        st.where(F.col("days") >= min_days)
        .groupBy("user_id")
        .agg(F.max(F.struct("end_date", "run_id", "city", "start_date", "days")).alias("h"))
        .select(
            "user_id",
            F.col("h.city").alias("home_city"),
            F.col("h.start_date").alias("start_date"),
            F.col("h.end_date").alias("end_date"),
            F.col("h.days").alias("days"),
        )
    )


def user_profile(st: DataFrame, min_home_days: int = 27) -> DataFrame:
    """The user mart in one aggregation over stays: current city and local
    time, home city, travel count and ordered arrival cities."""
    long_stay = F.when(
        F.col("days") >= min_home_days, F.struct("end_date", "run_id", "city")
    )
    agg = st.groupBy("user_id").agg(
        F.max_by(F.struct("city", "timezone", "last_time"), "run_id").alias("cur"),
        F.max(long_stay).alias("home"),
        F.count(F.lit(1)).alias("travel_count"),
        F.array_sort(F.collect_list(F.struct("run_id", "city"))).alias("arr"),
    )
    return agg.select(
        "user_id",
        F.col("cur.city").alias("act_city"),
        local_time(F.col("cur.last_time"), F.col("cur.timezone")).alias("local_time"),
        F.col("home.city").alias("home_city"),
        "travel_count",
        F.transform("arr", lambda s: s["city"]).alias("travel_array"),
    )


def travel_distance(points: DataFrame) -> DataFrame:
    """Per user: points, total and longest great-circle leg between consecutive points.

    Legs inside a time slice come from a window over that slice; the leg
    between slices from a per-user window over one summary row per slice.
    """
    w_row = Window.partitionBy("user_id", "chunk").orderBy("t")
    legs = points.withColumn(
        "leg", haversine_km(F.lag("lat").over(w_row), F.lag("lon").over(w_row), F.col("lat"), F.col("lon"))
    )
    per_chunk = legs.groupBy("user_id", "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("leg"), F.lit(0.0)).alias("d"),
        F.coalesce(F.max("leg"), F.lit(0.0)).alias("m"),
        F.min_by(F.struct("lat", "lon"), "t").alias("first_pt"),
        F.max_by(F.struct("lat", "lon"), "t").alias("last_pt"),
    )
    w_chunk = Window.partitionBy("user_id").orderBy("chunk")
    prev = F.lag("last_pt").over(w_chunk)
    joined = per_chunk.withColumn(
        "bleg", haversine_km(prev["lat"], prev["lon"], F.col("first_pt.lat"), F.col("first_pt.lon"))
    )
    return joined.groupBy("user_id").agg(
        F.sum("n").alias("points"),
        (F.sum("d") + F.coalesce(F.sum("bleg"), F.lit(0.0))).alias("distance_km"),
        F.greatest(F.max("m"), F.coalesce(F.max("bleg"), F.lit(0.0))).alias("max_leg_km"),
    )


def impossible_jumps(points: DataFrame, max_kmh: float = 1000, min_km: float = 50) -> DataFrame:
    """Consecutive points of a user that are at least ``min_km`` apart and would need
    more than ``max_kmh``: one account used from several places, or wrong positions.

    Columns: user_id, to_time, from_time, from_city, to_city, distance_km, kmh.
    """
    rows = points.withColumn("point", F.struct("t", "lat", "lon", "city"))
    moves = previous_value(rows, "user_id", ["t"], "point").where("prev_point is not null")
    hours = F.timestamp_diff("MICROSECOND", F.col("prev_point.t"), F.col("t")) / F.lit(3.6e9)
    far = moves.withColumn("distance_km", haversine_km("prev_point.lat", "prev_point.lon", "lat", "lon")).withColumn("kmh", F.col("distance_km") / hours)
    return far.where((F.col("distance_km") >= min_km) & (F.col("kmh") > max_kmh)).select(
        "user_id", F.col("t").alias("to_time"), F.col("prev_point.t").alias("from_time"), F.col("prev_point.city").alias("from_city"),
        F.col("city").alias("to_city"), "distance_km", "kmh")
