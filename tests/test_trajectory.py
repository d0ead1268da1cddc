"""Stays, arrivals and the user mart on small made-up logs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from geomarts import jobs
from geomarts.operators import trajectory
from geomarts.sources.cities import load_cities
from geomarts.sources.events import LOG_SCHEMA, flatten_events

CITY_A = (-33.87, 151.21)
CITY_B = (-37.81, 144.96)


def zones(spark):
    raw = spark.createDataFrame(
        [("1", "A", "-33,87", "151,21", "Australia/Sydney"), ("2", "B", "-37,81", "144,96", "Australia/Melbourne")],
        "id string, city string, lat string, lng string, timezone string",
    )
    return load_cities(raw)


def log(spark, rows, shuffle=True):
    """rows: (user, datetime, date, city_point, message_ts) -> nested log rows."""
    out = []
    for i, (user, t, d, pt, mts) in enumerate(rows):
        ev = {f: None for f in LOG_SCHEMA["event"].dataType.names}
        ev.update(message_id=1000 + i, message_from=user, datetime=t, message_ts=mts)
        out.append((ev, "message", pt[0], pt[1], d))
    if shuffle:
        random.Random(7).shuffle(out)
    return flatten_events(spark.createDataFrame(out, LOG_SCHEMA).repartition(3))


def at(m, d, h=12):
    return dt.datetime(2022, m, d, h), dt.date(2022, m, d)


def test_stays_do_not_depend_on_slice_width(spark, sf001):
    """Stays stitched across hourly slices equal stays computed in one slice per user."""
    flat, z = jobs._flat(spark, sf001), jobs._zones(spark, sf001)
    cols = ["user_id", "run_id", "city", "start_date", "end_date", "days", "first_time", "last_time", "points"]
    hourly = trajectory.stays(trajectory.user_points(flat, z, chunk_hours=1)).select(*cols)
    whole = trajectory.stays(trajectory.user_points(flat, z, chunk_hours=24 * 366 * 10)).select(*cols)
    assert sorted(hourly.collect()) == sorted(whole.collect())
    counts = trajectory.travel_history(trajectory.stays(trajectory.user_points(flat, z)))
    assert counts.where(F.size("travel_array") != F.col("travel_count")).count() == 0


def test_travel_distance_matches_slices(spark, sf001):
    flat, z = jobs._flat(spark, sf001), jobs._zones(spark, sf001)
    a = trajectory.travel_distance(trajectory.user_points(flat, z, chunk_hours=1))
    b = trajectory.travel_distance(trajectory.user_points(flat, z, chunk_hours=24 * 366 * 10))
    ra = {r.user_id: (r.points, round(r.distance_km, 6), round(r.max_leg_km, 6)) for r in a.collect()}
    rb = {r.user_id: (r.points, round(r.distance_km, 6), round(r.max_leg_km, 6)) for r in b.collect()}
    assert ra == rb
