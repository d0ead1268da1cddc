"""Places that users keep coming back to, such as home and work.

A place is a group of positions connected by steps of up to a radius. The sphere is cut
into cubes so small that all positions of a user in one cube belong together. Cubes are
then linked, not positions, so the work follows the area a user covers, however much
they write. The outermost positions of two cubes prove most links. Only cubes that
no chain of such links joins have all their positions compared.

That takes many joins, which only users with many positions need. All positions of
any other user fit in one row, and are compared there.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from geomarts.operators.basic import located
from geomarts.operators.graph import connected_components
from geomarts.operators.social import CUBE_BLOCK_SIZE, chord_for_km, salt_hot_cubes
from geomarts.session import materialize
from geomarts.sources.events import date_range_filter

#: Cubes along an axis that positions within the radius can be apart.
_REACH = 2
#: Positions of a user that are compared in one row at most.
MAX_COMPARED = 1024


def first_linked(lat: np.ndarray, lon: np.ndarray, radius_km: float) -> np.ndarray:
    """For each position the first one that steps of up to ``radius_km`` connect it to."""
    phi, lam = np.radians(lat), np.radians(lon)
    a = np.sqrt(np.sin((phi[:, None] - phi) / 2) ** 2 + np.cos(phi)[:, None] * np.cos(phi) * np.sin((lam[:, None] - lam) / 2) ** 2)
    near = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(a, 1)) <= radius_km
    first = np.full(len(lat), -1)
    for start in range(len(lat)):
        if first[start] < 0:
            reached = new = np.arange(len(lat)) == start
            while new.any():
                new = near[new].any(axis=0) & ~reached
                reached = reached | new
            first[reached] = start
    return first


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _neighbours(cubes: DataFrame) -> DataFrame:
    """Pairs of a user's cubes (src < dst) that may hold positions within the radius, with
    the outermost positions of both."""
    width = 2 * _REACH  # blocks of cubes, of which the surroundings of a cube reach two or fewer along an axis

    def blocks(axis: str) -> Column:
        at = F.col(f"cube.{axis}")
        return F.explode(F.sequence(F.floor((at - _REACH) / width), F.floor((at + _REACH) / width)))

    left = cubes.select(F.col("cube").alias("src"), F.col("outer").alias("src_outer"), F.col("cube.user_id").alias("user_id"), F.col("cube"))
    for name, axis in zip("ijk", "abc"):
        left = left.select("*", blocks(axis).alias(name))
    right = cubes.select(F.col("cube").alias("dst"), F.col("outer").alias("dst_outer"), F.col("cube.user_id").alias("user_id"),
                         *[F.floor(F.col(f"cube.{axis}") / width).alias(name) for name, axis in zip("ijk", "abc")])
    near = [F.abs(F.col(f"src.{axis}") - F.col(f"dst.{axis}")) <= _REACH for axis in "abc"]
    return left.join(right, ["user_id", "i", "j", "k"]).where((F.col("src") < F.col("dst")) & near[0] & near[1] & near[2]).select(
        "src", "dst", "src_outer", "dst_outer")


def _groups_by_row(positions: DataFrame, radius_km: float) -> DataFrame:
    """Each position with ``first``, the first position of its group. A user's positions
    are compared in one row."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            users, spots = batch.columns
            ends = spots.offsets.to_numpy()
            lat, lon = (values.to_numpy() for values in spots.flatten().flatten())
            first = np.concatenate([np.zeros(0, int), *[a + first_linked(lat[a - ends[0]:b - ends[0]], lon[a - ends[0]:b - ends[0]], radius_km) - ends[0] for a, b in zip(ends, ends[1:])]])
            columns = [np.repeat(users.to_numpy(), np.diff(ends)), lat, lon, lat[first], lon[first]]
            yield pa.RecordBatch.from_arrays([pa.array(values) for values in columns], ["user_id", "lat", "lon", "first_lat", "first_lon"])

    rows = positions.groupBy("user_id").agg(F.collect_list(F.struct("lat", "lon")).alias("spots"))
    return rows.mapInArrow(compare, "user_id long, lat double, lon double, first_lat double, first_lon double")


def position_groups(positions: DataFrame, radius_km: float, block_size: int = CUBE_BLOCK_SIZE, max_compared: int = MAX_COMPARED) -> DataFrame:
    """The group of each of a user's positions (user_id, lat, lon): those that steps of up
    to ``radius_km`` connect. Adds ``place``, which names the group.

    Equal to comparing all positions of a user, which is done for users with up to
    ``max_compared`` of them.
    """
    positions = materialize(positions.select("user_id", "lat", "lon"))
    many = materialize(positions.groupBy("user_id").count().where(F.col("count") > max_compared).select("user_id"))
    found = _groups_by_row(positions.join(many, "user_id", "left_anti"), radius_km)
    groups = found.select("user_id", "lat", "lon", _cube(radius_km, "first_lat", "first_lon").alias("place"))
    if many.isEmpty():
        return groups
    return groups.unionByName(_groups_by_cube(positions.join(many, "user_id", "left_semi"), radius_km, block_size))


def _cube(radius_km: float, lat: str = "lat", lon: str = "lon") -> Column:
    """The cube of a user's position. All positions of a user in one cube are linked."""
    side = chord_for_km(radius_km) / math.sqrt(3) * (1 - 1e-6)
    return F.struct("user_id", *[F.floor(v / side).alias(name) for v, name in zip(unit_vector(lat, lon), "abc")])


def _groups_by_cube(positions: DataFrame, radius_km: float, block_size: int) -> DataFrame:
    """Each position with the ``place`` of its group, for users with many positions.

    Two cubes with more than ``block_size`` positions to compare are split over several tasks.
    """
    x, y, z = unit_vector("lat", "lon")
    spots = materialize(positions.select("user_id", "lat", "lon", _cube(radius_km).alias("cube")))
    point = F.struct(x.alias("x"), y.alias("y"), z.alias("z"))
    cubes = materialize(spots.groupBy("cube").agg(F.array(*[pick(point, v) for v in (x, y, z) for pick in (F.min_by, F.max_by)]).alias("outer")))

    def close(a: Column, b: Column) -> Column:
        # Straight lines need no angles. A pair at the very limit is left to the comparison of positions.
        return sum(((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in "yz"), (a["x"] - b["x"]) * (a["x"] - b["x"])) <= chord_for_km(radius_km) ** 2 * (1 - 1e-6)

    proven = F.exists("src_outer", lambda a: F.exists("dst_outer", lambda b: close(a, b)))
    pairs = materialize(_neighbours(cubes).select("src", "dst", proven.alias("linked")))
    joined = connected_components(_both_ways(pairs.where("linked")))
    places = materialize(cubes.select("cube").join(joined.toDF("cube", "place"), "cube", "left").select("cube", F.coalesce("place", "cube").alias("place")))

    apart = pairs.where("not linked").join(places.toDF("src", "src_place"), "src").join(places.toDF("dst", "dst_place"), "dst").where("src_place != dst_place")
    sides = [apart.join(spots.select(F.col("cube").alias(end), F.col("lat").alias(f"{end}_lat"), F.col("lon").alias(f"{end}_lon")), end).select(
        F.struct("src_place", "dst_place", "src", "dst").alias("__cube"), f"{end}_lat", f"{end}_lon", F.xxhash64(f"{end}_lat", f"{end}_lon").alias(f"{end}_key"))
        for end in ("src", "dst")]
    left, right, keys = salt_hot_cubes(*sides, block_size, "src_key", "dst_key")
    found = left.join(right, keys).where(haversine_km("src_lat", "src_lon", "dst_lat", "dst_lon") <= radius_km)
    more = connected_components(_both_ways(found.select(F.col("__cube.src_place").alias("src"), F.col("__cube.dst_place").alias("dst")).distinct()))
    whole = places.join(more.toDF("place", "whole"), "place", "left").select("cube", F.coalesce("whole", "place").alias("place"))
    return spots.join(whole, "cube").select("user_id", "lat", "lon", "place")


def user_places(flat: DataFrame, radius_km: float = 0.25, min_days: int = 3, start=None, end=None, max_compared: int = MAX_COMPARED) -> DataFrame:
    """Places where a user wrote on at least ``min_days`` dates.

    Columns: user_id, place (1 for the one with the most dates, then messages, then the
    smallest position), days, messages, first_date, last_date, and the mean lat and lon of
    its messages. Positions at (0, 0) are missing ones. ``max_compared`` is that of
    ``position_groups``.
    """
    sent = located(date_range_filter(flat, start, end)).where("message_from is not null and (lat != 0 or lon != 0)")
    daily = materialize(sent.groupBy(F.col("message_from").alias("user_id"), "lat", "lon", "date").agg(F.count("*").alias("n")))
    groups = position_groups(daily.select("user_id", "lat", "lon").distinct(), radius_km, max_compared=max_compared)
    spot = F.struct("lat", "lon")
    per_day = daily.join(groups, ["user_id", "lat", "lon"]).groupBy("user_id", F.col("place").alias("group"), "date").agg(
        F.sum("n").alias("n"), F.sum(F.col("lat") * F.col("n")).alias("lats"), F.sum(F.col("lon") * F.col("n")).alias("lons"), F.min(spot).alias("corner"))
    found = per_day.groupBy("user_id", "group").agg(
        F.count("*").alias("days"), F.sum("n").alias("messages"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        (F.sum("lats") / F.sum("n")).alias("lat"), (F.sum("lons") / F.sum("n")).alias("lon"), F.min("corner").alias("corner"))
    order = Window.partitionBy("user_id").orderBy(F.desc("days"), F.desc("messages"), "corner")
    return found.where(F.col("days") >= min_days).select(
        "user_id", F.row_number().over(order).alias("place"), "days", "messages", "first_date", "last_date", "lat", "lon")
