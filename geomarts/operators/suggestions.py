"""Channels that people nearby follow.

The neighbours of a crowd grow with its square, so neither pairs of users nor the
channels around each user are ever shuffled. The sphere is cut into regions a few radii
wide. A region's users meet all subscriptions around them in one task, which counts them
and returns only the best channels of each user. A crowded region is split by user and by
channel, so that every count is still made whole in one place.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import EARTH_RADIUS_KM, unit_vector
from geomarts.operators.social import chord_for_km, salt_hot_cubes
from geomarts.session import materialize

#: Width of a region in radii. Subscriptions near its border are sent to the next one too.
REGION_RADII = 4
#: Small cubes along one radius. Users in the same one share most of their neighbours.
FINENESS = 16
#: Subscriptions around a region above which it is split.
REGION_BLOCK_SIZE = 262_144
#: Distances compared at once.
MAX_COMPARED = 4_000_000


def _search(k: int, radius_km: float) -> Callable[[pa.Table], pa.Table]:
    """A function that finds the ``k`` channels most followed around each asking user of a region."""
    reach = chord_for_km(radius_km)

    def within(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each place of ``a`` lies within the radius of each of ``b``, the limit
        included. Columns: x, y, z on the unit sphere, lat and lon in radians."""
        limit = reach**2
        chord = sum((a[:, None, i] - b[None, :, i]) ** 2 for i in range(3))
        near = chord <= limit
        # Too close to the limit for the chord's rounding: the distance itself decides.
        i, j = np.nonzero(np.abs(chord - limit) <= limit * 1e-8)
        (lat1, lon1), (lat2, lon2) = a[i, 3:].T, b[j, 3:].T
        half = np.sqrt(np.sin((lat1 - lat2) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon1 - lon2) / 2) ** 2)
        near[i, j] = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(half, 1)) <= radius_km
        return near

    def search(rows: pa.Table) -> pa.Table:
        user, channel, asks = (rows[c].to_numpy() for c in ("user_id", "channel_id", "asks"))
        if asks.all() or not asks.any():
            return rows.select(["user_id", "channel_id"]).append_column("neighbours", rows["channel_id"]).slice(0, 0)
        lat, lon = (np.radians(rows[c].to_numpy()) for c in ("lat", "lon"))
        place = np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat), lat, lon])

        # Users by small cube, subscriptions by channel.
        width = reach / FINENESS + 1e-12
        cubes, cube = np.unique(np.floor(place[asks, :3] / width), axis=0, return_inverse=True)
        order = np.argsort(cube.ravel(), kind="stable")
        bounds = np.searchsorted(cube.ravel()[order], np.arange(len(cubes) + 1))
        users, homes = user[asks][order], place[asks][order]
        order = np.argsort(channel[~asks], kind="stable")
        followers, where = user[~asks][order], place[~asks][order]
        channels, followed = np.unique(channel[~asks][order], return_inverse=True)

        # What the asking users follow themselves.
        by_id = np.argsort(users)
        found = np.minimum(np.searchsorted(users, followers, sorter=by_id), len(users) - 1)
        own = np.nonzero(users[by_id[found]] == followers)[0]
        owner = by_id[found[own]]
        own, owner = own[np.argsort(owner, kind="stable")], np.sort(owner)

        best = []
        for corner, start, end in zip(cubes, bounds[:-1], bounds[1:], strict=True):
            # Followers near all users of the cube, and those that may be near some.
            gap = np.sqrt(((where[:, :3] - (corner + 0.5) * width) ** 2).sum(axis=1))
            slack = width * 0.867
            whole = np.bincount(followed[gap < reach * (1 - 1e-6) - slack], minlength=len(channels))
            edge = np.nonzero((gap >= reach * (1 - 1e-6) - slack) & (gap <= reach * (1 + 1e-6) + slack))[0]
            most = whole + np.bincount(followed[edge], minlength=len(channels))
            # As many channels as a user follows, and k more, have at least this many followers.
            mine = slice(*np.searchsorted(owner, [start, end]))
            spare = k + (np.bincount(owner[mine] - start).max() if mine.start < mine.stop else 0)
            least = np.partition(whole, -spare)[-spare] if spare <= len(whole) else 0
            hopeful = np.nonzero(most >= max(least, 1))[0]
            if not len(hopeful):
                continue
            column = np.full(len(channels), -1)
            column[hopeful] = np.arange(len(hopeful))
            edge = edge[column[followed[edge]] >= 0]
            firsts = np.nonzero(np.diff(followed[edge], prepend=-1))[0]
            step = max(1, MAX_COMPARED // (len(edge) + len(hopeful)))
            for low in range(start, end, step):
                high = min(low + step, end)
                counts = np.repeat(whole[None, hopeful], high - low, axis=0)
                if len(edge):
                    near = within(homes[low:high], where[edge])
                    counts[:, column[followed[edge[firsts]]]] += np.add.reduceat(near, firsts, axis=1, dtype=np.int64)
                mine = slice(*np.searchsorted(owner, [low, high]))
                kept = column[followed[own[mine]]]
                counts[owner[mine][kept >= 0] - low, kept[kept >= 0]] = 0
                # Ties go to the smaller channel, which comes first.
                score = counts * len(hopeful) + np.arange(len(hopeful))[::-1]
                top = np.argpartition(-score, k - 1, axis=1)[:, :k] if k < len(hopeful) else np.broadcast_to(np.arange(len(hopeful)), score.shape)
                n = np.take_along_axis(counts, top, axis=1)
                row, at = np.nonzero(n)
                best.append((users[low + row], channels[hopeful[top[row, at]]], n[row, at]))
        joined = [np.concatenate(c) if best else np.zeros(0, np.int64) for c in (zip(*best, strict=True) if best else [()] * 3)]
        return pa.table([pa.array(c, pa.int64()) for c in joined], ["user_id", "channel_id", "neighbours"])

    return search


def channel_recommendations(positions: DataFrame, subs: DataFrame, k: int = 5, radius_km: float = 1.0, block_size: int = REGION_BLOCK_SIZE) -> DataFrame:
    """For each user the ``k`` channels that most people within ``radius_km`` follow and
    they don't: user_id, rank, channel_id, neighbours.

    ``positions`` has one row per user (user_id, lat, lon), ``subs`` the subscriptions
    (user_id, channel_id). Ties go to the smaller channel. Every neighbour counts. A
    region with more than ``block_size`` subscriptions around it is split.
    """
    reach = chord_for_km(radius_km) * (1 + 1e-6) + 1e-12
    side = REGION_RADII * reach
    users = materialize(positions.select("user_id", "lat", "lon"))
    around = materialize(subs.select("user_id", "channel_id").distinct().join(users, "user_id"))

    axes = dict(zip("xyz", unit_vector("lat", "lon"), strict=True))
    asking = users.withColumn("__cube", F.struct(*[F.floor(v / side).alias(c) for c, v in axes.items()]))
    for c, v in axes.items():
        around = around.select("*", F.explode(F.sequence(F.floor((v - reach) / side), F.floor((v + reach) / side))).alias(c))
    around = around.select("user_id", "lat", "lon", "channel_id", F.struct(*axes).alias("__cube"))
    asking, around, keys = salt_hot_cubes(asking, around, block_size, "user_id", "channel_id")
    rows = asking.select(*keys, "user_id", "lat", "lon", F.lit(0).cast("long").alias("channel_id"), F.lit(True).alias("asks")).unionByName(
        around.select(*keys, "user_id", "lat", "lon", "channel_id", F.lit(False).alias("asks")))
    # The work of a region isn't told by its bytes, so partitions are many and not merged.
    dealt = rows.repartition(8 * rows.sparkSession.sparkContext.defaultParallelism, *keys)
    best = dealt.groupBy(*keys).applyInArrow(_search(k, radius_km), "user_id long, channel_id long, neighbours long")
    by_count = Window.partitionBy("user_id").orderBy(F.desc("neighbours"), "channel_id")
    return best.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= k).select("user_id", "rank", "channel_id", "neighbours")
