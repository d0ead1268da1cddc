"""Places of users equal groups made by comparing all positions of a user."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from geomarts import jobs
from geomarts.operators import places


def _km(a, b):
    p1, l1, p2, l2 = map(math.radians, (*a, *b))
    h = math.sin((p1 - p2) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l1 - l2) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _plain_places(rows, radius_km, min_days):
    of_user = defaultdict(list)
    for user, lat, lon, date in rows:
        if None not in (user, lat, lon) and (lat or lon):
            of_user[user].append((lat, lon, date))
    found = {}
    for user, sent in of_user.items():
        left, groups = {r[:2] for r in sent}, []
        while left:
            group = [left.pop()]
            for spot in group:  # grows while it is read
                near = {other for other in left if _km(spot, other) <= radius_km}
                left -= near
                group += near
            members = set(group)
            own = [r for r in sent if r[:2] in members]
            dates = {r[2] for r in own}
            if len(dates) >= min_days:
                groups.append((-len(dates), -len(own), min(group), min(dates), max(dates), *(sum(r[i] for r in own) / len(own) for i in (0, 1))))
        for n, (days, messages, _, first, last, lat, lon) in enumerate(sorted(groups), 1):
            found[user, n] = (-days, -messages, first, last, pytest.approx(lat), pytest.approx(lon))
    return found


def _found(df):
    return {(r.user_id, r.place): tuple(r)[2:] for r in df.collect()}


def _invented_rows():
    # Sparse and crowded surroundings, on both sides of the date line, with repeated and missing positions.
    chance, rows = random.Random(5), []
    for user, n, spread in [(1, 500, 0.05), (2, 250, 0.02), (3, 300, 0.012), (4, 40, 0.004)]:
        for _ in range(n):
            lon = 180 + chance.uniform(-spread, spread)
            rows.append((user, chance.uniform(-spread, spread), lon - 360 if lon > 180 else lon, dt.date(2022, 1, chance.randint(1, 9))))
    rows += rows[::7] + [(4, 0.0, 0.0, dt.date(2022, 1, d)) for d in range(1, 9)] + [(None, 1.0, 1.0, dt.date(2022, 1, 1)), (4, None, 1.0, dt.date(2022, 1, 1))]
    return rows


def test_invented_positions(spark):
    rows = _invented_rows()
    flat = spark.createDataFrame(rows, "message_from long, lat double, lon double, date date")
    want = _plain_places(rows, 0.25, 2)
    assert len(want) > 20
    assert _found(places.user_places(flat, 0.25, 2)) == want
    # Users with many positions take another way to the same places.
    assert _found(places.user_places(flat, 0.25, 2, max_compared=0)) == want
    assert _found(places.user_places(flat, 0.25, 2, max_compared=260)) == want


def test_only_users_with_many_positions_are_linked_by_cubes(spark, monkeypatch):
    seen = []
    by_cube = places._groups_by_cube
    monkeypatch.setattr(places, "_groups_by_cube", lambda positions, *args: seen.append({r.user_id for r in positions.collect()}) or by_cube(positions, *args))
    rows = [(1, i * 0.001, 0.0) for i in range(5)] + [(2, 0.0, 0.0), (2, 1.0, 0.0)]
    groups = places.position_groups(spark.createDataFrame(rows, "user_id long, lat double, lon double"), 0.25, max_compared=4)
    assert len({(r.user_id, r.place) for r in groups.collect()}) == 3
    assert seen == [{1}]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_given_positions(spark, request, tables):
    base = request.getfixturevalue(tables)
    rows = jobs.flatten_events(spark, base).select("message_from", "lat", "lon", "date").collect()
    assert _found(jobs.user_places(spark, base)) == _plain_places(map(tuple, rows), 0.25, 3)


def test_crowded_cubes_are_split(spark):
    # Three crowds: 0.3 km between the first two, less than 0.25 km between the last two.
    def crowd(lat):
        return [(1, lat + i * 1e-5, j * 1e-5) for i in range(6) for j in range(6)]

    rows = crowd(0.0) + crowd(0.0028) + crowd(0.005)
    groups = places.position_groups(spark.createDataFrame(rows, "user_id long, lat double, lon double"), 0.25, block_size=5, max_compared=0).collect()
    found = defaultdict(set)
    for r in groups:
        found[r.place].add(r.lat)
    assert len(groups) == len(rows)
    assert sorted(map(min, found.values())) == [0.0, 0.0028]
