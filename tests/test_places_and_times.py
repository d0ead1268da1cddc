"""Positions carried forward, and meetings in space and time, equal brute force."""

import datetime as dt
import itertools
import math
import random

from geomarts import jobs
from geomarts.operators import placing, suggestions

FLAT = "message_from long, message_ts timestamp_ntz, datetime timestamp_ntz, lat double, lon double, date date"


def _km(a, b):
    p1, l1, p2, l2 = map(math.radians, (*a, *b))
    h = math.sin((p1 - p2) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l1 - l2) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_positions_equal_a_scan_of_each_users_events(spark):
    chance, start = random.Random(1), dt.datetime(2022, 3, 1, 22)
    rows = []
    for key in range(1500):
        actor = chance.choice([1, 1, 1, 2, 3, 4, None])
        t = chance.choice([None, *[start + dt.timedelta(minutes=10 * chance.randint(0, 90))] * 20])
        lat, lon = (chance.choice([None, 0.0, 1.0, 2.5, -3.0]) for _ in range(2))
        rows.append((key, actor, t, lat, lon, chance.random() < 0.4))
    found = placing.carry_positions(spark.createDataFrame(rows, "key long, actor long, t timestamp_ntz, lat double, lon double, sent boolean").repartition(5))
    got = {r.key: r.last and tuple(r.last) for r in found.collect()}
    assert len(got) == len(rows)
    for key, actor, t, *_ in rows:
        earlier = [(-x[2].timestamp(), x[3], x[4], x[2]) for x in rows
                   if actor is not None and t is not None and x[5] and x[1] == actor and None not in x[2:5] and x[2] <= t]
        assert got[key] == (min(earlier)[1:] if earlier else None)


def test_a_range_keeps_positions_from_before_it(spark, sf001):
    day = dt.date(2022, 5, 1)
    every = jobs.locate_every_event(spark, sf001)
    one = jobs.locate_every_event(spark, sf001, day, day)
    assert one.exceptAll(every.where(f"date = '{day}'")).count() == 0
    assert one.count() == every.where(f"date = '{day}'").count()
    assert one.where(f"position_source = 'last_message' and position_time < '{day}'").count() > 0


def test_channel_suggestions_equal_counting_each_neighbour(spark):
    chance = random.Random(3)
    centres = [(-33.87, 151.21), (0.0, 179.9995), (89.9995, 10.0), (50.0, 8.0)]
    spread = [0.0, 0.0001, 0.004, 0.01]  # the last centre is the widest; the first a single spot
    people = [(u, centres[u % 4][0] + chance.uniform(-1, 0.04) * spread[u % 4], centres[u % 4][1] + chance.uniform(-1, 0.04) * spread[u % 4]) for u in range(400)]
    subs = sorted({(u, int(chance.paretovariate(0.8)) % 60) for u in range(420) if u % 9 for _ in range(u % 12)})
    follows = {u: {c for v, c in subs if v == u} for u in range(420)}
    want = set()
    for u, *here in people:
        counts = {}
        for v, *there in people:
            if u != v and _km(here, there) <= 1.0:
                for c in follows[v] - follows[u]:
                    counts[c] = counts.get(c, 0) + 1
        want |= {(u, rank, c, n) for rank, (c, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:5], 1)}
    got = suggestions.channel_recommendations(spark.createDataFrame(people, "user_id long, lat double, lon double"),
                                              spark.createDataFrame(subs, "user_id long, channel_id long")).collect()
    assert {tuple(r) for r in got} == want
    assert len(got) == len(want)


def test_neighbours_are_counted_where_they_meet(spark):
    chance = random.Random(4)
    people = spark.createDataFrame([(u, chance.uniform(50, 50.01), 8.0) for u in range(300)], "user_id long, lat double, lon double")
    subs = spark.createDataFrame([(u, u * n % 40) for u in range(300) for n in (3, 7)], "user_id long, channel_id long")
    whole = suggestions.channel_recommendations(people, subs)
    split = suggestions.channel_recommendations(people, subs, block_size=50)
    assert sorted(whole.collect()) == sorted(split.collect()) != []
    plan = suggestions.channel_recommendations(people, subs)._jdf.queryExecution().executedPlan().toString()
    # One exchange deals the regions, one collects the few best channels of each user.
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
