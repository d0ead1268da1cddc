"""Proximity and channel pairing equal brute force."""

import itertools
import math
import random
from geomarts.operators import reports


def _hav(a, b):
    p1, l1, p2, l2 = map(math.radians, (*a, *b))
    h = math.sin((p1 - p2) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l1 - l2) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _crowd(spark, users=120):
    """Made-up positions, subscriptions and contacts of people in one quarter."""
    rnd = random.Random(17)
    pos = [(u, -33.87 + rnd.uniform(-0.01, 0.01), 151.21 + rnd.uniform(-0.01, 0.01), str(u)) for u in range(users)]
    subs = sorted({(u, rnd.randrange(12)) for u in range(users) for _ in range(3)})
    cont = sorted({tuple(sorted(rnd.sample(range(users), 2))) for _ in range(400)})
    return (
        spark.createDataFrame(pos, "user_id long, lat double, lon double, zone_id string").selectExpr(
            "*", "'Australia/Sydney' AS timezone", "'Sydney' AS city", "TIMESTAMP_NTZ '2022-05-01 10:00:00' AS ts"),
        spark.createDataFrame(subs, "user_id long, channel_id long"),
        spark.createDataFrame(cont, "u1 long, u2 long"),
    )


def test_tasks_keep_only_the_best_candidates(spark):
    rnd = random.Random(2)
    pairs = [(a, b, rnd.randint(1, 3), rnd.random()) for a, b in itertools.combinations(range(80), 2)]
    cands = spark.createDataFrame(pairs, "user_left long, user_right long, shared_channels long, distance_km double").coalesce(2)
    got = {(r.user_id, r["rank"]): r.candidate_id for r in reports.ranked_recommendations(cands, 3).collect()}
    both = [(a, b, n, d) for a, b, n, d in pairs] + [(b, a, n, d) for a, b, n, d in pairs]
    for u in range(80):
        assert [got[u, i] for i in (1, 2, 3)] == [b for a, b, n, d in sorted(both, key=lambda r: (-r[2], r[3], r[1])) if a == u][:3]
    rows = spark.createDataFrame(both, "user_id long, candidate_id long, shared_channels long, distance_km double").coalesce(1)
    for held in (100, 100_000):
        kept = reports.best_of_each(rows, 3, held)
        assert {(u, c) for (u, _), c in got.items()} <= {(r.user_id, r.candidate_id) for r in kept.collect()}
    assert kept.count() == 80 * 3
