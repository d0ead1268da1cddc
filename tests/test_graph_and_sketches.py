"""Connected components, friends of friends, and sketch accuracy bounds."""

import math

from pyspark.sql import functions as F

from geomarts import jobs
from geomarts.operators import graph, sketches


def test_components_equal_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (3, 4), (20, 21), (21, 22), (22, 20), (5, 5), (4, 1)]
    cont = spark.createDataFrame([(min(a, b), max(a, b)) for a, b in edges], "u1 long, u2 long")
    got = {r.user_id: (r.component_id, r.size) for r in graph.contact_components(cont).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges for x in e if e[0] != e[1]}
    comp = {n: find(n) for n in nodes}
    size = {c: sum(1 for v in comp.values() if v == c) for c in comp.values()}
    assert got == {n: (c, size[c]) for n, c in comp.items()}


def test_friends_of_friends_skip_hubs(spark):
    # 100 is a hub with 4 contacts; with hub_limit=3 it is never a common contact.
    edges = [(1, 2), (2, 3), (100, 4), (100, 5), (100, 6), (100, 7), (1, 3)]
    cont = spark.createDataFrame(edges, "u1 long, u2 long")
    got = {(r.user_left, r.user_right): r.mutual for r in graph.friends_of_friends(cont, hub_limit=3).collect()}
    assert got == {}
    got = {(r.user_left, r.user_right): r.mutual for r in graph.friends_of_friends(cont, hub_limit=4).collect()}
    assert got == {(a, b): 1 for a in (4, 5, 6, 7) for b in (4, 5, 6, 7) if a < b}


def test_distinct_estimates_within_bounds(spark, sf001):
    rows = jobs._zoned(spark, sf001).where(F.col("actor").isNotNull())
    exact = {(r.week, r.zone_id): r.n for r in rows.groupBy("week", "zone_id").agg(F.count_distinct("actor").alias("n")).collect()}
    est = {(r.week, r.zone_id): r.users_estimate for r in sketches.approx_zone_weekly_users(rows).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (0 if n <= 100 else 0.05 * n), (k, n, est[k])
    flat = jobs._flat(spark, sf001).where(F.col("actor").isNotNull())
    exact = {r.date: r.n for r in flat.groupBy("date").agg(F.count_distinct("actor").alias("n")).collect()}
    for r in sketches.approx_daily_active_users(flat).collect():
        assert abs(r.users_estimate - exact[r.date]) <= 0.03 * exact[r.date]


def test_quantiles_at_exact_ranks(spark, sf001):
    st = jobs._stays(spark, sf001)
    got = {r.city: r for r in sketches.approx_stay_length_quantiles(st).collect()}
    by_city = {}
    for r in st.select("city", "days").collect():
        by_city.setdefault(r.city, []).append(r.days)
    for city, days in by_city.items():
        days.sort()
        n = len(days)
        tol = max(1, math.floor(0.01 * n))
        lo50, hi50 = max(1, math.ceil(0.5 * n) - tol), min(n, math.ceil(0.5 * n) + tol)
        lo90, hi90 = max(1, math.ceil(0.9 * n) - tol), min(n, math.ceil(0.9 * n) + tol)
        assert got[city].stays == n
        assert days[lo50 - 1] <= got[city].p50_days <= days[hi50 - 1]
        assert days[lo90 - 1] <= got[city].p90_days <= days[hi90 - 1]
        if n <= 100:
            assert got[city].p50_days == days[math.ceil(0.5 * n) - 1]
            assert got[city].p90_days == days[math.ceil(0.9 * n) - 1]


def test_distance_quantiles_rank_bound(spark, sf001):
    rows = jobs.nearest_zone(spark, sf001).select("zone_id", "distance_km")
    got = {r.zone_id: r for r in sketches.approx_distance_quantiles(rows).collect()}
    by_zone = {}
    for r in rows.collect():
        by_zone.setdefault(r.zone_id, []).append(r.distance_km)
    for z, ds in by_zone.items():
        ds.sort()
        n = len(ds)
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, got[z].p50_km), (0.95, got[z].p95_km)):
            k = math.ceil(q * n)
            assert ds[max(1, k - tol) - 1] <= v <= ds[min(n, k + tol) - 1]


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("id src", "id + 1 dst")
    both = edges.unionAll(edges.selectExpr("dst src", "src dst"))
    assert {r.component_id for r in graph.connected_components(both).collect()} == {0}


def test_zone_user_sketches_are_near_exact(spark, sf001):
    from geomarts import jobs

    got = jobs.zone_weekly_user_sketches(spark, sf001).collect()
    rows = jobs._zoned(spark, sf001).where("actor is not null").select("date", "zone_id", "actor").distinct().collect()
    day, week, month = {}, {}, {}
    for r in rows:
        day.setdefault((r.date, r.zone_id), set()).add(r.actor)
        week.setdefault((r.date.isocalendar()[:2], r.zone_id), set()).add(r.actor)
        month.setdefault((r.date.month, r.zone_id), set()).add(r.actor)
    assert {(r.date, r.zone_id) for r in got} == set(day)
    for r in got:
        exact = day[r.date, r.zone_id], week[r.date.isocalendar()[:2], r.zone_id], month[r.date.month, r.zone_id]
        for estimate, users in zip((r.day_users, r.week_users, r.month_users), exact):
            assert abs(estimate - len(users)) <= 0.05 * len(users)
