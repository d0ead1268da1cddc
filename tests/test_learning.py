"""k-means, next-city model and forecast checked against direct computations."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from geomarts.operators import learning


def test_kmeans_matches_lloyd_iterations(spark):
    rng = np.random.default_rng(1)
    pts = []
    for zone, centres in (("1", [(-33.8, 151.2), (-33.9, 151.0)]), ("2", [(-37.8, 145.0), (-37.7, 144.8), (-37.9, 145.1)])):
        for c in centres:
            for _ in range(60):
                pts.append((zone, f"city{zone}", float(c[0] + rng.normal(0, 0.01)), float(c[1] + rng.normal(0, 0.01))))
    df = spark.createDataFrame(pts, "zone_id string, city string, lat double, lon double")
    got = learning.kmeans_hotspots(df, k=3, tol_km=1e-9)
    assert got.groupBy("zone_id").agg(F.sum("messages")).collect()
    for zone in ("1", "2"):
        mine = sorted((round(r.center_lat, 4), round(r.center_lon, 4), r.messages)
                      for r in got.where(F.col("zone_id") == zone).collect())
        init = (
            df.where(F.col("zone_id") == zone).select("lat", "lon").distinct()
            .orderBy(F.xxhash64("lat", "lon"), "lat", "lon").limit(3).collect()
        )
        c = np.array([[r.lat, r.lon] for r in init])
        x = np.array([[p[2], p[3]] for p in pts if p[0] == zone])
        for _ in range(50):
            d = np.array([[_hav(p, q) for q in c] for p in x])
            lab = d.argmin(axis=1)
            c = np.array([x[lab == j].mean(axis=0) if (lab == j).any() else c[j] for j in range(len(c))])
        d = np.array([[_hav(p, q) for q in c] for p in x])
        lab = d.argmin(axis=1)
        want = sorted((round(c[j][0], 4), round(c[j][1], 4), int((lab == j).sum())) for j in range(len(c)))
        assert mine == want


def _hav(a, b):
    p1, l1, p2, l2 = map(math.radians, (*a, *b))
    h = math.sin((p1 - p2) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l1 - l2) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_next_city_beats_baseline_on_held_out_moves(spark):
    # Made-up travel: most users go A -> B -> C -> A; a few go A -> C.
    rows, t0 = [], dt.datetime(2022, 1, 1)
    for u in range(40):
        path = ["A", "B", "C", "A", "B", "C"] if u % 5 else ["A", "C", "A", "C"]
        prev = None
        for i, city in enumerate(path):
            rows.append((u, i + 1, city, t0 + dt.timedelta(days=10 * i + u % 3), prev))
            prev = city
    arr = spark.createDataFrame(rows, "user_id long, seq int, city string, arrived_at timestamp_ntz, from_city string")
    r = learning.next_city_accuracy(arr, t0 + dt.timedelta(days=30)).first()
    assert r.moves > 0 and r.accuracy > r.baseline and r.accuracy >= 0.8
    pred = {x.user_id: x.predicted_city for x in learning.next_city_prediction(arr).collect()}
    assert pred[1] == "A"


def test_forecast_equals_weighted_least_squares(spark):
    weeks = [dt.date(2022, 1, 3) + dt.timedelta(days=7 * i) for i in range(11)]
    counts = [5, 7, 6, 9, 0, 11, 12, 14, 13, 16]
    rows = []
    for w, n in zip(weeks, counts):
        rows += [("1", w, 1)] * n
    # Zone 2 fell silent; the last week is not over.
    rows += [("1", weeks[4], 0), ("2", weeks[0], 1), ("1", weeks[10], 1)]
    df = spark.createDataFrame(rows, "zone_id string, week date, is_msg int")
    got = {r.zone_id: r for r in learning.zone_activity_forecast(df, weeks[10] + dt.timedelta(days=3)).collect()}
    x = np.arange(-10, 0, dtype=float)
    slope, icpt = np.polyfit(x, np.array(counts, dtype=float), 1, w=np.sqrt(2 ** ((x + 1) / 4)))
    assert {r.week for r in got.values()} == {weeks[10]}
    assert abs(got["1"].forecast - icpt) < 1e-6 and got["1"].weeks_used == 10
    assert got["2"].last_week_messages == 0 and 0 <= got["2"].forecast < 0.2


def test_busy_account_counts_as_one_user(spark):
    t0 = dt.datetime(2022, 1, 1)
    hops = [(1, 2 * i + 1, "A", t0, "B" if i else None) for i in range(50)] + [(1, 2 * i + 2, "B", t0, "A") for i in range(50)]
    others = [row for u in range(2, 5) for row in ((u, 1, "A", t0, None), (u, 2, "C", t0, "A"))]
    arr = spark.createDataFrame(hops + others, "user_id long, seq int, city string, arrived_at timestamp_ntz, from_city string")
    assert {r.from_city: r.predicted_city for r in learning.transition_model(arr).collect()}["A"] == "C"


def test_area_under_curve(spark):
    rng = np.random.default_rng(1)
    rows = [(float(s), float(y)) for s, y in zip(rng.integers(0, 20, 300), rng.integers(0, 2, 300))]
    ones, zeros = ([s for s, y in rows if y == k] for k in (1, 0))
    expected = np.mean([(a > b) + (a == b) / 2 for a in ones for b in zeros])
    df = spark.createDataFrame(rows, "s double, label double")
    assert abs(learning.area_under_curve(df, "s") - expected) < 1e-9
    assert learning.area_under_curve(df.where("label = 1"), "s") is None


def _crowd(spark, n=60):
    """Made-up log: ``n`` users of one channel in one spot, of whom some write to each other later."""
    early, late = dt.date(2022, 1, 1), dt.date(2022, 3, 1)
    spot = [(u, None, None, None, -33.8 + u * 1e-5, 151.2, early) for u in range(n)]
    follows = [(None, None, u, 1, None, None, early) for u in range(n)]
    talks = [(u, u + 1, None, None, None, None, late) for u in range(0, n - 1, 2)]
    ts = F.lit(dt.datetime(2022, 1, 1)).cast("timestamp_ntz")
    flat = spark.createDataFrame(spot + follows + talks, "message_from long, message_to long, subscription_user long, subscription_channel long, lat double, lon double, date date")
    zones = spark.createDataFrame([("1", "Sydney", -33.8, 151.2, "Australia/Sydney")], "zone_id string, city string, lat double, lon double, timezone string")
    return flat.withColumns({"message_ts": ts, "datetime": ts}), zones


def test_training_pairs_are_labelled_and_merged(spark):
    flat, zones = _crowd(spark)
    train = learning.friend_link_training_set(flat, zones, dt.date(2022, 2, 1))
    assert {(r.user_left, r.user_right) for r in train.where("label = 1").collect()} == {(u, u + 1) for u in range(0, 59, 2)}
    merged = learning.merge_alike(train)
    assert train.count() == 60 * 59 / 2 == merged.agg(F.sum("weight")).first()[0]
    # Far fewer rows than pairs are kept for training.
    assert merged.count() < 20


def test_holdout_counts_every_pair(spark):
    flat, zones = _crowd(spark)
    r = learning.friend_link_holdout(flat, zones, dt.date(2022, 2, 1))
    (row,) = r.collect()
    assert (row.pairs, row.positives, row.baseline_auc) == (60 * 59 // 2, 30, 0.5)


def test_cells_far_from_borders_move_as_one(spark):
    rng = np.random.default_rng(4)
    spots = [("1", float(-33.8 + rng.uniform(0, 0.05)), float(151.2 + rng.uniform(0, 0.05))) for _ in range(3000)]
    points = spark.createDataFrame(spots, "zone_id string, lat double, lon double").coalesce(1)
    centres = spark.createDataFrame([("1", 1, -33.8, 151.2), ("1", 2, -33.75, 151.25)], "zone_id string, cluster int, clat double, clon double")
    moved = learning._movable(learning._cells(points), centres)
    # Only the points of cells on the border are judged one by one.
    assert moved.count() < 1500

    def sizes(df, n):
        return {r.cluster: r.n for r in learning._nearest_centre(df, centres).groupBy("cluster").agg(F.sum(n).alias("n")).collect()}

    assert sizes(moved, F.col("n")) == sizes(points, F.lit(1))
