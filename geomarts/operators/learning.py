"""Models learned from the event log: activity hotspots, next city, weekly
forecasts and which recommendations turn into conversations.

All training runs as Spark jobs over the whole log: k-means iterates joins
and grouped means, the next-city model is a transition count table, the
forecast is a per-zone least-squares fit written with SQL aggregates, and
link prediction uses Spark ML's distributed logistic regression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.session import materialize

# Centres up to this many are sent to every task; more are joined by zone.
MAX_BROADCAST_CENTRES = 100_000


# Side in degrees of the cells that k-means moves as a whole.
CELL = 0.005


def _cells(points: DataFrame) -> DataFrame:
    """Points (zone_id, lat, lon) by small cell: their number, sums and positions, the
    middle (lat, lon) and how far from it they reach. A cell that several partitions hold
    has a row for each, so no row holds more than a partition.
    """
    at = [F.floor(F.col(c) / CELL).alias(f"cell_{c}") for c in ("lat", "lon")]
    grouped = points.select("zone_id", "lat", "lon", *at, F.spark_partition_id().alias("part")).groupBy("zone_id", "cell_lat", "cell_lon", "part").agg(
        F.count("*").alias("n"), F.collect_list(F.struct("lat", "lon")).alias("spots"),
        *[f(c).alias(f"{name}_{c}") for c in ("lat", "lon") for name, f in (("sum", F.sum), ("min", F.min), ("max", F.max))])
    middle = [((F.col(f"min_{c}") + F.col(f"max_{c}")) / 2).alias(c) for c in ("lat", "lon")]
    corners = [haversine_km("lat", "lon", f"{a}_lat", f"{b}_lon") for a in ("min", "max") for b in ("min", "max")]
    return grouped.select("*", *middle).select("zone_id", "lat", "lon", "n", "sum_lat", "sum_lon", "spots", F.greatest(*corners).alias("reach"))


def _movable(cells: DataFrame, centres: DataFrame) -> DataFrame:
    """Cells whose points all have the same nearest centre, as one row each, and the
    points of the others: zone_id, lat, lon, n, sum_lat, sum_lon.

    The nearest centre of a cell's middle is that of all its points if the next one is
    farther by more than twice the cell's reach.
    """
    per_zone = centres.groupBy("zone_id").agg(F.collect_list(F.struct("clat", "clon")).alias("cs"))
    near = F.array_sort(F.transform("cs", lambda c: haversine_km(F.col("lat"), F.col("lon"), c["clat"], c["clon"])))
    judged = cells.join(F.broadcast(per_zone) if centres.count() <= MAX_BROADCAST_CENTRES else per_zone, "zone_id").withColumn("near", near)
    whole = (F.size("near") == 1) | (F.get("near", F.lit(1)) - F.get("near", F.lit(0)) > 2 * F.col("reach") + 1e-6)
    one = F.array(F.struct("lat", "lon", "n", "sum_lat", "sum_lon"))
    single = F.transform("spots", lambda s: F.struct(
        s["lat"].alias("lat"), s["lon"].alias("lon"), F.lit(1).cast("long").alias("n"), s["lat"].alias("sum_lat"), s["lon"].alias("sum_lon")))
    return judged.select("zone_id", F.explode(F.when(whole, one).otherwise(single)).alias("p")).select("zone_id", "p.*")


def _nearest_centre(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Attach each point's nearest centre of its zone (cluster id and distance)."""
    per_zone = centres.groupBy("zone_id").agg(
        F.collect_list(F.struct("cluster", "clat", "clon")).alias("cs")
    )
    few = centres.count() <= MAX_BROADCAST_CENTRES
    j = points.join(F.broadcast(per_zone) if few else per_zone, "zone_id")
    best = F.array_min(
        F.transform(
            "cs",
            lambda c: F.struct(
                haversine_km(F.col("lat"), F.col("lon"), c["clat"], c["clon"]).alias("d"), c["cluster"].alias("cluster")
            ),
        )
    )
    return j.withColumn("__b", best).select(
        *points.columns, F.col("__b.cluster").alias("cluster"), F.col("__b.d").alias("dist_km")
    )


def kmeans_hotspots(points: DataFrame, k: int = 5, tol_km: float = 0.001) -> DataFrame:
    """k-means on (lat, lon) inside each zone.

    ``points`` holds zone_id, city, lat, lon (one row per located message).
    Initial centres are the k distinct positions per zone with the smallest
    hash (deterministic, spread out); each round assigns points to the
    nearest centre of their zone and moves centres to their members' mean,
    until no centre moves more than ``tol_km``. Points that lie close together and
    far from the border between two centres are moved as one. Columns: zone_id, city,
    cluster, center_lat, center_lon, messages, mean_distance_km, iterations.
    """
    pts = points.select("zone_id", "city", "lat", "lon").checkpoint()
    w = Window.partitionBy("zone_id").orderBy(F.xxhash64("lat", "lon"), "lat", "lon")
    centres = (
        pts.select("zone_id", "lat", "lon").distinct()
        .withColumn("cluster", F.row_number().over(w))
        .where(F.col("cluster") <= k)
        .select("zone_id", "cluster", F.col("lat").alias("clat"), F.col("lon").alias("clon"))
        .checkpoint()
    )
    cells = _cells(pts).checkpoint()
    it = 0
    while True:
        it += 1
        assigned = _nearest_centre(_movable(cells, centres), centres)
        moved = assigned.groupBy("zone_id", "cluster").agg(
            *[(F.sum(f"sum_{c}") / F.sum("n")).alias(f"n{c}") for c in ("lat", "lon")]
        )
        new = (
            centres.join(moved, ["zone_id", "cluster"], "left")
            .select(
                "zone_id", "cluster",
                F.coalesce("nlat", "clat").alias("clat"),
                F.coalesce("nlon", "clon").alias("clon"),
                haversine_km("clat", "clon", F.coalesce("nlat", "clat"), F.coalesce("nlon", "clon")).alias("shift"),
            )
            .checkpoint()
        )
        shift = new.agg(F.max("shift")).first()[0]
        centres = new.drop("shift")
        if shift is None or shift <= tol_km:
            break
    final = _nearest_centre(pts, centres)
    stats = final.groupBy("zone_id", "cluster").agg(
        F.first("city").alias("city"), F.count(F.lit(1)).alias("messages"), F.avg("dist_km").alias("mean_distance_km")
    )
    return stats.join(centres, ["zone_id", "cluster"]).select(
        "zone_id", "city", "cluster",
        F.col("clat").alias("center_lat"), F.col("clon").alias("center_lon"),
        "messages", "mean_distance_km", F.lit(it).alias("iterations"),
    )


def transition_model(arrivals: DataFrame) -> DataFrame:
    """First-order Markov model of moves: per from_city the likeliest next city.

    Each user's moves out of a city count as shares that add up to one, so an
    account that hops between cities all day weighs as much as anyone. Ties go to
    the alphabetically smaller city. Columns: from_city, predicted_city,
    probability, moves.
    """
    own = (
        arrivals.where(F.col("seq") > 1)
        .groupBy("user_id", "from_city", "city")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = own.groupBy("user_id", "from_city").agg(F.sum("n").alias("all"))
    moves = (
        own.join(total, ["user_id", "from_city"])
        .groupBy("from_city", "city")
        # Rounded, as the order of adding must not decide ties.
        .agg(F.round(F.sum(F.col("n") / F.col("all")), 9).alias("weight"), F.sum("n").alias("n"))
    )
    return moves.groupBy("from_city").agg(
        F.min(F.struct((-F.col("weight")).alias("neg"), "city")).alias("best"),
        F.sum("weight").alias("weight"),
        F.sum("n").alias("moves"),
    ).select(
        "from_city",
        F.col("best.city").alias("predicted_city"),
        (-F.col("best.neg") / F.col("weight")).alias("probability"),
        "moves",
    )


def next_city_prediction(arrivals: DataFrame) -> DataFrame:
    """Predict each user's next city from their current one with the transition model."""
    current = arrivals.groupBy("user_id").agg(F.max_by("city", "seq").alias("current_city"))
    model = transition_model(arrivals)
    return current.join(model, current.current_city == model.from_city, "left").select(
        "user_id", "current_city", "predicted_city", F.coalesce("probability", F.lit(0.0)).alias("probability")
    )


def next_city_accuracy(arrivals: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Held-out check: train on arrivals before ``cutoff``, score the moves after.

    Returns one row: moves scored, hits, accuracy, and the hit rate of always
    predicting the overall most common destination (a baseline).
    """
    train = arrivals.where(F.col("arrived_at") < F.lit(cutoff))
    test = arrivals.where((F.col("arrived_at") >= F.lit(cutoff)) & (F.col("seq") > 1))
    model = transition_model(train)
    top = (
        train.where(F.col("seq") > 1).groupBy("city").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), "city")).alias("b"))
        .select(F.col("b.city").alias("top_city"))
    )
    scored = test.join(model, "from_city", "left").withColumn("top_city", top.scalar())
    return scored.agg(
        F.count(F.lit(1)).alias("moves"),
        F.sum((F.col("predicted_city") == F.col("city")).cast("int")).alias("hits"),
        F.avg(F.coalesce((F.col("predicted_city") == F.col("city")).cast("double"), F.lit(0.0))).alias("accuracy"),
        F.avg(F.coalesce((F.col("top_city") == F.col("city")).cast("double"), F.lit(0.0))).alias("baseline"),
    )


def zone_activity_forecast(rows: DataFrame, last_day: dt.date, half_life_weeks: float = 4) -> DataFrame:
    """Message count per zone in the week after the last finished one.

    ``rows`` has zone_id, week (its Monday) and is_msg; the log ends on
    ``last_day``, and a week that it doesn't cover to its Sunday is left out. Every
    zone's whole history since its first message, silent weeks as zeros, is fitted
    with a weighted least-squares line; a week counts half of one that is
    ``half_life_weeks`` later. The forecast is never below zero. Columns: zone_id,
    week (the forecast week, the same for all), forecast, last_week_messages,
    weeks_used.
    """
    coming = last_day + dt.timedelta(days=1)
    coming -= dt.timedelta(days=coming.weekday())
    weekly = materialize(
        rows.where(F.col("week") < F.lit(coming)).groupBy("zone_id", "week").agg(F.sum("is_msg").cast("double").alias("messages"))
    )
    spine = weekly.where("messages > 0").groupBy("zone_id").agg(F.min("week").alias("first")).select(
        "zone_id", F.explode(F.sequence("first", F.lit(coming - dt.timedelta(days=7)), F.expr("INTERVAL 7 DAYS"))).alias("week")
    )
    x = F.datediff("week", F.lit(coming)) / 7
    series = spine.join(weekly, ["zone_id", "week"], "left").select(
        "zone_id", x.alias("x"), F.coalesce("messages", F.lit(0.0)).alias("y"), F.pow(F.lit(2.0), (x + 1) / half_life_weeks).alias("w")
    )
    sums = series.groupBy("zone_id").agg(
        *[F.sum(e).alias(n) for n, e in {
            "w": F.col("w"), "wx": F.col("w") * F.col("x"), "wy": F.col("w") * F.col("y"),
            "wxx": F.col("w") * F.col("x") ** 2, "wxy": F.col("w") * F.col("x") * F.col("y"),
        }.items()],
        F.max_by("y", "x").alias("last_week_messages"),
        F.count(F.lit(1)).alias("weeks_used"),
    )
    # The line's value at x = 0, the coming week; one week alone gives no slope.
    line = (F.col("wxx") * F.col("wy") - F.col("wx") * F.col("wxy")) / (F.col("w") * F.col("wxx") - F.col("wx") ** 2)
    return sums.select(
        "zone_id",
        F.lit(coming).alias("week"),
        F.greatest(F.lit(0.0), F.when(F.col("weeks_used") > 1, line).otherwise(F.col("wy") / F.col("w"))).alias("forecast"),
        "last_week_messages",
        "weeks_used",
    )


def _sent(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("message_from").isNotNull()).groupBy(F.col("message_from").alias("user_id")).agg(
        F.count(F.lit(1)).alias("messages")
    )


FEATURES = ["shared_channels", "distance_km", "l_act", "r_act"]


def _candidates(flat: DataFrame, zones: DataFrame, radius_km: float, talked: DataFrame | None = None) -> DataFrame:
    """Candidate pairs with the model's features: shared channels, distance, both users'
    activity. With ``talked`` (contacts) also ``label``, 1 if it holds the pair."""
    from geomarts.operators import social

    def activity(side: str) -> Column:
        return F.log1p(F.coalesce(F.col(f"{side}_about.messages"), F.lit(0))).alias(f"{side}_act")

    label = [] if talked is None else [F.col("is_marked").cast("double").alias("label")]
    pairs = social.candidate_pairs(flat, zones, radius_km, about=_sent(flat), marked=talked)
    return pairs.select("user_left", "user_right", "shared_channels", "distance_km", activity("l"), activity("r"), *label)


def friend_link_training_set(flat: DataFrame, zones: DataFrame, cutoff: dt.date, radius_km: float = 1.0) -> DataFrame:
    """Recommendations as they stood before ``cutoff``, labelled 1 if the pair
    exchanged a direct message on or after it."""
    from geomarts.operators import social

    before = flat.where(F.col("date") < F.lit(cutoff))
    return _candidates(before, zones, radius_km, social.contacts(flat.where(F.col("date") >= F.lit(cutoff))))


def merge_alike(train: DataFrame) -> DataFrame:
    """One row for all training pairs with the same label that hardly differ: their mean
    features, and their number as ``weight``.

    Pairs grow with the square of a crowd. Their features don't: they are alike if they
    share as many channels, their distances round to the same 10 m and the logarithms of
    both users' messages to the same tenth. Every pair counts.
    """
    alike = [F.round("distance_km", 2).alias("d"), F.round("l_act", 1).alias("l"), F.round("r_act", 1).alias("r")]
    means = [F.avg(c).alias(c) for c in FEATURES if c != "shared_channels"]
    return train.groupBy("label", "shared_channels", *alike).agg(*means, F.count("*").cast("double").alias("weight")).drop("d", "l", "r")


def friend_link_prediction(flat: DataFrame, zones: DataFrame, cutoff: dt.date, radius_km: float = 1.0, talked: DataFrame | None = None) -> DataFrame:
    """Score current recommendations by how likely the pair is to start talking.

    A logistic regression (Spark ML, trained distributed) learns from the
    recommendations before ``cutoff`` which ones turned into a direct
    message afterwards; it then scores today's recommendations. With a
    single class in training the score is that class's rate. Pairs are neither
    stored nor shuffled.
    Columns: user_left, user_right, shared_channels, distance_km, score, and with
    ``talked`` (contacts) ``label``, 1 if it holds the pair.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    train = materialize(merge_alike(friend_link_training_set(flat, zones, cutoff, radius_km)))
    feats = _candidates(flat, zones, radius_km, talked)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    columns = ["user_left", "user_right", "shared_channels", "distance_km"]
    label = [] if talked is None else ["label"]
    stats = train.agg(F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("ones")).first()
    if not stats.n or stats.ones in (0.0, stats.n):
        return feats.select(*columns, F.lit(stats.ones / stats.n if stats.n else 0.0).alias("score"), *label)
    model = LogisticRegression(maxIter=50, regParam=0.01, featuresCol="features", labelCol="label", weightCol="weight").fit(
        assembler.transform(train)
    )
    scored = model.transform(assembler.transform(feats))
    return scored.select(*columns, vector_to_array("probability")[1].alias("score"), *label)


def area_under_curve(scored: DataFrame, score: str) -> float | None:
    """Share of all (label 1, label 0) combinations in which the row labelled 1
    scores higher; equal scores count half. None without one of the labels."""
    return _area_of_counts(scored.select(score, F.col("label").alias("ones"), (1 - F.col("label")).alias("zeros")), score)


def _area_of_counts(counts: DataFrame, score: str) -> float | None:
    """``area_under_curve`` of rows that stand for several ones and zeros with one score.

    Rows are ordered in ranges: each range needs only the number of zeros below
    it, so no task sees all scores.
    """
    by_score = counts.groupBy(score).agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    ranges = materialize(by_score.repartitionByRange(score).withColumn("range", F.spark_partition_id()))
    below = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("range").agg(F.sum("zeros").alias("n")).select("range", F.coalesce(F.sum("n").over(below), F.lit(0.0)).alias("before"))
    lower = Window.partitionBy("range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("ones") * (F.col("before") + F.coalesce(F.sum("zeros").over(lower), F.lit(0.0)) + F.col("zeros") / 2)
    r = ranges.join(before, "range").select(wins.alias("wins"), "ones", "zeros").agg(F.sum("wins").alias("wins"), F.sum("ones").alias("p"), F.sum("zeros").alias("n")).first()
    return r.wins / (r.p * r.n) if r.p and r.n else None


def friend_link_holdout(flat: DataFrame, zones: DataFrame, cutoff: dt.date, train_days: int = 28) -> DataFrame:
    """How well link prediction orders the pairs recommended before ``cutoff``.

    The model sees earlier rows only: it learns from the recommendations that stood
    ``train_days`` before the cutoff. Pairs with a direct message from the cutoff on
    are positive. One row: cutoff, pairs, positives, auc, and baseline_auc with the
    number of shared channels as the score. The model's score is taken here as log-odds
    to four decimals, so that there are far fewer scores than pairs.
    """
    from geomarts.operators import social

    earlier = flat.where(F.col("date") < F.lit(cutoff))
    talked = social.contacts(flat.where(F.col("date") >= F.lit(cutoff)))
    scored = friend_link_prediction(earlier, zones, cutoff - dt.timedelta(days=train_days), talked=talked)
    yes, no = (F.log(F.greatest(p, F.lit(1e-300))) for p in (F.col("score"), 1 - F.col("score")))
    counts = materialize(scored.groupBy(F.round(yes - no, 4).alias("log_odds"), "shared_channels").agg(
        F.sum("label").alias("ones"), F.sum(1 - F.col("label")).alias("zeros")))
    n = counts.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).cast("long").alias(c) for c in ("ones", "zeros")]).first()
    return flat.sparkSession.createDataFrame(
        [(cutoff, n.ones + n.zeros, n.ones, _area_of_counts(counts, "log_odds"), _area_of_counts(counts, "shared_channels"))],
        "cutoff date, pairs bigint, positives bigint, auc double, baseline_auc double",
    )
