"""Activity reports over users, zones and channels.

Every report is a grouping over a key with a bounded number of groups per
row (user, zone, date, channel); Spark's partial aggregation reduces hot
keys inside each task before the shuffle. Shares use a window over the
already aggregated table, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.events import event_flags
from geomarts.functions.time import event_time, local_time, month_start, week_start
from geomarts.operators.zones import nearest_zone


def _located(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def user_activity_profile(flat: DataFrame, zones: DataFrame) -> DataFrame:
    """Per actor: kinds of activity, first and last activity, distinct zones."""
    z = nearest_zone(
        flat.where(F.col("actor").isNotNull()).select(
            "actor", "message_from", "message_to", "reaction_from", "subscription_user",
            event_time().alias("t"), "lat", "lon",
        ),
        zones,
    )
    a = F.col("actor")
    return z.groupBy(a.alias("user_id")).agg(
        F.count(F.when(F.col("message_from") == a, 1)).alias("messages"),
        F.count(F.when(F.col("reaction_from") == a, 1)).alias("reactions"),
        F.count(F.when(F.col("subscription_user") == a, 1)).alias("subscriptions"),
        F.count(F.when((F.col("message_from") == a) & F.col("message_to").isNotNull(), 1)).alias("direct_sent"),
        F.min("t").alias("first_seen"),
        F.max("t").alias("last_seen"),
        F.count_distinct("zone_id").alias("zones"),
    )


def city_travel_flows(arrivals: DataFrame) -> DataFrame:
    """Origin-destination counts of moves between cities (first arrivals excluded)."""
    return (
        arrivals.where(F.col("seq") > 1)
        .groupBy(F.col("from_city"), F.col("city").alias("to_city"))
        .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users"))
    )


def profile_with_return(stays: DataFrame, min_days: int = 27) -> DataFrame:
    """Per user: act_city, local_time, home_city and the time of the last arrival."""
    long_stay = F.when(F.col("days") >= min_days, F.struct("end_date", "run_id", "city"))
    agg = stays.groupBy("user_id").agg(
        F.max_by(F.struct("city", "timezone", "last_time", "first_time"), "run_id").alias("cur"),
        F.max(long_stay).alias("home"),
    )
    return agg.select(
        "user_id",
        F.col("cur.city").alias("act_city"),
        local_time(F.col("cur.last_time"), F.col("cur.timezone")).alias("local_time"),
        F.col("home.city").alias("home_city"),
        F.col("cur.first_time").alias("away_since"),
    )


def city_residents(profile: DataFrame) -> DataFrame:
    """Per city: residents (home), present (current), both, and visitors."""
    home = profile.where(F.col("home_city").isNotNull()).select(
        F.col("home_city").alias("city"), F.lit(1).alias("res"), F.lit(0).alias("pres"), F.lit(0).alias("both")
    )
    cur = profile.where(F.col("act_city").isNotNull()).select(
        F.col("act_city").alias("city"),
        F.lit(0).alias("res"),
        F.lit(1).alias("pres"),
        F.coalesce((F.col("home_city") == F.col("act_city")).cast("int"), F.lit(0)).alias("both"),
    )
    return (
        home.unionByName(cur)
        .groupBy("city")
        .agg(
            F.sum("res").cast("long").alias("residents"),
            F.sum("pres").cast("long").alias("present"),
            F.sum("both").cast("long").alias("present_residents"),
        )
        .withColumn("visitors", F.col("present") - F.col("present_residents"))
    )


def users_away_from_home(profile: DataFrame) -> DataFrame:
    """Users whose current city differs from their home city."""
    return profile.where(
        F.col("home_city").isNotNull() & (F.col("home_city") != F.col("act_city"))
    ).select("user_id", "home_city", "act_city", "local_time", "away_since")


def zone_local_hour_activity(flat: DataFrame, zones: DataFrame) -> DataFrame:
    """Messages per zone and local hour of day, with senders and share of the zone."""
    rows = _located(flat).where(F.col("message_id").isNotNull()).select(
        "message_from", event_time().alias("t"), "lat", "lon"
    ).where(F.col("t").isNotNull())
    z = nearest_zone(rows, zones).withColumn("local_hour", F.hour(local_time("t", "timezone")))
    agg = z.groupBy("zone_id", "local_hour").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("message_from").alias("senders")
    )
    return agg.withColumn(
        "share", F.col("messages") / F.sum("messages").over(Window.partitionBy("zone_id"))
    )


def zone_daily_activity(flat: DataFrame, zones: DataFrame) -> DataFrame:
    """Per (date, zone): events, flagged counts and distinct active users."""
    rows = _located(flat).select("actor", *event_flags(), "date", "lat", "lon")
    return nearest_zone(rows, zones).groupBy("date", "zone_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("is_msg").cast("long").alias("messages"),
        F.sum("is_react").cast("long").alias("reactions"),
        F.sum("is_sub").cast("long").alias("subscriptions"),
        F.count_distinct("actor").alias("active_users"),
    )


def channel_stats(flat: DataFrame, subs: DataFrame) -> DataFrame:
    """Per channel: subscribers, posts, posters and subscriber pairs."""
    s = subs.groupBy("channel_id").agg(F.count(F.lit(1)).alias("subscribers"))
    p = (
        flat.where(F.col("message_channel_to").isNotNull())
        .groupBy(F.col("message_channel_to").alias("channel_id"))
        .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("message_from").alias("posters"))
    )
    j = s.join(p, "channel_id", "full")
    n = F.coalesce(F.col("subscribers"), F.lit(0))
    return j.select(
        "channel_id",
        n.alias("subscribers"),
        F.coalesce(F.col("posts"), F.lit(0)).alias("posts"),
        F.coalesce(F.col("posters"), F.lit(0)).alias("posters"),
        (n * (n - 1) / 2).cast("long").alias("subscriber_pairs"),
    )


def channel_zone_reach(subs: DataFrame, positions: DataFrame) -> DataFrame:
    """Subscribers per channel and zone of their last position, with the share."""
    agg = (
        subs.select("user_id", "channel_id")
        .join(positions.select("user_id", "zone_id"), "user_id")
        .groupBy("channel_id", "zone_id")
        .agg(F.count(F.lit(1)).alias("subscribers"))
    )
    return agg.withColumn(
        "share", F.col("subscribers") / F.sum("subscribers").over(Window.partitionBy("channel_id"))
    )


def recommendation_counts_per_zone(recs: DataFrame) -> DataFrame:
    """Per zone: recommended pairs and distinct users involved (one pass: each
    pair contributes its two ends, the left end counting the pair)."""
    ends = recs.select(
        "zone_id",
        F.explode(F.array(
            F.struct(F.col("user_left").alias("u"), F.lit(1).alias("is_left")),
            F.struct(F.col("user_right").alias("u"), F.lit(0).alias("is_left")),
        )).alias("e"),
    )
    return ends.groupBy("zone_id").agg(
        F.sum("e.is_left").cast("long").alias("pairs"), F.count_distinct("e.u").alias("users")
    )


def best_of_each(rows: DataFrame, k: int, held: int = 500_000) -> DataFrame:
    """Drop rows (user_id, candidate_id, shared_channels, distance_km) that can't be among
    their user's best ``k``. Each task looks at about ``held`` rows at a time, so some
    users may keep more than ``k`` rows. Nothing is sorted as a whole or shuffled.
    """

    def best(frames: list[pd.DataFrame]) -> pd.DataFrame:
        f = pd.concat(frames, ignore_index=True)
        f = f.iloc[np.lexsort((f["candidate_id"], f["distance_km"], -f["shared_channels"], f["user_id"]))]
        return f[f.groupby("user_id").cumcount() < k]

    def dropped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames, n = [], 0
        for batch in batches:
            frames.append(batch)
            n += len(batch)
            if n >= held:
                frames = [best(frames)]
                n = len(frames[0])
                if n > held // 2:
                    yield frames[0]
                    frames, n = [], 0
        if frames:
            yield best(frames)

    return rows.mapInPandas(dropped, rows.schema)


def ranked_recommendations(cands: DataFrame, k: int = 5) -> DataFrame:
    """Top-k suggestions per user by shared channels, then distance, then id.

    Pairs grow with the square of a crowd, so each task drops most of them as they are
    found, and only the rest is shuffled and sorted.
    """
    ends = [F.struct(F.col(a).alias("user_id"), F.col(b).alias("candidate_id")) for a, b in (("user_left", "user_right"), ("user_right", "user_left"))]
    both = cands.select(F.explode(F.array(*ends)).alias("e"), "shared_channels", "distance_km").select("e.*", "shared_channels", "distance_km")
    w = Window.partitionBy("user_id").orderBy(F.desc("shared_channels"), "distance_km", "candidate_id")
    return (
        best_of_each(both, k).withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "candidate_id", "shared_channels", "distance_km")
    )


def zone_reaction_mix(flat: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly reaction types per zone with their share."""
    rows = _located(flat).where(F.col("reaction_from").isNotNull()).select("reaction_type", "date", "lat", "lon")
    agg = (
        nearest_zone(rows, zones)
        .withColumn("month", month_start("date"))
        .groupBy("month", "zone_id", "reaction_type")
        .agg(F.count(F.lit(1)).alias("reactions"))
    )
    return agg.withColumn(
        "share", F.col("reactions") / F.sum("reactions").over(Window.partitionBy("month", "zone_id"))
    )


def hotspot_cells(flat: DataFrame, k: int = 100, cell: float = 0.01) -> DataFrame:
    """The k busiest grid cells of ``cell`` degrees by located messages.

    Cells are aggregated with map-side combine; the top-k is Spark's
    take-ordered (per-partition top-k, then a merge of k rows per task).
    """
    rows = flat.where(F.col("message_from").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    agg = rows.groupBy(
        F.floor(F.col("lat") / F.lit(cell)).cast("long").alias("cell_lat"),
        F.floor(F.col("lon") / F.lit(cell)).cast("long").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("message_from").alias("senders"))
    order = [F.desc("messages"), "cell_lat", "cell_lon"]
    top = agg.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "cell_lat", "cell_lon", "messages", "senders"
    )


def _micros(t: str):
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(t))


def dm_response_time(flat: DataFrame, hours: int = 1) -> DataFrame:
    """For each direct message, the first reply from the recipient, if any.

    Both directions of a conversation are keyed by the unordered pair and cut
    into ``hours``-wide slices, so one very busy pair never lands in one
    task. Inside a slice the earliest later message of the other direction
    is a running minimum over a growing frame (time descending); across
    slices it is the earliest opposite message of any later slice, a suffix
    minimum over one summary row per slice. The reply is the smaller of the
    two (ties to the smaller message id).
    """
    from geomarts.operators.trajectory import time_slice

    t = F.coalesce("message_ts", "datetime")
    dm = flat.where(
        F.col("message_from").isNotNull()
        & F.col("message_to").isNotNull()
        & (F.col("message_from") != F.col("message_to"))
        & t.isNotNull()
    ).select(
        "message_id",
        F.col("message_from").alias("sender"),
        F.col("message_to").alias("recipient"),
        t.alias("sent_at"),
    )
    dm = (
        dm.withColumn("u1", F.least("sender", "recipient"))
        .withColumn("u2", F.greatest("sender", "recipient"))
        .withColumn("fwd", F.col("sender") == F.col("u1"))
        .withColumn("us", _micros("sent_at"))
        .withColumn("sl", time_slice("sent_at", hours))
    )
    cand = F.struct("us", "message_id", "sent_at")
    w = Window.partitionBy("u1", "u2", "sl").orderBy(F.desc("us")).rangeBetween(Window.unboundedPreceding, -1)
    inside = dm.withColumn("in_fwd", F.min(F.when(F.col("fwd"), cand)).over(w)).withColumn(
        "in_bwd", F.min(F.when(~F.col("fwd"), cand)).over(w)
    )
    firsts = dm.groupBy("u1", "u2", "sl").agg(
        F.min(F.when(F.col("fwd"), cand)).alias("f_fwd"), F.min(F.when(~F.col("fwd"), cand)).alias("f_bwd")
    )
    w_sl = Window.partitionBy("u1", "u2").orderBy(F.desc("sl")).rowsBetween(Window.unboundedPreceding, -1)
    later = firsts.select(
        "u1", "u2", "sl",
        F.min("f_fwd").over(w_sl).alias("later_fwd"),
        F.min("f_bwd").over(w_sl).alias("later_bwd"),
    )
    both = inside.join(later, ["u1", "u2", "sl"], "left")
    reply = F.when(
        F.col("fwd"), F.least(F.col("in_bwd"), F.col("later_bwd"))
    ).otherwise(F.least(F.col("in_fwd"), F.col("later_fwd")))
    out = both.withColumn("reply", reply)
    return out.select(
        "message_id", "sender", "recipient", "sent_at",
        F.col("reply.message_id").alias("reply_id"),
        F.col("reply.sent_at").alias("replied_at"),
        ((F.col("reply.us") - F.col("us")) / F.lit(1e6)).alias("response_seconds"),
    )


def churned_users(flat: DataFrame, as_of=None, idle_days: int = 30) -> DataFrame:
    """Actors silent for at least ``idle_days`` at ``as_of`` (default: last date in the log)."""
    as_of_col = F.lit(as_of) if as_of is not None else flat.select(F.max("date")).scalar()
    rows = flat.where(F.col("actor").isNotNull() & (F.col("date") <= as_of_col))
    last = rows.groupBy(F.col("actor").alias("user_id")).agg(F.max(event_time()).alias("last_seen"))
    idle = F.datediff(as_of_col, F.to_date("last_seen"))
    return (
        last.where(F.col("last_seen").isNotNull())
        .withColumn("idle", idle)
        .where(F.col("idle") >= idle_days)
        .select("user_id", "last_seen", "idle")
    )


def weekly_zone_retention(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """Cohorts by week and zone of the first located event, active per later week."""
    cohort = firsts.select("user_id", F.col("week").alias("cohort_week"), "zone_id")
    active = rows.where(F.col("actor").isNotNull()).select(F.col("actor").alias("user_id"), "week").distinct()
    sizes = cohort.groupBy("cohort_week", "zone_id").agg(F.count(F.lit(1)).alias("cohort_size"))
    act = (
        cohort.join(active, "user_id")
        .withColumn("weeks_after", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .where(F.col("weeks_after") >= 0)
        .groupBy("cohort_week", "zone_id", "weeks_after")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return act.join(sizes, ["cohort_week", "zone_id"]).select(
        "cohort_week", "zone_id", "weeks_after", "cohort_size", "active_users"
    )


def stay_length_by_city(stays: DataFrame, min_days: int = 27) -> DataFrame:
    """Per city: stays, users, mean and longest stay, and home-length stays."""
    return stays.groupBy("city").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct("user_id").alias("users"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
        F.count(F.when(F.col("days") >= min_days, 1)).alias("long_stays"),
    )


def monthly_active_users(rows: DataFrame) -> DataFrame:
    """Distinct active actors and events per month and zone."""
    return (
        rows.where(F.col("actor").isNotNull())
        .groupBy("month", "zone_id")
        .agg(F.count_distinct("actor").alias("active_users"), F.count(F.lit(1)).alias("events"))
    )


def registrations_per_zone_week(flat: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct registered users per month, week and zone."""
    rows = _located(flat).where(F.col("registration_user").isNotNull()).select("registration_user", "date", "lat", "lon")
    return (
        nearest_zone(rows, zones)
        .withColumn("month", month_start("date"))
        .withColumn("week", week_start("date"))
        .groupBy("month", "week", "zone_id")
        .agg(F.count_distinct("registration_user").alias("registrations"))
    )
