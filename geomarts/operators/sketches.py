"""Approximate distinct counts and quantiles with mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which Spark
builds per task and merges, so a bucket's cost is a fixed-size sketch no
matter how many actors it holds. Quantiles use ``percentile_approx``
(Greenwald-Khanna summaries, merged across tasks) with a relative rank
accuracy of 1/``QUANTILE_ACCURACY``; summaries of up to that many values
are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.time import week_start

# log2 of HLL buckets: relative standard error ~ 1.04 / sqrt(2^14) = 0.8%.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def distinct_estimate(col: str) -> F.Column:
    """Distinct-count estimate of ``col`` (NULLs ignored), rounded to a whole count."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))).cast("double")


def approx_zone_weekly_users(rows: DataFrame) -> DataFrame:
    """Estimated distinct actors per (week, zone) over located rows with an actor."""
    return (
        rows.where(F.col("actor").isNotNull())
        .groupBy("week", "zone_id")
        .agg(distinct_estimate("actor").alias("users_estimate"))
    )


def zone_user_sketches(rows: DataFrame, path: str) -> DataFrame:
    """Distinct users per zone and day, week and month from daily sketches.

    ``rows`` has date, zone_id and actor. One sketch of the distinct actors for each
    date and zone is written to ``path``, partitioned by date; weeks (from Monday)
    and calendar months are unions of these sketches, so they need no log. Columns:
    date, zone_id, users_sketch, day_users, week_users, month_users.
    """
    daily = rows.where(F.col("actor").isNotNull()).groupBy("date", "zone_id").agg(F.hll_sketch_agg("actor", HLL_LG_K).alias("users_sketch"))
    daily.write.mode("overwrite").partitionBy("date").parquet(path)
    saved = rows.sparkSession.read.schema(daily.schema).parquet(path)

    def united(unit: str) -> DataFrame:
        union = F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).cast("double")
        return saved.groupBy(F.date_trunc(unit, "date").cast("date").alias(unit), "zone_id").agg(union.alias(f"{unit}_users"))

    out = saved.withColumns({u: F.date_trunc(u, "date").cast("date") for u in ("week", "month")})
    for unit in ("week", "month"):
        out = out.join(united(unit), [unit, "zone_id"])
    return out.select("date", "zone_id", "users_sketch", F.hll_sketch_estimate("users_sketch").cast("double").alias("day_users"), "week_users", "month_users")


def approx_daily_active_users(flat: DataFrame) -> DataFrame:
    """Estimated distinct actors per date (located or not), with the exact row count."""
    return (
        flat.where(F.col("actor").isNotNull())
        .groupBy("date")
        .agg(distinct_estimate("actor").alias("users_estimate"), F.count(F.lit(1)).alias("events"))
    )


def approx_stay_length_quantiles(stays: DataFrame) -> DataFrame:
    """Median and 90th-percentile stay length per city, with the exact stay count."""
    q = F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY)
    return stays.groupBy("city").agg(F.count(F.lit(1)).alias("stays"), q.alias("q")).select(
        "city", "stays", F.col("q")[0].cast("int").alias("p50_days"), F.col("q")[1].cast("int").alias("p90_days")
    )


def approx_distance_quantiles(zoned: DataFrame) -> DataFrame:
    """Median and 95th-percentile distance from the zone centre per zone."""
    q = F.percentile_approx("distance_km", [0.5, 0.95], QUANTILE_ACCURACY)
    return zoned.groupBy("zone_id").agg(F.count(F.lit(1)).alias("events"), q.alias("q")).select(
        "zone_id", "events", F.col("q")[0].alias("p50_km"), F.col("q")[1].alias("p95_km")
    )


def approx_top_channels(flat: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Channels holding at least ``min_share`` of all subscription rows.

    Per-channel counts are a map-side-combined aggregation (one small row per
    channel and task crosses the network), which is exact and cheaper than a
    sketch here; the total comes from a scalar subquery.
    """
    subs = flat.where(F.col("subscription_channel").isNotNull())
    total = subs.select(F.count(F.lit(1))).scalar()
    counts = subs.groupBy(F.col("subscription_channel").alias("channel_id")).agg(
        F.count(F.lit(1)).cast("double").alias("count_estimate")
    )
    return counts.where(F.col("count_estimate") >= F.lit(min_share) * total).select(
        "channel_id", "count_estimate", (F.col("count_estimate") / total).alias("share_estimate")
    )


#: Exact up to 2**15 users; beyond, one standard error is about 0.6 % of the users of both weeks.
_RETURNING_LOG_SIZE = 15


def returning_users(zoned: DataFrame, out_dir: str) -> DataFrame:
    """For every two weeks of a zone, about how many users were active in both
    (returned), only the earlier (lapsed) or only the later (gained).

    ``zoned`` has the columns zone_id, date and actor. One theta sketch per zone and
    week is written to ``out_dir``; every pair of weeks is answered from these.
    """
    weeks = zoned.where("actor is not null").groupBy("zone_id", week_start("date").alias("week")).agg(F.theta_sketch_agg("actor", _RETURNING_LOG_SIZE).alias("users"))
    weeks.write.mode("overwrite").parquet(out_dir)
    weeks = zoned.sparkSession.read.parquet(out_dir)
    earlier, later = weeks.toDF("zone_id", "earlier_week", "before"), weeks.toDF("zone_id", "later_week", "after")
    both = earlier.join(later, "zone_id").where("earlier_week < later_week")

    def users(sketch):
        return F.theta_sketch_estimate(sketch).cast("double")

    return both.select("zone_id", "earlier_week", "later_week", users(F.theta_intersection("before", "after")).alias("returned"),
                       users(F.theta_difference("before", "after")).alias("lapsed"), users(F.theta_difference("after", "before")).alias("gained"))
