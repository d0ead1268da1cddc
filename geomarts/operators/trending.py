"""Words whose use in a city grew most over the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.time import week_start
from geomarts.operators.basic import located
from geomarts.operators.zones import nearest_zone
from geomarts.session import materialize

#: Runs of letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def _with_week_before(counts: DataFrame, keys: list[str], n: str) -> DataFrame:
    """``counts`` (week, keys, n) with ``before``, the count of the week before. Weeks
    that only the week before has a count for are kept, with 0."""
    next_week = counts.select(F.date_add("week", 7).alias("week"), *keys, F.lit(0).alias(n), F.col(n).alias("before"))
    return counts.select("week", *keys, n, F.lit(0).alias("before")).unionByName(next_week).groupBy("week", *keys).agg(
        F.sum(n).alias(n), F.sum("before").alias("before"))


def zone_trending_words(flat: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each zone and week with the highest growth: week, zone_id,
    rank, word, users, growth.

    ``users`` is how many senders used the word. ``growth`` is how many more they are than
    if the word had kept its share of the zone's senders from the week before. Only
    growth above 0 counts; ties go by word. A zone that nobody wrote from in the week
    before has no trends.
    """
    sent = located(flat).where("message_from is not null and message_body is not null").select("message_from", "message_body", "lat", "lon", week_start("date").alias("week"))
    # NULL stands for any word or none, so that one pass counts the senders of the zone too.
    said = F.array_append(F.array_distinct(F.transform(F.regexp_extract_all("message_body", F.lit(WORD), F.lit(0)), F.lower)), F.lit(None))
    words = nearest_zone(sent, zones).select("week", "zone_id", "message_from", F.explode(said).alias("word"))
    # A sender counts once however often they write, so each task sends on one row for each.
    counts = materialize(words.distinct().groupBy("week", "zone_id", "word").agg(F.count("*").alias("users")))
    users = counts.where("word is not null")
    senders = counts.where("word is null").select("week", "zone_id", F.col("users").alias("senders"))

    known = _with_week_before(senders, ["zone_id"], "senders").where("senders > 0 and before > 0").withColumnRenamed("before", "senders_before")
    both = _with_week_before(users, ["zone_id", "word"], "users").join(known, ["week", "zone_id"])
    # Within a zone and week, growth is a whole number over the same divisor, so ties are exact.
    grown = both.withColumn("gain", F.col("users") * F.col("senders_before") - F.col("senders") * F.col("before")).where("gain > 0")
    order = Window.partitionBy("week", "zone_id").orderBy(F.desc("gain"), "word")
    return grown.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "week", "zone_id", "rank", "word", "users", (F.col("gain") / F.col("senders_before")).alias("growth"))
