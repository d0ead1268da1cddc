"""How closely knit pairs of contacts are.

Every group of three mutual contacts is found once, from its member with the fewest
contacts. Links point from the user with fewer contacts to the one with more, so even
the best-connected user starts few links, and the work at a hub stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.session import materialize


def contact_triangles(contacts: DataFrame) -> DataFrame:
    """For each pair of contacts u1 < u2: common_contacts, the users who are contacts
    of both, and overlap, their share of all other users who are a contact of either (0
    if there are none).

    ``contacts`` holds distinct pairs (u1, u2); users paired with themselves don't count.
    """
    pairs = contacts.where("u1 < u2").select("u1", "u2")
    degrees = pairs.select(F.explode(F.array("u1", "u2")).alias("user")).groupBy("user").agg(F.count("*").alias("degree"))
    known = materialize(pairs.join(degrees.toDF("u1", "d1"), "u1").join(degrees.toDF("u2", "d2"), "u2"))
    up = (F.col("d1") < F.col("d2")) | (F.col("d1") == F.col("d2"))  # of equal degrees, from the smaller id
    links = known.select(F.when(up, F.col("u1")).otherwise(F.col("u2")).alias("start"), F.when(up, F.col("u2")).otherwise(F.col("u1")).alias("end"))
    open_ = links.toDF("start", "a").join(links.toDF("start", "b"), "start").where("a < b")
    closed = open_.join(pairs.toDF("a", "b"), ["a", "b"])

    def side(x: str, y: str):
        return F.struct(F.least(x, y).alias("u1"), F.greatest(x, y).alias("u2"))

    sides = closed.select(F.explode(F.array(side("a", "b"), side("start", "a"), side("start", "b"))).alias("pair"))
    common = sides.groupBy("pair.u1", "pair.u2").agg(F.count("*").alias("n"))
    n = F.coalesce("n", F.lit(0))
    either = F.col("d1") + F.col("d2") - 2 - n
    return known.join(common, ["u1", "u2"], "left").select(
        "u1", "u2", n.cast("long").alias("common_contacts"), F.when(either > 0, n / either).otherwise(F.lit(0.0)).alias("overlap"))
