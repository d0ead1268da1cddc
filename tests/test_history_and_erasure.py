"""The history of user profiles, and erasure from the log, on small invented logs."""

import datetime as dt
import random
from geomarts.operators import trending
from geomarts.plans import  user_history
from geomarts.sources.events import flatten_events

ZONES = "zone_id string, city string, lat double, lon double, timezone string"


def test_profiles_go_on_from_the_earliest_changed_hour():
    def hour(day, hour, city):
        return (1, day, hour, 1, city, day, day, city, day, day, None, None, None)

    # On day 3 an event of hour 5 arrives late, between two stays in a that were one before.
    rows = [hour(1, 1, "a"), hour(2, 9, "a"), hour(3, 5, "b"), hour(7, 12, "b")]
    assert list(user_history.profile_spells(rows, 1)) == [(1, 1, 1, "a", None, 1), (1, 2, 2, "a", "a", 1), (1, 3, 6, "a", None, 3), (1, 7, None, "b", None, 4)]


def test_trends_compare_shares_of_senders(spark):
    # Invented messages: in the second week twice as many people write.
    before, after = dt.date(2022, 1, 5), dt.date(2022, 1, 12)
    rows = [(1, "Flood, rain", before), (2, "rain", before)] + [(n, "RAIN flood! flood storm42 caf\u00e9", after) for n in range(1, 4)] + [(4, "...", after), (4, None, after)]
    flat = spark.createDataFrame([(*r, 0.0, 0.0) for r in rows], "message_from long, message_body string, date date, lat double, lon double")
    zones = spark.createDataFrame([("z", "city", 0.0, 0.0, "UTC")], ZONES)
    found = trending.zone_trending_words(flat, zones, k=3).orderBy("rank").collect()
    assert [(r.week, r["rank"], r.word, r.users, r.growth) for r in found] == [
        (dt.date(2022, 1, 10), 1, "caf\u00e9", 3, 3.0), (dt.date(2022, 1, 10), 2, "storm42", 3, 3.0), (dt.date(2022, 1, 10), 3, "flood", 3, 1.0)]
