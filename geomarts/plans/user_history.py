"""What the user mart said on any day, without a snapshot of each day.

A user's profile changes only on days when events of theirs enter the log. Events are
reduced to one summary for each user and hour, and a new one for each date on which
more events of that hour arrived, late ones included. One pass over a user's summaries
then follows the profile from day to day. It goes on from the earliest hour that
changed, so a day without late events costs only its own hours. What a task holds for a
user is bounded by the hours the log spans, not by the user's events.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.operators.trajectory import located_messages

SPELLS = pa.schema([("user_id", pa.int64()), ("first_day", pa.int32()), ("last_day", pa.int32()),
                    ("act_city", pa.string()), ("home_city", pa.string()), ("travel_count", pa.int64())])


def hour_summaries(rows: DataFrame, min_home_days: int) -> DataFrame:
    """One row per user, hour and date on which events of that hour arrived: the stays
    within the hour, as known on that date.

    ``rows`` are located messages (see ``operators.trajectory``). Columns: user_id,
    day, hour, the number of stays, city and first and last date of the first and the
    last stay, and the last one long enough for a home. Dates are days since 1970.
    """
    hour = ["user_id", "chunk"]
    # One shuffle serves all steps, since each of them groups by user and hour first.
    arrived = rows.withColumn("date", F.unix_date("date")).repartition(*hour).groupBy(*hour, "t", "date").agg(
        F.min(F.struct("distance_km", "zone_id", "city")).alias("best"))
    dates = F.collect_set("date").over(Window.partitionBy(*hour))
    known = arrived.withColumn("dates", dates).withColumn("day", F.explode(F.filter("dates", lambda d: d >= F.col("date"))))
    points = known.groupBy(*hour, "day", "t").agg(F.min(F.struct("best.distance_km", "best.zone_id", "date", "best.city")).alias("p"))

    in_order = Window.partitionBy(*hour, "day").orderBy("t")
    moved = (F.col("p.city") != F.lag("p.city").over(in_order)).cast("int")
    numbered = points.withColumn("moved", F.coalesce(moved, F.lit(0))).withColumn("stay", F.sum("moved").over(in_order))
    stays = numbered.groupBy(*hour, "day", "stay").agg(F.min("p.city").alias("city"), F.min("p.date").alias("start"), F.max("p.date").alias("end"))
    ends = F.struct("city", "start", "end")
    summary = stays.groupBy(*hour, "day").agg(
        F.count("*").alias("stays"), F.min_by(ends, "stay").alias("first"), F.max_by(ends, "stay").alias("last"),
        F.max(F.when(F.col("end") - F.col("start") >= min_home_days, F.struct("end", "stay", "city"))).alias("home"))
    parts = {"first": ("city", "start", "end"), "last": ("city", "start", "end"), "home": ("end", "stay", "city")}
    return summary.select("user_id", "day", "chunk", "stays", *[F.col(f"{part}.{c}").alias(f"{part}_{c}") for part, names in parts.items() for c in names])


class Profile(NamedTuple):
    """A user's stays up to some hour: how many, the last one, and the home, as the end,
    number and city of its stay."""

    stays: int
    city: str
    start: int
    end: int
    home: tuple[int, int, str] | None


def _after_hour(before: Profile | None, summary: tuple, min_home_days: int) -> Profile:
    stays, city, start, end, last_city, last_start, last_end, *home = summary
    number = before.stays if before else 0
    if before and before.city == city:  # the hour begins with the stay that was going on
        number, start, end = number - 1, min(start, before.start), max(end, before.end)
    homes = [before.home] if before and before.home else []
    if end - start >= min_home_days:
        homes.append((end, number, city))
    if home[0] is not None:
        homes.append((home[0], number + home[1], home[2]))
    if stays > 1:
        city, start, end = last_city, last_start, last_end
    return Profile(number + stays, city, start, end, max(homes, default=None))


def profile_spells(rows: Iterable[tuple], min_home_days: int) -> Iterator[tuple]:
    """Spells of unchanged profiles, from ``hour_summaries`` ordered by user, day and hour.
    The last spell of a user has no last day."""
    for user, of_user in groupby(rows, key=lambda row: row[0]):
        hours, summaries, profiles = [], {}, []
        since = said = None
        for day, changes in groupby(of_user, key=lambda row: row[1]):
            first = None
            for _, _, hour, *summary in changes:
                at = bisect_left(hours, hour)
                if hour not in summaries:
                    hours.insert(at, hour)
                summaries[hour] = summary
                first = at if first is None else first
            del profiles[first:]
            for hour in hours[first:]:
                profiles.append(_after_hour(profiles[-1] if profiles else None, summaries[hour], min_home_days))
            now = profiles[-1]
            says = (now.city, now.home and now.home[2], now.stays)
            if says != said:
                if said:
                    yield user, since, day - 1, *said
                since, said = day, says
        yield user, since, None, *said


def user_mart_history(flat: DataFrame, zones: DataFrame, min_home_days: int = 27) -> DataFrame:
    """Spells of days on which a user's act_city, home_city and travel_count in the user
    mart stayed the same: user_id, valid_from, valid_to (NULL if it still holds), and
    the three values.

    The mart of a day d is that of all events dated up to d, so a late event counts from
    its date in the log on.
    """
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        spells = profile_spells(rows, min_home_days)
        while some := list(islice(spells, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*some), SPELLS)], schema=SPELLS)

    summaries = hour_summaries(located_messages(flat, zones), min_home_days)
    ordered = summaries.repartition("user_id").sortWithinPartitions("user_id", "day", "chunk")
    spells = ordered.mapInArrow(follow, "user_id long, first_day int, last_day int, act_city string, home_city string, travel_count long")
    return spells.select("user_id", F.date_from_unix_date("first_day").alias("valid_from"), F.date_from_unix_date("last_day").alias("valid_to"),
                         "act_city", "home_city", "travel_count")
