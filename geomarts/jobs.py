"""Named jobs over a folder of tables.

Each function takes a session and a folder holding ``geo_events.parquet``
(the event log), ``geo_cities.parquet`` or ``geo_cities.csv`` (the city
dictionary) and ``event_feed.parquet`` (raw stream records), and returns a
DataFrame. They are the entry points a scheduler or notebook calls; the
logic lives in ``geomarts.operators`` and ``geomarts.plans``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.events import event_flags
from geomarts.operators import activity, encounters, graph, learning, places, placing, quality, reports, sketches, social, suggestions, trajectory, trending, triangles
from geomarts.operators import zones as zone_ops
from geomarts.plans import backfill, log_rewrites, mart_versions, marts, refresh, user_history
from geomarts.session import checkpoint_root, run_folder
from geomarts.streaming import feed_jobs
from geomarts.streaming.runner import path_exists
from geomarts.sources.cities import (
    city_timezones as _city_timezones,
    city_timezones_capitals as _city_timezones_capitals,
    load_cities as _load_cities,
    read_cities,
)
from geomarts.sources import events as event_source
from geomarts.sources.events import FLAT_COLUMNS, date_range_filter, scan_events
from geomarts.sources.sinks import write_mart, write_mart_single_file
from geomarts.functions.time import event_time, local_time

# The day the daily jobs are pinned to unless another is given.
DEFAULT_DAY = dt.date(2022, 5, 1)


def events_path(base: str) -> str:
    return f"{base.rstrip('/')}/geo_events.parquet"


def cities_path(base: str) -> str:
    b = base.rstrip("/")
    csv = f"{b}/geo_cities.csv"
    return csv if path_exists(SparkSession.active(), csv) else f"{b}/geo_cities.parquet"


def feed_path(base: str) -> str:
    return f"{base.rstrip('/')}/event_feed.parquet"


def _flat(spark: SparkSession, base: str) -> DataFrame:
    return event_source.flatten_events(scan_events(spark, events_path(base)))


def _zones(spark: SparkSession, base: str) -> DataFrame:
    return _load_cities(read_cities(spark, cities_path(base)))


# --- sources -----------------------------------------------------------------

def load_cities(spark: SparkSession, base: str) -> DataFrame:
    """Typed zones from the city dictionary."""
    return _zones(spark, base)


def city_timezones(spark: SparkSession, base: str) -> DataFrame:
    """Time zone of every city: own value, else the name map, else Sydney."""
    return _city_timezones(read_cities(spark, cities_path(base)))


def city_timezones_capitals(spark: SparkSession, base: str) -> DataFrame:
    """Time zone of every city by the five-capital map."""
    return _city_timezones_capitals(read_cities(spark, cities_path(base)))


def flatten_events(spark: SparkSession, base: str) -> DataFrame:
    """The whole log with payload fields as columns, plus actor and kind."""
    return _flat(spark, base).select(*FLAT_COLUMNS)


def scan_event_range(spark: SparkSession, base: str, start=DEFAULT_DAY, end=DEFAULT_DAY) -> DataFrame:
    """Flattened events dated in [start, end]."""
    return date_range_filter(_flat(spark, base), start, end).select(*FLAT_COLUMNS)


def located_events(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Events carrying both coordinates, with actor, kind and event time."""
    return (
        date_range_filter(_flat(spark, base), start, end)
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("message_id", "actor", "kind", event_time().alias("event_time"), "date", "lat", "lon")
    )


def event_actor_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per event: actor and the three overlapping activity flags."""

    return _flat(spark, base).select("actor", *event_flags(), "date", "lat", "lon")


# --- zones and time ------------------------------------------------------------

def nearest_zone(spark: SparkSession, base: str) -> DataFrame:
    """Every located event with its nearest zone and distance."""
    rows = _flat(spark, base).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return zone_ops.nearest_zone(rows.select("message_id", "actor", "date", "lat", "lon"), _zones(spark, base)).select(
        "message_id", "actor", "date", "lat", "lon", "zone_id", "city", "timezone", "distance_km"
    )


def event_local_time(spark: SparkSession, base: str) -> DataFrame:
    """Local wall-clock time of every located event in its zone."""
    rows = (
        _flat(spark, base)
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("message_id", "actor", "lat", "lon", event_time().alias("utc_time"))
    )
    z = zone_ops.nearest_zone(rows, _zones(spark, base))
    lt = local_time("utc_time", "timezone")
    return z.select(
        "message_id", "actor", "zone_id", "timezone", "utc_time",
        lt.alias("local_time"),
        F.to_date(lt).alias("local_date"),
        F.hour(lt).alias("local_hour"),
    )


# --- trajectories --------------------------------------------------------------

def _stays(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    return trajectory.stays(trajectory.user_points(_flat(spark, base), _zones(spark, base), start, end))


def current_city(spark: SparkSession, base: str) -> DataFrame:
    """City and local time of each user's latest located message."""
    return trajectory.current_city(_stays(spark, base))


def city_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Every arrival of a user in a city, numbered in time order."""
    return trajectory.city_arrivals(_stays(spark, base))


def travel_history(spark: SparkSession, base: str) -> DataFrame:
    """Per user: number of arrivals and arrival cities in order."""
    return trajectory.travel_history(_stays(spark, base))


def user_stays(spark: SparkSession, base: str) -> DataFrame:
    """Each user's runs of consecutive located messages in one city."""
    return _stays(spark, base).select(
        "user_id", "run_id", "city", "start_date", "end_date", "days", "first_time", "last_time"
    )


def home_city(spark: SparkSession, base: str) -> DataFrame:
    """City of each user's last stay of at least 27 days."""
    return trajectory.home_city(_stays(spark, base))


# --- marts -----------------------------------------------------------------------

def _written(spark: SparkSession, mart: DataFrame, name: str, out_dir: str | None, write=write_mart_single_file) -> DataFrame:
    """Replace a mart's folder under ``out_dir``, or a fresh one, and read it back."""
    path = f"{out_dir.rstrip('/') if out_dir else run_folder(spark, 'marts')}/{name}"
    write(mart, path)
    return spark.read.parquet(path)


def user_mart(spark: SparkSession, base: str, start=None, end=None, min_home_days: int = 27, out_dir: str | None = None) -> DataFrame:
    """Write the user geo profile over dates in [start, end] to ``out_dir``/user_mart."""
    return _written(spark, marts.user_mart(_flat(spark, base), _zones(spark, base), start, end, min_home_days), "user_mart", out_dir)


def user_mart_for_day(spark: SparkSession, base: str, day=DEFAULT_DAY) -> DataFrame:
    """User geo profile from one day of events."""
    return marts.user_mart(_flat(spark, base), _zones(spark, base), day, day)


def user_mart_history(spark: SparkSession, base: str, min_home_days: int = 27, out_dir: str | None = None) -> DataFrame:
    """Write what the user mart said on every day, as spells of unchanged days, to ``out_dir``/user_mart_history."""
    return _written(spark, user_history.user_mart_history(_flat(spark, base), _zones(spark, base), min_home_days), "user_mart_history", out_dir)


def zone_mart(spark: SparkSession, base: str, start=None, end=None, out_dir: str | None = None) -> DataFrame:
    """Write weekly and monthly zone activity over dates in [start, end] to ``out_dir``/zone_mart."""
    return _written(spark, marts.zone_mart(_flat(spark, base), _zones(spark, base), start, end), "zone_mart", out_dir)


def zone_mart_collapsed(spark: SparkSession, base: str) -> DataFrame:
    """Zone mart counting one event per actor, date and exact position."""
    return marts.zone_mart(_flat(spark, base), _zones(spark, base), collapse=True)


def zone_mart_for_day(spark: SparkSession, base: str, day=DEFAULT_DAY) -> DataFrame:
    """Zone activity from one day of events."""
    return marts.zone_mart(_flat(spark, base), _zones(spark, base), day, day)


def friend_recommendations(spark: SparkSession, base: str, radius_km: float = 1.0, out_dir: str | None = None) -> DataFrame:
    """Write nearby strangers who share a channel, over all history, to ``out_dir``/recommendation_mart."""
    return _written(spark, marts.friend_recommendations(_flat(spark, base), _zones(spark, base), radius_km), "recommendation_mart", out_dir, write_mart)


def friend_recommendations_capital_zones(spark: SparkSession, base: str) -> DataFrame:
    """Recommendations with local time from the five-capital zone map."""
    return marts.friend_recommendations(_flat(spark, base), _zones(spark, base), capitals_only=True)


# --- zone activity parts -----------------------------------------------------------

def _zoned(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    return activity.zoned_activity(_flat(spark, base), _zones(spark, base), start, end)


def first_located_event(spark: SparkSession, base: str) -> DataFrame:
    """Each actor's first located event, standing in for registration."""
    return activity.first_events(_zoned(spark, base))


def weekly_registrations(spark: SparkSession, base: str) -> DataFrame:
    """New users per month, week and zone."""
    return activity.weekly_registrations(activity.first_events(_zoned(spark, base)))


def weekly_zone_activity(spark: SparkSession, base: str) -> DataFrame:
    """Flagged counts per month, week and zone with month totals."""
    return activity.weekly_zone_activity(_zoned(spark, base))


# --- social ---------------------------------------------------------------------------

def subscriptions(spark: SparkSession, base: str) -> DataFrame:
    """Distinct user-to-channel subscriptions."""
    return social.subscriptions(_flat(spark, base))


def contacts(spark: SparkSession, base: str) -> DataFrame:
    """Undirected pairs of users who exchanged a direct message."""
    return social.contacts(_flat(spark, base))


def shared_channel_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of users with at least one common channel."""
    return social.shared_channel_pairs(social.subscriptions(_flat(spark, base)))


def stranger_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Shared-channel pairs who never exchanged a direct message."""
    flat = _flat(spark, base)
    return social.exclude_contacts(
        social.shared_channel_pairs(social.subscriptions(flat)), social.contacts(flat)
    )


def last_position(spark: SparkSession, base: str) -> DataFrame:
    """Each sender's last known position with its zone."""
    pos = social.last_positions(_flat(spark, base))
    return zone_ops.nearest_zone(pos, _zones(spark, base)).select("user_id", "lat", "lon", "date", "ts", "zone_id")


def nearby_user_pairs(spark: SparkSession, base: str, radius_km: float = 1.0) -> DataFrame:
    """All pairs of users whose last positions lie within the radius."""
    pos = social.last_positions(_flat(spark, base))
    return social.nearby_pairs(pos, radius_km).select("user_left", "user_right", "distance_km")


def locate_every_event(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Every event with its own position, else its actor's last one before it."""
    return placing.locate_every_event(_flat(spark, base), _zones(spark, base), start, end)


def user_encounters(spark: SparkSession, base: str, radius_km: float = 1.0, minutes: int = 15, start=None, end=None) -> DataFrame:
    """Pairs of users who wrote from the same place at the same time."""
    return encounters.user_encounters(_flat(spark, base), radius_km, minutes, start, end)


def channel_recommendations(spark: SparkSession, base: str, k: int = 5, radius_km: float = 1.0) -> DataFrame:
    """The channels that most people near each user follow and they don't."""
    flat = _flat(spark, base)
    return suggestions.channel_recommendations(social.last_positions(flat), social.subscriptions(flat), k, radius_km)


# --- data quality ------------------------------------------------------------------

def event_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily data-quality counts for the event log."""

    return quality.event_quality_report(scan_events(spark, events_path(base)))


def late_event_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows filed under a date other than their event date."""

    return quality.late_event_audit(_flat(spark, base))


# --- reports -----------------------------------------------------------------------

def user_activity_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per user activity counts, first and last activity, zones visited."""

    return reports.user_activity_profile(_flat(spark, base), _zones(spark, base))


def city_travel_flows(spark: SparkSession, base: str) -> DataFrame:
    """Origin-destination matrix of moves between cities."""

    return reports.city_travel_flows(trajectory.city_arrivals(_stays(spark, base)))


def city_residents(spark: SparkSession, base: str) -> DataFrame:
    """Per city: residents, present users, and visitors."""

    return reports.city_residents(reports.profile_with_return(_stays(spark, base)))


def users_away_from_home(spark: SparkSession, base: str) -> DataFrame:
    """Users whose current city differs from their home city."""

    return reports.users_away_from_home(reports.profile_with_return(_stays(spark, base)))


def zone_local_hour_activity(spark: SparkSession, base: str) -> DataFrame:
    """Messages per zone and local hour of day."""

    return reports.zone_local_hour_activity(_flat(spark, base), _zones(spark, base))


def zone_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Daily events and active users per zone."""

    return reports.zone_daily_activity(_flat(spark, base), _zones(spark, base))


def channel_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per channel subscribers, posts, posters and subscriber pairs."""

    flat = _flat(spark, base)
    return reports.channel_stats(flat, social.subscriptions(flat))


def channel_zone_reach(spark: SparkSession, base: str) -> DataFrame:
    """Subscribers per channel and zone of their last position."""

    flat = _flat(spark, base)
    return reports.channel_zone_reach(social.subscriptions(flat), social.positioned_users(flat, _zones(spark, base)))


def contact_degree(spark: SparkSession, base: str) -> DataFrame:
    """Distinct direct-message partners per user."""

    flat = _flat(spark, base)
    return graph.contact_degree(flat, social.contacts(flat))


def recommendation_counts_per_zone(spark: SparkSession, base: str) -> DataFrame:
    """Recommended pairs and users involved per zone."""

    recs = social.candidate_pairs(_flat(spark, base), _zones(spark, base)).select(
        "user_left", "user_right", F.col("l_zone_id").alias("zone_id")
    )
    return reports.recommendation_counts_per_zone(recs)


def ranked_recommendations(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Top-k suggestions per user by shared channels, then distance."""

    return reports.ranked_recommendations(social.candidate_pairs(_flat(spark, base), _zones(spark, base)), k)


def friends_of_friends(spark: SparkSession, base: str) -> DataFrame:
    """Non-contacts with common direct-message contacts."""

    return graph.friends_of_friends(social.contacts(_flat(spark, base)))


def contact_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected groups of users linked by direct messages."""

    checkpoint_root(spark)
    return graph.contact_components(social.contacts(_flat(spark, base)))


def contact_triangles(spark: SparkSession, base: str) -> DataFrame:
    """Common contacts of every pair of contacts."""
    return triangles.contact_triangles(social.contacts(_flat(spark, base)))


def user_travel_distance(spark: SparkSession, base: str) -> DataFrame:
    """Total and longest great-circle leg per user."""
    return trajectory.travel_distance(trajectory.user_points(_flat(spark, base), _zones(spark, base)))


def impossible_travel(spark: SparkSession, base: str, max_kmh: float = 1000, min_km: float = 50, start=None, end=None) -> DataFrame:
    """Accounts that moved faster than one person can; positions at (0, 0) are missing ones."""
    flat = _flat(spark, base).where("lat != 0 or lon != 0")
    return trajectory.impossible_jumps(trajectory.user_points(flat, _zones(spark, base), start, end), max_kmh, min_km)


def zone_reaction_mix(spark: SparkSession, base: str) -> DataFrame:
    """Monthly mix of reaction types per zone."""

    return reports.zone_reaction_mix(_flat(spark, base), _zones(spark, base))


def user_places(spark: SparkSession, base: str, radius_km: float = 0.25, min_days: int = 3, start=None, end=None) -> DataFrame:
    """Places each user keeps coming back to."""
    return places.user_places(_flat(spark, base), radius_km, min_days, start, end)


def zone_trending_words(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The words of each zone and week whose use grew most over the week before."""
    return trending.zone_trending_words(_flat(spark, base), _zones(spark, base), k)


def hotspot_cells(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The busiest 0.01-degree cells by located messages."""

    return reports.hotspot_cells(_flat(spark, base), k)


def dm_response_time(spark: SparkSession, base: str) -> DataFrame:
    """First reply to each direct message."""

    return reports.dm_response_time(_flat(spark, base))


def churned_users(spark: SparkSession, base: str) -> DataFrame:
    """Users silent for 30 days at the last date of the log."""

    return reports.churned_users(_flat(spark, base))


def weekly_zone_retention(spark: SparkSession, base: str) -> DataFrame:
    """Weekly retention of first-event cohorts per zone."""

    rows = _zoned(spark, base)
    return reports.weekly_zone_retention(rows, activity.first_events(rows))


def stay_length_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Stay counts and lengths per city."""

    return reports.stay_length_by_city(_stays(spark, base))


def monthly_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct active users per month and zone."""

    return reports.monthly_active_users(_zoned(spark, base))


def registrations_per_zone_week(spark: SparkSession, base: str) -> DataFrame:
    """Registration events per month, week and zone."""

    return reports.registrations_per_zone_week(_flat(spark, base), _zones(spark, base))


# --- sketches ------------------------------------------------------------------------

def approx_zone_weekly_users(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users per week and zone."""

    return sketches.approx_zone_weekly_users(_zoned(spark, base))


def zone_weekly_user_sketches(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Daily distinct-user sketches per zone, with week and month unions."""

    flat = _flat(spark, base).where("lat is not null and lon is not null and actor is not null").select("date", "actor", "lat", "lon")
    return sketches.zone_user_sketches(zone_ops.nearest_zone(flat, _zones(spark, base)), out_dir or run_folder(spark, "zone_user_sketches"))


def returning_users(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Users of each zone active in both, or only one, of every two weeks."""
    return sketches.returning_users(_zoned(spark, base).select("zone_id", "date", "actor"), out_dir or run_folder(spark, "returning_users"))


def approx_daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users per day."""

    return sketches.approx_daily_active_users(_flat(spark, base))


def approx_stay_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and 90th-percentile stay length per city."""

    return sketches.approx_stay_length_quantiles(_stays(spark, base))


def approx_distance_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and 95th-percentile distance from the zone centre."""

    rows = _flat(spark, base).where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("lat", "lon")
    return sketches.approx_distance_quantiles(zone_ops.nearest_zone(rows, _zones(spark, base)))


def approx_top_channels(spark: SparkSession, base: str) -> DataFrame:
    """Channels with at least 1% of subscription rows."""

    return sketches.approx_top_channels(_flat(spark, base))


# --- models ----------------------------------------------------------------------------

def kmeans_hotspots(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Per-zone k-means hotspots of located messages."""

    checkpoint_root(spark)
    rows = _flat(spark, base).where(
        F.col("message_from").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select("lat", "lon")
    return learning.kmeans_hotspots(zone_ops.nearest_zone(rows, _zones(spark, base)), k)


def next_city_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Each user's likeliest next city from the transition model."""

    return learning.next_city_prediction(trajectory.city_arrivals(_stays(spark, base)))


def zone_activity_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next week's message count per zone."""

    last_day = scan_events(spark, events_path(base)).agg(F.max("date")).first()[0]
    return learning.zone_activity_forecast(_zoned(spark, base), last_day)


# --- streaming over the feed -------------------------------------------------------------
# Each job keeps its state in ``work_dir`` and goes on from there when it is run
# again. Without one, it uses a fresh folder under the session's shared checkpoint
# root.

def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or run_folder(spark, name)


def ingest_event_feed(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Parsed, de-duplicated feed events appended by the ingest stream."""

    return feed_jobs.ingest_event_feed(spark, feed_path(base), _work(spark, "ingest_event_feed", work_dir))


def feed_quarantine(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Feed records the ingest rejects, with the reason."""

    return feed_jobs.feed_quarantine(spark, feed_path(base), _work(spark, "feed_quarantine", work_dir))


def merge_feed_into_events(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Feed events inserted into the log because it did not hold them."""

    return feed_jobs.merge_feed_into_events(spark, feed_path(base), events_path(base), _work(spark, "merge_feed_into_events", work_dir))


def stream_zone_activity(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Weekly activity per zone from the feed stream."""

    return feed_jobs.stream_zone_activity(spark, feed_path(base), cities_path(base), _work(spark, "stream_zone_activity", work_dir))


def stream_last_position(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Last position per sender over history and the feed stream."""

    return feed_jobs.stream_last_position(
        spark, feed_path(base), events_path(base), cities_path(base), _work(spark, "stream_last_position", work_dir)
    )


def stream_new_contacts(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Pairs whose first direct message arrives in the feed."""

    return feed_jobs.stream_new_contacts(spark, feed_path(base), events_path(base), _work(spark, "stream_new_contacts", work_dir))


def stream_contact_components(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Connected groups of contacts kept current as feed messages join them."""

    return feed_jobs.stream_contact_components(spark, feed_path(base), events_path(base), _work(spark, "stream_contact_components", work_dir))


def stream_late_arrivals(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Feed records arriving more than a day after their event time."""

    return feed_jobs.stream_late_arrivals(spark, feed_path(base), _work(spark, "stream_late_arrivals", work_dir))


def stream_city_change_alerts(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """City changes of senders in the feed, in event-time order."""

    return feed_jobs.stream_city_change_alerts(
        spark, feed_path(base), events_path(base), cities_path(base), _work(spark, "stream_city_change_alerts", work_dir)
    )


def stream_channel_subscribers(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Subscriber counts per channel over history and the feed stream."""

    return feed_jobs.stream_channel_subscribers(
        spark, feed_path(base), events_path(base), _work(spark, "stream_channel_subscribers", work_dir)
    )


def stream_user_mart(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """User mart kept current as feed events arrive."""

    return feed_jobs.stream_user_mart(
        spark, feed_path(base), events_path(base), cities_path(base), _work(spark, "stream_user_mart", work_dir)
    )


def stream_friend_recommendations(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Friend recommendations kept current as feed events arrive."""

    return feed_jobs.stream_friend_recommendations(
        spark, feed_path(base), events_path(base), cities_path(base), _work(spark, "stream_friend_recommendations", work_dir)
    )


def stream_hourly_zone_counts_watermarked(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Hourly event-time message counts per zone with a watermark."""

    return feed_jobs.stream_hourly_zone_counts_watermarked(
        spark, feed_path(base), cities_path(base), _work(spark, "stream_hourly_zone_counts_watermarked", work_dir)
    )


# --- batch jobs that write -----------------------------------------------------------------

def refresh_marts(spark: SparkSession, base: str, out_dir: str | None = None, start=None, end=None,
                  events: str | None = None, cities: str | None = None) -> DataFrame:
    """Rebuild the three marts and replace their folders under ``out_dir``; row counts.

    ``events`` and ``cities`` are paths, by default those in the folder ``base``.
    """
    return refresh.refresh_marts(spark, events or events_path(base), cities or cities_path(base), _work(spark, "refresh_marts", out_dir), start, end)


def daily_snapshot_backfill(spark: SparkSession, base: str, first_day: dt.date | None = None, last_day: dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Backfill user and zone mart snapshots from ``first_day`` to ``last_day``, by
    default the last three dates of the log."""
    last_day = last_day or _last_day(spark, base)
    return backfill.daily_snapshot_backfill(spark, events_path(base), cities_path(base), _work(spark, "daily_snapshot_backfill", out_dir),
                                            first_day or last_day - dt.timedelta(days=2), last_day)


def event_log_by_place(spark: SparkSession, base: str, out_dir: str | None = None, start=None, end=None) -> DataFrame:
    """Rewrite the log laid out by place, and index what lies where."""
    return log_rewrites.event_log_by_place(spark, events_path(base), _work(spark, "event_log_by_place", out_dir), start, end)


def _last_day(spark: SparkSession, base: str) -> dt.date:
    return scan_events(spark, events_path(base)).agg(F.max("date")).first()[0]


def publish_mart_versions(spark: SparkSession, base: str, out_dir: str | None = None, end: dt.date | None = None, previous: dt.date | None = None) -> DataFrame:
    """Publish all marts as of ``previous`` (by default a week earlier), then as of
    ``end`` (the log's last date), and count what changed."""
    end = end or _last_day(spark, base)
    return mart_versions.publish_mart_versions(spark, events_path(base), cities_path(base), _work(spark, "mart_versions", out_dir),
                                               end, previous or end - dt.timedelta(days=7))


def compact_event_log(spark: SparkSession, base: str, out_dir: str | None = None, start=None, end=None) -> DataFrame:
    """Rewrite the log without repeated rows, in few files per date; rows before and after."""
    return log_rewrites.compact_event_log(spark, events_path(base), _work(spark, "compact_event_log", out_dir), start, end)


def erase_users(spark: SparkSession, base: str, users: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Erase ``users`` (a user_id column; by default everyone silent for 30 days) from the
    log in a new version of it; rows removed and redacted per date."""
    erased = churned_users(spark, base) if users is None else users
    return log_rewrites.erase_users(spark, events_path(base), _work(spark, "erase_users", out_dir), erased)


def friend_link_prediction(spark: SparkSession, base: str, holdout_days: int = 28) -> DataFrame:
    """Score current recommendations with a model trained on the log before
    its last ``holdout_days`` days (labels: a direct message afterwards)."""

    flat = _flat(spark, base)
    last = flat.agg(F.max("date")).first()[0]
    return learning.friend_link_prediction(flat, _zones(spark, base), last - dt.timedelta(days=holdout_days))


def friend_link_holdout_auc(spark: SparkSession, base: str, cutoff: dt.date | None = None) -> DataFrame:
    """Held-out quality of link prediction; by default on the log's last 28 days."""

    flat = _flat(spark, base)
    cutoff = cutoff or flat.agg(F.max("date")).first()[0] - dt.timedelta(days=28)
    return learning.friend_link_holdout(flat, _zones(spark, base), cutoff)


def next_city_holdout_accuracy(spark: SparkSession, base: str, holdout_days: int = 28) -> DataFrame:
    """Accuracy of the next-city model on the moves of the last ``holdout_days``
    days when trained on the moves before, next to a most-common-city baseline."""

    arr = trajectory.city_arrivals(_stays(spark, base))
    last = scan_events(spark, events_path(base)).agg(F.max("date")).first()[0]
    cutoff = dt.datetime.combine(last - dt.timedelta(days=holdout_days), dt.time())
    return learning.next_city_accuracy(arr, cutoff)
