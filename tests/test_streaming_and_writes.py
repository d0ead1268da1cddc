"""Streams give the same results whatever the batch boundaries and across
restarts; refresh and backfill rewrite their folders whole."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from geomarts import jobs
from geomarts.plans.backfill import daily_snapshot_backfill
from geomarts.plans.refresh import refresh_marts


@pytest.fixture(scope="module")
def split_feed(sf001, tmp_path_factory):
    """The sf0.01 feed cut into five files in offset order (one micro-batch each)."""
    d = tmp_path_factory.mktemp("feed")
    t = pq.read_table(f"{sf001}/event_feed.parquet").sort_by("feed_offset")
    n = t.num_rows
    for i in range(5):
        pq.write_table(t.slice(i * n // 5, (i + 1) * n // 5 - i * n // 5), d / f"part-{i}.parquet")
    return str(d)


def _fresh(tmp_path_factory, name):
    return str(tmp_path_factory.mktemp(name))


def test_refresh_replaces_folders(spark, sf001, tmp_path_factory):
    out = _fresh(tmp_path_factory, "refresh")
    at = dt.datetime(2022, 6, 3, 12, 0)
    first = {r.mart: r.rows for r in refresh_marts(spark, jobs.events_path(sf001), jobs.cities_path(sf001), out, processed_at=at).collect()}
    second = {r.mart: r.rows for r in refresh_marts(spark, jobs.events_path(sf001), jobs.cities_path(sf001), out, processed_at=at).collect()}
    assert first == second
    assert first["user_mart"] == jobs.user_mart(spark, sf001).count()
    assert first["zone_mart"] == jobs.zone_mart(spark, sf001).count()
    assert first["recommendation_mart"] == jobs.friend_recommendations(spark, sf001).count()
    for name in ("user_mart", "zone_mart"):
        files = [f for f in os.listdir(os.path.join(out, name)) if f.endswith(".parquet")]
        assert len(files) == 1
