"""Versioned datasets: whole at any time, and right after a rewrite."""

import datetime as dt
import os

import pytest

from geomarts import jobs


def test_marts_replace_their_folder(spark, sf001, tmp_path):
    out, day = str(tmp_path), dt.date(2022, 5, 1)
    jobs.user_mart(spark, sf001, out_dir=out)
    one_day = jobs.user_mart(spark, sf001, day, day, out_dir=out)
    assert len([f for f in os.listdir(f"{out}/user_mart") if f.endswith(".parquet")]) == 1
    assert one_day.exceptAll(jobs.user_mart_for_day(spark, sf001, day)).count() == 0
    assert jobs.zone_mart(spark, sf001, day, day, out_dir=out).count() == jobs.zone_mart_for_day(spark, sf001, day).count()
    jobs.refresh_marts(spark, "", out, day, day, events=jobs.events_path(sf001), cities=jobs.cities_path(sf001))
    assert sorted(d for d in os.listdir(out)) == ["recommendation_mart", "user_mart", "zone_mart"]
