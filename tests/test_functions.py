"""Scalar expressions and the city dictionary."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km, parse_decimal_comma
from geomarts.functions.time import local_time, week_start
from geomarts.operators.zones import nearest_zone, nearest_zone_by_grid
from geomarts.sources.cities import city_timezones, city_timezones_capitals, load_cities


def test_parse_decimal_comma(spark):
    df = spark.createDataFrame([(" -33,865",), ("-33.865",), ("abc",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_decimal_comma("s")).collect()]
    assert got == [-33.865, -33.865, None, None, None]


@pytest.mark.parametrize(
    "a,b,km",
    [
        ((0.0, 0.0), (0.0, 1.0), 111.194927),
        ((0.0, 0.0), (0.0, 180.0), 20015.086796),
        ((-30.0, 140.0), (-30.008, 140.0), 0.889559),
        ((-30.0, 140.0), (-30.009, 140.0), 1.000754),
        ((0.0, 179.999), (0.0, -179.999), 0.222390),
    ],
)
def test_haversine(spark, a, b, km):
    df = spark.createDataFrame([(*a, *b)], "a double, b double, c double, d double")
    (d,) = df.select(haversine_km("a", "b", "c", "d")).first()
    assert d == pytest.approx(km, abs=1e-6)


def test_haversine_null(spark):
    df = spark.createDataFrame([(None, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km("a", "b", "c", "d")).first()[0] is None


def test_local_time_daylight_saving_end(spark):
    # Clocks in Sydney went back at 2022-04-03 03:00 local: two UTC instants share one wall time.
    df = spark.createDataFrame(
        [(dt.datetime(2022, 4, 2, 15, 30),), (dt.datetime(2022, 4, 2, 16, 30),)], "t timestamp_ntz"
    )
    got = [r[0] for r in df.select(local_time("t", F.lit("Australia/Sydney"))).collect()]
    assert got == [dt.datetime(2022, 4, 3, 2, 30)] * 2


def test_week_spanning_months(spark):
    df = spark.createDataFrame([(dt.date(2022, 4, 30),), (dt.date(2022, 5, 1),)], "d date")
    assert {r[0] for r in df.select(week_start("d")).collect()} == {dt.date(2022, 4, 25)}


def _raw(spark, rows):
    return spark.createDataFrame(rows, "id string, city string, lat string, lng string, timezone string")


def test_timezone_maps(spark):
    raw = _raw(
        spark,
        [
            ("1", "Darwin", "-12,46", "130,84", None),
            ("2", "Cairns", "-16,9", "145,7", " "),
            ("3", "Perth", "-31.9", "115.8", "Australia/Perth"),
            ("4", "Nowhere", "-30", "140", None),
            ("5", None, "-30", "141", None),
            ("6", "Sydney", "-33,8", "151,2", "Australia/Melbourne"),
        ],
    )
    own = {r.zone_id: r.timezone for r in city_timezones(raw).collect()}
    assert own == {
        "1": "Australia/Darwin",
        "2": "Australia/Brisbane",
        "3": "Australia/Perth",
        "4": "Australia/Sydney",
        "5": "Australia/Sydney",
        "6": "Australia/Melbourne",
    }
    caps = {r.zone_id: r.timezone for r in city_timezones_capitals(raw).collect()}
    assert caps["1"] == "Australia/Sydney" and caps["3"] == "Australia/Perth" and caps["6"] == "Australia/Sydney"


def test_darwin_local_time_differs_between_maps(spark):
    t = dt.datetime(2022, 5, 1, 0, 0)
    df = spark.createDataFrame([(t,)], "t timestamp_ntz")
    darwin = df.select(local_time("t", F.lit("Australia/Darwin"))).first()[0]
    sydney = df.select(local_time("t", F.lit("Australia/Sydney"))).first()[0]
    assert darwin == dt.datetime(2022, 5, 1, 9, 30) and sydney == dt.datetime(2022, 5, 1, 10, 0)


def test_nearest_zone_ties_and_blank_coordinates(spark):
    zones = load_cities(
        _raw(
            spark,
            [
                ("2", "B", "0,0", "1,0", None),
                ("1", "A", "0,0", "-1,0", None),
                ("3", "Blank", "", "0,0", None),
                ("4", "Broken", "abc", "0", None),
            ],
        )
    )
    assert {r.zone_id for r in zones.collect()} == {"1", "2"}
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.9), (3, None, 1.0)], "k int, lat double, lon double")
    got = {r.k: r.zone_id for r in nearest_zone(pts, zones).collect()}
    # (0, 0) is equally far from both zones: the smaller zone id wins.
    assert got == {1: "1", 2: "2", 3: None}


def test_grid_fallback_matches_inline(spark, sf001):
    from geomarts import jobs

    zones = jobs.load_cities(spark, sf001)
    pts = jobs.located_events(spark, sf001).select("lat", "lon")
    a = sorted(nearest_zone(pts, zones).select("lat", "lon", "zone_id").collect())
    b = sorted(nearest_zone_by_grid(pts, zones).select("lat", "lon", "zone_id").collect())
    assert a == b


def test_streams_take_large_dictionaries(spark, tmp_path):
    from geomarts.operators.zones import MAX_INLINE_ZONES

    zones = spark.range(MAX_INLINE_ZONES + 50).selectExpr(
        "string(id) zone_id", "'c' || id city", "string(null) timezone", "-80 + id % 30 * 5.0 lat", "-170 + id * 0.6 lon")
    points = spark.range(40).selectExpr("-70 + id * 3.5D lat", "if(id = 7, null, -160 + id * 8.0D) lon")
    points.write.parquet(str(tmp_path / "in"))
    stream = nearest_zone(spark.readStream.schema(points.schema).parquet(str(tmp_path / "in")), zones)
    q = stream.writeStream.format("memory").queryName("near").trigger(availableNow=True).option("checkpointLocation", str(tmp_path / "c")).start()
    q.awaitTermination()
    expected = nearest_zone_by_grid(points, zones)
    columns = ["lat", "lon", "zone_id"]
    assert sorted(map(str, spark.table("near").select(*columns).collect())) == sorted(map(str, expected.select(*columns).collect()))
