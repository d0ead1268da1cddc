"""Physical plans: pushdown, no Python evaluation, no event-side shuffle for zones."""

from geomarts import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_the_scan(spark, sf001):
    p = plan(jobs.scan_event_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in p


def test_nearest_zone_does_not_shuffle_events_by_key(spark, sf001):
    p = plan(jobs.nearest_zone(spark, sf001))
    assert "hashpartitioning" not in p and "BroadcastNestedLoopJoin" not in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(jobs.contacts(spark, sf001))
    assert "message_body" not in p and "reaction_type" not in p


def test_partition_pruning_on_a_date_partitioned_log(spark, sf001, tmp_path):
    from geomarts.sources.events import scan_event_range

    out = str(tmp_path / "log")
    spark.read.parquet(f"{sf001}/geo_events.parquet").write.partitionBy("date").parquet(out)
    df = scan_event_range(spark, out, "2022-05-01", "2022-05-02")
    p = plan(df)
    assert "PartitionFilters: [isnotnull(date" in p and "2022-05-01" in p
    assert {r.date.isoformat() for r in df.select("date").distinct().collect()} == {"2022-05-01", "2022-05-02"}


def test_cities_from_semicolon_csv_by_column_name(spark, tmp_path):
    from geomarts.sources.cities import load_cities, read_cities

    path = tmp_path / "geo.csv"
    # Columns deliberately out of order; decimal commas and one blank latitude.
    path.write_text("city;lng;id;lat\nSydney;151,2093;1;-33,8688\nPerth;115.8605;4;-31.9505\nNowhere;130,0;9;\n")
    got = {r.zone_id: (r.city, r.lat, r.lon, r.timezone) for r in load_cities(read_cities(spark, str(path))).collect()}
    assert got == {
        "1": ("Sydney", -33.8688, 151.2093, "Australia/Sydney"),
        "4": ("Perth", -31.9505, 115.8605, "Australia/Perth"),
    }
