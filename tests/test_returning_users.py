"""Estimates of returning users stay within their error beyond the exact range."""

from pyspark.sql import functions as F

from geomarts.operators import sketches


def test_large_weeks_are_within_three_percent(spark, tmp_path):
    # Users 0 to 199,999 in the first week, 150,000 to 299,999 in the second.
    weeks = [spark.range(a, b).select(F.lit("1").alias("zone_id"), F.lit(day).cast("date").alias("date"), F.col("id").alias("actor"))
             for a, b, day in ((0, 200_000, "2022-03-01"), (150_000, 300_000, "2022-03-09"))]
    rows = weeks[0].union(weeks[1]).union(weeks[1])
    (r,) = sketches.returning_users(rows, str(tmp_path / "weeks")).collect()
    for estimate, exact in ((r.returned, 50_000), (r.lapsed, 150_000), (r.gained, 100_000)):
        assert abs(estimate - exact) <= 0.03 * 300_000
