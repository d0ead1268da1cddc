"""The city dictionary: zone id, name, coordinates as text and an optional time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.geo import parse_decimal_comma

# Fallback IANA zone for any city the maps below do not name.
DEFAULT_TIMEZONE = "Australia/Sydney"

# City name -> IANA zone, used when the dictionary row carries no time zone.
CITY_TIMEZONES = {
    "Sydney": "Australia/Sydney",
    "Newcastle": "Australia/Sydney",
    "Wollongong": "Australia/Sydney",
    "Central Coast": "Australia/Sydney",
    "Melbourne": "Australia/Melbourne",
    "Geelong": "Australia/Melbourne",
    "Ballarat": "Australia/Melbourne",
    "Brisbane": "Australia/Brisbane",
    "Gold Coast": "Australia/Brisbane",
    "Rockhampton": "Australia/Brisbane",
    "Townsville": "Australia/Brisbane",
    "Cairns": "Australia/Brisbane",
    "Adelaide": "Australia/Adelaide",
    "Perth": "Australia/Perth",
    "Darwin": "Australia/Darwin",
    "Hobart": "Australia/Hobart",
    "Canberra": "Australia/Canberra",
}

# The shorter map of the recommendation job: five capitals, the rest fall back.
CAPITAL_TIMEZONES = {
    "Sydney": "Australia/Sydney",
    "Melbourne": "Australia/Melbourne",
    "Brisbane": "Australia/Brisbane",
    "Perth": "Australia/Perth",
    "Adelaide": "Australia/Adelaide",
}


def read_cities(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the raw dictionary with every column as text.

    ``.csv`` paths are read as ``;``-separated text with a header and no type
    inference; anything else as Parquet. Columns are always picked by name.
    """
    fmt = fmt or ("csv" if path.lower().endswith((".csv", ".csv.gz")) else "parquet")
    if fmt == "csv":
        raw = spark.read.csv(path, sep=";", header=True, inferSchema=False)
    else:
        raw = spark.read.parquet(path)
    cols = [c for c in ("id", "city", "lat", "lng", "timezone") if c in raw.columns]
    out = raw.select(*[F.col(c).cast("string").alias(c) for c in cols])
    if "timezone" not in out.columns:
        out = out.withColumn("timezone", F.lit(None).cast("string"))
    return out


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def timezone_column(mapping: dict[str, str] | None = None, use_own: bool = True) -> Column:
    """Zone of a dictionary row: its own non-blank ``timezone``, else the name map,
    else Sydney. A zone name is never built from a city name."""
    mapping = CITY_TIMEZONES if mapping is None else mapping
    city = F.col("city")
    mapped = F.when(city.isNull(), F.lit(None)).otherwise(_map_lookup(mapping, city))
    parts = []
    if use_own:
        own = F.trim(F.col("timezone"))
        parts.append(F.when(own != "", own))
    parts += [mapped, F.lit(DEFAULT_TIMEZONE)]
    return F.coalesce(*parts)


def city_timezones(raw: DataFrame) -> DataFrame:
    """One row per dictionary row: zone_id, city, timezone (own value, map, Sydney)."""
    return raw.select(
        F.col("id").alias("zone_id"), "city", timezone_column().alias("timezone")
    )


def city_timezones_capitals(raw: DataFrame) -> DataFrame:
    """Zone per city from the five-capital map only; the own column is ignored."""
    return raw.select(
        F.col("id").alias("zone_id"),
        "city",
        timezone_column(CAPITAL_TIMEZONES, use_own=False).alias("timezone"),
    )


def load_cities(raw: DataFrame, capitals_only: bool = False) -> DataFrame:
    """Typed zones: zone_id, city, lat, lon (degrees), timezone.

    Cities whose coordinates do not parse are dropped: a NULL distance would
    otherwise win every nearest-city comparison.
    """
    tz = timezone_column(CAPITAL_TIMEZONES, use_own=False) if capitals_only else timezone_column()
    return (
        raw.select(
            F.col("id").alias("zone_id"),
            F.col("city"),
            parse_decimal_comma("lat").alias("lat"),
            parse_decimal_comma("lng").alias("lon"),
            tz.alias("timezone"),
        )
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    )
