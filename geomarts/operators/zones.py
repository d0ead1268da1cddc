"""Nearest-city assignment.

The city dictionary is a small, fixed dimension. Rather than a broadcast
nested-loop join followed by a ranking window (which creates events x cities
rows and shuffles them), the cities are inlined into one projection: for each
city a distance column with the city's coordinates as literals, the least
of them, and the first zone (by zone_id text) at that distance. Catalyst
folds the city constants, whole-stage codegen compiles the arithmetic, and
events are never shuffled or multiplied.

The dictionary is inlined only after its size is checked against
``MAX_INLINE_ZONES``. Larger dictionaries take ``nearest_zone_by_grid``, an
exact equi-join on 3-D grid cubes that widens the search until every point's
answer is proven.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector

# Dictionaries up to this many zones are inlined into the plan.
MAX_INLINE_ZONES = 512

ZONE_COLUMNS = ["zone_id", "city", "timezone", "distance_km"]


def _haversine_term(lat: Column, lon: Column, c_lat: float, c_lon: float) -> Column:
    """sin^2(dphi/2) + cos(phi) cos(phi_c) sin^2(dlambda/2) for a city given as literals."""
    phi, lam = F.radians(lat), F.radians(lon)
    cphi, clam = F.radians(F.lit(c_lat)), F.radians(F.lit(c_lon))
    return F.pow(F.sin((phi - cphi) / 2), 2) + F.cos(phi) * F.cos(cphi) * F.pow(F.sin((lam - clam) / 2), 2)


def _term_to_km(h: Column) -> Column:
    a = F.sqrt(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.when(a > 1.0, F.lit(1.0)).otherwise(a))


def collect_zones(zones: DataFrame, limit: int = MAX_INLINE_ZONES) -> list | None:
    """The zone rows if there are at most ``limit`` of them, else None."""
    rows = zones.select("zone_id", "city", "lat", "lon", "timezone").limit(limit + 1).collect()
    return None if len(rows) > limit else rows


def nearest_zone(points: DataFrame, zones: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add zone_id, city, timezone and distance_km of the nearest zone.

    Every input row is kept (row count unchanged). Rows with a NULL
    coordinate get NULL zone columns; callers filter located rows first.
    ``zones`` is the output of ``sources.cities.load_cities``.
    """
    if points.isStreaming:
        return _nearest_in_list(points, zones, lat, lon)
    rows = collect_zones(zones)
    if rows is None:
        return nearest_zone_by_grid(points, zones, lat, lon)
    if not rows:
        return (
            points.withColumn("zone_id", F.lit(None).cast("string"))
            .withColumn("city", F.lit(None).cast("string"))
            .withColumn("timezone", F.lit(None).cast("string"))
            .withColumn("distance_km", F.lit(None).cast("double"))
        )
    return _nearest_inline(points, rows, lat, lon)


def _nearest_in_list(points: DataFrame, zones: DataFrame, lat: str, lon: str) -> DataFrame:
    """Compare each point with a constant list of all zones.

    Works on streams whatever the dictionary's size, where a search in rounds
    can't; the dictionary doesn't grow with the events."""
    rows = [{"zone_id": str(z["zone_id"]), "city": z["city"], "timezone": z["timezone"], "clat": float(z["lat"]), "clon": float(z["lon"])} for z in zones.collect()]
    every = F.from_json(F.lit(json.dumps(rows)), "array<struct<zone_id: string, city: string, timezone: string, clat: double, clon: double>>")
    nearest = F.array_min(F.transform(every, lambda z: F.struct(
        haversine_km(F.col(lat), F.col(lon), z["clat"], z["clon"]).alias("km"), z["zone_id"].alias("zone_id"), z["city"].alias("city"), z["timezone"].alias("timezone"))))
    found = points.withColumn("__near", F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(), nearest))
    return found.select(*points.columns, "__near.zone_id", "__near.city", "__near.timezone", F.col("__near.km").alias("distance_km"))


def _nearest_inline(points: DataFrame, rows: list, lat: str, lon: str) -> DataFrame:
    """One double column per zone, then the first zone (in zone_id text order)
    at the minimum; names and zones are looked up by index.

    The per-zone column is the haversine term h, which orders zones exactly as
    the distance 2R asin(sqrt(h)) does; the square root, cap and arcsine run
    once, for the winner, with the same arithmetic as ``haversine_km``. Plain
    double arithmetic keeps the generated code small enough for the JIT.
    """
    rows = sorted(rows, key=lambda z: str(z["zone_id"]))
    la, lo = F.col(lat), F.col(lon)
    tmp = [f"__d{i}" for i in range(len(rows))]
    with_d = points.select(
        "*",
        *[
            _haversine_term(la, lo, float(z["lat"]), float(z["lon"])).alias(t)
            for z, t in zip(rows, tmp)
        ],
    )
    best = F.least(*[F.col(t) for t in tmp]) if len(tmp) > 1 else F.col(tmp[0])
    idx = F.coalesce(*[F.when(F.col(t) == F.col("__h"), F.lit(i + 1)) for i, t in enumerate(tmp)])

    located = F.col(lat).isNotNull() & F.col(lon).isNotNull()

    def pick(values):
        arr = F.array(*[F.lit(v).cast("string") for v in values])
        return F.when(located & F.col("__idx").isNotNull(), F.element_at(arr, F.col("__idx")))

    return (
        with_d.withColumn("__h", best)
        .withColumn("__idx", idx)
        .withColumn("distance_km", _term_to_km(F.col("__h")))
        .select(
            *points.columns,
            pick([z["zone_id"] for z in rows]).alias("zone_id"),
            pick([z["city"] for z in rows]).alias("city"),
            pick([z["timezone"] for z in rows]).alias("timezone"),
            F.when(located, F.col("distance_km")).alias("distance_km"),
        )
    )


# ---------------------------------------------------------------------------
# Large dictionaries: exact nearest zone by expanding 3-D grid search.
# ---------------------------------------------------------------------------

def _cube(x: Column, y: Column, z: Column, side: float) -> list[Column]:
    return [F.floor(v / F.lit(side)).cast("long") for v in (x, y, z)]


def nearest_zone_by_grid(
    points: DataFrame,
    zones: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    start_km: float = 50.0,
) -> DataFrame:
    """Exact nearest zone without inlining or broadcasting the dictionary.

    Points and zones are bucketed into cubes of side ``h`` on the unit-vector
    grid. A point's candidates are the zones in its 27 neighbouring cubes; if
    the best candidate's chord distance is at most ``h`` no zone outside can be
    closer, so the answer is final. Unresolved points retry with ``h`` four
    times larger; at ``h >= 2`` every zone is a neighbour, so the loop ends.
    Each level is an equi-join on the cube key, so the zone side is shuffled,
    not copied to every task. The points are written once with their row id,
    so every level and the final join see the same ids.
    """
    from geomarts.session import materialize

    pid = "__pid"
    base = materialize(points.withColumn(pid, F.monotonically_increasing_id()))
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    todo = base.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        pid, x.alias("__x"), y.alias("__y"), z.alias("__z"), F.col(lat).alias("__lat"), F.col(lon).alias("__lon")
    )
    zx, zy, zz = unit_vector(F.col("lat"), F.col("lon"))
    zcols = zones.select(
        "zone_id", "city", "timezone", F.col("lat").alias("zlat"), F.col("lon").alias("zlon"),
        zx.alias("zx"), zy.alias("zy"), zz.alias("zz"),
    )
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    side = 2 * math.sin(start_km / (2 * EARTH_RADIUS_KM))
    resolved = []
    while True:
        final = side >= 2.0
        cx, cy, cz = _cube(F.col("__x"), F.col("__y"), F.col("__z"), side)
        probe = (
            todo.withColumn("__ox", F.explode(offsets))
            .withColumn("__oy", F.explode(offsets))
            .withColumn("__oz", F.explode(offsets))
            .withColumn("__k", F.struct((cx + F.col("__ox")).alias("a"), (cy + F.col("__oy")).alias("b"), (cz + F.col("__oz")).alias("c")))
        )
        zx_c, zy_c, zz_c = _cube(F.col("zx"), F.col("zy"), F.col("zz"), side)
        zk = zcols.withColumn("__k", F.struct(zx_c.alias("a"), zy_c.alias("b"), zz_c.alias("c")))
        cand = probe.join(zk, "__k").select(
            pid, "__x", "__y", "__z", "__lat", "__lon",
            F.struct(
                haversine_km(F.col("__lat"), F.col("__lon"), F.col("zlat"), F.col("zlon")).alias("distance_km"),
                "zone_id", "city", "timezone",
                F.sqrt(F.pow(F.col("__x") - F.col("zx"), 2) + F.pow(F.col("__y") - F.col("zy"), 2)
                       + F.pow(F.col("__z") - F.col("zz"), 2)).alias("chord"),
            ).alias("__c"),
        )
        best = cand.groupBy(pid, "__x", "__y", "__z", "__lat", "__lon").agg(F.min("__c").alias("__best"))
        ok = best.where(F.lit(final) | (F.col("__best.chord") <= F.lit(side)))
        resolved.append(ok.select(pid, "__best"))
        if final:
            break
        todo = todo.join(ok.select(pid), pid, "left_anti")
        side = min(side * 4, 2.0)
    found = resolved[0]
    for r in resolved[1:]:
        found = found.unionByName(r)
    out = base.join(found, pid, "left")
    return (
        out.withColumn("zone_id", F.col("__best.zone_id"))
        .withColumn("city", F.col("__best.city"))
        .withColumn("timezone", F.col("__best.timezone"))
        .withColumn("distance_km", F.col("__best.distance_km"))
        .drop("__best", pid)
    )

