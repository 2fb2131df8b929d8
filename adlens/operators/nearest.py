"""The closest of many places to every location, exactly, on a sphere.

Coordinates become points on a unit sphere in space, where neither the poles nor the
180th meridian are special, and the shortest straight line is also the shortest way
around. The places are sorted into cubic cells, each level a quarter as wide as the
one before. A location starts with the widest cells. Of the cells inside those it
still considers, it keeps each that may hold something closer than what another one
holds for sure. So it looks at a few cells on every level, however many places there
are and however far the next one is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.joins import broadcast_if_small
from adlens.operators.geo import GEO_UNRESOLVED_SQL
from adlens.sinks.tables import stored
from adlens.sources.geo import GEO_DISTRICTS_SQL

EARTH_KM = 6371.0
AXES = ("x", "y", "z")
STEP = 2                  # halvings of a cell from one level to the next
FINEST = 20               # halvings of the finest cells, 12 m wide
FEW = 8                   # cells with no more places are not divided further
_ROUNDING = 1e-12         # of distances on the unit sphere, 6 micrometres on the ground
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def with_points(rows: DataFrame) -> DataFrame:
    """The rows whose ``lat`` and ``long`` are plain decimal numbers within range, with their point ``x, y, z``."""
    lat, long = F.col("lat").try_cast("double"), F.col("long").try_cast("double")
    placed = rows.where(F.col("lat").rlike(_DECIMAL) & F.col("long").rlike(_DECIMAL) & (F.abs(lat) <= 90) & (F.abs(long) <= 180))
    # 180 and -180 are one meridian, and a pole is one point.
    north, east = F.radians(lat), F.radians(F.when(F.abs(lat) == 90, 0.0).when(F.abs(long) == 180, 180.0).otherwise(long))
    return placed.withColumns({"x": F.cos(north) * F.cos(east), "y": F.cos(north) * F.sin(east), "z": F.sin(north)})


def distance_km(a: list[Column], b: list[Column]) -> Column:
    """Great-circle distance of two points of the unit sphere, in km."""
    apart = F.sqrt(sum((p - q) * (p - q) for p, q in zip(a, b)))
    together = F.sqrt(sum((p + q) * (p + q) for p, q in zip(a, b)))
    return 2 * EARTH_KM * F.atan2(apart, together)


def cell(halvings: int) -> Column:
    """The number of the cube that holds a point ``x, y, z``."""
    place = [F.floor((F.col(axis) + 1) * 2.0 ** (halvings - 1)) for axis in AXES]
    return F.shiftleft(place[0], 42) + F.shiftleft(place[1], 21) + place[2]


def _closest_cells(near: DataFrame, boxes: DataFrame) -> DataFrame:
    """The inner cells that may hold a location's closest place; ``boxes`` are ``cell, inner`` and their places' extent."""
    gap = [F.greatest(F.col(f"{a}_low") - F.col(a), F.col(a) - F.col(f"{a}_high"), F.lit(0.0)) for a in AXES]
    span = [F.greatest(F.abs(F.col(a) - F.col(f"{a}_low")), F.abs(F.col(a) - F.col(f"{a}_high"))) for a in AXES]
    length = lambda sides: F.sqrt(sum(side * side for side in sides))
    return (near.join(broadcast_if_small(boxes), "cell")
            .select("lat", "long", *AXES, "inner", length(gap).alias("least"), length(span).alias("most"))
            .withColumn("sure", F.min("most").over(Window.partitionBy("lat", "long")))
            .where(F.col("least") <= F.col("sure") + _ROUNDING)
            .select("lat", "long", *AXES, F.col("inner").alias("cell")))


def nearest_districts(locations: DataFrame, districts: DataFrame) -> DataFrame:
    """Each location's closest place with a district: ``lat, long, near_lat, near_long, district, distance_km``.

    ``locations`` are distinct ``lat, long`` and ``districts`` are ``lat, long, district``,
    all texts; those that aren't plain coordinates are left out. Of places equally
    close, up to a micrometre, the one with the smallest texts counts. Without any
    place the last four columns are null.
    """
    places = stored(with_points(districts.select("lat", "long", "district")), "known-places")
    near = with_points(locations.select("lat", "long"))
    if places.isEmpty():
        nothing = {name: F.lit(None).cast("string") for name in ("near_lat", "near_long", "district")}
        return near.drop(*AXES).withColumns({**nothing, "distance_km": F.lit(None).cast("double")})
    near = near.withColumn("cell", F.lit(0).cast("bigint"))
    for halvings in range(STEP, FINEST + 1, STEP):
        outer = cell(halvings - STEP) if halvings > STEP else F.lit(0).cast("bigint")
        extent = [f(axis).alias(f"{axis}_{end}") for axis in AXES for f, end in ((F.min, "low"), (F.max, "high"))]
        boxes = stored(places.groupBy(outer.alias("cell"), cell(halvings).alias("inner"))
                       .agg(F.count("*").alias("places"), *extent), "place-cells")
        near = stored(_closest_cells(near, boxes), "near-cells")
        if boxes.agg(F.max("places")).first()[0] <= FEW:
            break
    known = places.select(cell(halvings).alias("cell"), *(F.col(axis).alias(f"near_{axis}") for axis in AXES),
                          F.col("lat").alias("near_lat"), F.col("long").alias("near_long"), "district")
    distance = distance_km([F.col(axis) for axis in AXES], [F.col(f"near_{axis}") for axis in AXES])
    closest = F.min(F.struct(F.round("distance_km", 9).alias("rounded"), "near_lat", "near_long", "district", "distance_km"))
    return (near.join(broadcast_if_small(known), "cell").withColumn("distance_km", distance)
            .groupBy("lat", "long").agg(closest.alias("closest"))
            .select("lat", "long", "closest.near_lat", "closest.near_long", "closest.district", "closest.distance_km"))


# Reference SQL (DuckDB) over ad_log and geo_replies: every location against every place.
NEAREST_KNOWN_DISTRICT_SQL = rf"""
WITH plain AS (SELECT '-?[0-9]+(\.[0-9]+)?' AS number),
l AS (SELECT lat, long FROM ({GEO_UNRESOLVED_SQL}), plain WHERE regexp_full_match(lat, number)
  AND regexp_full_match(long, number) AND abs(try_cast(lat AS DOUBLE)) <= 90 AND abs(try_cast(long AS DOUBLE)) <= 180),
p AS (SELECT lat, long, district FROM ({GEO_DISTRICTS_SQL}), plain WHERE regexp_full_match(lat, number)
  AND regexp_full_match(long, number) AND abs(try_cast(lat AS DOUBLE)) <= 90 AND abs(try_cast(long AS DOUBLE)) <= 180),
d AS (SELECT l.lat, l.long, p.lat AS near_lat, p.long AS near_long, district, 2 * 6371 * asin(sqrt(least(1,
    sin(radians(p.lat::DOUBLE - l.lat::DOUBLE) / 2) ** 2
    + cos(radians(l.lat::DOUBLE)) * cos(radians(p.lat::DOUBLE)) * sin(radians(p.long::DOUBLE - l.long::DOUBLE) / 2) ** 2))) AS km
  FROM l LEFT JOIN p ON true)
SELECT lat, long, near_lat, near_long, district, km AS distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY lat, long ORDER BY round(km, 8), near_lat COLLATE "C", near_long COLLATE "C") = 1
"""
