"""Location enrichment from stored geocoder replies.

Instead of calling a geocoder per event, the coordinate pairs without a stored
reply are listed once (to be fetched by whatever service the team uses), the
stored replies become a (lat, long) -> district dimension, and events join it
on the exact coordinate strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.joins import left_join_dimension


def unresolved_locations(log: DataFrame, replies: DataFrame) -> DataFrame:
    """Each distinct (lat, long) of the log with no stored reply, and its lookup key."""
    pairs = log.select(F.coalesce(F.col("lat"), F.lit("")).alias("lat"),
                       F.coalesce(F.col("long"), F.lit("")).alias("long")).distinct()
    known = replies.select("lat", "long").distinct()
    missing = pairs.join(known, ["lat", "long"], "left_anti")
    return missing.select("lat", "long", F.concat_ws(",", "lat", "long").alias("lookup_key"))


def attach_district(log: DataFrame, districts: DataFrame, name: str = "geo_district") -> DataFrame:
    """Add the district of each event's exact (lat, long), NULL when unknown.

    The log already has a ``district`` column of its own, hence another name.
    The dimension is broadcast when proven small; otherwise the join is a
    shuffle in which events without a latitude are salted (see
    ``left_join_dimension``) and adaptive execution splits very common places.
    """
    dim = districts.select(F.col("lat").alias("_geo_lat"), F.col("long").alias("_geo_long"),
                           F.col("district").alias(name))
    joined = left_join_dimension(log, dim, [("lat", "_geo_lat"), ("long", "_geo_long")],
                                 salt_from=["sessionid", "requestdate", "long"])
    return joined.drop("_geo_lat", "_geo_long")


# Reference SQL (DuckDB).
GEO_UNRESOLVED_SQL = """
SELECT lat, long, lat || ',' || long AS lookup_key FROM (
  SELECT DISTINCT coalesce(lat, '') AS lat, coalesce(long, '') AS long FROM ad_log) p
WHERE NOT EXISTS (SELECT 1 FROM geo_replies g WHERE g.lat = p.lat AND g.long = p.long)
"""


def _join_sql():
    from adlens.sources.geo import GEO_DISTRICTS_SQL
    return f"""
SELECT l.sessionid, l.lat, l.long, d.district
FROM ad_log l LEFT JOIN ({GEO_DISTRICTS_SQL}) d ON l.lat = d.lat AND l.long = d.long
"""


JOIN_BUSINESS_DISTRICT_SQL = _join_sql()
