"""Stored reverse-geocoder replies turned into a district per coordinate pair.

A reply gives a district only when its body is wrapped as
``renderReverse&&renderReverse(<json>)``: the wrapper is removed up to the
last ')', the rest is parsed as JSON, and the district is ``result.business``
when it is a non-empty string, else the ``tag`` of the first element of the
top-level ``pois`` array when non-empty. An unwrapped body, a NULL body,
unparsable JSON or a reply without a ``result`` object gives nothing; the HTTP
status is not consulted. Per (lat, long) the latest reply that gives a district
wins, ties going to the greater ``reply_id``. A comma inside a district stays:
it is one district.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WRAPPER = "renderReverse&&renderReverse("
_UNWRAP = r"(?s)^renderReverse&&renderReverse\((.*)\)"
def _text_at(reply: Column, path: str) -> Column:
    """The non-empty JSON string at a path, NULL for other types."""
    value = F.try_variant_get(reply, path, "variant")
    text = F.try_variant_get(reply, path, "string")
    return F.when((F.schema_of_variant(value) == "STRING") & (text != ""), text)


def reply_district(body: Column) -> Column:
    """District named by one reply body, or NULL."""
    wrapped = body.startswith(F.lit(WRAPPER))
    inner = F.regexp_extract(body, _UNWRAP, 1)
    # The parser stops after the first value. Inside brackets, whatever follows it must be JSON as well,
    # and a second element shows.
    reply = F.try_parse_json(F.when(wrapped, F.concat(F.lit("["), inner, F.lit("]"))))
    result = F.schema_of_variant(F.try_variant_get(reply, "$[0].result", "variant"))
    alone = F.try_variant_get(reply, "$[1]", "variant").isNull()
    return F.when(alone & result.startswith("OBJECT"),
                  F.coalesce(_text_at(reply, "$[0].result.business"), _text_at(reply, "$[0].pois[0].tag")))


def districts_from_replies(replies: DataFrame) -> DataFrame:
    """One row per (lat, long) with a district: ``lat, long, district``."""
    usable = (replies.select("lat", "long", "fetched_at", "reply_id",
                             reply_district(F.col("body")).alias("district"))
              .where(F.col("district").isNotNull()))
    latest = F.max_by("district", F.struct("fetched_at", "reply_id"))
    return usable.groupBy("lat", "long").agg(latest.alias("district"))


# Reference SQL (DuckDB) over a view named geo_replies.
GEO_DISTRICTS_SQL = r"""
WITH r AS (
  SELECT reply_id, lat, long, fetched_at,
    CASE WHEN starts_with(body, 'renderReverse&&renderReverse(')
         THEN try_cast(substr(body, 30, length(body) - 29 - strpos(reverse(body), ')')) AS JSON) END AS j
  FROM geo_replies
), d AS (
  SELECT reply_id, lat, long, fetched_at,
    CASE WHEN json_type(j, '$.result') = 'OBJECT' THEN
      CASE WHEN coalesce(j->>'$.result.business', '') <> '' THEN j->>'$.result.business'
           WHEN coalesce(j->>'$.pois[0].tag', '') <> '' THEN j->>'$.pois[0].tag' END
    END AS district
  FROM r
)
SELECT lat, long, arg_max(district, (fetched_at, reply_id)) AS district
FROM d WHERE district IS NOT NULL GROUP BY lat, long
"""
