"""The delivery funnel: requests, bids, wins, impressions, clicks, spend and cost.

``funnel`` groups the log by any keys and computes all eleven metrics in one
aggregate, so the plan is a pruned scan, a partial aggregate, one exchange of
(groups x partitions) rows and a final aggregate. Skewed keys cost nothing
extra: partial aggregation collapses a hot group inside each task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import funnel_rules as R
from adlens.operators.geo import attach_district
from adlens.sources.geo import GEO_DISTRICTS_SQL

REGION_KEYS = ["provincename", "cityname"]


def funnel(log: DataFrame, by: list[str | Column], rules: str = "independent") -> DataFrame:
    """All eleven funnel metrics per group of ``by`` under a rule set."""
    return log.groupBy(*by).agg(*R.metric_aggregates(rules))


def region_funnel(log: DataFrame, rules: str = "independent") -> DataFrame:
    """Funnel per province and city; '' is a value and NULL its own group."""
    return funnel(log, REGION_KEYS, rules)


def region_funnel_by_day(log: DataFrame, rules: str = "independent") -> DataFrame:
    """Funnel per event day and province.

    The day is the first ten characters of ``requestdate``, so a late event
    counts on the day it happened, not the day it landed.
    """
    day = F.substring(F.col("requestdate"), 1, 10).alias("day")
    return funnel(log, [day, F.col("provincename")], rules)


ROLLUP_KEYS = ["day", "provincename", "cityname"]


def region_funnel_rollup(log: DataFrame, rules: str = "independent") -> DataFrame:
    """Funnel per day, province and city with subtotals per province, day and over all.

    ``level`` says what a row covers; keys that its level doesn't use are null. The
    log is reduced to cities once and the subtotals are made of these, so the levels
    add up. A null key of an event stays a group of its own beside the subtotals.
    """
    day = F.substring(F.col("requestdate"), 1, 10).alias("day")
    cities = funnel(log, [day, *REGION_KEYS], rules)
    levels = F.element_at(F.create_map(*(F.lit(x) for pair in (
        (0, "city"), (1, "province"), (3, "day"), (7, "all")) for x in pair)), F.grouping_id().cast("int"))
    return (cities.rollup(*ROLLUP_KEYS)
            .agg(levels.alias("level"), *(F.sum(name).alias(name) for name in R.COUNT_METRICS),
                 *(R.exact_sum(F.col(name)).alias(name) for name in R.MONEY_METRICS))
            .select("level", *ROLLUP_KEYS, *R.METRICS))


def funnel_by_channel(log: DataFrame, rules: str = "independent") -> DataFrame:
    """Funnel per ad platform channel (``adplatformproviderid``)."""
    return funnel(log, ["adplatformproviderid"], rules)


def _classify(log: DataFrame, names: list[str], rules: str) -> DataFrame:
    return log.select(F.col("sessionid"), *R.metric_flags(names, rules))


def classify_requests(log: DataFrame, rules: str = "first_match") -> DataFrame:
    """Per event: raw, valid and ad request flags (0/1)."""
    return _classify(log, ["raw_requests", "valid_requests", "ad_requests"], rules)


def classify_bids(log: DataFrame, rules: str = "first_match") -> DataFrame:
    """Per event: bid and win flags (0/1)."""
    return _classify(log, ["bids", "wins"], rules)


def classify_ad_delivery(log: DataFrame, rules: str = "first_match") -> DataFrame:
    """Per event: impression and click flags (0/1)."""
    return _classify(log, ["impressions", "clicks"], rules)


def classify_media_delivery(log: DataFrame, rules: str = "first_match") -> DataFrame:
    """Per event: billable media impression and click flags (0/1)."""
    return _classify(log, ["media_impressions", "media_clicks"], rules)


def event_spend_cost(log: DataFrame) -> DataFrame:
    """Per event: spend and cost of a won, billable event, else 0.0."""
    return log.select(
        F.col("sessionid"),
        R.event_money("winprice").alias("spend"),
        R.event_money("adpayment").alias("cost"),
    )


# Reference SQL (DuckDB) for the funnel reports, over a view named ad_log.
_E = "coalesce(iseffective, 0) = 1"
_EB = f"({_E} AND coalesce(isbilling, 0) = 1)"
_BID = f"({_EB} AND coalesce(isbid, 0) = 1 AND coalesce(adorderid, 0) <> 0)"
_WON = f"({_EB} AND coalesce(iswin, 0) = 1)"
_P = "coalesce(adplatformproviderid, 0) >= 100000"
_M = "coalesce(requestmode, 0)"
_N = "coalesce(processnode, 0)"

INDEPENDENT_METRICS_SQL = f"""
  CAST(count(*) FILTER (WHERE {_M} = 1 AND {_N} >= 1) AS BIGINT) AS raw_requests,
  CAST(count(*) FILTER (WHERE {_M} = 1 AND {_N} >= 2) AS BIGINT) AS valid_requests,
  CAST(count(*) FILTER (WHERE {_M} = 1 AND {_N} = 3) AS BIGINT) AS ad_requests,
  CAST(count(*) FILTER (WHERE {_P} AND {_BID}) AS BIGINT) AS bids,
  CAST(count(*) FILTER (WHERE {_P} AND {_WON}) AS BIGINT) AS wins,
  CAST(count(*) FILTER (WHERE {_M} = 2 AND {_E}) AS BIGINT) AS impressions,
  CAST(count(*) FILTER (WHERE {_M} = 3 AND {_E}) AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE {_M} = 2 AND {_EB}) AS BIGINT) AS media_impressions,
  CAST(count(*) FILTER (WHERE {_M} = 3 AND {_EB}) AS BIGINT) AS media_clicks,
  coalesce(sum(CASE WHEN {_WON} AND NOT isnan(winprice) THEN winprice / 1000 END), 0)::DOUBLE AS spend,
  coalesce(sum(CASE WHEN {_WON} AND NOT isnan(adpayment) THEN adpayment / 1000 END), 0)::DOUBLE AS cost"""

REGION_FUNNEL_SQL = f"""
SELECT provincename, cityname,{INDEPENDENT_METRICS_SQL}
FROM ad_log GROUP BY provincename, cityname
"""

REGION_FUNNEL_BY_DAY_SQL = f"""
SELECT substr(requestdate, 1, 10) AS day, provincename,{INDEPENDENT_METRICS_SQL}
FROM ad_log GROUP BY substr(requestdate, 1, 10), provincename
"""

REGION_FUNNEL_ROLLUP_SQL = f"""
SELECT CASE grouping(day, provincename, cityname) WHEN 0 THEN 'city' WHEN 1 THEN 'province' WHEN 3 THEN 'day' ELSE 'all'
  END AS level, day, provincename, cityname,{INDEPENDENT_METRICS_SQL}
FROM (SELECT *, substr(requestdate, 1, 10) AS day FROM ad_log) GROUP BY ROLLUP (day, provincename, cityname)
"""

FUNNEL_BY_CHANNEL_SQL = f"""
SELECT adplatformproviderid,{INDEPENDENT_METRICS_SQL}
FROM ad_log GROUP BY adplatformproviderid
"""

REGION_FUNNEL_FIRST_MATCH_SQL = f"""
SELECT provincename, cityname,
  CAST(count(*) FILTER (WHERE {_M} = 1 AND {_N} >= 1) AS BIGINT) AS raw_requests,
  CAST(0 AS BIGINT) AS valid_requests,
  CAST(0 AS BIGINT) AS ad_requests,
  CAST(count(*) FILTER (WHERE {_BID} OR {_WON}) AS BIGINT) AS bids,
  CAST(count(*) FILTER (WHERE {_WON} AND NOT {_BID}) AS BIGINT) AS wins,
  CAST(count(*) FILTER (WHERE {_M} IN (2, 3) AND {_E}) AS BIGINT) AS impressions,
  CAST(count(*) FILTER (WHERE {_M} = 3 AND {_E}) AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE {_M} IN (2, 3) AND {_EB}) AS BIGINT) AS media_impressions,
  CAST(count(*) FILTER (WHERE {_M} = 3 AND {_EB}) AS BIGINT) AS media_clicks,
  coalesce(sum(CASE WHEN {_WON} AND NOT isnan(winprice) THEN winprice / 1000 END), 0)::DOUBLE AS spend,
  coalesce(sum(CASE WHEN {_WON} AND NOT isnan(adpayment) THEN adpayment / 1000 END), 0)::DOUBLE AS cost
FROM ad_log GROUP BY provincename, cityname
"""

CLASSIFY_REQUESTS_SQL = f"""
SELECT sessionid,
  CASE WHEN {_M} = 1 AND {_N} >= 1 THEN 1 ELSE 0 END::INT AS raw_requests,
  0::INT AS valid_requests, 0::INT AS ad_requests
FROM ad_log
"""

CLASSIFY_BIDS_SQL = f"""
SELECT sessionid,
  CASE WHEN {_BID} OR {_WON} THEN 1 ELSE 0 END::INT AS bids,
  CASE WHEN {_WON} AND NOT {_BID} THEN 1 ELSE 0 END::INT AS wins
FROM ad_log
"""

CLASSIFY_AD_DELIVERY_SQL = f"""
SELECT sessionid,
  CASE WHEN {_M} IN (2, 3) AND {_E} THEN 1 ELSE 0 END::INT AS impressions,
  CASE WHEN {_M} = 3 AND {_E} THEN 1 ELSE 0 END::INT AS clicks
FROM ad_log
"""

CLASSIFY_MEDIA_DELIVERY_SQL = f"""
SELECT sessionid,
  CASE WHEN {_M} IN (2, 3) AND {_EB} THEN 1 ELSE 0 END::INT AS media_impressions,
  CASE WHEN {_M} = 3 AND {_EB} THEN 1 ELSE 0 END::INT AS media_clicks
FROM ad_log
"""

EVENT_SPEND_COST_SQL = f"""
SELECT sessionid,
  CASE WHEN {_WON} AND winprice IS NOT NULL AND NOT isnan(winprice) THEN winprice / 1000 ELSE 0.0 END::DOUBLE AS spend,
  CASE WHEN {_WON} AND adpayment IS NOT NULL AND NOT isnan(adpayment) THEN adpayment / 1000 ELSE 0.0 END::DOUBLE AS cost
FROM ad_log
"""


def funnel_by_hour_and_slot(log: DataFrame, rules: str = "independent") -> DataFrame:
    """Funnel per event hour of day (``HH`` of ``requestdate``) and ad slot type."""
    hour = F.substring(F.col("requestdate"), 12, 2).alias("hour")
    return funnel(log, [hour, F.col("adspacetype")], rules)


FUNNEL_BY_HOUR_AND_SLOT_SQL = f"""
SELECT substr(requestdate, 12, 2) AS hour, adspacetype,{INDEPENDENT_METRICS_SQL}
FROM ad_log GROUP BY substr(requestdate, 12, 2), adspacetype
"""


DEDUP_REGION_FUNNEL_SQL = REGION_FUNNEL_SQL.replace(
    "FROM ad_log GROUP BY", "FROM (SELECT DISTINCT * FROM ad_log) GROUP BY")


_LANDED_DAY = r"(\d{4}-\d{2}-\d{2})/ad-\d{2}\.log$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"


def late_event_funnel_shift(typed_lines: DataFrame, rules: str = "independent") -> DataFrame:
    """Funnel of lines that landed on a later day than their event day.

    Input: typed log rows with the ``file_name`` they landed in. Groups are
    (landed_day, event_day), so each earlier day's report can be restated by
    the traffic that arrived after it was computed.
    """
    landed = F.regexp_extract(F.col("file_name"), _LANDED_DAY, 1)
    event = F.substring(F.col("requestdate"), 1, 10)
    late = typed_lines.where(event.rlike(_DATE) & (landed != "") & (event < landed))
    return funnel(late, [landed.alias("landed_day"), event.alias("event_day")], rules)


def _late_shift_sql() -> str:
    from adlens.schema import position
    from adlens.sources.raw_log import typed_field_sql

    cols = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
            "adorderid", "adplatformproviderid", "winprice", "adpayment"]
    kinds = {"winprice": "double", "adpayment": "double"}
    typed = ",\n    ".join(f"{typed_field_sql(position(c), kinds.get(c, 'int'))} AS {c}"
                           for c in cols)
    return f"""
WITH t AS (
  SELECT regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})/ad-\\d{{2}}\\.log$', 1) AS landed_day,
    substr(string_split(line, ',')[{position('requestdate') + 1}], 1, 10) AS event_day,
    {typed}
  FROM raw_log WHERE len(string_split(line, ',')) >= 85
)
SELECT landed_day, event_day,{INDEPENDENT_METRICS_SQL}
FROM t WHERE regexp_full_match(event_day, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
  AND landed_day <> '' AND event_day < landed_day
GROUP BY landed_day, event_day
"""


LATE_EVENT_FUNNEL_SHIFT_SQL = _late_shift_sql()


def district_funnel(log: DataFrame, districts: DataFrame, rules: str = "independent") -> DataFrame:
    """Funnel per business district of the events' coordinates; unknown places are one NULL group."""
    placed = attach_district(log, districts, "_district")
    return funnel(placed, [F.col("_district").alias("district")], rules)


DISTRICT_FUNNEL_SQL = f"""
SELECT g.district,{INDEPENDENT_METRICS_SQL}
FROM (SELECT * EXCLUDE (district) FROM ad_log) l LEFT JOIN ({GEO_DISTRICTS_SQL}) g ON l.lat = g.lat AND l.long = g.long
GROUP BY g.district
"""
