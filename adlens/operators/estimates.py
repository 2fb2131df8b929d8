"""Distinct users, sketches and keyword rankings.

The approximate reports use Spark's mergeable sketches: the DataSketches HLL
sketch (``hll_sketch_agg``) for distinct counts and the Greenwald-Khanna
summary of ``percentile_approx`` for quantiles. The HLL sketch keeps an exact
list of hashed ids while a group is small, so small groups do not suffer the
register collisions of a plain HyperLogLog. Both are partial aggregates, so each task builds a small sketch and
only sketches cross the shuffle, whatever the traffic of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import identity as ID
from adlens.functions.common import int_or_zero
from adlens.operators.profiles import keyword_rows, stop_list
from adlens.functions import tags as TG

# log2 of the HLL sketch's register count: 12 gives a relative standard error
# of about 1.6% and at most 4 KB per group; 14 about 0.8% and 16 KB.
GROUP_LG_K = 12
TOTAL_LG_K = 14
# Quantile accuracy: the rank error is at most 1 / accuracy of the count (0.1%),
# with summaries ten times smaller per group than at 1 / 10000.
QUANTILE_ACCURACY = 1000
QUANTILES = [0.5, 0.9, 0.99]


def distinct_users_by_region(log: DataFrame) -> DataFrame:
    """Exact distinct users per (provincename, cityname)."""
    users = log.where(ID.has_device_id()).select(
        "provincename", "cityname", ID.primary_user_id().alias("user_id"))
    return (users.distinct()
            .groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("users")))


def _distinct_estimate(c: str, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_distinct_users_by_region(log: DataFrame, lg_k: int = GROUP_LG_K) -> DataFrame:
    users = log.where(ID.has_device_id()).select(
        "provincename", "cityname", ID.primary_user_id().alias("user_id"))
    return users.groupBy("provincename", "cityname").agg(
        _distinct_estimate("user_id", lg_k).alias("users_estimate"))


def approx_distinct_devices_total(log: DataFrame, lg_k: int = TOTAL_LG_K) -> DataFrame:
    ids = log.select(F.explode(ID.device_ids()).alias("id"))
    return ids.agg(_distinct_estimate("id", lg_k).alias("ids_estimate"))


def approx_winprice_quantiles_by_app(log: DataFrame,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile win price per app over won, billable events."""
    won = ((int_or_zero("iseffective") == 1) & (int_or_zero("isbilling") == 1)
           & (int_or_zero("iswin") == 1))
    prices = log.where(won & F.col("appid").isNotNull() & (F.col("appid") != "")
                       & F.col("winprice").isNotNull() & ~F.isnan("winprice"))
    q = F.percentile_approx("winprice", QUANTILES, accuracy)
    return (prices.groupBy("appid")
            .agg(F.count(F.lit(1)).alias("won_events"), q.alias("_q"))
            .select("appid", "won_events", *[F.get("_q", i).alias(name) for i, name in
                                             enumerate(["p50", "p90", "p99"])]))


def keyword_event_rows(log: DataFrame, stopwords: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (event keys, keyword tag) with stop words removed."""
    rows = log.select(*keys, TG.long_keyword_pieces().alias("kw_pieces"))
    return keyword_rows(rows, stop_list(stopwords), keys)


def keyword_counts(log: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Events per keyword tag over the whole log, exact."""
    rows = keyword_event_rows(log, stopwords, [])
    return rows.groupBy("tag").agg(F.count(F.lit(1)).alias("events"))


def top_keywords(log: DataFrame, stopwords: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent keyword tags with their counts.

    Counts are exact (a partial aggregate over the keyword vocabulary), which
    is within any error bound; only the top ``k`` rows reach the driver.
    """
    counts = keyword_counts(log, stopwords)
    return (counts.orderBy(F.col("events").desc(), F.col("tag").asc()).limit(k)
            .select(F.col("tag").alias("keyword"), F.col("events").cast("double").alias("events_estimate")))


def top_keywords_by_province(log: DataFrame, stopwords: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common keyword tags per province, ranked 1..k.

    Ties break by tag text. The ranking window runs over (province, tag)
    counts, so its size follows the keyword vocabulary, not the traffic.
    """
    rows = keyword_event_rows(log, stopwords, ["provincename"])
    counts = rows.groupBy("provincename", "tag").agg(F.count(F.lit(1)).alias("events"))
    order = Window.partitionBy("provincename").orderBy(F.col("events").desc(), F.col("tag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("provincename", "rank", F.col("tag").alias("keyword"), "events")


def _reference_sql():
    uid = "coalesce(" + ", ".join(
        f"CASE WHEN {c} <> '' THEN '{p}' || upper({c}) END" for c, p in ID.ID_PRIORITY) + ")"
    utf16 = "(length(piece) + length(regexp_replace(piece, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"
    kw = f"""
  SELECT DISTINCT rid, provincename, 'K' || piece AS tag FROM (
    SELECT row_number() OVER () AS rid, provincename,
           unnest(string_split(coalesce(keywords, ''), '|')) AS piece FROM ad_log)
  WHERE {utf16} >= 8 AND piece NOT IN (SELECT word FROM stopwords)"""
    return {
        "distinct_users": f"""
SELECT provincename, cityname, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM (SELECT provincename, cityname, {uid} AS user_id FROM ad_log) WHERE user_id IS NOT NULL
GROUP BY provincename, cityname""",
        "top_by_province": f"""
SELECT provincename, CAST(rank AS INT) AS rank, keyword, events FROM (
  SELECT provincename, tag AS keyword, CAST(count(*) AS BIGINT) AS events,
         row_number() OVER (PARTITION BY provincename ORDER BY count(*) DESC, tag COLLATE "C") AS rank
  FROM ({kw}) GROUP BY provincename, tag) WHERE rank <= 10""",
    }


_SQL = _reference_sql()
DISTINCT_USERS_BY_REGION_SQL = _SQL["distinct_users"]
TOP_KEYWORDS_BY_PROVINCE_SQL = _SQL["top_by_province"]


def device_event_share(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users (first device ids) whose share of identified events is at least ``min_share``.

    A device that sends a large share of all traffic (an emulator farm, a test
    device) distorts profiles and funnels; this report names such devices with
    their exact event counts. The total is one number computed by Spark.
    """
    users = log.where(ID.has_device_id()).select(ID.primary_user_id().alias("user_id"))
    counts = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    total = counts.agg(F.sum("events")).first()[0] or 0
    share = F.col("events") / F.lit(float(total)) if total else F.lit(0.0)
    return (counts.select("user_id", "events", share.alias("share"))
            .where(F.col("share") >= F.lit(min_share)))


def _device_share_sql():
    uid = "coalesce(" + ", ".join(
        f"CASE WHEN {c} <> '' THEN '{p}' || upper({c}) END" for c, p in ID.ID_PRIORITY) + ")"
    return f"""
WITH u AS (SELECT {uid} AS user_id FROM ad_log),
c AS (SELECT user_id, CAST(count(*) AS BIGINT) AS events FROM u WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, events, events / (SELECT sum(events) FROM c)::DOUBLE AS share FROM c
WHERE events / (SELECT sum(events) FROM c)::DOUBLE >= 0.01
"""


DEVICE_EVENT_SHARE_SQL = _device_share_sql()
