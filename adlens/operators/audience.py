"""Reports on how users meet ads: visits, clicks and their impressions, reach, bid prices, keyword ties.

One device can send a large share of all events. Every report here therefore first
counts together what is equal for its purpose (a user's events of one second, equal
keyword lists), and only then brings a user's or keyword's rows together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import identity as ID
from adlens.functions import tags as TG
from adlens.functions.common import int_or_zero
from adlens.functions.joins import broadcast_if_small
from adlens.operators.log_quality import event_instant
from adlens.operators.profiles import without_stop_words
from adlens.sinks.tables import stored

SESSION_GAP_SECONDS = 30 * 60
RELATED_KEYWORDS = 10


def is_impression() -> Column:
    return (int_or_zero("requestmode") == 2) & (int_or_zero("iseffective") == 1)


def is_click() -> Column:
    return (int_or_zero("requestmode") == 3) & (int_or_zero("iseffective") == 1)


def timed_events(log: DataFrame) -> DataFrame:
    """The log's rows with a user and a well-formed time, as ``user_id`` and ``event_at``."""
    return (log.withColumns({"user_id": ID.primary_user_id(), "event_at": event_instant(F.col("requestdate"))})
            .where(F.col("user_id").isNotNull() & F.col("event_at").isNotNull()))


def user_sessions(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits: a user's events, each at most ``gap_seconds`` after the one before."""
    seconds = timed_events(log).groupBy("user_id", "event_at").agg(
        F.count("*").alias("events"), F.count_if(is_impression()).alias("impressions"),
        F.count_if(is_click()).alias("clicks"))
    # An event that comes exactly at a session window's end still joins it.
    window = F.session_window("event_at", f"{gap_seconds} seconds")
    return (seconds.groupBy("user_id", window)
            .agg(F.min("event_at").alias("session_start"), F.max("event_at").alias("session_end"),
                 *(F.sum(name).alias(name) for name in ("events", "impressions", "clicks")))
            .drop("session_window"))


def merged_visits(parts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Whole visits from parts of them that were made of separate events, in any order."""
    order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.timestamp_diff("SECOND", before, F.col("session_start")) > gap_seconds, F.lit(True))
    number = F.sum(F.col("starts").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (parts.withColumn("starts", starts).withColumn("number", number).groupBy("user_id", "number")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 *(F.sum(name).alias(name) for name in ("events", "impressions", "clicks")))
            .drop("number"))


def click_impressions(log: DataFrame) -> DataFrame:
    """Each click with the user's latest impression in the same app up to then, if there is one."""
    events = timed_events(log).where(F.col("appid") != "").select(
        "sessionid", "user_id", "appid", "event_at", is_impression().alias("seen"), is_click().alias("clicked"))
    events = events.where("seen or clicked")
    key = ["user_id", "appid", "event_at"]
    moments = events.groupBy(*key).agg(F.max(F.when(F.col("seen"), F.col("sessionid"))).alias("impression"),
                                       F.max("clicked").alias("clicked"))
    so_far = Window.partitionBy("user_id", "appid").orderBy("event_at")
    shown = F.when(F.col("impression").isNotNull(), F.struct("impression", "event_at"))
    latest = moments.withColumn("last", F.last(shown, ignorenulls=True).over(so_far)).where("clicked")
    return (events.where("clicked").join(latest.select(*key, "last"), key)
            .select("sessionid", "user_id", "appid", F.col("event_at").alias("click_time"),
                    F.col("last.impression").alias("impression_sessionid"),
                    F.col("last.event_at").alias("impression_time"),
                    F.timestamp_diff("SECOND", F.col("last.event_at"), F.col("event_at")).alias("seconds_to_click")))


def reach_frequency(log: DataFrame) -> DataFrame:
    """Per advertiser and number of ads seen: how many users saw exactly that many."""
    seen = log.where(is_impression()).select("advertisersid", ID.primary_user_id().alias("user_id"), "sessionid")
    return (seen.where(F.col("user_id").isNotNull()).distinct()
            .groupBy("advertisersid", "user_id").agg(F.count("*").alias("frequency"))
            .groupBy("advertisersid", "frequency").agg(F.count("*").alias("users")))


def _finite(price: Column) -> Column:
    return F.abs(price) < float("inf")      # false for NaN, which sorts above infinity


def bid_landscape(log: DataFrame) -> DataFrame:
    """Per ad slot type and whole bid price: bids, wins and what the wins cost."""
    won = int_or_zero("iswin") == 1
    price = F.col("bidprice")
    level = F.when(F.abs(price) < 2.0 ** 53, F.floor(price).cast("double")).otherwise(price)
    bids = log.where((int_or_zero("isbid") == 1) & _finite(price)).groupBy("adspacetype", level.alias("price_level"))
    return (bids.agg(F.count("*").alias("bids"), F.count_if(won).alias("wins"),
                     F.avg(F.when(won & _finite(F.col("winprice")), F.col("winprice") / 1000)).alias("avg_win_price"))
            .select("adspacetype", "price_level", "bids", "wins", (F.col("wins") / F.col("bids")).alias("win_rate"),
                    "avg_win_price"))


def related_keywords(log: DataFrame, stopwords: DataFrame, most: int = RELATED_KEYWORDS) -> DataFrame:
    """The keywords most often on the same events as each keyword, by the share of events with either."""
    rows = without_stop_words(log.select(TG.long_keyword_pieces().alias("pieces")), "pieces", stopwords)
    lists = (rows.select(F.array_sort(F.array_distinct(F.transform("pieces", TG.keyword_tag))).alias("tags"))
             .where(F.size("tags") > 0).groupBy("tags").agg(F.count("*").alias("n")))
    counts = lists.select(F.explode("tags").alias("keyword"), "n").groupBy("keyword").agg(F.sum("n").alias("events"))
    together = (lists.select("tags", "n", F.explode("tags").alias("keyword"))
                .select("keyword", "n", F.explode("tags").alias("related")).where("keyword != related")
                .groupBy("keyword", "related").agg(F.sum("n").alias("events_together")))
    sizes = broadcast_if_small(counts)
    either = F.col("events") + F.col("related_events") - F.col("events_together")
    rank = F.row_number().over(Window.partitionBy("keyword").orderBy(F.desc("similarity"), "related"))
    return (together.join(sizes, "keyword")
            .join(sizes.toDF("related", "related_events"), "related")
            .withColumn("similarity", F.col("events_together") / either)
            .withColumn("rank", rank).where(F.col("rank") <= most)
            .select("keyword", "rank", "related", "events_together", "similarity"))


def lookalike_users(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Cosine similarity of every user who never clicked to the profile of those who did.

    ``profiles`` are the log's ``user_id, tag, weight``. Users who clicked count alike
    in their common profile, however busy. Without any of them all scores are 0.
    """
    users = (log.select(ID.primary_user_id().alias("user_id"), is_click().alias("clicked"))
             .where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.count("*").alias("events"), F.max("clicked").alias("seed")))
    # Stored with each user's tags together, so that what follows shuffles sums only.
    weights = stored(profiles.join(users, "user_id"), "user-weights")
    common = stored(weights.where("seed").groupBy("tag")
                    .agg(F.sum(F.col("weight") / F.col("events")).alias("common")), "common-profile")
    total = common.agg(F.sum(F.col("common") * F.col("common"))).first()[0] or 0.0
    scored = (weights.where(~F.col("seed")).join(broadcast_if_small(common), "tag", "left")
              .groupBy("user_id").agg(F.sum(F.col("weight") * F.coalesce("common", F.lit(0.0))).alias("product"),
                                      F.sum(F.col("weight") * F.col("weight")).alias("squares")))
    cosine = F.col("product") / (F.sqrt("squares") * F.lit(total ** 0.5)) if total else F.lit(0.0)
    return scored.select("user_id", F.least(cosine, F.lit(1.0)).alias("score"))


# Reference SQL (DuckDB) over views ad_log and stopwords.
_SEEN = "coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1"
_CLICKED = "coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1"
_TIMED = rf"""
  SELECT *, try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS event_at
  FROM (SELECT l.*, {ID.PRIMARY_USER_ID_EXPRESSION} AS user_id FROM ad_log l)
  WHERE user_id IS NOT NULL AND regexp_full_match(requestdate, '\d{{4}}-\d\d-\d\d \d\d:\d\d:[0-5]\d')"""

USER_SESSIONS_SQL = f"""
WITH e AS ({_TIMED}),
g AS (SELECT *, CASE WHEN event_at - lag(event_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
      FROM e WHERE event_at IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_at)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_at) AS nr FROM g)
SELECT user_id, min(event_at) AS session_start, max(event_at) AS session_end, count(*) AS events,
  count(*) FILTER (WHERE {_SEEN}) AS impressions, count(*) FILTER (WHERE {_CLICKED}) AS clicks
FROM s GROUP BY user_id, nr
"""

CLICK_IMPRESSIONS_SQL = f"""
WITH e AS (SELECT * FROM ({_TIMED}) WHERE event_at IS NOT NULL AND appid <> ''),
i AS (SELECT user_id, appid, event_at, max(sessionid) AS sid FROM e WHERE {_SEEN} GROUP BY ALL)
SELECT c.sessionid, c.user_id, c.appid, c.event_at AS click_time, i.sid AS impression_sessionid,
  i.event_at AS impression_time, date_diff('second', i.event_at, c.event_at) AS seconds_to_click
FROM (SELECT * FROM e WHERE {_CLICKED}) c ASOF LEFT JOIN i
  ON c.user_id = i.user_id AND c.appid = i.appid AND c.event_at >= i.event_at
"""

REACH_FREQUENCY_SQL = f"""
WITH f AS (SELECT advertisersid, {ID.PRIMARY_USER_ID_EXPRESSION} AS user_id, count(DISTINCT sessionid) AS frequency
  FROM ad_log WHERE {_SEEN} GROUP BY ALL)
SELECT advertisersid, frequency, count(*) AS users FROM f WHERE user_id IS NOT NULL GROUP BY ALL
"""

BID_LANDSCAPE_SQL = """
SELECT adspacetype, floor(bidprice) AS price_level, count(*) AS bids, count(*) FILTER (WHERE iswin = 1) AS wins,
  count(*) FILTER (WHERE iswin = 1) / count(*) AS win_rate,
  avg(winprice / 1000) FILTER (WHERE iswin = 1 AND isfinite(winprice)) AS avg_win_price
FROM ad_log WHERE isbid = 1 AND isfinite(bidprice) GROUP BY ALL
"""

RELATED_KEYWORDS_SQL = r"""
WITH p AS (SELECT rid, unnest(string_split(keywords, '|')) AS piece
           FROM (SELECT row_number() OVER () AS rid, keywords FROM ad_log)),
k AS (SELECT DISTINCT rid, 'K' || piece AS tag FROM p
      WHERE length(piece) + length(regexp_replace(piece, '[^\x{10000}-\x{10FFFF}]', '', 'g')) >= 8
        AND piece NOT IN (SELECT word FROM stopwords)),
n AS (SELECT tag, count(*) AS events FROM k GROUP BY tag),
t AS (SELECT a.tag AS keyword, b.tag AS related, count(*) AS together
      FROM k a JOIN k b ON a.rid = b.rid AND a.tag <> b.tag GROUP BY ALL),
r AS (SELECT keyword, related, together, together / (x.events + y.events - together) AS similarity
      FROM t JOIN n x ON x.tag = keyword JOIN n y ON y.tag = related)
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY similarity DESC, related COLLATE "C") AS rank,
  related, together AS events_together, similarity
FROM r QUALIFY rank <= 10
"""


def _lookalike_sql() -> str:
    from adlens.operators.profiles import USER_TAG_PROFILES_SQL

    return f"""
WITH w AS ({USER_TAG_PROFILES_SQL}),
u AS (SELECT user_id, count(*) AS events, bool_or({_CLICKED}) AS seed
      FROM (SELECT *, {ID.PRIMARY_USER_ID_EXPRESSION} AS user_id FROM ad_log) WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (SELECT tag, sum(weight / events) AS common FROM w JOIN u USING (user_id) WHERE seed GROUP BY tag)
SELECT user_id, coalesce(sum(weight * coalesce(common, 0))
  / (sqrt(sum(weight * weight)) * (SELECT sqrt(sum(common * common)) FROM s)), 0) AS score
FROM w JOIN u USING (user_id) LEFT JOIN s USING (tag) WHERE NOT seed GROUP BY user_id
"""


LOOKALIKE_USERS_SQL = _lookalike_sql()
