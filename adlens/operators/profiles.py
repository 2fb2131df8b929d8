"""Tagging identified events and weighting tags per user.

An event is kept when it carries at least one device id; its user key is its
first id in priority order. Its tags are the distinct union of the ad-slot,
app, channel, OS, network, carrier, keyword, region and business-district
rules, plus any caller-written rules. A user's weight for a tag is the number
of the user's events that carry it.

Plan shape: one scan of the log, the dictionary and district dimensions joined
(broadcast when proven small), keyword pieces exploded and stop words removed
by an anti-join, then one partial-then-final aggregate by (user, tag). Keyword
tags that another rule already produced for the same event are dropped before
the explode, so the per-event union stays distinct without regrouping events.
A heavy user (an emulator farm) is reduced inside each task before the
shuffle, because the aggregate is partial.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import identity as ID
from adlens.functions import tags as TG
from adlens.functions.joins import broadcast_if_small, left_join_dimension
from adlens.operators.geo import attach_district

ROW_ID = "_row_id"
# Stop lists up to this length are written into the plan instead of joined.
INLINE_STOP_WORDS = 1000


@dataclass
class TagSources:
    """Side inputs of the tag rules."""
    dictionary: DataFrame      # appid, appname (one row per appid)
    stopwords: DataFrame       # word
    districts: DataFrame       # lat, long, district (one row per pair)
    custom_rules: list[Column] = field(default_factory=list)   # extra array<string> rules
    keyword_min_length: int = TG.KEYWORD_MIN_LENGTH
    keyword_max_length: int | None = None
    city_prefix: str = TG.REGION
    tag_named_apps: bool = False


def materialized(src: TagSources) -> TagSources:
    """The same side inputs, computed once and stored in the shared checkpoint folder.

    Jobs that tag many times (one run per day, one per micro-batch) then read
    the small stored tables instead of re-parsing the dictionary and the
    geocoder replies each time.
    """
    from dataclasses import replace

    from adlens.session import checkpoint_root
    checkpoint_root(src.dictionary.sparkSession)
    return replace(src, dictionary=src.dictionary.checkpoint(),
                   stopwords=stop_list(src.stopwords).checkpoint(),
                   districts=src.districts.checkpoint())


def stop_list(stopwords: DataFrame) -> DataFrame:
    """Distinct stop words, exact text (no trimming or case folding)."""
    return stopwords.select(F.col("word")).distinct()


def identified_events(log: DataFrame) -> DataFrame:
    """Events with at least one device id, with ``user_id``."""
    return log.where(ID.has_device_id()).withColumn("user_id", ID.primary_user_id())


def with_side_columns(events: DataFrame, src: TagSources) -> DataFrame:
    """Join the dictionary and district dimensions the tag rules read."""
    dim = src.dictionary.select(
        F.col("appid").alias("_app_id"), F.col("appname").alias("_app_name"),
        F.lit(True).alias("_app_hit"))
    joined = left_join_dimension(events, dim, [("appid", "_app_id")],
                                 salt_from=["sessionid", "requestdate"])
    return attach_district(joined, src.districts, "_district")


def row_tag_rules(src: TagSources | None = None) -> list[Column]:
    """Tag rules decided by the event alone (after the side joins)."""
    rules = [
        TG.ad_slot_tags(),
        TG.app_tags(F.col("_app_name"), F.coalesce(F.col("_app_hit"), F.lit(False)),
                    tag_named_apps=bool(src and src.tag_named_apps)),
        TG.channel_tags(),
        TG.device_os_tags(),
        TG.network_tags(),
        TG.carrier_tags(),
        TG.region_tags(src.city_prefix if src else TG.REGION),
        TG.district_tags(F.col("_district")),
    ]
    if src is not None:
        rules.extend(F.coalesce(r, F.array().cast("array<string>")) for r in src.custom_rules)
    return rules


def tagged_events(log: DataFrame, src: TagSources, keep: list[str] | None = None) -> DataFrame:
    """Identified events with ``base_tags`` (distinct) and candidate keyword pieces.

    ``kw_pieces`` are the long keyword pieces whose tag no other rule gave;
    stop words are removed from them later, by a join.
    """
    keep = keep or []
    events = with_side_columns(identified_events(log), src)
    base = F.array_distinct(F.concat(*row_tag_rules(src)))
    pieces = TG.long_keyword_pieces(src.keyword_min_length, src.keyword_max_length)
    # The rule tags are projected first so the keyword filter reads the column
    # instead of re-evaluating every rule for every piece.
    staged = events.select(*keep, "user_id", base.alias("base_tags"), pieces.alias("_pieces"))
    not_ruled = F.filter("_pieces", lambda p: ~F.array_contains(F.col("base_tags"), TG.keyword_tag(p)))
    return staged.select(*keep, "user_id", "base_tags", not_ruled.alias("kw_pieces"))


def keyword_rows(events: DataFrame, stopwords: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (event keys, keyword tag), stop words removed."""
    pieces = events.select(*keys, F.explode("kw_pieces").alias("piece"))
    stop = broadcast_if_small(stop_list(stopwords))
    kept = pieces.join(stop, pieces["piece"] == stop["word"], "left_anti")
    return kept.select(*keys, TG.keyword_tag(F.col("piece")).alias("tag"))


def _tag_entries(extra: list[Column] | None = None) -> Column:
    """An event's rule tags and keyword pieces as one array of (tag, is_keyword)."""
    base = F.transform("base_tags", lambda t: F.struct(t.alias("tag"), F.lit(False).alias("kw")))
    kws = F.transform("kw_pieces", lambda p: F.struct(p.alias("tag"), F.lit(True).alias("kw")))
    return F.concat(base, kws, *(extra or []))


def all_tag_rows(events: DataFrame, stopwords: DataFrame, keys: list[str],
                 extra: list[Column] | None = None) -> DataFrame:
    """One row per (event keys, tag), every rule's tags and the keyword tags together.

    Each event is exploded once; keyword pieces that are stop words are removed
    by one anti-join that only matches rows marked as keywords, so rule tags
    pass through whatever their text.
    """
    rows = (events.select(*keys, F.explode(_tag_entries(extra)).alias("t"))
            .select(*keys, F.col("t.tag").alias("tag"), F.col("t.kw").alias("kw")))
    stop = broadcast_if_small(stop_list(stopwords))
    kept = rows.join(stop, rows["kw"] & (rows["tag"] == stop["word"]), "left_anti")
    tag = F.when(F.col("kw"), TG.keyword_tag(F.col("tag"))).otherwise(F.col("tag"))
    return kept.select(*keys, tag.alias("tag"))


def event_tag_rows(log: DataFrame, src: TagSources) -> DataFrame:
    """One row per (user_id, tag) occurrence: each kept event once per tag."""
    return all_tag_rows(tagged_events(log, src), src.stopwords, ["user_id"])


def user_tag_profiles(log: DataFrame, src: TagSources) -> DataFrame:
    """``user_id, tag, weight``: events of the user carrying the tag."""
    return (event_tag_rows(log, src).groupBy("user_id", "tag")
            .agg(F.count(F.lit(1)).alias("weight")))


def without_stop_words(rows: DataFrame, pieces: str, stopwords: DataFrame) -> DataFrame:
    """``rows`` with the stop words taken out of the array column ``pieces``, order kept.

    A short list is part of the filter itself, so nothing is shuffled. A longer
    one is joined: rows that have pieces are then exploded and regrouped by a row
    id, since rows may repeat and have no key, and rows without any stay as they are.
    """
    words = [r.word for r in stop_list(stopwords).limit(INLINE_STOP_WORDS + 1).collect()]
    if len(words) <= INLINE_STOP_WORDS:
        known = [word for word in words if word is not None]
        return rows.withColumn(pieces, F.filter(pieces, lambda p: ~p.isin(known))) if known else rows
    others = [c for c in rows.columns if c != pieces]
    exploded = (rows.where(F.size(pieces) > 0)
                .select(F.monotonically_increasing_id().alias(ROW_ID), F.struct(*others).alias("_row"), pieces)
                .select(ROW_ID, "_row", F.posexplode(pieces).alias("_pos", "_piece")))
    stop = broadcast_if_small(stop_list(stopwords).select(F.col("word").alias("_piece"), F.lit(True).alias("_stop")))
    kept = F.array_sort(F.collect_list(F.when(F.col("_stop").isNull(), F.struct("_pos", "_piece"))))
    regrouped = (exploded.join(stop, "_piece", "left").groupBy(ROW_ID)
                 .agg(F.first("_row").alias("_row"), kept.alias("_kept"))
                 .select("_row.*", F.transform("_kept", lambda x: x["_piece"]).alias(pieces)))
    return rows.where(F.size(pieces) <= 0).select(*others, pieces).unionByName(regrouped).select(rows.columns)


def tag_events(log: DataFrame, src: TagSources) -> DataFrame:
    """Per identified event: ``sessionid, user_id, tags`` (distinct, sorted)."""
    events = without_stop_words(tagged_events(log, src, keep=["sessionid"]), "kw_pieces", src.stopwords)
    tags = F.array_distinct(F.concat("base_tags", F.transform("kw_pieces", TG.keyword_tag)))
    return events.select("sessionid", "user_id", F.array_sort(tags).alias("tags"))


def nested_profiles(log: DataFrame, src: TagSources) -> DataFrame:
    """One row per user: ``user_id, events, tags`` (map from tag to weight).

    An extra NULL-tag entry per event counts the user's events in the same
    aggregate as the tags, so no second pass over the log is needed.
    """
    marker = F.array(F.struct(F.lit(None).cast("string").alias("tag"), F.lit(False).alias("kw")))
    rows = all_tag_rows(tagged_events(log, src), src.stopwords, ["user_id"], extra=[marker])
    weights = rows.groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("weight"))
    tagged = F.when(F.col("tag").isNotNull(), F.struct("tag", "weight"))
    return weights.groupBy("user_id").agg(
        F.sum(F.when(F.col("tag").isNull(), F.col("weight"))).alias("events"),
        F.map_from_entries(F.array_sort(F.collect_list(tagged))).alias("tags"))


def profile_lines(profiles: DataFrame) -> DataFrame:
    """``(user,List((tag,n), (tag,n)))`` text per user, tags in code-point order.

    Line breaks in a user id or tag become spaces, so that a user takes one line.
    """
    item = F.struct("tag", "weight")
    grouped = profiles.groupBy("user_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
    texts = F.transform(F.col("items"), lambda x: F.format_string("(%s,%d)", x["tag"], x["weight"]))
    line = F.concat(F.lit("("), F.col("user_id"), F.lit(",List("),
                    F.array_join(texts, ", "), F.lit("))"))
    return grouped.select("user_id", F.translate(line, "\r\n", "  ").alias("line"))


# Per-rule tag outputs, one row per log row.

def _per_row(log: DataFrame, tags: Column) -> DataFrame:
    return log.select("sessionid", F.array_sort(F.array_distinct(tags)).alias("tags"))


def tag_ad_slot(log: DataFrame) -> DataFrame:
    return _per_row(log, TG.ad_slot_tags())


def tag_channel(log: DataFrame) -> DataFrame:
    return _per_row(log, TG.channel_tags())


def tag_device_os(log: DataFrame) -> DataFrame:
    return _per_row(log, TG.device_os_tags())


def tag_network(log: DataFrame) -> DataFrame:
    return _per_row(log, TG.network_tags())


def tag_carrier(log: DataFrame) -> DataFrame:
    return _per_row(log, TG.carrier_tags())


def tag_region(log: DataFrame) -> DataFrame:
    return _per_row(log, TG.region_tags())


def tag_app(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    dim = dictionary.select(
        F.col("appid").alias("_app_id"), F.col("appname").alias("_app_name"),
        F.lit(True).alias("_app_hit"))
    joined = left_join_dimension(log, dim, [("appid", "_app_id")],
                                 salt_from=["sessionid", "requestdate"])
    return _per_row(joined, TG.app_tags(F.col("_app_name"),
                                        F.coalesce(F.col("_app_hit"), F.lit(False))))


def tag_business_district(log: DataFrame, districts: DataFrame) -> DataFrame:
    joined = attach_district(log, districts, "_district")
    return _per_row(joined, TG.district_tags(F.col("_district")))


def tag_keywords(log: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per log row: ``K<piece>`` for long pieces that are not stop words."""
    rows = log.select("sessionid", TG.long_keyword_pieces().alias("pieces"))
    return _per_row(without_stop_words(rows, "pieces", stopwords), F.transform("pieces", TG.keyword_tag))


def remove_stopwords(log: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per log row: its non-empty keyword pieces minus stop words, in order."""
    pieces = F.filter(TG.keyword_pieces(), lambda p: p != "")
    return without_stop_words(log.select("sessionid", pieces.alias("words")), "words", stopwords)


# Reference SQL (DuckDB) over views ad_log, app_dict, stopwords and geo_replies.

def _reference_sql() -> dict[str, str]:
    from adlens.sources.app_dict import APP_DICT_SQL
    from adlens.sources.geo import GEO_DISTRICTS_SQL

    uid = "coalesce(" + ", ".join(
        f"CASE WHEN {c} <> '' THEN '{p}' || upper({c}) END" for c, p in ID.ID_PRIORITY) + ")"
    utf16 = ("(length(piece) + length(regexp_replace(piece, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))")
    slot = ("CASE WHEN coalesce(adspacetype, 0) > 9 THEN 'LC' || coalesce(adspacetype, 0) "
            "ELSE 'LC0' || coalesce(adspacetype, 0) END")

    def code(col, codes, other):
        whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in codes.items())
        return f"CASE coalesce({col}, '') {whens} ELSE '{other}' END"

    os_code = ("CASE coalesce(client, 0) " + " ".join(
        f"WHEN {k} THEN '{v}'" for k, v in TG.OS_CODES.items()) + f" ELSE '{TG.OS_OTHER}' END")
    events = f"""
  SELECT row_number() OVER () AS rid, l.*, d.appname AS dict_name, d.appid IS NOT NULL AS dict_hit,
         g.district AS geo_district, {uid} AS user_id
  FROM ad_log l LEFT JOIN ({APP_DICT_SQL}) d ON l.appid = d.appid
  LEFT JOIN ({GEO_DISTRICTS_SQL}) g ON l.lat = g.lat AND l.long = g.long"""
    rules = {
        "slot": f"SELECT rid, {slot} AS tag FROM e UNION ALL "
                "SELECT rid, 'LN' || adspacetypename FROM e WHERE coalesce(adspacetypename, '') <> ''",
        "app": "SELECT rid, 'APP' || coalesce(dict_name, '') FROM e "
               "WHERE coalesce(appname, '') = '' AND dict_hit",
        "channel": "SELECT rid, 'CN' || coalesce(adplatformproviderid, 0) FROM e",
        "os": f"SELECT rid, {os_code} FROM e",
        "network": f"SELECT rid, {code('networkmannername', TG.NETWORK_CODES, TG.NETWORK_OTHER)} FROM e",
        "carrier": f"SELECT rid, {code('ispname', TG.CARRIER_CODES, TG.CARRIER_OTHER)} FROM e",
        "keywords": f"""SELECT rid, 'K' || piece FROM (
            SELECT rid, unnest(string_split(coalesce(keywords, ''), '|')) AS piece FROM e)
          WHERE {utf16} >= 8 AND piece NOT IN (SELECT word FROM stopwords)""",
        "region": "SELECT rid, 'ZP' || provincename FROM e WHERE coalesce(provincename, '') <> '' "
                  "UNION ALL SELECT rid, 'ZP' || cityname FROM e WHERE coalesce(cityname, '') <> ''",
        "district": "SELECT rid, 'SQ' || geo_district FROM e WHERE coalesce(geo_district, '') <> ''",
    }

    def per_row(names, where=""):
        union = " UNION ALL ".join(f"({rules[n]})" for n in names)
        return f"""
WITH e AS ({events}),
t AS (SELECT DISTINCT rid, tag FROM ({union}) u(rid, tag))
SELECT e.sessionid, __COLS__
FROM e LEFT JOIN (SELECT rid, list_sort(list(tag)) AS tags FROM t GROUP BY rid) x ON e.rid = x.rid
{where}"""

    out = {}
    for name in ["slot", "app", "channel", "os", "network", "carrier", "keywords", "region",
                 "district"]:
        out[name] = per_row([name]).replace(
            "__COLS__", "coalesce(x.tags, []::VARCHAR[]) AS tags")
    all_rules = list(rules)
    out["events"] = per_row(all_rules, "WHERE e.user_id IS NOT NULL").replace(
        "__COLS__", "e.user_id, coalesce(x.tags, []::VARCHAR[]) AS tags")
    out["profiles"] = f"""
WITH e AS ({events} ),
t AS (SELECT DISTINCT rid, tag FROM ({" UNION ALL ".join(f"({rules[n]})" for n in all_rules)}) u(rid, tag))
SELECT e.user_id, t.tag, CAST(count(*) AS BIGINT) AS weight
FROM t JOIN e ON t.rid = e.rid WHERE e.user_id IS NOT NULL GROUP BY e.user_id, t.tag
"""
    return out


_SQL = _reference_sql()
TAG_AD_SLOT_SQL = _SQL["slot"]
TAG_APP_SQL = _SQL["app"]
TAG_CHANNEL_SQL = _SQL["channel"]
TAG_DEVICE_OS_SQL = _SQL["os"]
TAG_NETWORK_SQL = _SQL["network"]
TAG_CARRIER_SQL = _SQL["carrier"]
TAG_KEYWORDS_SQL = _SQL["keywords"]
TAG_REGION_SQL = _SQL["region"]
TAG_BUSINESS_DISTRICT_SQL = _SQL["district"]
TAG_EVENTS_SQL = _SQL["events"]
USER_TAG_PROFILES_SQL = _SQL["profiles"]

LOAD_STOPWORDS_SQL = "SELECT DISTINCT word FROM stopwords"

REMOVE_STOPWORDS_SQL = """
WITH e AS (
  SELECT row_number() OVER () AS rid, sessionid, string_split(coalesce(keywords, ''), '|') AS pieces
  FROM ad_log),
p AS (SELECT rid, unnest(pieces) AS w, generate_subscripts(pieces, 1) AS pos FROM e),
k AS (SELECT rid, list(w ORDER BY pos) AS words FROM p
      WHERE w <> '' AND w NOT IN (SELECT word FROM stopwords) GROUP BY rid)
SELECT e.sessionid, coalesce(k.words, []::VARCHAR[]) AS words FROM e LEFT JOIN k ON e.rid = k.rid
"""

USER_PROFILES_NESTED_SQL = f"""
WITH w AS ({USER_TAG_PROFILES_SQL}),
n AS (SELECT user_id, CAST(count(*) AS BIGINT) AS events FROM (
  {ID.PRIMARY_USER_ID_SQL}) GROUP BY user_id)
SELECT n.user_id, n.events, map_from_entries(list((w.tag, w.weight))) AS tags
FROM n JOIN w ON n.user_id = w.user_id GROUP BY n.user_id, n.events
"""

USER_PROFILES_TO_TEXT_SQL = f"""
SELECT user_id, '(' || user_id || ',List(' ||
       string_agg('(' || tag || ',' || weight || ')', ', ' ORDER BY tag COLLATE "C") || '))' AS line
FROM ({USER_TAG_PROFILES_SQL}) GROUP BY user_id
"""
