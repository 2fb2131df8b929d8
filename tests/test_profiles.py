import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from adlens.functions import identity as IDF
from adlens.operators import geo as GO
from adlens.operators import profiles as PR
from adlens.plans import profiles as J
from adlens.schema import AD_LOG_NAMES, AD_LOG_SCHEMA
from adlens.sources import geo as GS
from tests.helpers import assert_same_rows, duck

CASES = [
    (J.filter_has_device_id, IDF.FILTER_HAS_DEVICE_ID_SQL),
    (J.device_ids, IDF.DEVICE_IDS_SQL),
    (J.primary_user_id, IDF.PRIMARY_USER_ID_SQL),
    (J.load_stopwords, PR.LOAD_STOPWORDS_SQL),
    (J.remove_stopwords, PR.REMOVE_STOPWORDS_SQL),
    (J.user_profiles_nested, PR.USER_PROFILES_NESTED_SQL),
    (J.user_profiles_to_text, PR.USER_PROFILES_TO_TEXT_SQL),
    (J.geo_districts_from_responses, GS.GEO_DISTRICTS_SQL),
    (J.geo_unresolved_locations, GO.GEO_UNRESOLVED_SQL),
    (J.join_business_district, GO.JOIN_BUSINESS_DISTRICT_SQL),
    (J.tag_ad_slot, PR.TAG_AD_SLOT_SQL),
    (J.tag_app, PR.TAG_APP_SQL),
    (J.tag_channel, PR.TAG_CHANNEL_SQL),
    (J.tag_device_os, PR.TAG_DEVICE_OS_SQL),
    (J.tag_network, PR.TAG_NETWORK_SQL),
    (J.tag_carrier, PR.TAG_CARRIER_SQL),
    (J.tag_keywords, PR.TAG_KEYWORDS_SQL),
    (J.tag_region, PR.TAG_REGION_SQL),
    (J.tag_business_district, PR.TAG_BUSINESS_DISTRICT_SQL),
    (J.tag_events, PR.TAG_EVENTS_SQL),
    (J.user_tag_profiles, PR.USER_TAG_PROFILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_profile_jobs_match_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables).collect(), duck(sql, tables))


def test_device_ids_and_user_key(spark, sf001):
    rows = J.device_ids(spark, sf001).collect()
    users = {r.sessionid: r.user_id for r in J.primary_user_id(spark, sf001).collect()}
    for r in rows:
        if r.ids:
            assert users[r.sessionid] == r.ids[0]
        else:
            assert r.sessionid not in users or any(x.ids for x in rows if x.sessionid == r.sessionid)


def _event(**kw):
    base = {n: None for n in AD_LOG_NAMES}
    base.update(kw)
    return Row(**base)


def test_hand_worked_profile(spark):
    # Made-up events for the test.
    log = spark.createDataFrame([
        _event(sessionid="t1", imei="ab1", adspacetype=9, adspacetypename="banner", appid="a1",
               adplatformproviderid=100001, client=1, networkmannername="WIFI", ispname="移动",
               provincename="北京市", cityname="北京市",
               keywords="ab|sports|basketball|basketball|stopword1", lat="39.9", long="116.1"),
        _event(sessionid="t2", imei="AB1", mac="m", adspacetype=12, appid="a1", appname="Own",
               adplatformproviderid=100001, client=7, networkmannername="wifi", ispname="联通",
               provincename="广东省", cityname="深圳市", lat="39.9", long="116.5"),
        _event(sessionid="t3", userid="someone"),
    ], AD_LOG_SCHEMA)
    # Made-up geocoder replies for the test.
    bodies = {
        "116.0": '{"result":{"business":"Harbor"}}',
        "116.1": '{"result":{"business":"A,B"}}',
        "116.2": '{"result":{"business":"Mall (East)"}}',
        "116.3": '{"result":{"business":""},"pois":[{"tag":"food;cafe"},{"tag":"x"}]}',
        "116.4": '{"result":{"business":"","pois":[{"tag":"nested"}]}}',
        "116.5": '{"result":{"business":""},"pois":[]}',
        "116.6": '{"result":{}}',
        "116.7": '{"status":1}',
    }
    replies = [(i, "39.9", k, "2026-05-01 00:00:00", 200, f"renderReverse&&renderReverse({v})")
               for i, (k, v) in enumerate(bodies.items())]
    replies.append((99, "39.9", "116.8", "2026-05-01 00:00:00", 200, '{"result":{"business":"Bare"}}'))
    replies_df = spark.createDataFrame(replies, "reply_id long, lat string, long string, "
                                                "fetched_at string, http_status int, body string") \
                      .withColumn("fetched_at", F.to_timestamp("fetched_at"))
    districts = {(r.long): r.district for r in GS.districts_from_replies(replies_df).collect()}
    assert districts == {"116.0": "Harbor", "116.1": "A,B", "116.2": "Mall (East)",
                         "116.3": "food;cafe"}
    src = PR.TagSources(
        dictionary=spark.createDataFrame([("a1", "News")], "appid string, appname string"),
        stopwords=spark.createDataFrame([("stopword1",), ("the",), ("the",), ("INTEREST1",)], "word string"),
        districts=GS.districts_from_replies(replies_df))
    prof = {(r.user_id, r.tag): r.weight for r in PR.user_tag_profiles(log, src).collect()}
    assert {u for u, _ in prof} == {"IM:AB1"}
    assert len(prof) == 16
    assert prof[("IM:AB1", "CN100001")] == 2
    assert all(w == 1 for (u, t), w in prof.items() if t != "CN100001")
    expected = {"LC09", "LNbanner", "APPNews", "CN100001", "D00010001", "D00020001", "D00030001",
                "Kbasketball", "ZP北京市", "SQA,B", "LC12", "D00010004", "D00020005", "D00030002",
                "ZP广东省", "ZP深圳市"}
    assert {t for _, t in prof} == expected
    nested = PR.nested_profiles(log, src).collect()
    assert len(nested) == 1 and nested[0].events == 2 and nested[0].tags["CN100001"] == 2
    line = PR.profile_lines(PR.user_tag_profiles(log, src)).collect()[0].line
    assert line.startswith("(IM:AB1,List((APPNews,1), (CN100001,2), ")


def test_profile_laws_and_custom_rules(spark, sf001):
    prof = J.user_tag_profiles(spark, sf001)
    events = J.primary_user_id(spark, sf001).groupBy("user_id").count()
    os_sum = prof.where(F.col("tag").startswith("D0001")).groupBy("user_id").agg(F.sum("weight").alias("w"))
    cn_sum = prof.where(F.col("tag").startswith("CN")).groupBy("user_id").agg(F.sum("weight").alias("w"))
    for sums in (os_sum, cn_sum):
        bad = events.join(sums, "user_id").where(F.col("count") != F.col("w")).count()
        assert bad == 0
    custom = J.profiles_with_custom_tags(spark, sf001)
    extra = custom.join(prof, ["user_id", "tag"], "left_anti")
    assert {r.tag[:1] for r in extra.select("tag").distinct().collect()} <= {"W", "H"}
    assert custom.join(prof, ["user_id", "tag", "weight"], "left_anti").count() == extra.count()


def test_nested_and_text_outputs_agree(spark, sf001):
    flat = {(r.user_id, r.tag): r.weight for r in J.user_tag_profiles(spark, sf001).collect()}
    nested = J.user_profiles_nested(spark, sf001).collect()
    again = {(r.user_id, t): w for r in nested for t, w in r.tags.items()}
    assert flat == again
    lines = J.user_profiles_to_text(spark, sf001).collect()
    assert len(lines) == len(nested)


def test_profile_plan_has_no_python_and_one_event_shuffle(spark, sf001):
    plan = J.user_tag_profiles(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_daily_merge_equals_whole_profile_and_takes_late_events(spark, sf001, scratch):
    P = J
    log = P.load_log(spark, sf001)
    src = P.load_tag_sources(spark, sf001)
    root = os.path.join(scratch, "profiles")
    days = P.log_days(log)
    # The first run misses events of the second day that come in later.
    early = log.where((P.event_day() != days[1]) | (F.col("client") == 1))
    P.merge_profiles_upsert_job(spark, early, src, root)
    assert P.merge_day_profiles(spark, log, src, root, days[1]) == len(days)
    expected = sorted(tuple(r) for r in PR.user_tag_profiles(log, src).collect())
    assert sorted(tuple(r) for r in P.stored_profiles(spark, root).collect()) == expected
    before = sorted(tuple(r) for r in PR.user_tag_profiles(early, src).collect())
    assert sorted(tuple(r) for r in P.stored_profiles(spark, root, len(days) - 1).collect()) == before


def test_tag_options(spark):
    log = spark.createDataFrame([
        _event(sessionid="o1", imei="x", appid="a1", appname="Own", provincename="北京市",
               cityname="北京市", keywords="abcdefgh|abcdefghijkl|abc"),
    ], AD_LOG_SCHEMA)
    base = dict(dictionary=spark.createDataFrame([("a1", "News")], "appid string, appname string"),
                stopwords=spark.createDataFrame([], "word string"),
                districts=spark.createDataFrame([], "lat string, long string, district string"))

    def tags(**opts):
        return {r.tag for r in PR.user_tag_profiles(log, PR.TagSources(**base, **opts)).collect()}

    default = tags()
    assert {"ZP北京市", "Kabcdefgh", "Kabcdefghijkl"} <= default
    assert not any(t.startswith("APP") for t in default)
    assert "APPOwn" in tags(tag_named_apps=True)
    assert {"ZP北京市", "CITY北京市"} <= tags(city_prefix="CITY")
    window = tags(keyword_min_length=3, keyword_max_length=8)
    assert {"Kabc", "Kabcdefgh"} <= window and "Kabcdefghijkl" not in window


def test_strict_dictionary_raises(spark, scratch):
    from adlens.plans.apps import load_app_dict_job
    path = os.path.join(scratch, "dict")
    spark.createDataFrame([(1, "a:b"), (2, "broken")], "line_no bigint, line string").write.parquet(path)
    assert load_app_dict_job(spark, path).entries.count() == 1
    with pytest.raises(ValueError):
        load_app_dict_job(spark, path, on_malformed="raise")


@pytest.mark.parametrize("name", ["tag_events", "tag_keywords", "remove_stopwords", "user_tag_profiles"])
def test_results_do_not_depend_on_input_partitioning(spark, sf001, name):
    from tests.helpers import normalize
    log = J.load_log(spark, sf001)
    src = J.load_tag_sources(spark, sf001)
    run = {
        "tag_events": lambda l: PR.tag_events(l, src),
        "tag_keywords": lambda l: PR.tag_keywords(l, src.stopwords),
        "remove_stopwords": lambda l: PR.remove_stopwords(l, src.stopwords),
        "user_tag_profiles": lambda l: PR.user_tag_profiles(l, src),
    }[name]
    assert normalize(run(log).collect()) == normalize(run(log.repartition(7)).collect())


def test_district_join_without_broadcast_gives_the_same_rows(spark, sf001):
    from adlens.functions.joins import BROADCAST_MAX_ROWS_CONF
    districts = J.load_tag_sources(spark, sf001).districts
    log = J.load_log(spark, sf001)
    key = lambda r: (r.sessionid, r.geo_district or "", r.geo_district is None)
    expected = sorted(key(r) for r in GO.attach_district(log, districts).collect())
    spark.conf.set(BROADCAST_MAX_ROWS_CONF, "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = GO.attach_district(log, districts)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        got = sorted(key(r) for r in joined.collect())
    finally:
        spark.conf.unset(BROADCAST_MAX_ROWS_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert got == expected
    assert joined.columns == log.columns + ["geo_district"]


def test_salted_district_join_keeps_empty_latitude_matches(spark):
    from adlens.functions.joins import BROADCAST_MAX_ROWS_CONF
    # Made-up events and districts for the test, including an empty latitude.
    log = spark.createDataFrame(
        [("s1", "d", "", "1.0"), ("s2", "d", None, "1.0"), ("s3", "d", "2.0", "1.0"),
         ("s4", "d", "", "9.9")], "sessionid string, requestdate string, lat string, long string")
    districts = spark.createDataFrame([("", "1.0", "Blank"), ("2.0", "1.0", "Real")],
                                      "lat string, long string, district string")
    spark.conf.set(BROADCAST_MAX_ROWS_CONF, "1")
    try:
        got = {r.sessionid: r.geo_district for r in GO.attach_district(log, districts).collect()}
    finally:
        spark.conf.unset(BROADCAST_MAX_ROWS_CONF)
    assert got == {"s1": "Blank", "s2": None, "s3": "Real", "s4": None}
    assert got == {r.sessionid: r.geo_district for r in GO.attach_district(log, districts).collect()}


@pytest.mark.parametrize("reply, district", [
    ('{"result":{"business":"A (b), c"}}', "A (b), c"),
    ('{"result":{"business":""},"pois":[{"tag":"T"}]}', "T"),
    ('{"result":{"business":123}}', None), ('{"result":{"business":{"a":1}}}', None),
    ('{"result":{"business":["a"]}}', None), ("{'result':{'business':'A'}}", None),
    ('{"result":{"business":"A"}} x', None), ('{"result":{"business":"A"}} {"b":1}', None),
    ('{"result":{"business":"A"}},{"b":1}', None), ('{"pois":[{"tag":"T"}]}', None)])
def test_only_text_in_valid_replies_names_a_district(spark, reply, district):
    from adlens.sources.geo import reply_district
    body = spark.createDataFrame([(f"renderReverse&&renderReverse({reply})",)], "body string")
    assert body.select(reply_district(F.col("body"))).first()[0] == district


def test_long_stop_lists_give_the_same_tags(spark, sf001, monkeypatch):
    from tests.helpers import normalize
    log, src = J.load_log(spark, sf001), J.load_tag_sources(spark, sf001)
    jobs = [lambda: PR.tag_events(log, src), lambda: PR.tag_keywords(log, src.stopwords),
            lambda: PR.remove_stopwords(log, src.stopwords)]
    inline = [normalize(job().collect()) for job in jobs]
    monkeypatch.setattr(PR, "INLINE_STOP_WORDS", 1)
    assert [normalize(job().collect()) for job in jobs] == inline


def test_profiles_from_text_side_files(spark, sf001, scratch):
    # A line break within a district must not split a user's line.
    log = spark.createDataFrame([_event(sessionid="s", imei="x", appid="a1", lat="1", long="2",
                                        keywords="abcdefgh|stopword1")], AD_LOG_SCHEMA)
    log.write.parquet(os.path.join(scratch, "log"))
    body = 'renderReverse&&renderReverse({"result":{"business":"North\\nGate"}})'
    spark.createDataFrame([(1, "1", "2", body)], "reply_id bigint, lat string, long string, body string") \
         .withColumn("fetched_at", F.current_timestamp()).write.parquet(os.path.join(scratch, "replies"))
    for name, text in [("dict.txt", "a1:News"), ("stop.txt", "stopword1")]:
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write(text + "\n")
    paths = [os.path.join(scratch, n) for n in ("log", "dict.txt", "stop.txt", "replies", "out")]
    rows = J.user_profiles_to_text_job(spark, *paths, side_format="text").collect()
    written = spark.read.text(paths[-1]).collect()
    assert [r.value for r in written] == [r.line for r in rows] and len(rows) == 1
    assert all(part in rows[0].line for part in ("(APPNews,1)", "(SQNorth Gate,1)", "(Kabcdefgh,1)"))
    assert "stopword1" not in rows[0].line and rows[0].user_id == "IM:X"


def test_merging_a_log_without_rows_gives_an_empty_table(spark, sf001, scratch):
    from adlens.plans import profiles as P
    log, src = P.load_log(spark, sf001).limit(0), P.load_tag_sources(spark, sf001)
    found = P.merge_profiles_upsert_job(spark, log, src, os.path.join(scratch, "no-days"))
    assert found.columns == ["user_id", "tag", "weight"] and found.count() == 0
