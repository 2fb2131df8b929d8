import os

import pytest

from adlens.operators import apps as AP
from adlens.plans import apps as J
from adlens.sinks.store import AppStore, VersionedStore
from adlens.sources import app_dict as AD
from tests.helpers import assert_same_rows, duck

CASES = [
    (J.load_app_dict, AD.APP_DICT_SQL),
    (J.app_dict_to_store, AD.APP_DICT_SQL),
    (J.upsert_app_dict, AD.UPDATED_STORE_SQL),
    (J.filter_has_app, AP.FILTER_HAS_APP_SQL),
    (J.fill_app_name, AP.FILL_APP_NAME_SQL),
    (J.fill_app_name_from_store, AP.FILL_APP_NAME_FROM_STORE_SQL),
    (J.app_requests, AP.APP_REQUESTS_SQL),
    (J.app_requests_from_store, AP.APP_REQUESTS_FROM_STORE_SQL),
    (J.app_funnel, AP.APP_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_app_jobs_match_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables).collect(), duck(sql, tables))


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string")


def test_dictionary_rules(spark):
    # Made-up dictionary lines for the test, including broken ones.
    lines = [f"app{i}:name{i}" for i in range(1, 21)] + [
        "app1:renamed", "app21:left:right", "app22:", "broken", "# comment", ""]
    parsed = AD.parse_dictionary(_lines(spark, lines))
    d = {r.appid: r.appname for r in parsed.entries.collect()}
    assert len(d) == 22
    assert d["app1"] == "renamed" and d["app21"] == "left" and d["app22"] == ""
    assert sorted(r.line for r in parsed.skipped.collect()) == ["", "# comment", "broken"]


def test_name_resolution_hit_miss_and_empty_name(spark):
    dictionary = spark.createDataFrame([("a1", "News"), ("a2", "")], "appid string, appname string")
    log = spark.createDataFrame(
        [("s1", "a1", ""), ("s2", "a1", "Own"), ("s3", "a2", None), ("s4", "a9", ""), ("s5", "", "")],
        "sessionid string, appid string, appname string")
    got = {r.sessionid: r.app_name for r in AP.resolve_app_name(log, dictionary).collect()}
    assert got == {"s1": "News", "s2": "Own", "s3": "", "s4": "不明确", "s5": "不明确"}
    got = {r.sessionid: r.app_name for r in AP.resolve_app_name(log, dictionary, None).collect()}
    assert got["s4"] is None
    assert AP.filter_has_app(log).count() == 4


def test_store_versions_and_repeated_batches(spark, scratch):
    store = AppStore(spark, os.path.join(scratch, "store"))
    base = _lines(spark, [f"app{i}:name{i}" for i in range(1, 21)])
    upd = _lines(spark, ["app1:renamed", "app21:left:right", "app22:"])
    store.load(AD.parse_dictionary(base).entries)
    store.apply(AD.parse_dictionary(upd).entries, 1)
    first = sorted(store.current().collect())
    assert len(first) == 22
    store.apply(AD.parse_dictionary(upd).entries, 1)
    assert sorted(store.current().collect()) == first
    assert store.versions.latest_version() == 2 and store.applied_batches() == {1}
    # older versions stay readable and untouched
    assert store.versions.at(0).count() == 20


def test_no_update_batch_is_lost(spark, scratch):
    root = os.path.join(scratch, "store")
    schema = "batch_no int, line_no bigint, line string"
    AppStore(spark, root).load(AD.parse_dictionary(_lines(spark, ["a:zero", "b:zero", "c:zero"])).entries)
    # Made-up batches: one is numbered 0, and batch 2 arrives after batch 3.
    J.apply_update_batches(spark, root, spark.createDataFrame([(0, 1, "a:first"), (3, 1, "b:third")], schema))
    late = spark.createDataFrame([(2, 1, "b:second"), (2, 2, "c:second")], schema)
    found = {r.appid: r.appname for r in J.apply_update_batches(spark, root, late).collect()}
    assert found == {"a": "first", "b": "third", "c": "second"}


def test_store_recovers_from_killed_writes_and_empty_versions(spark, scratch):
    root = os.path.join(scratch, "store")
    store = VersionedStore(spark, root)
    assert store.at() is None and store.latest_version() is None
    # What a killed write leaves: a folder with an unfinished task, and no commit.
    os.makedirs(os.path.join(root, "version=0-killed", "_temporary", "0"))
    os.makedirs(os.path.join(root, "commits", "_temporary", "0"))
    assert store.at() is None and store.latest_version() is None
    assert store.write(spark.createDataFrame([], "k string, v int")) == 0
    assert store.at().count() == 0
    assert store.write(spark.createDataFrame([("a", 1)], "k string, v int")) == 1
    assert [tuple(r) for r in store.at().collect()] == [("a", 1)]
    with open(os.path.join(root, "commits", "part-bad.parquet"), "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        store.latest_version()


def test_update_batches_apply_once_in_order(spark, scratch, sf001):
    from adlens.sources.tables import read_table, table_path
    root = os.path.join(scratch, "store")
    J.app_dict_to_store_job(spark, table_path(sf001, "app_dict"), root)
    updates = read_table(spark, sf001, "app_dict_updates")
    once = sorted(J.apply_update_batches(spark, root, updates).collect())
    again = sorted(J.apply_update_batches(spark, root, updates).collect())
    assert once == again
    J.app_dict_to_store_job(spark, table_path(sf001, "app_dict"), root + "2")
    rerun = J.app_dict_to_store_job(spark, table_path(sf001, "app_dict"), root + "2")
    assert sorted(rerun.collect()) == sorted(J.load_app_dict(spark, sf001).collect())


def test_large_dictionary_is_not_broadcast(spark):
    from adlens.functions.joins import BROADCAST_MAX_ROWS_CONF
    # Made-up dictionary and events for the test; '' is a listed app id here.
    dictionary = spark.createDataFrame([(f"a{i}", f"n{i}") for i in range(50)] + [("", "blank")],
                                       "appid string, appname string")
    log = spark.createDataFrame([("s", "a1", ""), ("t", "", ""), ("u", None, ""), ("v", "zz", "")],
                                "sessionid string, appid string, appname string")
    spark.conf.set(BROADCAST_MAX_ROWS_CONF, "10")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = AP.resolve_app_name(log, dictionary)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        shuffled = {r.sessionid: r.app_name for r in AP.resolve_app_name(log, dictionary).collect()}
    finally:
        spark.conf.unset(BROADCAST_MAX_ROWS_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = AP.resolve_app_name(log, dictionary)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    broadcast = {r.sessionid: r.app_name for r in AP.resolve_app_name(log, dictionary).collect()}
    assert shuffled == broadcast == {"s": "n1", "t": "blank", "u": "不明确", "v": "不明确"}


def test_text_dictionary_last_line_wins_across_files_and_splits(spark, scratch):
    from adlens.plans.apps import load_app_dict_job
    folder = os.path.join(scratch, "dict_text")
    os.makedirs(folder)
    # Made-up dictionary files for the test: "a.txt" before "b.txt", and a file
    # long enough to be read in many splits.
    filler = [f"f{i}:name{i}" for i in range(3000)]
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(["x:first", "y:only"] + filler + ["x:second", "z:early"]) + "\n")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(["z:late", "broken"]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        parsed = load_app_dict_job(spark, folder, fmt="text")
        d = {r.appid: r.appname for r in parsed.entries.collect()}
        splits = spark.read.text(folder).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert splits > 3
    assert d["x"] == "second" and d["y"] == "only" and d["z"] == "late"
    assert len(d) == 3003
    assert [r.line for r in parsed.skipped.collect()] == ["broken"]


def test_request_report_on_given_paths(spark, scratch):
    # Made-up log, dictionary and store, each at a path of its own.
    line = [""] * 85
    line[8], line[13], line[35] = "1", "a1", "1"
    for name, text in [("log/c1/2026-05-01/ad-00.log", ",".join(line)), ("dict/apps.txt", "a1:News")]:
        os.makedirs(os.path.dirname(os.path.join(scratch, name)))
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write(text + "\n")
    log, store = os.path.join(scratch, "log"), os.path.join(scratch, "store")
    rows = J.app_requests_job(spark, log, os.path.join(scratch, "dict")).collect()
    assert [tuple(r) for r in rows] == [("News", 1, 0, 0)]
    with pytest.raises(ValueError):
        J.app_requests_from_store_job(spark, log, store)
    AppStore(spark, store).load(AD.parse_dictionary(_lines(spark, ["a1:Stored"])).entries)
    assert J.app_requests_from_store_job(spark, log, store).first().appname == "Stored"
