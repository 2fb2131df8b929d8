import os

import pytest
from pyspark.sql import functions as F

from adlens.functions import identity as ID
from adlens.operators import audience as AU
from adlens.operators import identity_links as IL
from adlens.operators import log_profile as LP
from adlens.operators import paths as PA
from adlens.plans import audience as J
from adlens.plans.profiles import load_log
from adlens.schema import AD_LOG_SCHEMA
from adlens.sources.tables import table_path
from tests.helpers import assert_same_rows, counting_reads, duck

CASES = [
    (J.user_sessions, AU.USER_SESSIONS_SQL),
    (J.click_impressions, AU.CLICK_IMPRESSIONS_SQL),
    (J.reach_frequency, AU.REACH_FREQUENCY_SQL),
    (J.bid_landscape, AU.BID_LANDSCAPE_SQL),
    (J.related_keywords, AU.RELATED_KEYWORDS_SQL),
    (J.lookalike_users, AU.LOOKALIKE_USERS_SQL),
    (J.landing_completeness, LP.LANDING_COMPLETENESS_SQL),
    (J.log_column_profile, LP.COLUMN_PROFILE_SQL),
    (J.time_to_click_curve, PA.TIME_TO_CLICK_CURVE_SQL),
    (J.resolve_hashed_ids, IL.RESOLVE_HASHED_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_reports_match_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables).collect(), duck(sql, tables))


def test_erasing_follows_every_link_and_nothing_else(spark, sf001, scratch):
    log = load_log(spark, sf001)
    ids = log.select(F.explode(ID.device_ids()).alias("id")).where("id LIKE 'OP:0%'").distinct()
    out = os.path.join(scratch, "remaining")
    erased = J.erase_user_events_job(spark, table_path(sf001, "ad_log"), ids, out)
    left = spark.read.parquet(out)
    assert left.columns == log.columns and erased > 0 and left.count() + erased == log.count()

    # Union-find over the whole log.
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    rows = [r[0] for r in log.select(ID.device_ids()).collect()]
    for row in rows:
        for other in row[1:]:
            parent[root(other)] = root(row[0])
    gone = {root(r.id) for r in ids.collect()}
    assert erased == sum(bool(row) and root(row[0]) in gone for row in rows)
    assert J.erase_user_events_job(spark, out, ids, out + "-again") == 0


def test_erasing_looks_for_the_people_once(spark, scratch):
    # Made-up rows: two linked ids, a repeated row, rows with null or empty ids only, and a stranger.
    rows = [("1", "a", "m"), ("2", None, "m"), ("2", None, "m"), ("3", None, None), ("4", "", ""), ("4", "", ""), ("5", "b", None)]
    log = spark.createDataFrame([{"sessionid": s, "imei": i, "mac": m} for s, i, m in rows], AD_LOG_SCHEMA)
    requests = spark.createDataFrame([("IM:A",), ("IM:A",), (None,), ("IM:UNKNOWN",)], "id string")
    for requested, gone in ((requests, 3), (requests.limit(0), 0)):
        counted, read = counting_reads(spark, requested)
        split = IL.erase_identities(log, counted)
        split.remaining.write.parquet(out := os.path.join(scratch, str(gone)))
        assert split.counts.get == {"erased": gone} and split.erased.count() == gone
        assert sorted(r.sessionid for r in spark.read.parquet(out).collect()) == [s for s, *_ in rows[gone:]]
        assert read.value == requested.count()


def test_landing_gaps(spark):
    # Made-up files: a day without any, a missing line, a repeated line and a foreign name.
    names = [("collector-001/2026-05-01/ad-00.log", n) for n in (1, 2, 4, 4)]
    names += [("collector-001/2026-05-03/ad-23.log", 1), ("other/ad-00.log", 1), ("collector-001/2026-13-01/ad-00.log", 1)]
    raw = spark.createDataFrame([(f, n, "x") for f, n in names], "file_name string, line_no bigint, line string")
    found = [(str(r.day), r.files, len(r.missing_hours), r.lines, r.missing_lines)
             for r in LP.landing_completeness(raw).orderBy("day").collect()]
    assert found == [("2026-05-01", 1, 23, 4, 1), ("2026-05-02", 0, 24, 0, 0), ("2026-05-03", 1, 23, 1, 0)]


def test_a_gap_of_half_an_hour_keeps_a_visit_together(spark):
    # Made-up events of two users, 1,800 and 1,801 seconds apart.
    rows = [("a", "2026-05-01 23:50:00"), ("a", "2026-05-02 00:20:00"), ("b", "2026-05-01 10:00:00"), ("b", "2026-05-01 10:30:01")]
    log = spark.createDataFrame(rows, "imei string, requestdate string").selectExpr(
        "*", *(f"'' {name}" for name in ID.ID_COLUMNS if name != "imei"), "2 requestmode", "1 iseffective")
    found = sorted((r.user_id, r.events) for r in AU.user_sessions(log).collect())
    assert found == [("IM:A", 2), ("IM:B", 1), ("IM:B", 1)]


def test_lookalikes_compute_profiles_once(spark):
    # A made-up log in which every fourth of 40 users clicked, and their profiles.
    log = spark.range(40).select(
        *(F.concat(F.lit("u"), "id").alias(c) if c == "imei" else F.lit("").alias(c) for c in ID.ID_COLUMNS),
        F.when(F.col("id") % 4 == 0, 3).otherwise(1).alias("requestmode"), F.lit(1).alias("iseffective"))
    rows = [(f"IM:U{n}", f"tag{t}", 1) for n in range(40) for t in range(n % 2, 10, 2)]
    counted, read = counting_reads(spark, spark.createDataFrame(rows, "user_id string, tag string, weight bigint"))
    scores = {r.user_id: r.score for r in AU.lookalike_users(log, counted).collect()}
    assert len(scores) == 30
    assert all(score == pytest.approx(0.0 if int(user[4:]) % 2 else 1.0) for user, score in scores.items())
    assert read.value == len(rows)
