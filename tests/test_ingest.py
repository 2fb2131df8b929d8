import os

import pytest
from pyspark.sql import functions as F

from adlens.operators import log_quality as Q
from adlens.plans import ingest as J
from adlens.schema import AD_LOG_NAMES, AD_LOG_SCHEMA
from adlens.sources import raw_log as RL
from adlens.sources.log_view import SCAN_LOG_VIEW_SQL
from tests.helpers import assert_same_rows, duck

CASES = [
    (J.ingest_typed_log, RL.INGEST_TYPED_LOG_SQL),
    (J.log_to_parquet, RL.LOG_TO_PARQUET_SQL),
    (J.log_to_parquet_longitude, RL.LOG_TO_PARQUET_LONGITUDE_SQL),
    (J.scan_log_view, SCAN_LOG_VIEW_SQL),
    (J.scan_raw_log, RL.SCAN_RAW_LOG_SQL),
    (J.raw_log_rejects_by_file, Q.REJECTS_BY_FILE_SQL),
    (J.late_lines_by_file, Q.LATE_LINES_BY_FILE_SQL),
    (J.ingest_with_quarantine, Q.QUARANTINE_SQL),
    (J.dedup_ad_log, Q.DEDUP_AD_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_ingest_jobs_match_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables).collect(), duck(sql, tables))


def _line(values: dict) -> str:
    fields = ["" for _ in AD_LOG_NAMES]
    for name, v in values.items():
        fields[AD_LOG_NAMES.index(name)] = v
    return ",".join(fields)


def test_damaged_lines(spark, scratch):
    # Made-up log lines for the test, some deliberately damaged.
    base = {"sessionid": "s1", "requestmode": "1", "processnode": "3", "winprice": "2.5",
            "mediatype": "4"}
    good = _line(base)
    lines = [
        ("f", 1, good),
        ("f", 2, good.rsplit(",", 1)[0]),                       # 84 fields: rejected
        ("f", 3, good + ",extra"),                              # 86 fields: kept
        ("f", 4, good.rsplit(",", 1)[0] + ","),                 # empty last field
        ("f", 5, _line({**base, "processnode": "1.5"})),
        ("f", 6, _line({**base, "requestmode": " 1"})),
        ("f", 7, _line({**base, "winprice": "n/a"})),
        ("f", 8, _line({**base, "title": '"a,b"'})),            # quoted comma shifts fields
        ("f", 9, _line({**base, "requestmode": "１"})),         # full-width digit
        ("f", 10, ""),
    ]
    raw = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    out = {r.line_no: r for r in RL.ingest_typed(raw).collect()}
    assert sorted(out) == [1, 3, 4, 5, 6, 7, 8, 9]
    assert out[1].requestmode == 1 and out[1].winprice == 2.5 and out[1].mediatype == 4
    assert out[3].mediatype == 4
    assert out[4].mediatype == 0
    assert out[5].processnode == 0
    assert out[6].requestmode == 0
    assert out[7].winprice == 0.0
    assert out[8].title == '"a' and out[8].keywords == 'b"'
    assert out[9].requestmode == 1
    assert all(v is not None for r in out.values() for v in r)

    q = {r.line_no: r for r in Q.quarantine(raw).collect()}
    assert set(q) == {2, 10}
    assert q[10].reason == "blank" and q[10].n_fields == 1
    assert q[2].reason == "too_few_fields" and q[2].n_fields == 84


def test_log_to_parquet_refuses_existing_target(spark, sf0001, scratch):
    out = os.path.join(scratch, "typed")
    src = os.path.join(sf0001, "raw_log.parquet")
    first = J.log_to_parquet_job(spark, src, out)
    assert first.columns == AD_LOG_NAMES
    assert first.schema == AD_LOG_SCHEMA.__class__(
        [f.__class__(f.name, f.dataType, True) for f in AD_LOG_SCHEMA])
    with pytest.raises(Exception):
        J.log_to_parquet_job(spark, src, out)


def test_second_layout_reads_back_under_standard_names(spark, sf0001, scratch):
    from adlens.sources.log_view import read_log

    out = os.path.join(scratch, "typed_longitude")
    written = J.log_to_parquet_job(spark, os.path.join(sf0001, "raw_log.parquet"), out,
                                   longitude_name="longitude")
    assert written.columns[22] == "longitude"
    view = read_log(spark, out)
    assert view.columns[22] == "long"
    assert view.count() == written.count()


def test_quarantine_and_typed_split_all_lines(spark, sf001, scratch):
    raw = spark.read.parquet(os.path.join(sf001, "raw_log.parquet"))
    res = J.ingest_with_quarantine_job(spark, raw, os.path.join(scratch, "t"),
                                       os.path.join(scratch, "q"))
    typed = spark.read.parquet(res.typed_path).count()
    quarantined = spark.read.parquet(res.quarantine_path).count()
    assert typed + quarantined == raw.count()


def test_text_input_reads_every_landed_file(spark, sf0001, scratch):
    raw = spark.read.parquet(os.path.join(sf0001, "raw_log.parquet"))
    landed = os.path.join(scratch, "landed")
    raw.select("file_name", "line").write.partitionBy("file_name").text(landed)
    typed = J.log_to_parquet_job(spark, landed, os.path.join(scratch, "typed"), fmt="text")
    assert typed.count() == RL.scan_raw_log(raw).count()


def test_dedup_keeps_rows_that_differ_and_nan_equals_nan(spark):
    from pyspark.sql import Row

    def row(**kw):
        base = {n: None for n in AD_LOG_NAMES}
        base.update(kw)
        return Row(**base)

    rows = [row(sessionid="a", winprice=float("nan")), row(sessionid="a", winprice=float("nan")),
            row(sessionid="a", winprice=1.0), row(sessionid="b")]
    log = spark.createDataFrame(rows, AD_LOG_SCHEMA)
    assert Q.dedup_rows(log).count() == 3
    assert Q.dedup_rows(log).columns == AD_LOG_NAMES


def test_split_happens_once(spark, sf001):
    plan = J.ingest_typed_log(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") <= 2


def test_lateness_ignores_the_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same_rows(J.late_lines_by_file(spark, sf001).collect(),
                         duck(Q.LATE_LINES_BY_FILE_SQL, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _event_line(province="P", when="2026-05-01 10:00:00"):
    fields = [""] * 85
    fields[11], fields[24] = when, province
    return ",".join(fields)


def test_files_in_collector_folders_are_all_read(spark, scratch):
    # Made-up lines under the folders that collectors use.
    for collector, hour, lines in [("collector-001", "00", 2), ("collector-002", "13", 1)]:
        folder = os.path.join(scratch, "landing", collector, "2026-05-01")
        os.makedirs(folder)
        with open(os.path.join(folder, f"ad-{hour}.log"), "w", encoding="utf-8") as file:
            file.write("\n".join([_event_line()] * lines) + "\n")
    typed = J.log_to_parquet_job(spark, os.path.join(scratch, "landing"), os.path.join(scratch, "log"), fmt="text")
    assert typed.count() == 3


def test_event_times_need_the_whole_format(spark):
    from adlens.operators.log_quality import event_hour_utc, event_time
    times = ["2026-05-01 10:59:59", "2026-05-01 10:75:00", "2026-05-01 10:59:60", "2026-02-30 10:00:00", "", None]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(
        event_time(F.col("t")).isNotNull(), event_hour_utc(F.col("t")).isNotNull()).collect()
    assert [tuple(r) for r in rows] == [(True, True)] + [(False, False)] * 5


def test_provinces_that_look_like_numbers_stay_apart(spark, scratch):
    from adlens.plans.regions import region_counts_to_text_job
    raw = spark.createDataFrame([("f", n, _event_line(p)) for n, p in enumerate(["01", "1", "1.0", "1"])],
                                "file_name string, line_no bigint, line string")
    assert region_counts_to_text_job(spark, raw, os.path.join(scratch, "text")).provinces == 3
