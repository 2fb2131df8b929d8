import os

from pyspark.sql import functions as F

from adlens.operators.log_quality import event_hour_utc, event_instant
from adlens.schema import AD_LOG_NAMES
from adlens.sources.raw_log import split_line


def _line(session: str, province: str = "P", ts: str = "2026-05-01 10:00:00") -> str:
    """A made-up log line for the tests."""
    fields = ["" for _ in AD_LOG_NAMES]
    fields[0], fields[11], fields[24] = session, ts, province
    return ",".join(fields)


def test_event_hours_are_those_of_event_times(spark):
    # Made-up times, malformed ones among them.
    texts = ["2026-05-01 10:59:59", "2024-02-29 23:00:00", "2026-02-29 10:00:00", "2026-13-01 10:00:00", "2026-05-00 10:00:00",
             "2026-05-01 24:00:00", "2026-05-01 10:60:00", "2026-05-01 10:00:60", "0000-01-01 00:30:00", "0001-01-01 00:30:00",
             "1582-10-10 05:06:07", "1969-12-31 23:59:59", "9999-12-31 23:59:59", "2026-03-08 02:30:00", " 2026-05-01 10:00:00",
             "2026-05-01 10:00:00\n", "2026-05-01T10:00:00", "2026-5-1 10:00:00", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", other)
            seconds = F.unix_seconds(event_instant(F.col("text")))
            found = rows.select("text", F.unix_seconds(event_hour_utc(F.col("text"))).alias("hour"),
                                (seconds - F.pmod(seconds, F.lit(3600))).alias("expected")).collect()
            assert [r.hour for r in found] == [r.expected for r in found]
            assert sum(r.hour is not None for r in found) == 8
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_hourly_counts_split_each_line_a_few_times_only(spark):
    fields = split_line(F.col("line"))
    lines = spark.range(3).select(F.col("id").cast("string").alias("line"))
    hours = lines.select(event_hour_utc(F.get(fields, 11)).alias("hour")).where("hour IS NOT NULL")
    condition = next(x for x in hours._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x)
    assert condition.count("split(") <= 2


def test_update_log_snapshot_keeps_contents(spark, scratch):
    from adlens.sinks.update_log import UpdateLogTable

    table = UpdateLogTable(spark, os.path.join(scratch, "log"), ["k"], ["v"])
    schema = "k string, v bigint"
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1), (None, 5)], schema), 0)
    table.write_batch(spark.createDataFrame([("a", 2)], schema), 1)
    before = sorted(table.current().collect(), key=str)
    assert table.compact() == 1
    assert sorted(table.current().collect(), key=str) == before
    table.write_batch(spark.createDataFrame([("b", 7), (None, 6)], schema), 2)
    table.write_batch(spark.createDataFrame([("b", 7), (None, 6)], schema), 2)   # a replay
    got = {r.k: r.v for r in table.current().collect()}
    assert got == {"a": 2, "b": 7, None: 6}
