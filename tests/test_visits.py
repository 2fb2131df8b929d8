import os
import random

from adlens.functions.identity import ID_COLUMNS
from adlens.schema import position
from adlens.sources.raw_log import ingest_typed
from adlens.streaming.visits import VisitTables
from tests.helpers import counting_reads

SCHEMA = "file_name string, line_no bigint, line string"


def line(user, at, mode="2"):
    """A made-up log line for the tests."""
    fields = [""] * 85
    for name, value in (("imei", user), ("requestdate", at), ("requestmode", mode), ("iseffective", "1")):
        fields[position(name)] = value
    return ",".join(fields)


def landed(days=4, seed=3):
    """Files of one collector, one for every sixth hour, with events up to four hours before their file's hour."""
    rng, files = random.Random(seed), {}
    for hour in range(0, 24 * days, 6):
        name = f"c/collector-001/2026-05-{1 + hour // 24:02d}/ad-{hour % 24:02d}.log"
        files[name] = []
        for n in range(60):
            second = max(0, hour * 3600 + rng.randrange(-4 * 3600, 3600))
            at = f"2026-05-{1 + second // 86400:02d} {second // 3600 % 24:02d}:{second // 60 % 60:02d}:{second % 60:02d}"
            files[name].append((name, n, line(f"u{rng.randrange(6)}", at, rng.choice("123"))))
    files["other.txt"] = [("other.txt", 1, line("u1", "2026-05-01 00:00:00")), ("other.txt", 2, line("", "2026-05-01 00:00:00"))]
    return files


def late(row):
    """More than two hours before the file's hour."""
    name, at = row[0], row[2].split(",")[position("requestdate")]
    if not name.endswith(".log"):
        return False
    seconds = lambda day, hour, rest=0: int(day) * 86400 + int(hour) * 3600 + rest
    return seconds(at[8:10], at[11:13], int(at[14:16]) * 60 + int(at[17:19])) < seconds(name[-12:-10], name[-6:-4]) - 7200


def test_a_batch_counts_once(spark, scratch):
    tables = VisitTables(spark, scratch)
    assert tables.visits() is None and tables.late_events() is None
    rows = ingest_typed(spark.createDataFrame([("other", 1, line("a", "2026-05-01 10:00:00"))] * 2, SCHEMA))
    for batch_id in (0, 0, 1, 0):
        tables.take(rows, batch_id)
    assert [r.events for r in tables.visits().collect()] == [4]


def test_a_batch_is_read_once(spark, scratch):
    # Made-up lines: a repeated one, one without a user, one without a time and an empty one.
    lines = [line("a", "2026-05-01 10:00:00")] * 2 + [line("", "2026-05-01 10:00:00"), line("a", ""), ""]
    raw = spark.createDataFrame([("other", n, text) for n, text in enumerate(lines)], SCHEMA)
    counted, read = counting_reads(spark, raw)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    tables = VisitTables(spark, scratch)
    tables.take(ingest_typed(counted), 0)
    assert read.value == len(lines) and spark.sparkContext._jsc.getPersistentRDDs().size() == before
    assert [r.events for r in tables.visits().collect()] == [2]
