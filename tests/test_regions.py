import os

import pytest
from adlens.plans import regions as J
from adlens.sinks import files


def test_sorted_order_and_preview_order(spark, sf001):
    rows = J.sort_region_counts(spark, sf001).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.n, r.province, r.city) for r in rows]
    assert keys == sorted(keys)
    preview = J.city_numbering_report(spark, sf001).collect()
    assert len(preview) == 50
    as_keys = [((r.provincename is not None, r.provincename or ""),
                (r.cityname is not None, r.cityname or "")) for r in preview]
    assert as_keys == sorted(as_keys)


def test_json_round_trip_keeps_empty_and_null_names(spark, scratch):
    df = spark.createDataFrame(
        [("", "c1", 1), (None, "c1", 2), ("p", "", 3), ("p", None, 4)],
        "provincename string, cityname string, pcCnt bigint")
    out = os.path.join(scratch, "json")
    for _ in range(2):
        files.write_json_partitioned(df, out, ["provincename", "cityname"])
    back = files.read_json_partitioned(spark, out, ["provincename", "cityname"], "pcCnt bigint")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_text_by_province_writes_sorted_folders(spark, sf001, scratch):
    raw = spark.read.parquet(os.path.join(sf001, "raw_log.parquet"))
    out = os.path.join(scratch, "text")
    J.region_counts_to_text_job(spark, raw, out)
    res = J.region_counts_to_text_job(spark, raw, out)      # a rerun replaces the output
    back = files.read_text_by_key(spark, out, "province").collect()
    expected = res.lines.collect()
    assert len(back) == len(expected)
    assert res.provinces == J.province_count(spark, sf001).first()[0]
    by_file = {}
    for r in back:
        by_file.setdefault(r.file_path, []).append(r)
    assert {r.province for r in back} == {r.province for r in expected}
    pos = {(r.province, r.line): r.pos for r in expected}
    for rows in by_file.values():
        positions = [pos[(r.province, r.line)] for r in rows]
        assert positions == sorted(positions)


def test_global_position_matches_a_sort(spark):
    from pyspark.sql import functions as F
    from adlens.operators.ordering import with_global_position
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    got = with_global_position(df, [F.col("k"), F.col("id")], partitions=7).collect()
    expected = sorted((r.k, r.id) for r in df.collect())
    assert sorted(r.pos for r in got) == list(range(1, 5001))
    assert [(r.k, r.id) for r in sorted(got, key=lambda r: r.pos)] == expected


def test_long_names_are_written_and_read_back(spark, scratch):
    long = ["省" * 100, "省" * 99 + "市", "a/b=%" * 60]
    df = spark.createDataFrame([(p, c, 1) for p in [*long, "p"] for c in [*long, "", None]],
                               "provincename string, cityname string, pcCnt bigint")
    out = os.path.join(scratch, "long-json")
    files.write_json_partitioned(df, out, ["provincename", "cityname"])
    back = files.read_json_partitioned(spark, out, ["provincename", "cityname"], "pcCnt bigint")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    lines = spark.createDataFrame([(p, f"line {n}", n) for n, p in enumerate([*long, "p", ""])],
                                  "province string, line string, pos int")
    out = os.path.join(scratch, "long-text")
    for _ in range(2):
        files.write_text_by_key(lines, out, "province", "line", ["pos"])
    back = files.read_text_by_key(spark, out, "province")
    assert sorted((r.province, r.line) for r in back.collect()) == sorted((r.province, r.line) for r in lines.collect())
