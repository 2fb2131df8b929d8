"""Physical plan shapes that matter at scale."""

import re

import pytest

from adlens.plans import apps, estimates, funnels, ingest, profiles, regions


def _plan(df) -> str:
    """The executed plan after adaptive re-planning (the final plan only)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _ad_log_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and "ad_log" in line]


@pytest.mark.parametrize("job", [funnels.region_funnel, funnels.funnel_by_channel,
                                 regions.region_counts, apps.app_funnel,
                                 profiles.user_tag_profiles, profiles.tag_events,
                                 estimates.distinct_users_by_region,
                                 estimates.top_keywords_by_province])
def test_no_python_and_pruned_log_scan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    scans = _ad_log_scans(plan)
    assert scans, plan
    for scan in scans:
        read = re.search(r"ReadSchema: struct<([^>]*)>", scan)
        if read:
            assert len(read.group(1).split(",")) < 40


def test_funnel_is_one_exchange(spark, sf001):
    plan = _plan(funnels.region_funnel(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_profiles_scan_the_log_once_and_broadcast_small_sides(spark, sf001):
    plan = _plan(profiles.user_tag_profiles(spark, sf001))
    assert len(_ad_log_scans(plan)) == 1
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan


def test_text_reports_filter_before_shuffle(spark, sf001):
    plan = spark.conf.get("spark.sql.adaptive.enabled")
    df = regions.region_counts_raw(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.index("Filter") > optimized.index("Aggregate")   # filter sits below the aggregate
    assert plan == "true"


def test_day_filter_reaches_the_scan(spark, sf001):
    from pyspark.sql import functions as F
    log = profiles.load_log(spark, sf001)
    day = log.where(F.col("requestdate").startswith("2026-05-02"))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(requestdate,2026-05-02)" in plan


def test_keyword_tags_need_no_shuffle(spark, sf001):
    for job in (profiles.tag_keywords, profiles.remove_stopwords):
        assert "Exchange" not in _plan(job(spark, sf001))


def test_a_hub_is_split_over_tasks(spark):
    from pyspark.sql import functions as F

    from adlens.operators.identity_graph import _large_star
    from adlens.session import checkpoint_root
    checkpoint_root(spark)
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        # Made-up graph: node 0 is linked to everything, the others in pairs.
        hub = spark.range(1, 200_000).select(F.col("id").alias("u"), F.lit(0).cast("long").alias("v"))
        plan = _plan(_large_star(hub).agg(F.count("*")))
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "skew=true" in plan


def test_a_hub_with_the_largest_id_is_split_over_tasks(spark):
    from pyspark.sql import functions as F

    from adlens.operators.identity_graph import _small_star
    from adlens.session import checkpoint_root
    checkpoint_root(spark)
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        # Made-up graph: the hub is linked to every smaller node, some other nodes to one each.
        hub = spark.range(0, 200_000).select(F.lit(1_000_000).cast("long").alias("u"), F.col("id").alias("v"))
        others = spark.range(200_000, 201_000).select(F.col("id").alias("u"), F.lit(0).cast("long").alias("v"))
        edges = hub.unionByName(others).withColumn("moved", F.lit(True))
        plan = _plan(_small_star(edges).agg(F.count("*")))
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "skew=true" in plan
