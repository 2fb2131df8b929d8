import pytest
from pyspark.sql import Row

from adlens.operators import funnel as FN
from adlens.plans import funnels as J
from adlens.schema import AD_LOG_SCHEMA
from tests.helpers import assert_same_rows, duck

CASES = [
    (J.region_funnel, FN.REGION_FUNNEL_SQL),
    (J.region_funnel_first_match, FN.REGION_FUNNEL_FIRST_MATCH_SQL),
    (J.region_funnel_by_day, FN.REGION_FUNNEL_BY_DAY_SQL),
    (J.funnel_by_channel, FN.FUNNEL_BY_CHANNEL_SQL),
    (J.region_funnel_rollup, FN.REGION_FUNNEL_ROLLUP_SQL),
    (J.district_funnel, FN.DISTRICT_FUNNEL_SQL),
    (J.classify_requests, FN.CLASSIFY_REQUESTS_SQL),
    (J.classify_bids, FN.CLASSIFY_BIDS_SQL),
    (J.classify_ad_delivery, FN.CLASSIFY_AD_DELIVERY_SQL),
    (J.classify_media_delivery, FN.CLASSIFY_MEDIA_DELIVERY_SQL),
    (J.event_spend_cost, FN.EVENT_SPEND_COST_SQL),
    (J.funnel_by_hour_and_slot, FN.FUNNEL_BY_HOUR_AND_SLOT_SQL),
    (J.dedup_region_funnel, FN.DEDUP_REGION_FUNNEL_SQL),
    (J.late_event_funnel_shift, FN.LATE_EVENT_FUNNEL_SHIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_funnel_jobs_match_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables).collect(), duck(sql, tables))


def _nine_rows(spark):
    """Nine made-up events of one region for the test."""
    cols = ["requestmode", "processnode", "adplatformproviderid", "iseffective", "isbilling",
            "isbid", "iswin", "adorderid", "winprice", "adpayment"]
    data = [
        (1, 1, 100000, 0, 0, 0, 0, 0, 0.0, 0.0),
        (1, 2, 100000, 1, 1, 1, 0, 7, 0.0, 0.0),
        (1, 3, 100000, 1, 1, 1, 1, 7, 2000.0, 1500.0),
        (1, 4, 99999, 1, 1, 1, 1, 0, 1000.0, 500.0),
        (2, 0, 100000, 1, 1, 0, 0, 0, 0.0, 0.0),
        (2, 0, 100000, 1, 0, 0, 0, 0, 0.0, 0.0),
        (3, 0, 100000, 1, 1, 0, 0, 0, 0.0, 0.0),
        (3, 0, 100000, 0, 1, 1, 1, 7, 9000.0, 9000.0),
        (0, 3, 100001, 1, 1, 1, 1, 7, 500.0, 250.0),
    ]
    rows = []
    for i, values in enumerate(data):
        base = {name: None for name in AD_LOG_SCHEMA.names}
        base.update(dict(zip(cols, values)))
        base.update(sessionid=f"r{i + 1}", provincename="P", cityname="C")
        rows.append(Row(**base))
    return spark.createDataFrame(rows, AD_LOG_SCHEMA)


def test_hand_worked_group_under_both_rule_sets(spark):
    log = _nine_rows(spark)
    ind = FN.region_funnel(log, "independent").collect()[0]
    fm = FN.region_funnel(log, "first_match").collect()[0]
    assert tuple(ind)[2:] == (4, 3, 1, 3, 2, 2, 1, 1, 1, 3.5, 2.25)
    assert tuple(fm)[2:] == (4, 0, 0, 4, 1, 3, 1, 2, 1, 3.5, 2.25)


def test_null_and_nan_prices_add_nothing(spark):
    log = _nine_rows(spark)
    extra = spark.createDataFrame(
        [Row(**{**{n: None for n in AD_LOG_SCHEMA.names}, "sessionid": "x", "provincename": "P",
                "cityname": "C", "iseffective": 1, "isbilling": 1, "iswin": 1,
                "winprice": float("nan"), "adpayment": None})], AD_LOG_SCHEMA)
    row = FN.region_funnel(log.unionByName(extra)).collect()[0]
    assert (row.spend, row.cost) == (3.5, 2.25)


def test_region_funnel_plan_is_one_exchange_and_pruned(spark, sf001):
    plan = J.region_funnel(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    scan = J.region_funnel(spark, sf001).select("provincename")
    read_schema = scan._jdf.queryExecution().executedPlan().toString()
    assert "title" not in read_schema and "keywords" not in read_schema


def test_money_totals_do_not_depend_on_partitioning(spark, sf001):
    log = J.load_log(spark, sf001)
    a = FN.region_funnel(log.repartition(1)).collect()
    b = FN.region_funnel(log.repartition(13)).collect()
    key = lambda r: (r[0] is None, r[0] or "", r[1] is None, r[1] or "")
    assert sorted(a, key=key) == sorted(b, key=key)


@pytest.mark.parametrize("prices, spend", [
    ([float("inf"), 1.0], float("inf")), ([1e33, 1.0], 1e30), ([4e-7, 4e-7], 8e-10),
    ([None, float("nan"), 2000.0], 2.0), ([None], 0.0)])
def test_money_sums_take_every_price(spark, prices, spend):
    from adlens.functions.funnel_rules import metric_aggregates
    schema = ("requestmode int, processnode int, iseffective int, isbilling int, isbid int, adorderid int, iswin int, "
              "adplatformproviderid int, winprice double, adpayment double")
    won = spark.createDataFrame([(1, 1, 1, 1, 1, 1, 1, 100000, price, price) for price in prices], schema)
    for rules in ("independent", "first_match"):
        row = won.agg(*metric_aggregates(rules)).first()
        assert row.spend == pytest.approx(spend) and row.cost == pytest.approx(spend)
