import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from adlens.operators import estimates as ES
from adlens.operators import identity_graph as IG
from adlens.plans import estimates as J
from adlens.plans import profiles as P
from adlens.schema import AD_LOG_NAMES, AD_LOG_SCHEMA
from tests.helpers import assert_same_rows, counting_reads, duck


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_exact_reports_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(J.distinct_users_by_region(spark, tables).collect(),
                     duck(ES.DISTINCT_USERS_BY_REGION_SQL, tables))
    assert_same_rows(J.top_keywords_by_province(spark, tables).collect(),
                     duck(ES.TOP_KEYWORDS_BY_PROVINCE_SQL, tables))
    assert_same_rows(J.device_event_share(spark, tables).collect(),
                     duck(ES.DEVICE_EVENT_SHARE_SQL, tables))


def test_estimates_within_bounds(spark, sf001):
    exact = {(r.provincename, r.cityname): r.users
             for r in J.distinct_users_by_region(spark, sf001).collect()}
    est = {(r.provincename, r.cityname): r.users_estimate
           for r in J.approx_distinct_users_by_region(spark, sf001).collect()}
    assert set(exact) == set(est)
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in exact)

    ids = P.device_ids(spark, sf001).select(F.explode("ids").alias("id")).distinct().count()
    total = J.approx_distinct_devices_total(spark, sf001).first().ids_estimate
    assert abs(total - ids) <= 0.05 * ids

    log = P.load_log(spark, sf001)
    counts = {r.tag: r.events for r in ES.keyword_counts(log, P.load_tag_sources(spark, sf001).stopwords).collect()}
    n = sum(counts.values())
    top = J.approx_top_keywords(spark, sf001).collect()
    assert len(top) == min(20, len(counts))
    for r in top:
        assert abs(r.events_estimate - counts[r.keyword]) <= 0.001 * n
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    must = {k for k, v in counts.items() if v > twentieth + 0.002 * n}
    assert must <= {r.keyword for r in top}


def test_quantiles_rank_error(spark, sf001):
    log = P.load_log(spark, sf001)
    won = log.where("iseffective = 1 AND isbilling = 1 AND iswin = 1 AND appid IS NOT NULL "
                    "AND appid <> '' AND winprice IS NOT NULL AND NOT isnan(winprice)")
    prices = {}
    for r in won.select("appid", "winprice").collect():
        prices.setdefault(r.appid, []).append(r.winprice)
    for r in J.approx_winprice_quantiles_by_app(spark, sf001).collect():
        xs = prices[r.appid]
        n = len(xs)
        assert r.won_events == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in xs)
            at_or_below = sum(x <= v for x in xs)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def _components_brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in rows:
        for i in ids:
            parent.setdefault(i, i)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    return {i: min(g) for g in groups.values() for i in g}


def test_components_match_union_find(spark, sf001):
    ids = [r.ids for r in P.device_ids(spark, sf001).collect() if r.ids]
    expected = _components_brute_force(ids)
    got = {r.id: r.component for r in J.device_identity_graph(spark, sf001).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    def ev(a, b):
        base = {n: None for n in AD_LOG_NAMES}
        base.update(sessionid=f"{a}-{b}", imei=a, mac=b)
        return Row(**base)

    # a chain: IM:D<i> - MAC:M<i> - IM:D<i+1> - ..., plus a lone device
    rows = [ev(f"d{i + k:03d}", f"m{i:03d}") for i in range(40) for k in (0, 1)] + [ev("z", "")]
    log = spark.createDataFrame(rows, AD_LOG_SCHEMA)
    got = {r.id: r.component for r in IG.device_identity_graph(log).collect()}
    assert len(got) == 40 + 41 + 1
    assert set(got.values()) == {"IM:D000", "IM:Z"}


def test_components_read_the_log_once_for_links_and_once_for_ids(spark):
    # Made-up rows: a repeated one, one with the same id twice, and ones without any.
    rows = [("a", "m", None), ("a", "m", None), ("b", None, "b"), (None, "m", "o"), ("", None, ""), (None, None, None)]
    log = spark.createDataFrame([{"sessionid": "s", "imei": i, "mac": m, "openudid": o} for i, m, o in rows], AD_LOG_SCHEMA)
    counted, read = counting_reads(spark, log)
    got = {(r.id, r.component) for r in IG.device_identity_graph(counted).collect()}
    assert got == {("IM:A", "IM:A"), ("MAC:M", "IM:A"), ("OP:O", "IM:A"), ("IM:B", "IM:B"), ("OP:B", "IM:B")}
    assert read.value == 2 * len(rows)


def test_stitched_profiles_sum_to_user_profiles(spark, sf001):
    stitched = J.stitched_user_profiles(spark, sf001)
    prof = P.user_tag_profiles(spark, sf001)
    a = stitched.agg(F.sum("weight")).first()[0]
    b = prof.agg(F.sum("weight")).first()[0]
    assert a == b
    comps = {r.id: r.component for r in J.device_identity_graph(spark, sf001).collect()}
    expected = {}
    for r in prof.collect():
        key = (comps[r.user_id], r.tag)
        expected[key] = expected.get(key, 0) + r.weight
    assert {(r.component, r.tag): r.weight for r in stitched.collect()} == expected
