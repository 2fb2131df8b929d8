from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from adlens.operators import activity as AC
from adlens.operators.audience import is_click, timed_events
from adlens.plans.profiles import load_log


@pytest.fixture(scope="module")
def busy_log(spark, sf001):
    """Made up for the test: the log's rows as clicks of few devices within three hours, some of them twice."""
    second = F.pmod(F.xxhash64("sessionid"), F.lit(3 * 3600))
    log = load_log(spark, sf001).withColumns({
        "requestmode": F.lit(3), "iseffective": F.lit(1), "imei": F.concat(F.lit("x"), F.pmod(F.hash("sessionid"), F.lit(30))),
        "requestdate": F.date_format(F.timestamp_seconds(second + 1777852800 - 3600), "yyyy-MM-dd HH:mm:ss")})
    return log.unionByName(log.limit(500)).persist()


@pytest.mark.parametrize("stretch", [61, 1000, 6 * 3600])
def test_bursts_equal_a_count_from_every_click(busy_log, monkeypatch, stretch):
    monkeypatch.setattr(AC, "STRETCH_SECONDS", stretch)
    clicks = defaultdict(set)
    for r in timed_events(busy_log).where(is_click()).select("user_id", "event_at", "sessionid").collect():
        clicks[r.user_id].add((r.event_at, r.sessionid))
    expected = set()
    for user, found in clicks.items():
        times = [at for at, _ in found]
        number = {t: sum(t <= at < t + timedelta(seconds=60) for at in times) for t in set(times)}
        most = max(number.values())
        expected.add((user, len(times), most, min(t for t, n in number.items() if n == most)))
    assert {tuple(r) for r in AC.click_bursts(busy_log).collect()} == expected
    assert AC.click_bursts(busy_log.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_retention_equals_a_count_by_hand(spark, request, tables):
    log = load_log(spark, request.getfixturevalue(tables))
    days = defaultdict(set)
    for r in timed_events(log).select("user_id", F.to_date(F.left("requestdate", F.lit(10))).alias("day")).collect():
        days[r.user_id].add(r.day)
    users = Counter(min(d) for d in days.values())
    returned = Counter((min(d), (day - min(d)).days) for d in days.values() for day in d)
    assert {tuple(r) for r in AC.user_retention(log).collect()} == {
        (first, later, users[first], n, n / users[first]) for (first, later), n in returned.items()}
