import pytest
from pyspark.sql import functions as F

from adlens.operators import reach as R
from adlens.plans import audience as J
from adlens.plans.profiles import load_log
from adlens.sinks.store import VersionedStore
from tests.helpers import duck


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_spans_are_close_to_the_exact_numbers(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = {row[:3]: row[3] for row in duck(R.EXACT_REACH_BY_PERIOD_SQL, tables)}
    found = {tuple(r)[:3]: r.users_estimate for r in J.reach_by_period(spark, tables).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[span] - users) <= max(2, 0.1 * users) for span, users in exact.items())


def test_adding_a_day_again_replaces_it(spark, sf0001, scratch):
    log, summaries = load_log(spark, sf0001), R.ReachSummaries(VersionedStore(spark, f"{scratch}/reach"))
    assert summaries.spans() is None
    summaries.add_day(log, "2026-05-02")
    once = sorted(map(str, summaries.spans().collect()))
    summaries.add_day(log.unionByName(log), "2026-05-02")
    assert sorted(map(str, summaries.spans().collect())) == once
    summaries.add_day(log, "2026-05-01")
    assert {str(r.first_day) for r in summaries.spans().where(F.col("last_day") == "2026-05-02").collect()} == {"2026-05-01", "2026-05-02"}
