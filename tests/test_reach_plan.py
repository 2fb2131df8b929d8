from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adlens.functions import identity as ID
from adlens.operators.audience import is_impression
from adlens.operators.reach_plan import channel_reach_plan
from adlens.plans.profiles import load_log


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_equals_a_greedy_choice_over_sets_of_users(spark, request, tables):
    log = load_log(spark, request.getfixturevalue(tables))
    # Made up for the test: a channel that is null.
    log = log.withColumn("adplatformproviderid", F.expr("nullif(adplatformproviderid, 100002)"))
    users = defaultdict(set)
    for r in log.where(is_impression()).select("adplatformproviderid", ID.primary_user_id().alias("user")).collect():
        if r.user is not None:
            users[r.adplatformproviderid].add(r.user)
    expected, reached = [], set()
    while len(expected) < len(users):
        rest = users.keys() - {step[1] for step in expected}
        best = min(rest, key=lambda c: (-len(users[c] - reached), c is None, c or 0))
        new = len(users[best] - reached)
        reached |= users[best]
        expected.append((len(expected) + 1, best, len(users[best]), new, len(reached)))
    assert [tuple(r) for r in channel_reach_plan(log.union(log)).orderBy("step").collect()] == expected
    assert len(expected) > 3


def test_without_impressions(spark, sf0001):
    assert channel_reach_plan(load_log(spark, sf0001).limit(0)).collect() == []
