from collections import Counter, defaultdict

import pytest

from adlens.functions import identity as ID
from adlens.operators import audience as AU
from adlens.operators import paths as PA
from adlens.plans import audience as J
from tests.helpers import duck


def paths_by_hand(tables):
    """Each user's channels up to the first click, and whether there was one."""
    rows = duck(f"""SELECT user_id, event_at, sessionid, adplatformproviderid, {AU._SEEN}, {AU._CLICKED}
                    FROM ({AU._TIMED}) WHERE event_at IS NOT NULL""", tables)
    users = defaultdict(list)
    for user, *event in rows:
        users[user].append(event)
    for events in users.values():
        first = min((at for at, *_, clicked in events if clicked), default=None)
        seen = sorted((at, session, channel is not None, channel or 0)
                      for at, session, channel, shown, _ in events if shown and (first is None or at <= first))
        if seen:
            yield [channel if named else None for *_, named, channel in seen], first is not None


def chance_of_click(paths, removed=()):
    """The chance of a click from the start, by following the steps' shares until nearly all have ended."""
    steps = defaultdict(Counter)
    for channels, clicked in paths:
        states = ["start", *((c,) for c in channels), "click" if clicked else "end"]
        for step, following in zip(states, states[1:]):
            steps[step][following] += 1
    at, clicks = {"start": 1.0}, 0.0
    for _ in range(20_000):
        after = defaultdict(float)
        for state, share in at.items():
            for following, times in steps[state].items():
                if following == "click":
                    clicks += share * times / steps[state].total()
                elif following != "end" and following not in removed:
                    after[following] += share * times / steps[state].total()
        at = after
        if sum(at.values()) < 1e-12:
            break
    return clicks


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_attribution_equals_removing_each_channel(spark, request, which):
    tables = request.getfixturevalue(which)
    paths = [*paths_by_hand(tables)]
    whole = chance_of_click(paths)
    found = {r.adplatformproviderid: r for r in J.channel_attribution(spark, tables).collect()}
    assert found.keys() == {c for channels, _ in paths for c in channels}
    effects = {c: 1 - chance_of_click(paths, {(c,)}) / whole for c in found}
    for channel, row in found.items():
        assert row.users == sum(channel in channels for channels, _ in paths)
        assert row.removal_effect == pytest.approx(effects[channel], abs=1e-8)
        assert row.credit == pytest.approx(effects[channel] / sum(effects.values()), abs=1e-8)


def test_without_clicks_or_impressions(spark):
    log = spark.createDataFrame([("a", "s", "2026-05-01 10:00:00", 7), ("a", "t", "2026-05-01 10:00:00", None)],
                                "imei string, sessionid string, requestdate string, adplatformproviderid int").selectExpr(
        "*", *(f"'' {name}" for name in ID.ID_COLUMNS if name != "imei"), "2 requestmode", "1 iseffective", "'A' appid")
    assert {tuple(r) for r in PA.channel_attribution(log).collect()} == {(7, 1, 0.0, 0.0), (None, 1, 0.0, 0.0)}
    assert PA.channel_attribution(log.limit(0)).count() == 0
    assert PA.time_to_click_curve(log).count() == PA.time_to_click_curve(log.limit(0)).count() == 0
