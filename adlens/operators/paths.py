"""What channels contribute to clicks: users' paths as a Markov chain, and the time from an impression to its click.

One device may send a tenth of all events. Users' histories are therefore read by the
hour, and only the first and last event of each hour are put in order beyond it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.joins import broadcast_if_small
from adlens.operators.audience import _CLICKED, _SEEN, _TIMED, is_click, is_impression, timed_events
from adlens.sinks.tables import stored

_LENGTHS = 4096           # lengths of waits, in seconds, that are summed up together


def paths_to_click(log: DataFrame) -> DataFrame:
    """``user_id, event_at, sessionid, channel, clicks``: users' impressions up to their first click, if they have one."""
    events = timed_events(log)
    clicks = events.where(is_click()).groupBy("user_id").agg(F.min("event_at").alias("first_click"))
    seen = events.where(is_impression()).select("user_id", "event_at", "sessionid",
                                                F.col("adplatformproviderid").alias("channel"))
    return (seen.join(broadcast_if_small(stored(clicks, "first-clicks")), "user_id", "left")
            .where(F.col("first_click").isNull() | (F.col("event_at") <= F.col("first_click")))
            .select("user_id", "event_at", "sessionid", "channel", F.col("first_click").isNotNull().alias("clicks")))


def path_steps(paths: DataFrame) -> DataFrame:
    """``step, following, times``: how often a path goes from one state to the next.

    A state is a struct of its ``kind`` (start, channel, click or end) and ``channel``.
    """
    state = lambda kind, channel=None: F.struct(
        F.lit(kind).alias("kind"), (F.lit(None) if channel is None else F.col(channel)).cast("int").alias("channel"))
    hour = F.date_trunc("hour", "event_at")
    order = [F.col("event_at"), F.col("sessionid"), F.col("channel").asc_nulls_first()]
    in_hour = Window.partitionBy("user_id", "hour").orderBy(*order)
    seen = (paths.withColumn("hour", hour).withColumn("step", state("channel", "channel"))
            .withColumn("following", F.lead("step").over(in_hour)))
    inside = seen.where("following IS NOT NULL").select("step", "following")
    # One row for each hour of a user: where the path enters it and where it leaves it.
    place = F.struct("event_at", "sessionid", F.col("channel").isNotNull().alias("named"), "channel")
    hours = stored(paths.withColumn("hour", hour).groupBy("user_id", "hour", "clicks")
                   .agg(F.min(place).alias("first"), F.max(place).alias("last")), "hours-of-paths")
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    linked = (hours.withColumn("channel", F.col("last.channel")).withColumn("leaves", state("channel", "channel"))
              .withColumn("channel", F.col("first.channel")).withColumn("enters", state("channel", "channel"))
              .withColumn("next", F.lead("enters").over(by_hour)).withColumn("number", F.row_number().over(by_hour)))
    finish = F.when(F.col("clicks"), state("click")).otherwise(state("end"))
    between = linked.select(F.col("leaves").alias("step"), F.coalesce("next", finish).alias("following"))
    starts = linked.where("number = 1").select(state("start").alias("step"), F.col("enters").alias("following"))
    return inside.unionByName(between).unionByName(starts).groupBy("step", "following").agg(F.count("*").alias("times"))


def removal_effects(steps: list[tuple[tuple, tuple, int]]) -> dict[int | None, float]:
    """For every channel, the share of clicks lost if it always led to none.

    A click is lost when the path comes by the channel and would have clicked from
    there. Both chances follow from the expected visits of each state, so one inverse
    matrix serves all channels.
    """
    states = sorted({step for step, _, _ in steps}, key=lambda s: (s[0] != "start", s[1] is not None, s[1] or 0))
    number = {state: n for n, state in enumerate(states)}
    moves, clicks = np.zeros((len(states), len(states))), np.zeros(len(states))
    for step, following, times in steps:
        if following in number:
            moves[number[step], number[following]] += times
        clicks[number[step]] += times * (following[0] == "click")
    totals = np.bincount([number[step] for step, _, _ in steps], [times for _, _, times in steps], len(states))
    if not clicks.any():
        return {channel: 0.0 for _, channel in states[1:]}
    visits = np.linalg.inv(np.eye(len(states)) - moves / totals[:, None])
    chance = visits @ (clicks / totals)
    lost = visits[0] / np.diag(visits) * chance / chance[0]
    return {channel: float(lost[n]) for n, (_, channel) in enumerate(states) if n}


def channel_attribution(log: DataFrame) -> DataFrame:
    """``adplatformproviderid, users, removal_effect, credit``: each channel's part in the clicks of all paths.

    The driver holds one number for each pair of channels that follow each other.
    """
    paths = stored(paths_to_click(log), "paths-to-click")
    steps = [((r.step.kind, r.step.channel), (r.following.kind, r.following.channel), r.times)
             for r in path_steps(paths).collect()]
    effects = removal_effects(steps) if steps else {}
    total = sum(effects.values())
    credits = paths.sparkSession.createDataFrame(
        [(channel, effect, effect / total if total else 0.0) for channel, effect in effects.items()],
        "adplatformproviderid int, removal_effect double, credit double")
    users = (paths.select("channel", "user_id").distinct().groupBy("channel").agg(F.count("*").alias("users")))
    return (users.join(F.broadcast(credits), F.col("channel").eqNullSafe(F.col("adplatformproviderid")))
            .select("adplatformproviderid", "users", "removal_effect", "credit"))


def time_to_click_curve(log: DataFrame) -> DataFrame:
    """``seconds, at_risk, clicked, click_chance``: the chance that an impression is clicked within so many seconds.

    A wait starts with an impression and ends at its first click. The user's next
    impression in the same app, or the end of the log, ends it unclicked; such waits
    count for as long as they were watched (the product-limit estimate of Kaplan and Meier).
    """
    events = timed_events(log).select("user_id", "appid", "event_at", is_impression().alias("seen"), is_click().alias("clicked"))
    app = F.col("appid") != ""
    end = events.where(app).agg(F.max("event_at")).first()[0]
    moments = (events.where(app & (F.col("seen") | F.col("clicked"))).groupBy("user_id", "appid", "event_at")
               .agg(F.max("seen").alias("seen"), F.max("clicked").alias("clicked")))
    later = Window.partitionBy("user_id", "appid").orderBy("event_at")
    after, from_here = later.rowsBetween(1, Window.unboundedFollowing), later.rowsBetween(0, Window.unboundedFollowing)
    at = lambda flag: F.when(F.col(flag), F.col("event_at"))
    waits = (moments.withColumn("next_seen", F.first(at("seen"), ignorenulls=True).over(after))
             .withColumn("click", F.first(at("clicked"), ignorenulls=True).over(from_here)).where("seen")
             .withColumn("clicked", F.coalesce(F.col("click") < F.col("next_seen"), F.col("click").isNotNull()))
             .withColumn("ended", F.when(F.col("clicked"), F.col("click")).otherwise(F.coalesce("next_seen", F.lit(end)))))
    lengths = stored(waits.groupBy(F.timestamp_diff("SECOND", F.col("event_at"), F.col("ended")).alias("seconds"))
                     .agg(F.count("*").alias("waits"), F.count_if("clicked").alias("clicked"))
                     .withColumn("range", F.floor(F.col("seconds") / _LENGTHS)), "waits-by-length")

    def summed(rows: DataFrame, value: str, name: str, rest_of: str) -> DataFrame:
        """Adds a running sum over lengths: within ranges of lengths first, then over the ranges' totals."""
        first, last = ((0, Window.unboundedFollowing) if rest_of == "longer" else (Window.unboundedPreceding, 0))
        others = (1, last) if rest_of == "longer" else (first, -1)
        ranges = rows.groupBy("range").agg(F.sum(value).alias("sum"))
        ranges = ranges.select("range", F.coalesce(F.sum("sum").over(Window.orderBy("range").rowsBetween(*others)),
                                                   F.lit(0)).alias("others"))
        own = F.sum(value).over(Window.partitionBy("range").orderBy("seconds").rowsBetween(first, last))
        return rows.withColumn(name, own).join(ranges, "range").withColumn(name, F.col(name) + F.col("others")).drop("others")

    risk = stored(summed(lengths, "waits", "at_risk", "longer").where("clicked > 0"), "waits-at-risk")
    left = 1 - F.col("clicked") / F.col("at_risk")
    steps = risk.withColumn("kept", F.when(left > 0, F.log(left)).otherwise(F.lit(float("-inf"))))
    return (summed(steps, "kept", "log_left", "shorter")
            .select("seconds", "at_risk", "clicked", (1 - F.exp("log_left")).alias("click_chance")))


# Reference SQL (DuckDB) over ad_log.
TIME_TO_CLICK_CURVE_SQL = f"""
WITH e AS (SELECT * FROM ({_TIMED}) WHERE event_at IS NOT NULL AND appid <> ''),
i AS (SELECT DISTINCT user_id, appid, event_at FROM e WHERE {_SEEN}),
n AS (SELECT *, lead(event_at) OVER (PARTITION BY user_id, appid ORDER BY event_at) AS next_seen FROM i),
w AS (SELECT n.user_id, n.appid, n.event_at, n.next_seen, min(c.event_at) AS click
  FROM n LEFT JOIN (SELECT * FROM e WHERE {_CLICKED}) c ON c.user_id = n.user_id AND c.appid = n.appid
    AND c.event_at >= n.event_at AND (n.next_seen IS NULL OR c.event_at < n.next_seen) GROUP BY ALL),
l AS (SELECT date_diff('second', event_at, coalesce(click, next_seen, (SELECT max(event_at) FROM e))) AS seconds,
  click IS NOT NULL AS clicked FROM w),
t AS (SELECT seconds, count(*) FILTER (WHERE clicked) AS clicked,
  sum(count(*)) OVER (ORDER BY seconds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)::BIGINT AS at_risk FROM l GROUP BY seconds)
SELECT seconds, at_risk, clicked, 1 - product(1 - clicked / at_risk) OVER (ORDER BY seconds) AS click_chance
FROM t WHERE clicked > 0
"""
