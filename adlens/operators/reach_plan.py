"""The order in which to book channels so that each adds the most new people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import identity as ID
from adlens.operators.audience import is_impression
from adlens.sinks.tables import stored

NO_CHANNEL = 2 ** 31      # stands for a null channel: no int has this value, and it sorts last
PLAN = "step int, adplatformproviderid int, reach bigint, new_users bigint, total_users bigint"


def channel_reach_plan(log: DataFrame) -> DataFrame:
    """One row per channel with an impression, in the order of the plan.

    Each step takes the channel that reaches the most users whom the plan doesn't
    reach yet, of equal ones the smallest id, null last. Users are first counted by
    the set of channels that reach them, so the steps read a row for each such set
    and not for each user. Only sums per channel come to the driver.
    """
    channel = F.coalesce(F.col("adplatformproviderid").cast("bigint"), F.lit(NO_CHANNEL))
    mixes = stored(log.where(is_impression()).select(ID.primary_user_id().alias("user_id"), channel.alias("channel"))
                   .where(F.col("user_id").isNotNull())
                   .groupBy("user_id").agg(F.array_sort(F.collect_set("channel")).alias("channels"))
                   .groupBy("channels").agg(F.count("*").alias("users")), "channel-mixes")

    def reached(rows: DataFrame) -> dict[int, int]:
        return dict(rows.select(F.explode("channels").alias("channel"), "users").groupBy("channel").agg(F.sum("users")).collect())

    reach = gains = reached(mixes)
    steps, total = [], 0
    while len(steps) < len(reach):
        taken = {step[1] for step in steps}
        best = min(reach.keys() - taken, key=lambda c: (-gains.get(c, 0), c))
        total += gains.get(best, 0)
        steps.append((len(steps) + 1, best, reach[best], gains.get(best, 0), total))
        if gains:
            mixes = mixes.where(~F.array_contains("channels", F.lit(best).cast("bigint")))
            gains = reached(mixes)
    return log.sparkSession.createDataFrame(
        [(n, None if c == NO_CHANNEL else c, *counts) for n, c, *counts in steps], PLAN)
