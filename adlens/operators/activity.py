"""When users are active: bursts of clicks, and the days on which they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.audience import is_click, timed_events
from adlens.operators.log_quality import event_time

BURST_SECONDS = 60
STRETCH_SECONDS = 6 * 3600


def click_bursts(log: DataFrame, seconds: int = BURST_SECONDS) -> DataFrame:
    """Per user with a click: all clicks, the most within any ``seconds``, and when these first began.

    A click delivered again (same session and second) counts once. A click robot's
    history is cut into stretches, so that no task has to sort all of it. The first
    seconds of a stretch are also put at the end of the one before, where bursts
    may run into them but not begin.
    """
    clicks = timed_events(log).where(is_click()).select("user_id", "sessionid", "event_at").distinct()
    moments = (clicks.groupBy("user_id", F.unix_seconds("event_at").alias("at")).agg(F.count("*").alias("clicks"))
               .withColumn("own", F.floor(F.col("at") / STRETCH_SECONDS)))
    reaching_back = F.floor((F.col("at") - seconds + 1) / STRETCH_SECONDS)
    placed = moments.withColumn("stretch", F.explode(F.sequence(reaching_back, "own")))
    ahead = Window.partitionBy("user_id", "stretch").orderBy("at").rangeBetween(0, seconds - 1)
    counted = placed.withColumn("burst", F.sum("clicks").over(ahead)).where(F.col("stretch") == F.col("own"))
    most = F.max(F.struct("burst", (-F.col("at")).alias("back"))).alias("most")
    return (counted.groupBy("user_id").agg(F.sum("clicks").alias("clicks"), most)
            .select("user_id", "clicks", F.col("most.burst").alias("most_clicks"),
                    F.timestamp_seconds(-F.col("most.back")).alias("burst_start")))


def user_retention(log: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many are active again so many days later."""
    days = timed_events(log).select("user_id", event_time(F.col("requestdate")).cast("date").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    returned = (days.withColumn("first_day", first)
                .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
                .agg(F.count("*").alias("returned")))
    # Everyone is active on the first day, and only there are these all of the day's new users.
    users = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(Window.partitionBy("first_day"))
    return (returned.withColumn("users", users)
            .select("first_day", "days_later", "users", "returned",
                    (F.col("returned") / F.col("users")).alias("retention")))
