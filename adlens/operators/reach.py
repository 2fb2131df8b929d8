"""How many people channels reached over any span of days, from one small summary for each channel and day.

A summary is a sketch of the users who saw one of the channel's ads that day. Sketches
merge without counting anyone twice, so a span's reach needs no log. The standard
error is about 1.6%; up to some hundred users a sketch is all but exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.audience import _SEEN, _TIMED, is_impression, timed_events
from adlens.operators.estimates import GROUP_LG_K
from adlens.sinks.store import VersionedStore


def daily_reach(log: DataFrame, lg_k: int = GROUP_LG_K) -> DataFrame:
    """``channel, day, users``: a sketch of the users whom each channel showed an ad on each day (UTC)."""
    seen = timed_events(log).where(is_impression())
    return (seen.groupBy(F.col("adplatformproviderid").alias("channel"), F.substring("requestdate", 1, 10).cast("date").alias("day"))
            .agg(F.hll_sketch_agg("user_id", lg_k).alias("users")))


class ReachSummaries:
    """Stored summaries by day. Adding a day reads that day of the log only; adding it again replaces it."""

    def __init__(self, store: VersionedStore):
        self.store = store

    def add_day(self, log: DataFrame, day: str) -> None:
        """Sum up one day (``yyyy-MM-dd``) of the log."""
        self.store.write(daily_reach(log.where(F.col("requestdate").startswith(day))), part=day)

    def spans(self) -> DataFrame | None:
        """``adplatformproviderid, first_day, last_day, users_estimate`` for each pair of a channel's days.

        From each first day on, the summaries are merged one after another, so a span
        costs one merge more than the one that ends a day earlier.
        """
        days = self.store.at()
        if days is None:
            return None
        later = days.select(F.col("channel").alias("same"), F.col("day").alias("last_day"), "users")
        pairs = (days.select("channel", F.col("day").alias("first_day"))
                 .join(later, F.col("channel").eqNullSafe(F.col("same")) & (F.col("first_day") <= F.col("last_day"))))
        so_far = (Window.partitionBy("channel", "first_day").orderBy("last_day")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        merged = F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far)).cast("double")
        return pairs.select(F.col("channel").alias("adplatformproviderid"), "first_day", "last_day",
                            merged.alias("users_estimate"))


# Reference SQL (DuckDB) over ad_log: the exact numbers.
EXACT_REACH_BY_PERIOD_SQL = f"""
WITH s AS (SELECT DISTINCT adplatformproviderid AS channel, event_at::DATE AS day, user_id
  FROM ({_TIMED}) WHERE event_at IS NOT NULL AND {_SEEN}),
d AS (SELECT DISTINCT channel, day FROM s)
SELECT a.channel, a.day AS first_day, b.day AS last_day, count(DISTINCT s.user_id) AS users
FROM d a JOIN d b ON a.channel IS NOT DISTINCT FROM b.channel AND a.day <= b.day
JOIN s ON s.channel IS NOT DISTINCT FROM a.channel AND s.day BETWEEN a.day AND b.day GROUP BY ALL
"""
