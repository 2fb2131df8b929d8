"""Which interest keyword tends to come with a combination of others."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.profiles import tag_keywords
from adlens.sinks.tables import stored

LEAST_EVENTS = 5
ONE_IN = 10_000           # a combination is frequent from this share of all events on


def keyword_rules(log: DataFrame, stopwords: DataFrame, least_events: int = LEAST_EVENTS,
                  one_in: int = ONE_IN) -> DataFrame:
    """``given, implied, events, confidence, lift`` for every frequent set of three or more keywords.

    Each keyword of a set is once the implied one and the others are given.
    ``events`` carry the whole set, ``confidence`` is their share of those that carry
    the given ones, and ``lift`` sets it against the implied keyword's share of all
    events. Sets have no greatest size, and weak rules stay: the reader decides.
    """
    total = log.count()
    carried = stored(tag_keywords(log, stopwords).where(F.size("tags") > 0).select("tags"), "event-keywords")
    # The share of these events that gives the wanted number, half an event below it to be safe from rounding.
    needed = max(least_events, -(-total // one_in))
    share = min(1.0, (needed - 0.5) / max(carried.count(), 1))
    found = FPGrowth(itemsCol="tags", minSupport=share, minConfidence=1.0).fit(carried).freqItemsets
    sets = stored(found.where(F.col("freq") >= needed).select(F.array_sort("items").alias("items"), "freq"), "keyword-sets")
    # Every part of a frequent set is frequent, so both joins find theirs.
    rules = (sets.where(F.size("items") >= 3).select("items", F.col("freq").alias("events"), F.explode("items").alias("implied"))
             .withColumn("given", F.array_remove("items", F.col("implied"))))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("implied"), F.col("freq").alias("with_implied"))
    confidence = F.col("events") / F.col("with_given")
    return (rules.join(sets.select(F.col("items").alias("given"), F.col("freq").alias("with_given")), "given")
            .join(single, "implied")
            .select("given", "implied", "events", confidence.alias("confidence"),
                    (confidence / (F.col("with_implied") / F.lit(total))).alias("lift")))
