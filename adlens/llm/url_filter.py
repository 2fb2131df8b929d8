"""URL filtering against block lists as they stood when a page was fetched.

List entries are dated: one adds a domain or a path to a category, another takes
it off again. Each addition becomes a validity interval that ends with the
entry's next event. A capture is looked up under its host, the domains above it
and the paths above its own, and matches the intervals that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
_PATH = r"(?i)^[a-z][a-z0-9+.-]*://[^/?#]*(/[^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern, category, valid_from, valid_to`` from ``pattern, category, action, at``.

    ``action`` is `add` or `remove`; ``valid_to`` is exclusive and null while an
    entry stands. Of events at the same time `remove` counts last. Rows without a
    pattern or a time are left out. Patterns ignore case and a slash at the end.
    """
    events = (entries.where(F.col("pattern").isNotNull() & F.col("at").isNotNull())
              .select(F.rtrim(F.lower("pattern"), F.lit("/")).alias("pattern"), "category", "action", "at")
              .distinct())
    following = Window.partitionBy("pattern", "category").orderBy("at", "action")
    return (events.withColumn("valid_to", F.lead("at").over(following))
            .where((F.col("action") == "add") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("at"))))
            .select("pattern", "category", F.col("at").alias("valid_from"), "valid_to"))


def lookup_patterns(url: Column) -> Column:
    """The patterns that would block a URL: its host's domains, and the host with each path above the page.

    `https://a.b.com/x/y?z` gives a.b.com, b.com, com, a.b.com/x and a.b.com/x/y.
    """
    host = F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    steps = F.filter(F.split(F.lower(F.regexp_extract(url, _PATH, 1)), "/"), lambda step: step != "")
    paths = F.transform(F.filter(F.sequence(F.lit(0), F.size(steps)), lambda n: n > 0),
                        lambda n: F.concat_ws("/", host, F.slice(steps, F.lit(1), n)))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def filter_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url",
                    fetched_at: str = "fetched_at") -> DataFrame:
    """``key, url, fetched_at, blocked, categories`` for every capture.

    A capture without a host or a fetch time is never blocked; equal captures each
    keep their row. ``categories`` are those of the lists that blocked it, in order.
    """
    rows = captures.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(fetched_at).alias("fetched_at"))
    page = F.struct("url", "fetched_at")
    # Pages are looked up once for each URL and time, however often they were captured.
    looked_up = (rows.where(F.col("url").isNotNull() & F.col("fetched_at").isNotNull()).select("url", "fetched_at")
                 .distinct().select(page.alias("page"), "fetched_at", F.explode(lookup_patterns(F.col("url")))
                                    .alias("pattern")))
    active = ((F.col("fetched_at") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    matched = (looked_up.join(validity_intervals(entries), "pattern").where(active)
               .groupBy("page").agg(F.array_sort(F.collect_set("category")).alias("categories")))
    none = F.array().cast("array<string>")
    return (rows.withColumn("page", page).join(matched, "page", "left")
            .select(F.col("key").alias(key), F.col("url").alias(url), F.col("fetched_at").alias(fetched_at),
                    F.col("categories").isNotNull().alias("blocked"),
                    F.coalesce("categories", none).alias("categories")))
