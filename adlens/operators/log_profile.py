"""What has landed and what it holds: missing files and lines, and a profile of every column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.schema import AD_LOG_COLUMNS, AD_LOG_NAMES

_LANDED = r"^(collector-\d{3})/(\d{4}-\d{2}-\d{2})/ad-([01]\d|2[0-3])\.log\z"


def landing_completeness(raw: DataFrame) -> DataFrame:
    """Per collector and day: hourly files, hours without one, lines and missing line numbers.

    Days between a collector's first and last file count even when no file landed.
    """
    part = [F.regexp_extract("file_name", _LANDED, n) for n in (1, 2, 3)]
    files = (raw.where(F.col("file_name").rlike(_LANDED)).groupBy("file_name")
             .agg(F.count("*").alias("lines"), F.coalesce(F.max("line_no"), F.lit(0)).alias("last"),
                  F.count_distinct(F.when(F.col("line_no") >= 1, F.col("line_no"))).alias("numbers"))
             .select(part[0].alias("collector"), part[1].try_cast("date").alias("day"),
                     part[2].cast("int").alias("hour"), "lines",
                     F.greatest(F.col("last") - F.col("numbers"), F.lit(0)).alias("missing"))
             .where(F.col("day").isNotNull()))
    days = files.groupBy("collector", "day").agg(
        F.count("*").alias("files"), F.collect_set("hour").alias("hours"), F.sum("lines").alias("lines"),
        F.sum("missing").alias("missing_lines"))
    span = (files.groupBy("collector").agg(F.min("day").alias("first"), F.max("day").alias("last"))
            .select("collector", F.explode(F.sequence("first", "last")).alias("day")))
    hours = F.array_except(F.sequence(F.lit(0), F.lit(23)), F.coalesce("hours", F.array().cast("array<int>")))
    none = F.lit(0).cast("bigint")
    return (span.join(days, ["collector", "day"], "left")
            .select("collector", "day", F.coalesce("files", none).alias("files"), hours.alias("missing_hours"),
                    F.coalesce("lines", none).alias("lines"), F.coalesce("missing_lines", none).alias("missing_lines")))


def _value(name: str, kind: str) -> Column:
    """A column's value as text in which equal values are equal."""
    if kind == "double":
        return (F.col(name) + F.lit(0.0)).cast("string")      # -0.0 becomes 0.0
    return F.col(name).cast("string")


def column_profile(log: DataFrame) -> DataFrame:
    """Per ad-log column: nulls, defaults, distinct values and rows of the most common value.

    One scan feeds all columns. Values are counted within each task first, so a
    column with few values costs next to nothing in the shuffle.
    """
    kinds = dict(AD_LOG_COLUMNS)
    cells = F.array(*(F.struct(F.lit(n).alias("position"), _value(name, kinds[name]).alias("value"))
                      for n, name in enumerate(AD_LOG_NAMES)))
    values = log.select(F.inline(cells)).groupBy("position", "value").agg(F.count("*").alias("n"))
    defaults = F.array(*(F.lit({"string": "", "int": "0", "double": "0.0"}[kinds[name]]) for name in AD_LOG_NAMES))
    count = lambda test: F.sum(F.when(test, F.col("n")))
    # Summed up before the join with the names, which then moves one row for each column.
    summed = values.groupBy("position").agg(
        count(F.col("value").isNull()).alias("nulls"), count(F.col("value") == F.get(defaults, "position")).alias("defaults"),
        F.count("value").alias("distinct_values"), F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("most_common_rows"))
    position = F.col("id").cast("int")
    names = log.sparkSession.range(len(AD_LOG_NAMES)).select(
        position.alias("position"), F.get(F.array(*map(F.lit, AD_LOG_NAMES)), position).alias("column_name"))
    return (names.join(summed, "position", "left")
            .select("position", "column_name", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in
                                                 ("nulls", "defaults", "distinct_values", "most_common_rows"))))


# Reference SQL (DuckDB) over views raw_log and ad_log.
LANDING_COMPLETENESS_SQL = r"""
WITH r AS (SELECT *, string_split(file_name, '/') AS p FROM raw_log
           WHERE regexp_full_match(file_name, 'collector-\d{3}/\d{4}-\d\d-\d\d/ad-([01]\d|2[0-3])\.log')),
f AS (SELECT p[1] AS collector, p[2]::DATE AS day, substr(p[3], 4, 2)::INT AS hour, count(*) AS lines,
        max(line_no) - count(DISTINCT line_no) AS missing FROM r GROUP BY ALL),
d AS (SELECT collector, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM f GROUP BY collector)
SELECT collector, day, count(hour) AS files,
  list_filter(range(24), lambda h: NOT list_contains(coalesce(list(hour), []), h))::INT[] AS missing_hours,
  coalesce(sum(lines), 0)::BIGINT AS lines, coalesce(sum(missing), 0)::BIGINT AS missing_lines
FROM d LEFT JOIN f USING (collector, day) GROUP BY ALL
"""


def _profile_sql() -> str:
    default = {"string": "''", "int": "0", "double": "0"}
    return "\nUNION ALL ".join(
        f"""SELECT {n} AS position, '{name}' AS column_name, count(*) FILTER (WHERE v IS NULL) AS nulls,
  count(*) FILTER (WHERE v = {default[kind]}) AS defaults, count(DISTINCT v) AS distinct_values,
  coalesce((SELECT count(*) FROM ad_log WHERE "{name}" IS NOT NULL GROUP BY "{name}" ORDER BY 1 DESC LIMIT 1), 0)
FROM (SELECT "{name}" AS v FROM ad_log)""" for n, (name, kind) in enumerate(AD_LOG_COLUMNS))


COLUMN_PROFILE_SQL = _profile_sql()
