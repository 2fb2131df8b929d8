"""Checks on landed log lines: rejects, quarantine, late arrivals, repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.schema import AD_LOG_NAMES, N_FIELDS, position
from adlens.sources.raw_log import split_line

# Landed files are named collector-NNN/YYYY-MM-DD/ad-HH.log.


def quarantine(raw: DataFrame) -> DataFrame:
    """Rejected lines (fewer than 85 fields) with their field count and a reason."""
    n_fields = F.size(split_line(F.col("line")))
    reason = F.when(F.col("line") == "", F.lit("blank")).otherwise(F.lit("too_few_fields"))
    return (raw.select("file_name", "line_no", "line", n_fields.alias("n_fields"))
            .where(F.col("n_fields") < N_FIELDS)
            .select("file_name", "line_no", "line", "n_fields", reason.alias("reason")))


def rejects_by_file(raw: DataFrame) -> DataFrame:
    """Per landed file: lines, accepted, rejected, extra_fields and repeated lines.

    ``repeated`` counts rows whose text occurs again in the same file after its
    first occurrence. Equal lines are first counted together, by a digest that is
    shuffled in place of their text, so the second aggregate sees one row per
    distinct line.
    """
    n_fields = F.size(split_line(F.col("line")))
    per_line = (raw.select("file_name", F.sha2("line", 256).alias("digest"), n_fields.alias("n_fields"))
                .groupBy("file_name", "digest", "n_fields").agg(F.count(F.lit(1)).alias("copies")))
    copies = F.col("copies")
    return per_line.groupBy("file_name").agg(
        F.sum(copies).alias("lines"),
        F.sum(F.when(F.col("n_fields") >= N_FIELDS, copies).otherwise(0)).alias("accepted"),
        F.sum(F.when(F.col("n_fields") < N_FIELDS, copies).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("n_fields") > N_FIELDS, copies).otherwise(0)).alias("extra_fields"),
        F.sum(copies - 1).alias("repeated"),
    )


# Second 60 isn't in this format, though Spark would take it for the next minute.
_EVENT_PARTS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def _part(text, pattern: str, i: int):
    return F.regexp_extract(text, pattern, i).cast("int")


def file_hour_start(file_name):
    """Start of the hour a landed file covers, from its name (zone-free, UTC wall clock)."""
    day = r"(\d{4})-(\d{2})-(\d{2})/ad-(\d{2})\.log$"
    return F.when(file_name.rlike(day), F.try_make_timestamp_ntz(
        _part(file_name, day, 1), _part(file_name, day, 2), _part(file_name, day, 3),
        _part(file_name, day, 4), F.lit(0), F.lit(0)))


def event_time(text):
    """``yyyy-MM-dd HH:mm:ss`` text as a zone-free timestamp, NULL when malformed.

    Built from the text's own fields, so the session time zone plays no part.
    """
    return F.when(text.rlike(_EVENT_PARTS), F.try_make_timestamp_ntz(
        *[_part(text, _EVENT_PARTS, i) for i in range(1, 7)]))


def event_instant(text):
    """``yyyy-MM-dd HH:mm:ss`` text, UTC, as an instant (``timestamp``); NULL when malformed."""
    return F.when(text.rlike(_EVENT_PARTS), F.try_make_timestamp(
        *[_part(text, _EVENT_PARTS, i) for i in range(1, 7)], F.lit("UTC")))


def event_hour_utc(text):
    """The UTC hour an event time falls in, as an instant (``timestamp``); NULL when malformed.

    Spark computes ``text`` again for each use in a filter, a line's split included, so it is used twice only.
    """
    hour = F.concat(F.left(text, F.lit(13)), F.lit(":00:00Z")).try_cast("timestamp")
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d\z"), hour)


def late_lines_by_file(raw: DataFrame) -> DataFrame:
    """Per landed file: checked lines, late lines and the largest lateness in seconds.

    A line is checked when it has at least 85 fields and its event time (field
    11) is well formed; it is late when that time is before the file's hour.
    """
    fields = split_line(F.col("line"))
    rows = raw.select(
        "file_name",
        F.size(fields).alias("n_fields"),
        event_time(F.get(fields, position("requestdate"))).alias("ts"),
        file_hour_start(F.col("file_name")).alias("hour_start"),
    )
    checked = (F.col("n_fields") >= N_FIELDS) & F.col("ts").isNotNull()
    late_by = F.when(checked & (F.col("ts") < F.col("hour_start")),
                     F.timestamp_diff("SECOND", F.col("ts"), F.col("hour_start")))
    return rows.groupBy("file_name").agg(
        F.count_if(checked).alias("checked"),
        F.count(late_by).alias("late"),
        F.coalesce(F.max(late_by), F.lit(0)).cast("bigint").alias("max_late_seconds"),
    )


def dedup_rows(log: DataFrame) -> DataFrame:
    """Each distinct ad-log row once; NULL equals NULL and NaN equals NaN.

    Copies collapse in the partial aggregate of each task before the shuffle,
    so a row delivered many times costs no more than once downstream.
    """
    return log.select(*AD_LOG_NAMES).dropDuplicates()


# Reference SQL (DuckDB) over a view named raw_log.
REJECTS_BY_FILE_SQL = """
WITH l AS (
  SELECT file_name, line, len(string_split(line, ',')) AS nf FROM raw_log
)
SELECT file_name,
  CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE nf >= 85) AS BIGINT) AS accepted,
  CAST(count(*) FILTER (WHERE nf < 85) AS BIGINT) AS rejected,
  CAST(count(*) FILTER (WHERE nf > 85) AS BIGINT) AS extra_fields,
  CAST(count(*) - count(DISTINCT line) AS BIGINT) AS repeated
FROM l GROUP BY file_name
"""

QUARANTINE_SQL = """
SELECT file_name, line_no, line, CAST(len(string_split(line, ',')) AS INT) AS n_fields,
  CASE WHEN line = '' THEN 'blank' ELSE 'too_few_fields' END AS reason
FROM raw_log WHERE len(string_split(line, ',')) < 85
"""

LATE_LINES_BY_FILE_SQL = r"""
WITH l AS (
  SELECT file_name,
    len(string_split(line, ',')) AS nf,
    CASE WHEN regexp_full_match(string_split(line, ',')[12], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(string_split(line, ',')[12], '%Y-%m-%d %H:%M:%S') END AS ts,
    strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})/ad-(\d{2})\.log$', 1) || ' ' ||
             regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})/ad-(\d{2})\.log$', 2), '%Y-%m-%d %H') AS hs
  FROM raw_log
)
SELECT file_name,
  CAST(count(*) FILTER (WHERE nf >= 85 AND ts IS NOT NULL) AS BIGINT) AS checked,
  CAST(count(*) FILTER (WHERE nf >= 85 AND ts IS NOT NULL AND ts < hs) AS BIGINT) AS late,
  CAST(coalesce(max(CASE WHEN nf >= 85 AND ts IS NOT NULL AND ts < hs
                    THEN epoch(hs) - epoch(ts) END), 0) AS BIGINT) AS max_late_seconds
FROM l GROUP BY file_name
"""

DEDUP_AD_LOG_SQL = """
SELECT sessionid, requestdate, requestmode, appid, appname, provincename, cityname,
       winprice, imei, keywords
FROM (SELECT DISTINCT * FROM ad_log)
"""
