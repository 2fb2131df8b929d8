"""The app dictionary file: ``appid:appname`` lines.

A line with at least one colon gives appid = the text before the first colon
and name = the text after it up to the next colon (or the end of the line),
with no trimming. Lines without a colon are skipped and reported. For an appid
listed on several lines, the last line wins. Update files have the same form
and arrive in numbered batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class ParsedDictionary:
    entries: DataFrame   # appid, appname: one row per appid
    skipped: DataFrame   # the lines without a colon, with their position


def _pieces(line: Column) -> Column:
    return F.split(line, ":", -1)


def parse_dictionary(lines: DataFrame, order: str = "line_no",
                     group: list[str] | None = None) -> ParsedDictionary:
    """Parse dictionary lines; within each ``group`` the greatest ``order`` wins."""
    group = group or []
    has_colon = F.instr(F.col("line"), ":") > 0
    pieces = _pieces(F.col("line"))
    parsed = lines.where(has_colon).select(
        *group, F.col(order).alias("_order"),
        F.get(pieces, 0).alias("appid"), F.get(pieces, 1).alias("appname"))
    entries = (parsed.groupBy(*group, "appid")
               .agg(F.max_by("appname", "_order").alias("appname")))
    skipped = lines.where(~has_colon)
    return ParsedDictionary(entries, skipped)


def read_dictionary_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Dictionary lines with a ``line_no`` that orders them.

    ``parquet`` reads a table of ``line_no, line``. ``text`` reads plain files;
    the order is then (file, split start, position in split), all taken at
    the scan.
    """
    if fmt == "parquet":
        return spark.read.parquet(path).select("line_no", "line")
    if fmt == "text":
        data = spark.read.option("recursiveFileLookup", "true").text(path)
        order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                         F.monotonically_increasing_id())
        return data.select(order.alias("line_no"), F.col("value").alias("line"))
    raise ValueError(f"unknown input format {fmt!r}")


# Reference SQL (DuckDB) for the parsed dictionary over a view named app_dict.
APP_DICT_SQL = """
SELECT split_part(line, ':', 1) AS appid, arg_max(split_part(line, ':', 2), line_no) AS appname
FROM app_dict WHERE strpos(line, ':') > 0 GROUP BY split_part(line, ':', 1)
"""

# The store after every update batch, in batch order, over app_dict_updates.
UPDATED_STORE_SQL = """
WITH
 base AS (
  SELECT split_part(line, ':', 1) AS appid, arg_max(split_part(line, ':', 2), line_no) AS appname
  FROM app_dict WHERE strpos(line, ':') > 0 GROUP BY 1),
 upd AS (
  SELECT batch_no, split_part(line, ':', 1) AS appid,
         arg_max(split_part(line, ':', 2), line_no) AS appname
  FROM app_dict_updates WHERE strpos(line, ':') > 0 GROUP BY 1, 2),
 latest AS (SELECT appid, arg_max(appname, batch_no) AS appname FROM upd GROUP BY appid)
SELECT appid, appname FROM latest
UNION ALL
SELECT appid, appname FROM base WHERE appid NOT IN (SELECT appid FROM latest)
"""
