"""Region traffic jobs: counts, numbering, sorted and partitioned outputs."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import regions as RG
from adlens.operators.funnel import region_funnel as funnel_by_region
from adlens.session import fresh_path
from adlens.sinks import files, jdbc
from adlens.sources.log_view import read_log
from adlens.sources.tables import read_table, table_path


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, "ad_log"))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_log")


def region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RG.region_counts(_log(spark, tables_dir))


def region_counts_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RG.region_counts_raw(_raw(spark, tables_dir))


def province_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RG.province_count(_raw(spark, tables_dir))


def sort_region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RG.sort_region_counts(RG.region_counts_raw(_raw(spark, tables_dir)))


def number_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RG.number_cities(_log(spark, tables_dir))


def city_numbering_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RG.city_numbering_preview(RG.number_cities(_log(spark, tables_dir)))


# Jobs with outputs.

def region_counts_to_json_job(spark: SparkSession, log_path: str, out_path: str) -> DataFrame:
    """Region counts as JSON lines under provincename=…/cityname=… folders.

    Returns the rows read back from the written folders.
    """
    counts = RG.region_counts(read_log(spark, log_path))
    files.write_json_partitioned(counts, out_path, RG.REGION_KEYS)
    return files.read_json_partitioned(spark, out_path, RG.REGION_KEYS, "pcCnt bigint")


def region_counts_to_jdbc_job(spark: SparkSession, log_path: str,
                              target: jdbc.JdbcTarget) -> DataFrame:
    """Append region counts to a database table; returns the appended rows."""
    counts = RG.region_counts(read_log(spark, log_path))
    jdbc.append_table(counts, target)
    return counts


def region_funnel_to_jdbc_job(spark: SparkSession, log_path: str,
                              target: jdbc.JdbcTarget) -> DataFrame:
    """Replace a database table with the region funnel; returns the written rows."""
    report = funnel_by_region(read_log(spark, log_path))
    jdbc.replace_table(report, target)
    return jdbc.read_table(spark, target)


@dataclass
class ProvinceTextResult:
    lines: DataFrame
    provinces: int


def region_counts_to_text_job(spark: SparkSession, raw: DataFrame, out_path: str) -> ProvinceTextResult:
    """Region counts from text lines as one sorted text folder per province.

    Also counts the distinct provinces (one number, computed by Spark).
    """
    lines = RG.province_text_lines(RG.region_counts_raw(raw))
    files.write_text_by_key(lines, out_path, "province", "line", ["pos"])
    # Counted from the small written output, not by scanning the log again.
    written = files.read_text_by_key(spark, out_path, "province")
    n = written.agg(F.count_distinct("province")).first()[0]
    return ProvinceTextResult(lines, int(n))


def _derby_target(spark: SparkSession, table: str) -> jdbc.JdbcTarget:
    """An embedded database in the work folder (in-process, no server)."""
    db = urlsplit(fresh_path(spark, "derby")).path
    return jdbc.JdbcTarget(f"jdbc:derby:{db};create=true", table,
                           {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def region_counts_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_counts_to_json_job(spark, table_path(tables_dir, "ad_log"),
                                     fresh_path(spark, "region_counts_json"))


def region_counts_to_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = _derby_target(spark, "REGION_COUNTS")
    region_counts_to_jdbc_job(spark, table_path(tables_dir, "ad_log"), target)
    return jdbc.read_table(spark, target)


def region_funnel_to_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = _derby_target(spark, "REGION_FUNNEL")
    return region_funnel_to_jdbc_job(spark, table_path(tables_dir, "ad_log"), target)


def region_counts_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = region_counts_to_text_job(spark, _raw(spark, tables_dir),
                                       fresh_path(spark, "region_counts_text"))
    return result.lines
