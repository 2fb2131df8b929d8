"""The stored typed log, in either layout, under the standard column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import AD_LOG_NAMES, LONGITUDE_ALT_NAME

DEFAULT_VIEW = "ad_log"


def standardize_log(log: DataFrame) -> DataFrame:
    """Name position 22 ``long`` whichever layout the table was written in."""
    if LONGITUDE_ALT_NAME in log.columns and "long" not in log.columns:
        log = log.withColumnRenamed(LONGITUDE_ALT_NAME, "long")
    missing = [c for c in AD_LOG_NAMES if c not in log.columns]
    if missing:
        raise ValueError(f"not an ad log: missing columns {missing[:5]}")
    return log


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored typed log (either layout) with the standard names."""
    return standardize_log(spark.read.parquet(path))


def register_log_view(spark: SparkSession, path: str, view: str = DEFAULT_VIEW) -> DataFrame:
    """Read a stored typed log and register it as a temporary view for SQL."""
    log = read_log(spark, path)
    log.createOrReplaceTempView(view)
    return spark.table(view)


# Reference SQL (DuckDB) over a view named ad_log.
SCAN_LOG_VIEW_SQL = """
SELECT sessionid, requestdate, appid, long, lat, provincename, cityname, winprice FROM ad_log
"""
