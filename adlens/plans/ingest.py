"""Ingestion jobs: landed text lines to the typed Parquet log, and checks on them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import log_quality as Q
from adlens.schema import LONGITUDE_ALT_NAME
from adlens.session import fresh_path
from adlens.sinks.tables import write_new_parquet
from adlens.sources import raw_log as RL
from adlens.sources.log_view import read_log, register_log_view
from adlens.sources.tables import read_table, table_path

INGEST_RETURNED = ["sessionid", "adplatformproviderid", "requestmode", "appid", "appname",
                   "iseffective", "processnode", "winprice", "title", "keywords", "mediatype"]
LOG_VIEW_RETURNED = ["sessionid", "requestdate", "appid", "long", "lat", "provincename",
                     "cityname", "winprice"]


def read_raw_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed lines as ``file_name, line_no, line``.

    ``parquet`` reads a table of lines with those columns; ``text`` reads the
    landed text files themselves (line numbers are then unknown and NULL).
    """
    if fmt == "parquet":
        return spark.read.parquet(path).select("file_name", "line_no", "line")
    if fmt == "text":
        return RL.read_landed_text(spark, path).select(
            "file_name", F.lit(None).cast("bigint").alias("line_no"), "line")
    raise ValueError(f"unknown input format {fmt!r}")


def convert_log(raw: DataFrame, out_path: str, longitude_name: str = "long") -> None:
    """Type every kept line and write the 85-column table; fail if it exists."""
    typed = RL.ingest_typed(raw, longitude_name=longitude_name, keep=())
    write_new_parquet(typed, out_path)


def log_to_parquet_job(spark: SparkSession, in_path: str, out_path: str,
                       fmt: str = "parquet", longitude_name: str = "long") -> DataFrame:
    """Text log to the typed Parquet table at ``out_path``; returns the written table."""
    convert_log(read_raw_lines(spark, in_path, fmt), out_path, longitude_name)
    return spark.read.parquet(out_path)


@dataclass
class QuarantineResult:
    typed_path: str
    quarantine_path: str


def ingest_with_quarantine_job(spark: SparkSession, raw: DataFrame, typed_path: str,
                               quarantine_path: str) -> QuarantineResult:
    """Accepted lines to the typed table, every rejected line to a quarantine table.

    The two outputs split the input exactly: a line has either at least 85
    fields (typed) or fewer (quarantined).
    """
    convert_log(raw, typed_path)
    write_new_parquet(Q.quarantine(raw), quarantine_path)
    return QuarantineResult(typed_path, quarantine_path)


# Jobs over a table folder.

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_log")


def log_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_path(spark, "ad_log")
    written = log_to_parquet_job(spark, table_path(tables_dir, "raw_log"), out)
    return written.select(*INGEST_RETURNED)


def log_to_parquet_longitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_path(spark, "ad_log_longitude")
    written = log_to_parquet_job(spark, table_path(tables_dir, "raw_log"), out,
                                 longitude_name=LONGITUDE_ALT_NAME)
    cols = list(INGEST_RETURNED)
    cols.insert(cols.index("iseffective"), LONGITUDE_ALT_NAME)
    return written.select(*cols)


def scan_raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RL.scan_raw_log(_raw(spark, tables_dir))


def ingest_typed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = RL.ingest_typed(_raw(spark, tables_dir))
    return typed.select("file_name", "line_no", *INGEST_RETURNED)


def ingest_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = ingest_with_quarantine_job(
        spark, _raw(spark, tables_dir),
        fresh_path(spark, "ad_log"), fresh_path(spark, "quarantine"))
    return spark.read.parquet(result.quarantine_path)


def raw_log_rejects_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.rejects_by_file(_raw(spark, tables_dir))


def late_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_lines_by_file(_raw(spark, tables_dir))


def scan_log_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_log_view(spark, table_path(tables_dir, "ad_log"), "ad_log")
    return spark.sql(f"SELECT {', '.join(LOG_VIEW_RETURNED)} FROM ad_log")


def dedup_ad_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_log(spark, table_path(tables_dir, "ad_log"))
    return Q.dedup_rows(log).select(
        "sessionid", "requestdate", "requestmode", "appid", "appname", "provincename",
        "cityname", "winprice", "imei", "keywords")
