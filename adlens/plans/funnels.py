"""Funnel report jobs over the stored ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import funnel as FN
from adlens.sources.geo import districts_from_replies
from adlens.sources.log_view import read_log
from adlens.sources.tables import read_table, table_path


def load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, "ad_log"))


def region_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FN.region_funnel(load_log(spark, tables_dir), rules="independent")


def region_funnel_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FN.region_funnel(load_log(spark, tables_dir), rules="first_match")


def region_funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FN.region_funnel_by_day(load_log(spark, tables_dir))


def region_funnel_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FN.region_funnel_rollup(load_log(spark, tables_dir))


def funnel_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FN.funnel_by_channel(load_log(spark, tables_dir))


def classify_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FN.classify_requests(load_log(spark, tables_dir))


def classify_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FN.classify_bids(load_log(spark, tables_dir))


def classify_ad_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FN.classify_ad_delivery(load_log(spark, tables_dir))


def classify_media_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FN.classify_media_delivery(load_log(spark, tables_dir))


def event_spend_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FN.event_spend_cost(load_log(spark, tables_dir))


def funnel_by_hour_and_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FN.funnel_by_hour_and_slot(load_log(spark, tables_dir))


def dedup_region_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region funnel after removing repeated rows, to size what double delivery adds."""
    from adlens.operators.log_quality import dedup_rows
    return FN.region_funnel(dedup_rows(load_log(spark, tables_dir)))


def late_event_funnel_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel of late-landing lines by landing day and event day, from the text log."""
    from adlens.sources.raw_log import ingest_typed
    from adlens.sources.tables import read_table
    typed = ingest_typed(read_table(spark, tables_dir, "raw_log"), keep=("file_name",))
    return FN.late_event_funnel_shift(typed)


def district_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    districts = districts_from_replies(read_table(spark, tables_dir, "geo_replies"))
    return FN.district_funnel(load_log(spark, tables_dir), districts)
