"""Distinct-user, sketch, keyword-ranking and identity-stitching jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import estimates as ES
from adlens.operators import identity_graph as IG
from adlens.operators import profiles as PR
from adlens.plans.profiles import load_log, load_tag_sources
from adlens.sources.tables import read_table


def distinct_users_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ES.distinct_users_by_region(load_log(spark, tables_dir))


def approx_distinct_users_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ES.approx_distinct_users_by_region(load_log(spark, tables_dir))


def approx_distinct_devices_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ES.approx_distinct_devices_total(load_log(spark, tables_dir))


def approx_winprice_quantiles_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ES.approx_winprice_quantiles_by_app(load_log(spark, tables_dir))


def approx_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ES.top_keywords(load_log(spark, tables_dir), read_table(spark, tables_dir, "stopwords"))


def top_keywords_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ES.top_keywords_by_province(load_log(spark, tables_dir),
                                       read_table(spark, tables_dir, "stopwords"))


def device_identity_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IG.device_identity_graph(load_log(spark, tables_dir))


def stitched_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = load_log(spark, tables_dir)
    profiles = PR.user_tag_profiles(log, load_tag_sources(spark, tables_dir))
    return IG.stitched_profiles(profiles, IG.device_identity_graph(log))


def win_rate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from adlens.operators.models import win_rate_model as fit_and_score
    return fit_and_score(load_log(spark, tables_dir))


def user_interest_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from adlens.operators.models import interest_clusters
    log = load_log(spark, tables_dir)
    profiles = PR.user_tag_profiles(log, load_tag_sources(spark, tables_dir))
    return interest_clusters(profiles).select("user_id", "segment")


def device_event_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ES.device_event_share(load_log(spark, tables_dir))
