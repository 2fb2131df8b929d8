"""Jobs on users' visits, clicks and reach, on device ids, and on what has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import identity as ID
from adlens.operators import activity as AC
from adlens.operators import audience as AU
from adlens.operators import identity_links as IL
from adlens.operators import log_profile as LP
from adlens.operators import paths as PA
from adlens.operators import profiles as PR
from adlens.operators.keyword_rules import keyword_rules as rules_between_keywords
from adlens.operators.log_quality import event_time
from adlens.operators.reach import ReachSummaries
from adlens.operators.reach_plan import channel_reach_plan as plan_of_channels
from adlens.plans.profiles import load_log, load_tag_sources
from adlens.session import fresh_path
from adlens.sinks.store import VersionedStore
from adlens.sinks.tables import write_new_parquet
from adlens.sources.log_view import read_log
from adlens.sources.tables import read_table, table_path


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.user_sessions(load_log(spark, tables_dir))


def click_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.click_impressions(load_log(spark, tables_dir))


def reach_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.reach_frequency(load_log(spark, tables_dir))


def channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PA.channel_attribution(load_log(spark, tables_dir))


def time_to_click_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PA.time_to_click_curve(load_log(spark, tables_dir))


def click_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AC.click_bursts(load_log(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AC.user_retention(load_log(spark, tables_dir))


def reach_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums up the log day by day, as a daily job would, and reads every span from the stored summaries."""
    log = load_log(spark, tables_dir)
    summaries = ReachSummaries(VersionedStore(spark, fresh_path(spark, "reach")))
    days = log.where(event_time(F.col("requestdate")).isNotNull()).select(F.substring("requestdate", 1, 10)).distinct()
    for day, in sorted(days.collect()):
        summaries.add_day(log, day)
    return summaries.spans()


def bid_landscape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.bid_landscape(load_log(spark, tables_dir))


def related_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.related_keywords(load_log(spark, tables_dir), read_table(spark, tables_dir, "stopwords"))


def keyword_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules_between_keywords(load_log(spark, tables_dir), read_table(spark, tables_dir, "stopwords"))


def channel_reach_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_of_channels(load_log(spark, tables_dir))


def lookalike_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = load_log(spark, tables_dir)
    return AU.lookalike_users(log, PR.user_tag_profiles(log, load_tag_sources(spark, tables_dir)))


def landing_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LP.landing_completeness(read_table(spark, tables_dir, "raw_log"))


def log_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LP.column_profile(load_log(spark, tables_dir))


def resolve_hashed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IL.resolve_hashed_ids(load_log(spark, tables_dir))


def erase_user_events_job(spark: SparkSession, log_path: str, requested: DataFrame, out_path: str) -> int:
    """Write the log without the people behind the requested ids; returns how many rows were erased."""
    split = IL.erase_identities(read_log(spark, log_path), requested)
    write_new_parquet(split.remaining, out_path)
    return split.counts.get["erased"]


def erase_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log after erasing everyone with an openudid that starts with 0, who stand for a request list."""
    ids = load_log(spark, tables_dir).select(F.explode(ID.device_ids()).alias("id")).distinct()
    out = fresh_path(spark, "remaining-log")
    erase_user_events_job(spark, table_path(tables_dir, "ad_log"), ids.where(F.col("id").startswith("OP:0")), out)
    return spark.read.parquet(out).select("sessionid", "requestdate", "appid", "imei", "mac", "idfa", "openudid",
                                          "androidid")
