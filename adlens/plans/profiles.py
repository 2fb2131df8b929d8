"""Identity, location and tag-profile jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import identity as ID
from adlens.operators import geo as GO
from adlens.operators import profiles as PR
from adlens.operators.nearest import nearest_districts
from adlens.session import checkpoint_root, fresh_path
from adlens.sinks import files
from adlens.sinks.store import VersionedStore
from adlens.sources.app_dict import parse_dictionary, read_dictionary_lines
from adlens.sources.geo import districts_from_replies
from adlens.sources.log_view import read_log
from adlens.sources.stopwords import read_stopwords
from adlens.sources.tables import read_table, table_path


def load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, "ad_log"))


def load_tag_sources(spark: SparkSession, tables_dir: str,
                     custom_rules: list[Column] | None = None) -> PR.TagSources:
    """Dictionary, stop words and districts of a table folder."""
    dictionary = parse_dictionary(
        read_dictionary_lines(spark, table_path(tables_dir, "app_dict"))).entries
    return PR.TagSources(
        dictionary=dictionary,
        stopwords=read_table(spark, tables_dir, "stopwords"),
        districts=districts_from_replies(read_table(spark, tables_dir, "geo_replies")),
        custom_rules=list(custom_rules or []),
    )


# Identity.

def filter_has_device_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_log(spark, tables_dir).where(ID.has_device_id()).select(
        "sessionid", "requestdate", "client", "imei", "mac", "idfa", "openudid", "androidid")


def device_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_log(spark, tables_dir).select("sessionid", ID.device_ids().alias("ids"))


def primary_user_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.identified_events(load_log(spark, tables_dir)).select("sessionid", "user_id")


# Locations.

def geo_districts_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return districts_from_replies(read_table(spark, tables_dir, "geo_replies"))


def geo_unresolved_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GO.unresolved_locations(load_log(spark, tables_dir),
                                   read_table(spark, tables_dir, "geo_replies"))


def nearest_known_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest place with a known district for every location without a reply."""
    return nearest_districts(geo_unresolved_locations(spark, tables_dir),
                             districts_from_replies(read_table(spark, tables_dir, "geo_replies")))


def join_business_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    districts = districts_from_replies(read_table(spark, tables_dir, "geo_replies"))
    joined = GO.attach_district(load_log(spark, tables_dir), districts, "_district")
    return joined.select("sessionid", "lat", "long", F.col("_district").alias("district"))


# Tags.

def load_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.stop_list(read_table(spark, tables_dir, "stopwords"))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.remove_stopwords(load_log(spark, tables_dir), read_table(spark, tables_dir, "stopwords"))


def tag_ad_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.tag_ad_slot(load_log(spark, tables_dir))


def tag_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.tag_app(load_log(spark, tables_dir), load_tag_sources(spark, tables_dir).dictionary)


def tag_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.tag_channel(load_log(spark, tables_dir))


def tag_device_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.tag_device_os(load_log(spark, tables_dir))


def tag_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.tag_network(load_log(spark, tables_dir))


def tag_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.tag_carrier(load_log(spark, tables_dir))


def tag_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.tag_keywords(load_log(spark, tables_dir), read_table(spark, tables_dir, "stopwords"))


def tag_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.tag_region(load_log(spark, tables_dir))


def tag_business_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.tag_business_district(load_log(spark, tables_dir),
                                    load_tag_sources(spark, tables_dir).districts)


def tag_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.tag_events(load_log(spark, tables_dir), load_tag_sources(spark, tables_dir))


# Profiles.

def user_tag_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.user_tag_profiles(load_log(spark, tables_dir), load_tag_sources(spark, tables_dir))


def user_profiles_nested_job(spark: SparkSession, log: DataFrame, src: PR.TagSources,
                             out_path: str) -> DataFrame:
    """Write nested profiles (one row per user, tag -> weight map) as a table."""
    nested = PR.nested_profiles(log, src)
    nested.write.mode("errorifexists").parquet(out_path)
    return log.sparkSession.read.parquet(out_path)


def user_profiles_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_profiles_nested_job(spark, load_log(spark, tables_dir),
                                    load_tag_sources(spark, tables_dir),
                                    fresh_path(spark, "profiles_nested"))


def user_profiles_to_text_job(spark: SparkSession, log_path: str, dict_path: str,
                              stopwords_path: str, replies_path: str, out_path: str,
                              side_format: str = "parquet") -> DataFrame:
    """The profile job end to end: one text line per user under ``out_path``.

    ``side_format`` says whether the dictionary and the stop words are tables or plain text files.
    """
    src = PR.TagSources(
        dictionary=parse_dictionary(read_dictionary_lines(spark, dict_path, side_format)).entries,
        stopwords=read_stopwords(spark, stopwords_path, side_format),
        districts=districts_from_replies(spark.read.parquet(replies_path)),
    )
    checkpoint_root(spark)
    lines = PR.profile_lines(PR.user_tag_profiles(read_log(spark, log_path), PR.materialized(src))).checkpoint()
    files.write_text_lines(lines, out_path, "line")
    return lines


def user_profiles_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_profiles_to_text_job(
        spark, table_path(tables_dir, "ad_log"), table_path(tables_dir, "app_dict"),
        table_path(tables_dir, "stopwords"), table_path(tables_dir, "geo_replies"),
        fresh_path(spark, "profiles_text"))


def weekend_rule() -> Column:
    """An example of a caller-written rule: ``WEEKEND`` for events on Sat/Sun."""
    day = F.try_to_timestamp(F.substring("requestdate", 1, 10), F.lit("yyyy-MM-dd"))
    return F.array_compact(F.array(F.when(F.dayofweek(day).isin(1, 7), F.lit("WEEKEND"))))


def hour_band_rule() -> Column:
    """An example of a caller-written rule: ``H<band>`` for the part of day."""
    hour = F.substring("requestdate", 12, 2).try_cast("int")
    band = (F.when(hour < 6, "NIGHT").when(hour < 12, "MORNING")
            .when(hour < 18, "AFTERNOON").when(hour.isNotNull(), "EVENING"))
    return F.array_compact(F.array(F.concat(F.lit("H"), band)))


def profiles_with_custom_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = load_tag_sources(spark, tables_dir, custom_rules=[weekend_rule(), hour_band_rule()])
    return PR.user_tag_profiles(load_log(spark, tables_dir), src)


# Daily merge into a stored profile table.

OTHER_DAYS = "other"


def event_day() -> Column:
    """The event's day, the first ten characters of ``requestdate`` when they are a date.

    Null and other texts make up one more day, so the number of days stays short
    whatever text shifted lines put there.
    """
    text = F.substring("requestdate", 1, 10)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text).otherwise(F.lit(OTHER_DAYS))


def merge_day_profiles(spark: SparkSession, log: DataFrame, src: PR.TagSources,
                       store_root: str, day: str) -> int:
    """Put a day's tag weights into the stored profiles; returns the store's new version.

    They replace what the store had for that day, so merging a day again neither
    counts it twice nor misses events that came in late. The day's events are
    selected with a prefix test that reaches the Parquet scan as a pushed filter.
    """
    todays = log.where(event_day() == F.lit(day))
    if day != OTHER_DAYS:
        todays = todays.where(F.col("requestdate").startswith(day))
    return VersionedStore(spark, store_root).write(PR.user_tag_profiles(todays, src), part=day)


def stored_profiles(spark: SparkSession, store_root: str, version: int | None = None) -> DataFrame | None:
    """``user_id, tag, weight`` over all merged days, as of a version (by default the latest)."""
    days = VersionedStore(spark, store_root).at(version)
    return None if days is None else days.groupBy("user_id", "tag").agg(F.sum("weight").alias("weight"))


def log_days(log: DataFrame) -> list[str]:
    """The log's days in order, the one for all other texts last."""
    days = {r[0] for r in log.select(event_day().alias("d")).distinct().collect()}
    return sorted(days - {OTHER_DAYS}) + sorted(days & {OTHER_DAYS})


def merge_profiles_upsert_job(spark: SparkSession, log: DataFrame, src: PR.TagSources,
                              store_root: str) -> DataFrame:
    """Merge every day of the log into the store, in day order; returns the stored profiles.

    A log without rows into a new store gives no profiles.
    """
    src = PR.materialized(src)
    for day in log_days(log):
        merge_day_profiles(spark, log, src, store_root, day)
    found = stored_profiles(spark, store_root)
    return PR.user_tag_profiles(log, src) if found is None else found


def merge_profiles_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_profiles_upsert_job(spark, load_log(spark, tables_dir),
                                     load_tag_sources(spark, tables_dir),
                                     fresh_path(spark, "profile_store"))
