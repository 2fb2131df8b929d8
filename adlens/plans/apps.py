"""App dictionary and app report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import app_names as AN
from adlens.operators import apps as AP
from adlens.plans.ingest import read_raw_lines
from adlens.session import fresh_path
from adlens.sinks.store import AppStore
from adlens.sources.app_dict import ParsedDictionary, parse_dictionary, read_dictionary_lines
from adlens.sources.log_view import read_log
from adlens.sources.tables import read_table, table_path

def load_app_dict_job(spark: SparkSession, path: str, fmt: str = "parquet",
                      on_malformed: str = "skip") -> ParsedDictionary:
    """Parse a dictionary file; the result also lists the skipped lines.

    ``on_malformed='raise'`` fails when any line has no colon, naming how many.
    """
    parsed = parse_dictionary(read_dictionary_lines(spark, path, fmt))
    if on_malformed == "raise":
        bad = parsed.skipped.count()
        if bad:
            raise ValueError(f"{bad} dictionary lines have no ':' (first: "
                             f"{parsed.skipped.first()['line']!r})")
    elif on_malformed != "skip":
        raise ValueError(f"on_malformed must be 'skip' or 'raise', not {on_malformed!r}")
    return parsed


def app_dict_to_store_job(spark: SparkSession, dict_path: str, store_root: str,
                          fmt: str = "parquet") -> DataFrame:
    """Load a dictionary file into the store; given ids replaced, others kept.

    Loading the same file again leaves the store's contents unchanged.
    """
    store = AppStore(spark, store_root)
    store.load(load_app_dict_job(spark, dict_path, fmt).entries)
    return store.current()


def apply_update_batches(spark: SparkSession, store_root: str, updates: DataFrame) -> DataFrame:
    """Apply numbered update batches in order, one new store version per batch.

    ``updates`` has ``batch_no, line_no, line``. Batches that the store already
    holds are skipped. A batch that arrives after a later one is applied, too:
    names that the later one gave stay.
    """
    store = AppStore(spark, store_root)
    done = store.applied_batches()
    numbers = [r[0] for r in updates.select("batch_no").distinct().orderBy("batch_no").collect()]
    for b in numbers:
        if b is not None and b not in done:
            store.apply(parse_dictionary(updates.where(F.col("batch_no") == b)).entries, b)
    return store.current()


def fill_app_store(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Load a store from the dictionary and every update batch."""
    app_dict_to_store_job(spark, table_path(tables_dir, "app_dict"), root)
    return apply_update_batches(spark, root, read_table(spark, tables_dir, "app_dict_updates"))


def _dict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_app_dict_job(spark, table_path(tables_dir, "app_dict")).entries


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, "ad_log"))


def load_app_dict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dict(spark, tables_dir)


def app_dict_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_dict_to_store_job(spark, table_path(tables_dir, "app_dict"),
                                 fresh_path(spark, "app_store"))


def upsert_app_dict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_app_store(spark, tables_dir, fresh_path(spark, "app_store"))


def filter_has_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.filter_has_app(_log(spark, tables_dir)).select(
        "sessionid", "requestdate", "requestmode", "appid", "appname")


def fill_app_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    named = AP.resolve_app_name(_log(spark, tables_dir), _dict(spark, tables_dir))
    return named.select("sessionid", "appid", "app_name")


def fill_app_name_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = fill_app_store(spark, tables_dir, fresh_path(spark, "app_store"))
    named = AP.resolve_app_name(_log(spark, tables_dir), names, default=None)
    return named.select("sessionid", "appid", "app_name")


def app_requests_job(spark: SparkSession, log_path: str, dict_path: str, fmt: str = "text") -> DataFrame:
    """Request counts per app name from a landed log and a dictionary file."""
    events = AP.raw_app_requests_input(read_raw_lines(spark, log_path, fmt))
    return AP.requests_by_app_name(events, load_app_dict_job(spark, dict_path, fmt).entries)


def app_requests_from_store_job(spark: SparkSession, log_path: str, store_root: str,
                                fmt: str = "text") -> DataFrame:
    """Request counts per app name from a landed log and an app store that is already there."""
    names = AppStore(spark, store_root).current()
    if names is None:
        raise ValueError(f"there is no app store at {store_root}")
    return AP.requests_by_app_name(AP.raw_app_requests_input(read_raw_lines(spark, log_path, fmt)), names,
                                   default=None)


def app_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_requests_job(spark, table_path(tables_dir, "raw_log"), table_path(tables_dir, "app_dict"), "parquet")


def app_requests_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_path(spark, "app_store")
    fill_app_store(spark, tables_dir, root)
    return app_requests_from_store_job(spark, table_path(tables_dir, "raw_log"), root, "parquet")


def app_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.app_funnel(_log(spark, tables_dir), _dict(spark, tables_dir))


def match_app_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.match_app_names(_log(spark, tables_dir), _dict(spark, tables_dir))
