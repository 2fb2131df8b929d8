"""App reports: keeping events with an app, resolving app names, requests per app.

An event's own ``appname`` wins when it is neither NULL nor ''. Otherwise the
dictionary name of its ``appid`` is used, even when that name is ''. A miss
gives a default: '不明确' ("unclear") against the dictionary file, NULL
against the updated store, where all misses then form one NULL group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import funnel_rules as R
from adlens.functions.common import is_blank
from adlens.functions.joins import left_join_dimension
from adlens.operators.funnel import funnel
from adlens.schema import position
from adlens.sources.raw_log import scan_raw_log
from adlens.functions.parsing import parse_int

UNCLEAR_NAME = "不明确"


def filter_has_app(log: DataFrame) -> DataFrame:
    """Events whose appid is neither NULL nor ''; ' ' counts as an id."""
    return log.where(F.col("appid").isNotNull() & (F.col("appid") != ""))


def resolve_app_name(log: DataFrame, dictionary: DataFrame, default: str | None = UNCLEAR_NAME,
                     name_column: str = "app_name") -> DataFrame:
    """Add ``name_column``: own name, else dictionary name, else ``default``."""
    dim = dictionary.select(
        F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_name"),
        F.lit(True).alias("_dict_hit"))
    # A few columns are enough to spread events without an app id, and keep the scan pruned.
    spread = [c for c in ("sessionid", "appname") if c in log.columns]
    joined = left_join_dimension(log, dim, [("appid", "_dict_appid")], salt_from=spread)
    resolved = (F.when(~is_blank(F.col("appname")), F.col("appname"))
                .when(F.col("_dict_hit"), F.col("_dict_name"))
                .otherwise(F.lit(default).cast("string")))
    return joined.withColumn(name_column, resolved).drop("_dict_appid", "_dict_name", "_dict_hit")


def raw_app_requests_input(raw: DataFrame) -> DataFrame:
    """The four fields the request report needs, typed, from kept text lines."""
    fields = scan_raw_log(raw).select("fields")
    f = F.col("fields")
    return fields.select(
        parse_int(F.get(f, position("requestmode"))).alias("requestmode"),
        F.get(f, position("appid")).alias("appid"),
        F.get(f, position("appname")).alias("appname"),
        parse_int(F.get(f, position("processnode"))).alias("processnode"),
    )


def requests_by_app_name(events: DataFrame, dictionary: DataFrame,
                         default: str | None = UNCLEAR_NAME, rules: str = "first_match") -> DataFrame:
    """Raw, valid and ad requests per resolved app name; ids sharing a name merge."""
    named = resolve_app_name(filter_has_app(events), dictionary, default, "_name")
    preds = R.predicates(rules)
    return named.groupBy(F.col("_name").alias("appname")).agg(
        *[F.count_if(preds[m]).alias(m) for m in ("raw_requests", "valid_requests", "ad_requests")])


def app_funnel(log: DataFrame, dictionary: DataFrame, rules: str = "independent") -> DataFrame:
    """All funnel metrics per resolved app name, for events with an app id."""
    named = resolve_app_name(filter_has_app(log), dictionary, UNCLEAR_NAME, "_name")
    return funnel(named, [F.col("_name").alias("appname")], rules)


# Reference SQL (DuckDB).
FILTER_HAS_APP_SQL = """
SELECT sessionid, requestdate, requestmode, appid, appname FROM ad_log
WHERE appid IS NOT NULL AND appid <> ''
"""


def _named_log_sql(store_sql: str, default_sql: str, source: str) -> str:
    return f"""
  SELECT l.*, CASE WHEN coalesce(l.appname, '') <> '' THEN l.appname
                   WHEN d.appid IS NOT NULL THEN d.appname ELSE {default_sql} END AS resolved_name
  FROM {source} l LEFT JOIN ({store_sql}) d ON l.appid = d.appid"""


def _sql_constants():
    from adlens.operators.funnel import INDEPENDENT_METRICS_SQL
    from adlens.sources.app_dict import APP_DICT_SQL, UPDATED_STORE_SQL
    from adlens.sources.raw_log import typed_field_sql

    raw_events = f"""(SELECT {typed_field_sql(position('requestmode'), 'int')} AS requestmode,
      {typed_field_sql(position('appid'), 'string')} AS appid,
      {typed_field_sql(position('appname'), 'string')} AS appname,
      {typed_field_sql(position('processnode'), 'int')} AS processnode
    FROM raw_log WHERE len(string_split(line, ',')) >= 85 AND
      {typed_field_sql(position('appid'), 'string')} <> '')"""
    requests = """
SELECT resolved_name AS appname,
  CAST(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 1) AS BIGINT) AS raw_requests,
  CAST(0 AS BIGINT) AS valid_requests, CAST(0 AS BIGINT) AS ad_requests
FROM ({named}) GROUP BY resolved_name"""
    return {
        "FILL_APP_NAME_SQL": f"""
SELECT sessionid, appid, resolved_name AS app_name
FROM ({_named_log_sql(APP_DICT_SQL, "'不明确'", 'ad_log')})""",
        "FILL_APP_NAME_FROM_STORE_SQL": f"""
SELECT sessionid, appid, resolved_name AS app_name
FROM ({_named_log_sql(UPDATED_STORE_SQL, 'NULL', 'ad_log')})""",
        "APP_REQUESTS_SQL": requests.format(
            named=_named_log_sql(APP_DICT_SQL, "'不明确'", raw_events)),
        "APP_REQUESTS_FROM_STORE_SQL": requests.format(
            named=_named_log_sql(UPDATED_STORE_SQL, "NULL", raw_events)),
        "APP_FUNNEL_SQL": f"""
SELECT resolved_name AS appname,{INDEPENDENT_METRICS_SQL}
FROM ({_named_log_sql(APP_DICT_SQL, "'不明确'",
                      "(SELECT * FROM ad_log WHERE appid IS NOT NULL AND appid <> '')")})
GROUP BY resolved_name""",
    }


_SQL = _sql_constants()
FILL_APP_NAME_SQL = _SQL["FILL_APP_NAME_SQL"]
FILL_APP_NAME_FROM_STORE_SQL = _SQL["FILL_APP_NAME_FROM_STORE_SQL"]
APP_REQUESTS_SQL = _SQL["APP_REQUESTS_SQL"]
APP_REQUESTS_FROM_STORE_SQL = _SQL["APP_REQUESTS_FROM_STORE_SQL"]
APP_FUNNEL_SQL = _SQL["APP_FUNNEL_SQL"]
