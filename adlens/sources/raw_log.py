"""Landed text logs: one event per line, 85 comma-separated fields.

Lines are split at every comma with no quoting, and empty fields are kept,
trailing ones included: a line with c commas has c + 1 fields and a blank line
has one empty field. Lines with fewer than 85 fields are rejected; fields after
the 85th are ignored. A comma inside a value (``"a,b"``) is not special, so
such a line shifts its later fields, exactly as it was received.

The split happens once per line; typing selects elements of that one array, so
the optimized plan keeps a single ``split`` however many columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.parsing import parse_field
from adlens.schema import AD_LOG_COLUMNS, N_FIELDS, layout_names

SEPARATOR = ","


def split_line(line: Column) -> Column:
    """All comma-separated fields of a line, empty ones kept."""
    return F.split(line, SEPARATOR, -1)


def read_landed_text(spark: SparkSession, path: str) -> DataFrame:
    """Landed text files as ``file_name, line``: one row per physical line.

    Collectors land files in folders of their own, so all folders below ``path`` are read.
    """
    # Only '\n' ends a line; a carriage return before it stays in the last field.
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("value").alias("line")))


def scan_raw_log(raw: DataFrame, min_fields: int = N_FIELDS) -> DataFrame:
    """Split each line and keep those with at least ``min_fields`` fields.

    Input columns: ``file_name, line_no, line``. Output: ``file_name, line_no,
    n_fields, fields``.
    """
    fields = split_line(F.col("line"))
    return (raw.select("file_name", "line_no", fields.alias("fields"))
            .select("file_name", "line_no", F.size("fields").alias("n_fields"), "fields")
            .where(F.col("n_fields") >= min_fields))


def typed_columns(fields: Column, longitude_name: str = "long",
                  only: list[str] | None = None) -> list[Column]:
    """Typed ad-log columns from a split line, in field order.

    ``only`` restricts the result to some columns (by standard name).
    """
    names = layout_names(longitude_name)
    out = []
    for k, ((std_name, kind), name) in enumerate(zip(AD_LOG_COLUMNS, names)):
        if only is not None and std_name not in only:
            continue
        out.append(parse_field(F.get(fields, k), kind).alias(name))
    return out


def ingest_typed(raw: DataFrame, longitude_name: str = "long",
                 keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Kept lines as typed ad-log rows, with the source columns in ``keep`` first.

    No value is NULL: a missing string is '' and an invalid number is 0.
    """
    scanned = scan_raw_log(raw)
    return scanned.select(*[F.col(c) for c in keep],
                          *typed_columns(F.col("fields"), longitude_name))


def raw_fields(raw: DataFrame, positions: dict[str, int]) -> DataFrame:
    """Kept lines reduced to some untyped fields, by position."""
    scanned = scan_raw_log(raw)
    return scanned.select(*[F.get("fields", k).alias(name) for name, k in positions.items()])


def typed_field_sql(k: int, kind: str) -> str:
    """DuckDB expression typing field k (1-based list index k + 1)."""
    from adlens.functions.parsing import unicode_digit_translation

    f = f"string_split(line, ',')[{k + 1}]"
    if kind == "string":
        return f
    if kind == "int":
        src, dst = unicode_digit_translation()
        t = f"translate({f}, '{src}', '{dst}')"
        return (f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') "
                f"THEN TRY_CAST({t} AS INTEGER) END, 0)")
    trimmed = f"regexp_replace({f}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    body = "[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?"
    return (f"coalesce(CASE WHEN {trimmed} IN ('NaN', '+NaN', '-NaN') THEN 'NaN'::DOUBLE "
            f"WHEN {trimmed} IN ('Infinity', '+Infinity') THEN 'Infinity'::DOUBLE "
            f"WHEN {trimmed} = '-Infinity' THEN '-Infinity'::DOUBLE "
            f"WHEN regexp_full_match({trimmed}, '{body}') "
            f"THEN TRY_CAST(regexp_replace({trimmed}, '[fFdD]$', '') AS DOUBLE) END, 0.0)")


def _ingest_sql(columns: list[str], keep: str) -> str:
    kinds = dict(AD_LOG_COLUMNS)
    names = [n for n, _ in AD_LOG_COLUMNS]
    exprs = ",\n  ".join(f"{typed_field_sql(names.index(c), kinds[c])} AS {c}" for c in columns)
    return (f"SELECT {keep}{exprs}\nFROM raw_log "
            f"WHERE len(string_split(line, ',')) >= {N_FIELDS}\n")


_INGEST_RETURNED = ["sessionid", "adplatformproviderid", "requestmode", "appid", "appname",
                    "iseffective", "processnode", "winprice", "title", "keywords", "mediatype"]

# Reference SQL (DuckDB) over a view named raw_log.
INGEST_TYPED_LOG_SQL = _ingest_sql(_INGEST_RETURNED, "file_name, line_no,\n  ")
LOG_TO_PARQUET_SQL = _ingest_sql(_INGEST_RETURNED, "")
LOG_TO_PARQUET_LONGITUDE_SQL = LOG_TO_PARQUET_SQL.replace(
    "AS appname,\n", "AS appname,\n  string_split(line, ',')[23] AS longitude,\n", 1)
SCAN_RAW_LOG_SQL = f"""
SELECT file_name, line_no, CAST(len(string_split(line, ',')) AS INT) AS n_fields,
  string_split(line, ',') AS fields
FROM raw_log WHERE len(string_split(line, ',')) >= {N_FIELDS}
"""
