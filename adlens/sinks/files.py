"""Folder outputs: JSON lines per region, text files per province, profile text.

``partitionBy`` writes both NULL and '' as the default partition, which reads
back as NULL. The JSON sink therefore also keeps each key's exact text inside
the records (a NULL key is simply absent there), and the readers below restore
the original values from it. The text sink has no NULL keys (fields of a split
line are never NULL), so its reader maps the default partition back to ''.

File systems limit folder names to 255 bytes. Long keys are shortened there and end
in a hash; both readers return their exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sinks.tables import stored

EXACT_SUFFIX = "_exact"
LONGEST_KEY_BYTES = 60        # each may take three characters in a folder name
LONG_KEYS = "_long_keys"      # Spark passes over folders with such names


def _folder_key(key: str) -> Column:
    """The key as it stands in folder names."""
    text = F.col(key).cast("string")
    short = F.concat(F.left(text, F.lit(8)), F.lit("~"), F.left(F.sha2(text, 256), F.lit(32)))
    return F.when(F.octet_length(text) > LONGEST_KEY_BYTES, short).otherwise(text).alias(key)


def write_json_partitioned(df: DataFrame, path: str, keys: list[str]) -> None:
    """JSON lines under ``key1=…/key2=…`` folders, replacing earlier output.

    Rows are hash-partitioned by the keys first, so each folder is written by
    one task (one file per folder) while different folders write in parallel.
    """
    exact = [F.col(k).alias(k + EXACT_SUFFIX) for k in keys]
    others = [name for name in df.columns if name not in keys]
    (df.select(*map(_folder_key, keys), *others, *exact)
       .repartition(*keys)
       .write.mode("overwrite")
       .partitionBy(*keys)
       .json(path))


def read_json_partitioned(spark: SparkSession, path: str, keys: list[str],
                          value_schema: str) -> DataFrame:
    """Read a folder written by ``write_json_partitioned`` with exact keys."""
    exact_schema = ", ".join(f"{k}{EXACT_SUFFIX} string" for k in keys)
    data = (spark.read.schema(f"{value_schema}, {exact_schema}")
            .option("basePath", path).json(path))
    value_cols = [c for c in data.columns if not c.endswith(EXACT_SUFFIX) and c not in keys]
    return data.select(*[F.col(k + EXACT_SUFFIX).alias(k) for k in keys], *value_cols)


def write_text_by_key(df: DataFrame, path: str, key: str, line: str, order: list[str]) -> None:
    """One text folder per key value, each holding its lines in ``order``.

    All rows of one key go to one task, are sorted there and written as one
    file, so the line order inside each folder is the requested one.
    """
    rows = stored(df.select(key, line, *order), "lines-by-key")
    (rows.withColumn(key, _folder_key(key))
       .repartition(key)
       .sortWithinPartitions(key, *order)
       .select(key, line)
       .write.mode("overwrite")
       .partitionBy(key)
       .text(path))
    long = rows.select(_folder_key(key).alias("folder"), F.col(key).alias("exact")).where("folder <> exact").distinct()
    long.write.parquet(f"{path}/{LONG_KEYS}")


def read_text_by_key(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read a folder written by ``write_text_by_key``; the default partition is ''."""
    # With a schema the keys stay text; left to itself Spark would read 01 and 1.0 as numbers.
    data = spark.read.schema(f"value string, {key} string").option("basePath", path).text(path)
    lines = data.select(F.col(key).alias("folder"), F.col("value").alias("line"),
                        F.col("_metadata.file_path").alias("file_path"))
    long = spark.read.schema("folder string, exact string").parquet(f"{path}/{LONG_KEYS}")
    return (lines.join(long, "folder", "left")
            .select(F.coalesce("exact", "folder", F.lit("")).alias(key), "line", "file_path"))


def write_text_lines(df: DataFrame, path: str, line: str) -> None:
    """Write one string column as text lines, replacing earlier output."""
    df.select(line).write.mode("overwrite").text(path)
