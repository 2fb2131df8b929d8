"""The stop-word file: one word per line, taken exactly as it stands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_stopwords(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stop words as ``word``, from a table of that column or from plain text files."""
    if fmt == "parquet":
        return spark.read.parquet(path).select("word")
    if fmt == "text":
        return spark.read.option("recursiveFileLookup", "true").text(path).select(F.col("value").alias("word"))
    raise ValueError(f"unknown input format {fmt!r}")
