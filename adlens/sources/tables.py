"""Reading the tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:
``raw_log``, ``ad_log``, ``app_dict``, ``app_dict_updates``, ``stopwords`` and
``geo_replies``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(table_path(base_dir, name))
