"""Misspelt app names matched to the dictionary's names by edit distance.

A name with at most three edits keeps at least one of its quarters whole, moved by
no more than three characters. So names are joined on quarters and only the pairs
that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 3


def match_app_names(log: DataFrame, names: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """Each logged app name that isn't in ``names`` (column ``appname``), with the nearest one that is.

    Characters are code points, and case and white space count. Equally near names
    go by code point. Names with none within ``most_edits`` have nulls.
    """
    known = names.select(F.col("appname").alias("dict_name")).where("dict_name <> ''").distinct()
    logged = (log.where(F.col("appname") != "").groupBy("appname").agg(F.count("*").alias("events"))
              .join(known, F.col("appname") == F.col("dict_name"), "left_anti"))
    parts = most_edits + 1
    part = F.explode(F.sequence(F.lit(0), F.lit(most_edits))).alias("part")
    begin = F.floor(F.col("part") * F.col("length") / parts).cast("int")
    width = F.floor((F.col("part") + 1) * F.col("length") / parts).cast("int") - begin

    cut = (known.select("dict_name", F.length("dict_name").alias("length"), part)
           .select("dict_name", "length", "part", F.substring("dict_name", begin + 1, width).alias("piece")))
    size = F.length("appname")
    lengths = F.explode(F.sequence(F.greatest(size - most_edits, F.lit(1)), size + most_edits)).alias("length")
    moved = F.explode(F.sequence(F.lit(-most_edits), F.lit(most_edits))).alias("moved")
    at = begin + F.col("moved")
    looked_up = (logged.select("appname", lengths).select("*", part).select("*", moved)
                 .where((at >= 0) & (at + width <= size))
                 .select("appname", "length", "part", F.substring("appname", at + 1, width).alias("piece")).distinct())
    pairs = looked_up.join(cut, ["length", "part", "piece"]).select("appname", "dict_name").distinct()
    near = (pairs.withColumn("edits", F.levenshtein("appname", "dict_name", most_edits)).where("edits >= 0")
            .groupBy("appname").agg(F.min(F.struct("edits", "dict_name")).alias("nearest")))
    return (logged.join(near, "appname", "left")
            .select("appname", "events", "nearest.dict_name", "nearest.edits"))
