"""Small null-handling helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_or_zero(name: str) -> Column:
    """An int column where NULL reads as 0."""
    return F.coalesce(F.col(name), F.lit(0))


def str_or_empty(name: str) -> Column:
    """A string column where NULL reads as ''."""
    return F.coalesce(F.col(name), F.lit(""))


def is_blank(c: Column) -> Column:
    """True for NULL or ''. White space is not trimmed."""
    return F.coalesce(c, F.lit("")) == F.lit("")


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as the JVM counts string length.

    Spark's ``length`` counts code points, so a character outside the Basic
    Multilingual Plane (an emoji) counts 1 there and 2 here.
    """
    return (F.octet_length(F.encode(c, "UTF-16BE")) / F.lit(2)).cast("int")
