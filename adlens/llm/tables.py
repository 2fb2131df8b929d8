"""Helpers for tables on their way through an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.sinks.tables import kept, stored, stored_result

__all__ = ["kept", "null_safe_join", "stored", "stored_result"]


def null_safe_join(left: DataFrame, right: DataFrame, names: tuple[str, ...], how: str = "inner") -> DataFrame:
    """A join on columns of the same names in which null equals null; keeps the left side's keys."""
    other = right.withColumnsRenamed({name: f"_{name}" for name in names})
    equal = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in names]
    return left.join(other, equal, how).drop(*(f"_{name}" for name in names))
