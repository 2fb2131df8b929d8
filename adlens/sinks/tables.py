"""Writing typed tables, and reading ones that may not be there yet."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from adlens.session import fresh_path

# Paths of the stored tables, and the kept tables, on the way to the result that is being made, if any.
_on_the_way: ContextVar[list[str | DataFrame] | None] = ContextVar("on_the_way", default=None)


def write_new_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table; fail without writing when the target exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table that ``read`` opens, or None when its path doesn't exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _written(df: DataFrame, name: str) -> str:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return path


def _read_back(spark: SparkSession, path: str) -> DataFrame:
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    return spark.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back.

    What follows neither recomputes them nor depends on the executors that made
    them, and the planner knows their size: it broadcasts a small side and can
    split a skewed join, which it can't above an aggregate.
    """
    return _read_back(df.sparkSession, _written(df, name))


def kept(df: DataFrame) -> DataFrame:
    """The rows kept on the executors' disks from their first use on, for short steps between stored tables.

    This spares a file in the shared folder for each partition, which costs more than
    the rows of a short step. What a lost executor held is computed again from the last
    stored tables, so a loop has to store its result in each round.
    """
    df = df.persist(StorageLevel.DISK_ONLY)
    if (made := _on_the_way.get()) is not None:
        made.append(df)
    return df


def stored_result(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``make`` returns, stored; the tables that it stored or kept on the way there are then removed.

    A long job so takes the room of its largest step and not that of all steps.
    ``make`` must not hand out these tables by other ways.
    """
    outer = _on_the_way.set([])
    try:
        result = make()
        spark, path = result.sparkSession, _written(result, name)
        for passed in reversed(_on_the_way.get()):
            if isinstance(passed, str):
                _remove(spark, passed)
            else:
                passed.unpersist()
    finally:
        _on_the_way.reset(outer)
    return _read_back(spark, path)


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a table that this job wrote; a remote session has no way to, and leaves it."""
    if not hasattr(spark, "_jvm"):
        return
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
