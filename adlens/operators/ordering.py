"""Numbering rows in a global order without moving them to one task.

Rows are range-partitioned on the order and sorted inside each partition, so
partition k holds the k-th slice of the order. A row's place inside its
partition comes from ``monotonically_increasing_id`` (partition id in the
upper bits, position in the lower 33). The only data gathered is one count per
partition, from which each partition's starting offset is a running sum. The
sorted rows are checkpointed first, so the counts and the numbering read the
same partitions even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import checkpoint_root

_ROW_BITS = 33


def with_global_position(df: DataFrame, order: list[Column], name: str = "pos",
                         partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in the order of ``order`` (a total order is expected)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint())
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(running), F.lit(0))
                           .alias("_offset"))
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
            .drop("_part", "_row", "_offset"))
