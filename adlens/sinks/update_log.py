"""A keyed table fed by a streaming aggregate in update mode.

Each micro-batch writes the rows it updated (the new totals of those keys) to
``<root>/batch=<id>``; a replayed batch overwrites its own folder. The table's
current contents are, per key, the row of the latest batch. A batch therefore
costs writes in proportion to the keys it touched, not to the whole table,
and readers resolve the latest row with one partial-then-final aggregate.

``compact()`` commits the resolved table as a snapshot under
``<root>/snapshots``; readers then start from the newest snapshot and only
resolve the batches after it, so reads stay bounded however long the stream
runs. Older folders are left in place for the operator to expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sinks.store import VersionedStore
from adlens.sinks.tables import read_if_there


class UpdateLogTable:
    def __init__(self, spark: SparkSession, root: str, key: list[str], values: list[str]):
        self.spark = spark
        self.root = root
        self.key = key
        self.values = values
        self.snapshots = VersionedStore(spark, f"{root}/snapshots")

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        (updates.select(*self.key, *self.values)
         .write.mode("overwrite").parquet(f"{self.root}/batch={batch_id:020d}"))

    def _batches(self) -> DataFrame | None:
        return read_if_there(lambda: self.spark.read.option("basePath", self.root)
                             .parquet(f"{self.root}/batch=*"))

    def _snapshot_batch(self) -> int | None:
        """The last batch that the newest snapshot holds."""
        commits = self.snapshots.commits()
        return int(commits[-1].label) if commits else None

    def current(self) -> DataFrame | None:
        batches = self._batches()
        last = self._snapshot_batch()
        parts = []
        if last is not None:
            parts.append(self.snapshots.at().select(*self.key, *self.values,
                                                    F.lit(-1).cast("bigint").alias("_order")))
        if batches is not None:
            newer = batches if last is None else batches.where(F.col("batch") > last)
            parts.append(newer.select(*self.key, *self.values,
                                      F.col("batch").cast("bigint").alias("_order")))
        if not parts:
            return None
        data = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        latest = F.max_by(F.struct(*self.values), F.col("_order")).alias("_latest")
        return (data.groupBy(*self.key).agg(latest)
                .select(*self.key, *[F.col("_latest")[v].alias(v) for v in self.values]))

    def compact(self) -> int | None:
        """Snapshot the current contents at the latest batch id; returns that id."""
        batches = self._batches()
        if batches is None:
            return None
        last = int(batches.agg(F.max("batch")).first()[0])
        if self._snapshot_batch() != last:
            self.snapshots.write(self.current(), label=str(last))
        return last
