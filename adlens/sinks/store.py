"""A lasting table kept as versions that are committed one by one.

A write puts its rows into a folder of its own and then adds one row to the
store's commit list; only listed folders are read. A killed write therefore
leaves an unlisted folder that nothing reads and nothing trips over, and readers
always see whole versions.

A table may have parts (for example one for each day). A version replaces one
part and keeps the others, so its cost does not depend on the rest of the table.
A store takes one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from adlens.sinks.tables import read_if_there

COMMIT = "version bigint, part string, folder string, label string"


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _commits(self) -> DataFrame | None:
        return read_if_there(lambda: self.spark.read.schema(COMMIT).parquet(f"{self.root}/commits"))

    def commits(self) -> list[Row]:
        """All versions in order: their number, part, folder and label (one short row each)."""
        found = self._commits()
        return [] if found is None else found.orderBy("version").collect()

    def latest_version(self) -> int | None:
        found = self._commits()
        return None if found is None else found.agg(F.max("version")).first()[0]

    def latest_label(self) -> str | None:
        found = self._commits()
        return None if found is None else found.agg(F.max_by("label", "version")).first()[0]

    def at(self, version: int | None = None) -> DataFrame | None:
        """The whole table as of a version, by default the latest; None before the first one."""
        found = self._commits()
        if found is None:
            return None
        if version is not None:
            found = found.where(F.col("version") <= version)
        newest = Window.partitionBy("part").orderBy(F.desc("version"))
        parts = found.withColumn("n", F.row_number().over(newest)).where("n = 1").collect()
        if not parts:
            return None
        return self.spark.read.parquet(*(f"{self.root}/{p.folder}" for p in parts))

    def write(self, rows: DataFrame, part: str = "", label: str | None = None) -> int:
        """Write ``rows`` as the new contents of a part; returns the new version's number."""
        latest = self.latest_version()
        version = 0 if latest is None else latest + 1
        folder = f"version={version}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.root}/{folder}")
        commit = self.spark.range(1).select(
            F.lit(version).cast("bigint").alias("version"), F.lit(part).alias("part"),
            F.lit(folder).alias("folder"), F.lit(label).cast("string").alias("label"))
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        if self._commits().where(F.col("version") == version).count() > 1:
            raise RuntimeError(f"another writer added version {version} to {self.root} at the same time")
        return version


class AppStore:
    """App names by app id, updated by numbered batches that may arrive in any order.

    Each name remembers the batch it came from. Of two batches that name an app the
    one with the higher number wins, whichever was applied first.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.versions = VersionedStore(spark, root)

    def current(self) -> DataFrame | None:
        """``appid, appname``, or None while nothing has been loaded."""
        stored = self.versions.at()
        return None if stored is None else stored.select("appid", "appname")

    def applied_batches(self) -> set[int]:
        return {int(c.label) for c in self.versions.commits() if c.label is not None}

    def load(self, entries: DataFrame) -> int:
        """Take over a whole dictionary file: its names replace those of the same ids."""
        batches = self.applied_batches()
        return self._merge(entries, max(batches) if batches else None, None)

    def apply(self, entries: DataFrame, batch_no: int) -> int:
        """Take over an update batch; applying it again changes nothing."""
        return self._merge(entries, batch_no, str(batch_no))

    def _merge(self, entries: DataFrame, batch_no: int | None, label: str | None) -> int:
        new = entries.select("appid", "appname", F.lit(batch_no).cast("bigint").alias("batch_no"))
        stored = self.versions.at()
        if stored is not None:
            # A null batch (a first dictionary) sorts below every number; of equal ones the new entry wins.
            both = stored.withColumn("fresh", F.lit(False)).unionByName(new.withColumn("fresh", F.lit(True)))
            new = (both.groupBy("appid").agg(F.max(F.struct("batch_no", "fresh", "appname")).alias("last"))
                   .select("appid", "last.appname", "last.batch_no"))
        return self.versions.write(new, label=label)
