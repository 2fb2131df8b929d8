"""User visits kept current while log files land.

Every micro-batch turns its events into parts of visits and joins them with the visits
that are still open. A visit closes once no event of a file that may still land can
join it: then it moves to the closed visits, which later batches don't read again.

The order of files decides nothing. Whether an event is too late depends on its own
file's hour alone. A file that lands later than expected adds closed parts, and reading
the visits joins parts that belong together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.functions.identity import ID_COLUMNS
from adlens.operators.audience import SESSION_GAP_SECONDS, merged_visits, timed_events, user_sessions
from adlens.operators.log_quality import event_time, file_hour_start
from adlens.sinks.store import VersionedStore
from adlens.sinks.tables import kept, read_if_there, stored
from adlens.sources.raw_log import ingest_typed

MOST_LATE_SECONDS = 2 * 3600          # before its file's hour; earlier events are left out
LANDING_SECONDS = 24 * 3600           # files up to so much older than the newest are expected to land
VISIT_COLUMNS = ["file_name", "requestdate", *ID_COLUMNS, "requestmode", "iseffective"]


def _epoch(wall_clock: Column) -> Column:
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall_clock)


class VisitTables:
    """Open and closed visits and a count of events for each landed file, under one folder.

    A batch is taken over when its open visits are committed, as its last step. One
    that was stopped before is done again from the same open visits, and one that was
    committed is passed over, so no event is lost or counted twice.
    """

    def __init__(self, spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS,
                 landing_seconds: int = LANDING_SECONDS):
        self.spark, self.root = spark, root
        self.gap, self.landing = gap_seconds, landing_seconds
        self.open = VersionedStore(spark, f"{root}/open")

    def _batches(self, name: str) -> DataFrame | None:
        return read_if_there(lambda: self.spark.read.parquet(f"{self.root}/{name}/batch=*"))

    def take(self, rows: DataFrame, batch_id: int) -> None:
        """Take over a batch of typed rows with the ``file_name`` each landed in."""
        done = self.open.latest_label()
        if done is not None and int(done) >= batch_id:
            return
        # Both the files' counts and the visits need the batch; kept, its lines are read and typed once.
        rows = kept(rows.select(*VISIT_COLUMNS))
        hour = _epoch(file_hour_start(F.col("file_name")))
        late = F.coalesce(_epoch(event_time(F.col("requestdate"))) < hour - MOST_LATE_SECONDS, F.lit(False))
        (timed_events(rows).groupBy("file_name").agg(F.count("*").alias("events"), F.count_if(late).alias("too_late"))
         .withColumn("hour", hour).write.mode("overwrite").parquet(f"{self.root}/files/batch={batch_id:020d}"))
        newest = self._batches("files").agg(F.max("hour")).first()[0]

        parts, open_visits = user_sessions(rows.where(~late), self.gap), self.open.at()
        if open_visits is not None:
            parts = parts.unionByName(open_visits)
        visits = stored(merged_visits(parts, self.gap), "visits")
        rows.unpersist()
        first_to_come = (newest or 0) - self.landing - MOST_LATE_SECONDS
        closed = F.unix_timestamp("session_end") + self.gap < first_to_come
        visits.where(closed).write.mode("overwrite").parquet(f"{self.root}/closed/batch={batch_id:020d}")
        self.open.write(visits.where(~closed), label=str(batch_id))

    def visits(self) -> DataFrame | None:
        """All visits so far, open ones included; None before the first batch."""
        open_visits = self.open.at()
        return None if open_visits is None else merged_visits(self._batches("closed").unionByName(open_visits), self.gap)

    def late_events(self) -> DataFrame | None:
        """``file_name, events, too_late``: how many timed events each file had, and how many came too late to count."""
        files = self._batches("files")
        return None if files is None else files.groupBy("file_name").agg(F.sum("events").alias("events"),
                                                                         F.sum("too_late").alias("too_late"))


def start_user_visits(lines: DataFrame, tables: VisitTables, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep visits current from a stream of landed lines, ``file_name, line_no, line``."""
    # Spark computes every column of a micro-batch, used or not, so the others are left out before.
    rows = ingest_typed(lines, keep=("file_name",)).select(*VISIT_COLUMNS)
    writer = (rows.writeStream.foreachBatch(tables.take)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
