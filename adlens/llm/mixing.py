"""Mixing sources to target weights by a low-discrepancy schedule.

Every source gets a target number of words by weight. Its documents, in a hashed
order, lie one after another on a line that repeats as often as the target needs,
and the line is cut into blocks of equally many words. The schedule decides which
source gives the next block: the multiples of the golden ratio, modulo one, fall
evenly on the interval that the sources share in proportion to their blocks, so
any stretch of the mix holds the sources close to their weights. A source's n-th
slot takes its n-th block.

All of it is made of DataFrame operations. Running sums and ranks are taken in
two steps (within ranges, then over the ranges' totals), so that no source's rows
have to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.tables import null_safe_join, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)     # by source in code-point order, over and over
MOST_REPEATS = 3              # times that a source may be gone through
BLOCK_WORDS = 4096

_GOLDEN, _TURN = 2654435769, 2 ** 32      # the golden ratio's fraction in units of 2^-32
_CELLS = 1024
_SLOT_RANGE = 4096
_UNIT = ("doc_id", "source", "size")


def sized(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``doc_id, source, size, copies``: the documents' words; equal rows are counted, not repeated."""
    words = F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    return (docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), words.alias("size"))
            .groupBy(*_UNIT).agg(F.count("*").alias("copies")))


def source_targets(units: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target`` for every source.

    Sources share all words by weight. None gets more than ``most_repeats`` times
    its own size; what is over goes to the others by weight. With the sources in
    order of the share at which they are full, the level that leaves nothing over
    is the highest one found when all earlier sources are taken as full.
    """
    totals = units.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), place % len(weights))
    full = F.col("source_size") * most_repeats
    by_share = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    from_here = by_share.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_share.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0))
    return (totals.withColumn("weight", weight).withColumn("full", full)
            .withColumn("level", left / F.sum("weight").over(from_here))
            .select("source", "source_size",
                    F.least(F.col("full").cast("double"), F.col("weight") * F.max("level").over(everything))
                    .alias("target")))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``slot, source, block``: the order in which the mix takes the sources' blocks.

    A source whose points come up short of its blocks gets the missing ones at
    even distances; points beyond its last block are passed over.
    """
    blocks = (targets.select("source", F.ceil(F.round("target") / block_words).alias("blocks"))
              .where(F.col("blocks") > 0))
    slots = blocks.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    upto = F.sum("blocks").over(Window.orderBy(F.col("source").asc_nulls_last()))
    share = blocks.withColumn("high", upto).select(
        "source", "blocks", ((F.col("high") - F.col("blocks")) / slots).alias("low"),
        (F.col("high") / slots).alias("high"))
    # Each source is listed under every cell of the interval it reaches into, to join on equal cells.
    reached = F.sequence(F.floor(F.col("low") * _CELLS),
                         F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1)))
    cells = share.withColumn("cell", F.explode(reached))
    point = (F.col("id") % 2 ** 31 * _GOLDEN % _TURN) / _TURN
    points = (targets.sparkSession.range(slots).select("id", point.alias("point"))
              .withColumn("cell", F.floor(F.col("point") * _CELLS)))
    drawn = (points.join(cells, "cell").where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
             .select("id", "source", "blocks", F.floor(F.col("id") / _SLOT_RANGE).alias("range")))

    within = F.row_number().over(Window.partitionBy("source", "range").orderBy("id")) - 1
    ranges = drawn.groupBy("source", "range").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    ranked = drawn.withColumn("within", within)
    taken = (null_safe_join(ranked, ranges, ("source", "range"))
             .select(F.col("id").cast("double").alias("slot"), "source",
                     (F.col("earlier") + F.col("within")).alias("block"), "blocks")
             .where(F.col("block") < F.col("blocks")).drop("blocks"))

    counted = drawn.groupBy("source").agg(F.count("*").alias("n"))
    short = (null_safe_join(blocks, counted, ("source",), "left")
             .withColumn("n", F.coalesce("n", F.lit(0)))
             .where(F.col("n") < F.col("blocks"))
             .withColumn("block", F.explode(F.sequence(F.col("n"), F.col("blocks") - 1))))
    return taken.unionByName(short.select(((F.col("block") + 0.5) / F.col("blocks") * slots).alias("slot"),
                                          "source", "block"))


def mixture(units: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS,
            most_repeats: int = MOST_REPEATS) -> DataFrame:
    """What each slot of the mix takes: a row for every block and document that meet.

    ``doc_id, source, size, copies`` name the document; ``slot`` is the place in
    the mix, ``first_word`` where in the document (its copies in a row) the taken
    words start, ``words`` how many they are. Only blocks that the schedule has a
    slot for are taken. Documents that the mix leaves out, or that have no words,
    have rows with none of the three.
    """
    draw = F.xxhash64(F.lit(17), F.col("doc_id"))
    drawn = units.withColumn("draw", draw).withColumn("range", F.shiftright("draw", 52))
    length = F.col("size") * F.col("copies")
    in_range = (Window.partitionBy("source", "range").orderBy("draw", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    placed = drawn.withColumn("within", F.coalesce(F.sum(length).over(in_range), F.lit(0)))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (drawn.groupBy("source", "range").agg(F.sum(length).alias("words"))
              .select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier")))
    line = (null_safe_join(placed, ranges, ("source", "range"))
            .select("doc_id", "source", "size", "copies", (F.col("earlier") + F.col("within")).alias("start")))

    end = F.round("target").cast("long")
    starts = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)),
                         lambda n: F.col("start") + n * F.col("source_size"))
    starts = F.filter(starts, lambda at: (at < F.col("end")) & (length > 0))
    pieces = (null_safe_join(line, targets, ("source",)).withColumn("end", end)
              .withColumn("start", F.explode_outer(starts))
              .withColumn("stop", F.when(F.col("start").isNotNull(), F.least(F.col("start") + length, "end")))
              .withColumn("block", F.explode_outer(F.sequence(F.floor(F.col("start") / block_words),
                                                              F.floor((F.col("stop") - 1) / block_words)))))
    slots = schedule(targets, block_words)
    low = F.greatest(F.col("start"), F.col("block") * block_words)
    high = F.least(F.col("stop"), (F.col("block") + 1) * block_words)
    return (null_safe_join(pieces, slots, ("source", "block"), "left")
            .select("doc_id", "source", "size", "copies", "slot",
                    F.when(F.col("slot").isNotNull(), low - F.col("start")).alias("first_word"),
                    F.when(F.col("slot").isNotNull(), high - low).alias("words")))


def _mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mixture and the targets of a table of documents."""
    sizes = stored(sized(docs), "document-sizes")
    targets = stored(source_targets(sizes), "source-targets")
    return mixture(sizes, targets), targets


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and its source's size and target."""
    return words_taken(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def words_taken(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken, first_slot`` for every document; repeats count in ``taken``.

    ``first_slot`` is the document's first place in the mix. A null text has size 0 and a null source is a source of its own. Rows equal in
    id, source and size share what is taken of them evenly.
    """
    mixed, targets = _mix(docs)
    summed = mixed.groupBy(*_UNIT, "copies").agg(
        F.coalesce(F.sum("words"), F.lit(0)).alias("words"), F.min("slot").alias("first_slot"))
    return (null_safe_join(summed, targets, ("source",))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc_id", "size", "source_size", "target",
                    F.floor(F.col("words") / F.col("copies")).alias("taken"), "first_slot"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix as whole documents, in the order of the schedule's slots.

    A document stands at every slot that takes its first word. Documents without
    words have nothing to take and are left out.
    """
    mixed, _ = _mix(docs)
    # A source is gone through at most MOST_REPEATS times, so these lists stay short.
    begun = (mixed.where(F.col("first_word") == 0).groupBy(*_UNIT).agg(F.collect_list("slot").alias("slots"))
             .select(F.struct(*_UNIT).alias("unit"), "slots"))
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"),
                       F.struct("doc_id", "source", words.alias("size")).alias("unit"))
    return (rows.join(begun, rows["unit"].eqNullSafe(begun["unit"]))
            .select("row", F.explode("slots").alias("slot"))
            .orderBy("slot", F.xxhash64(F.lit(17), "row.doc_id")).select("row.*"))
