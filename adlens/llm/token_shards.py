"""Token ids as binary shards in training order.

Texts become token ids that are packed end to end into sequences of one length.
A keyed permutation gives every sequence its slot in the training order: a Feistel
network shuffles the numbers below a power of four, and numbers that land beyond the
last sequence are sent through again until they fit. So the order needs no sort key
and no list of slots, and it can be computed for any sequence at any time.

Each shard holds one range of slots in order, in records of the same size: the
sequence's ids as little-endian 16-bit numbers and one line feed. Slot s is record
s - first_slot of its shard, so a reader can go on anywhere by seeking.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.joins import broadcast_if_small
from adlens.llm.batches import text_slices
from adlens.llm.byte_bpe import read_rank_file, vocabulary
from adlens.llm.tables import stored
from adlens.session import fresh_path

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE = 4096           # tokens
STRIDE = 2 * SEQUENCE + 1
SHARD_BYTES = 128 * 2 ** 20
ORDER_KEY = 20_240_229
ROUNDS = 4


@lru_cache(maxsize=1)
def _tokenizer(rank_file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary(rank_file).ranks,
                             special_tokens={})


def permuted(numbers: np.ndarray, size: int, key: int = ORDER_KEY) -> np.ndarray:
    """A keyed permutation of the numbers from 0 to size - 1."""
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.Generator(np.random.PCG64(key)).integers(0, 2 ** 64, ROUNDS, dtype=np.uint64)
    slots = numbers.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for round_key in keys:
            mixed = (right ^ round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        slots[walking] = (left << half) | right
        walking = walking[slots[walking] >= size]
    return slots.astype(np.int64)


def _packed(batches: Iterator[pa.RecordBatch], rank_file: bytes) -> Iterator[pa.RecordBatch]:
    """Sequences of a task's texts, each text closed by the id after the last rank."""
    encode, end = _tokenizer(rank_file).encode_to_numpy, np.array([len(vocabulary(rank_file).lengths)], np.uint16)
    pack, task = zstandard.ZstdCompressor(level=3).compress, TaskContext.get().partitionId()
    held, size, number = [], 0, 0

    def cut(last: bool) -> pa.RecordBatch:
        nonlocal held, size, number
        ids = np.concatenate(held)
        if last:
            ids = np.append(ids, np.repeat(end, -len(ids) % SEQUENCE))
        whole = len(ids) // SEQUENCE
        records = [pack(row.tobytes()) for row in ids[:whole * SEQUENCE].reshape(whole, SEQUENCE)]
        first, number = number, number + whole
        held, size = [ids[whole * SEQUENCE:]], len(ids) - whole * SEQUENCE
        return pa.RecordBatch.from_pydict({"task": pa.array([task] * whole, pa.int32()),
                                           "number": pa.array(range(first, number), pa.int64()),
                                           "packed": pa.array(records, pa.binary())})

    for batch in batches:
        for text in (text for _, texts in text_slices(batch.column("text")) for text in texts):
            if text:
                held += [encode(text).astype(np.uint16), end]
                size += len(held[-2]) + 1
                if size >= 200 * SEQUENCE:
                    yield cut(last=False)
    if size:
        yield cut(last=True)


def token_sequences(docs: DataFrame, text: str = "text", rank_file: bytes | None = None) -> DataFrame:
    """``task, number, packed``: numbered sequences of each task, their ids compressed.

    Texts follow each other as the table is read; null and empty ones add nothing.
    Only a task's last sequence is filled up. The rank file may have up to 65,535 ids.
    """
    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(
        partial(_packed, rank_file=rank_file or read_rank_file()), "task int, number bigint, packed binary")


def _slot(number: Column, size: int, key: int) -> Column:
    @F.arrow_udf("bigint")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(np.asarray(numbers), size, key))

    return slot(number)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"record": pa.array(map(unpack, batch.column("packed").to_pylist()),
                                                             pa.binary())})


def write_shards(sequences: DataFrame, folder: str, key: int = ORDER_KEY) -> DataFrame:
    """Write all sequences to a new folder in training order; returns one row for each shard.

    ``shard, first_slot, sequences, file, sha256``: where its records are and what
    they hold. Files go through Spark's own writer, so a lost task is repeated
    without leaving half a shard. No sequences give no shards.
    """
    spark = sequences.sparkSession
    made = stored(sequences, "sequences")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = made.groupBy("task").agg(F.count("*").alias("n"))
    starts = stored(tasks.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))), "task-starts")
    total = starts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Enough to write on every core, and more when they would grow too large.
    shards = min(total, max(4 * spark.sparkContext.defaultParallelism, -(-total * STRIDE // SHARD_BYTES)))
    schema = "shard int, first_slot bigint, sequences bigint, file string, sha256 string"
    if not total:
        return spark.createDataFrame([], schema)
    slots = (made.join(broadcast_if_small(starts), "task")
             .select(_slot(F.col("start") + F.col("number"), total, key).alias("slot"), "packed")
             .withColumn("shard", F.floor(F.col("slot") * shards / total).cast("int")))
    (slots.repartitionById(shards, F.col("shard")).sortWithinPartitions("slot").select("packed")
     .mapInArrow(_unpacked, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\n").text(folder))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    shard = F.regexp_extract("path", r"part-(\d+)", 1).cast("int")
    return (files.where("length > 0")
            .select(shard.alias("shard"), F.ceil(shard * F.lit(total) / shards).alias("first_slot"),
                    F.floor(F.col("length") / STRIDE).alias("sequences"), F.col("path").alias("file"),
                    F.sha2("content", 256).alias("sha256")))


def read_sequences(shard: bytes, skip: int = 0) -> np.ndarray:
    """The sequences of a shard's bytes, one a row, after the first ``skip``."""
    records = np.frombuffer(shard, dtype=np.dtype([("ids", "<u2", SEQUENCE), ("end", "u1")]), offset=skip * STRIDE)
    return records["ids"]


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shards that hold the tokens of every document in training order."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return write_shards(token_sequences(docs), fresh_path(spark, "token-shards"))
