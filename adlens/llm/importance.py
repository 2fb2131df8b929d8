"""Documents drawn by how much they look like a target text collection.

Word n-grams are hashed into buckets. A bucket's gain is the logarithm of how much
more frequent it is in the target than in the corpus, and a document weighs the sum
of its n-grams' gains (importance resampling on hashed n-grams, Xie et al. 2023).
With Gumbel noise on the weights, the highest scores are a draw without replacement
in proportion to the weights' exponentials.

Each slice of texts interns its n-grams in an open-addressed table of numpy arrays:
xxhash64 gives the first slot to try, the bytes are compared before two n-grams count
as one, and the table holds a bucket and a count for every slot. So a bucket is worked
out once for each different n-gram, and a text is a list of slots to gather gains by.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.batches import text_slices
from adlens.llm.tables import stored
from adlens.operators.ordering import with_global_position

BUCKETS = 10_000
MOST_WORDS = 1            # words of the longest n-gram
LEAST_WORDS = 20          # shorter documents are never drawn
PERCENT = 10              # of the documents that may be drawn
SEED = 2024

# Words are digits, letters and all beyond ASCII; A-Z count as a-z and the rest as a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                 for c in range(256))


class NgramTable:
    """Different n-grams of a list, each in a slot with its ``buckets`` and ``counts`` entry.

    ``slots`` says for every n-gram of the list where it is.
    """

    def __init__(self, ngrams: list[bytes], buckets: int = BUCKETS, hashed=xxhash.xxh64_intdigest):
        keys = np.fromiter(map(hashed, ngrams), np.uint64, len(ngrams))
        held = np.empty(len(ngrams), dtype=object)
        held[:] = ngrams
        size = 1 << (2 * len(ngrams)).bit_length()
        owner = np.full(size, -1)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(ngrams))
        while len(waiting):
            tried = self.slots[waiting]
            free = owner[tried] < 0
            owner[tried[free]] = waiting[free]            # of several that want a free slot, one gets it
            there = owner[tried]
            same = keys[there] == keys[waiting]
            same[same] = held[there[same]] == held[waiting[same]]
            waiting = waiting[~same]
            self.slots[waiting] = (self.slots[waiting] + 1) % size
        used = np.flatnonzero(owner >= 0)
        self.buckets = np.zeros(size, dtype=np.int64)
        self.buckets[used] = [zlib.crc32(ngram) % buckets for ngram in held[owner[used]]]
        self.counts = np.bincount(self.slots, minlength=size)


def ngrams(words: list[bytes], most_words: int = MOST_WORDS) -> list[bytes]:
    """All runs of one to ``most_words`` words, joined by a space."""
    return words + [b" ".join(words[n:n + length])
                    for length in range(2, most_words + 1) for n in range(len(words) - length + 1)]


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_LETTERS).split()


def _counted(batches: Iterator[pa.RecordBatch], buckets: int, most_words: int) -> Iterator[pa.RecordBatch]:
    """How many n-grams of a task's texts fall into each bucket."""
    total = np.zeros(buckets, dtype=np.int64)
    for batch in batches:
        for _, texts in text_slices(batch.column("text")):
            table = NgramTable([ngram for text in texts for ngram in ngrams(_words(text), most_words)], buckets)
            np.add.at(total, table.buckets, table.counts)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS,
                  most_words: int = MOST_WORDS) -> np.ndarray:
    """The number of n-grams in each bucket over all texts."""
    counted = (docs.select(F.col(text).cast("string").alias("text"))
               .mapInArrow(partial(_counted, buckets=buckets, most_words=most_words), "bucket bigint, n bigint")
               .groupBy("bucket").agg(F.sum("n").alias("n")))
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counted.collect():                   # at most one row for each bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    corpus_size, target_size = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * corpus_size / ((s + 1) * target_size)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def _weighed(batches: Iterator[pa.RecordBatch], gains: np.ndarray, most_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in text_slices(batch.column("text")):
            words = [_words(text) for text in texts]
            runs = [ngrams(w, most_words) for w in words]
            sizes = np.array([*map(len, runs)])
            table = NgramTable([ngram for run in runs for ngram in run], len(gains))
            upto = np.append(0, np.cumsum(gains[table.buckets][table.slots]))
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(start, len(texts)), pa.array([*map(len, words)], pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(upto[ends] - upto[ends - sizes], pa.int64())],
                ["id", "n_words", "n_features", "weight"])


def _noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for a key in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return F.floor(-1000 * F.log(-F.log(share)))


def resampled(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT,
              least_words: int = LEAST_WORDS, most_words: int = MOST_WORDS, seed: int = SEED) -> DataFrame:
    """``key, n_features, weight, score, rank`` for every document; those not drawn have no rank.

    Of the documents with enough words, the given share with the highest scores is
    drawn; equal scores go by the smaller key. A null text has no words and weighs 0.
    Rows that repeat a key have the same noise and are drawn one by one. Both
    collections are counted whole; an empty target makes all shares of it equal.
    """
    gains = bucket_gains(bucket_counts(docs, text, most_words=most_words), bucket_counts(target, text, most_words=most_words))
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    scored = stored(rows.mapInArrow(partial(_weighed, gains=gains, most_words=most_words),
                                    "id bigint, n_words bigint, n_features bigint, weight bigint")
                    .withColumn("score", F.col("weight") + _noise(F.col("id"), seed)), "scored-documents")
    may = F.col("n_words") >= least_words
    drawn = percent * scored.where(may).count() // 100
    return (with_global_position(scored, [may.desc(), F.col("score").desc(), F.col("id").asc(), F.col("weight").asc()], "rank")
            .select(F.col("id").alias(key), "n_features", "weight", "score",
                    F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight towards the texts of `benchmark`, and its rank if it is drawn."""
    return resampled(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                     spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
