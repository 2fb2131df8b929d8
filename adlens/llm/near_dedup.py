"""Near-duplicate documents by weighted MinHash with darts.

A document is the set of its five-word shingles, each with a weight up to one: a
window of five different words weighs one, one that says the same word again less.
Darts are thrown at every shingle's weight region (DartMinHash, Christiani 2020).
They depend on the shingle alone: in order of rank, each falls at a height of the
region and on one coordinate of the signature, and counts if it hits below the
weight. A coordinate keeps its earliest dart. Two documents keep the same dart
with a probability of their weighted Jaccard similarity, and throwing takes time in
proportion to shingles plus coordinates, not their product.

Coordinates are joined in bands. In each bucket of a band every document is
compared with one of them, so a bucket of any size costs as many comparisons as it
has members. First that is the most central one, which the most documents share
buckets with: of a text and its altered copies, the text. Pairs whose signatures come
near enough are checked on their exact shingle sets, and linked documents form
classes by connected components. Then each bucket that still holds several classes
picks another document, at random, to compare the other classes with, until a round
finds no more links. Documents that share a bucket with another class then are joined on
their rarest shingles, which finds every similar pair among them. So crowds that only a
common passage brings together cost no comparisons.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.joins import broadcast_if_small
from adlens.llm.batches import release_models, text_slices
from adlens.llm.tables import kept, stored, stored_result
from adlens.operators.identity_graph import linked_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
ROWS = 5                  # coordinates of a short band; a long one has twice as many
BANDS = 24
COORDINATES = ROWS * BANDS
# Darts expected for a document. Seldom too few to fill every coordinate; then it gets twice as many.
DARTS = int(COORDINATES * (np.log(COORDINATES) + 5))
SLACK = 0.15              # four standard deviations of the share of places that agree
KEPT_WORDS = 100_000
SIGNED = "id bigint, content binary, keys array<bigint>, sketch array<tinyint>, bits array<bigint>"

_ODD = np.random.Generator(np.random.PCG64(3)).integers(0, 2 ** 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words; a word not met before is hashed and kept."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word) if word else 0
        return found


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: list[list[bytes]],
             hashes: WordHashes | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text, shingle, weight`` of the distinct shingles of all texts.

    A text of fewer than five words is one shingle; one without words has none.
    ``hashes`` keeps the words' hashes from one call to the next.
    """
    hashes = WordHashes() if hashes is None else hashes
    padded = [w if len(w) >= SHINGLE_WORDS or not w else w + [b""] * (SHINGLE_WORDS - len(w)) for w in words]
    sizes = np.array([len(w) for w in padded])
    flat = np.fromiter((h for w in padded for h in map(hashes.__getitem__, w)), np.uint64, sizes.sum())
    counts = np.maximum(sizes - SHINGLE_WORDS + 1, 0)
    text = np.repeat(np.arange(len(words)), counts)
    first = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
    window = [flat[first + n] for n in range(SHINGLE_WORDS)]
    values = _mix(sum(w * odd for w, odd in zip(window, _ODD)))
    different = sum(np.logical_and.reduce([window[n] != window[m] for m in range(n)]) if n else
                    np.ones(len(values), dtype=np.int64) for n in range(SHINGLE_WORDS))
    # One sort finds equal shingles of the same text: the text's number is mixed into the key.
    _, chosen = np.unique(values ^ _mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)
    chosen.sort()
    return text[chosen], values[chosen], different[chosen] / SHINGLE_WORDS


def _regions(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches (0, 1], (1, 2], (2, 4], ... below each weight: element, lower end and width."""
    counts = 1 + np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64)
    element = np.repeat(np.arange(len(weights)), counts)
    nth = np.arange(len(element)) - np.repeat(np.cumsum(counts) - counts, counts)
    width = 2.0 ** np.maximum(nth - 1, 0)
    return element, np.where(nth > 0, width, 0.0), width


def dart_signatures(text: np.ndarray, elements: np.ndarray, weights: np.ndarray, texts: int,
                    coordinates: int = COORDINATES, darts: int = DARTS) -> np.ndarray:
    """A row of ``coordinates`` dart names for each text; texts without elements have zeros."""
    names = np.zeros((texts, coordinates), dtype=np.uint64)
    total = np.bincount(text, weights=weights, minlength=texts)
    pending = total > 0
    furthest = darts / np.where(pending, total, 1)
    while pending.any():
        use = np.flatnonzero(pending[text])
        element, low, width = _regions(weights[use])
        owner, weight = text[use][element], weights[use][element]
        seed = _mix(elements[use][element] ^ _mix(width.astype(np.uint64) + (low > 0)))
        rank = np.zeros(len(seed))
        best = np.full(texts * coordinates, np.inf)
        found = []
        thrown, more = 0, 1
        while len(seed):
            # Each region's next darts. Their ranks lie apart by exponential steps, shorter the wider it is.
            turn = np.arange(thrown, thrown + more, dtype=np.uint64) * _ODD[-1]
            draw = _mix(seed[:, None] + turn)
            steps = -np.log(((draw >> np.uint64(11)) + 1) * 2.0 ** -53) / width[:, None]
            ranks = rank[:, None] + np.cumsum(steps, axis=1)
            name = _mix(draw ^ _ODD[-2])
            height = low[:, None] + (name >> np.uint64(32)) * 2.0 ** -32 * width[:, None]
            region, nth = np.nonzero((ranks <= furthest[owner][:, None]) & (height < weight[:, None]))
            name, ranked = name[region, nth], ranks[region, nth]
            place = owner[region] * coordinates + ((name & np.uint64(0xFFFFFFFF)) * np.uint64(coordinates)
                                                   >> np.uint64(32)).astype(np.int64)
            np.minimum.at(best, place, ranked)
            found.append((place, ranked, name))
            going = ranks[:, -1] <= furthest[owner]
            seed, rank, owner, low, width, weight = (
                x[going] for x in (seed, ranks[:, -1], owner, low, width, weight))
            thrown, more = thrown + more, thrown + more
        place, ranked, name = map(np.concatenate, zip(*found))
        earliest = ranked == best[place]
        names.reshape(-1)[place[earliest]] = name[earliest]
        pending &= np.isinf(best.reshape(texts, coordinates)).any(axis=1)
        furthest[pending] *= 2
    return names


def band_keys(names: np.ndarray) -> np.ndarray:
    """One key for each band: the short ones, then pairs of these as long ones."""
    bands = names.reshape(len(names), BANDS, ROWS)
    short = _mix((bands * _ODD[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
    return np.concatenate([short, _mix(short[:, ::2] * _ODD[0] + short[:, 1::2])], axis=1)


def _words(text: str) -> list[bytes]:
    return text.lower().encode().split()


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_models()
    hashes = WordHashes()
    for batch in batches:
        for start, texts in text_slices(batch.column("text")):
            words = [_words(text) for text in texts]
            content = [hashlib.blake2b(b" ".join(w), digest_size=16).digest() if w else None for w in words]
            names = dart_signatures(*shingles(words, hashes), len(words))
            keys = band_keys(names).astype(np.int64)
            flat, sketch = pa.array(keys.reshape(-1)), pa.array(names.astype(np.uint8).view(np.int8).reshape(-1))
            odd = np.packbits(np.pad(names & np.uint64(1), ((0, 0), (0, -COORDINATES % 64))).astype(bool), axis=1)
            bits = odd.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(start, len(texts)), pa.array(content, pa.binary()),
                 pa.FixedSizeListArray.from_arrays(flat, keys.shape[1]).cast(pa.list_(pa.int64())),
                 pa.FixedSizeListArray.from_arrays(sketch, COORDINATES).cast(pa.list_(pa.int8())),
                 pa.FixedSizeListArray.from_arrays(pa.array(bits.reshape(-1)), bits.shape[1])
                 .cast(pa.list_(pa.int64()))],
                ["id", "content", "keys", "sketch", "bits"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        for start, texts in text_slices(batch.column("text")):
            text, values, _ = shingles([_words(t) for t in texts], hashes)
            ends = np.append(0, np.cumsum(np.bincount(text, minlength=len(texts))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(start, len(texts)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                          pa.array(values.astype(np.uint32).view(np.int32)))],
                ["id", "shingles"])


def _similar(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``u, v`` whose shingle sets have at least the given Jaccard similarity.

    Signatures that agree in far fewer places than such a pair's would settle most
    pairs without moving their shingles.
    """
    sketched = pairs.join(sketches.toDF("u", "u_sketch"), "u").join(sketches.toDF("v", "v_sketch"), "v")
    agreeing = F.aggregate(F.zip_with("u_sketch", "v_sketch", lambda a, b: (a == b).cast("int")), F.lit(0),
                           lambda total, one: total + one)
    near = sketched.where(agreeing >= (similarity - SLACK) * COORDINATES).select("u", "v")
    both = (near.join(sets.toDF("u", "u_shingles"), "u").join(sets.toDF("v", "v_shingles"), "v")
            .withColumn("common", F.size(F.array_intersect("u_shingles", "v_shingles"))))
    union = F.size("u_shingles") + F.size("v_shingles") - F.col("common")
    return both.where(F.col("common") >= similarity * union).select("u", "v")


def _may_be_similar(similarity: float) -> Column:
    """Whether one bit for each coordinate leaves it possible that two documents are similar.

    Documents of the given similarity differ in half the coordinates they don't
    share; four standard deviations are allowed on top.
    """
    share = (1 - similarity) / 2
    most = COORDINATES * share + 4 * (COORDINATES * share * (1 - share)) ** 0.5
    differing = F.aggregate(F.zip_with("bits", "other_bits", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0),
                            lambda total, n: total + n)
    return differing <= most


def _pairs_apart(placed: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``u, v`` of documents in different classes that may be similar, though they were never compared.

    Only documents in buckets with several classes can still have such a partner. Two
    sets of the given similarity share one of their rarest shingles, when each looks at
    as many of these as it may have without the other, and one more. Most documents
    that only have a long passage in common have enough shingles of their own before
    the passage's, and so meet none of the others.
    """
    mixed = placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    apart = stored(placed.join(broadcast_if_small(kept(mixed.select("band"))), "band")
                   .select("id", "class", "bits").distinct().join(sets, "id")
                   .withColumn("size", F.size("shingles")), "apart")
    counts = apart.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
    carried = kept(counts.where("n > 1"))
    # Shingles of one document alone are its rarest. They meet nothing and only have to be counted.
    looked_at = F.col("size") - F.ceil(similarity * F.col("size")) + 1
    rarest = kept(apart.select("id", "size", F.explode("shingles").alias("shingle")).join(broadcast_if_small(carried), "shingle")
                  .groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("carried"))
                  .withColumn("alone", F.col("size") - F.size("carried")).where(F.col("alone") < looked_at)
                  .select("id", F.posexplode(F.slice("carried", F.lit(1), (looked_at - F.col("alone")).cast("int"))),
                          (F.size("carried") - 1).alias("last"))
                  .select("id", "col.shingle", (F.col("last") - F.col("pos")).alias("after"))
                  .join(apart.select("id", "class", "bits", "size"), "id"))
    other = rarest.select("shingle", *(F.col(name).alias(f"other_{name}") for name in ("id", "class", "bits", "size", "after")))
    # If this is the rarest shingle they share, they share no more than those after it.
    in_common = F.least("after", "other_after") + 1
    needed = similarity / (1 + similarity) * (F.col("size") + F.col("other_size"))
    return kept(rarest.join(other, "shingle")
                .where((F.col("id") > F.col("other_id")) & (F.col("class") != F.col("other_class"))
                       & (in_common >= needed - 1e-6) & _may_be_similar(similarity))
                .select(F.col("id").alias("u"), F.col("other_id").alias("v")).distinct())


def _merged_classes(classes: DataFrame | None, links: DataFrame) -> DataFrame:
    """``id, component`` after linking more documents, each link a pair ``u, v``.

    The classes found so far are single nodes in the search for components, so a
    few more links cost a small search.
    """
    if classes is None:
        return linked_components(links)
    linked = links.select(F.col("u").alias("id")).union(links.select("v")).distinct()
    known = kept(classes.union(linked.select("id", F.col("id").alias("component")))
                 .groupBy("id").agg(F.min("component").alias("component")))
    between = kept(links.join(known.toDF("u", "a"), "u").join(known.toDF("v", "b"), "v").where("a != b")
                   .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    merged = linked_components(between).toDF("component", "smallest")
    return stored(known.join(merged, "component", "left")
                  .select("id", F.coalesce("smallest", "component").alias("component")), "classes")


def _linked_classes(shared: DataFrame, sketches: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``id, component`` of the documents in ``shared`` (``band, id, central, bits``) that are linked to others.

    ``central`` adds up over a document's buckets. Its class is looked up once, not in each of them.
    """
    documents = stored(shared.groupBy("id").agg(F.first("bits").alias("bits"), F.sum("central").alias("central"),
                                                F.collect_list("band").alias("bands")), "bucketed-documents")
    classes = None
    for turn in count():               # each round links classes, so one comes that finds nothing
        if classes is None:
            classed, order = documents.withColumn("class", F.col("id")), -F.col("central")
        else:
            classed = documents.join(classes, "id", "left").withColumn("class", F.coalesce("component", "id"))
            order = F.xxhash64(F.lit(turn), "band", "id")
        placed = classed.select(F.explode("bands").alias("band"), "id", "bits", "central", "class")
        first = F.min(F.struct(order.alias("order"), F.col("id").alias("other"), F.col("class").alias("other_class"),
                               F.col("bits").alias("other_bits"))).alias("first")
        firsts = kept(placed.groupBy("band").agg(first, F.min("class").alias("low"), F.max("class").alias("high"))
                      .where("low < high").select("band", "first.*").drop("order"))
        pairs = kept(placed.join(firsts, "band")
                     .where((F.col("class") != F.col("other_class")) & _may_be_similar(similarity))
                     .select(F.greatest("id", "other").alias("u"), F.least("id", "other").alias("v"))
                     .distinct())
        found = stored(_similar(pairs, sketches, sets, similarity), "links")
        if classes is not None and found.isEmpty():
            break
        classes = _merged_classes(classes, found)
    found = stored(_similar(_pairs_apart(placed, sets, similarity), sketches, sets, similarity), "links")
    return classes if found.isEmpty() else _merged_classes(classes, found)


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` for every document: the smallest id among its near-duplicates, or its own.

    Words are compared in lower case. Null texts and texts without a word stand
    alone. Rows without an id are left out, and rows of the same id are one document
    with several texts.
    """
    return stored_result(lambda: _duplicate_classes(docs, key, text, similarity), "near-duplicates")


def _duplicate_classes(docs: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    rows = (docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
            .where(F.col("id").isNotNull()))
    signatures = stored(rows.mapInArrow(_signed, SIGNED), "signatures")

    # Copies of the same words have one representative, which alone is compared with other texts.
    first = F.min(F.struct("id", "keys", "sketch", "bits")).alias("first")
    single = stored(signatures.where(F.col("content").isNotNull()).groupBy("content").agg(first)
                    .select("content", "first.*"), "representatives")
    members = (signatures.select("id", "content")
               .join(single.select("content", F.col("id").alias("copy_of")), "content", "left")
               .select("id", F.coalesce("copy_of", "id").alias("copy_of")))

    keyed = single.select("id", "bits", F.explode("keys").alias("band"))
    met = kept(keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    # A document is the more central, the more others it meets over all bands.
    shared = stored(keyed.join(broadcast_if_small(met), "band").withColumnRenamed("n", "central"), "bucket-members")
    meeting = broadcast_if_small(kept(shared.select("id").distinct()))
    sketches = stored(single.select("id", "sketch").join(meeting, "id", "left_semi"), "sketches")
    sets = stored(rows.join(meeting, "id", "left_semi")
                  .mapInArrow(_shingled, "id bigint, shingles array<int>"), "shingles")
    classes = _linked_classes(shared, sketches, sets, similarity)
    return (members.join(classes.toDF("copy_of", "class_id"), "copy_of", "left")
            .groupBy("id").agg(F.min(F.coalesce("class_id", "copy_of")).alias("class_id"))
            .withColumnRenamed("id", key))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with one left of each near-duplicate class, the one with the smallest id.

    Rows that repeat an id count as copies, too. Rows without an id all stay.
    """
    classes = duplicate_classes(docs)
    others = stored(classes.where(F.col("class_id") < F.col("doc_id")).select("doc_id"), "duplicates")
    repeated = stored(docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1")
                      .select("doc_id"), "repeated-ids")
    kept = docs.join(broadcast_if_small(others), "doc_id", "left_anti")
    once = kept.join(broadcast_if_small(repeated), "doc_id", "left_anti")
    return once.unionByName(kept.join(broadcast_if_small(repeated), "doc_id", "left_semi")
                            .dropDuplicates(["doc_id"])).select(docs.columns)
