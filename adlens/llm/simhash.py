"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has a bit set where more than half of its shingles' hashes
have it set, so texts with most shingles in common differ in few bits. All pairs of
fingerprints within a few bits of each other are found exactly.

A vantage-point tree splits fingerprints by their Hamming distance to one of them:
the near half and the far half. By the triangle inequality, two fingerprints on
different sides are within reach of each other only if both lie close to the boundary.
The first levels of the tree divide the fingerprints into shards. One that lies close
to a boundary visits the shards beyond it too. Each shard then goes on splitting on
its own until few are left to compare with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.joins import broadcast_if_small
from adlens.llm.batches import text_slices
from adlens.llm.tables import stored
from adlens.operators.identity_graph import connected_components

SHINGLE_WORDS = 3
REACH = 2                 # bits by which linked fingerprints may differ
SHARD = 2048              # fingerprints at home in a shard, about
SAMPLED = 64              # of them, as many are looked at to choose the vantage points
MOST_SHARDS = 65_536      # beyond, shards grow: the driver holds SAMPLED fingerprints for each
LEAF = 64                 # so many are compared with each other
_AT_ONCE = 65_536         # shingles, or comparisons of a row, held at once

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str) -> int:
    """The 64-bit fingerprint of a text; 0 if it has no words.

    Shingles are runs of three words in lower case (A-Z only), repeats included. A
    text of one or two words is one shingle.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[n:] for n in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else [words]
    count = max(1, len(words) - SHINGLE_WORDS + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64, count)
    ones = sum(np.unpackbits(hashes[n:n + _AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
               for n in range(0, count, _AT_ONCE))
    return int(np.packbits(2 * ones > count).view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in text_slices(batch.column("text")):
            found = np.array([*map(fingerprint, texts)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(start, len(texts)), pa.array(found.view(np.int64))], ["id", "fingerprint"])


class Vantage(NamedTuple):
    """A branching of the tree; its sides are further ones, or the numbers of shards."""

    point: np.uint64
    radius: int
    near: Vantage | int | None = None
    far: Vantage | int | None = None


def vantage(points: np.ndarray, reach: int, draw: np.random.Generator) -> Vantage | None:
    """A point and a radius that halve the points about, with few of them close to the boundary.

    Nothing if more than half of them would have to visit the other side, as in a
    tight cluster: then it's cheaper to compare them with each other.
    """
    best, fewest = None, len(points) / 2
    for point in draw.choice(points, 6):
        distances = np.bincount(np.bitwise_count(points ^ point), minlength=65 + reach)
        inside = np.cumsum(distances)
        for radius in np.flatnonzero((inside >= len(points) / 4) & (inside <= len(points) * 3 / 4)):
            close = inside[min(radius + reach, 64)] - (inside[radius - reach] if radius >= reach else 0)
            if close / 2 < fewest:
                best, fewest = Vantage(point, int(radius)), close / 2
    return best


def sides(at: Vantage, points: np.ndarray, home: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the points go to the near and to the far side; those not at ``home`` here only visit.

    Of two points at home on different sides, the near one visits the far side.
    """
    distance = np.bitwise_count(points ^ at.point).astype(np.int64)
    near = distance <= np.where(home, at.radius, at.radius + reach)
    return near, distance > at.radius - reach


def _settled(at: Vantage, points: np.ndarray, home: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The points' numbers on the near and the far side, each with who is at home there."""
    near, far = sides(at, points, home, reach)
    inside = np.bitwise_count(points ^ at.point) <= at.radius
    for chosen, here in ((near, inside), (far, ~inside)):
        numbers = np.flatnonzero(chosen)
        yield numbers, home[numbers] & here[numbers]


def shard_tree(sample: np.ndarray, reach: int = REACH, sampled: int = SAMPLED) -> Vantage | int:
    """The upper levels of the tree, down to shards of ``sampled`` points of the sample; shards are numbered."""
    draw, shards = np.random.default_rng(5), iter(range(len(sample) + 1))

    def grown(points: np.ndarray) -> Vantage | int:
        at = vantage(points, reach, draw) if len(points) > 1.5 * sampled else None
        if at is None:
            return next(shards)
        inside = np.bitwise_count(points ^ at.point) <= at.radius
        return at._replace(near=grown(points[inside]), far=grown(points[~inside]))

    return grown(sample)


def _sharded(batches: Iterator[pa.RecordBatch], tree: Vantage | int, reach: int) -> Iterator[pa.RecordBatch]:
    """Every fingerprint once for its own shard and once for each that it visits."""
    for batch in batches:
        points = np.asarray(batch.column("fingerprint")).view(np.uint64)
        todo = [(tree, points, np.ones(len(points), dtype=bool))]
        while todo:
            at, points, home = todo.pop()
            if isinstance(at, Vantage):
                for side, (numbers, here) in zip((at.near, at.far), _settled(at, points, home, reach)):
                    if len(numbers):
                        todo.append((side, points[numbers], here))
            elif len(points):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(points), at, dtype=np.int32)),
                                                  pa.array(points.view(np.int64)), pa.array(home)],
                                                 ["shard", "fingerprint", "home"])


def _join(labels: np.ndarray, u: np.ndarray, v: np.ndarray) -> None:
    """Give linked numbers the smallest label of either, and whatever had the other label, too."""
    while len(u):
        first, second = labels[u], labels[v]
        apart = first != second
        u, v, first, second = u[apart], v[apart], first[apart], second[apart]
        np.minimum.at(labels, np.maximum(first, second), np.minimum(first, second))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def linked(points: np.ndarray, home: np.ndarray, reach: int = REACH) -> np.ndarray:
    """For each point, the number of the first one that a chain of links leads to.

    Links join points at ``home`` with all others in reach; two visitors have none here.
    """
    labels, draw = np.arange(len(points)), np.random.default_rng(6)
    todo = [(np.arange(len(points)), home)]
    while todo:
        numbers, here = todo.pop()
        owners = numbers[here]
        at = vantage(points[owners], reach, draw) if len(owners) > LEAF else None
        if at is not None:
            todo += [(numbers[chosen], stay) for chosen, stay in _settled(at, points[numbers], here, reach) if stay.any()]
            continue
        step = max(1, _AT_ONCE * 16 // max(1, len(numbers)))
        for n in range(0, len(owners), step):
            u, v = np.nonzero(np.bitwise_count(points[owners[n:n + step], None] ^ points[numbers]) <= reach)
            _join(labels, owners[n:n + step][u], numbers[v])
    return labels


def _shard_links(reach: int) -> Callable[[pa.Table], pa.Table]:
    def links(shard: pa.Table) -> pa.Table:
        """A link from each fingerprint to the smallest that it is joined to within the shard."""
        shard = shard.sort_by("fingerprint")
        points = shard.column("fingerprint").to_numpy()
        first = linked(points.view(np.uint64), shard.column("home").to_numpy(), reach)
        moved = np.flatnonzero(first != np.arange(len(points)))
        return pa.table({"u": points[moved], "v": points[first[moved]]})

    return links


def fingerprint_classes(fingerprints: DataFrame, reach: int = REACH, shard: int = SHARD) -> DataFrame:
    """``fingerprint, component``: every different fingerprint and the smallest one that a chain of links leads to."""
    different = stored(fingerprints.select("fingerprint").distinct(), "different-fingerprints")
    count = different.count()
    shards = min(max(1, count // shard), MOST_SHARDS)
    # By a hash, so that each run draws the same ones.
    share = min(1.0, shards * SAMPLED / max(1, count))
    drawn = different.where(F.pmod(F.xxhash64(F.lit(3), "fingerprint"), F.lit(2 ** 31)) < int(share * 2 ** 31))
    sample = np.array(sorted(row[0] for row in drawn.collect()), dtype=np.int64).view(np.uint64)
    sharded = different.mapInArrow(partial(_sharded, tree=shard_tree(sample, reach), reach=reach),
                                   "shard int, fingerprint bigint, home boolean")
    edges = stored(sharded.groupBy("shard").applyInArrow(_shard_links(reach), "u bigint, v bigint")
                   .distinct(), "fingerprint-links")
    nodes = different.withColumnRenamed("fingerprint", "id")
    return connected_components(nodes, edges).withColumnRenamed("id", "fingerprint")


def linked_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", reach: int = REACH) -> DataFrame:
    """``key, fingerprint, component_id`` for every row: its fingerprint in hexadecimal and its class.

    A class is named by the smallest key in it. Null texts and texts without words
    have the fingerprint zero and are linked like any other. A row without a key gets
    the class of its fingerprint; the class has no name if no row in it has a key.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    marked = stored(rows.mapInArrow(_fingerprints, "id bigint, fingerprint bigint"), "fingerprints")
    first = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "first-documents")
    classes = stored(first.join(fingerprint_classes(first, reach), "fingerprint"), "fingerprint-classes")
    names = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(classes.join(names, "component").select("fingerprint", "component_id"), "named-classes")
    return (marked.join(broadcast_if_small(named), "fingerprint")
            .select(F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the class of documents linked to it."""
    return linked_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
