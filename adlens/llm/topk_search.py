"""Exact top-k search by inner product, pruned block by block.

Vectors are packed into segments, each a run of blocks. A block keeps the
largest and smallest value of every term (dimension), and their sum over a
query's terms bounds the score of every vector in the block. For each query the
blocks are taken in descending order of that bound and scored through the
block's own rows, until the bound falls below the k-th best score so far. The
result is exact: a block is left out only when nothing in it can enter the top k.

Queries are packed too, and each pack meets each segment once, so a task holds
one pack and one segment however large the tables are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.batches import list_column

SEGMENT_ROWS = 8192
QUERY_ROWS = 1024
BLOCK_ROWS = 128
TOP = 5
QUERY_EVERY = 50
SCALE = 256

_PACK = "ids array<bigint>, cells binary, width int"
_HITS = "query_id bigint, vec_id bigint, score bigint"
_EXACT = 2.0 ** 53        # whole numbers up to here are exact in a double
_LONG = 2 ** 63 - 1


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``id, cells``: each component x as floor(scale * x), one row for each id.

    Vectors that are null or hold a null or non-finite component are left out,
    as are rows without an id. When an id has several vectors, the largest in
    array order counts.
    """
    def whole(x: Column) -> Column:
        scaled = F.lit(float(scale)) * x
        # floor() gives a long; a double beyond that range has no fraction left.
        return F.when(F.abs(scaled) < 2.0 ** 62, F.floor(scaled).cast("double")).otherwise(scaled)

    finite = F.forall("cells", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.select(F.col(id_col).cast("long").alias("id"),
                           F.col(vector_col).cast("array<double>").alias("cells"))
            .where(F.col("id").isNotNull() & F.col("cells").isNotNull() & finite)
            .select("id", F.transform("cells", whole).alias("cells"))
            .groupBy("id").agg(F.max("cells").alias("cells")))


def _packed(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Packs of at most ``rows`` vectors as one matrix each; short vectors end in zeros."""
    for batch in batches:
        flat, lengths = list_column(batch.column("cells"))
        ids = np.asarray(batch.column("id"))
        width = int(lengths.max(initial=0))
        cells = np.zeros((len(ids), width))
        cells[np.arange(width) < lengths[:, None]] = flat
        # Vectors that peak in the same term stand together, which keeps the blocks' maxima tight.
        order = np.argsort(np.abs(cells).argmax(axis=1), kind="stable") if width else np.arange(len(ids))
        for start in range(0, len(ids), rows):
            part = order[start:start + rows]
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([ids[part]], pa.list_(pa.int64())),
                "cells": pa.array([cells[part].tobytes()], pa.binary()),
                "width": pa.array([width], pa.int32())})


def _matrix(cells: bytes, width: int, rows: int, to_width: int) -> np.ndarray:
    found = np.frombuffer(cells).reshape(rows, width)
    return np.pad(found, ((0, 0), (0, to_width - width)))


def best_in_segment(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                    ids: np.ndarray, top: int, block_rows: int = BLOCK_ROWS,
                    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's ``top`` best ids and scores among ``vectors``, its own id left out."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    if largest >= _EXACT:
        # Too large for exact doubles: the same search on Python's unbounded integers.
        queries, vectors = (np.vectorize(int, otypes=[object])(m) for m in (queries, vectors))
    starts = np.arange(0, len(ids), block_rows)
    maxima = np.maximum.reduceat(vectors, starts, axis=0)
    minima = np.minimum.reduceat(vectors, starts, axis=0)
    bounds = np.maximum(queries, 0) @ maxima.T + np.minimum(queries, 0) @ minima.T
    for query, query_id, bound in zip(queries, query_ids, bounds):
        best_ids, best = np.empty(0, np.int64), np.empty(0, vectors.dtype)
        for block in np.argsort(-bound, kind="stable"):
            if len(best) == top and bound[block] < best[-1]:
                break
            rows = slice(starts[block], starts[block] + block_rows)
            scores, found = vectors[rows] @ query, ids[rows]
            worth = found != query_id
            if len(best) == top:
                worth &= (scores >= best[-1]).astype(bool)
            if worth.any():
                best_ids = np.concatenate([best_ids, found[worth]])
                best = np.concatenate([best, scores[worth]])
                order = np.lexsort((best_ids, -best))[:top] if best.dtype != object else \
                    np.array(sorted(range(len(best)), key=lambda i: (-best[i], best_ids[i]))[:top])
                best_ids, best = best_ids[order], best[order]
        yield query_id, best_ids, best


def _search(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            width = max(row["width"], row["query_width"])
            queries = _matrix(row["query_cells"], row["query_width"], len(row["query_ids"]), width)
            vectors = _matrix(row["cells"], row["width"], len(row["ids"]), width)
            hits = [(q, i, max(-_LONG, min(_LONG, int(s))))
                    for q, ids, scores in best_in_segment(queries, np.array(row["query_ids"]), vectors,
                                                          np.array(row["ids"]), top)
                    for i, s in zip(ids.tolist(), scores.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*hits) if hits else ([], [], []))],
                ["query_id", "vec_id", "score"])


def top_matches(vectors: DataFrame, is_query: Callable[[Column], Column], id_col: str = "vec_id",
                vector_col: str = "embedding", top: int = TOP, scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``top`` best matches of every query.

    ``is_query`` picks the queries by their id; every other vector is a candidate.
    Components are taken as floor(scale * x), scores are whole inner products
    (beyond a long: its limit) and ties go to the smaller id. Vectors shorter
    than others count as ending in zeros; ``whole_vectors`` says which take no
    part. An empty table gives an empty result.
    """
    whole = whole_vectors(vectors, id_col, vector_col, scale)
    segments = whole.mapInArrow(partial(_packed, rows=SEGMENT_ROWS), _PACK)
    queries = (whole.where(is_query(F.col("id")))
               .mapInArrow(partial(_packed, rows=QUERY_ROWS), _PACK)
               .toDF("query_ids", "query_cells", "query_width"))
    hits = queries.crossJoin(segments).mapInArrow(partial(_search, top=top), _HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector of ``embeddings`` among all others."""
    return top_matches(spark.read.parquet(f"{tables_dir}/embeddings.parquet"),
                       lambda vec_id: vec_id % QUERY_EVERY == 0)
