"""Stitching device ids into identities by connected components.

Ids are nodes; the ids of one event are linked. Each event adds a star (every
id to the event's smallest id), never all pairs, so an event with k ids adds
k - 1 edges. Components are found with the alternating large-star / small-star
rounds of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014), which converge in O(log^2 n) rounds; each round is two
aggregates and two joins. Every round's edges are stored in the session's
shared folder, which cuts the lineage and lets a lost executor's work be
recovered from storage instead of recomputed from the first round. It also
tells the planner their size, so few links need few tasks and files.
At convergence every node points at the smallest id of its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import identity as ID
from adlens.sinks.tables import kept, stored, stored_result

MAX_ROUNDS = 64
# Nodes that a task joins at once; beyond them it starts afresh, so its memory stays bounded.
TASK_NODES = 200_000


def id_edges(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct nodes and star edges (u > v, v the event's smallest id).

    The edges are stored, as the search reads them several times.
    """
    ids = log.select(F.array_distinct(ID.device_ids()).alias("ids")).where(F.size("ids") > 0)
    nodes = ids.select(F.explode("ids").alias("id")).distinct()
    starred = ids.select(F.array_min("ids").alias("v"), F.explode("ids").alias("u"))
    edges = stored(starred.where(F.col("u") != F.col("v")).select("u", "v").distinct(), "id-edges")
    return nodes, edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it.

    ``moved`` says whether an edge is new. The smallest neighbours are stored
    before the join: above an aggregate, or a kept one, adaptive execution could
    not split a hub's edges over several tasks.
    """
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "smallest-around")
    return (both.join(smallest, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"), (F.col("m") != F.col("u")).alias("moved"))
            .groupBy("u", "v").agg(F.max("moved").alias("moved")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and itself, to the smallest of them (edges have u > v)."""
    edges = kept(edges)
    smallest = stored(edges.groupBy("u").agg(F.min("v").alias("m"), F.max("moved").alias("moved")), "smallest-below")
    others = (edges.join(smallest.select("u", "m"), "u").where(F.col("v") != F.col("m"))
              .select(F.col("v").alias("u"), F.col("m").alias("v"), F.lit(True).alias("moved")))
    return (others.unionByName(smallest.select("u", F.col("m").alias("v"), "moved"))
            .groupBy("u", "v").agg(F.max("moved").alias("moved")))


def connected_components(nodes: DataFrame, edges: DataFrame,
                         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``id, component``: the smallest id of each node's component.

    ``edges`` are distinct pairs u > v. A round in which no edge moves leaves
    the edges as they were, which ends the search without comparing them.
    """
    current = edges.select("u", "v")
    for _ in range(max_rounds):
        current = stored_result(lambda: _small_star(_large_star(current)), "stars")
        if current.where("moved").isEmpty():
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    parent = current.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return (nodes.join(parent, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def _task_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every node among a task's edges to the smallest one that these edges lead to."""
    parent: dict = {}

    def root(node):
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = parent[above]
            node = above
        return node

    def stars(schema: pa.Schema) -> pa.RecordBatch:
        pairs = [(node, root(node)) for node in parent]
        linked = [(u, v) for u, v in pairs if u != v]
        return pa.RecordBatch.from_arrays(
            [pa.array([pair[n] for pair in linked], schema.field(n).type) for n in range(2)], ["u", "v"])

    schema = None
    for batch in batches:
        schema = batch.schema
        for u, v in zip(batch.column("u").to_pylist(), batch.column("v").to_pylist()):
            low, high = sorted((root(u), root(v)))
            parent[high] = low
        if len(parent) >= TASK_NODES:
            yield stars(schema)
            parent.clear()
    if parent:
        yield stars(schema)


def linked_components(links: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``id, component`` of all nodes with a link, each link a pair ``u, v``.

    Every task joins what its own links connect. While nodes still belong to different
    parts in different tasks, each link's ends go to the smallest node known to either
    of them. A round shuffles the links once, and few links stay in few tasks.
    """
    current = links.select("u", "v")
    for _ in range(max_rounds):
        current = stored(current.mapInArrow(_task_stars, current.schema), "task-stars")
        ends = current.select(F.col("u").alias("id"), "v").union(current.select("v", "v"))
        smallest = kept(ends.groupBy("id").agg(F.min("v").alias("component"), F.max("v").alias("other")))
        if smallest.where("component < other").isEmpty():
            return smallest.select("id", "component")
        known = smallest.select("id", "component")
        current = (current.join(known.toDF("u", "a"), "u").join(known.toDF("v", "b"), "v")
                   .select(F.explode(F.array("u", "v")).alias("u"), F.least("a", "b").alias("v")))
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def device_identity_graph(log: DataFrame) -> DataFrame:
    nodes, edges = id_edges(log)
    return connected_components(nodes, edges)


def stitched_profiles(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """Sum per-user tag weights per identity.

    Profiles are already reduced to one row per (user, tag); every event of a
    user belongs to the user's component, so summing those rows per component
    equals counting events per component, with far less data in the shuffle.
    """
    comp = components.select(F.col("id").alias("user_id"), "component")
    return (profiles.join(comp, "user_id")
            .groupBy("component", "tag").agg(F.sum("weight").alias("weight")))
