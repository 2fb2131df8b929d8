"""A manifest that vouches for every row of a table by one digest.

Every row is a leaf. The leaves of a group, in key order, form a tree in which up to
sixteen neighbours have one parent, and the groups' top nodes form another tree on
top of these. Whoever holds the root can check any single row against it with the
digests of the nodes beside its way up.

A level of all trees is made in one step: conditional aggregates spread the children
of each parent into one column for each slot. All columns joined together give the
parent's digest; those before and after a child's own column are its siblings. Each
level has a sixteenth of the rows of the one below, and no group's rows ever meet in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.joins import broadcast_if_small
from adlens.llm.tables import null_safe_join, stored
from adlens.operators.ordering import with_global_position

FANOUT = 16
_SIBLINGS = "array<struct<before: string, after: string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields: ``-`` for null, else the text's length in bytes, a colon and the text."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf's digest leads to beside the given siblings."""
    return F.aggregate(siblings, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def siblings_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings on a leaf's way up, from left to right on each level."""
    levels = F.transform(siblings, lambda beside: F.concat(beside["before"], beside["after"]))
    return F.sha2(F.array_join(levels, ""), 256)


def _joined(slots: range) -> Column:
    return F.concat(F.lit(""), *(F.coalesce(F.col(f"slot{n}.digest"), F.lit("")) for n in slots))


def _grown(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``tree, digest`` of every tree's top node, and the parents of each level from the lowest on.

    ``leaves`` are ``tree, place, size, node``: places count from 0, ``size`` is the
    tree's number of leaves and ``node`` a struct that starts with the ``digest``.
    """
    nodes, tops, levels = leaves, leaves.where("size = 1").select("tree", "node.digest"), []
    while True:
        nodes = nodes.where("size > 1")
        slot = F.col("place") % FANOUT
        spread = [F.max(F.when(slot == n, F.col("node"))).alias(f"slot{n}") for n in range(FANOUT)]
        parents = stored(nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"))
                         .agg(F.ceil(F.max("size") / FANOUT).alias("size"), *spread), "manifest-level")
        if parents.isEmpty():
            return stored(tops, "manifest-tops"), levels
        levels.append(parents)
        nodes = parents.select("tree", "place", "size",
                               F.struct(F.sha2(_joined(range(FANOUT)), 256).alias("digest")).alias("node"))
        tops = tops.unionByName(nodes.where("size = 1").select("tree", "node.digest"))


def _ways_up(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, node, siblings, top`` of every leaf; ``above`` has ``tree, siblings, top`` of the trees' top nodes."""
    ways = None
    for depth, parents in reversed([*enumerate(levels)]):
        known = parents.where("size = 1").join(above, "tree")
        if ways is not None:
            known = known.unionByName(parents.where("size > 1").join(ways.drop("node"), ["tree", "place"]))
        children = F.array(*(F.struct(
            F.lit(n).alias("slot"), F.col(f"slot{n}").alias("node"),
            F.struct(_joined(range(n)).alias("before"), _joined(range(n + 1, FANOUT)).alias("after")).alias("beside"))
            for n in range(FANOUT)))
        found = (known.select("tree", "place", "siblings", "top",
                              F.explode(F.filter(children, lambda child: child["node"].isNotNull())).alias("child"))
                 .select("tree", (F.col("place") * FANOUT + F.col("child.slot")).alias("place"), "child.node",
                         F.concat(F.array("child.beside"), "siblings").alias("siblings"), "top"))
        ways = stored(found, "manifest-ways") if depth else found
    alone = leaves.where("size = 1").join(above, "tree").select("tree", "node", "siblings", "top")
    return alone if ways is None else alone.unionByName(ways.drop("place"))


def manifest(rows: DataFrame, fields: list[str], group: str, key: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``key, leaf, subroot, root, siblings`` and the columns to ``keep``, for every row.

    ``fields`` make the leaf. Leaves stand in order of ``key``, nulls first; equal keys
    in order of their digests. Groups stand in the order of their bytes, null first as
    a group of its own. Repeated rows are leaves of their own. A table without rows
    has no root and gives no rows.
    """
    # One row for each leaf, its text already reduced to the digest.
    kept = F.struct(leaf_digest(*(F.col(name) for name in fields)).alias("digest"), F.col(key).alias("key"),
                    *(F.col(name).alias(f"keep{n}") for n, name in enumerate(keep)))
    leaves = stored(rows.select(F.col(group).alias("group"), kept.alias("node")), "manifest-leaves")
    order = [F.col("group").asc_nulls_first(), F.col("node.key").asc_nulls_first(), F.col("node.digest").asc()]
    numbered = stored(with_global_position(leaves, order), "manifest-numbered")
    # A tree is named by the position of its first leaf, which keeps the groups' order.
    trees = stored(numbered.groupBy("group").agg(F.min("pos").alias("tree"), F.count("*").alias("size")), "manifest-trees")
    placed = (null_safe_join(numbered, broadcast_if_small(trees), ("group",))
              .select("tree", (F.col("pos") - F.col("tree")).alias("place"), "size", "node"))
    subroots, levels = _grown(placed)

    upper = stored(with_global_position(subroots, [F.col("tree")])
                   .select(F.lit(0).alias("tree"), (F.col("pos") - 1).alias("place"), F.lit(subroots.count()).alias("size"),
                           F.struct("digest", F.col("tree").alias("key")).alias("node")), "manifest-subroots")
    roots, upper_levels = _grown(upper)
    no_siblings = F.array().cast(_SIBLINGS)
    above = _ways_up(upper, upper_levels, roots.select("tree", no_siblings.alias("siblings"), F.col("digest").alias("top")))
    above = stored(above.select(F.col("node.key").alias("tree"), "siblings",
                                F.struct(F.col("node.digest").alias("subroot"), F.col("top").alias("root")).alias("top")),
                   "manifest-groups")
    return (_ways_up(placed, levels, above)
            .select(F.col("node.key").alias(key), F.col("node.digest").alias("leaf"), "top.subroot", "top.root", "siblings",
                    *(F.col(f"node.keep{n}").alias(name) for n, name in enumerate(keep))))
