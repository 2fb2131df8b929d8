import hashlib

import pytest
from pyspark.sql import functions as F

from adlens.llm.merkle_manifest import folded_root, leaf_digest, manifest, siblings_digest

FIELDS = ["id", "site", "text"]
SCHEMA = "id long, site string, text string, keep string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climbed(nodes):
    """The top node over a list of nodes, and each one's siblings on the way, level by level."""
    ways, where = [[] for _ in nodes], [*range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[n:n + 16] for n in range(0, len(nodes), 16)]
        for n, at in enumerate(where):
            run = runs[at // 16]
            ways[n].append("".join(run[:at % 16] + run[at % 16 + 1:]))
        where, nodes = [at // 16 for at in where], [sha("".join(run)) for run in runs]
    return (nodes or [None])[0], ways


def by_hand(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climbed([leaf(r) for r in groups[name]]) for name in names]
    root, upper = climbed([top for top, _ in trees])
    return sorted((r[0] or -1, leaf(r), trees[n][0], root, sha("".join(way + upper[n])))
                  for n, name in enumerate(names) for r, way in zip(groups[name], trees[n][1]))


def rows(*groups):
    return [(n * 3, name, f"text {n} of {name}", None) for name, size in groups for n in range(size)]


@pytest.mark.parametrize("made", [
    rows(("b", 17), (None, 3), ("é", 1), ("", 2), ("a", 600), ("B", 257), ("c", 32), *((f"site {n}", 1) for n in range(20))),
    [(1, "a", None, None), (1, "a", None, None), (None, "a", "x", None), (None, "a", None, None), (2, "a", "", None)],
], ids=["many groups and levels", "nulls and repeats"])
def test_equals_a_tree_built_by_hand(spark, made):
    found = manifest(spark.createDataFrame(made, SCHEMA), FIELDS, "site", "id").select(
        "*", siblings_digest(F.col("siblings")).alias("proof"),
        folded_root(F.col("leaf"), F.col("siblings")).alias("folded")).collect()
    assert sorted((-1 if r.id is None else r.id or -1, r.leaf, r.subroot, r.root, r.proof) for r in found) == by_hand(made)
    assert all(r.folded == r.root for r in found)


def test_a_changed_row_leads_elsewhere(spark):
    docs = spark.createDataFrame(rows(("a", 40), ("b", 2)), SCHEMA)
    later = F.when(F.col("id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    made = manifest(docs.withColumn("keep", leaf_digest(F.col("id"), F.col("site"), later)), FIELDS, "site", "id", ("keep",))
    found = made.select("id", (folded_root(F.col("keep"), F.col("siblings")) == F.col("root")).alias("same")).collect()
    assert len(found) == 42 and all(r.same == (r.id % 2 == 1) for r in found)


def test_no_rows(spark):
    assert manifest(spark.createDataFrame([], SCHEMA), FIELDS, "site", "id").count() == 0
