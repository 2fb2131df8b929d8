import random
from collections import Counter

from pyspark.sql import functions as F

from adlens.llm import mixing


def targets_by_hand(sizes, weights=(5, 2, 1)):
    """Shares by weight; what is over three times a source's size is shared again until none is."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[n % 3] for n, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        level = left / max(1, sum(weight[s] for s in names if s not in full))
        over = {s for s in names if s not in full and weight[s] * level > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else weight[s] * level for s in names}
        full |= over


def made_up(spark, n=600):
    rng = random.Random(6)
    rows = []
    for i in range(n):
        source = rng.choice(["a"] * 6 + ["b", "é", "", None, "tiny"][:4 + (i % 50 == 0)])
        rows.append((i, rng.choice(["w ", "x\n\ty\x0b"]) * rng.randrange(300), source, "clash", 1))
    rows += [(n, None, "a", None, None), (n + 1, "\x85 one", "only", "c", 2), (5, rows[5][1], rows[5][2], "clash", 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, target string, block int")


def test_takes_words_near_the_targets(spark):
    rows, docs = made_up(spark)
    size = lambda text: len((text or "").encode().split())
    found = mixing.words_taken(docs).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((r[0], size(r[1])) for r in rows)
    totals = Counter()
    for row in rows:
        totals[row[2]] += size(row[1])
    targets, taken = targets_by_hand(totals), Counter()
    source = {row[0]: row[2] for row in rows}
    for r in found:
        s = source[r.doc_id]
        assert r.source_size == totals[s] and abs(r.target - targets[s]) < 1e-6 * (1 + targets[s])
        assert 0 <= r.taken <= 3 * r.size
        taken[s] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 2 for s in totals)
    assert sorted(map(str, found)) == sorted(map(str, mixing.words_taken(docs.repartition(5)).collect()))


def test_any_stretch_of_the_schedule_is_mixed(spark):
    targets = spark.createDataFrame([("a", 50000.0), ("b", 30000.0), (None, 20000.0), ("none", 0.0)],
                                    "source string, target double")
    rows = sorted(mixing.schedule(targets, block_words=10).collect())
    assert Counter(r.source for r in rows) == {"a": 5000, "b": 3000, None: 2000}
    for s in ("a", "b", None):
        blocks = [r.block for r in rows if r.source == s]
        assert sorted(blocks) == list(range(len(blocks)))
    for start in range(0, 9500, 500):
        held = Counter(r.source for r in rows[start:start + 500])
        assert abs(held["a"] - 250) <= 6 and abs(held["b"] - 150) <= 6


def test_mixed_documents_are_whole(spark):
    rows, docs = made_up(spark)
    found = mixing.mixed_documents(spark, docs, "")
    assert found.columns == docs.columns
    times = Counter(map(tuple, found.collect()))
    assert set(times) <= set(rows) and max(times.values()) <= 6      # one document is there twice
    assert mixing.mixed_documents(spark, docs.limit(0), "").count() == 0
    assert mixing.words_taken(docs.limit(0)).count() == 0
    assert mixing.words_taken(docs.withColumn("text", F.lit(None).cast("string"))).agg(F.sum("taken")).first()[0] == 0


def test_any_long_stretch_of_the_written_mix_holds_the_sources_near_their_weights(spark):
    size = F.col("id") % 97 * 3 + 5
    docs = spark.range(20000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), size.cast("int")).alias("text"),
        F.when(F.col("id") % 2 == 0, "a").when(F.col("id") % 5 < 3, "b").otherwise("c").alias("source"))
    rows = [(r.source, len(r.text) // 2) for r in mixing.mixed_documents(spark, docs, "").collect()]
    target = {r.source: r.target for r in mixing.source_targets(mixing.sized(docs)).collect()}
    total, stretches = sum(n for _, n in rows), 10
    held = [Counter() for _ in range(stretches + 1)]
    passed = 0
    for source, n in rows:
        held[passed * stretches // total][source] += n
        passed += n
    for stretch in held[:stretches]:
        for source, words in target.items():
            assert abs(stretch[source] / sum(stretch.values()) - words / sum(target.values())) < 0.05
