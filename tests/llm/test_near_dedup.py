import random

import numpy as np

from adlens.llm import near_dedup as near


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))} if words else set()


def classes_by_hand(rows, similarity=0.8):
    """Components over all pairs, compared one by one."""
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [(i, shingle_set(text)) for i, text in rows]
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and len(a & b) >= similarity * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i in parent}


def made_up(seed=2):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(2, 8)))
    passage = [word() for _ in range(60)]
    texts = []
    for n in range(60):
        words = [word() for _ in range(rng.randrange(40, 200))]
        if n % 3 == 0:
            words[10:10] = passage                     # many texts share a passage and are no copies
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 2, 25 if n < 4 else 3])):
            changed = list(words)
            for _ in range(rng.randrange(0, 4)):
                changed[rng.randrange(len(changed))] = word()
            texts.append(" ".join(changed))
    texts += ["one two", "One  two\n", "one", "the same word " * 3000, "the same word " * 2500, None, "", " \n", None]
    rng.shuffle(texts)
    return [(5 * n, text) for n, text in enumerate(texts)]


def test_signatures_agree_as_often_as_the_sets_are_similar():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2 ** 63, 300).astype(np.uint64)
    first, second = rng.uniform(0.1, 6, 300), rng.uniform(0.1, 6, 300)
    second[:150] = first[:150]
    names = near.dart_signatures(np.repeat([0, 1], 300), np.tile(elements, 2), np.concatenate([first, second]), 2,
                                 coordinates=4000, darts=60000)
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert abs((names[0] == names[1]).mean() - similarity) < 0.03


def test_a_signature_depends_on_its_own_text_only():
    texts = [(text or "").lower().encode().split() for _, text in made_up()]
    together = near.dart_signatures(*near.shingles(texts), len(texts))
    for n in (0, 17, len(texts) - 1):
        assert (near.dart_signatures(*near.shingles([texts[n]]), 1)[0] == together[n]).all()


def test_classes_equal_brute_force(spark):
    rows = made_up()
    docs = spark.createDataFrame([(i, t, "c") for i, t in rows], "doc_id long, text string, content string")
    found = {r.doc_id: r.class_id for r in near.duplicate_classes(docs).collect()}
    assert found == classes_by_hand(rows)
    kept = near.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*found.values()})


def test_pairs_within_a_crowd_that_shares_a_passage(spark):
    """All texts share three quarters of their words; each is similar to one other only."""
    rng = random.Random(7)
    some = lambda n: ["".join(rng.choices("abcdefgh", k=7)) for _ in range(n)]
    passage, rows = some(300), []
    for n in range(150):
        own = some(100)
        rows += [(2 * n, " ".join(passage + own)), (2 * n + 1, " ".join(passage + own[:60] + some(40)))]
    found = near.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == classes_by_hand(rows) == {n: n - n % 2 for n in range(300)}


def test_pairs_that_meet_in_one_bucket_only(spark):
    rng = random.Random(8)
    some = lambda n: ["".join(rng.choices("abcdefgh", k=7)) for _ in range(n)]
    rows = []
    for n in range(20):
        own = some(100)
        rows += [(2 * n, " ".join(own)), (2 * n + 1, " ".join(own[:95] + some(5)))]
    docs = spark.createDataFrame(rows, "id long, text string")
    signed = docs.mapInArrow(near._signed, near.SIGNED).persist()
    shared = signed.selectExpr("1L band", "id", "1L central", "bits")
    found = near._linked_classes(shared, signed.select("id", "sketch"),
                                 docs.mapInArrow(near._shingled, "id bigint, shingles array<int>"), 0.8)
    assert {tuple(r) for r in found.select("id", "component").collect()} == {(n, n - n % 2) for n in range(40)}


def test_repeated_and_missing_ids(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, None), (3, None), (3, None)],
                                 "doc_id long, text string")
    assert {tuple(r) for r in near.duplicate_classes(docs).collect()} == {(1, 1), (2, 1), (3, 3)}
    assert sorted((r.doc_id or 0, r.text) for r in near.distinct_documents(spark, docs, "").collect() if r.text) == \
        [(0, text), (1, text)]
    assert near.distinct_documents(spark, docs.limit(0), "").count() == 0


def test_classes_are_looked_up_once_for_each_document(spark, monkeypatch):
    """Copies with one changed word share most of their buckets; the class search joins documents, not buckets."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=7)) for _ in range(200)]
    rows = [(n, " ".join(words[:n] + ["changed"] + words[n + 1:])) for n in range(60)]
    looked_up = []
    join = type(spark.range(1)).join

    def counted(self, other, on=None, how=None):
        if on == "id" and how == "left" and "component" in other.columns:
            looked_up.append(self.count())
        return join(self, other, on, how)

    monkeypatch.setattr(type(spark.range(1)), "join", counted)
    found = near.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0}
    assert looked_up and max(looked_up) <= len(rows)
