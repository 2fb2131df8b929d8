import os
import random
import re
from collections import Counter

from adlens.llm import quality_rules as quality


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[n:n + 5]) for n in range(len(words) - 4)]
    held = Counter(windows)
    repeated = {n + k for n, w in enumerate(windows) if held[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def odd_documents():
    rng = random.Random(4)
    parts = ["a", "b", "é😀", "#", "%x", "\n", "\n", "\t", "\r", "\x0b", " ", "\x85", "\x1c", "a b a b"]
    texts = [rng.choice(["", " "]).join(rng.choices(parts, k=rng.randrange(60))) for _ in range(500)]
    return [*texts, None, "", "w " * 30000, "same\nsame\nsame", "same\nsame\nsame", "a b c d e a b c d e"]


def test_statistics_equal_a_plain_count(spark):
    texts = odd_documents()
    docs = spark.createDataFrame([(n, t, 9) for n, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r[0]: tuple(r[1:]) for r in quality.rule_statistics(docs).collect()}
    assert found == {n: by_hand(text) for n, text in enumerate(texts)}


def test_forest_finds_what_good_rows_are_not(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randrange(3, 9)))
    texts = [" ".join(word() + "#" * (n % 10 == 0) * 2 for _ in range(60)) for n in range(600)]
    docs = spark.createDataFrame([*enumerate(texts), (600, "short"), (601, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 10 > 0)) for n in range(300)] + [(5, None), (None, 1)],
                                   "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.judged(quality.rule_statistics(docs), labels).collect()}
    assert rows[600].base_failed and rows[601].base_failed and not rows[601].kept
    assert not any(rows[n].kept for n in range(0, 600, 10))
    assert sum(rows[n].kept for n in range(600) if n % 10) >= 530


def test_without_labels_only_the_rules_judge(spark):
    docs = spark.createDataFrame([(1, " ".join("abcdefghijkl")), (2, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality.judged(quality.rule_statistics(docs), none)
    assert {r.doc_id: r.kept for r in judged.collect()} == {1: True, 2: False}
    assert quality.judged(quality.rule_statistics(docs.limit(0)), none).count() == 0


def test_labelled_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = quality.document_quality(spark, sf001).join(labels, "doc_id").where("not base_failed").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.2 * len(bad)
