import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from adlens.llm import importance

SCHEMA = "doc_id long, text string, score string"


def features(text, most_words):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[n:n + k]) for k in range(1, most_words + 1) for n in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def by_hand(docs, target, most_words=1):
    """Every document's result, from counts of single features."""
    found = [(i, *features(text, most_words)) for i, text in docs]
    corpus = Counter(b for _, _, buckets in found for b in buckets)
    wanted = Counter(b for text in target for b in features(text, most_words)[1])
    S, T = corpus.total() + 10000, wanted.total() + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * S / ((corpus[b] + 1) * T)))
    rows = []
    for i, n_words, buckets in found:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        rows.append([i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n_words])
    may = sorted((-r[3], r[0]) for r in rows if r[4] >= 20)
    ranks = {i: n + 1 for n, (_, i) in enumerate(may[:10 * len(may) // 100])}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def made_up():
    rng = random.Random(3)
    text = lambda words, n: " ".join(rng.choices(words, k=n))
    common, rare = "The of and to Ünder 42 a-b it's".split(), "quantum lattice PHONON 格子 spin".split()
    docs = [(n, text(common + rare * (n % 5 == 0), rng.randrange(5, 80))) for n in range(300)]
    return docs + [(900, None), (901, ""), (902, "!? \n"), (903, "word " * 30000)], [text(common + rare * 3, 50) for _ in range(20)] + [None]


def test_equals_counts_by_hand(spark):
    docs, target = made_up()
    frame = spark.createDataFrame([(*d, "x") for d in docs], SCHEMA)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for most_words in (1, 2):
        found = importance.resampled(frame, wanted, most_words=most_words).collect()
        assert sorted(tuple(r) for r in found) == by_hand(docs, target, most_words)


def test_table_keeps_ngrams_with_equal_hashes_apart():
    words = [random.Random(n % 400).randbytes(5) for n in range(3000)]
    table = importance.NgramTable(words, hashed=lambda word: word[0] % 7)
    where = dict(zip(words, table.slots.tolist()))
    assert len({*where.values()}) == len({*words})
    assert all(table.slots[n] == where[word] for n, word in enumerate(words))
    assert {word: table.counts[slot] for word, slot in where.items()} == Counter(words)
    assert all(table.buckets[slot] == zlib.crc32(word) % 10000 for word, slot in where.items())


def test_no_rows_repeated_and_missing_ids(spark):
    none = spark.createDataFrame([], "text string")
    text = "a b c d e f g h i j k l m n o p q r s t u"
    docs = spark.createDataFrame([(1, text, ""), (1, text, ""), (None, text, ""), *((n, text, "") for n in range(2, 19))], SCHEMA)
    found = importance.resampled(docs, none).collect()
    assert len(found) == 20 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert importance.resampled(docs.limit(0), none).count() == 0
    assert np.array_equal(importance.bucket_counts(none), np.zeros(10000))
