import random

import numpy as np
import pytest
import xxhash

from adlens.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string"


def fingerprint_by_hand(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[n:n + 3]) for n in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def classes_by_hand(points, reach=2):
    """The smallest index that a chain of links leads to, with every pair compared."""
    labels = [*range(len(points))]
    changed = True
    while changed:
        changed = False
        for n, a in enumerate(points):
            for m, b in enumerate(points[:n]):
                if (a ^ b).bit_count() <= reach and labels[n] != labels[m]:
                    labels[n] = labels[m] = min(labels[n], labels[m])
                    changed = True
    return labels


def clustered(count, seed):
    """Made-up fingerprints: some alone, others a few bits away from an earlier one."""
    rng, points = random.Random(seed), [0]
    while len(points) < count:
        point = rng.getrandbits(64) if rng.random() < 0.4 else rng.choice(points[-30:])
        for _ in range(rng.randrange(5)):
            point ^= 1 << rng.randrange(64)
        points.append(point)
    return sorted({*points})


def test_fingerprints_equal_those_by_hand():
    words = [random.Random(1).choice("the The a of mat cat É 猫 runs".split()) for _ in range(400)]
    for text in ["", " \n\t", "One", "one  TWO", "a b\x0bc d e", " ".join(words), "again and again " * 50]:
        assert simhash.fingerprint(text) == fingerprint_by_hand(text)


@pytest.mark.parametrize("reach", [0, 2, 3])
def test_tree_finds_every_link(reach):
    points = clustered(900, seed=reach)
    found = simhash.linked(np.array(points, np.uint64), np.ones(len(points), bool), reach)
    assert found.tolist() == classes_by_hand(points, reach)


def test_shards_find_every_link(spark):
    points = clustered(1500, seed=9)
    signed = np.array(points, np.uint64).view(np.int64).tolist()
    found = simhash.fingerprint_classes(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), shard=100)
    classes = {}
    for point, label in found.collect():
        classes.setdefault(label, set()).add(point)
    expected = {}
    for point, label in zip(signed, classes_by_hand(points)):
        expected.setdefault(label, set()).add(point)
    assert sorted(map(sorted, classes.values())) == sorted(map(sorted, expected.values()))


def test_documents_and_odd_rows(spark):
    rng = random.Random(4)
    words = [rng.choice("abcdefghijklmnop") * rng.randrange(1, 5) for _ in range(3000)]
    texts = ["", None, "one", "ONE", " ".join(words), " ".join(words[:-1]), "x y z", "\n"]
    docs = spark.createDataFrame([(10 - n, text, "c") for n, text in enumerate(texts)] + [(None, "one", "c"), (3, "", "c")], SCHEMA)
    found = simhash.linked_documents(docs).collect()
    points = [fingerprint_by_hand(text) for text in [*texts, "one", ""]]
    ids = [10 - n for n in range(len(texts))] + [None, 3]
    labels = classes_by_hand(points)
    names = {label: min(i for i, other in zip(ids, labels) if other == label and i is not None) for label in labels}
    expected = [(i, f"{point:016x}", names[label]) for i, point, label in zip(ids, points, labels)]
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, expected))
    assert simhash.linked_documents(docs.limit(0)).count() == 0
