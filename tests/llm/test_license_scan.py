import random
import re

from adlens.llm import license_scan as lic

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def by_hand(text):
    """Words and phrase places of a text, found with a plain search."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(WORD, lowered)
    places = [(n, t.label) for t in lic.PHRASES for n in range(len(words))
              if words[n:n + len(t.text.split())] == t.text.split()]
    starts = [n for n, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(2)
    parts = ["GNU", "gnu", "general", "public", "License", "license", "apache", "cc", "BY", "by", "mit", "é", "É",
             "-", ".", "\n", "cc by", "MIT License", "x1"]
    texts = [rng.choice([" ", "-"]).join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts += [None, "", "cc by " * 20000, "cc by", "cc by", "...", "\x00mit\x00license"]
    docs = spark.createDataFrame([(n, t, "clash", 1) for n, t in enumerate(texts)],
                                 "doc_id long, text string, labels string, found int")
    found = {r.doc_id: r for r in lic.license_summary(docs).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        row = found[n]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == by_hand(text)
        assert 0 <= row.score <= 1 and {*row.base_labels.split(",")} <= {*row.labels.split(","), ""}
    assert lic.license_summary(docs.limit(0)).count() == 0


def test_notices_need_their_key_phrase(spark):
    notice = " ".join(w.decode() for w in lic.words_of(next(t for t in lic.NOTICES if t.label == "bsd").text))
    rows = [(1, f"Intro. {notice}, and more"), (2, notice.replace("permitted", "allowed")),
            (3, notice.replace("source", "any")), (4, "use of binary forms is permitted")]
    found = {r.doc_id: (r.labels, r.score, r.n_base) for r in
             lic.license_summary(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    n = len(notice.split())
    assert found == {1: ("bsd", 1.0, 0), 2: ("bsd", (n - 1) / n, 0), 3: ("", 0.0, 0), 4: ("", 0.0, 0)}


def test_finds_every_notice_whatever_words_are_rare():
    rng = random.Random(4)
    vocabulary = sorted({w for t in (*lic.PHRASES, *lic.NOTICES) for w in lic.words_of(t.text)})
    for _ in range(20):
        index = lic.TemplateIndex(lic.PHRASES, lic.NOTICES, {w: rng.randrange(1000) for w in vocabulary})
        for notice in lic.NOTICES:
            before = rng.choices(vocabulary, k=rng.randrange(50))
            places = [*index.places([*before, *lic.words_of(f"Copyright 2020 {notice.text} End")])]
            assert (notice.label, len(before) + 2, 1.0, False) in places, notice.label


def test_notices_equal_a_plain_search():
    """Copies with some words changed: a notice is there if its key phrases are and another rare word."""
    rng = random.Random(5)
    index = lic.TemplateIndex((), lic.NOTICES, {})
    for _ in range(300):
        copied = [w for t in rng.sample(lic.NOTICES, 3) for w in lic.words_of(t.text)]
        words = [b"before"] * 300 + [w if rng.random() > 0.05 else b"changed" for w in copied]
        plain = set()
        for t in index.templates:
            for start in range(len(words)):
                if all(words[start + n:start + n + len(key)] == key for n, key in t.keys):
                    same = sum(a == b for a, b in zip(words[start:], t.words)) / len(t.words)
                    plain.add((t.label, start, same))
        found = {(label, start, score) for label, start, score, _ in index.places(words)}
        assert found <= plain and {p for p in plain if p[2] > 0.5} <= found
