import random
from collections import Counter, defaultdict

from adlens.llm import line_dedup
from tests.llm.test_near_dedup import classes_by_hand


def by_hand(rows, most=line_dedup.MOST_PAGES, least=line_dedup.LEAST_PAGES):
    """Lines in too many of a site's texts, counted by text and then by class of near-duplicates."""
    tidy = lambda line: line.replace("\t", " ").replace("\r", " ").strip(" ")
    texts = {(site, text) for _, text, site in rows}
    pages = Counter(site for site, _ in texts)
    lines = {(site, text): {(site, tidy(line)) for line in (text or "").split("\n") if tidy(line)}
             for site, text in texts}
    over = lambda carriers: {k for k, n in carriers.items() if n >= least and n > most * pages[k[0]]}
    common = over(Counter(k for found in lines.values() for k in found))
    carrying = sorted({text for (_, text), found in lines.items() if found & common})
    alike = classes_by_hand(list(enumerate(carrying)))
    number = {text: n for n, text in enumerate(carrying)}
    common = over(Counter(k for k, _ in {(k, alike[number[text]]) for (_, text), found in lines.items()
                                         for k in found & common}))
    return [(i, text if text is None else "\n".join(
        line for line in text.split("\n") if (site, tidy(line)) not in common)) for i, text, site in rows]


def made_up(seed=1):
    rng = random.Random(seed)
    shared = ["Home | About", "All rights reserved.", " Home | About\r", "Quoted everywhere", "", " "]
    rows = []
    for n in range(500):
        lines = [rng.choice(shared[:3] if n % 3 else shared[3:]) if rng.random() < 0.3 else f"own {rng.random()}"
                 for _ in range(rng.randrange(8))]
        rows.append((n, "\n".join(lines), rng.choice(["hot", "hot", "hot", "b.com", "", None])))
    rows += [(500, None, "hot"), (501, "x\n" * 20000, "tiny"), (501, "x\n" * 20000, "tiny"), (502, "x", "tiny")]
    return rows


def test_equals_a_plain_count(spark):
    rows = made_up()
    docs = spark.createDataFrame([(*r, 7, "clash") for r in rows],
                                 "doc_id long, text string, source string, n_chars long, site string")
    found = line_dedup.cleaned_documents(spark, docs, "")
    assert found.schema == docs.schema or found.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in found.collect()) == Counter(by_hand(rows))
    assert {r.site for r in found.collect()} == {"clash"}
    changed = defaultdict(set)
    for r in found.collect():
        changed[r.text == dict((i, t) for i, t, _ in rows)[r.doc_id]].add(r.n_chars == len(r.text or ""))
    assert changed[False] == {True}
    assert line_dedup.cleaned_documents(spark, docs.limit(0), "").count() == 0


def test_copies_of_one_text_keep_their_lines(spark):
    """More than a third of the site is one text, an eighth is near-duplicates, and other pages have a footer."""
    rng = random.Random(4)
    sentence = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(12))
    base, near, footer = ([sentence() for _ in range(15)] for _ in range(3))
    rows = ["\n".join(base)] * 150
    for _ in range(50):
        changed = list(near)
        changed[rng.randrange(15)] += " changed" + str(rng.random())
        rows.append("\n".join(changed))
    rows += ["\n".join([sentence(), sentence(), *footer[:n % 3 == 0]]) for n in range(200)]
    docs = spark.createDataFrame([(n, text, "one") for n, text in enumerate(rows)],
                                 "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in line_dedup.cleaned_documents(spark, docs, "").collect()}
    assert all(found[n] == rows[n] for n in range(200))
    assert not any(footer[0] in text for text in found.values())


def test_lines_in_a_few_of_a_hundred_texts_go(spark):
    rng = random.Random(5)
    planted = {f"Planted in every {every}th text": every for every in (20, 30, 50)}
    rows = []
    for n in range(1000):
        own = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(12)) for _ in range(4)]
        rows.append((n, own, [line for line, every in planted.items() if n % every == 0] + ["Quoted"] * (n % 250 == 0)))
    docs = spark.createDataFrame([(n, "\n".join(own + more), "one") for n, own, more in rows],
                                 "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in line_dedup.cleaned_documents(spark, docs, "").collect()}
    assert found == {n: "\n".join(own + [line for line in more if line not in planted]) for n, own, more in rows}
