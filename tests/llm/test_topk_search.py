import itertools
import random

from adlens.llm.topk_search import top_matches


def brute_force(rows, every, top):
    whole = {i: [int(x * 256 // 1) for x in v] for i, v in rows}
    out = set()
    for q in (i for i in whole if i % every == 0):
        scored = sorted((-sum(a * b for a, b in itertools.zip_longest(whole[q], v, fillvalue=0)), i)
                        for i, v in whole.items() if i != q)
        out |= {(q, n, i, -s) for n, (s, i) in enumerate(scored[:top], 1)}
    return out


def matches(spark, rows, every=10, top=5):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    return {tuple(r) for r in top_matches(df, lambda i: i % every == 0, top=top).collect()}


def test_equals_brute_force_with_ties_and_short_vectors(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.0, -0.25, 0.0, 0.3, 0.7]) for _ in range(rng.choice([6, 6, 3]))])
            for i in range(700)]
    assert matches(spark, [(*r, "x") for r in rows]) == brute_force(rows, 10, 5)


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 1.0]), (1, [0.5, float("nan")]), (2, [float("inf"), 0.0]), (3, None),
            (4, [0.5, None]), (None, [9.0, 9.0]), (10, [0.1, 0.1]), (11, [-1.0, 2.0]), (11, [-1.0, 2.0])]
    usable = [(0, [1.0, 1.0]), (10, [0.1, 0.1]), (11, [-1.0, 2.0])]
    assert matches(spark, [(*r, None) for r in rows]) == brute_force(usable, 10, 5)


def test_huge_components_stay_exact(spark):
    rows = [(0, [2.0 ** 20, 1.0]), (1, [2.0 ** 20, 1.0]), (2, [2.0 ** 20, 1.00390625]), (3, [1e300, 0.0])]
    found = matches(spark, [(*r, None) for r in rows], top=3)
    assert found == {(0, 1, 3, 2 ** 63 - 1), (0, 2, 2, 2 ** 56 + 256 * 257), (0, 3, 1, 2 ** 56 + 65536)}


def test_empty_table(spark):
    assert matches(spark, []) == set()
