import random

from pyspark.sql import functions as F

from adlens.operators import identity_graph
from adlens.operators.identity_graph import linked_components


def found(spark, links, parts, **options):
    rows = spark.createDataFrame(links, "u long, v long").repartition(parts)
    return {r.id: r.component for r in linked_components(rows, **options).collect()}


def by_hand(links):
    smallest = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for u, v in links:
            low = min(smallest[u], smallest[v])
            changed |= smallest[u] != low or smallest[v] != low
            smallest[u] = smallest[v] = low
    return smallest


def test_random_links_in_many_tasks(spark):
    draw = random.Random(5)
    links = [tuple(sorted(draw.sample(range(400), 2), reverse=True)) for _ in range(220)]
    assert found(spark, links + links[:20], 16) == by_hand(links)


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    monkeypatch.setattr(identity_graph, "TASK_NODES", 2)      # tasks join next to nothing by themselves
    chain = [(n + 1, n) for n in range(300)]
    assert set(found(spark, chain, 16, max_rounds=14).values()) == {0}


def test_links_of_one_task_need_no_further_round(spark):
    assert found(spark, [(3, 2), (2, 1), (9, 8)], 1, max_rounds=1) == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8}


def test_no_links_and_names_as_nodes(spark):
    assert found(spark, [], 1) == {}
    names = spark.createDataFrame([("c", "b"), ("b", "a")], "u string, v string")
    assert linked_components(names).where(F.col("component") == "a").count() == 3
