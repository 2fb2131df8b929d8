from collections import Counter
from itertools import combinations

import pytest

from adlens.operators.keyword_rules import keyword_rules
from adlens.operators.profiles import tag_keywords
from adlens.plans.profiles import load_log
from adlens.sources.tables import read_table


def rules_by_hand(keywords, total, least):
    """Counts all parts of every event's keywords."""
    carried = Counter(part for tags in keywords for n in range(1, len(tags) + 1) for part in combinations(sorted(tags), n))
    return {(tuple(k for k in found if k != implied), implied, events) +
            tuple(round(x, 9) for x in (events / carried[tuple(k for k in found if k != implied)],
                                        events / carried[tuple(k for k in found if k != implied)] / (carried[implied,] / total)))
            for found, events in carried.items() if len(found) >= 3 and events >= least for implied in found}


def rounded(rules):
    return [(tuple(r.given), r.implied, r.events, round(r.confidence, 9), round(r.lift, 9)) for r in rules.collect()]


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_equals_counting_every_combination(spark, request, tables):
    tables = request.getfixturevalue(tables)
    log, stopwords = load_log(spark, tables), read_table(spark, tables, "stopwords")
    keywords = [r.tags for r in tag_keywords(log, stopwords).collect()]
    found = rounded(keyword_rules(log, stopwords, least_events=2))
    assert len(found) == len(set(found))
    assert set(found) == rules_by_hand(keywords, len(keywords), 2)


def test_large_sets_and_thresholds(spark, sf0001):
    log, stopwords = load_log(spark, sf0001).limit(1), read_table(spark, sf0001, "stopwords")
    # Made up for the test: keyword lists with a set of five, one time too few, and repeats.
    lists = ["|".join(f"keyword-{c}" for c in letters) for letters in ["abcde"] * 5 + ["abx"] * 4 + ["aab", "a", ""]]
    events = log.drop("keywords").crossJoin(spark.createDataFrame([(k,) for k in lists], "keywords string")).select(log.columns)
    keywords = [{f"K{k}" for k in line.split("|") if len(k) >= 8} for line in lists]
    found = rounded(keyword_rules(events, stopwords))
    assert set(found) == rules_by_hand(keywords, len(lists), 5)
    assert max(len(given) for given, *_ in found) == 4
    assert keyword_rules(events.limit(0), stopwords).collect() == []
