import random
from datetime import datetime, timedelta
from urllib.parse import urlsplit

from adlens.llm.url_filter import filter_captures

START = datetime(2026, 1, 1)
ENTRIES = "pattern string, category string, action string, at timestamp"


def blocked_by_hand(url, at, entries):
    """Categories whose last event for a matching pattern, up to the fetch time, is an addition."""
    if not url or at is None or "://" not in url:
        return []
    parts = urlsplit(url.lower())
    host, steps = parts.hostname or "", [s for s in parts.path.split("/") if s]
    names = {host[n:] for n in range(len(host)) if n == 0 or host[n - 1] == "."}
    names |= {"/".join([host, *steps[:n]]) for n in range(1, len(steps) + 1)}
    found = set()
    for pattern, category in {(e[0], e[1]) for e in entries if e[0]}:
        if pattern.lower().rstrip("/") in names:
            events = sorted((e[3], e[2]) for e in entries if e[:2] == (pattern, category) and e[3] and e[3] <= at)
            if events and events[-1][1] == "add":
                found.add(category)
    return sorted(found)


def test_equals_the_last_event_before_each_fetch(spark):
    rng = random.Random(9)
    hosts = ["a.example.com", "b.example.com", "EXAMPLE.com", "other.org", "com"]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(['', ':80'])}"
            f"{rng.choice(['', '/', '/x', '/x/y.html', '/X//y?q=/z', '/xx#/x'])}" for _ in range(300)]
    day = lambda: START + timedelta(days=rng.randrange(20))
    captures = [(n, url, day(), "c") for n, url in enumerate([*urls, None, "", "no url", "http://", "mailto:a@b"])]
    captures += [captures[0], (None, urls[1], None, None)]
    patterns = ["example.com", "a.example.com", "example.com/x", "b.example.com/x/y.html", "other.org/x/", "org"]
    entries = [(rng.choice(patterns), rng.choice(["ads", "abuse"]), rng.choice(["add", "remove"]), day())
               for _ in range(60)] + [(None, "ads", "add", START), ("com", "ads", "add", None)]
    found = filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, "
                                                  "category string"), spark.createDataFrame(entries, ENTRIES))
    expected = [(p, u, t, blocked_by_hand(u, t, entries)) for p, u, t, _ in captures]
    assert sorted(map(str, ((r.page_id, r.url, r.fetched_at, r.categories) for r in found.collect()))) == \
        sorted(map(str, expected))
    assert all(r.blocked == bool(r.categories) for r in found.collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], ENTRIES)
    captures = spark.createDataFrame([(1, "http://a.com", START)], "page_id long, url string, fetched_at timestamp")
    assert [r.blocked for r in filter_captures(captures, none).collect()] == [False]
    assert filter_captures(captures.limit(0), none).count() == 0
