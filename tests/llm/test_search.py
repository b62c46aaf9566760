"""Ranked search against scores computed for every pair. Texts are invented for the tests."""

import random
import re
from collections import Counter
from math import floor, log

from tessera.llm import search


def words(text):
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))


def plain(documents, queries, k):
    counts = {i: Counter(words(t)) for i, t in documents}
    sizes = {i: sum(c.values()) for i, c in counts.items()}
    total, length = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    held = Counter(w for c in counts.values() for w in c)
    for ident, text in queries:
        scores = []
        for i, c in counts.items():
            m = 50 + 50 * sizes[i] * total // length
            scores.append((-sum(floor(1000 * log((2 * total + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                                for w in set(words(text)) if w in c), i))
        yield from ((ident, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1))


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(6)
    pool = [f"w{n}" for n in range(3000)] + ["É", "ça", "x\x85y"]
    draw = lambda n: " ".join(pool[int(len(pool) * rng.random() ** 4)] for _ in range(n))
    documents = [(i, draw(int(2 ** (10 * rng.random())))) for i in range(700)]
    documents += [(i, None if i % 2 else " .,") for i in range(700, 710)] + [(-3, documents[5][1]), (800, draw(40_000)), (801, "w1 " * 9000)]
    queries = [(n, documents[n][1][:300].upper()) for n in range(12)] + [(50, None), (51, "unheard"), (52, "w0"), (53, "w2999-W1"), (50, "É w7")]
    given = spark.createDataFrame([(*d, 7, "clash") for d in documents], "doc_id long, text string, id int, query string").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = [tuple(r) for r in search.search(given, asked, k=10).collect()]
    assert sorted(got) == sorted(plain(documents, queries, 10))


def test_blocks_of_queries_and_odd_tables(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 2)
    documents = [(1, "a b"), (1, "a b"), (None, "a c"), (2, "c c d"), (3, None)]
    given = spark.createDataFrame(documents, "doc_id long, text string")
    asked = spark.createDataFrame([("p", "A"), ("q", "c"), ("r", "b d"), (None, "d")], "item_id string, text string")
    got = sorted((str(r["item_id"]), r["rank"], r["doc_id"]) for r in search.search(given, asked).collect())
    assert got == [("None", 1, 2), ("p", 1, 1), ("p", 2, 1), ("q", 1, 2), ("r", 1, 2), ("r", 2, 1), ("r", 3, 1)]
    assert search.search(given.limit(0), asked).count() == search.search(given, asked.limit(0)).count() == 0
