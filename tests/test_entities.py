"""Entity resolution against a brute-force union-find over the same records."""

from collections import defaultdict

from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.plans import entities
from tessera.plans.billing import BillingInputs


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ident = defaultdict(list)
    for n, i in edges:
        by_ident[i].append(n)
    for members in by_ident.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_chain_and_hub(spark):
    # A chain a-b-c-d through different identifiers, a hub e..h on one identifier, and a loner.
    nodes = spark.createDataFrame([(n,) for n in "abcdefghz"], "node string")
    edges = spark.createDataFrame([("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("c", "3"), ("d", "3"),
                                   ("e", "9"), ("f", "9"), ("g", "9"), ("h", "9"), ("h", None)],
                                  "node string, ident string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e", "g": "e", "h": "e", "z": "z"}


def test_matches_union_find(spark, sf001):
    silver = BillingInputs(spark, sf001).all_silver()
    records, idents = entities.record_identifiers(silver)
    nodes = [r["node"] for r in records.collect()]
    edges = [(r["node"], r["ident"]) for r in idents.collect()]
    want = _union_find(nodes, edges)
    got = entities.resolve_entities(silver).withColumn(
        "node", F.concat(F.col("DataSource"), F.lit("|"), F.col("SystemId"))).collect()
    assert len(got) == len(nodes)
    for r in got:
        assert (r["EntityId"], r["ComponentSize"]) == want[r["node"]]
    assert any(size > 1 for _, size in want.values())
