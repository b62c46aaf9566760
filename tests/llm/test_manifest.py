"""The Merkle manifest against a tree built row by row. All rows are invented for the tests."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tessera.llm import manifest


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root and proofs of a list of digests."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                step = ("".join(nodes[j] for j in run if j < at), "".join(nodes[j] for j in run if j > at))
                for leaf in members[at]:
                    proofs[leaf].append(step)
        members = [[leaf for at in run for leaf in members[at]] for run in runs]
        nodes = [joined(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def plain_manifest(leaves):
    groups = {}
    for group, ident, leaf in leaves:
        known = groups.setdefault(group, {})
        known[ident] = min(leaf, known.get(ident, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, leaf in sorted(groups[g].items())]) for g in names}
    root, above = plain_tree([trees[g][0] for g in names])
    return {(g, i): (leaf, trees[g][0], root, trees[g][1][n] + above[k])
            for k, g in enumerate(names) for n, (i, leaf) in enumerate(sorted(groups[g].items()))}


def test_manifest_equals_a_plain_tree(spark):
    rng = random.Random(4)
    ids = {"hot": range(-40, 260), None: [5], "": [-7, 1 << 62, 70_000, 3], "é": [1 << 40, 9], "one": [2], "z": range(0, 90_000, 3000)}
    leaves = [(g, i, joined(str(g), str(i))) for g, members in ids.items() for i in members]
    leaves += [leaves[3], leaves[3], ("z", 3000, "f" * 64), ("z", 6000, "0" * 64)]  # repeats, and rows that share an id
    rng.shuffle(leaves)
    given = spark.createDataFrame([*leaves, ("hot", None, "a" * 64)], "source string, doc_id long, leaf string").withColumn("size", F.lit(1))
    found = manifest.merkle_manifest(given, carry=["size"], levels=2).withColumn("again", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    want = plain_manifest(leaves)
    assert {(r["source"], r["doc_id"]): (r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in found} == want
    assert len(found) == len(want) and all(r["again"] == r["root"] and r["size"] == 1 for r in found)


def test_row_digest_tells_values_apart(spark):
    rows = spark.createDataFrame([(1, "é\n", None), (1, "", None), (1, None, ""), (11, "", None)], "a long, b string, c string")
    got = [r[0] for r in rows.select(manifest.row_digest([F.col(c) for c in "abc"])).collect()]
    assert got == [joined("1:1", "3:é\n", "-"), joined("1:1", "0:", "-"), joined("1:1", "-", "0:"), joined("2:11", "0:", "-")]
    assert len(set(got)) == 4


def test_empty_manifest(spark):
    none = spark.createDataFrame([], "source string, doc_id long, leaf string")
    assert manifest.merkle_manifest(none).count() == 0
