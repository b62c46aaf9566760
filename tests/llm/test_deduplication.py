"""Exact copies, near copies, repeated passages and near-copy vectors against brute force.

All texts and vectors are invented for the tests; odd rows hold nulls, blanks, repeats and ties.
"""

import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash

from tessera.llm import embedding, exact, passages, simhash

DOCUMENTS = "doc_id long, text string, kept boolean, component string"


def words(rng, count, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(count)]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    shared = words(rng, 70)
    texts = {i: " ".join(words(rng, rng.randrange(1, 160))) for i in range(40)}
    for i in (3, 11, 25):  # one passage in different surroundings
        texts[i] = " ".join(words(rng, 20) + shared + words(rng, 9 + i))
    texts[30] = texts[12]
    near = texts[15].split() + words(rng, 90)
    texts[15] = " ".join(near)
    near[60] = "changed"
    texts[31] = " ".join(near)
    texts |= {50: None, 51: "", 52: " \t\n", 53: "één  woord", 54: " ".join(shared * 3), 55: "x" * 50_000}
    return texts


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None, "clash") for i, t in texts.items()], DOCUMENTS)


def test_exact_copies(spark, corpus):
    got = {r["doc_id"]: r for r in exact.find_copies(frame(spark, corpus)).collect()}
    for i, text in corpus.items():
        same = [j for j, t in corpus.items() if (t or "") == (text or "")]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))


def test_exact_copies_spill_and_compare_contents():
    rng = random.Random(1)
    records = [(f"text {rng.randrange(300)}".encode() * 50, i, 1) for i in range(3000)]
    want = {}
    for text, i, _ in records:
        largest, rows = want.get(text, (-1, 0))
        want[text] = max(largest, i), rows + 1
    found = [tuple(r) for r in exact.grace_groups(exact.combine(records, 5000), 5000)]
    assert len(found) == len(want)
    assert {t: (largest, rows) for t, largest, rows in found} == want


def test_fingerprint_bits_count_repeats():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("A b C d") == simhash.fingerprint("a B\tc  D") != simhash.fingerprint("a b c e")
    assert simhash.fingerprint("É") != simhash.fingerprint("é")


def test_close_fingerprints_link_in_split_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 8)
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for start in list(prints)[:20]:
        prints |= {start ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 2, 3, 4)}
    prints = sorted(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = {frozenset((r["left"], r["right"])) for r in simhash.near_links(spark.createDataFrame(rows, "id long, print long")).collect()}
    close = {frozenset((i, j)) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3}
    assert links <= close

    def groups(edges):
        label = list(range(len(prints)))
        for _ in prints:
            for a, b in map(sorted, edges):
                label[a] = label[b] = min(label[a], label[b])
        return label

    assert groups(links) == groups(close)


def test_near_copies(spark, corpus):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(frame(spark, corpus)).collect()}
    assert got[30]["component_id"] == 12 and not got[30]["kept"]
    assert got[50]["component_id"] == got[52]["component_id"] == 50 and got[50]["fingerprint"] == "0" * 16


def repeats(texts, window):
    split = {i: re.findall("[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(split):
        for s in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][s : s + window]), i)
    for i, w in split.items():
        gone = [any(first[tuple(w[s : s + window])] < i for s in range(max(0, k - window + 1), min(k, len(w) - window) + 1))
                for k in range(len(w))]
        yield i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g)


@pytest.mark.parametrize("window", [50, 20])
def test_repeated_passages(spark, corpus, window):
    got = {tuple(r) for r in passages.remove_repeats(frame(spark, corpus), window).collect()}
    want = set(repeats(corpus, window))
    assert got == want
    assert sum(w[2] for w in want) > 200


def test_near_copy_vectors(spark):
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((400, 16))
    rows[100:160] = rows[0] + 0.02 * rng.standard_normal((60, 16))  # more copies than a neighbour list holds
    rows[200] = 3 * rows[1]
    rows[201] = rows[1]
    rows = rows.astype(np.float32)
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (904, [None] * 16)]
    given = [(i, r.tolist()) for i, r in enumerate(rows)] + odd
    found = embedding.near_duplicates(spark.createDataFrame(given, "vec_id long, embedding array<float>"))
    got = {r["vec_id"]: r for r in found.collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    assert [got[i]["n_links"] for i in range(400)] == (links.sum(1) - 1).tolist()
    assert got[200]["component_id"] == got[201]["component_id"] == got[1]["component_id"]
    assert all(got[i]["component_id"] == got[0]["component_id"] for i in range(100, 160))
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i, _ in odd)


def test_tight_groups_of_vectors_link_with_each_other(spark):
    # two groups: cosine 0.98 inside, 0.92 between, so that all nearest vectors are of the own group
    rows = np.zeros((60, 63))
    rows[:, 0], rows[:30, 1], rows[30:, 2] = 0.92**0.5, 0.06**0.5, 0.06**0.5
    rows[np.arange(60), 3 + np.arange(60)] = 0.02**0.5
    given = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<float>")
    got = embedding.near_duplicates(given).collect()
    assert {(r["n_links"], r["component_id"]) for r in got} == {(59, 0)} and sum(r["kept"] for r in got) == 1


def test_small_groups_of_vectors_share_a_frame():
    # invented vectors: 300 groups of 1 to 5, every other one shorter, and a group of more than one slice
    rng = np.random.default_rng(3)
    sizes = [1 + n % 5 for n in range(300)] + [embedding.LEAF_LIMIT + 7]
    keys = np.repeat(np.arange(len(sizes)), sizes)
    given = pd.DataFrame({"leaf": keys, "id": np.arange(len(keys)), "component": np.arange(len(keys)) % 3,
                          "vector": [rng.standard_normal(8 - k % 2).astype("f4") for k in keys]})
    frames = list(embedding.links_in_groups((given[i : i + 400] for i in range(0, len(given), 400)), "leaf", 2))
    assert len(frames) < 12
    want = []
    for _, group in given.groupby("leaf"):
        for start in range(0, len(group), embedding.LEAF_LIMIT):
            part = group[start : start + embedding.LEAF_LIMIT]
            want += zip(*embedding.best_links(part["id"].to_numpy(), embedding.unit_rows(part["vector"]), part["component"].to_numpy(), 2))
    assert [tuple(r) for f in frames for r in f.itertuples(index=False)] == want
    assert all(keys[one] == keys[other] for one, other, *_ in want)


def test_an_audit_finds_the_only_link(spark):
    # invented vectors, all at right angles but for one pair, which lies in two components
    rows = np.eye(600, 600)
    rows[599] = 0.95 * rows[1] + 0.3 * rows[599]
    entries = spark.createDataFrame([(i, i, r.tolist()) for i, r in enumerate(rows)], "id long, component long, vector array<float>")
    for seed in range(3):
        recall, lost = embedding.audit(entries, 20, seed, 0.9)
        assert recall == 0 and {frozenset((r["id"], r["other"])) for r in lost.collect()} == {frozenset((1, 599))}


def plain_fingerprint(text, size):
    found = re.findall("[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    runs = [found[i : i + size] for i in range(max(1, len(found) - size + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_plain_ones():
    rng = random.Random(7)
    texts = [" ".join(rng.choice(["A", "b", "É", "c\x85d", "e\nf", " "]) for _ in range(rng.randrange(12))) for _ in range(400)]
    for text in [*texts, None, "", "one", "one two"]:
        assert simhash.fingerprint(text) == plain_fingerprint(text, 3)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    for found in (exact.find_copies(none), simhash.near_duplicates(none), passages.remove_repeats(none),
                  embedding.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert found.count() == 0


def test_rows_without_id_or_repeated(spark):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    copies = [(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact.find_copies(odd).collect()]
    assert sorted(copies, key=str) == sorted([(None, 7, 3, False), (7, 7, 3, True), (7, 7, 3, True), (None, None, 1, True)], key=str)
    assert simhash.near_duplicates(odd).count() == passages.remove_repeats(odd).count() == 4
