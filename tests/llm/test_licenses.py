"""License notices against a plain comparison of every block. Texts are invented for the tests."""

import random
import re

import pytest

from tessera.llm import licenses

NOTICES = {"long": "you may copy and share this invented work if you name its author", "short": "no rights reserved"}
PHRASES = {"open work license": "open", "a a b": "aab"}


def words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))


def plain(text, share):
    found = words(text)
    places = sorted((s, label) for phrase, label in PHRASES.items() for s in range(len(found)) if found[s : s + len(words(phrase))] == words(phrase))
    blocks = []
    for label, notice in NOTICES.items():
        step, wanted = len(words(notice)), set(words(notice))
        for start in range(0, len(found), step):
            part = len(wanted & set(found[start : start + 2 * step])) / len(wanted)
            if part >= share:
                blocks.append((start, label, pytest.approx(part)))
    return len(found), places, sorted(blocks, key=lambda b: b[:2])


@pytest.mark.parametrize("share", [0.8, 0.5])
def test_every_phrase_and_block_is_found(spark, share):
    rng = random.Random(8)
    pool = [w for t in (*NOTICES.values(), *PHRASES) for w in t.split()] + ["İ", "x9", "É", "other", "a"]
    texts = ["".join(rng.choice(pool).title() + rng.choice([" ", ", ", "\n", "-"]) for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += [None, "", "A A A B", "aab", NOTICES["long"].upper() + "!", "OPEN work-license " * 3, "no" + "\x85" + "rights reserved", "x " * 30_000 + NOTICES["long"]]
    given = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, notices string")
    got = {r["doc_id"]: (r["n_words"], [(p["word"], p["label"]) for p in r["phrases"]], [(b["word"], b["label"], b["share"]) for b in r["notices"]])
           for r in licenses.find_licenses(given, PHRASES, NOTICES, share).collect()}
    want = {i: plain(t, share) for i, t in enumerate(texts)}
    assert got == want
    assert sum(len(w[1]) for w in want.values()) > 10 and sum(len(w[2]) for w in want.values()) > 50


def test_edited_notice_and_empty_table(spark):
    edited = licenses.NOTICES["bsd"].replace("binary", "object").replace("with or ", "")
    rows = spark.createDataFrame([(1, f"some words first\n{edited}\n and after"), (2, "permitted uses of source forms")], "doc_id long, text string")
    got = {r["doc_id"]: {n["label"] for n in r["notices"]} for r in licenses.find_licenses(rows).collect()}
    assert got == {1: {"bsd"}, 2: set()}
    assert licenses.find_licenses(rows.limit(0)).count() == 0
