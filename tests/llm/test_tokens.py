"""Tokenizing and packing against the tokenizers library, on invented texts with odd characters."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import bpe, packing
from tessera.llm.queries import tokenizer

ODD = [None, "", " ", "<|endoftext|>a <|ENDOFTEXT|>", "aaaaaaaaa   \n\n  b", "\x1c \x85 x", "don't we'll I'D", "日本語 text ١٢٣",
       "😀😀 é é", "x" * 3000, " " * 500, "=" * 1001, "ΟΔΟΣ ΑΣ", "İstanbul, 12,5% !!!"]


def texts():
    rng = random.Random(4)
    return ODD + ["".join(rng.choice("aeitn*$-= ,.É1'\n") for _ in range(300)) for _ in range(80)]


def frame(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts())], "doc_id long, text string, ids string")


def test_automaton_encodes_and_decodes_like_the_library(spark):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = bpe.decode(bpe.encode(frame(spark), path), path).collect()
    assert len(rows) == len(texts())
    for r in rows:
        text = texts()[r["doc_id"]] or ""
        assert r["ids"] == library.encode(text, add_special_tokens=False).ids
        assert r["decoded"] == text


def test_every_token_lies_in_one_piece(spark):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack(frame(spark), path, capacity=64).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert zlib.crc32(bytes(r["ids"])) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        pieces.setdefault(r["doc_id"], []).append((r["start"], np.frombuffer(bytes(r["ids"]), "<u4").tolist()))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts()):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [t for _, part in sorted(pieces[i]) for t in part] == want
    for places in sequences.values():
        total = 0
        for offset, length in sorted(places):
            assert offset == total
            total += length
        assert total <= 64 and total & (total - 1) == 0


def test_first_fit_decreasing_takes_the_first_bin_that_fits():
    sizes = np.random.default_rng(1).integers(1, 100, 300)
    room, want = [], []
    for item in np.argsort(-sizes, kind="stable").tolist():
        at = next((b for b, free in enumerate(room) if free >= sizes[item]), len(room))
        if at == len(room):
            room.append(100)
            want.append([])
        room[at] -= sizes[item]
        want[at].append(item)
    assert packing.first_fit_decreasing(sizes, 100) == want


def test_empty_table(spark):
    none = frame(spark).limit(0)
    assert bpe.encode(none, tokenizer("byte_bpe_50k.json")).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
