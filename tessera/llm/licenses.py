"""License notices in documents, found by an exact set-similarity join.

A notice is a template of words. It is found in a block of text that contains enough of its distinct
words, in any order, so reflowed, shortened or slightly edited notices count. Words are ordered from
rare to common by their frequency in the whole corpus. A block can only reach the wanted share if it
has one of a notice's first, rarest words, so all other blocks are never compared (prefix filter);
blocks with fewer words than wanted are left out (length filter), and a comparison ends as soon as
the words still to come cannot reach the share (positional filter). Short phrases, whose words must
stand together, are found through their rarest word in the same pass.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import terms

# Phrases that name a license by themselves.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of the notices that authors put into their works, by license family.
NOTICES = {
    "all-rights-reserved": "All rights reserved",
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
              "compliance with the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "creative-commons": "This work is licensed under a Creative Commons Attribution International License",
    "gnu": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files, to deal in the Software without restriction",
    "mozilla": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "public-domain": "This is free and unencumbered software released into the public domain",
}
FOUND = ("n_words long, phrases array<struct<label: string, word: long>>, "
         "notices array<struct<label: string, word: long, share: double>>")


@dataclass(frozen=True)
class Notice:
    """A template: its distinct words from rare to common, how many a block needs, and half a block's length."""

    label: str
    words: tuple[bytes, ...]
    needed: int
    stride: int

    def share(self, block: set[bytes]) -> float:
        """Share of the notice's words in a block, or 0 if that is less than needed."""
        missing = 0
        for word in self.words:
            if word not in block:
                missing += 1
                if len(self.words) - missing < self.needed:
                    return 0.0
        return 1 - missing / len(self.words)


class Matcher:
    """Finds phrases and notices through the rarest words of each."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str], share: float, frequency: Mapping[bytes, int]):
        def order(word: bytes) -> tuple[int, bytes]:
            return frequency.get(word, 0), word

        self.phrases: dict[bytes, list[tuple[str, list[bytes], int]]] = defaultdict(list)
        self.notices: dict[bytes, list[Notice]] = defaultdict(list)
        for phrase, label in phrases.items():
            words = terms(phrase.encode())
            rarest = min(words, key=order)
            self.phrases[rarest].append((label, words, words.index(rarest)))
        for label, text in notices.items():
            listed = terms(text.encode())
            words = tuple(sorted(set(listed), key=order))
            notice = Notice(label, words, max(1, ceil(share * len(words) - 1e-9)), len(listed))
            for word in words[: len(words) - notice.needed + 1]:
                self.notices[word].append(notice)
        self.anchors = self.phrases.keys() | self.notices.keys()

    def find(self, words: list[bytes]) -> tuple[list[tuple[str, int]], list[tuple[str, int, float]]]:
        """Places of all phrases, and all blocks with enough of a notice, each with its first word's number.

        A notice of n words is looked for in blocks of 2n words that start every n words, so every
        passage as long as the notice lies in one of them.
        """
        if self.anchors.isdisjoint(words):
            return [], []
        places, blocks = [], set()
        for at, word in enumerate(words):
            if word in self.anchors:
                for label, phrase, offset in self.phrases.get(word, ()):
                    start = at - offset
                    if start >= 0 and words[start : start + len(phrase)] == phrase:
                        places.append((label, start))
                for notice in self.notices.get(word, ()):
                    last = at // notice.stride * notice.stride
                    blocks.update((notice, start) for start in (last - notice.stride, last) if start >= 0)
        found = []
        for notice, start in blocks:
            block = words[start : start + 2 * notice.stride]
            if len(block) >= notice.needed and (share := notice.share(set(block))):
                found.append((notice.label, start, share))
        return sorted(places, key=lambda p: (p[1], p[0])), sorted(found, key=lambda f: (f[1], f[0]))


def term_frequencies(texts: DataFrame, wanted: Iterable[bytes]) -> dict[bytes, int]:
    """How often each of a bounded set of words occurs in all rows of a binary column ``text``."""
    wanted = frozenset(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                total.update(filter(wanted.__contains__, terms(text)))
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], ["term", "n"])

    counted = texts.mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(r["term"]): r["n"] for r in counted.collect()}  # one row per wanted word at most


def find_licenses(documents: DataFrame, phrases: Mapping[str, str] | None = None, notices: Mapping[str, str] | None = None,
                  share: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, and the ``phrases`` and ``notices`` found in its whole text.

    ``phrases`` maps phrases to labels and ``notices`` labels to notice texts. Case and punctuation do not
    matter. Each place of a phrase and each block that holds at least ``share`` of a notice's distinct words
    is listed with the number of its first word. Null and empty texts have no words and no findings, repeated
    rows give equal rows, other columns are ignored, and an empty table gives no rows.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    vocabulary = {word for text in (*phrases, *notices.values()) for word in terms(text.encode())}
    matcher = Matcher(phrases, notices, share, term_frequencies(texts.select("text"), vocabulary))
    place = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    block = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places, blocks = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                found = matcher.find(words)
                sizes.append(len(words))
                places.append([{"label": label, "word": at} for label, at in found[0]])
                blocks.append([{"label": label, "word": at, "share": part} for label, at, part in found[1]])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(places, place), pa.array(blocks, block)],
                                             ["id", "n_words", "phrases", "notices"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, {FOUND}").withColumnRenamed("id", id_column)
