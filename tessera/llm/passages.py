"""Removal of passages that repeat across documents, located with Aho-Corasick automata.

A passage is a window of ``window`` consecutive words. The first document (smallest id) that has
it keeps it; every later one loses the words it covers.

1. From every window one short phrase is chosen by its hash, so two documents that share a window
   choose the same phrase in it. About one word in 23 starts a chosen phrase.
2. A phrase's *context* is all windows that contain it. Phrases found in several documents are
   confirmed; a context that an earlier document has in full is covered as a whole.
3. Where the same phrase stands in differing contexts, the windows around it are compared one by
   one, once per distinct context.
4. Documents meet the confirmed phrases known to occur in them. Each batch of documents compiles
   its own automaton from those phrases and is streamed through it; at every occurrence the
   contexts and windows are checked against the confirmed ones and the covered words removed.

Each automaton is as small as its batch, every document is read through one automaton per step,
and the shuffled data grow in proportion to the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.llm.common import mix, text_chunks
from tessera.session import scratch_path

WINDOW = 50
PHRASE = 5
CACHE_WORDS = 200_000
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class WordHashes(dict):
    """64-bit hash per word; words seen first, which hold the common ones, are remembered."""

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh3_64_intdigest(word)
        if len(self) < CACHE_WORDS:
            self[word] = code
        return code


_hashes = WordHashes()


class WordRuns:
    """The words of several texts in one row, with hashes of any stretch of them."""

    def __init__(self, texts: list[str | None]):
        split = [t.encode("utf-8", "surrogatepass").split() if t else [] for t in texts]
        self.words = [w for words in split for w in words]
        self.counts = np.array([len(w) for w in split], np.int64)
        self.first = np.concatenate(([0], np.cumsum(self.counts)))
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        n = len(self.words)
        codes = np.fromiter(map(_hashes.__getitem__, self.words), np.uint64, n)
        powers = np.full(n + 1, BASE)
        powers[:1] = 1
        back = np.full(n + 1, INVERSE)
        back[:1] = 1
        self.back = np.multiply.accumulate(back)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * np.multiply.accumulate(powers)[:n], dtype=np.uint64)))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` to ``end``, whatever stands around them."""
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))

    def phrases(self, window: int) -> np.ndarray:
        """Where the chosen phrases start: of each window, the phrase with the smallest hash."""
        n = len(self.words)
        if n < window:
            return np.zeros(0, np.int64)
        at = np.arange(n - PHRASE + 1)
        value, place, width = self.hashes(at, at + PHRASE), at, 1
        most = window - PHRASE + 1
        while width < most:
            step = min(width, most - width)
            right = value[step:] < value[:-step]
            value = np.where(right, value[step:], value[:-step])
            place = np.where(right, place[step:], place[:-step])
            width += step
        whole = self.owner[: n - window + 1] == self.owner[window - 1 :]
        return np.unique(place[whole])

    def contexts(self, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of all windows of the text that contain the phrase at ``at``."""
        text = self.owner[at]
        return (np.maximum(at - (window - PHRASE), self.first[text]), np.minimum(at + window, self.first[text + 1]))

    def windows(self, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Start of every window around the phrases at ``at``, and the phrase's number."""
        start, end = self.contexts(at, window)
        count = np.maximum(end - start - window + 1, 0)
        number = np.repeat(np.arange(len(at)), count)
        return np.arange(len(number)) - np.repeat(np.cumsum(count) - count, count) + start[number], number

    def text(self, start: int, end: int) -> str:
        return b" ".join(self.words[start:end]).decode("utf-8", "surrogatepass")

    def locate(self, places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the phrases that stand at ``places`` of each text.

        Returns word positions, and whether the occurrence is one of its own text's places.
        """
        automaton = ahocorasick.Automaton()
        for text, own in enumerate(places):
            for at in own:
                automaton.add_word(f" {self.text(self.first[text] + at, self.first[text] + at + PHRASE)} ", 0)
        if not len(automaton):
            return np.zeros(0, np.int64), np.zeros(0, bool)
        automaton.make_automaton()
        found, own = [], []
        for text, wanted in enumerate(places):
            a, b = self.first[text], self.first[text + 1]
            if b - a < PHRASE:
                continue
            line = f" {self.text(a, b)} "
            ends = np.array([end for end, _ in automaton.iter(line)], np.int64)
            if len(ends):
                # an occurrence ends at the space behind its last word
                spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32) == 32)
                places_found = np.searchsorted(spaces, ends) - PHRASE
                found.append(a + places_found)
                own.append(np.isin(places_found, wanted))
        return (np.concatenate(found), np.concatenate(own)) if found else (np.zeros(0, np.int64), np.zeros(0, bool))


def choose_phrases(documents: DataFrame, window: int) -> DataFrame:
    """``phrase``, ``context`` (hashes), ``id`` and ``at`` (word position) of every chosen phrase."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["id"].to_numpy(), batch["text"].fillna("").tolist()
            for a, b in text_chunks(texts):
                runs = WordRuns(texts[a:b])
                at = runs.phrases(window)
                text = runs.owner[at]
                yield pd.DataFrame({"phrase": runs.hashes(at, at + PHRASE).view(np.int64),
                                    "context": runs.hashes(*runs.contexts(at, window)).view(np.int64),
                                    "id": ids[a:b][text], "at": (at - runs.first[text]).astype(np.int32)})

    return documents.mapInPandas(run, "phrase long, context long, id long, at int")


def window_hashes(documents: DataFrame, window: int) -> DataFrame:
    """``span`` (hash), ``id`` and ``at`` of the windows around each document's listed phrases."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, places = batch["id"].to_numpy(), batch["text"].tolist(), batch["places"].tolist()
            for a, b in text_chunks(texts):
                runs = WordRuns(texts[a:b])
                at, own = runs.locate(places[a:b])
                start, number = runs.windows(at[own], window)
                start, first = np.unique(start, return_index=True)
                phrase = at[own][number[first]]
                text = runs.owner[start]
                yield pd.DataFrame({"span": runs.hashes(start, start + window).view(np.int64), "id": ids[a:b][text],
                                    "at": (phrase - runs.first[text]).astype(np.int32)})

    return documents.mapInPandas(run, "span long, id long, at int")


def remove_repeats(documents: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                   text_column: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``kept_text``.

    Words end at ASCII white space; the kept ones are joined by single spaces. Null, empty and
    short texts have no window and lose nothing. Windows that repeat inside one document only, or
    in rows that share an id, stay. Rows without an id come out unchanged and count for no other
    document. Other columns are ignored unless ``carry`` names columns: then ``text`` as given and
    the struct ``carried`` with the named others are returned too. An empty table gives no rows.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    path = scratch_path(spark, "phrases")
    choose_phrases(rows.filter("id IS NOT NULL AND text IS NOT NULL"), window).write.parquet(path)
    chosen = spark.read.parquet(path)

    contexts = chosen.groupBy("phrase", "context").agg(F.min("id").alias("owner"), F.max("id").alias("last"),
                                                       F.min_by("at", "id").alias("at"))
    covered = (chosen.join(contexts.filter("owner < last").select("phrase", "context", "owner"), ["phrase", "context"])
               .filter("id > owner").select("id", F.col("context").alias("span"), "owner", "at"))

    varied = contexts.groupBy("phrase").agg(F.count("*").alias("n"), F.min("owner").alias("low"), F.max("owner").alias("high"))
    listed = (contexts.join(varied.filter("n > 1 AND low < high").select("phrase"), "phrase")
              .groupBy(F.col("owner").alias("id")).agg(F.collect_set("at").alias("places")))
    path = scratch_path(spark, "windows")
    window_hashes(rows.join(listed, "id"), window).write.parquet(path)
    windows = spark.read.parquet(path)
    first = windows.groupBy("span").agg(F.min("id").alias("owner"), F.max("id").alias("last")).filter("owner < last")
    single = windows.join(first, "span").filter("id > owner").select("id", "span", "owner", "at")

    known = (covered.unionByName(single).groupBy("id")
             .agg(F.collect_list(F.struct("span", "owner", "at")).alias("known"))
             .select("id", F.col("known.span").alias("spans"), F.col("known.owner").alias("owners"), F.col("known.at").alias("places")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for a, b in text_chunks(texts):
                part = batch.slice(a, b - a)
                runs = WordRuns(texts[a:b])
                ids = part["id"].fill_null(-(1 << 63)).to_numpy()
                places = [p or [] for p in part["places"].to_pylist()]
                gone = repeated_words(runs, ids, places, part["spans"].flatten().to_numpy(),
                                      part["owners"].flatten().to_numpy(), window)
                removed = np.bincount(runs.owner, gone, b - a).astype(np.int64)
                kept = [runs.text(s, e) if not n else
                        b" ".join([runs.words[i] for i in range(s, e) if not gone[i]]).decode("utf-8", "surrogatepass")
                        for s, e, n in zip(runs.first[:-1], runs.first[1:], removed, strict=True)]
                columns = [part["id"], pa.array(runs.counts), pa.array(removed), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, *(part[c] for c in given)], schema.names)

    others = [F.col(c) for c in carry if c != text_column]
    whole = rows if not carry else documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
        F.struct(*others or [F.lit(None).alias("none")]).alias("carried"))
    given = ["text", "carried"] if carry else []
    schema = StructType([*(StructField(n, LongType()) for n in ("id", "n_words", "n_removed")),
                         StructField("kept_text", StringType()), *(whole.schema[c] for c in given)])
    return whole.join(known, "id", "left").mapInArrow(run, schema).withColumnRenamed("id", id_column)


def repeated_words(runs: WordRuns, ids: np.ndarray, places: list, spans: np.ndarray, owners: np.ndarray,
                   window: int) -> np.ndarray:
    """Which words lie in a confirmed context or window that an earlier document has.

    ``places`` lists where each text has confirmed phrases, ``spans`` and ``owners`` the hashes of
    the confirmed contexts and windows and the first document with each.
    """
    at, _ = runs.locate([np.unique(p).astype(np.int64) for p in places])
    gone = np.zeros(len(runs.words) + 1, np.int64)
    if len(at):
        order = np.lexsort((owners, spans))
        spans, first = np.unique(spans[order], return_index=True)
        owners = owners[order][first]
        start, end = runs.contexts(at, window)
        around = np.unique(runs.windows(at, window)[0])
        start, end = np.concatenate((start, around)), np.concatenate((end, around + window))
        hashes = runs.hashes(start, end).view(np.int64)
        found = np.minimum(np.searchsorted(spans, hashes), len(spans) - 1)
        hit = (spans[found] == hashes) & (owners[found] < ids[runs.owner[start]]) & (end - start >= window)
        np.add.at(gone, start[hit], 1)
        np.add.at(gone, end[hit], -1)
    return np.cumsum(gone)[:-1] > 0
