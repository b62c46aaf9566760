"""Ranked word search over whole documents with bit-sliced Bloom signatures.

The index holds segments of documents with about the same number of distinct words. A segment is a
bit matrix: a column per document, and rows that words set by hashing. Combining the rows of a word
gives a bitmap of the documents that may hold it, never missing one. Words that occur
several times in a document are entered again for each level of ``LEVELS`` they reach, so that weighted
sums of the bitmaps bound every document's score from above, closely. A document whose bound is below the score that
enough others reach is excluded; all others are scored exactly from their texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from math import floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tessera.llm.common import mix, terms
from tessera.operators.lookups import bounded
from tessera.session import scratch_path

HASHES = 5
BITS_PER_ENTRY = 12
# A word is entered again if it occurs at least so often; further occurrences hardly raise a score.
LEVELS = (1, 2, 3, 4, 5, 6, 8, 10, 13, 17, 24, 40, 80, 200, 1000)
SEGMENT_WORDS = 1_000_000
QUERIES_AT_ONCE = 500
SCALE = 1_000_000_000
# Documents scored first for each one wanted; the k-th best of them is what all others must reach.
SCORED_FIRST = 4


def places(hashes: np.ndarray, level: int, rows: int) -> np.ndarray:
    """Signature rows of words at a level: one line per word."""
    first = mix(hashes + np.uint64(level))
    step = (first >> np.uint64(32)) | np.uint64(1)
    return ((first[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(rows)).astype(np.int64)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def segment_rows(ids: list, lengths: list[int], counts: list[Counter]) -> list[dict]:
    """Index rows of some documents; the first also lists their words and in how many of them each occurs."""
    number: dict[bytes, int] = defaultdict(lambda: len(number))
    codes = [np.fromiter(map(number.__getitem__, c), np.int64, len(c)) for c in counts]
    times = [np.fromiter(c.values(), np.int64, len(c)) for c in counts]
    words = list(number)
    hashes = word_hashes(words)
    found = np.bincount(np.concatenate(codes), minlength=len(words)) if words else np.zeros(0, np.int64)
    by_size = defaultdict(list)
    for at, (own, often) in enumerate(zip(codes, times, strict=True)):
        entries = sum(int((often >= level).sum()) for level in LEVELS)
        by_size[max(4, entries.bit_length())].append(at)
    rows = []
    for size, members in by_size.items():
        height = BITS_PER_ENTRY << size
        bits = np.zeros((height, len(members)), bool)
        own = np.concatenate([codes[at] for at in members])
        often = np.concatenate([times[at] for at in members])
        column = np.repeat(np.arange(len(members)), [len(codes[at]) for at in members])
        for level in LEVELS:
            own, often, column = (a[often >= level] for a in (own, often, column))
            bits[places(hashes[own], level, height), column[:, None]] = True
        rows.append({"ids": [ids[at] for at in members], "lengths": [lengths[at] for at in members], "height": height,
                     "slices": np.packbits(bits, axis=1).tobytes(), "words": [], "found": []})
    rows[0] |= {"words": words, "found": found.tolist()}
    return rows


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The signature index of all documents, one row per segment, written to the shared scratch folder."""
    id_type = documents.schema[id_column].dataType
    schema = f"ids array<{id_type.simpleString()}>, lengths array<long>, height long, slices binary, words array<binary>, found array<long>"
    types = pa.schema([("ids", pa.list_(to_arrow_type(id_type))), ("lengths", pa.list_(pa.int64())), ("height", pa.int64()),
                       ("slices", pa.binary()), ("words", pa.list_(pa.binary())), ("found", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, counts, size = [], [], [], 0
        for batch in batches:
            for ident, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                own = terms(text.as_py())
                ids.append(ident)
                lengths.append(len(own))
                counts.append(Counter(own))
                size += len(own)
                if size > SEGMENT_WORDS:
                    yield pa.RecordBatch.from_pylist(segment_rows(ids, lengths, counts), types)
                    ids, lengths, counts, size = [], [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist(segment_rows(ids, lengths, counts), types)

    path = scratch_path(documents.sparkSession, "signatures")
    (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
     .mapInArrow(run, schema).write.parquet(path))
    return documents.sparkSession.read.parquet(path)


@dataclass
class Queries:
    """A bounded block of queries with the weights of their words and the corpus figures that scores need."""

    words: list[list[bytes]]
    weight: dict[bytes, int]
    documents: int
    length: int

    def norm(self, lengths: np.ndarray) -> np.ndarray:
        return 50 + 50 * lengths * self.documents // self.length

    def score(self, query: int, counts: Counter, norm: int) -> int:
        return sum(self.weight[w] * (SCALE * counts[w] // (1000 * counts[w] + 20 * norm)) for w in self.words[query] if w in counts)

    def bounds(self, lengths: np.ndarray, height: int, slices: bytes) -> Iterator[np.ndarray]:
        """Per query, an upper bound of each document's score in a segment."""
        rows = np.frombuffer(slices, np.uint8).reshape(height, -1)
        known = sorted(self.weight)
        number = {w: n for n, w in enumerate(known)}
        hashes, norm = word_hashes(known), self.norm(lengths)
        present = np.full((len(known), rows.shape[1]), 255, np.uint8)
        left, gains, bitmaps = np.arange(len(known)), [], []
        reached = np.zeros(len(lengths), np.int64)
        for level, above in zip(LEVELS, (*LEVELS[1:], None), strict=True):
            present = present & np.bitwise_and.reduce(rows[places(hashes[left], level, height)], axis=1)
            some = present.any(axis=1)
            left, present = left[some], present[some]
            if not len(left):
                break
            best = SCALE * (above - 1) // (1000 * (above - 1) + 20 * norm) if above else SCALE // 1000
            gains.append(best - reached)
            reached = best
            line = np.full(len(known), -1)
            line[left] = np.arange(len(left))
            bitmaps.append((line, np.unpackbits(present, axis=1, count=len(lengths))))
        weights = np.array([self.weight[w] for w in known], np.int64)
        for words in self.words:
            own = np.array([number[w] for w in words], np.int64)
            total = np.zeros(len(lengths), np.int64)
            for gain, (line, bits) in zip(gains, bitmaps, strict=True):
                held = own[line[own] >= 0]
                if not len(held):
                    break
                total += gain * (weights[held].astype(float) @ bits[line[held]]).astype(np.int64)
            yield total


def candidates(index: DataFrame, queries: Queries, least: Sequence[int], best: int | None = None) -> DataFrame:
    """Pairs (``query``, ``id``) whose bound reaches the query's ``least``; with ``best``, each task's highest ones only."""
    id_type = index.schema["ids"].dataType.elementType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = [(np.zeros(0, np.int64), None)] * len(queries.words)
        for batch in batches:
            for at in range(batch.num_rows):
                ids = batch["ids"][at].values
                lengths = batch["lengths"][at].values.to_numpy()
                usable = ids.is_valid().to_numpy(zero_copy_only=False)
                for query, bound in enumerate(queries.bounds(lengths, batch["height"][at].as_py(), batch["slices"][at].as_py())):
                    chosen = np.flatnonzero((bound >= least[query]) & usable)
                    if not len(chosen):
                        continue
                    found = bound[chosen], ids.take(pa.array(chosen))
                    if best is None:
                        yield pairs(query, *found)
                        continue
                    old = kept[query]
                    merged = found if old[1] is None else (np.concatenate((old[0], found[0])), pa.concat_arrays((old[1], found[1])))
                    top = np.argsort(-merged[0], kind="stable")[:best]
                    kept[query] = merged[0][top], merged[1].take(pa.array(top))
        for query, (bound, ids) in enumerate(kept):
            if ids is not None:
                yield pairs(query, bound, ids)

    def pairs(query: int, bound: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query), pa.int32()), ids, pa.array(bound)], ["query", "id", "bound"])

    return index.select("ids", "lengths", "height", "slices").mapInArrow(run, f"query int, id {id_type.simpleString()}, bound long")


def scored(documents: DataFrame, queries: Queries, wanted: DataFrame) -> DataFrame:
    """Exact scores above 0 of the wanted pairs, from the whole texts: (``query``, ``id``, ``score``)."""
    grouped = wanted.groupBy("id").agg(F.collect_set("query").alias("queries")).checkpoint(eager=True)
    id_type = documents.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, query, score = [], [], []
            for at, (text, own) in enumerate(zip(batch["text"], batch["queries"].to_pylist(), strict=True)):
                words = terms(text.as_py())
                counts = Counter(filter(queries.weight.__contains__, words))
                norm = int(queries.norm(np.array([len(words)]))[0])
                for q in own:
                    if points := queries.score(q, counts, norm):
                        row.append(at)
                        query.append(q)
                        score.append(points)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), batch["id"].take(pa.array(row, pa.int64())), pa.array(score, pa.int64())],
                                             ["query", "id", "score"])

    return documents.join(bounded(grouped), "id").select("id", "text", "queries").mapInArrow(run, f"query int, id {id_type}, score long")


def highest(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their ``rank``; equal scores stand in order of their ids."""
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(documents: DataFrame, queries: DataFrame, k: int = 50, query_id: str = "item_id", query_text: str = "text",
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: its id, ``rank`` from 1, the document's id and ``score``.

    Words are runs of letters and digits without regard to the case of A-Z. A rare word counts more than
    a common one, further occurrences add less and less, and long documents need more of them. Documents
    that share no word with a query are not listed. Null and empty texts have no words; rows without an
    id count in the word statistics but are not listed; repeated rows are listed each. Other columns are
    ignored, and empty tables give no rows. Queries are taken in blocks of ``QUERIES_AT_ONCE``.
    """
    spark = documents.sparkSession
    id_fields = [StructField("query", IntegerType()), StructField(query_id, queries.schema[query_id].dataType)]
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    index = build_index(documents, id_column, text_column)
    figures = index.select(F.explode("lengths").alias("n")).filter("n > 0").agg(F.count("n"), F.sum("n")).first()
    found = []
    rows = queries.select(query_id, F.col(query_text).cast("binary")).toLocalIterator()
    while figures[0] and (block := list(islice(rows, QUERIES_AT_ONCE))):
        words = [sorted(set(terms(bytes(text) if text else None))) for _, text in block]
        asked = spark.createDataFrame([(w,) for w in sorted(set().union(*words))], "word binary")
        held = (index.select(F.explode(F.arrays_zip("words", "found")).alias("e")).select("e.words", "e.found")
                .join(F.broadcast(asked), F.col("words") == F.col("word")).groupBy("word").agg(F.sum("found")))
        weight = {bytes(word): floor(1000 * log((2 * figures[0] + 2) / (2 * n + 1))) for word, n in held.collect()}
        block_queries = Queries([[w for w in own if w in weight] for own in words], weight, *figures)
        likely = candidates(index, block_queries, [1] * len(block), SCORED_FIRST * k)
        order = Window.partitionBy("query").orderBy(F.col("bound").desc(), "id")
        first = likely.withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= SCORED_FIRST * k)
        reached = highest(scored(texts, block_queries, first), k).filter(F.col("rank") == k).select("query", "score").collect()
        least = dict(reached)
        best = highest(scored(texts, block_queries, candidates(index, block_queries, [least.get(q, 1) for q in range(len(block))])), k)
        names = spark.createDataFrame([(n, ident) for n, (ident, _) in enumerate(block)], StructType(id_fields))
        found.append(best.join(F.broadcast(names), "query").select(query_id, "rank", F.col("id").alias(id_column), "score"))
    if found:
        return reduce(DataFrame.unionByName, found)
    return spark.createDataFrame([], StructType([id_fields[1], StructField("rank", IntegerType()),
                                                 StructField(id_column, texts.schema["id"].dataType), StructField("score", LongType())]))
