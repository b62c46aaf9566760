"""Packing of tokenized documents into training sequences of a fixed length.

Documents are cut every ``capacity`` tokens. Full pieces are sequences of their own; the
remainders are dealt into random groups and packed there by first-fit decreasing, where a
tournament tree over the free room of the open sequences finds the first that fits. What first-fit
leaves free is then filled by cutting the pieces of the emptiest sequences, and the tokens left
over at the end of a group become sequences whose lengths are powers of two.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from tessera.llm.common import CHUNK_CHARS, weight_slices

CAPACITY = 2048
CACHE_WORDS = 250_000
GROUP_PIECES = 4000
PLACES = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
ROWS_AT_ONCE = 2000
# Control characters at which str.split() splits although they are no white space.
SEPARATORS = re.compile("[\x1c-\x1f]")
MARKS = ".,;:!?%&$*#)\"-"
SOLID = regex.compile(r"\P{White_Space}+")


class TournamentTree:
    """Free room of bins in a complete binary tree; each node holds the most room below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def first_fit(self, size: int) -> int:
        """Take ``size`` from the first bin with enough room and return its number."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            node += most[node] < size
        found = node - self.leaves
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def first_fit_decreasing(sizes: np.ndarray, capacity: int = CAPACITY) -> list[list[int]]:
    """Items per bin, each bin's sizes summing to at most ``capacity``."""
    bins: list[list[int]] = []
    tree = TournamentTree(len(sizes), capacity)
    for item in np.argsort(-sizes, kind="stable").tolist():
        at = tree.first_fit(int(sizes[item]))
        if at == len(bins):
            bins.append([])
        bins[at].append(item)
    return bins


def fill_sequences(sizes: np.ndarray, capacity: int = CAPACITY) -> list[list[tuple[int, int, int]]]:
    """Sequences of (item, start, length) that hold every item and need no padding.

    The bins of first-fit decreasing keep their items; the emptiest ones are emptied into the
    room of the fullest. One bin stays partly full and is cut at powers of two.
    """
    bins = [[(i, 0, int(sizes[i])) for i in b] for b in first_fit_decreasing(sizes, capacity)]
    bins.sort(key=lambda b: -sum(x[2] for x in b))
    low, high = 0, len(bins) - 1
    room = capacity - sum(x[2] for x in bins[0]) if bins else 0
    while low < high:
        if not room:
            low += 1
            room = capacity - sum(x[2] for x in bins[low])
        elif not bins[high]:
            high -= 1
        else:
            item, start, length = bins[high].pop()
            part = min(room, length)
            bins[low].append((item, start, part))
            room -= part
            if part < length:
                bins[high].append((item, start + part, length - part))
    out = [b for b in bins[: low + 1] if b]
    if out and (rest := sum(x[2] for x in out[-1])) < capacity:
        pieces = out.pop()[::-1]
        while rest:
            free = 1 << (rest.bit_length() - 1)
            rest -= free
            out.append([])
            while free:
                item, start, length = pieces.pop()
                part = min(free, length)
                out[-1].append((item, start, part))
                free -= part
                if part < length:
                    pieces.append((item, start + part, length - part))
    return out


class ChunkIds(dict):
    """Token ids of a text between white space, as packed 32-bit integers.

    Holds for vocabularies that drop white space before merging, so that tokens never span it.
    The chunks seen first, which hold the common words, stay; later ones are kept for one call.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Normalised words need no second normalisation and end with a token that says so.
        self.plain = Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "truncation": None, "padding": None}))
        vocabulary = self.tokenizer.get_vocab()
        suffix = spec["model"].get("end_of_word_suffix") or "\0"
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.recent: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        return self.recent[chunk]

    def learn(self, chunks: set[str]) -> None:
        """Tokenize the chunks not seen before."""
        self.recent = {}
        target = self if len(self) < CACHE_WORDS else self.recent
        words, others, ended = set(), set(), []
        for chunk in chunks - self.keys():
            word = chunk.rstrip(MARKS)
            if not word.isalpha() or not is_normalized("NFC", word) or word.lower() != word:
                others.add(chunk)
            elif word == chunk:
                words.add(word)
            else:  # letters and the marks behind them are split anyway
                ended.append((chunk, word, chunk[len(word) :]))
                words.add(word)
                others.add(ended[-1][2])
        new = list(words - self.keys())
        runs = [new[i : i + 500] for i in range(0, len(new), 500)]
        for run, found in zip(runs, self.encoded(self.plain, [" ".join(r) for r in runs]), strict=True):
            packed, start = found.tobytes(), 0
            for word, end in zip(run, (4 * np.flatnonzero(self.ends[found]) + 4).tolist(), strict=True):
                target[word] = packed[start:end]
                start = end
        new = list(others - self.keys())
        target.update((chunk, found.tobytes()) for chunk, found in zip(new, self.encoded(self.tokenizer, new), strict=True))
        for chunk, word, marks in ended:
            target[chunk] = self[word] + self[marks]

    @staticmethod
    def encoded(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def chunk_ids(definition: str) -> ChunkIds:
    """The chunk table of a vocabulary, kept for all tasks of a process."""
    return ChunkIds(definition)


def encodes_by_chunk(definition: str) -> bool:
    """Whether the vocabulary uses small letters only and keeps letters, marks and white space apart."""
    spec = json.loads(definition)
    rules = json.dumps([spec.get("normalizer"), spec.get("pre_tokenizer")])
    return bool(spec["model"].get("end_of_word_suffix")) and all(part in rules for part in ('"Lowercase"', '"Removed"', '"invert": true', "[\\\\p{L}]+"))


def chunks(text: str | None) -> list[str]:
    """The text between white space, as Unicode defines it.

    Capitals become small where that cannot change the tokens: special tokens are matched before,
    and the small sigma depends on its place.
    """
    if not text:
        return []
    if "<" not in text and "\u03a3" not in text:
        text = text.lower()
    return SOLID.findall(text) if SEPARATORS.search(text) else text.split()


def pack(documents: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = CAPACITY,
         id_column: str = "doc_id", text_column: str = "text", seed: int = 7, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence, with its ids.

    Every document ends with the token ``end_id``, so null, empty and blank texts have one token.
    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers, ``ids_crc32`` their
    checksum; ``with_ids=False`` leaves out the tokens themselves. Repeated rows are
    packed each, other columns are ignored, and an empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    if not encodes_by_chunk(definition):
        raise ValueError("packing needs a lower-case vocabulary that removes white space")
    source = documents.sparkSession.sparkContext.broadcast(definition)
    id_type = documents.schema[id_column].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    full = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = chunk_ids(source.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()
            for a, b in weight_slices(sizes, 3 * CHUNK_CHARS):
                part = batch.slice(a, b - a)
                texts = [chunks(t) for t in part["text"].to_pylist()]
                ids.learn(set().union(*texts))
                row, start, total, pieces = [], [], [], []
                for n, words in enumerate(texts):
                    packed = b"".join(map(ids.__getitem__, words)) + end
                    for at in range(0, len(packed), full):
                        row.append(n)
                        start.append(at // 4)
                        total.append(len(packed) // 4)
                        pieces.append(packed[at : at + full])
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(row)), part["place"].take(pa.array(row)), pa.array(start, pa.int64()),
                     pa.array(total, pa.int64()), pa.array(pieces, pa.binary())], ["id", "place", "start", "doc_tokens", "ids"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        open_pieces: list[tuple] = []
        for batch in batches:
            for a in range(0, batch.num_rows, ROWS_AT_ONCE):
                part, rows = batch.slice(a, ROWS_AT_ONCE), []
                for piece in zip(*(part[c].to_pylist() for c in ("id", "start", "doc_tokens", "ids")), strict=True):
                    if len(piece[3]) == full:
                        rows.append((piece[0], piece[1], capacity, zlib.crc32(piece[3]), piece[2], sequence, 0, piece[3]))
                        sequence += 1
                    else:
                        open_pieces.append(piece)
                    if len(open_pieces) == GROUP_PIECES:
                        sequence = place_pieces(open_pieces, sequence, rows)
                        open_pieces = []
                yield table(rows)
        rows = []
        place_pieces(open_pieces, sequence, rows)
        yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], arrow_schema)

    def place_pieces(pieces: list[tuple], sequence: int, rows: list[tuple]) -> int:
        """Append the packed rows of one group; returns the next free sequence number."""
        for members in fill_sequences(np.array([len(p[3]) // 4 for p in pieces], np.int64), capacity):
            offset = 0
            for item, start, length in members:
                key, before, total, ids = pieces[item]
                part = ids[4 * start : 4 * (start + length)]
                rows.append((key, before + start, length, zlib.crc32(part), total, sequence, offset, part))
                offset += length
            sequence += 1
        return sequence

    schema = StructType([StructField("id", documents.schema[id_column].dataType),
                         *(StructField(n, LongType()) for n in PLACES), *([StructField("ids", BinaryType())] if with_ids else [])])
    names, arrow_schema = schema.names, to_arrow_schema(schema)
    pieces = (documents.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text",
                                   "monotonically_increasing_id() AS place")
              .mapInArrow(cut, f"id {id_type}, place long, start long, doc_tokens long, ids binary"))
    # A hash of the row's place deals the documents at random and fixes their order, so that a
    # repeated task builds the same sequences.
    dealt = pieces.withColumn("turn", F.xxhash64("place", F.lit(seed)))
    return (dealt.repartition("turn").sortWithinPartitions("turn", "start").drop("place", "turn")
            .mapInArrow(fill, schema)
            .withColumnRenamed("id", id_column))
