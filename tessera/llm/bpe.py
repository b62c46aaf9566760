"""Byte-pair encoding and decoding with an automaton compiled from the merge list.

The automaton reads tokens: its state is the last token read, and an arc leads to every token
that byte-pair encoding can place next. It starts with the single bytes and grows by one gadget
per merge ``(u, v) -> w``, in order:

* the state behind ``u`` loses its arc ``v`` (the pair is now always merged);
* every state that has an arc ``u`` gains an arc ``w``;
* the state behind ``w`` is a copy of the state behind ``v`` as it is at that moment.

Gadgets are kept as differences with their step number instead of copied arc tables, so 50,000
merges take a few megabytes. The finished automaton accepts exactly one token sequence for any
byte string. Encoding follows the longest arcs and steps back where none is left, until it has that
sequence; decoding emits the bytes that label each arc.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
START = -1
NEVER = 1 << 60
CACHE_WORDS = 200_000


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeAutomaton:
    """Compiled merges of one byte-level vocabulary."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        names = spec["model"]["vocab"]
        self.labels = token_labels(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.cut: dict[tuple[int, int], int] = {}  # (state, arc) -> step at which the arc is lost
        self.head: dict[int, int] = {}  # merged token -> token whose arcs it joined
        self.tail: dict[int, int] = {}  # merged token -> state that its own state copies
        self.born: dict[int, int] = {}
        self.known: dict[int, bool] = {}
        alive = {names[c] for c in letters if c in names}
        if len(alive) != 256:
            raise ValueError("the vocabulary lacks a token for some byte")
        for step, merge in enumerate(spec["model"]["merges"]):
            u, v = merge.split(" ") if isinstance(merge, str) else merge
            left, right, new = names[u], names[v], names[u + v]
            if new in self.born:
                raise ValueError(f"two merges make the token {u + v!r}")
            if left in alive and right in alive and self.has_arc(left, right, step):
                self.cut[left, right] = step
                self.head[new], self.tail[new], self.born[new] = left, right, step
                alive.add(new)
        self.trie: dict = {}
        for token in alive:
            node = self.trie
            for byte in self.labels[token]:
                node = node.setdefault(byte, {})
            node[START] = token

    def has_arc(self, state: int, token: int, step: int = NEVER) -> bool:
        """Whether ``token`` may follow ``state`` in the automaton as of ``step``."""
        while True:
            limit, at = step, state
            while at is not None:  # the state, and before its birth the states it copies
                if self.cut.get((at, token), NEVER) < limit:
                    return False
                limit = min(limit, self.born.get(at, 0))
                at = self.tail.get(at)
            if token not in self.head:
                return True
            # an arc is added after its gadget's cut, so that cut counts
            step, token = self.born[token] + 1, self.head[token]

    def follows(self, state: int, token: int) -> bool:
        """The transition table of the finished automaton, filled on first use."""
        key = (state << 32) | token
        found = self.known.get(key)
        if found is None:
            found = self.has_arc(state, token)
            if len(self.known) < CACHE_WORDS:
                self.known[key] = found
        return found

    def arcs(self, word: bytes, start: int) -> list[tuple[int, int]]:
        """Tokens that the word continues with at ``start`` and where they end, shortest first."""
        node, found = self.trie, []
        for at in range(start, len(word)):
            node = node.get(word[at])
            if node is None:
                break
            if START in node:
                found.append((node[START], at + 1))
        return found

    def encode_word(self, word: bytes) -> list[int]:
        """Tokens of one pre-split word.

        The run tries the longest arc first and steps back where no arc is left. Only one path
        reaches a position, so a position once left is never entered again.
        """
        size, at, path = len(word), 0, []
        follows, dead = self.follows, set()
        options = [self.arcs(word, 0)]
        ends = [0]
        while at < size:
            open_arcs = options[-1]
            while open_arcs:
                token, end = open_arcs.pop()
                if end not in dead and (not path or follows(path[-1], token)):
                    path.append(token)
                    ends.append(end)
                    at = end
                    if at < size:
                        options.append(self.arcs(word, at))
                    break
            else:
                dead.add(at)
                options.pop()
                path.pop()
                ends.pop()
                at = ends[-1]
        return path

    def words(self, text: str) -> Iterator[str]:
        """Special tokens and pre-split words of a text, in order."""
        if not self.special:
            return SPLIT.findall(text)
        parts = self.special_split.split(text)
        if len(parts) == 1:
            return SPLIT.findall(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else SPLIT.findall(part))]

    def decode(self, ids: list[int]) -> str:
        """Text of a token sequence; byte sequences that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


class WordIds(dict):
    """Token ids per word as packed 32-bit integers, encoded on first sight."""

    def __init__(self, automaton: MergeAutomaton):
        super().__init__()
        self.automaton = automaton
        self.update({text: np.array([i], np.int32).tobytes() for text, i in automaton.special.items()})

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self.automaton.encode_word(word.encode("utf-8", "surrogatepass")), np.int32).tobytes()
        if len(self) < CACHE_WORDS:
            self[word] = packed
        return packed


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The compiled automaton of a vocabulary with its word table, kept for all tasks of a process."""
    return WordIds(MergeAutomaton(definition))


@lru_cache(maxsize=1)
def token_labels(definition: str) -> list[bytes]:
    """The bytes that label each token's arcs, by token id."""
    spec, letters = json.loads(definition), byte_letters()
    labels = {i: bytes(letters[c] for c in name) for name, i in spec["model"]["vocab"].items()}
    labels |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [labels.get(i, b"") for i in range(max(labels) + 1)]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def encode(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``ids``, the tokens of its whole text.

    ``tokenizer_file`` is a byte-level vocabulary in JSON, read on the driver. Null and empty
    texts have no tokens. Repeated rows are encoded each, other columns are ignored, and an
    empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    id_type = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(definition.value)
        words = ids.automaton.words
        for batch in small_batches(batches):
            packed = [b"".join(map(ids.__getitem__, words(t))) if t else b"" for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["id", "ids"])

    return (documents.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
            .mapInArrow(run, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_column))


def decode(encoded: DataFrame, tokenizer_file: str, ids_column: str = "ids", text_name: str = "decoded") -> DataFrame:
    """Add the decoded text of every token sequence; a null sequence decodes to an empty text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = encoded.sparkSession.sparkContext.broadcast(f.read())
    rest = [c for c in encoded.columns if c != text_name]
    schema = encoded.select(rest).schema.add(text_name, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_labels(definition.value)
        for batch in small_batches(batches):
            lists = batch.column(batch.schema.get_field_index(ids_column))
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            texts = [b"".join(map(table.__getitem__, values[a:b].tolist())).decode("utf-8", "replace")
                     for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_name])

    return encoded.select(rest).mapInArrow(run, schema)
