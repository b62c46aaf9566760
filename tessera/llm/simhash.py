"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits. It is cut into ``max_bits + 2`` blocks: two fingerprints that differ
in at most ``max_bits`` bits agree on at least two whole blocks, so joining on every pair of
blocks misses none. Documents with equal fingerprints are one entry, and blocks shared by many
fingerprints are split into cells whose pairs are compared in separate tasks. Inside a cell only
the links that connect it are kept, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import linked_components
from tessera.session import checkpoint_root

BITS = 64
SEED = 42
CELL = 1024
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles as an unsigned integer; 0 without words.

    A-Z are lower-cased and words end at ASCII white space. A bit is 1 if it is set in more
    than half of the shingles' XXH64 values, repeats included.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(run), SEED) for run in runs], "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: ``id`` and ``print``, the fingerprint as a signed long."""
    id_type = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t, shingle) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"id": batch["id"], "print": prints.view(np.int64)})

    return documents.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text").mapInPandas(run, f"id {id_type}, print long")


def block_masks(max_bits: int) -> list[int]:
    """Masks of every pair of blocks, as signed longs."""
    edges = np.linspace(0, BITS, max_bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in (a | b for a, b in combinations(blocks, 2))]


def cell_links(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all entries of a cell which are within ``max_bits`` of each other."""
    prints = prints.view(np.uint64)  # bits are counted on the absolute value of signed numbers
    left, links = np.arange(len(prints)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            if near.any():
                links += [(int(ids[at]), int(i)) for i in ids[left[near]]]
                queue += left[near].tolist()
                left = left[~near]
    return links


def near_links(entries: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``left``, ``right``) between the ids of distinct fingerprints, enough to connect all close ones."""
    tables = F.explode(F.array([F.struct(F.lit(n).alias("block"), F.col("print").bitwiseAND(F.lit(m)).alias("part"))
                                for n, m in enumerate(block_masks(max_bits))])).alias("key")
    keyed = entries.select("id", "print", tables).select("id", "print", "key.block", "key.part")
    shared = keyed.groupBy("block", "part").count().filter("count > 1")
    cells = (keyed.join(shared, ["block", "part"])
             .withColumn("cells", F.ceil(F.col("count") / CELL).cast("int"))
             .withColumn("own", F.pmod(F.xxhash64("print"), F.col("cells")).cast("int"))
             # in a block of several cells, each pair of cells meets once
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
             .select("id", "print", F.xxhash64("block", "part", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            frame = batch if rest is None else pd.concat((rest, batch))
            last = frame["cell"].to_numpy() == frame["cell"].iloc[-1]
            rest = frame[last]
            yield links(frame[~last])
        if rest is not None:
            yield links(rest)

    def links(frame: pd.DataFrame) -> pd.DataFrame:
        cell, prints, ids = (frame[c].to_numpy() for c in ("cell", "print", "id"))
        edges = np.flatnonzero(np.diff(cell)) + 1
        found = []
        for start, end in zip([0, *edges], [*edges, len(cell)], strict=True):
            if end - start > 1:
                found += cell_links(prints[start:end], ids[start:end], max_bits)
        return pd.DataFrame(found, columns=["left", "right"], dtype=np.int64)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(run, "left long, right long")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits), ``component_id`` and ``kept``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; a component is
    named by its smallest id, and that document is kept. Null, empty and blank texts have
    fingerprint zero and link like any other. A row without an id is in the component of its
    fingerprint and is kept only if that has no id at all. Repeated rows get equal results, other
    columns are ignored, and an empty table gives no rows.
    """
    checkpoint_root(documents.sparkSession)
    prints = fingerprints(documents, shingle, id_column, text_column).checkpoint(eager=True)
    entries = prints.groupBy("print").agg(F.min(F.col("id").cast("long")).alias("id"))
    groups = linked_components(near_links(entries.filter("id IS NOT NULL"), max_bits))
    named = (entries.join(groups, entries["id"] == groups["node"], "left")
             .select("print", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(named, "print")
            .select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id", F.col("component_id").eqNullSafe(F.col("id")).alias("kept")))
