"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import TableSource

# Characters handled at once inside a task; bounds the numpy scratch memory of a batch.
CHUNK_CHARS = 1_000_000

# Small letters for A-Z, and a blank for every other ASCII character that is no letter or digit.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return text.translate(TERM_BYTES).split() if text else []


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The named Parquet table of a source folder."""
    return TableSource(spark, folder).table(name)


def fold(id_column: str, folds: int) -> Column:
    """Stable fold number of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def weight_slices(weights: Iterable[int], limit: int) -> Iterator[tuple[int, int]]:
    """Slices of a list whose weights add up to about ``limit``; a heavier item stands alone."""
    start = size = end = 0
    for end, weight in enumerate(weights, 1):
        if size and size + weight > limit:
            yield start, end - 1
            start, size = end - 1, 0
        size += weight
    if start < end:
        yield start, end


def text_chunks(texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Slices of ``texts`` with about ``limit`` characters each."""
    return weight_slices(map(len, texts), limit)


def slices(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def sorted_runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[pd.DataFrame, list[int]]]:
    """Frames of whole groups, and where their groups start and end, from rows that arrive sorted by ``key``."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        frame = batch if rest is None else pd.concat((rest, batch), ignore_index=True)
        values = frame[key].to_numpy()
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()]
        if len(edges) > 1:
            yield frame, edges
        rest = frame.iloc[edges[-1] :]
    if rest is not None:
        yield rest, [0, len(rest)]


def sorted_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """One frame per value of ``key``, from rows that arrive sorted by it."""
    for frame, edges in sorted_runs(batches, key):
        for start, end in pairwise(edges):
            yield frame.iloc[start:end]


def code_points(text: str) -> np.ndarray:
    """The text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the finaliser of SplitMix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, training: Column, per_class: int,
                    id_column: str = "doc_id", text_column: str = "text") -> list[tuple[str, int]]:
    """At most ``per_class`` training texts of each label 0 and 1, chosen by a hash of the id.

    Only ids are ranked; the texts are then fetched through a join with that bounded list.
    Rows without an id, a text or a label are no training rows.
    """
    known = labels.filter(training & F.col(id_column).isNotNull())
    parts = [known.filter(F.col(label) == value).select(F.col(id_column).alias("__id"), F.lit(value).alias("__label"))
             .orderBy(F.xxhash64("__id"), "__id").limit(per_class) for value in (0, 1)]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))
    rows = (documents.select(F.col(id_column).alias("__id"), F.col(text_column).alias("__text"))
            .filter(F.col("__text").isNotNull()).join(chosen, "__id").select("__text", "__label", "__id"))
    return [(r[0], r[1]) for r in sorted(rows.toLocalIterator(), key=lambda r: (r[2], r[1], r[0]))]
