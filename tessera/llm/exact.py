"""Exact deduplication of texts by Grace hash partitioning.

Texts are dealt to tasks by a hash. A task splits its records over spill files, again and again
with other hash bits, until the distinct texts of a file fit a bounded table; an open-addressing
table that compares the complete contents then finds the copies. The same table combines copies
before the shuffle, so a text that fills a third of the corpus crosses the network once per task.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BYTES = 64 << 20
SPLITS = 16
ROWS_OUT = 5000

Record = tuple[bytes, int, int]  # text, largest id, number of rows


class TextTable:
    """Open-addressing hash table from complete texts to (largest id, rows)."""

    def __init__(self, slots: int = 1 << 10):
        self.slots = np.full(slots, -1, np.int64)
        self.hashes: list[int] = []
        self.records: list[list] = []
        self.size = 0

    def add(self, text: bytes, largest: int, rows: int) -> None:
        code = xxhash.xxh3_64_intdigest(text)
        at, mask = code & (len(self.slots) - 1), len(self.slots) - 1
        while (entry := self.slots[at]) >= 0:
            if self.hashes[entry] == code and self.records[entry][0] == text:
                record = self.records[entry]
                record[1] = max(record[1], largest)
                record[2] += rows
                return
            at = (at + 1) & mask
        self.slots[at] = len(self.records)
        self.hashes.append(code)
        self.records.append([text, largest, rows])
        self.size += len(text) + 200
        if 2 * len(self.records) > len(self.slots):
            self.grow()

    def grow(self) -> None:
        self.slots = np.full(4 * len(self.slots), -1, np.int64)
        mask = len(self.slots) - 1
        for entry, code in enumerate(self.hashes):
            at = code & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = entry


def combine(records: Iterable[Record], limit: int = TABLE_BYTES) -> Iterator[Record]:
    """Merge equal texts as far as a table of ``limit`` bytes sees them; may repeat a text."""
    table = TextTable()
    for record in records:
        table.add(*record)
        if table.size > limit:
            yield from table.records
            table = TextTable()
    yield from table.records


def grace_groups(records: Iterable[Record], limit: int = TABLE_BYTES, level: int = 0) -> Iterator[Record]:
    """Merge equal texts completely, spilling to unnamed temporary files beyond ``limit`` bytes.

    A file holds what this task alone reads again, and the system frees it when the task ends,
    however it ends.
    """
    table, records = TextTable(), iter(records)
    for record in records:
        table.add(*record)
        if table.size > limit and len(table.records) > 1:
            break
    else:
        yield from table.records
        return
    files = [tempfile.TemporaryFile() for _ in range(SPLITS)]
    try:
        for part in (table.records, records):
            for record in part:
                turn = xxhash.xxh3_64_intdigest(record[0], seed=level + 1) % SPLITS
                pickle.dump(tuple(record), files[turn], protocol=pickle.HIGHEST_PROTOCOL)
            table = None
        for file in files:
            file.seek(0)
            yield from grace_groups(spilled(file), limit, level + 1)
            file.close()
    finally:
        for file in files:
            file.close()


def spilled(file) -> Iterator[Record]:
    """The records of a spill file, in order."""
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def copy_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts that occur on two or more rows: ``text_sha256``, ``keep_id`` and ``group_size``.

    Null counts as an empty text; the largest id stays. Rows whose id is null count in
    ``group_size`` but never stay unless no copy has an id.
    """
    lowest = -(1 << 63)

    def frames(groups: Iterable[Record]) -> Iterator[pd.DataFrame]:
        rows: list[Record] = []
        for record in groups:
            rows.append(record)
            if len(rows) == ROWS_OUT:
                yield pd.DataFrame(rows, columns=["text", "largest", "rows"])
                rows = []
        yield pd.DataFrame(rows, columns=["text", "largest", "rows"])

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[Record]:
        for batch in batches:
            yield from zip(batch["text"], batch["largest"].tolist(), batch["rows"].tolist(), strict=True)

    schema = "text binary, largest long, rows long"
    single = documents.select(F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"),
                              F.coalesce(F.col(id_column), F.lit(lowest)).cast("long").alias("largest"),
                              F.lit(1).cast("long").alias("rows"))
    merged = single.mapInPandas(lambda b: frames(combine(records(b))), schema)
    groups = (merged.repartition(F.xxhash64("text"))
              .mapInPandas(lambda b: frames(r for r in grace_groups(records(b)) if r[2] > 1), schema))
    return groups.select(F.sha2("text", 256).alias("text_sha256"),
                         F.when(F.col("largest") > lowest, F.col("largest")).alias("keep_id"),
                         F.col("rows").alias("group_size"))


def find_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical; null counts as empty. Of equal texts the largest id stays
    (null ids only among themselves). Rows repeated with their id all point to that id and are
    all marked kept. Other columns are ignored, and an empty table gives no rows.
    """
    groups = copy_groups(documents, id_column, text_column)
    rows = documents.select(F.col(id_column), F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256).alias("text_sha256"))
    return (rows.join(groups, "text_sha256", "left")
            .select(id_column, F.when(F.col("group_size").isNull(), F.col(id_column)).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), "text_sha256")
            .withColumn("kept", F.col("keep_id").eqNullSafe(F.col(id_column))))
