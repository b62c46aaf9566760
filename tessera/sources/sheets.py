"""Spreadsheet rows held as ``(file_name, sheet, row_no, cells)`` records.

Workbooks arrive as ordered, headerless sheet rows. A *sheet* is the rows of one file and sheet name ordered by ``row_no``; one row is the header, the
rows after it are data, and rows whose cells are all empty are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHEET_KEY = ["file_name", "sheet", "row_no"]


def sheet_rows(rows: DataFrame, file_name: str, sheet: str | None = None, dedupe: bool = False) -> DataFrame:
    """Rows of one sheet (or of every sheet of a file when ``sheet`` is None).

    A sheet store holds each (file, sheet, row) once, so no de-duplication (and no
    shuffle) is needed; ``dedupe`` keeps one copy per row for stores that re-deliver rows.
    """
    cond = F.col("file_name") == F.lit(file_name)
    if sheet is not None:
        cond = cond & (F.col("sheet") == F.lit(sheet))
    out = rows.filter(cond)
    return out.dropDuplicates(SHEET_KEY) if dedupe else out


def data_rows(rows: DataFrame, header_row: int = 1) -> DataFrame:
    """Rows after the header that hold at least one non-null cell."""
    return rows.filter((F.col("row_no") > header_row)
                       & F.exists("cells", lambda x: x.isNotNull()))


def skip_rows(rows: DataFrame, n: int) -> DataFrame:
    """``Table.Skip``: drop the first ``n`` rows of each sheet and renumber from 1."""
    return rows.filter(F.col("row_no") > n).withColumn("row_no", F.col("row_no") - n)


def cells_as_columns(rows: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Cells 1..n become columns named ``names``; missing cells are null."""
    return rows.select(*[F.col(k) for k in keep],
                       *[F.get(F.col("cells"), i).alias(n) for i, n in enumerate(names)])


def header_names(rows: DataFrame, header_row: int = 1) -> list[str]:
    """Read the one header row of a sheet (a single bounded row) as column names.

    Blank header cells are named ``ColumnN`` like a headerless sheet.
    """
    header = rows.filter(F.col("row_no") == header_row).select("cells").limit(1).collect()
    if not header:
        return []
    return [c if c not in (None, "") else f"Column{i + 1}" for i, c in enumerate(header[0][0])]


def promote_headers(rows: DataFrame, header_row: int = 1, keep: Sequence[str] = ()) -> DataFrame:
    """``Table.PromoteHeaders``: the header row's cells name the columns of the data rows."""
    return cells_as_columns(data_rows(rows, header_row), header_names(rows, header_row), keep)


def unpivot_cells(rows: DataFrame, header_row: int, key_index: int = 0) -> DataFrame:
    """Wide sheet to long rows without collecting anything to the driver.

    Every data row yields one record per named header position other than the key:
    ``(key, name, value)``, where a cell missing from a short row gives a null value. The
    header is one row per sheet, so joining it to the data rows is a broadcast of a bounded
    table.
    """
    header = (rows.filter(F.col("row_no") == header_row)
                  .select("file_name", "sheet", F.posexplode("cells").alias("pos", "name"))
                  .filter((F.col("pos") != key_index) & F.col("name").isNotNull()))
    data = data_rows(rows, header_row).select("file_name", "sheet", "row_no", "cells",
                                              F.get(F.col("cells"), key_index).alias("key"))
    return (data.join(F.broadcast(header), ["file_name", "sheet"], "inner")
                .select("file_name", "sheet", "row_no", "key", "pos", "name",
                        F.get(F.col("cells"), F.col("pos")).alias("value")))
