"""Join keys that hold so many rows that they decide how long a join takes.

One pass keeps a small sketch of the most frequent values per column. The sketch is far finer than the
wanted share, so no heavy value escapes it; a second pass counts the values it names exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import col

# Values that a sketch tracks for each one that can be heavy; its counts err by 3.5 / (tracked values) of the rows.
TRACKED = 50
MOST_TRACKED = 1_000_000


def heavy_keys(df: DataFrame, columns: Sequence[str], share: float = 0.001) -> DataFrame:
    """Non-null values of each column that more than ``share`` of the rows hold.

    Returns ``ColumnName``, ``KeyValue`` (the value as text), ``Rows`` and ``Share``, which counts rows with a
    null key too. Text compares exactly. An empty table gives no rows.
    """
    if not TRACKED / MOST_TRACKED <= share < 1:
        raise ValueError(f"the share lies between {TRACKED / MOST_TRACKED} and 1")
    texts = df.select([col(c).cast("string").alias(f"c{n}") for n, c in enumerate(columns)])
    most = int(2 / share)
    sketch = texts.agg(F.count(F.lit(1)).alias("total"),
                       *[F.expr(f"approx_top_k(c{n}, {most}, {int(TRACKED / share)})").alias(f"c{n}") for n in range(len(columns))])
    found = []
    for n, column in enumerate(columns):
        # at most ``most`` rows, and the total comes with each
        likely = sketch.select("total", F.explode(f"c{n}.item").alias("likely")).filter("likely IS NOT NULL")
        rows = texts.select(F.col(f"c{n}").alias("KeyValue")).join(F.broadcast(likely), F.col("KeyValue") == F.col("likely"))
        found.append(rows.groupBy("KeyValue").agg(F.count(F.lit(1)).alias("Rows"), F.first("total").alias("total"))
                     .select(F.lit(column).alias("ColumnName"), "KeyValue", "Rows", (F.col("Rows") / F.col("total")).alias("Share")))
    out = found[0]
    for other in found[1:]:
        out = out.unionByName(other)
    return out.filter(F.col("Share") > share)


def heavy_values(df: DataFrame, column: str, share: float = 0.001) -> list:
    """The heavy values of one column themselves: at most ``1 / share`` of them."""
    kind = df.schema[column].dataType
    return [r[0] for r in heavy_keys(df, [column], share).select(F.col("KeyValue").cast(kind)).collect()]
