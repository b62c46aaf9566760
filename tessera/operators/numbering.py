"""Gapless row numbering without funnelling a table (or a hot group) into one task.

``row_number()`` over an unpartitioned window, or over a group that holds a third of all
rows, sorts that data in a single task. Here the input is range-partitioned and sorted by
the full ordering instead, so a large group spreads over many partitions. Each row's
position inside its partition comes from ``monotonically_increasing_id``; a small table of
per-partition (and per-group) counts gives every partition its starting offset. The sorted
input is checkpointed first, so the counts and the final numbering read the same rows even
when an executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.lookups import bounded
from tessera.session import checkpoint_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def _sorted_positions(df: DataFrame, order: Sequence[Column], partitions: int | None,
                      range_columns: int | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order[:range_columns]).sortWithinPartitions(*order)
    if keep is not None:
        ordered = ordered.select(*keep)
    tagged = ordered.withColumn("__mid", F.monotonically_increasing_id()).withColumn(
        "__pid", F.shiftright(F.col("__mid"), _PARTITION_SHIFT))
    tagged = tagged.withColumn("__pos", F.col("__mid") - F.shiftleft(F.col("__pid"), _PARTITION_SHIFT))
    return tagged.drop("__mid").checkpoint(eager=True)


def surrogate_key(df: DataFrame, name: str, order: Sequence[Column], start: int = 1,
                  partitions: int | None = None) -> DataFrame:
    """Add a gapless table-wide key ``start, start+1, ...`` following ``order``.

    Rows that tie on ``order`` receive keys in an unspecified order; give a total order
    for a key that is the same under any partitioning.
    """
    tagged = _sorted_positions(df, order, partitions)
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"))
    offsets = counts.select("__pid", (F.sum("__cnt").over(Window.orderBy("__pid").rowsBetween(
        Window.unboundedPreceding, -1))).alias("__off"))
    # One row per partition: the offsets table is bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "__pid", "left")
    key = F.coalesce(F.col("__off"), F.lit(0)) + F.col("__pos") + F.lit(start)
    return out.withColumn(name, key.cast("bigint")).drop("__pid", "__pos", "__off")


def record_id(df: DataFrame, name: str, group: str, order: Sequence[Column], start: int = 1,
              partitions: int | None = None, range_columns: int | None = None,
              keep: Sequence[str] | None = None) -> DataFrame:
    """Number rows ``start..n`` within each ``group`` following ``order``.

    Partition ranges come from a sample of ``order`` that passes through the driver;
    ``range_columns`` limits it to the first few when later ones hold long text, and rows equal in
    those share a partition. ``keep`` names the columns to return, the group among them.

    The per-(group, partition) count table has at most one row per group plus one per
    partition boundary; it is broadcast only when provably small.
    """
    g = F.col(group)
    tagged = _sorted_positions(df, [g, *order], partitions, range_columns and range_columns + 1, keep)
    pieces = tagged.groupBy(group, "__pid").agg(F.count(F.lit(1)).alias("__cnt"),
                                                F.min("__pos").alias("__first"))
    w = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(group, "__pid", "__first", F.sum("__cnt").over(w).alias("__off"))
    out = tagged.join(bounded(offsets), tagged[group].eqNullSafe(offsets[group]) &
                      (tagged["__pid"] == offsets["__pid"]), "inner").drop(offsets[group]).drop(offsets["__pid"])
    key = F.coalesce(F.col("__off"), F.lit(0)) + (F.col("__pos") - F.col("__first")) + F.lit(start)
    return out.withColumn(name, key.cast("bigint")).drop("__pid", "__pos", "__off", "__first")
