"""Keys that no schema declares: foreign keys found by shared values, and the smallest unique column sets.

Comparing all values of every two columns, or counting every set of columns, would be far too much. A sample
of values chosen by hash settles most cases first, and only what it leaves open is checked in full.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations
from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, ShortType, StringType

from tessera.functions.columns import col
from tessera.operators.profile import column_cells, value_key
from tessera.operators.shape import union_same
from tessera.plans.profiling import registry
from tessera.plans.profiling_sql import COLUMN_VALUES_SQL
from tessera.session import scratch_path

# Only values of the same kind can refer to each other.
KINDS = {StringType: "text", LongType: "number", IntegerType: "number", ShortType: "number", DateType: "date"}
SAMPLE = 2048
# How far below the wanted share a sample may stay: six standard deviations at the sample's size.
MARGIN = 0.03
# Rows looked at to rule out column sets, and how far an estimated distinct count may be off.
SAMPLE_ROWS = 1_000_000
SLACK = 1.4

FOREIGN_KEY_CANDIDATES_SQL = f"""
WITH v AS ({COLUMN_VALUES_SQL}),
sizes AS (SELECT t, c, count(*) AS n, sum(k) AS total FROM v GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT a.t AS TableName, a.c AS ColumnName, b.t AS ParentTable, b.c AS ParentColumn, s.n AS DistinctValues, count(*) AS FoundValues,
       count(*) / s.n AS Share, p.n = p.total AS ParentUnique
FROM v a JOIN v b ON a.kind = b.kind AND a.x = b.x AND (a.t, a.c) <> (b.t, b.c)
JOIN sizes s ON s.t = a.t AND s.c = a.c JOIN sizes p ON p.t = b.t AND p.c = b.c
GROUP BY a.t, a.c, b.t, b.c, s.n, p.n, p.total HAVING count(*) / s.n >= 0.95"""


def column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-null values of every column that can be a key: (``column``, ``kind``, ``value``, ``rows``)."""
    parts = []
    for name, table in tables.items():
        cells = [F.struct(F.struct(F.lit(name).alias("table"), F.lit(f.name).alias("name")).alias("column"), F.lit(kind).alias("kind"),
                          value_key(col(f.name), f.dataType).alias("value"))
                 for f in table.schema.fields if (kind := KINDS.get(type(f.dataType)))]
        parts += column_cells(table, cells)
    return union_same(parts).filter("value IS NOT NULL").groupBy("column", "kind", "value").agg(F.count(F.lit(1)).alias("rows"))


def contained_columns(tables: Mapping[str, DataFrame], share: float = 0.95, least_values: int = 10) -> DataFrame:
    """Column pairs in which the parent column holds at least ``share`` of the other column's distinct values.

    Columns with fewer than ``least_values`` distinct values are left out, since codes and flags match by
    chance. ``ParentUnique`` tells whether every value stands in one row of the parent, as for a key.
    """
    spark = next(iter(tables.values())).sparkSession
    path = scratch_path(spark, "column-values")
    column_values(tables).write.parquet(path)
    values = spark.read.parquet(path)
    sizes = (values.groupBy("column").agg(F.count(F.lit(1)).alias("n"), (F.max("rows") == 1).alias("unique"))
             .filter(F.col("n") >= least_values))  # one row per column
    values = values.join(F.broadcast(sizes), "column")
    chosen = F.pmod(F.xxhash64("value"), F.lit(1 << 40)) < F.lit(float(SAMPLE << 40)) / F.col("n")
    # a hash picks the sample, about SAMPLE values a column
    sample = values.filter(chosen).select(F.col("column").alias("child"), "kind", "value")
    picked = sample.groupBy("child").agg(F.count(F.lit(1)).alias("picked"))
    met = (values.select("column", "kind", "value").join(F.broadcast(sample), ["kind", "value"]).filter("column != child")
           .groupBy("child", "column").agg(F.count(F.lit(1)).alias("met")))
    likely = (met.join(F.broadcast(picked), "child").filter(F.col("met") >= (share - MARGIN) * F.col("picked"))
              .select("child", F.col("column").alias("parent")))
    wanted = values.select(F.col("column").alias("child"), "value", "n").join(F.broadcast(likely), "child")
    parents = values.select(F.col("column").alias("parent"), "value", "unique")
    return (wanted.join(parents, ["parent", "value"]).groupBy("child", "parent", "n", "unique").agg(F.count(F.lit(1)).alias("found"))
            .select(F.col("child.table").alias("TableName"), F.col("child.name").alias("ColumnName"), F.col("parent.table").alias("ParentTable"),
                    F.col("parent.name").alias("ParentColumn"), F.col("n").alias("DistinctValues"), F.col("found").alias("FoundValues"),
                    (F.col("found") / F.col("n")).alias("Share"), F.col("unique").alias("ParentUnique"))
            .filter(F.col("Share") >= share))


def foreign_key_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column pairs of all registry tables whose values are contained to 95% or more."""
    return contained_columns(registry(spark, source_dir, required=True))


def unique_sets(table: DataFrame, most_columns: int = 3) -> tuple[list[tuple[str, ...]], int]:
    """The smallest column sets whose values tell all different rows apart, and the number of different rows.

    Repeated rows count once. A column with a null is part of no key, nor is one of amounts, times or lists.
    No set contains another one. An empty table has no keys.
    """
    names = [f.name for f in table.schema.fields if type(f.dataType) in KINDS]
    if not names:
        return [], 0
    path = scratch_path(table.sparkSession, "key-columns")
    whole = [col(c) for c in table.columns]
    (table.select(*[col(n).alias(f"c{i}") for i, n in enumerate(names)], F.xxhash64(*whole).alias("row"), F.hash(*whole).alias("row2"))
     .distinct().write.parquet(path))
    rows = table.sparkSession.read.parquet(path)
    held = rows.agg(F.count(F.lit(1)).alias("rows"), *[F.count(f"c{i}").alias(f"n{i}") for i in range(len(names))],
                    *[F.approx_count_distinct(f"c{i}").alias(f"d{i}") for i in range(len(names))]).first()
    total = held["rows"]
    values = {f"c{i}": held[f"d{i}"] * SLACK for i in range(len(names)) if total and held[f"n{i}"] == total}
    keys: list[tuple[str, ...]] = []
    for size in range(1, most_columns + 1):
        sets = [s for s in combinations(values, size)
                if prod(values[c] for c in s) >= total and not any(set(k) <= set(s) for k in keys)]
        keys += [s for s in not_ruled_out(rows, sets, values, total) if rows.groupBy(*s).count().filter("count > 1").isEmpty()]
    return [tuple(names[int(c[1:])] for c in key) for key in keys], total


def not_ruled_out(rows: DataFrame, sets: list[tuple[str, ...]], values: Mapping[str, float], total: int) -> list[tuple[str, ...]]:
    """The column sets without a repeated value in a sample.

    A set's sample holds all rows of some values of its most varied column, so rows that agree on the set are
    in it together.
    """
    if not sets:
        return []
    every = F.lit(max(1, total // SAMPLE_ROWS))
    tests = [F.when(F.pmod(F.xxhash64(max(s, key=values.get)), every) == 0,
                    F.struct(F.lit(n).alias("set"), F.xxhash64(*s).alias("value"), F.hash(*s).alias("value2")))
             for n, s in enumerate(sets)]
    repeated = (rows.select(F.explode(F.array(*tests)).alias("test")).filter("test IS NOT NULL")
                .groupBy("test").count().filter("count > 1").select("test.set").distinct())  # a number per set at most
    out = {r["set"] for r in repeated.collect()}
    return [s for n, s in enumerate(sets) if n not in out]


def minimal_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """All smallest unique sets of up to three columns of every registry table, repeated rows counted once."""
    found = []
    for name, table in registry(spark, source_dir, required=True).items():
        keys, total = unique_sets(table)
        found += [(name, ", ".join(key), len(key), total) for key in keys]
    return spark.createDataFrame(found, "TableName string, KeyColumns string, ColumnCount int, DifferentRows long")
