"""Column profiles of whole tables: nulls, cardinality, dates, numbers and value counts.

Each profile of one table is a single aggregation pass whose one-row result is turned into
one row per column with ``inline``; profiles of several tables are unions of those. Nothing
is collected per column on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Column
from pyspark.sql.types import (
    ArrayType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType, MapType, ShortType, StringType,
    StructType, TimestampNTZType, TimestampType,
)

from tessera.functions.columns import col
from tessera.operators.shape import union_same

NUMERIC_TYPES = (IntegerType, LongType, DoubleType, DecimalType, FloatType, ShortType)
DATE_TYPES = (DateType, TimestampType, TimestampNTZType)
# Columns whose distinct values one task holds together: fewer take less memory, more make fewer tasks.
COLUMNS_AT_ONCE = 2


def _per_column(one: DataFrame, table: str, fields: list[str], struct_fields: Mapping[str, str],
                extra: Sequence = ()) -> DataFrame:
    """Turn a one-row aggregate with columns ``<alias><i>`` into one row per column."""
    rows = [F.struct(F.lit(c).alias("ColumnName"),
                     *[F.col(f"{a}{i}").alias(out) for out, a in struct_fields.items()])
            for i, c in enumerate(fields)]
    return one.select(F.lit(table).alias("TableName"), *extra, F.inline(F.array(*rows)))


def table_overview(tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """Rows and top-level columns of every table, largest first; unreadable tables report −1."""
    spark = SparkSession.getActiveSession()
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(spark.range(1).select(F.lit(name).alias("TableName"), F.lit(-1).cast("bigint").alias("Rows"),
                                               F.lit(-1).alias("Columns")))
        else:
            parts.append(df.agg(F.lit(name).alias("TableName"), F.count(F.lit(1)).alias("Rows"),
                                F.lit(len(df.columns)).alias("Columns")))
    return union_same(parts).orderBy(F.col("Rows").desc())


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Type and null percentage (1 decimal) of every column; an empty table gives no rows."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(col(f.name).isNull()).alias(f"__n{i}")
                                                   for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("ColumnName"), F.lit(f.dataType.simpleString()).alias("DataType"),
                     F.col(f"__n{i}").alias("__nulls")) for i, f in enumerate(fields)]
    out = one.filter(F.col("__rows") > 0).select(F.lit(table).alias("TableName"), "__rows", F.inline(F.array(*rows)))
    return out.select("TableName", "ColumnName", "DataType",
                      F.round(F.col("__nulls") * 100.0 / F.col("__rows"), 1).alias("NullPct"))


def cardinality_category(ratio, distinct):
    return (F.when(ratio > 0.95, "UNIQUE KEY").when(ratio > 0.5, "HIGH").when(distinct > 20, "MEDIUM")
             .when(distinct > 1, "LOW").otherwise("CONSTANT"))


def cardinality_profile(df: DataFrame, table: str, approx: bool = False, rsd: float = 0.015) -> DataFrame:
    """Distinct non-null values per column and a category from the distinct ratio.

    Ratio > 0.95 is UNIQUE KEY, > 0.5 HIGH; otherwise more than 20 distinct values is
    MEDIUM, more than 1 LOW, else CONSTANT. The exact count is one aggregation with a
    distinct count per column. With ``approx`` every row becomes (column, 64-bit hash of the
    value) records and one HyperLogLog++ sketch per column merges across tasks, so no value
    is shuffled and the sketch size does not grow with the table.
    """
    names = df.columns
    if approx:
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("ColumnName"), F.when(col(c).isNotNull(), F.xxhash64(col(c))).alias("__h"))
            for c in names])))
        out = long.groupBy("ColumnName").agg(
            F.count(F.lit(1)).alias("Rows"), F.approx_count_distinct("__h", rsd).alias("DistinctValues")) \
            .select(F.lit(table).alias("TableName"), "ColumnName", "Rows", "DistinctValues")
    else:
        one = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_distinct(col(c)).alias(f"__d{i}")
                                                            for i, c in enumerate(names)])
        out = _per_column(one.filter(F.col("__rows") > 0), table, names, {"DistinctValues": "__d"},
                          extra=[F.col("__rows").alias("Rows")])
    ratio = F.col("DistinctValues") / F.col("Rows")
    return out.select("TableName", "ColumnName", "Rows", F.col("DistinctValues").cast("bigint").alias("DistinctValues"),
                      ratio.alias("Ratio"), cardinality_category(ratio, F.col("DistinctValues")).alias("Category"))


def value_key(c: Column, dtype) -> Column:
    """An exact text key for a value of any type: equal values (by Spark's grouping
    semantics, so -0.0 = 0.0 and NaN = NaN) give equal keys and different values different
    keys. Null stays null. Long texts are replaced by a digest, so that a key stays short however
    long the value is."""
    if isinstance(dtype, StringType):
        return F.when(F.octet_length(c) > 32, F.md5(c)).otherwise(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return (c + F.lit(0.0)).cast("string")
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return F.to_json(c)
    return c.cast("string")


def column_cells(df: DataFrame, cells: Sequence[Column]) -> list[DataFrame]:
    """Every row's ``cells`` (one struct per column) as rows of their own, ``COLUMNS_AT_ONCE`` columns a frame.

    Grouping by value keeps all distinct values of a task in memory. Each frame reads its own
    columns only, so a task holds those of a few columns, however wide the table is.
    """
    return [df.select(F.inline(F.array(*cells[i:i + COLUMNS_AT_ONCE]))) for i in range(0, len(cells), COLUMNS_AT_ONCE)]


def cardinality_profiles(tables: Mapping[str, DataFrame], approx: bool = False, rsd: float = 0.015) -> DataFrame:
    """Cardinality profile of many tables in one job (exact or estimated).

    Every row of every table becomes (column, value key) records; an exact profile reduces
    them to distinct keys per column and counts those, two shuffles for the whole registry,
    with both steps combining map-side and a few columns of a table to each task. The
    estimated profile keeps one HyperLogLog++ sketch per column instead of the distinct keys.
    """
    if approx:
        # The sketch only needs a well-mixed 64-bit value per cell, not the value itself.
        long = union_same([
            df.select(F.lit(name).alias("TableName"), F.inline(F.array(*[
                F.struct(F.lit(c).alias("ColumnName"), F.when(col(c).isNotNull(), F.xxhash64(col(c))).alias("v"))
                for c in df.columns])))
            for name, df in tables.items()])
        per_col = long.groupBy("TableName", "ColumnName").agg(
            F.count(F.lit(1)).alias("Rows"), F.approx_count_distinct("v", rsd).alias("DistinctValues"))
    else:
        # A column's number takes far less room beside each value than its two names.
        columns, parts = [], []
        for name, df in tables.items():
            parts += column_cells(df, [F.struct(F.lit(i).alias("__c"), value_key(col(f.name), f.dataType).alias("v"))
                                       for i, f in enumerate(df.schema.fields, len(columns))])
            columns += [F.struct(F.lit(name).alias("TableName"), F.lit(c).alias("ColumnName")) for c in df.columns]
        long = union_same(parts)
        per_value = long.groupBy("__c", "v").agg(F.count(F.lit(1)).alias("__n"))
        per_col = (per_value.groupBy("__c").agg(F.sum("__n").alias("Rows"), F.count("v").alias("DistinctValues"))
                   .select(F.get(F.array(*columns), F.col("__c")).alias("__t"), "Rows", "DistinctValues")
                   .select("__t.*", "Rows", "DistinctValues"))
    ratio = F.col("DistinctValues") / F.col("Rows")
    return per_col.select("TableName", "ColumnName", F.col("Rows").cast("bigint").alias("Rows"),
                          F.col("DistinctValues").cast("bigint").alias("DistinctValues"), ratio.alias("Ratio"),
                          cardinality_category(ratio, F.col("DistinctValues")).alias("Category"))


def date_profile(df: DataFrame, table: str) -> DataFrame | None:
    """Min, max (as timestamp_ntz), distinct count and nulls of each date/timestamp column."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, DATE_TYPES)]
    if not names:
        return None
    aggs = []
    for i, c in enumerate(names):
        v = col(c)
        aggs += [F.min(v).cast("timestamp_ntz").alias(f"__mn{i}"), F.max(v).cast("timestamp_ntz").alias(f"__mx{i}"),
                 F.count_distinct(v).alias(f"__d{i}"), F.count_if(v.isNull()).alias(f"__n{i}")]
    one = df.agg(*aggs)
    return _per_column(one, table, names, {"MinValue": "__mn", "MaxValue": "__mx", "DistinctValues": "__d",
                                            "NullRows": "__n"})


def numeric_profile(df: DataFrame, table: str) -> DataFrame | None:
    """Count, mean, sample standard deviation, min and max of numeric columns, as doubles."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    if not names:
        return None
    aggs = []
    for i, c in enumerate(names):
        v = col(c).cast("double")
        aggs += [F.count(v).alias(f"__c{i}"), F.avg(v).alias(f"__a{i}"), F.stddev_samp(v).alias(f"__s{i}"),
                 F.min(v).alias(f"__mn{i}"), F.max(v).alias(f"__mx{i}")]
    one = df.agg(*aggs)
    out = _per_column(one, table, names, {"Count": "__c", "Mean": "__a", "StdDev": "__s", "Min": "__mn",
                                           "Max": "__mx"})
    return out.withColumn("StdDev", F.when(F.col("Count") >= 2, F.col("StdDev")))


def value_distributions(df: DataFrame, table: str, low: int = 2, high: int = 25) -> DataFrame | None:
    """Value frequencies of string columns with ``low``..``high`` distinct non-null values.

    One (column, value) aggregation, which combines map-side, gives both the frequencies and
    the exact number of distinct values per column; no job runs while the plan is built.
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not names:
        return None
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("ColumnName"), col(c).alias("Value")) for c in names])))
    counts = long.groupBy("ColumnName", "Value").agg(F.count(F.lit(1)).alias("Rows"))
    chosen = (counts.groupBy("ColumnName").agg(F.count("Value").alias("__distinct"))
              .filter(F.col("__distinct").between(low, high)).select("ColumnName"))
    # one row per column of the table at most
    return (counts.join(F.broadcast(chosen), "ColumnName", "left_semi")
            .select(F.lit(table).alias("TableName"), "ColumnName", "Value", "Rows"))


def shared_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact column names found in two or more tables, most shared first.

    Works on the schemas (metadata) only, so it reads no data.
    """
    spark = SparkSession.getActiveSession()
    pairs = [(name, c) for name, df in tables.items() if df is not None for c in dict.fromkeys(df.columns)]
    schema = "TableName string, ColumnName string"
    meta = spark.createDataFrame(pairs, schema)
    grouped = meta.groupBy("ColumnName").agg(F.count(F.lit(1)).cast("int").alias("TableCount"),
                                             F.array_sort(F.collect_list("TableName")).alias("Tables"))
    return grouped.filter(F.col("TableCount") >= 2).orderBy(F.col("TableCount").desc(), "ColumnName")


def union_profiles(frames: Sequence[DataFrame | None], schema: str | None = None) -> DataFrame:
    """All profiles in one table; ``schema`` describes the empty result when no table has any."""
    present = [f for f in frames if f is not None]
    if not present and schema:
        return SparkSession.getActiveSession().createDataFrame([], schema)
    return union_same(present)
