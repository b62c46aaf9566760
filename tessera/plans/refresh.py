"""A profile of a growing table that reads only what was loaded since the last refresh.

Every loaded day is a batch. Its summary (rows, nulls and a distinct-count sketch per column) is stored once
and never read from the table again; the profile is the sum of the stored summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import col
from tessera.session import scratch_path
from tessera.sources.tables import UNREADABLE, TableSource

# Values that a distinct-count sketch keeps, as a power of two: exact up to there, then a standard error of 1.1%.
SKETCH_SIZE = 13
SUMMARY = "ColumnName string, Rows bigint, NullRows bigint, Sketch binary, LoadedDay date"

PROFILE_REFRESH_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS ColumnName, count(*) AS Rows, count(*) - count({c}) AS NullRows, count(DISTINCT {c}) AS DistinctValues,
               CAST(max(LoadedAt) AS DATE) AS LastLoadedDay FROM txn_detail"""
    for c in ["TransactionDetailId", "TransactionId", "LineNumber", "AmountType", "Currency", "Amount", "CorporateAmount", "PostingDate", "LoadedAt"])


def summarize_batches(rows: DataFrame, day: str = "LoadedDay") -> DataFrame:
    """One summary per day and column; values are told apart as text."""
    cells = [F.struct(F.lit(c).alias("ColumnName"), col(c).cast("string").alias("value")) for c in rows.columns if c != day]
    return (rows.select(day, F.inline(F.array(*cells))).groupBy("ColumnName", day)
            .agg(F.count(F.lit(1)).alias("Rows"), F.count_if(F.col("value").isNull()).alias("NullRows"),
                 F.theta_sketch_agg("value", SKETCH_SIZE).alias("Sketch"))
            .select("ColumnName", "Rows", "NullRows", "Sketch", day))


def stored_summaries(spark: SparkSession, state: str) -> DataFrame:
    try:
        return spark.read.schema(SUMMARY).parquet(state)
    except UNREADABLE:
        return spark.createDataFrame([], SUMMARY)


def refresh_profile(table: DataFrame, state: str, loaded_at: str = "LoadedAt", before: str | None = None) -> DataFrame:
    """Summarize the days that ``state`` lacks and return the profile of all stored days.

    ``before`` leaves out that day and later ones, for a day that is still being loaded: a stored day is not
    read again. A refresh without new days changes nothing, and one that failed is simply repeated.
    """
    spark = table.sparkSession
    rows = table.withColumn("LoadedDay", F.to_date(loaded_at)).filter("LoadedDay IS NOT NULL")
    if before is not None:
        rows = rows.filter(F.col("LoadedDay") < F.lit(before).cast("date"))
    known = stored_summaries(spark, state).select("LoadedDay").distinct()
    new = [r[0] for r in rows.select("LoadedDay").distinct().join(known, "LoadedDay", "left_anti").orderBy("LoadedDay").collect()]
    if new:
        # the range reaches the scan, the list of days leaves out stored days within it
        since, until = F.lit(new[0]).cast("timestamp_ntz"), F.date_add(F.lit(new[-1]), 1).cast("timestamp_ntz")
        fresh = rows.filter((F.col(loaded_at) >= since) & (F.col(loaded_at) < until) & F.col("LoadedDay").isin(*new))
        summarize_batches(fresh).write.mode("append").parquet(state)
    return merged_profile(stored_summaries(spark, state))


def merged_profile(summaries: DataFrame) -> DataFrame:
    """The profile of all summarized batches; distinct counts are estimates."""
    last = summaries.agg(F.max("LoadedDay").alias("LastLoadedDay"))
    merged = summaries.groupBy("ColumnName").agg(F.sum("Rows").alias("Rows"), F.sum("NullRows").alias("NullRows"),
                                                 F.theta_sketch_estimate(F.theta_union_agg("Sketch", SKETCH_SIZE)).alias("DistinctValues"))
    return merged.join(F.broadcast(last), F.lit(True))  # one row


def profile_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the transaction details from per-day summaries in the shared scratch folder."""
    return refresh_profile(TableSource(spark, source_dir)["txn_detail"], scratch_path(spark, "detail-profile"))
