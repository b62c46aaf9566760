"""Streaming jobs: files arrive in waves, the job restarts between them, and the final
result equals the batch computation over all rows (nothing lost, nothing repeated)."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.plans import audits, feeds
from tessera.streaming import jobs
from tests.conftest import rows_of_spark


def _land(df, folder, parts, order_col=None):
    """Split ``df`` into ``parts`` arrival waves: by row hash, or in ``order_col`` order."""
    if order_col is None:
        df = df.withColumn("__part", F.abs(F.xxhash64(*df.columns)) % parts)
    else:
        df = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)) - 1)
    return [df.filter(F.col("__part") == p).drop("__part") for p in range(parts)]


def _write_wave(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_multi_country_stream_restarts_exactly_once(spark, odd):
    tmp = tempfile.mkdtemp(prefix="tessera-stream-")
    landing, sink, ckpt = (os.path.join(tmp, n) for n in ("landing", "sink", "ckpt"))
    report = spark.read.parquet(f"{odd}/premium_report.parquet")
    sheets = spark.read.parquet(f"{odd}/map_sheets.parquet")
    waves = _land(report, landing, 4)
    for w in waves[:2]:
        _write_wave(w, landing)
    jobs.run_multi_country_stream(spark, landing, sheets, sink, ckpt, max_files_per_trigger=1)
    for w in waves[2:]:
        _write_wave(w, landing)
    jobs.run_multi_country_stream(spark, landing, sheets, sink, ckpt, max_files_per_trigger=1)
    jobs.run_multi_country_stream(spark, landing, sheets, sink, ckpt, max_files_per_trigger=1)
    got = rows_of_spark(spark.read.parquet(sink).select(*feeds.BILLING_COLUMNS))
    want = rows_of_spark(feeds.multi_country_billing_silver(spark, odd))
    assert got == want


def test_detail_orphan_stream(spark, odd):
    tmp = tempfile.mkdtemp(prefix="tessera-stream-")
    landing, sink, ckpt = (os.path.join(tmp, n) for n in ("landing", "sink", "ckpt"))
    detail = spark.read.parquet(f"{odd}/txn_detail.parquet")
    header = spark.read.parquet(f"{odd}/txn_header.parquet")
    waves = _land(detail, landing, 3, order_col="LoadedAt")
    _write_wave(waves[0], landing)
    jobs.run_detail_orphan_stream(spark, landing, header, sink, ckpt)
    for w in waves[1:]:
        _write_wave(w, landing)
    jobs.run_detail_orphan_stream(spark, landing, header, sink, ckpt, max_files_per_trigger=1)
    got = jobs.quarantined_details(spark, sink)
    want = detail.filter("TransactionId IS NOT NULL").join(header.select("TransactionId"), "TransactionId",
                                                            "left_anti")
    assert rows_of_spark(got.select("TransactionDetailId", "TransactionId", "Amount", "LoadedAt")) == \
        rows_of_spark(want.select("TransactionDetailId", "TransactionId", "Amount", "LoadedAt"))
    assert got.count() == audits.orphan_details(spark, odd).first()["OrphanRows"]


def test_daily_totals_stream_counts_late_rows(spark, odd):
    tmp = tempfile.mkdtemp(prefix="tessera-stream-")
    landing, sink, ckpt = (os.path.join(tmp, n) for n in ("landing", "sink", "ckpt"))
    detail = spark.read.parquet(f"{odd}/txn_detail.parquet")
    waves = _land(detail, landing, 4, order_col="LoadedAt")
    _write_wave(waves[0], landing)
    jobs.run_daily_posting_totals_stream(spark, landing, sink, ckpt)
    for w in waves[1:]:
        _write_wave(w, landing)
    jobs.run_daily_posting_totals_stream(spark, landing, sink, ckpt, max_files_per_trigger=1)
    got = jobs.daily_totals(spark, sink)
    want = detail.groupBy("PostingDate", "Currency").agg(F.count(F.lit(1)).alias("Rows"),
                                                         F.sum("Amount").cast("decimal(38,4)").alias("Amount"))
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))
