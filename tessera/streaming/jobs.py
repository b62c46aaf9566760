"""Structured Streaming jobs over arriving Parquet files.

Each job reads a folder (or file pattern) of Parquet files as a stream, keeps its progress
in a checkpoint folder, and writes through a sink that commits each micro-batch exactly
once: a restart after a stop resumes from the last committed batch, so no input row is
lost or counted twice whatever the batch sizes. Mapping sheets, rates and headers are
static tables joined to each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.lookups import bounded
from tessera.plans.feeds import conform_feed, multi_country_spec
from tessera.plans.mappings import Mappings
from tessera.session import scratch_path
from tessera.sources.tables import TableSource

TOTALS = "PostingDate date, Currency string, Rows bigint, Amount decimal(38,4)"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def _read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """Stream the Parquet files of a table folder; a single-file table streams its one file
    by watching the parent folder with a file-name filter."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_directory(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_multi_country_stream(spark: SparkSession, report_path: str, sheets: DataFrame, sink: str,
                             checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Conform newly arrived premium-report files and append their rows to the silver table.

    Runs until every file present at start is processed, then stops; the next run picks up
    files that arrived since.
    """
    rows = _read_stream(spark, report_path, max_files_per_trigger)
    silver = conform_feed(multi_country_spec(), rows, Mappings(sheets))
    query = (silver.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    query.awaitTermination()


def run_detail_orphan_stream(spark: SparkSession, detail_path: str, header: DataFrame, sink: str,
                             checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append detail rows whose non-null TransactionId has no header to a quarantine table.

    Each micro-batch is reduced to its distinct transaction ids before it meets the headers, so headers are
    read once a batch and a transaction with much of the batch is one row of that join. Every batch has
    its own folder, which a repeated batch replaces; :func:`quarantined_details` reads them all. Batches
    are numbered by checkpoint, so a new checkpoint folder needs a new sink.
    """
    rows = (_read_stream(spark, detail_path, max_files_per_trigger).filter(F.col("TransactionId").isNotNull())
            .select("TransactionDetailId", "TransactionId", "Amount", "LoadedAt"))

    def write(batch: DataFrame, batch_id: int) -> None:
        orphans = batch.select("TransactionId").distinct().join(header.select("TransactionId"), "TransactionId", "left_anti")
        found = batch.join(bounded(orphans), "TransactionId", "left_semi").select(*batch.columns)
        found.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    query = (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def quarantined_details(spark: SparkSession, sink: str) -> DataFrame:
    """All detail rows that the orphan stream has put aside under ``sink``."""
    return spark.read.parquet(sink).drop("batch")


def run_daily_posting_totals_stream(spark: SparkSession, detail_path: str, sink: str, checkpoint: str,
                                    max_files_per_trigger: int | None = None) -> None:
    """Keep exact amount totals per (PostingDate, Currency) up to date as details arrive.

    Late rows (months after their posting date) must still count, so there is no
    watermark: the state holds one running total per posting day and currency, which grows
    with the calendar, not with the data. Each micro-batch writes the complete, updated totals as a
    new version beside the earlier ones, and :func:`daily_totals` reads the last finished one,
    so readers always find a whole table. Replaying a batch after a failure rewrites its version.
    Versions are numbered by batch, so a new checkpoint folder needs a new sink.
    """
    details = _read_stream(spark, detail_path, max_files_per_trigger)
    totals = details.groupBy("PostingDate", "Currency").agg(
        F.count(F.lit(1)).alias("Rows"), F.sum("Amount").alias("Amount"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("PostingDate", "Currency", "Rows", F.col("Amount").cast("decimal(38,4)").alias("Amount"))
              .write.mode("overwrite").parquet(f"{sink}/version={batch_id}"))

    query = (totals.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def daily_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The newest finished version of the totals that the stream keeps under ``sink``."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{sink}/version=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    folders = [str(f.getPath().getParent()) for f in found or []]
    if not folders:
        return spark.createDataFrame([], TOTALS)
    return spark.read.parquet(max(folders, key=lambda f: int(f.rsplit("=", 1)[1])))


# Jobs over a source folder: stream its table file and return the sink's contents.

def multi_country_billing_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Multi-country report conformed incrementally; returns the appended silver rows."""
    source = TableSource(spark, source_dir)
    sink, ckpt = scratch_path(spark, "mc-silver"), scratch_path(spark, "mc-silver-ckpt")
    run_multi_country_stream(spark, source.path("premium_report"), source["map_sheets"], sink, ckpt)
    return spark.read.parquet(sink)


def detail_orphan_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows without a header, flagged as they stream in; returns the quarantine table."""
    source = TableSource(spark, source_dir)
    sink, ckpt = scratch_path(spark, "orphans"), scratch_path(spark, "orphans-ckpt")
    run_detail_orphan_stream(spark, source.path("txn_detail"), source["txn_header"], sink, ckpt)
    return quarantined_details(spark, sink)


def daily_posting_totals_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily detail totals per posting date and currency, maintained as rows stream in."""
    source = TableSource(spark, source_dir)
    sink, ckpt = scratch_path(spark, "daily-totals"), scratch_path(spark, "daily-totals-ckpt")
    run_daily_posting_totals_stream(spark, source.path("txn_detail"), sink, ckpt)
    return daily_totals(spark, sink)
