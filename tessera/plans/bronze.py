"""Bronze typing and cleansing of raw extracts, plus the CSV export of consolidated billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tessera.functions.columns import col
from tessera.operators.numbering import record_id
from tessera.operators.shape import cleanse, cleanse_table, head, sanitize_names
from tessera.plans.billing import consolidated_billing
from tessera.session import scratch_path
from tessera.sources.tables import TableSource, export_csv, overwrite_table, read_csv_export


def bronze_typed(df: DataFrame) -> DataFrame:
    """Bronze replacement of missing values: numbers null → 0, text null → '', dates kept."""
    exprs = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.coalesce(c, F.lit(""))
        elif isinstance(f.dataType, NumericType):
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        exprs.append(c.alias(f.name))
    return df.select(*exprs)


def india_billing_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """India billing typed for the bronze layer with missing values replaced."""
    return bronze_typed(TableSource(spark, source_dir)["india_billing"])


def run_india_billing_bronze(spark: SparkSession, source_dir: str, target: str) -> None:
    overwrite_table(india_billing_bronze(spark, source_dir), target)


def premium_report_cleansed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the multi-country report cleansed (numbers to 0, text normalised)."""
    return cleanse_table(TableSource(spark, source_dir)["premium_report"])


def specialty_billing_cleansed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The specialty extract without empty rows and columns; text trimmed and in upper case, gaps filled.

    Missing text becomes '' and missing numbers 0; missing dates stay null.
    """
    return cleanse(TableSource(spark, source_dir)["specialty_billing"], drop_null_rows=True, drop_null_columns=True,
                   null_to_blank=True, null_to_zero=True, trim=True, upper=True)


def premium_report_sanitized_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The multi-country report with storage-safe column names."""
    return sanitize_names(TableSource(spark, source_dir)["premium_report"])


def premium_report_record_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows numbered 1..n within each source file, ordered by invoice number then the other
    columns. The largest file is spread over many partitions rather than one task."""
    report = TableSource(spark, source_dir)["premium_report"]
    order = [F.col("invoice_no").asc_nulls_first()] + [
        col(c).asc_nulls_first() for c in report.columns if c not in ("source_name", "invoice_no")]
    # the codes and names that come before the free text decide the partition ranges
    numbered = record_id(report, "RecordId", "source_name", order, range_columns=report.columns.index("risk_description") - 1,
                         keep=["source_name", "invoice_no"])
    return numbered.select("source_name", "invoice_no", "RecordId")


def table_sample_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """A few actual rows of the multi-country report; the limit is the feature."""
    return head(TableSource(spark, source_dir)["premium_report"], n)


def billing_csv_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write consolidated billing as CSV (header, CRLF, quoted where needed) and return the
    rows read back from the written folder, which proves the export round-trips.

    Without a target the files go to a fresh folder under the checkpoint root.
    """
    rows = consolidated_billing(spark, source_dir)
    path = target or scratch_path(spark, "billing-csv")
    export_csv(rows, path)
    return read_csv_export(spark, path, rows.schema)
