"""Business reports over the consolidated billing rows (premium and brokerage in USD)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import fiscal_label, fiscal_year
from tessera.plans.billing import BillingInputs, consolidated_billing
from tessera.sources.tables import overwrite_table


def _sums() -> list:
    return [F.count(F.lit(1)).alias("Rows"), F.sum("PremiumUsd").alias("PremiumUsd"),
            F.sum("BrokerageUsd").alias("BrokerageUsd")]


def premium_by_product_insurer(spark: SparkSession, source_dir: str) -> DataFrame:
    """India premium and brokerage in USD by product class and mapped insurer.

    Rows multiplied by duplicate mapping keys count each time, as they do in the feed.
    """
    india = BillingInputs(spark, source_dir).silver("India")
    return india.groupBy("SubProductClass", "InsurerMapping").agg(*_sums())


def fiscal_year_premium_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium and brokerage per July–June fiscal year (named for its end year) and country."""
    rows = consolidated_billing(spark, source_dir)
    fy = fiscal_year("InvoiceDate")
    return (rows.groupBy(fy.alias("FiscalYear"), "RevenueCountry").agg(*_sums())
                .select("FiscalYear", fiscal_label(F.col("FiscalYear")).alias("FiscalYearLabel"),
                        "RevenueCountry", "Rows", "PremiumUsd", "BrokerageUsd"))


def top_insurers_by_premium(spark: SparkSession, source_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` mapped insurers with the most USD premium across all feeds, ranked.

    Sums are partial-aggregated per insurer; only the ``k`` best groups reach the final
    single-partition ranking, so the limit is the report itself and bounds that step.
    """
    rows = consolidated_billing(spark, source_dir).filter(F.col("InsurerMapping").isNotNull())
    per = rows.groupBy("InsurerMapping").agg(F.sum("PremiumUsd").alias("PremiumUsd"),
                                             F.sum("BrokerageUsd").alias("BrokerageUsd"),
                                             F.count(F.lit(1)).alias("Rows"))
    order = [F.col("PremiumUsd").desc_nulls_last(), F.col("InsurerMapping").asc()]
    top = per.orderBy(*order).limit(k)
    return (top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
               .select("Rank", "InsurerMapping", "PremiumUsd", "BrokerageUsd", "Rows"))


def brokerage_band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct clients and brokerage per brokerage band and partner flag."""
    rows = consolidated_billing(spark, source_dir)
    return rows.groupBy("BrokerageBand", "PartnerFlag").agg(
        F.count(F.lit(1)).alias("Rows"), F.count_distinct("ClientId").alias("Clients"),
        F.sum("BrokerageUsd").alias("BrokerageUsd"))


def monthly_aggregate(fact: DataFrame, date_col: str, by: list[str], measures: list[str]) -> DataFrame:
    """Sums of ``measures`` per calendar month of ``date_col`` and ``by`` columns."""
    return fact.groupBy(F.trunc(date_col, "month").alias("Month"), *by).agg(
        F.count(F.lit(1)).alias("Rows"), *[F.sum(m).alias(m) for m in measures])


def monthly_premium_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly premium and brokerage in USD by data source, revenue country and product group."""
    rows = consolidated_billing(spark, source_dir)
    return monthly_aggregate(rows, "InvoiceDate", ["DataSource", "RevenueCountry", "Globs"],
                             ["PremiumUsd", "BrokerageUsd"])


def run_monthly_premium_summary(spark: SparkSession, source_dir: str, target: str) -> None:
    overwrite_table(monthly_premium_summary(spark, source_dir), target)


def approx_premium_percentiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of USD premium per revenue country.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges sketches
    across partitions, so a country holding most rows never gathers its values in one
    task. The rank error is at most 1/accuracy of the group's rows.
    """
    rows = consolidated_billing(spark, source_dir).filter(F.col("PremiumUsd").isNotNull())
    q = F.percentile_approx("PremiumUsd", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("RevenueCountry").agg(F.count(F.lit(1)).alias("Rows"), q.alias("__q"))
                .select("RevenueCountry", "Rows", F.col("__q")[0].alias("P50"), F.col("__q")[1].alias("P90"),
                        F.col("__q")[2].alias("P99")))
