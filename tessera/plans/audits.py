"""Key and relationship audits of the warehouse tables.

The warehouse holds policies, transaction headers, transaction detail lines, invoices,
products and data sources, with −1 meaning "unknown" in id columns. These jobs answer
whether each table's grain holds, whether foreign keys resolve, how children fan out per
parent, and whether invoices reach usable dimension values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import due_horizon, pct, usable, week_of_year, week_start
from tessera.operators.audit import (
    attribute_coverage, child_key_counts, duplicate_keys, fanout_histogram, fk_integrity, group_counts,
    key_uniqueness, parent_coverage, parent_keys, quality_report,
)
from tessera.operators.lookups import bounded
from tessera.operators.shape import union_all
from tessera.operators.skew import heavy_keys
from tessera.sources.tables import TableSource, overwrite_table

JOIN_KEYS = {"txn_detail": ["TransactionId"], "invoice": ["TransactionId"], "txn_header": ["PolicyId", "ProductId"],
             "premium_report": ["client_number"]}
DIMENSION_ATTRIBUTES = ["PolicyId", "ProductId", "GlobalProductClass", "GlobalFinancialGeographyId",
                        "GlobalFinancialSegmentId"]
PRODUCT_ATTRIBUTES = ["GlobalProductClassId", "GlobalProductLineId", "GlobalProductId", "GlobalProductClass",
                      "GlobalProductLine"]


def _src(spark: SparkSession, source_dir: str) -> TableSource:
    return TableSource(spark, source_dir)


# --- Policies -----------------------------------------------------------------------------

def policy_key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether policy rows are unique by PolicyId, PolicyKey, or PolicyKey within a source."""
    policy = _src(spark, source_dir)["policy"]
    return key_uniqueness(policy, {"PolicyId": ["PolicyId"], "PolicyKey": ["PolicyKey"],
                                   "PolicyKey+DataSourceInstanceId": ["PolicyKey", "DataSourceInstanceId"]})


def policies_per_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy rows, distinct keys and share of all rows per data source, with its name."""
    src = _src(spark, source_dir)
    counts = group_counts(src["policy"], ["DataSourceInstanceId"], {"DistinctPolicyKeys": "PolicyKey"},
                          rows_name="PolicyRows")
    names = src["data_source"].select("DataSourceInstanceId", "DataSourceInstanceName")
    joined = counts.join(bounded(names), "DataSourceInstanceId", "left")
    total = F.sum("PolicyRows").over(_whole())
    return joined.select("DataSourceInstanceId", "DataSourceInstanceName", "PolicyRows", "DistinctPolicyKeys",
                         pct(F.col("PolicyRows"), total).alias("Share"))


def _whole():
    """A window over the whole (small, already aggregated) result, for shares of a total."""
    from pyspark.sql import Window
    return Window.partitionBy()


def policy_duplicates_within_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per data source, policy keys carried by two or more rows."""
    return duplicate_keys(_src(spark, source_dir)["policy"], "PolicyKey", ["DataSourceInstanceId"])


def transaction_policy_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction header policy ids against the policy table (−1 is unknown)."""
    src = _src(spark, source_dir)
    return fk_integrity(src["txn_header"], "PolicyId", src["policy"], "PolicyId")


def policies_without_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies that no transaction header refers to."""
    src = _src(spark, source_dir)
    return parent_coverage(src["policy"], "PolicyId", src["txn_header"], "PolicyId",
                           ("Policies", "WithTransactions", "WithoutTransactions"))


# --- Invoices and transactions ------------------------------------------------------------

def invoice_transaction_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice transaction ids against transaction headers (−1 is unknown)."""
    src = _src(spark, source_dir)
    return fk_integrity(src["invoice"], "TransactionId", src["txn_header"], "TransactionId")


def transactions_with_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction headers with at least one invoice, and those with none."""
    src = _src(spark, source_dir)
    return parent_coverage(src["txn_header"], "TransactionId", src["invoice"], "TransactionId",
                           ("Total", "WithInvoice", "WithoutInvoice"), with_pct=True)


def invoices_per_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of invoice rows per transaction id."""
    return fanout_histogram(_src(spark, source_dir)["invoice"], "TransactionId")


def _invoice_headers(src: TableSource) -> DataFrame:
    """Invoice row counts per transaction id joined to that transaction's header attributes.

    Invoices are reduced to one row per id before the join; the header side is keyed by
    its (unique) TransactionId.
    """
    counts = child_key_counts(src["invoice"], "TransactionId")
    header = src["txn_header"].select(F.col("TransactionId").alias("__key"), *DIMENSION_ATTRIBUTES,
                                      F.lit(True).alias("__has_header"))
    return counts.join(header, "__key", "left")


def invoice_product_reachability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of invoices whose transaction reaches a usable, existing product."""
    src = _src(spark, source_dir)
    joined = _invoice_headers(src)
    products = parent_keys(src["product"], "ProductId").withColumnRenamed("__key", "ProductId")
    joined = joined.join(bounded(products), "ProductId", "left")
    has_header = F.coalesce(F.col("__has_header"), F.lit(False))
    product_ok = has_header & usable("ProductId")
    known = product_ok & F.col("__present").isNotNull()
    agg = joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("Total"),
        F.coalesce(F.sum(F.when(has_header, F.col("__n"))), F.lit(0)).cast("bigint").alias("WithTransaction"),
        F.coalesce(F.sum(F.when(product_ok, F.col("__n"))), F.lit(0)).cast("bigint").alias("WithProduct"),
        F.coalesce(F.sum(F.when(known, F.col("__n"))), F.lit(0)).cast("bigint").alias("WithKnownProduct"))
    return agg.withColumn("Pct", pct(F.col("WithKnownProduct"), F.col("Total")))


def invoice_dimension_reachability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per header attribute, the share of invoices whose transaction carries a usable value."""
    joined = _invoice_headers(_src(spark, source_dir))
    aggs = [F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("__total")]
    for i, a in enumerate(DIMENSION_ATTRIBUTES):
        ok = F.coalesce(F.col("__has_header"), F.lit(False)) & usable(a)
        aggs.append(F.coalesce(F.sum(F.when(ok, F.col("__n"))), F.lit(0)).cast("bigint").alias(f"__u{i}"))
    one = joined.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("Attribute"), F.col(f"__u{i}").alias("Usable"))
            for i, a in enumerate(DIMENSION_ATTRIBUTES)]
    out = one.select(F.col("__total").alias("Total"), F.inline(F.array(*rows)))
    return out.select("Attribute", "Total", "Usable", pct(F.col("Usable"), F.col("Total")).alias("Pct"))


def invoice_composite_key_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices matched to headers on (TransactionId, DataSourceInstanceId); nulls never match.

    JoinedRows counts the pairing with every matching header, so it exceeds Matched only
    when a header key pair repeats.
    """
    src = _src(spark, source_dir)
    keys = ["TransactionId", "DataSourceInstanceId"]
    inv = src["invoice"].groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    hdr = (src["txn_header"].filter(F.col("TransactionId").isNotNull() & F.col("DataSourceInstanceId").isNotNull())
           .groupBy(*keys).agg(F.count(F.lit(1)).alias("__h")))
    joined = inv.join(hdr, keys, "left")
    agg = joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("Total"),
        F.coalesce(F.sum(F.when(F.col("__h").isNotNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("Matched"),
        F.coalesce(F.sum(F.col("__n") * F.col("__h")), F.lit(0)).cast("bigint").alias("JoinedRows"))
    return agg.select("Total", "Matched", (F.col("Total") - F.col("Matched")).alias("Orphaned"), "JoinedRows",
                      pct(F.col("Matched"), F.col("Total")).alias("Pct"))


def invoice_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice rows and distinct transaction, party, customer, document and source counts."""
    inv = _src(spark, source_dir)["invoice"]
    return inv.agg(F.count(F.lit(1)).alias("Rows"),
                   F.count_distinct("TransactionId").alias("Transactions"),
                   F.count_distinct("PartyId").alias("Parties"),
                   F.count_distinct("CustomerNumber").alias("Customers"),
                   F.count_distinct("DocumentNumber").alias("Documents"),
                   F.count_distinct("DataSourceInstanceId").alias("Sources"))


def invoice_document_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice rows and distinct documents per document type (exact text; null is a group)."""
    return group_counts(_src(spark, source_dir)["invoice"], ["DocumentType"], {"Documents": "DocumentNumber"})


def invoice_party_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice rows and distinct parties per global party role."""
    return group_counts(_src(spark, source_dir)["invoice"], ["GlobalPartyRole"], {"Parties": "PartyId"})


def invoice_amount_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact totals, extremes and sign counts of invoice amounts."""
    inv = _src(spark, source_dir)["invoice"]
    amt = F.col("DocumentAmount")
    return inv.agg(
        F.count(F.lit(1)).alias("Rows"),
        F.sum(amt).cast("decimal(38,4)").alias("DocumentAmountSum"),
        F.sum("CorporateAmount").cast("decimal(38,4)").alias("CorporateAmountSum"),
        F.min(amt).alias("MinDocumentAmount"), F.max(amt).alias("MaxDocumentAmount"),
        F.count_if(amt < 0).alias("NegativeRows"), F.count_if(amt == 0).alias("ZeroRows"),
        F.count_if(amt.isNull()).alias("NullRows"))


def invoice_date_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Range, distinct count and nulls of the invoice document and due dates."""
    inv = _src(spark, source_dir)["invoice"]
    cols = ["DocumentDate", "DocumentDueDate"]
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"__min{i}"), F.max(c).alias(f"__max{i}"),
                 F.count_distinct(c).alias(f"__d{i}"), F.count_if(F.col(c).isNull()).alias(f"__n{i}")]
    one = inv.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("ColumnName"), F.col(f"__min{i}").alias("MinDate"),
                     F.col(f"__max{i}").alias("MaxDate"), F.col(f"__d{i}").alias("DistinctDates"),
                     F.col(f"__n{i}").alias("NullRows")) for i, c in enumerate(cols)]
    return one.select(F.inline(F.array(*rows)))


def invoice_due_horizon(spark: SparkSession, source_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Invoice rows and exact amounts per currency and due-date horizon as of a day."""
    inv = _src(spark, source_dir)["invoice"]
    days = F.datediff(F.col("DocumentDueDate"), F.lit(as_of).cast("date"))
    return (inv.groupBy("Currency", due_horizon(days).alias("Horizon"))
               .agg(F.count(F.lit(1)).alias("Rows"),
                    F.sum("DocumentAmount").cast("decimal(38,4)").alias("Amount")))


# --- Transactions and details -------------------------------------------------------------

def table_grain_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct grain keys and null keys of the main warehouse tables, side by side."""
    src = _src(spark, source_dir)
    parts = []
    for table, key in [("txn_header", "TransactionId"), ("txn_detail", "TransactionId"),
                       ("invoice", "TransactionId"), ("policy", "PolicyId")]:
        parts.append(src[table].agg(
            F.lit(table).alias("TableName"), F.lit(key).alias("KeyName"),
            F.count(F.lit(1)).alias("Rows"), F.count_distinct(key).alias("DistinctKeys"),
            F.count_if(F.col(key).isNull()).alias("NullKeys")))
    return union_all(parts)


def orphan_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows, distinct ids and exact amount whose transaction header does not exist."""
    src = _src(spark, source_dir)
    counts = child_key_counts(src["txn_detail"], "TransactionId", {"__amt": "Amount"})
    joined = counts.join(parent_keys(src["txn_header"], "TransactionId"), "__key", "left")
    orphan = F.col("__key").isNotNull() & F.col("__present").isNull()
    return joined.agg(
        F.coalesce(F.sum(F.when(orphan, F.col("__n"))), F.lit(0)).cast("bigint").alias("OrphanRows"),
        F.count_if(orphan).alias("OrphanKeys"),
        F.coalesce(F.sum(F.when(F.col("__key").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("NullKeyRows"),
        F.sum(F.when(orphan, F.col("__amt"))).cast("decimal(38,4)").alias("OrphanAmount"))


def headers_without_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction headers with and without detail rows."""
    src = _src(spark, source_dir)
    return parent_coverage(src["txn_header"], "TransactionId", src["txn_detail"], "TransactionId",
                           ("Headers", "WithDetails", "WithoutDetails"))


def details_per_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of detail rows per transaction id, exposing fan-out skew."""
    return fanout_histogram(_src(spark, source_dir)["txn_detail"], "TransactionId")


def detail_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, null keys, orphan keys, duplicate detail ids and exact amount sum of details."""
    src = _src(spark, source_dir)
    return quality_report(src["txn_detail"], "TransactionId", src["txn_header"], "TransactionId",
                          "TransactionDetailId", "Amount")


def transaction_summary(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Per non-null policy id: transactions, detail lines, exact amount and date span.

    Details are summed per transaction before they meet the headers, so a transaction
    holding a tenth of all detail rows becomes one row before the join; detail rows whose
    header is missing drop out at the inner join.
    """
    per_txn = child_key_counts(detail.filter(F.col("TransactionId").isNotNull()), "TransactionId",
                               {"__amt": "Amount"})
    hdr = header.filter(F.col("PolicyId").isNotNull()).select(
        "PolicyId", F.col("TransactionId").alias("__key"), "TransactionDate")
    joined = hdr.join(per_txn, "__key", "left")
    return joined.groupBy("PolicyId").agg(
        F.count(F.lit(1)).alias("Transactions"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("DetailRows"),
        F.sum("__amt").cast("decimal(38,4)").alias("AmountSum"),
        F.min("TransactionDate").alias("FirstTransactionDate"),
        F.max("TransactionDate").alias("LastTransactionDate"))


def transaction_summary_by_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuilt per-policy transaction summary from headers and detail lines."""
    src = _src(spark, source_dir)
    return transaction_summary(src["txn_header"], src["txn_detail"])


def run_transaction_summary(spark: SparkSession, source_dir: str, target: str) -> None:
    """Write the per-policy summary table, replacing data and schema."""
    overwrite_table(transaction_summary_by_policy(spark, source_dir), target)


# --- Products -----------------------------------------------------------------------------

def product_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows and distinct ids, keys, classes, lines, global products and sources."""
    p = _src(spark, source_dir)["product"]
    return p.agg(F.count(F.lit(1)).alias("Rows"),
                 F.count_distinct("ProductId").alias("ProductIds"),
                 F.count_distinct("ProductKey").alias("ProductKeys"),
                 F.count_distinct("GlobalProductClass").alias("Classes"),
                 F.count_distinct("GlobalProductLine").alias("Lines"),
                 F.count_distinct("GlobalProductId").alias("GlobalProducts"),
                 F.count_distinct("DataSourceInstanceId").alias("Sources"))


def top_product_lines(spark: SparkSession, source_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` product class and line pairs with the most products, ranked 1..k.

    The limit is the report itself; ordering is total (count, class, line) so ties are
    resolved the same way on every run.
    """
    p = _src(spark, source_dir)["product"]
    counts = p.groupBy("GlobalProductClass", "GlobalProductLine").agg(F.count(F.lit(1)).alias("Products"))
    order = [F.col("Products").desc(), F.col("GlobalProductClass").asc_nulls_first(),
             F.col("GlobalProductLine").asc_nulls_first()]
    top = counts.orderBy(*order).limit(k)
    from pyspark.sql import Window
    ranked = top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("Rank", "GlobalProductClass", "GlobalProductLine", "Products")


def product_attribute_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of products with a usable value for each global classification attribute."""
    return attribute_coverage(_src(spark, source_dir)["product"], PRODUCT_ATTRIBUTES)


def product_key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction product ids against the product table (−1 is unknown)."""
    src = _src(spark, source_dir)
    return fk_integrity(src["txn_header"], "ProductId", src["product"], "ProductId")


def approx_fanout_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Keys, rows and maximum (exact) and approximate 50/90/99th percentiles of detail rows
    per transaction id. The quantiles come from a mergeable sketch over the per-key counts,
    with rank error at most 1/accuracy of the keys."""
    detail = _src(spark, source_dir)["txn_detail"]
    counts = child_key_counts(detail.filter(F.col("TransactionId").isNotNull()), "TransactionId")
    q = F.percentile_approx("__n", [0.5, 0.9, 0.99], accuracy)
    return counts.agg(F.count(F.lit(1)).alias("Keys"), F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("Rows"),
                      q.alias("__q"), F.max("__n").alias("Max")) \
        .select("Keys", "Rows", F.col("__q")[0].cast("bigint").alias("P50"), F.col("__q")[1].cast("bigint").alias("P90"),
                F.col("__q")[2].cast("bigint").alias("P99"), F.col("Max").cast("bigint").alias("Max"))


# Lag buckets between a detail line's posting date and the day it was loaded.
LATENCY_BUCKETS = [(0, "same day"), (7, "1-7 days"), (30, "8-30 days"), (90, "31-90 days")]


def detail_load_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows and exact amounts by how long after posting they were loaded.

    Lines loaded months after their posting date change daily totals that were already
    reported; this shows how many there are and how much money they carry. A load before
    the posting date is 'before posting'; a missing posting date is its own group.
    """
    detail = _src(spark, source_dir)["txn_detail"]
    lag = F.datediff(F.to_date("LoadedAt"), F.col("PostingDate"))
    bucket = F.when(lag.isNull(), F.lit(None).cast("string")).when(lag < 0, "before posting")
    for bound, label in LATENCY_BUCKETS:
        bucket = bucket.when(lag <= bound, label)
    bucket = bucket.otherwise("over 90 days")
    return detail.groupBy(bucket.alias("LoadLag")).agg(
        F.count(F.lit(1)).alias("Rows"), F.sum("Amount").cast("decimal(38,4)").alias("Amount"),
        F.max(lag).alias("MaxLagDays"))


def invoice_integrity_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per data source, invoices whose transaction id is unknown (null or −1) or orphaned.

    Attributes referential failures to the source system that produced them. Invoices are
    counted per (source, transaction id) before the header lookup.
    """
    src = _src(spark, source_dir)
    per_key = src["invoice"].groupBy("DataSourceInstanceId", F.col("TransactionId").alias("__key")) \
        .agg(F.count(F.lit(1)).alias("__n"))
    joined = per_key.join(parent_keys(src["txn_header"], "TransactionId"), "__key", "left")
    unknown = F.col("__key").isNull() | (F.col("__key") == -1)
    orphan = ~unknown & F.col("__present").isNull()
    return joined.groupBy("DataSourceInstanceId").agg(
        F.sum("__n").cast("bigint").alias("Invoices"),
        F.coalesce(F.sum(F.when(unknown, F.col("__n"))), F.lit(0)).cast("bigint").alias("Unknown"),
        F.coalesce(F.sum(F.when(orphan, F.col("__n"))), F.lit(0)).cast("bigint").alias("Orphaned"))


def transactions_per_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of transaction headers per policy id (−1 and orphan ids included)."""
    return fanout_histogram(_src(spark, source_dir)["txn_header"], "PolicyId")


def policy_key_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy keys of one data source that differ only by case or surrounding spaces.

    Such keys are distinct under exact comparison but merge once keys are normalised
    (upper case, trimmed), so a uniqueness check passes on data that a normalising join
    would still multiply. One row per source and normalised key with two or more spellings.
    """
    policy = _src(spark, source_dir)["policy"].filter(F.col("PolicyKey").isNotNull())
    per = policy.groupBy("DataSourceInstanceId", F.upper(F.trim("PolicyKey")).alias("NormalizedKey")).agg(
        F.count_distinct("PolicyKey").alias("Spellings"), F.count(F.lit(1)).alias("Rows"))
    return per.filter(F.col("Spellings") > 1)


def weekly_posting_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly detail postings per currency with the change from the week before."""
    details = _src(spark, source_dir)["txn_detail"]
    weeks = details.groupBy(week_start("PostingDate").alias("WeekStartDate"), "Currency").agg(
        F.count(F.lit(1)).alias("Rows"), F.count_distinct("TransactionId").alias("Transactions"),
        F.sum("Amount").cast("decimal(38,4)").alias("Amount"))
    # the row before is the previous week's only if it starts seven days earlier
    order = Window.partitionBy("Currency").orderBy("WeekStartDate")
    follows = F.lag("WeekStartDate").over(order) == F.date_sub("WeekStartDate", 7)
    return weeks.select("WeekStartDate", "Currency", F.year("WeekStartDate").alias("Year"),
                        week_of_year("WeekStartDate").alias("WeekNumber"), "Rows", "Transactions", "Amount",
                        F.when(follows, F.col("Amount") - F.lag("Amount").over(order)).cast("decimal(38,4)").alias("AmountChange"))


def fanout_heavy_keys(spark: SparkSession, source_dir: str, share: float = 0.001) -> DataFrame:
    """Join key values that more than ``share`` of a table's rows hold, with exact counts."""
    source = _src(spark, source_dir)
    return union_all([heavy_keys(source[table], columns, share).select(F.lit(table).alias("TableName"), "*")
                      for table, columns in JOIN_KEYS.items()])
