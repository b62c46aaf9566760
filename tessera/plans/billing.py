"""Consolidated billing across the five feeds, and the checks that keep it honest.

``consolidate`` unions the conformed feeds, enriches each row with client-baseline
attributes, rounds USD amounts to whole numbers and labels the partner flag and the
brokerage band. The other jobs report what the lookups could not map: unmapped keys to
append to the mapping sheets, missing exchange rates, lookup coverage per feed, and a
reconciliation of rows read, kept and written.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import band, clean_text, norm_key
from tessera.operators.lookups import bounded, is_small, mapping_join
from tessera.operators.shape import first_per_key, split_rows, union_same
from tessera.plans.feeds import LOOKUPS, BILLING_COLUMNS, FEED_NAMES, FEED_TABLES, FEEDS, conform_feed, filtered_rows, kept_rows
from tessera.plans.mappings import Mappings
from tessera.sources.tables import TableSource, overwrite_table

# Insurer groups counted as strategic partners.
PARTNER_GROUPS = ["HARBOR GROUP", "MERIDIAN GROUP", "NORTHGATE GROUP", "BLUEWATER GROUP", "CRESCENT GROUP",
                  "SUMMIT GROUP", "LOTUS GROUP", "EVERGREEN GROUP", "AMBER GROUP"]

# Brokerage bands in USD: a row strictly above a bound takes its label, highest bound first.
BROKERAGE_BOUNDS = [1_000_000, 500_000, 100_000, 50_000, 25_000]
BROKERAGE_LABELS = ["US$ 1m plus", "US$ 500k to US$ 1m", "US$ 100k to US$ 500k", "US$ 50k to US$ 100k",
                    "US$ 25k to US$ 50k"]
LOWEST_BAND = "US$ 0k to US$ 25k"

# Invoice dates written to the historic output; everything else goes to the current one.
HISTORIC_FROM, HISTORIC_TO = "2010-01-01", "2019-12-31"

CONSOLIDATED_EXTRA = ["BaselineAccount", "Industry", "Tier", "Segments", "PartnerFlag", "BrokerageBand"]
CONSOLIDATED_COLUMNS = [c for c in BILLING_COLUMNS if c != "PolicyDescription"] + CONSOLIDATED_EXTRA


class BillingInputs:
    """The raw feeds and mappings of one source folder, conformed on demand."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.source = TableSource(spark, source_dir)
        self.maps = Mappings.from_source(self.source)
        self._specs: dict = {}

    def spec(self, feed: str):
        if feed not in self._specs:
            self._specs[feed] = FEEDS[feed]()
        return self._specs[feed]

    def raw(self, feed: str) -> DataFrame:
        return self.source[FEED_TABLES[feed]]

    def kept(self, feed: str) -> DataFrame:
        return kept_rows(self.spec(feed), self.raw(feed), self.maps)

    def filtered(self, feed: str) -> DataFrame:
        return filtered_rows(self.spec(feed), self.raw(feed))

    def silver(self, feed: str, lookups: Collection[str] = LOOKUPS) -> DataFrame:
        return conform_feed(self.spec(feed), self.raw(feed), self.maps, lookups=lookups)

    def consolidated(self) -> DataFrame:
        return consolidate(self.all_silver(), self.maps.client_baseline,
                           baseline_small=self.maps.small["client_baseline"])

    def all_silver(self, lookups: Collection[str] = LOOKUPS) -> DataFrame:
        """The five conformed feeds; a job that needs few mapped attributes names their lookups."""
        frames = [self.silver(f, lookups) for f in FEED_NAMES]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


def consolidate(silver: DataFrame, baseline: DataFrame,
                partners: Sequence[str] = tuple(PARTNER_GROUPS), baseline_small: bool | None = None) -> DataFrame:
    """Union of conformed rows → client-enriched, rounded and labelled billing rows.

    The baseline join is one-to-many on the trimmed client id.
    """
    base = baseline.select(F.col("ClientKey").alias("__ck"), F.col("Account").alias("BaselineAccount"),
                           "Industry", "Tier", "Segments").filter(F.col("__ck").isNotNull())
    adjusted = {"ClientId": F.trim("ClientId"), "PremiumUsd": F.round("PremiumUsd"),
                "BrokerageUsd": F.round("BrokerageUsd")}
    rows = silver.select(*[adjusted.get(c, F.col(c)).alias(c) for c in BILLING_COLUMNS if c != "PolicyDescription"])
    joined = mapping_join(rows, base, F.col("ClientId"), "__ck", is_small(base, known_small=baseline_small))
    labels = {
        "PartnerFlag": F.when(F.col("InsurerMapping").isin(*partners), F.lit("Strategic"))
                        .otherwise(F.lit("Non Strategic")),
        "BrokerageBand": band("BrokerageUsd", BROKERAGE_BOUNDS, BROKERAGE_LABELS, LOWEST_BAND),
    }
    return joined.select(*[labels.get(c, F.col(c)).alias(c) for c in CONSOLIDATED_COLUMNS])


def historic_condition(invoice_date: Column | None = None) -> Column:
    d = invoice_date if invoice_date is not None else F.col("InvoiceDate")
    return F.coalesce(d.between(F.lit(HISTORIC_FROM).cast("date"), F.lit(HISTORIC_TO).cast("date")), F.lit(False))


def consolidated_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """All five conformed feeds as one client-enriched table with partner flag and band."""
    inputs = BillingInputs(spark, source_dir)
    return inputs.consolidated()


def run_consolidated_billing(spark: SparkSession, source_dir: str, historic_target: str,
                             current_target: str) -> None:
    """Write invoice dates 2010–2019 to the historic output and every other row to the
    current one. The consolidated rows are checkpointed once so that both writes read the
    same materialised result instead of recomputing five feeds twice."""
    from tessera.session import checkpoint_root

    checkpoint_root(spark)
    rows = consolidated_billing(spark, source_dir).checkpoint(eager=True)
    historic, current = split_rows(rows, historic_condition())
    overwrite_table(historic, historic_target)
    overwrite_table(current, current_target)


# --- Mapping gaps -------------------------------------------------------------------------

def _feed_keys(inputs: BillingInputs, feed: str) -> DataFrame:
    """(insurer key, product key, rate key) of each kept row of a feed, as its lookups form them."""
    spec = inputs.spec(feed)
    kept = inputs.filtered(feed)
    if feed == "Japan":
        from tessera.plans.feeds import japan_dates
        kept = japan_dates(kept, inputs.maps)
    rate = spec.rate_key if spec.rate_key is not None else F.lit(None).cast("string")
    return kept.select(F.lit(feed).alias("Feed"), spec.insurer_key.alias("InsurerKey"),
                       spec.product_key.alias("ProductKey"), rate.alias("RateKey"))


def mapping_backlog_rows(inputs: BillingInputs) -> DataFrame:
    """Distinct (Mapping, Feed, Key) that no mapping row covers, from every feed.

    Every kept row of every feed contributes an insurer and a product key (and Asia
    specialty rows a transaction type) as one stream of records, reduced to distinct keys
    in a single aggregation that combines map-side. The known keys of all mappings form
    one small table, broadcast when its sheets are proven small, for a single anti-join.
    A key already written in the target sheet (compared under N() of the raw cell) is not
    proposed again, so appending the backlog and rerunning yields nothing even for keys
    whose control characters the product mapping load strips.
    """
    maps = inputs.maps
    records = []
    for feed in FEED_NAMES:
        keys = _feed_keys(inputs, feed)
        records.append(keys.select(F.inline(F.array(
            F.struct(F.lit("insurer").alias("Mapping"), F.col("Feed"), F.col("InsurerKey").alias("Key"),
                     F.col("InsurerKey").alias("MatchKey")),
            F.struct(F.lit("product").alias("Mapping"), F.col("Feed"), F.col("ProductKey").alias("Key"),
                     F.col("ProductKey").alias("MatchKey"))))))
    asia = inputs.filtered("Specialty").filter(F.col("__stream") == "asia")
    records.append(asia.select(F.lit("transtype").alias("Mapping"), F.lit("Specialty").alias("Feed"),
                               F.col("revenue_type").alias("Key"), norm_key("revenue_type").alias("MatchKey")))
    wanted = union_same(records).filter(F.col("Key").isNotNull()).distinct()

    feeds = F.explode(F.array(*[F.lit(f) for f in FEED_NAMES]))
    known = union_same([
        maps.insurer.select(F.lit("insurer").alias("Mapping"), feeds.alias("Feed"), F.col("InsurerKey").alias("MatchKey")),
        maps.product.select(F.lit("product").alias("Mapping"), F.col("Feed"), F.col("KeyNorm").alias("MatchKey")),
        union_same([maps.raw_product_keys(f).select(F.lit("product").alias("Mapping"), F.lit(f).alias("Feed"),
                                                F.col("KeyNorm").alias("MatchKey")) for f in FEED_NAMES]),
        maps.transaction_type.select(F.lit("transtype").alias("Mapping"), F.lit("Specialty").alias("Feed"),
                                     norm_key("TransType").alias("MatchKey")),
    ]).filter(F.col("MatchKey").isNotNull())
    small = maps.small["insurer"] and maps.small["product"] and maps.small["transaction_type"]
    backlog = wanted.join(bounded(known.distinct(), known_small=small), ["Mapping", "Feed", "MatchKey"], "left_anti")
    return backlog.select("Mapping", "Feed", "Key")



def product_lookup_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product groups for unmapped product keys: the feed's own sheet with the cleaned key, then the other feeds'."""
    inputs = BillingInputs(spark, source_dir)
    rows = (union_same([_feed_keys(inputs, f) for f in FEED_NAMES]).groupBy("Feed", F.col("ProductKey").alias("Key"))
            .agg(F.count(F.lit(1)).alias("BillingRows")))
    keys = (mapping_backlog_rows(inputs).filter("Mapping = 'product'").select("Feed", "Key")
            .join(rows, ["Feed", "Key"], "left").withColumn("CleanKey", clean_text("Key")))
    groups = ["SubProductClass", "Globs", "GlobsSplitPc"]
    sheets = inputs.maps.product.select(F.col("Feed").alias("MatchedFeed"), F.col("KeyNorm").alias("__sheet_key"), *groups).distinct()
    found = mapping_join(keys, sheets, F.col("CleanKey"), "__sheet_key", inputs.maps.small["product"])
    order = F.array_position(F.array(*[F.lit(f) for f in FEED_NAMES]), F.col("MatchedFeed"))
    turn = F.when(F.col("MatchedFeed") == F.col("Feed"), 0).otherwise(order)
    # a key meets a few mapping rows only, so its window is small
    first = F.min("__turn").over(Window.partitionBy("Feed", "Key"))
    return (found.withColumn("__turn", turn).withColumn("__first", first)
            .filter(F.col("__turn").eqNullSafe(F.col("__first")))
            .select("Feed", "Key", "CleanKey", "MatchedFeed", *groups, F.coalesce("BillingRows", F.lit(0)).alias("BillingRows")))


def unmapped_transtype_samples(inputs: BillingInputs) -> DataFrame:
    """One sample Asia specialty row per revenue type that no transaction-type row covers.

    The sample is the row that sorts first over all its columns (nulls last), chosen by a
    grouped minimum, so a frequent type never gathers its rows in one task.
    """
    asia = inputs.filtered("Specialty").filter(F.col("__stream") == "asia").drop("__stream")
    known = (inputs.maps.transaction_type.select(norm_key("TransType").alias("__k")).filter(F.col("__k").isNotNull())
             .distinct())
    rows = asia.filter(F.col("revenue_type").isNotNull()).join(
        bounded(known, known_small=inputs.maps.small["transaction_type"]),
        norm_key("revenue_type") == F.col("__k"), "left_anti")
    order = [e for c in rows.columns if c != "revenue_type" for e in (F.col(c).isNull(), F.col(c))]
    return first_per_key(rows, ["revenue_type"], order)


def mapping_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insurer, product and Asia transaction-type keys that no mapping covers."""
    return mapping_backlog_rows(BillingInputs(spark, source_dir))


def backlog_sheet_rows(backlog: DataFrame, sheets: DataFrame) -> DataFrame:
    """Backlog keys as new ``map_sheets`` rows with empty attributes, numbered after each
    sheet's last row so that an append keeps row numbers unique.

    Insurer keys go to the insurer sheet, product keys to their feed's product sheet and
    transaction types to the transaction-type sheet. Keys that differ only by case or
    surrounding spaces give one row; rows are as wide as the sheet's header.
    """
    from tessera.operators.numbering import record_id
    from tessera.plans import mappings as m

    kind = F.col("Mapping")
    keys = (backlog
            .select(F.when(kind == "insurer", F.lit(m.INSURER_FILE[0])).when(kind == "product", F.lit(m.PRODUCT_FILE))
                    .otherwise(F.lit(m.TRANSACTION_TYPE_FILE[0])).alias("file_name"),
                    F.when(kind == "insurer", F.lit(m.INSURER_FILE[1])).when(kind == "product", F.col("Feed"))
                    .otherwise(F.lit(m.TRANSACTION_TYPE_FILE[1])).alias("sheet"), "Key")
            .groupBy("file_name", "sheet", norm_key("Key")).agg(F.min("Key").alias("Key"))
            .select("file_name", "sheet", "Key", F.concat_ws("/", "file_name", "sheet").alias("__sheet")))
    ends = sheets.groupBy("file_name", "sheet").agg(
        F.max("row_no").alias("__last"), F.max(F.when(F.col("row_no") == 1, F.size("cells"))).alias("__width"))
    numbered = record_id(keys, "__rn", "__sheet", [F.col("Key")]).join(ends, ["file_name", "sheet"], "left")
    blanks = F.array_repeat(F.lit(None).cast("string"), F.greatest(F.coalesce("__width", F.lit(1)) - 1, F.lit(0)))
    return numbered.select("file_name", "sheet", (F.coalesce("__last", F.lit(0)) + F.col("__rn")).cast("bigint").alias("row_no"),
                           F.concat(F.array("Key"), blanks).alias("cells"))


def mapping_backlog_sheet_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mapping backlog as new sheet rows, ready to append to the mapping workbooks."""
    inputs = BillingInputs(spark, source_dir)
    return backlog_sheet_rows(mapping_backlog_rows(inputs), inputs.maps.sheets)


def run_mapping_backlog(spark: SparkSession, source_dir: str, backlog_target: str, sheets_target: str) -> int:
    """Write the backlog (and one sample row per unmapped Asia transaction type) first,
    then append its keys once to the mapping sheet rows.

    The sheet rows are read from ``sheets_target`` (a copy of map_sheets that this job
    owns) and never overwritten; a rerun finds every key mapped and appends nothing.
    """
    from tessera.session import checkpoint_root

    checkpoint_root(spark)
    sheets = spark.read.parquet(sheets_target)
    inputs = BillingInputs(spark, source_dir)
    inputs.maps = Mappings(sheets)
    backlog = mapping_backlog_rows(inputs).checkpoint(eager=True)
    overwrite_table(backlog, backlog_target)
    overwrite_table(unmapped_transtype_samples(inputs), f"{backlog_target}_transtype_samples")
    new_rows = backlog_sheet_rows(backlog, sheets).checkpoint(eager=True)
    n = new_rows.count()
    if n:
        new_rows.write.mode("append").parquet(sheets_target)
    return n
