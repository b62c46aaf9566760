"""Data-quality checks of the billing feeds and their mappings.

These jobs explain the numbers in consolidated billing: which mapping keys repeat (and so
multiply rows), which currency-years lack a rate (and so turn USD amounts into 0), how
much of each feed the lookups cover, how many raw rows are exact re-deliveries, how a
missing value is spelled, and how many rows each feed reads, keeps and writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.columns import col, elapsed_days, norm_key, parse_date
from tessera.operators.lookups import bounded
from tessera.operators.shape import union_same
from tessera.plans.billing import BillingInputs, _feed_keys
from tessera.plans.feeds import FEED_NAMES, JAPAN_DATE_FORMATS, conform_feed
from tessera.plans.mappings import Mappings
from tessera.sources.tables import TableSource

FEED_TABLES = ["india_billing", "vietnam_billing", "japan_billing", "specialty_billing", "premium_report"]
CONVERTING_FEEDS = ["India", "Japan", "Multi-country"]



def key_repeats(mapping: DataFrame, name, key, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Keys held by two or more mapping rows, with the number of distinct attribute tuples."""
    key_col = col(key) if isinstance(key, str) else key
    others = [c for c in mapping.columns if c not in exclude and (not isinstance(key, str) or c != key)]
    name_col = name if not isinstance(name, str) else F.lit(name)
    return (mapping.select(name_col.alias("Mapping"), key_col.alias("Key"), F.struct(*[col(c) for c in others]).alias("__a"))
                   .filter(F.col("Key").isNotNull())
                   .groupBy("Mapping", "Key")
                   .agg(F.count(F.lit(1)).alias("Rows"), F.count_distinct("__a").alias("AttributeSets"))
                   .filter(F.col("Rows") > 1))


def mapping_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mapping keys on more than one mapping row, which multiply billing rows in lookups."""
    maps = Mappings.from_source(TableSource(spark, source_dir))
    return union_same([
        key_repeats(maps.insurer, "insurer", "InsurerKey"),
        key_repeats(maps.product, F.concat(F.lit("product:"), F.col("Feed")), "KeyNorm", exclude=("Feed",)),
        key_repeats(maps.insurer_country, "insurer_country", "IdKey"),
        key_repeats(maps.branch, "branch", "Branch"),
        key_repeats(maps.transaction_type, "transaction_type", norm_key("TransType")),
        key_repeats(maps.client_baseline, "client_baseline", "ClientKey"),
    ])


def _good_rate_keys(maps: Mappings) -> DataFrame:
    return (maps.rates.filter(F.col("Rate").isNotNull() & F.col("CCYYEAR").isNotNull())
                .select(F.col("CCYYEAR").alias("RateKey")).distinct().withColumn("__rate_hit", F.lit(True)))


def missing_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency-years that converting feeds need but the rate table lacks (null key included).

    Rows are counted per (feed, key) before the check, so the join sees one row per key.
    """
    inputs = BillingInputs(spark, source_dir)
    needed = union_same([_feed_keys(inputs, f) for f in CONVERTING_FEEDS]) \
        .groupBy("Feed", "RateKey").agg(F.count(F.lit(1)).alias("Rows"))
    joined = needed.join(bounded(_good_rate_keys(inputs.maps), known_small=inputs.maps.small["rates"]), "RateKey", "left")
    return joined.filter(F.col("__rate_hit").isNull()).select("Feed", F.col("RateKey").alias("CCYYEAR"), "Rows")


def missing_fx_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Local-currency premium and brokerage that convert to 0 USD because the rate is missing.

    Per converting feed and currency-year without a usable rate: rows, and the sums of the
    local premium and brokerage they carry (nulls ignored), before lookups multiply rows.
    """
    inputs = BillingInputs(spark, source_dir)
    parts = []
    for feed in CONVERTING_FEEDS:
        spec = inputs.spec(feed)
        kept = inputs.filtered(feed)
        if feed == "Japan":
            from tessera.plans.feeds import japan_dates
            kept = japan_dates(kept, inputs.maps)
        premium, brokerage = spec.amounts["PremiumUsd"], spec.amounts["BrokerageUsd"]
        parts.append(kept.select(F.lit(feed).alias("Feed"), spec.rate_key.alias("RateKey"),
                                 F.col(premium).cast("double").alias("__p"), F.col(brokerage).cast("double").alias("__b")))
    rows = union_same(parts).groupBy("Feed", "RateKey").agg(
        F.count(F.lit(1)).alias("Rows"), F.sum("__p").alias("LocalPremium"), F.sum("__b").alias("LocalBrokerage"))
    joined = rows.join(bounded(_good_rate_keys(inputs.maps), known_small=inputs.maps.small["rates"]), "RateKey", "left")
    return joined.filter(F.col("__rate_hit").isNull()).select(
        "Feed", F.col("RateKey").alias("CCYYEAR"), "Rows", "LocalPremium", "LocalBrokerage")


def feed_mapping_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed, kept rows whose insurer, product and rate keys find at least one mapping row."""
    inputs = BillingInputs(spark, source_dir)
    maps = inputs.maps
    ins = maps.insurer.select(F.col("InsurerKey").alias("InsurerKey")).filter(F.col("InsurerKey").isNotNull()) \
        .distinct().withColumn("__ins_hit", F.lit(True))
    rates = _good_rate_keys(maps)
    parts = []
    for feed in FEED_NAMES:
        keys = _feed_keys(inputs, feed)
        prod = maps.product_for(feed).select(F.col("KeyNorm").alias("ProductKey")) \
            .filter(F.col("ProductKey").isNotNull()).distinct().withColumn("__prod_hit", F.lit(True))
        small = maps.small
        j = keys.join(bounded(ins, known_small=small["insurer"]), "InsurerKey", "left").join(
            bounded(prod, known_small=small["product"]), "ProductKey", "left")
        converts = inputs.spec(feed).rate_key is not None
        if converts:
            j = j.join(bounded(rates, known_small=small["rates"]), "RateKey", "left")
            rate_matched = F.count_if(F.col("__rate_hit").isNotNull())
        else:
            rate_matched = F.lit(None).cast("bigint")
        parts.append(j.agg(F.lit(feed).alias("Feed"), F.count(F.lit(1)).alias("Rows"),
                           F.count_if(F.col("__ins_hit").isNotNull()).alias("InsurerMatched"),
                           F.count_if(F.col("__prod_hit").isNotNull()).alias("ProductMatched"),
                           rate_matched.alias("RateMatched")))
    return union_same(parts)


def client_baseline_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many consolidated billing clients (and their rows) the client baseline knows."""
    inputs = BillingInputs(spark, source_dir)
    billing = inputs.consolidated()
    per_client = billing.groupBy("ClientId").agg(F.count(F.lit(1)).alias("__n"))
    known = (inputs.maps.client_baseline.select(F.col("ClientKey").alias("ClientId"))
             .filter(F.col("ClientId").isNotNull()).distinct().withColumn("__hit", F.lit(True)))
    known = bounded(known, known_small=inputs.maps.small["client_baseline"])
    j = per_client.join(known, "ClientId", "left")
    present = F.col("ClientId").isNotNull()
    matched = present & F.col("__hit").isNotNull()
    agg = j.agg(
        F.coalesce(F.sum(F.when(~present, F.col("__n"))), F.lit(0)).cast("bigint").alias("NullClientRows"),
        F.count_if(present).alias("Clients"), F.count_if(matched).alias("MatchedClients"),
        F.coalesce(F.sum(F.when(matched, F.col("__n"))), F.lit(0)).cast("bigint").alias("MatchedRows"))
    return agg.select("NullClientRows", "Clients", "MatchedClients",
                      (F.col("Clients") - F.col("MatchedClients")).alias("UnmatchedClients"), "MatchedRows")


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows (null equals null), extra copies and repeated groups of a table."""
    groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.lit(name).alias("TableName"),
                      F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("Rows"),
                      F.count(F.lit(1)).alias("DistinctRows"),
                      F.count_if(F.col("__n") > 1).alias("RepeatedGroups")) \
        .select("TableName", "Rows", "DistinctRows", (F.col("Rows") - F.col("DistinctRows")).alias("ExtraCopies"),
                "RepeatedGroups")


def duplicate_billing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows in each raw billing feed."""
    src = TableSource(spark, source_dir)
    return union_same([duplicate_rows(src[t], t) for t in FEED_TABLES])


def null_tokens(df: DataFrame, name: str) -> DataFrame:
    """Per string column: nulls, blank values and the word 'null' in any case (one pass)."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        v = col(c)
        aggs += [F.count_if(v.isNull()).alias(f"__n{i}"), F.count_if(F.trim(v) == "").alias(f"__e{i}"),
                 F.count_if(F.lower(F.trim(v)) == "null").alias(f"__w{i}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("ColumnName"), F.col(f"__n{i}").alias("Nulls"), F.col(f"__e{i}").alias("Empty"),
                     F.col(f"__w{i}").alias("NullWord")) for i, c in enumerate(cols)]
    return one.select(F.lit(name).alias("TableName"), F.col("__rows").alias("Rows"), F.inline(F.array(*rows))) \
        .select("TableName", "ColumnName", "Rows", "Nulls", "Empty", "NullWord")


def null_token_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each raw feed spells a missing value, per text column."""
    src = TableSource(spark, source_dir)
    return union_same([null_tokens(src[t], t) for t in FEED_TABLES])


def japan_unparsed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw Japanese date texts that the feed's date rule cannot read, per column."""
    jp = TableSource(spark, source_dir)["japan_billing"]
    cols = ["policy_start", "policy_end", "revenue_date"]
    long = jp.select(F.inline(F.array(*[F.struct(F.lit(c).alias("ColumnName"), F.col(c).alias("RawValue"))
                                         for c in cols])))
    bad = long.filter(F.col("RawValue").isNotNull() & parse_date("RawValue", JAPAN_DATE_FORMATS).isNull())
    return bad.groupBy("ColumnName", "RawValue").agg(F.count(F.lit(1)).alias("Rows"))


def feed_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, kept by filters and written per feed; written exceeds kept only where
    duplicate mapping keys multiply rows."""
    inputs = BillingInputs(spark, source_dir)
    parts = []
    for feed in FEED_NAMES:
        raw = inputs.raw(feed)
        kept = inputs.filtered(feed)
        counts = [raw.agg(F.count(F.lit(1)).alias("v")).select(F.lit("RowsRead").alias("k"), "v"),
                  kept.agg(F.count(F.lit(1)).alias("v")).select(F.lit("RowsKept").alias("k"), "v"),
                  inputs.silver(feed).agg(F.count(F.lit(1)).alias("v")).select(F.lit("RowsWritten").alias("k"), "v")]
        one = union_same(counts).groupBy().pivot("k", ["RowsRead", "RowsKept", "RowsWritten"]).agg(F.first("v"))
        parts.append(one.select(F.lit(feed).alias("Feed"), "RowsRead", "RowsKept", "RowsWritten"))
    return union_same(parts)


def legacy_inner_split(inputs: BillingInputs, feed: str = "India") -> tuple[DataFrame, DataFrame]:
    """The older conformance: rows whose product, insurer and rate keys all match keep
    their lookups; every other kept row comes out once, unmapped, with USD amounts of 0."""
    spec = inputs.spec(feed)
    maps = inputs.maps
    raw = inputs.raw(feed)
    ins = maps.insurer.select(F.col("InsurerKey").alias("__ik")).filter(F.col("__ik").isNotNull()) \
        .distinct().withColumn("__ins_hit", F.lit(True))
    prod = maps.product_for(feed).select(F.col("KeyNorm").alias("__pk")).filter(F.col("__pk").isNotNull()) \
        .distinct().withColumn("__prod_hit", F.lit(True))
    rates = (maps.rates.filter(F.col("CCYYEAR").isNotNull()).select(F.col("CCYYEAR").alias("__rk")).distinct()
             .withColumn("__rate_hit", F.lit(True)))
    flagged = (raw.withColumns({"__ik": spec.insurer_key, "__pk": spec.product_key, "__rk": spec.rate_key})
                  .join(bounded(ins, known_small=maps.small["insurer"]), "__ik", "left")
                  .join(bounded(prod, known_small=maps.small["product"]), "__pk", "left")
                  .join(bounded(rates, known_small=maps.small["rates"]), "__rk", "left"))
    ok = F.col("__ins_hit").isNotNull() & F.col("__prod_hit").isNotNull() & F.col("__rate_hit").isNotNull()
    helper = ["__ik", "__pk", "__rk", "__ins_hit", "__prod_hit", "__rate_hit"]
    matched_raw = flagged.filter(ok).drop(*helper)
    unmatched_raw = flagged.filter(~ok).drop(*helper)
    matched = conform_feed(spec, matched_raw, maps)
    unmatched = conform_feed(spec, unmatched_raw, maps, lookups=())
    return matched, unmatched


def india_billing_legacy_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """India conformance that keeps only fully mapped rows, with the rest as 'unmatched'."""
    matched, unmatched = legacy_inner_split(BillingInputs(spark, source_dir))
    return matched.withColumn("Outcome", F.lit("matched")).unionByName(
        unmatched.withColumn("Outcome", F.lit("unmatched")))


def policy_term_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy term lengths, missing dates and expiry before start in each raw billing feed."""
    source = TableSource(spark, source_dir)
    terms = {
        "India": ("india_billing", F.col("start_date"), F.col("expiry_date")),
        "Vietnam": ("vietnam_billing", F.col("inception_date"), F.col("expiry_date")),
        "Japan": ("japan_billing", parse_date("policy_start", JAPAN_DATE_FORMATS), parse_date("policy_end", JAPAN_DATE_FORMATS)),
        "Specialty": ("specialty_billing", F.to_date("inception_date"), F.to_date("expiry_date")),
        "Multi-country": ("premium_report", F.col("effective_date"), F.col("expiry_date")),
    }
    parts = []
    for feed, (table, start, end) in terms.items():
        rows = source[table].select(start.alias("start"), end.alias("end"))
        days = F.when(F.col("end") >= F.col("start"), elapsed_days("start", "end"))
        parts.append(rows.agg(
            F.lit(feed).alias("Feed"), F.count(F.lit(1)).alias("Rows"),
            F.count_if(F.col("start").isNull()).alias("MissingStart"), F.count_if(F.col("end").isNull()).alias("MissingEnd"),
            F.count_if(F.col("end") < F.col("start")).alias("EndBeforeStart"),
            F.min(days).cast("bigint").alias("MinDays"), F.median(days).alias("MedianDays"),
            F.avg(days).alias("MeanDays"), F.max(days).cast("bigint").alias("MaxDays")))
    return union_same(parts)
