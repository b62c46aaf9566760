"""The five billing feeds conformed to one 28-column billing schema.

Each feed is described as data — which rows it keeps, how it forms its lookup keys, how it
converts to USD and how each output column is derived — and one routine,
:func:`conform_feed`, runs every feed. Lookups are left joins on normalised keys, so rows
without a mapping are kept with null attributes and a duplicated mapping key gives one
output row per mapping row.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import (
    classify, col, compose_key, decode_values, default_term_dates, norm_key, parse_date,
)
from tessera.operators.lookups import converted_amounts, lookup, lookup_multiplier, override_lookup
from tessera.plans.mappings import Mappings
from tessera.sources.tables import TableSource, overwrite_table

log = logging.getLogger(__name__)

# The conformed billing row: 22 strings, 4 dates and 2 doubles, in output order.
BILLING_SCHEMA: list[tuple[str, str]] = [
    ("AccountHandler", "string"), ("BrokerageUsd", "double"), ("BusinessType", "string"),
    ("ClientId", "string"), ("ClientName", "string"), ("DataSource", "string"),
    ("Department", "string"), ("DunsNumber", "string"), ("ExpiryDate", "date"),
    ("FinalDate", "date"), ("Globs", "string"), ("GlobsSplitPc", "string"),
    ("InceptionDate", "date"), ("InsurerCountry", "string"), ("InsurerMapping", "string"),
    ("InsurerName", "string"), ("InvoiceDate", "date"), ("InvoicePolicyNumber", "string"),
    ("Lloyds", "string"), ("PartyId", "string"), ("PolicyDescription", "string"),
    ("PremiumUsd", "double"), ("ReinsuranceDescription", "string"), ("RevenueCountry", "string"),
    ("SubProductClass", "string"), ("SystemId", "string"), ("SystemProductId", "string"),
    ("TransactionType", "string"),
]
BILLING_COLUMNS = [n for n, _ in BILLING_SCHEMA]

# Columns filled by the product and insurer lookups.
PRODUCT_ATTRS = ["SubProductClass", "Globs", "GlobsSplitPc"]
INSURER_ATTRS = ["InsurerMapping", "Lloyds"]

# Defaults of the specialty stream rules.
ASIA_EXCLUDED_ENTITIES = ["Specialty Re Brokers Indonesia", "Specialty Brokers Taiwan Ltd"]
# London files: file 12046 drops these underwriter countries ...
LONDON_12046_EXCLUDED = ["China", "Hong Kong", "India", "Japan", "Malaysia", "New Zealand",
                         "Philippines", "Republic of Korea", "Singapore", "Taiwan", "Thailand"]
# ... and file 12047 keeps only these.
LONDON_12047_ALLOWED = ["Bahrain", "Cyprus", "Georgia", "Jordan", "Kazakhstan", "Kuwait", "Oman",
                        "Qatar", "Turkey", "United Arab Emirates"]

# File-name tokens of the multi-country report, in priority order: token, country, currency.
COUNTRY_TOKENS = [
    ("CHINA", "China", "CNY"), ("HONGKONG", "Hong Kong", "HKD"), ("INDONESIA", "Indonesia", "IDR"),
    ("TAIWAN", "Taiwan", "TWD"), ("KOREA", "Korea", "KRW"), ("PHILIPPINES", "Philippines", "PHP"),
    ("AUSTRALIA", "Australia", "AUD"), ("NEW ZEALAND", "New Zealand", "NZD"),
]
REINSURANCE_PREFIX = "Reinsurance:Refer to Policy Description"


@dataclass
class FeedSpec:
    """How one billing feed becomes conformed rows.

    ``keep`` filters and derives columns from the raw rows; ``prepare`` applies lookups that
    precede the product and insurer mappings (and may multiply rows); ``extra`` runs after
    them; ``outputs`` derives the billing columns.
    """

    name: str
    table: str
    product_key: Column
    insurer_key: Column
    outputs: dict[str, Column]
    keep: Callable[[DataFrame], DataFrame] = lambda df: df
    prepare: Callable[[DataFrame, Mappings], DataFrame] | None = None
    rate_key: Column | None = None
    amounts: dict[str, str] = field(default_factory=dict)
    null_amount_as_zero: bool = True
    extra: Callable[[DataFrame, Mappings], DataFrame] | None = None


def filter_if_present(df: DataFrame, column: str, predicate: Callable[[Column], Column]) -> DataFrame:
    """Filter on ``column`` only when the input has it; warn and skip otherwise."""
    if column not in df.columns:
        log.warning("column %r is absent; its filter is skipped", column)
        return df
    return df.filter(predicate(col(column)))


# --- India --------------------------------------------------------------------------------

def india_keep(df: DataFrame) -> DataFrame:
    """Drop the employee-benefits department 'EB' (exact); a null department is dropped too."""
    return filter_if_present(df, "department", lambda c: c != F.lit("EB"))


def india_spec() -> FeedSpec:
    return FeedSpec(
        name="India", table="india_billing",
        keep=india_keep,
        product_key=norm_key("policy_type"),
        insurer_key=norm_key("insurer"),
        rate_key=F.concat(F.lit("INR-"), F.year("entry_date").cast("string")),
        amounts={"PremiumUsd": "brok_prem", "BrokerageUsd": "brokerage"},
        outputs={
            "AccountHandler": F.col("rm_name"),
            "BusinessType": F.lit("Null"),
            "ClientId": F.concat(F.lit("IN-"), F.col("cust_code")),
            "ClientName": F.col("cust_name"),
            "Department": F.col("department"),
            "DunsNumber": F.lit("UNKNOWN_IN"),
            "ExpiryDate": F.col("expiry_date"),
            "FinalDate": F.col("entry_date"),
            "InceptionDate": F.col("start_date"),
            "InsurerCountry": F.lit("India"),
            "InsurerName": norm_key("insurer"),
            "InvoiceDate": F.col("entry_date"),
            "InvoicePolicyNumber": F.col("policy_no"),
            "PartyId": F.concat(F.lit("IN-"), F.col("cust_code")),
            "PolicyDescription": F.lit("NuLL"),
            "ReinsuranceDescription": F.lit("Null"),
            "RevenueCountry": F.lit("India"),
            "SystemId": F.concat(F.lit("IN-"), F.col("cust_code")),
            "SystemProductId": norm_key("policy_type"),
            "TransactionType": F.col("biz_type"),
        },
    )


# --- Vietnam ------------------------------------------------------------------------------

def vietnam_keep(df: DataFrame) -> DataFrame:
    """Keep the corporate business line 'CRB' only (exact text)."""
    return df.filter(F.col("business_line") == F.lit("CRB"))


def vietnam_country(df: DataFrame, maps: Mappings) -> DataFrame:
    """Insurer country through the insurer-id sheet."""
    return lookup(df, maps.insurer_country, norm_key("insurer_id"), "IdKey", ["InsurerCountry"],
                  prefix="__vn_", small=maps.small["insurer_country"])


def _vn_reins() -> Column:
    return F.when(F.col("client_type") == F.lit("Reinsurance"), F.lit("Reinsurance")).otherwise(F.lit("null"))

def vietnam_spec() -> FeedSpec:
    return FeedSpec(
        name="Vietnam", table="vietnam_billing",
        keep=vietnam_keep,
        product_key=norm_key("policy_type_name"),
        insurer_key=norm_key("insurer_name"),
        extra=vietnam_country,
        outputs={
            "AccountHandler": F.col("manager_id"),
            "BrokerageUsd": F.coalesce(F.col("total_brokerage_usd"), F.lit(0.0)),
            "BusinessType": F.lit("UNKNOWN_VN"),
            "ClientId": F.concat(F.lit("VN-"), F.col("client_id")),
            "ClientName": F.col("client_name"),
            "Department": F.col("policy_type"),
            "DunsNumber": F.lit("UNKNOWN_VN"),
            "ExpiryDate": F.col("expiry_date"),
            "FinalDate": F.col("inception_date"),
            "InceptionDate": F.col("inception_date"),
            "InsurerCountry": F.col("__vn_InsurerCountry"),
            "InsurerName": norm_key("insurer_name"),
            "InvoiceDate": F.col("issue_date"),
            "InvoicePolicyNumber": F.col("policy_number"),
            "PartyId": F.concat(F.lit("VN-"), F.col("client_id")),
            "PolicyDescription": _vn_reins(),
            "PremiumUsd": F.coalesce(F.col("premium_usd"), F.lit(0.0)),
            "ReinsuranceDescription": _vn_reins(),
            "RevenueCountry": F.lit("Vietnam"),
            "SystemId": F.concat(F.lit("VN-"), F.col("client_id")),
            "SystemProductId": norm_key("policy_type_name"),
            "TransactionType": F.col("new_renew"),
        },
    )


# --- Japan --------------------------------------------------------------------------------

JAPAN_DATE_FORMATS = ("yyyyMMdd", "yyyy-MM-dd")


def japan_dates(df: DataFrame, maps: Mappings) -> DataFrame:
    """Parse the text dates; junk and impossible dates become null."""
    return df.withColumns({
        "__jp_invoice": parse_date("revenue_date", JAPAN_DATE_FORMATS),
        "__jp_start": parse_date("policy_start", JAPAN_DATE_FORMATS),
        "__jp_end": parse_date("policy_end", JAPAN_DATE_FORMATS),
    })


def japan_spec() -> FeedSpec:
    return FeedSpec(
        name="Japan", table="japan_billing",
        product_key=norm_key("insurance_class"),
        insurer_key=norm_key("insurer_name"),
        extra=japan_dates,
        rate_key=F.concat(F.lit("JPY-"), F.year("__jp_start").cast("string")),
        amounts={"PremiumUsd": "premium_jpy", "BrokerageUsd": "commission_jpy"},
        null_amount_as_zero=False,
        outputs={
            "AccountHandler": F.col("ae_name"),
            "BusinessType": F.lit("UNKNOWN"),
            "ClientId": F.col("client_name"),
            "ClientName": F.col("client_name"),
            "Department": F.lit("null"),
            "DunsNumber": F.lit("UNKNOWN-JP"),
            "ExpiryDate": F.col("__jp_end"),
            "FinalDate": F.col("__jp_start"),
            "InceptionDate": F.col("__jp_start"),
            "InsurerCountry": F.lit("JAPAN"),
            "InsurerName": F.col("insurer_name"),
            "InvoiceDate": F.col("__jp_invoice"),
            "InvoicePolicyNumber": F.col("policy_no"),
            "PartyId": F.lit("UNKNOWN-JP"),
            "PolicyDescription": F.lit("null"),
            "ReinsuranceDescription": F.lit("null"),
            "RevenueCountry": F.lit("Japan"),
            "SystemId": F.col("client_name"),
            "SystemProductId": F.col("insurance_class"),
            "TransactionType": decode_values("recurring", {"R": "RENEWAL", "N": "NEW"}, keep_unmatched=True),
        },
    )


# --- Specialty (Asia + London) ------------------------------------------------------------

def _is_london(source: Column) -> Column:
    return source.contains("12046") | source.contains("12047")


def specialty_asia(df: DataFrame, excluded_entities: Sequence[str] = tuple(ASIA_EXCLUDED_ENTITIES)) -> DataFrame:
    """Asia stream: files that are not London files, minus the excluded legal entities.

    A null legal entity is dropped, like any row the exclusion cannot vouch for.
    """
    return df.filter(~_is_london(F.col("source_name"))
                     & ~F.col("legal_entity").isin(*excluded_entities))


def specialty_london(df: DataFrame, excluded_12046: Sequence[str] = tuple(LONDON_12046_EXCLUDED),
                     allowed_12047: Sequence[str] = tuple(LONDON_12047_ALLOWED)) -> DataFrame:
    """London stream: file 12046 without list A countries, file 12047 with list B countries.

    Matching is exact; a null underwriter country is dropped from either file.
    """
    src, country = F.col("source_name"), F.col("uw_country")
    in_46, in_47 = src.contains("12046"), src.contains("12047")
    drop_46 = in_46 & country.isin(*excluded_12046)
    drop_47 = in_47 & ~country.isin(*allowed_12047)
    keep = _is_london(src) & country.isNotNull() & ~F.coalesce(drop_46, F.lit(False)) \
        & ~F.coalesce(drop_47, F.lit(False))
    return df.filter(keep)


def specialty_keep(df: DataFrame) -> DataFrame:
    """Union of the two streams, tagged so that each forms its own product key."""
    asia = specialty_asia(df).withColumn("__stream", F.lit("asia"))
    london = specialty_london(df).withColumn("__stream", F.lit("london"))
    return asia.unionByName(london)


def specialty_transtype(df: DataFrame, maps: Mappings) -> DataFrame:
    """Each transaction-type row with the same revenue type repeats the row (no new column)."""
    ref = maps.transaction_type.select(norm_key("TransType").alias("TransKey"))
    return lookup_multiplier(df, ref, norm_key("revenue_type"), "TransKey", small=maps.small["transaction_type"])


def _asia_country() -> Column:
    """First match: Singapore retail teams, then Hong Kong and Philippine entities."""
    unit_team = compose_key(["business_unit", "team"], "+")
    return classify([
        (unit_team.isin("Retail+Commercial", "Retail+Construction")
         | unit_team.contains("Retail+Client Service Team"), "Singapore"),
        (F.col("legal_entity").contains("Hong Kong"), "Hong Kong"),
        (F.col("legal_entity").contains("Philippines"), "Philippines"),
    ], "Regional Specialism")

def specialty_spec() -> FeedSpec:
    return FeedSpec(
        name="Specialty", table="specialty_billing",
        keep=specialty_keep,
        product_key=F.when(F.col("__stream") == "asia",
                           norm_key(compose_key(["business_unit", "team", "class_of_business"], "+")))
                     .otherwise(norm_key("class_of_business")),
        insurer_key=norm_key("uw"),
        extra=specialty_transtype,
        outputs={
            "AccountHandler": F.col("account_handler"),
            "BrokerageUsd": F.col("gross_bkge_usd_plan"),
            "BusinessType": F.col("business_type"),
            "ClientId": F.coalesce(F.col("party_id"), F.col("insured_id")),
            "ClientName": F.col("insured"),
            "Department": F.col("team"),
            "DunsNumber": F.col("duns_number"),
            "ExpiryDate": F.to_date("expiry_date"),
            "FinalDate": F.when(F.col("trans_ref") == F.lit("INVOICE DATE"), F.to_date("created_date"))
                           .otherwise(F.to_date("inception_date")),
            "InceptionDate": F.to_date("inception_date"),
            "InsurerCountry": F.col("uw_country"),
            "InsurerName": F.col("uw"),
            "InvoiceDate": F.to_date("created_date"),
            "InvoicePolicyNumber": F.col("policy_ref"),
            "PartyId": F.col("party_id"),
            "PolicyDescription": F.when(F.col("business_type") == F.lit("Reinsurance"), F.lit("Reinsurance"))
                                   .otherwise(F.lit("null")),
            "PremiumUsd": F.col("gross_prem_non_tty_usd_plan"),
            "ReinsuranceDescription": F.lit("null"),
            "RevenueCountry": F.when(F.col("__stream") == "london", F.lit("London Placements"))
                               .otherwise(_asia_country()),
            "SystemId": F.col("insured_id"),
            "SystemProductId": F.col("class_of_business"),
            "TransactionType": F.col("revenue_type"),
        },
    )


# --- Multi-country premium report ---------------------------------------------------------

def multi_country_filter(df: DataFrame) -> DataFrame:
    """Drop Australian accident lines and Employee Benefits; null lines are kept."""
    src, line = F.upper(F.col("source_name")), F.col("line_of_business")
    aus_accident = src.contains("AUSTRALIA") & F.upper(line).contains("ACCIDENT")
    benefits = line == F.lit("Employee Benefits")
    return df.filter(~F.coalesce(aus_accident, F.lit(False)) & ~F.coalesce(benefits, F.lit(False)))


def multi_country_derived(df: DataFrame) -> DataFrame:
    """Filter, default term dates and take country and currency from the file name."""
    kept = multi_country_filter(df)
    src = F.upper(F.col("source_name"))
    country = classify([(src.contains(tok), c) for tok, c, _ in COUNTRY_TOKENS], None)
    currency = classify([(src.contains(tok), ccy) for tok, _, ccy in COUNTRY_TOKENS], None)
    start, end = default_term_dates("invoice_date", "effective_date", "expiry_date")
    return kept.withColumns({
        "effective_date": start,
        "expiry_date": end,
        "RevenueCountry": country.cast("string"),
        "Currency": currency.cast("string"),
    })


def multi_country_prepared_rows(df: DataFrame, branch: DataFrame, branch_small: bool | None = None) -> DataFrame:
    """Derived rows with the Hong Kong insurer-branch override applied (scoped inside the join
    condition, so duplicate branches multiply Hong Kong rows only)."""
    return override_lookup(multi_country_derived(df), branch, "ins_branch", "Branch", "InsurerCountry",
                           "insurer_country", scope=F.col("RevenueCountry") == F.lit("Hong Kong"),
                           small=branch_small)


def _mc_system() -> Column:
    return compose_key(["company", "branch", "client_number"])


def _mc_product() -> Column:
    return F.coalesce(norm_key("risk_description"), F.lit("Unknown"))


def multi_country_branch_override(df: DataFrame, maps: Mappings) -> DataFrame:
    """The Hong Kong insurer-branch override on derived report rows."""
    return override_lookup(df, maps.branch, "ins_branch", "Branch", "InsurerCountry", "insurer_country",
                           scope=F.col("RevenueCountry") == F.lit("Hong Kong"), small=maps.small["branch"])


def multi_country_spec() -> FeedSpec:
    return FeedSpec(
        name="Multi-country", table="premium_report",
        keep=multi_country_derived,
        prepare=multi_country_branch_override,
        product_key=norm_key("risk_description"),
        insurer_key=norm_key("insurer_name"),
        rate_key=F.concat(F.col("Currency"), F.lit("-"), F.year("invoice_date").cast("string")),
        amounts={"PremiumUsd": "premium", "BrokerageUsd": "brokerage"},
        outputs={
            "AccountHandler": F.col("account_handler"),
            "BusinessType": F.lit("Unknown"),
            "ClientId": F.coalesce(F.col("party_id"), _mc_system()),
            "ClientName": F.col("client_name"),
            "Department": F.col("policy_dept"),
            "DunsNumber": F.col("duns_number"),
            "ExpiryDate": F.col("expiry_date"),
            "FinalDate": F.col("invoice_date"),
            "InceptionDate": F.col("effective_date"),
            "InsurerCountry": F.col("insurer_country"),
            "InsurerName": norm_key("insurer_name"),
            "InvoiceDate": F.col("invoice_date"),
            "InvoicePolicyNumber": F.col("invoice_no"),
            "PartyId": F.col("party_id"),
            "PolicyDescription": F.col("policy_description"),
            "ReinsuranceDescription": F.when(_mc_product().contains("REINSURANCE"),
                                             F.concat(F.lit(REINSURANCE_PREFIX),
                                                      F.coalesce(F.col("policy_description"), F.lit(""))))
                                        .otherwise(F.lit("null")),
            "RevenueCountry": F.col("RevenueCountry"),
            "SystemId": _mc_system(),
            "SystemProductId": _mc_product(),
            "TransactionType": F.col("transaction_type"),
        },
    )


FEEDS: dict[str, Callable[[], FeedSpec]] = {
    "India": india_spec, "Vietnam": vietnam_spec, "Japan": japan_spec,
    "Specialty": specialty_spec, "Multi-country": multi_country_spec,
}
FEED_NAMES = list(FEEDS)
FEED_TABLES = {"India": "india_billing", "Vietnam": "vietnam_billing", "Japan": "japan_billing",
               "Specialty": "specialty_billing", "Multi-country": "premium_report"}


# The mapping lookups of a feed, by name.
LOOKUPS = ("product", "insurer", "rates")


def kept_rows(spec: FeedSpec, raw: DataFrame, maps: Mappings) -> DataFrame:
    """Rows of the raw feed that reach its product and insurer lookups."""
    kept = spec.keep(raw)
    return spec.prepare(kept, maps) if spec.prepare is not None else kept


def filtered_rows(spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """Rows the feed's filters keep, before any mapping lookup can multiply them."""
    return spec.keep(raw)


def conform_feed(spec: FeedSpec, raw: DataFrame, maps: Mappings,
                 kept_observation: Observation | None = None,
                 lookups: Collection[str] = LOOKUPS) -> DataFrame:
    """Run one feed: keep rows, look up product, insurer (and rate), conform to the billing schema.

    Lookups not named in ``lookups`` are skipped: their attributes are null, they repeat no
    row, and without rates USD amounts are 0 where the feed converts.
    """
    kept = kept_rows(spec, raw, maps)
    if kept_observation is not None:
        kept = kept.observe(kept_observation, F.count(F.lit(1)).alias("rows"))
    small = maps.small
    df = kept
    if "product" in lookups:
        df = lookup(df, maps.product_for(spec.name), spec.product_key, "KeyNorm", PRODUCT_ATTRS, small=small["product"])
    else:
        df = df.withColumns({c: F.lit(None).cast("string") for c in PRODUCT_ATTRS})
    if "insurer" in lookups:
        df = lookup(df, maps.insurer, spec.insurer_key, "InsurerKey", INSURER_ATTRS, small=small["insurer"])
    else:
        df = df.withColumns({c: F.lit(None).cast("string") for c in INSURER_ATTRS})
    if spec.extra is not None:
        df = spec.extra(df, maps)
    exprs = dict(spec.outputs)
    if spec.rate_key is not None:
        if "rates" in lookups:
            df = lookup(df, maps.rates, spec.rate_key, "CCYYEAR", ["Rate"], prefix="__fx_", small=small["rates"])
            rate = F.col("__fx_Rate")
        else:
            rate = F.lit(None).cast("double")
        exprs.update(converted_amounts(spec.amounts, rate, spec.null_amount_as_zero))
    exprs["DataSource"] = F.lit(spec.name)
    for c in PRODUCT_ATTRS + INSURER_ATTRS:
        exprs.setdefault(c, F.col(c))
    return df.select(*[exprs[n].cast(t).alias(n) for n, t in BILLING_SCHEMA])


def feed_silver(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    source = TableSource(spark, source_dir)
    spec = FEEDS[feed]()
    return conform_feed(spec, source[spec.table], Mappings.from_source(source))


def india_billing_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """India feed conformed to the billing schema in USD (INR rate of the entry year)."""
    return feed_silver(spark, source_dir, "India")


def vietnam_billing_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vietnam feed conformed to the billing schema; amounts already in USD."""
    return feed_silver(spark, source_dir, "Vietnam")


def japan_billing_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Japan feed: parsed text dates, yen converted at the inception year's rate."""
    return feed_silver(spark, source_dir, "Japan")


def specialty_billing_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Asia and London specialty streams conformed to the billing schema."""
    return feed_silver(spark, source_dir, "Specialty")


def multi_country_billing_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Multi-country premium report conformed to the billing schema in USD."""
    return feed_silver(spark, source_dir, "Multi-country")


def specialty_asia_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Asia specialty stream with the configured legal entities excluded."""
    return specialty_asia(TableSource(spark, source_dir)["specialty_billing"])


def specialty_london_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The London specialty stream filtered by source file and underwriter country."""
    return specialty_london(TableSource(spark, source_dir)["specialty_billing"])


def multi_country_prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filtered multi-country report with default term dates, country, currency and the
    Hong Kong branch override applied."""
    source = TableSource(spark, source_dir)
    maps = Mappings.from_source(source)
    return multi_country_prepared_rows(source["premium_report"], maps.branch, maps.small["branch"])


def run_feed(spark: SparkSession, source_dir: str, feed: str, target: str) -> dict[str, int]:
    """Write one feed's silver table (replacing data and schema) and report row counts.

    Counts come from observed metrics of the single write job, so reporting costs no extra
    pass. Rerunning after a stop rewrites the same table.
    """
    source = TableSource(spark, source_dir)
    spec = FEEDS[feed]()
    maps = Mappings.from_source(source)
    read_obs, kept_obs, written_obs = Observation("read"), Observation("kept"), Observation("written")
    raw = source[spec.table].observe(read_obs, F.count(F.lit(1)).alias("rows"))
    out = conform_feed(spec, raw, maps, kept_obs).observe(written_obs, F.count(F.lit(1)).alias("rows"))
    overwrite_table(out, target)
    report = {"read": read_obs.get["rows"], "kept": kept_obs.get["rows"], "written": written_obs.get["rows"]}
    log.info("feed %s: %s", feed, report)
    return report
