"""Dimensional model over consolidated billing: client dimension, billing fact, bridge.

The client dimension gets a gapless surrogate key in ClientId order; the fact swaps the
natural client id for that key and adds ``yyyymmdd`` keys per date role; the bridge links
billed policies to their client and insurer parties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import date_key
from tessera.operators.lookups import bounded, hot_key_join
from tessera.operators.numbering import surrogate_key
from tessera.operators.shape import first_per_key
from tessera.operators.skew import heavy_values
from tessera.plans.billing import BillingInputs
from tessera.session import checkpoint_root, scratch_path
from tessera.sources.tables import TableSource, overwrite_table

KEY_REPORT = ("TableName string, KeyColumn string, Rows bigint, NullKeys bigint, UnknownKeys bigint, OrphanKeys bigint, "
              "RepeatedKeys bigint")
FACT_COPIED = ["DataSource", "InvoicePolicyNumber", "SystemProductId", "Globs", "InsurerMapping",
               "RevenueCountry", "TransactionType", "PremiumUsd", "BrokerageUsd"]
# What the client dimension, the billing fact and the policy-party bridge take from consolidated billing.
STAR_COLUMNS = ["ClientId", "ClientName", "InvoiceDate", "InceptionDate", "ExpiryDate", *FACT_COPIED]


def _nulls_last(c: str):
    """Struct fields that sort a column ascending with nulls last inside min()."""
    return [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]


def build_client_dimension(billing: DataFrame, baseline: DataFrame) -> DataFrame:
    """One row per non-null ClientId with a gapless ClientKey in ClientId order.

    The name comes from the client's earliest invoice (null dates last, then the smallest
    name); baseline attributes from the client's smallest-account baseline row. Both picks
    are ``min`` over ordered structs, which aggregate partially per task, so a client with
    a third of all rows never lands whole in one task.
    """
    rows = billing.filter(F.col("ClientId").isNotNull())
    pick = F.min(F.struct(*_nulls_last("InvoiceDate"), *_nulls_last("ClientName")))
    clients = rows.groupBy("ClientId").agg(
        pick["ClientName"].alias("ClientName"),
        F.min("InvoiceDate").alias("FirstInvoiceDate"), F.max("InvoiceDate").alias("LastInvoiceDate"),
        F.array_sort(F.collect_set("DataSource")).alias("DataSources"))
    base_pick = F.min(F.struct(*_nulls_last("Account"), *_nulls_last("Industry"), *_nulls_last("Tier"),
                               *_nulls_last("Segments")))
    base = (baseline.filter(F.col("ClientKey").isNotNull())
                    .groupBy(F.col("ClientKey").alias("ClientId")).agg(base_pick.alias("__b")))
    joined = clients.join(base, "ClientId", "left")
    keyed = surrogate_key(joined, "ClientKey", [F.col("ClientId")])
    return keyed.select("ClientKey", "ClientId", "ClientName",
                        F.col("__b.Account").alias("Account"), F.col("__b.Industry").alias("Industry"),
                        F.col("__b.Tier").alias("Tier"), F.col("__b.Segments").alias("Segments"),
                        "FirstInvoiceDate", "LastInvoiceDate", "DataSources")


def build_billing_fact(billing: DataFrame, clients: DataFrame) -> DataFrame:
    """Billing rows with client surrogate keys and yyyymmdd keys per date role.

    Both sides grow with the business and one client can hold a large share of the rows,
    so the rows of such clients are spread over several tasks. ``billing`` is read twice.
    """
    keys = clients.select(F.col("ClientId").alias("__cid"), "ClientKey")
    joined = hot_key_join(billing, keys, "ClientId", "__cid", "left", hot=heavy_values(billing, "ClientId"))
    return joined.select(
        "ClientKey", date_key("InvoiceDate").alias("InvoiceDateKey"),
        date_key("InceptionDate").alias("InceptionDateKey"), date_key("ExpiryDate").alias("ExpiryDateKey"),
        *FACT_COPIED)


def build_policy_party_bridge(billing: DataFrame) -> DataFrame:
    """Distinct (DataSource, InvoicePolicyNumber, Role, Party) for client and insurer parties."""
    rows = billing.filter(F.col("InvoicePolicyNumber").isNotNull())
    links = rows.select("DataSource", "InvoicePolicyNumber", F.inline(F.array(
        F.struct(F.lit("Client").alias("Role"), F.col("ClientId").alias("Party")),
        F.struct(F.lit("Insurer").alias("Role"), F.col("InsurerMapping").alias("Party")))))
    return links.filter(F.col("Party").isNotNull()).distinct()


def _billing(spark: SparkSession, source_dir: str) -> tuple[DataFrame, BillingInputs]:
    """Consolidated billing with the columns of the star schema, which keeps its checkpoint small."""
    inputs = BillingInputs(spark, source_dir)
    return inputs.consolidated().select(*STAR_COLUMNS), inputs


def client_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client dimension from consolidated billing and the client baseline."""
    # mappings add no client attribute, and rows they repeat change no minimum, maximum or set
    inputs = BillingInputs(spark, source_dir)
    billing = inputs.all_silver(lookups=()).withColumn("ClientId", F.trim("ClientId"))
    return build_client_dimension(billing, inputs.maps.client_baseline)


def billing_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing fact with client surrogate keys and date keys.

    Consolidated billing feeds both the dimension and the fact, so it is checkpointed
    once instead of conforming five feeds twice.
    """
    checkpoint_root(spark)
    billing, inputs = _billing(spark, source_dir)
    billing = billing.checkpoint(eager=True)
    clients = build_client_dimension(billing, inputs.maps.client_baseline)
    return build_billing_fact(billing, clients)


def policy_party_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Many-to-many bridge between billed policies and their client and insurer parties."""
    billing = BillingInputs(spark, source_dir).all_silver(lookups=("insurer",))
    return build_policy_party_bridge(billing.withColumn("ClientId", F.trim("ClientId")))


def key_report(table: DataFrame, name: str, key: str, dimension: DataFrame | None = None) -> Row:
    """Key checks of one written table: rows, null, unknown (-1), orphan and repeated keys.

    A fact is checked against its ``dimension``; without one, the table is the dimension itself.
    """
    counts = table.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    known = (dimension if dimension is not None else table).select(F.col(key).alias("k")).distinct().withColumn("known", F.lit(True))
    null, unknown = F.col("k").isNull(), F.col("k") == -1
    repeated = F.count_if(~null & (F.col("n") > 1)) if dimension is None else F.lit(None).cast("bigint")

    def rows(which) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")

    return counts.join(known, "k", "left").agg(
        F.lit(name).alias("TableName"), F.lit(key).alias("KeyColumn"), rows(F.lit(True)).alias("Rows"), rows(null).alias("NullKeys"),
        rows(unknown).alias("UnknownKeys"), rows(~null & ~unknown & F.col("known").isNull()).alias("OrphanKeys"),
        repeated.alias("RepeatedKeys")).first()


def run_star(spark: SparkSession, source_dir: str, target_root: str) -> DataFrame:
    """Rebuild the star schema under ``target_root`` and report the key checks of every table.

    The client, policy and product dimensions are written first, then the billing and transaction facts and
    the policy-party bridge, each replacing its table. The job fails, before any fact is written, when a
    dimension repeats a key, and at the end when the transaction fact lost or repeated amounts.
    """
    checkpoint_root(spark)
    source = TableSource(spark, source_dir)
    billing, inputs = _billing(spark, source_dir)
    billing = billing.checkpoint(eager=True)

    def written(table: DataFrame, name: str) -> DataFrame:
        overwrite_table(table, f"{target_root}/{name}")
        return spark.read.parquet(f"{target_root}/{name}")

    clients = written(build_client_dimension(billing, inputs.maps.client_baseline), "client_dimension")
    policies = written(surrogate_dimension(source["policy"], "PolicyId", "PolicyKey"), "policy_dimension")
    products = written(surrogate_dimension(source["product"], "ProductId", "ProductKey"), "product_dimension")
    report = [key_report(clients, "client_dimension", "ClientKey"), key_report(policies, "policy_dimension", "PolicyKey"),
              key_report(products, "product_dimension", "ProductKey")]
    if repeated := [r["TableName"] for r in report if r["RepeatedKeys"]]:
        raise ValueError(f"repeated keys in {', '.join(repeated)}")
    sales = written(build_billing_fact(billing, clients), "billing_fact")
    written(build_policy_party_bridge(billing), "policy_party_bridge")
    details = source["txn_detail"]
    transactions = written(build_transaction_fact(details, source["txn_header"], policies, products), "transaction_fact")
    sums = [t.agg(F.count(F.lit(1)), F.sum("CorporateAmount")).first() for t in (details, transactions)]
    if sums[0] != sums[1]:
        raise ValueError(f"rows and amount of transaction_fact {tuple(sums[1])} differ from the details {tuple(sums[0])}")
    report += [key_report(sales, "billing_fact", "ClientKey", clients), key_report(transactions, "transaction_fact", "PolicyKey", policies),
               key_report(transactions, "transaction_fact", "ProductKey", products)]
    return spark.createDataFrame(report, KEY_REPORT)


def star_schema_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the star schema in the shared scratch folder and return the key checks of its tables."""
    return run_star(spark, source_dir, scratch_path(spark, "star"))


def build_dimension(sources: list[DataFrame], natural_key: str, key_name: str,
                    order: list | None = None) -> DataFrame:
    """Merge one to three sources on a natural key into a unique dimension with a gapless
    surrogate key.

    The first source lists the members; later sources add their other columns by left
    join. Each source is first reduced to one row per key (the smallest row under the
    value expressions ``order``, by default all columns with nulls last), so the dimension
    stays unique even when a source repeats keys, and the reduction combines map-side for
    hot keys.
    """
    def one_per_key(df: DataFrame) -> DataFrame:
        cols = [e for c in df.columns if c != natural_key for e in (F.col(c).isNull(), F.col(c))]
        return first_per_key(df.filter(F.col(natural_key).isNotNull()), [natural_key], order or cols)

    dim = one_per_key(sources[0])
    for extra in sources[1:]:
        added = [c for c in extra.columns if c != natural_key and c not in dim.columns]
        dim = dim.join(one_per_key(extra.select(natural_key, *added)), natural_key, "left")
    keyed = surrogate_key(dim, key_name, [F.col(natural_key)])
    return keyed.select(key_name, *[c for c in keyed.columns if c != key_name])


def build_fact(src: DataFrame, dims: dict[str, tuple[DataFrame, str, str]], date_roles: dict[str, str]) -> DataFrame:
    """Swap natural keys for surrogate keys and add a yyyymmdd key per date role.

    ``dims`` maps a natural-key column of ``src`` to (dimension, its natural key, its
    surrogate key); an unmatched or null natural key gives a null surrogate key.
    ``date_roles`` maps each date column to the name of its key column. Hot natural keys
    are split off to broadcast joins.
    """
    out = src
    for column, (dim, dim_key, surrogate) in dims.items():
        keys = dim.select(F.col(dim_key).alias(f"__{column}_nk"), F.col(surrogate).alias(surrogate))
        out = hot_key_join(out, keys, column, f"__{column}_nk", "left").drop(f"__{column}_nk", column)
    return out.withColumns({key: date_key(d) for d, key in date_roles.items()})


def build_bridge(links: DataFrame, left: tuple[DataFrame, str, str], right: tuple[DataFrame, str, str],
                 role: str | None = None) -> DataFrame:
    """Many-to-many bridge of surrogate keys: distinct (left key, right key[, role]) pairs.

    ``left`` and ``right`` are (dimension, natural key in ``links`` and the dimension,
    surrogate key); links whose ends are not both in their dimensions are dropped.
    """
    ldim, lnat, lkey = left
    rdim, rnat, rkey = right
    out = (links.join(ldim.select(lnat, lkey), lnat, "inner")
                .join(rdim.select(rnat, rkey), rnat, "inner"))
    cols = [lkey, rkey] + ([role] if role else [])
    return out.select(*cols).distinct()


def build_transaction_fact(details: DataFrame, headers: DataFrame, policies: DataFrame, products: DataFrame) -> DataFrame:
    """Detail rows with policy and product surrogate keys and the transaction's date key.

    ``policies`` and ``products`` hold an id and its surrogate key. The keys are looked up per
    transaction first, so the details, where one transaction can hold much of the rows, are
    joined once. Only the partners of keys that hold much of the rows are repeated.
    """
    known = (headers.select("TransactionId", "PolicyId", "ProductId", "DataSourceInstanceId",
                            date_key("TransactionDate").alias("TransactionDateKey"))
             .transform(lambda h: hot_key_join(h, policies.withColumnRenamed("PolicyId", "__policy"), "PolicyId", "__policy",
                                               hot=heavy_values(headers, "PolicyId")))
             .join(bounded(products), "ProductId", "left")
             .select(F.col("TransactionId").alias("__id"), "PolicyKey", "ProductKey", "TransactionDateKey", "DataSourceInstanceId"))
    details = details.select("TransactionDetailId", "TransactionId", "AmountType", "Currency", "Amount", "CorporateAmount")
    joined = hot_key_join(details, known, "TransactionId", "__id", hot=heavy_values(details, "TransactionId"))
    unknown = {c: F.coalesce(c, F.lit(-1)).cast("bigint").alias(c) for c in ("PolicyKey", "ProductKey", "DataSourceInstanceId")}
    return joined.select("TransactionDetailId", "TransactionId", unknown["PolicyKey"], unknown["ProductKey"],
                         "TransactionDateKey", unknown["DataSourceInstanceId"], "AmountType", "Currency", "Amount",
                         "CorporateAmount")


def surrogate_dimension(table: DataFrame, ident: str, key: str) -> DataFrame:
    """The table's ids other than -1 with a gapless key in their order."""
    return surrogate_key(table.select(ident).filter(F.col(ident) != -1).distinct(), key, [F.col(ident)])


def transaction_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction fact at detail-line grain with policy, product and date keys."""
    source = TableSource(spark, source_dir)
    return build_transaction_fact(source["txn_detail"], source["txn_header"], surrogate_dimension(source["policy"], "PolicyId", "PolicyKey"),
                                  surrogate_dimension(source["product"], "ProductId", "ProductKey"))
