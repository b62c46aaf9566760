"""Warehouse audits against their reference SQL, on regular and odd data."""

import pytest

from tessera.plans import audits, audits_sql
from tests.conftest import assert_same_rows, duck

NAMES = ["policy_key_uniqueness", "policies_per_source", "policy_duplicates_within_source",
         "invoice_transaction_integrity", "transactions_with_invoices", "invoices_per_transaction",
         "invoice_product_reachability", "invoice_dimension_reachability", "table_grain_counts",
         "orphan_details", "headers_without_details", "details_per_header", "product_overview",
         "top_product_lines", "product_attribute_coverage", "product_key_integrity", "invoice_key_counts",
         "invoice_document_types", "invoice_party_roles", "invoice_amount_totals", "invoice_date_ranges",
         "invoice_composite_key_match", "transaction_policy_integrity", "policies_without_transactions",
         "detail_quality_report", "transaction_summary_by_policy", "invoice_due_horizon", "detail_load_latency",
         "invoice_integrity_by_source", "transactions_per_policy", "policy_key_variants", "fanout_heavy_keys"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    sql = getattr(audits_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(audits, name)(spark, base), duck(base), sql, digits=4)


def test_fanout_laws(spark, sf001):
    hist = audits.details_per_header(spark, sf001).collect()
    total = spark.read.parquet(f"{sf001}/txn_detail.parquet").filter("TransactionId IS NOT NULL").count()
    assert sum(r["Rows"] for r in hist) == total


def test_integrity_law(spark, sf001):
    r = audits.invoice_transaction_integrity(spark, sf001).first()
    assert r["Matched"] + r["Unknown"] + r["Orphaned"] == r["Total"]
