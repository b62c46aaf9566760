"""Reports, quality checks, bronze typing and the star schema against their reference SQL."""

import pytest

from tessera.plans import billing, bronze, feeds_sql, quality, reports, reports_sql, star
from tests.conftest import assert_same_rows, duck

CASES = [
    (billing.consolidated_billing, feeds_sql.CONSOLIDATED_BILLING_SQL),
    (reports.premium_by_product_insurer, reports_sql.PREMIUM_BY_PRODUCT_INSURER_SQL),
    (reports.fiscal_year_premium_by_country, reports_sql.FISCAL_YEAR_PREMIUM_BY_COUNTRY_SQL),
    (reports.top_insurers_by_premium, reports_sql.TOP_INSURERS_BY_PREMIUM_SQL),
    (reports.brokerage_band_summary, reports_sql.BROKERAGE_BAND_SUMMARY_SQL),
    (reports.monthly_premium_summary, reports_sql.MONTHLY_PREMIUM_SUMMARY_SQL),
    (star.client_dimension, reports_sql.CLIENT_DIMENSION_SQL),
    (star.billing_fact, reports_sql.BILLING_FACT_SQL),
    (star.policy_party_bridge, reports_sql.POLICY_PARTY_BRIDGE_SQL),
    (quality.client_baseline_integrity, reports_sql.CLIENT_BASELINE_INTEGRITY_SQL),
    (quality.missing_fx_rates, reports_sql.MISSING_FX_RATES_SQL),
    (quality.missing_fx_amounts, reports_sql.MISSING_FX_AMOUNTS_SQL),
    (quality.feed_mapping_coverage, reports_sql.FEED_MAPPING_COVERAGE_SQL),
    (billing.mapping_backlog, reports_sql.MAPPING_BACKLOG_SQL),
    (bronze.india_billing_bronze, reports_sql.INDIA_BILLING_BRONZE_SQL),
    (bronze.premium_report_cleansed, reports_sql.PREMIUM_REPORT_CLEANSED_SQL),
    (bronze.premium_report_record_ids, reports_sql.PREMIUM_REPORT_RECORD_IDS_SQL),
    (quality.duplicate_billing_rows, reports_sql.DUPLICATE_BILLING_ROWS_SQL),
    (quality.japan_unparsed_dates, reports_sql.JAPAN_UNPARSED_DATES_SQL),
    (quality.mapping_key_duplicates, reports_sql.MAPPING_KEY_DUPLICATES_SQL),
    (quality.feed_row_reconciliation, reports_sql.FEED_ROW_RECONCILIATION_SQL),
    (quality.india_billing_legacy_inner, reports_sql.INDIA_BILLING_LEGACY_INNER_SQL),
    (bronze.billing_csv_export, feeds_sql.CONSOLIDATED_BILLING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base), sql, digits=4)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_consolidated_with_large_baseline_path(spark, request, which):
    base = request.getfixturevalue(which)
    inputs = billing.BillingInputs(spark, base)
    rows = billing.consolidate(inputs.all_silver(), inputs.maps.client_baseline, baseline_small=False)
    assert_same_rows(rows, duck(base), feeds_sql.CONSOLIDATED_BILLING_SQL, digits=4)
