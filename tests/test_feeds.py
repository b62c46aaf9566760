"""Mapping loads and conformed feeds against their reference SQL, on regular and odd data."""

import pytest

from tessera.plans import feeds, feeds_sql, mappings
from tests.conftest import assert_same_rows, duck

CASES = [
    (mappings.insurer_mapping_load, feeds_sql.INSURER_MAPPING_LOAD_SQL),
    (mappings.product_mapping_load, feeds_sql.PRODUCT_MAPPING_LOAD_SQL),
    (mappings.fx_rate_table, feeds_sql.FX_RATE_TABLE_SQL),
    (mappings.insurer_country_load, feeds_sql.INSURER_COUNTRY_LOAD_SQL),
    (mappings.branch_country_load, feeds_sql.BRANCH_COUNTRY_LOAD_SQL),
    (mappings.transaction_type_load, feeds_sql.TRANSACTION_TYPE_LOAD_SQL),
    (mappings.client_baseline_load, feeds_sql.CLIENT_BASELINE_LOAD_SQL),
    (feeds.india_billing_silver, feeds_sql.INDIA_BILLING_SILVER_SQL),
    (feeds.vietnam_billing_silver, feeds_sql.VIETNAM_BILLING_SILVER_SQL),
    (feeds.japan_billing_silver, feeds_sql.JAPAN_BILLING_SILVER_SQL),
    (feeds.specialty_asia_rows, feeds_sql.SPECIALTY_ASIA_ROWS_SQL),
    (feeds.specialty_london_rows, feeds_sql.SPECIALTY_LONDON_ROWS_SQL),
    (feeds.specialty_billing_silver, feeds_sql.SPECIALTY_BILLING_SILVER_SQL),
    (feeds.multi_country_prepared, feeds_sql.MULTI_COUNTRY_PREPARED_SQL),
    (feeds.multi_country_billing_silver, feeds_sql.MULTI_COUNTRY_BILLING_SILVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base), sql)
