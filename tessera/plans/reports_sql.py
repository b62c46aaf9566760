"""DuckDB reference SQL for reports, quality checks, bronze typing and the star schema.

Queries over consolidated billing reuse the feed CTEs of :mod:`tessera.plans.feeds_sql`.
"""

from tessera.plans.feeds_sql import (
    ALL_SILVER_CTES, INDIA_SILVER_CTE, JAPAN_SILVER_CTE, MULTI_COUNTRY_PREPARED_CTE, SPECIALTY_SILVER_CTE, _with,
    with_consolidated,
)

PREMIUM_BY_PRODUCT_INSURER_SQL = _with(INDIA_SILVER_CTE) + """
SELECT SubProductClass, InsurerMapping, count(*) AS Rows, sum(PremiumUsd) AS PremiumUsd, sum(BrokerageUsd) AS BrokerageUsd
FROM india_silver GROUP BY 1, 2
"""

FISCAL_YEAR_PREMIUM_BY_COUNTRY_SQL = with_consolidated("""
SELECT fy AS FiscalYear, CASE WHEN fy IS NULL THEN NULL ELSE 'FY' || lpad(CAST(fy % 100 AS VARCHAR), 2, '0') END AS FiscalYearLabel,
       RevenueCountry, count(*) AS Rows, sum(PremiumUsd) AS PremiumUsd, sum(BrokerageUsd) AS BrokerageUsd
FROM (SELECT *, CAST(year(InvoiceDate) + CASE WHEN month(InvoiceDate) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS fy FROM consolidated)
GROUP BY fy, RevenueCountry
""")

TOP_INSURERS_BY_PREMIUM_SQL = with_consolidated("""
SELECT CAST(row_number() OVER (ORDER BY PremiumUsd DESC NULLS LAST, InsurerMapping) AS INTEGER) AS Rank,
       InsurerMapping, PremiumUsd, BrokerageUsd, Rows
FROM (SELECT InsurerMapping, sum(PremiumUsd) AS PremiumUsd, sum(BrokerageUsd) AS BrokerageUsd, count(*) AS Rows
      FROM consolidated WHERE InsurerMapping IS NOT NULL GROUP BY 1)
QUALIFY Rank <= 30
""")

BROKERAGE_BAND_SUMMARY_SQL = with_consolidated("""
SELECT BrokerageBand, PartnerFlag, count(*) AS Rows, count(DISTINCT ClientId) AS Clients, sum(BrokerageUsd) AS BrokerageUsd
FROM consolidated GROUP BY 1, 2
""")

MONTHLY_PREMIUM_SUMMARY_SQL = with_consolidated("""
SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS Month, DataSource, RevenueCountry, Globs, count(*) AS Rows,
       sum(PremiumUsd) AS PremiumUsd, sum(BrokerageUsd) AS BrokerageUsd
FROM consolidated GROUP BY 1, 2, 3, 4
""")

_CLIENT_DIM_BODY = """
names AS (
  SELECT ClientId, ClientName FROM (
    SELECT ClientId, ClientName, row_number() OVER (PARTITION BY ClientId
      ORDER BY InvoiceDate ASC NULLS LAST, ClientName ASC NULLS LAST) AS rn
    FROM consolidated WHERE ClientId IS NOT NULL) WHERE rn = 1
),
spans AS (
  SELECT ClientId, min(InvoiceDate) AS FirstInvoiceDate, max(InvoiceDate) AS LastInvoiceDate,
         list_sort(list(DISTINCT DataSource)) AS DataSources
  FROM consolidated WHERE ClientId IS NOT NULL GROUP BY 1
),
base AS (
  SELECT ClientKey AS ClientId, Account, Industry, Tier, Segments FROM (
    SELECT *, row_number() OVER (PARTITION BY ClientKey ORDER BY Account ASC NULLS LAST, Industry ASC NULLS LAST,
      Tier ASC NULLS LAST, Segments ASC NULLS LAST) AS rn
    FROM baseline_map WHERE ClientKey IS NOT NULL) WHERE rn = 1
),
client_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY s.ClientId) AS BIGINT) AS ClientKey, s.ClientId, n.ClientName,
         b.Account, b.Industry, b.Tier, b.Segments, s.FirstInvoiceDate, s.LastInvoiceDate, s.DataSources
  FROM spans s JOIN names n USING (ClientId) LEFT JOIN base b USING (ClientId)
)"""

def _with_client_dim(select: str) -> str:
    base = with_consolidated("")
    return base.rstrip() + "," + _CLIENT_DIM_BODY + "\n" + select


CLIENT_DIMENSION_SQL = _with_client_dim("SELECT * FROM client_dim")

BILLING_FACT_SQL = _with_client_dim("""
SELECT d.ClientKey,
  CAST(year(c.InvoiceDate) * 10000 + month(c.InvoiceDate) * 100 + day(c.InvoiceDate) AS INTEGER) AS InvoiceDateKey,
  CAST(year(c.InceptionDate) * 10000 + month(c.InceptionDate) * 100 + day(c.InceptionDate) AS INTEGER) AS InceptionDateKey,
  CAST(year(c.ExpiryDate) * 10000 + month(c.ExpiryDate) * 100 + day(c.ExpiryDate) AS INTEGER) AS ExpiryDateKey,
  c.DataSource, c.InvoicePolicyNumber, c.SystemProductId, c.Globs, c.InsurerMapping, c.RevenueCountry,
  c.TransactionType, c.PremiumUsd, c.BrokerageUsd
FROM consolidated c LEFT JOIN client_dim d ON d.ClientId = c.ClientId
""")

POLICY_PARTY_BRIDGE_SQL = with_consolidated("""
SELECT DISTINCT * FROM (
  SELECT DataSource, InvoicePolicyNumber, 'Client' AS Role, ClientId AS Party FROM consolidated
  WHERE InvoicePolicyNumber IS NOT NULL AND ClientId IS NOT NULL
  UNION ALL
  SELECT DataSource, InvoicePolicyNumber, 'Insurer', InsurerMapping FROM consolidated
  WHERE InvoicePolicyNumber IS NOT NULL AND InsurerMapping IS NOT NULL)
""")

CLIENT_BASELINE_INTEGRITY_SQL = with_consolidated("""
SELECT (SELECT count(*) FROM consolidated WHERE ClientId IS NULL) AS NullClientRows,
       count(*) AS Clients, count(*) FILTER (WHERE hit) AS MatchedClients,
       count(*) - count(*) FILTER (WHERE hit) AS UnmatchedClients,
       CAST(coalesce(sum(n) FILTER (WHERE hit), 0) AS BIGINT) AS MatchedRows
FROM (SELECT ClientId, count(*) AS n, ClientId IN (SELECT ClientKey FROM baseline_map WHERE ClientKey IS NOT NULL) AS hit
      FROM consolidated WHERE ClientId IS NOT NULL GROUP BY 1)
""")

# Rows each converting feed keeps (before lookups), with the keys its lookups use.
_FEED_KEYS = r"""
feed_keys AS (
  SELECT 'India' AS Feed, upper(trim(insurer)) AS InsurerKey, upper(trim(policy_type)) AS ProductKey,
         'INR-' || CAST(year(entry_date) AS VARCHAR) AS RateKey
  FROM india_billing WHERE department <> 'EB'
  UNION ALL
  SELECT 'Vietnam', upper(trim(insurer_name)), upper(trim(policy_type_name)), NULL
  FROM vietnam_billing WHERE business_line = 'CRB'
  UNION ALL
  SELECT 'Japan', upper(trim(insurer_name)), upper(trim(insurance_class)), 'JPY-' || CAST(year(d_start) AS VARCHAR)
  FROM japan_dates
  UNION ALL
  SELECT 'Specialty', upper(trim(uw)), pkey, NULL FROM spec_keyed
  UNION ALL
  SELECT 'Multi-country', upper(trim(insurer_name)), upper(trim(risk_description)),
         Currency || '-' || CAST(year(invoice_date) AS VARCHAR)
  FROM mc_base
)"""

_KEYED = _with(JAPAN_SILVER_CTE, SPECIALTY_SILVER_CTE, MULTI_COUNTRY_PREPARED_CTE, _FEED_KEYS)

MISSING_FX_RATES_SQL = _KEYED + """
SELECT Feed, RateKey AS CCYYEAR, count(*) AS Rows FROM feed_keys
WHERE Feed IN ('India', 'Japan', 'Multi-country')
  AND (RateKey IS NULL OR RateKey NOT IN (SELECT CCYYEAR FROM good_rates WHERE CCYYEAR IS NOT NULL))
GROUP BY 1, 2
"""

FEED_MAPPING_COVERAGE_SQL = _KEYED + """
SELECT f.Feed, count(*) AS Rows,
  count(*) FILTER (WHERE f.InsurerKey IN (SELECT InsurerKey FROM insurer_map WHERE InsurerKey IS NOT NULL)) AS InsurerMatched,
  count(*) FILTER (WHERE f.ProductKey IN (SELECT KeyNorm FROM product_map p WHERE p.Feed = f.Feed AND KeyNorm IS NOT NULL)) AS ProductMatched,
  CASE WHEN f.Feed IN ('Vietnam', 'Specialty') THEN NULL
       ELSE count(*) FILTER (WHERE f.RateKey IN (SELECT CCYYEAR FROM good_rates WHERE CCYYEAR IS NOT NULL)) END AS RateMatched
FROM feed_keys f GROUP BY f.Feed
"""

MAPPING_BACKLOG_SQL = _KEYED + """
SELECT DISTINCT 'insurer' AS Mapping, Feed, InsurerKey AS Key FROM feed_keys
WHERE InsurerKey IS NOT NULL AND InsurerKey NOT IN (SELECT InsurerKey FROM insurer_map WHERE InsurerKey IS NOT NULL)
UNION
SELECT DISTINCT 'product', f.Feed, f.ProductKey FROM feed_keys f
WHERE f.ProductKey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_map p WHERE p.Feed = f.Feed AND p.KeyNorm = f.ProductKey)
  AND NOT EXISTS (SELECT 1 FROM data_rows d WHERE d.file_name = 'Product Mapping.xlsx' AND d.row_no > 1
                  AND d.sheet = f.Feed AND upper(trim(d.cells[1])) = f.ProductKey)
UNION
SELECT DISTINCT 'transtype', 'Specialty', revenue_type FROM spec_asia
WHERE revenue_type IS NOT NULL
  AND upper(trim(revenue_type)) NOT IN (SELECT upper(trim(TransType)) FROM transtype_map WHERE TransType IS NOT NULL)
"""

INDIA_BILLING_BRONZE_SQL = """
SELECT coalesce(cust_code, '') AS cust_code, coalesce(cust_name, '') AS cust_name, coalesce(rm_name, '') AS rm_name,
       coalesce(insurer, '') AS insurer, coalesce(policy_type, '') AS policy_type, coalesce(department, '') AS department,
       coalesce(policy_no, '') AS policy_no, coalesce(biz_type, '') AS biz_type, entry_date, start_date, expiry_date,
       coalesce(brok_prem, 0.0) AS brok_prem, coalesce(brokerage, 0.0) AS brokerage
FROM india_billing
"""


def _clean(c: str) -> str:
    return (f"upper(regexp_replace(regexp_replace(trim(coalesce({c}, '')), '[\\t\\r\\n]', '', 'g'), "
            f"'[ \\t\\n\\x0b\\f\\r]+', ' ', 'g')) AS {c}")


_REPORT_TEXT = ["source_name", "company", "branch", "invoice_no", "policy_dept", "ins_branch", "insurer_name",
                "insurer_country", "client_number", "client_name", "risk_description", "line_of_business",
                "account_handler", "transaction_type", "policy_description", "party_id", "duns_number"]

PREMIUM_REPORT_CLEANSED_SQL = ("SELECT " + ", ".join(_clean(c) for c in _REPORT_TEXT)
                               + ", invoice_date, effective_date, expiry_date, coalesce(premium, 0.0) AS premium,"
                               " coalesce(brokerage, 0.0) AS brokerage FROM premium_report")

PREMIUM_REPORT_RECORD_IDS_SQL = """
SELECT source_name, invoice_no,
       row_number() OVER (PARTITION BY source_name ORDER BY invoice_no ASC NULLS FIRST, company ASC NULLS FIRST,
         branch ASC NULLS FIRST, policy_dept ASC NULLS FIRST, ins_branch ASC NULLS FIRST, insurer_name ASC NULLS FIRST,
         insurer_country ASC NULLS FIRST, client_number ASC NULLS FIRST, client_name ASC NULLS FIRST,
         risk_description ASC NULLS FIRST, line_of_business ASC NULLS FIRST, account_handler ASC NULLS FIRST,
         transaction_type ASC NULLS FIRST, policy_description ASC NULLS FIRST, party_id ASC NULLS FIRST,
         duns_number ASC NULLS FIRST, invoice_date ASC NULLS FIRST, effective_date ASC NULLS FIRST,
         expiry_date ASC NULLS FIRST, premium ASC NULLS FIRST, brokerage ASC NULLS FIRST) AS RecordId
FROM premium_report
"""


def _dup(t: str) -> str:
    return (f"SELECT '{t}' AS TableName, CAST(sum(n) AS BIGINT) AS Rows, count(*) AS DistinctRows, "
            f"CAST(sum(n) AS BIGINT) - count(*) AS ExtraCopies, count(*) FILTER (WHERE n > 1) AS RepeatedGroups "
            f"FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL)")


DUPLICATE_BILLING_ROWS_SQL = " UNION ALL ".join(
    _dup(t) for t in ["india_billing", "vietnam_billing", "japan_billing", "specialty_billing", "premium_report"])

JAPAN_UNPARSED_DATES_SQL = """
WITH long AS (
  SELECT 'policy_start' AS ColumnName, policy_start AS RawValue FROM japan_billing
  UNION ALL SELECT 'policy_end', policy_end FROM japan_billing
  UNION ALL SELECT 'revenue_date', revenue_date FROM japan_billing)
SELECT ColumnName, RawValue, count(*) AS Rows FROM long
WHERE RawValue IS NOT NULL
  AND coalesce(CASE WHEN regexp_full_match(RawValue, '[0-9]{8}') THEN TRY_CAST(try_strptime(RawValue, '%Y%m%d') AS DATE) END,
               CASE WHEN regexp_full_match(RawValue, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(RawValue, '%Y-%m-%d') AS DATE) END) IS NULL
GROUP BY 1, 2
"""

MAPPING_KEY_DUPLICATES_SQL = _with() + """
SELECT 'insurer' AS Mapping, InsurerKey AS Key, count(*) AS Rows,
       count(DISTINCT {'a': Insurer, 'b': InsurerMapping, 'c': Lloyds, 'd': LloydsFlag}) AS AttributeSets
FROM insurer_map WHERE InsurerKey IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL
SELECT 'product:' || Feed, KeyNorm, count(*),
       count(DISTINCT {'a': ProductKey, 'b': SubProductClass, 'c': Globs, 'd': GlobsSplitPc})
FROM product_map WHERE KeyNorm IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL
SELECT 'insurer_country', IdKey, count(*), count(DISTINCT {'a': InsurerID, 'b': InsurerName, 'c': InsurerCountry})
FROM insurer_country_map WHERE IdKey IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL
SELECT 'branch', Branch, count(*), count(DISTINCT {'a': InsurerCountry})
FROM branch_map WHERE Branch IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL
SELECT 'transaction_type', upper(trim(TransType)), count(*),
       count(DISTINCT {'a': TransType, 'b': Description, 'c': AdjustmentOrFullIncome, 'd': TransRef})
FROM transtype_map WHERE TransType IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL
SELECT 'client_baseline', ClientKey, count(*),
       count(DISTINCT {'a': ClientID, 'b': Account, 'c': Industry, 'd': Tier, 'e': Segments})
FROM baseline_map WHERE ClientKey IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

FEED_ROW_RECONCILIATION_SQL = _with(*ALL_SILVER_CTES) + """
SELECT 'India' AS Feed, (SELECT count(*) FROM india_billing) AS RowsRead,
       (SELECT count(*) FROM india_billing WHERE department <> 'EB') AS RowsKept, (SELECT count(*) FROM india_silver) AS RowsWritten
UNION ALL SELECT 'Vietnam', (SELECT count(*) FROM vietnam_billing), (SELECT count(*) FROM vietnam_billing WHERE business_line = 'CRB'),
       (SELECT count(*) FROM vietnam_silver)
UNION ALL SELECT 'Japan', (SELECT count(*) FROM japan_billing), (SELECT count(*) FROM japan_billing), (SELECT count(*) FROM japan_silver)
UNION ALL SELECT 'Specialty', (SELECT count(*) FROM specialty_billing), (SELECT count(*) FROM spec_rows),
       (SELECT count(*) FROM specialty_silver)
UNION ALL SELECT 'Multi-country', (SELECT count(*) FROM premium_report), (SELECT count(*) FROM mc_base),
       (SELECT count(*) FROM mc_silver)
"""

INDIA_BILLING_LEGACY_INNER_SQL = _with(INDIA_SILVER_CTE) + """,
india_flags AS (
  SELECT i.*,
    upper(trim(i.insurer)) IN (SELECT InsurerKey FROM insurer_map WHERE InsurerKey IS NOT NULL)
    AND upper(trim(i.policy_type)) IN (SELECT KeyNorm FROM product_map WHERE Feed = 'India' AND KeyNorm IS NOT NULL)
    AND 'INR-' || CAST(year(i.entry_date) AS VARCHAR) IN (SELECT CCYYEAR FROM fx_rates WHERE CCYYEAR IS NOT NULL) AS ok
  FROM india_billing i WHERE i.department <> 'EB'
)
SELECT s.*, 'matched' AS Outcome FROM india_silver s
WHERE s.InsurerName IN (SELECT InsurerKey FROM insurer_map WHERE InsurerKey IS NOT NULL)
  AND s.SystemProductId IN (SELECT KeyNorm FROM product_map WHERE Feed = 'India' AND KeyNorm IS NOT NULL)
  AND 'INR-' || CAST(year(s.InvoiceDate) AS VARCHAR) IN (SELECT CCYYEAR FROM fx_rates WHERE CCYYEAR IS NOT NULL)
UNION ALL
SELECT rm_name, 0.0, 'Null', 'IN-' || cust_code, cust_name, 'India', department, 'UNKNOWN_IN', expiry_date, entry_date,
       NULL, NULL, start_date, 'India', NULL, upper(trim(insurer)), entry_date, policy_no, NULL, 'IN-' || cust_code,
       'NuLL', 0.0, 'Null', 'India', NULL, 'IN-' || cust_code, upper(trim(policy_type)), biz_type, 'unmatched'
FROM india_flags WHERE NOT coalesce(ok, false)
"""

DETAIL_ORPHAN_STREAM_SQL = """
SELECT TransactionDetailId, TransactionId, Amount, LoadedAt FROM txn_detail
WHERE TransactionId IS NOT NULL AND TransactionId NOT IN (SELECT TransactionId FROM txn_header WHERE TransactionId IS NOT NULL)
"""

DAILY_POSTING_TOTALS_STREAM_SQL = """
SELECT PostingDate, Currency, count(*) AS Rows, CAST(sum(Amount) AS DECIMAL(38,4)) AS Amount
FROM txn_detail GROUP BY 1, 2
"""

MISSING_FX_AMOUNTS_SQL = _with(JAPAN_SILVER_CTE, MULTI_COUNTRY_PREPARED_CTE) + """,
conv AS (
  SELECT 'India' AS Feed, 'INR-' || CAST(year(entry_date) AS VARCHAR) AS RateKey, brok_prem AS p, brokerage AS b
  FROM india_billing WHERE department <> 'EB'
  UNION ALL
  SELECT 'Japan', 'JPY-' || CAST(year(d_start) AS VARCHAR), CAST(premium_jpy AS DOUBLE), CAST(commission_jpy AS DOUBLE)
  FROM japan_dates
  UNION ALL
  SELECT 'Multi-country', Currency || '-' || CAST(year(invoice_date) AS VARCHAR), premium, brokerage FROM mc_base
)
SELECT Feed, RateKey AS CCYYEAR, count(*) AS Rows, sum(p) AS LocalPremium, sum(b) AS LocalBrokerage
FROM conv
WHERE RateKey IS NULL OR RateKey NOT IN (SELECT CCYYEAR FROM good_rates WHERE CCYYEAR IS NOT NULL)
GROUP BY 1, 2
"""
