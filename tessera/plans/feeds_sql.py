"""DuckDB reference SQL for the mapping loads and the five conformed feeds.

Each constant is a self-contained query over the raw tables registered as views under
their own names; the test suite compares the Spark jobs with them.
"""

# Mapping loads shared by the feed queries, as CTEs over map_sheets.
MAPPING_CTES = r"""
sheet_rows AS (
  SELECT DISTINCT ON (file_name, sheet, row_no) file_name, sheet, row_no, cells
  FROM map_sheets
),
data_rows AS (
  SELECT * FROM sheet_rows
  WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) > 0
),
insurer_map AS (
  SELECT cells[1] AS Insurer, upper(trim(cells[1])) AS InsurerKey, cells[2] AS InsurerMapping,
         cells[3] AS Lloyds, cells[4] AS LloydsFlag
  FROM data_rows WHERE file_name = 'Insurer Mapping.xlsx' AND sheet = 'Insurer' AND row_no > 1
),
product_cells AS (
  SELECT sheet AS Feed,
         list_transform(cells[1:4], lambda x: regexp_replace(regexp_replace(x, '\p{Cc}', '', 'g'), '^\s+|\s+$', '', 'g')) AS c
  FROM data_rows WHERE file_name = 'Product Mapping.xlsx' AND row_no > 1
),
product_map AS (
  SELECT Feed, k AS ProductKey, upper(trim(k)) AS KeyNorm, s AS SubProductClass, g AS Globs, p AS GlobsSplitPc
  FROM (
    SELECT Feed,
      CASE WHEN c[1] IN ('#N/A','#VALUE!','#REF!','#DIV/0!','#NAME?','#NULL!','#NUM!') THEN 'OTHERS' ELSE c[1] END AS k,
      CASE WHEN c[2] IN ('#N/A','#VALUE!','#REF!','#DIV/0!','#NAME?','#NULL!','#NUM!') THEN 'OTHERS' ELSE c[2] END AS s,
      CASE WHEN c[3] IN ('#N/A','#VALUE!','#REF!','#DIV/0!','#NAME?','#NULL!','#NUM!') THEN 'OTHERS' ELSE c[3] END AS g,
      CASE WHEN c[4] IN ('#N/A','#VALUE!','#REF!','#DIV/0!','#NAME?','#NULL!','#NUM!') THEN 'OTHERS' ELSE c[4] END AS p
    FROM product_cells)
),
rate_header AS (
  SELECT file_name, sheet, cells AS h FROM sheet_rows
  WHERE file_name = 'FX Rates.xlsx' AND sheet = 'Rates' AND row_no = 2
),
rate_cells AS (
  SELECT * FROM (
    SELECT d.cells[1] AS code, unnest(range(2, len(r.h) + 1)) AS pos, d.cells, r.h
    FROM data_rows d JOIN rate_header r USING (file_name, sheet)
    WHERE d.row_no > 2)
  WHERE h[pos] IS NOT NULL
),
fx_rates AS (
  SELECT upper(trim(code)) || '-' || CAST(TRY_CAST(trim(h[pos]) AS INTEGER) AS VARCHAR) AS CCYYEAR,
         upper(trim(code)) AS Currency, TRY_CAST(trim(h[pos]) AS INTEGER) AS Year,
         CASE WHEN regexp_full_match(trim(cells[pos]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(cells[pos]) AS DOUBLE) END AS Rate
  FROM rate_cells WHERE code IS NOT NULL
),
insurer_country_map AS (
  SELECT cells[1] AS InsurerID, upper(trim(cells[1])) AS IdKey, cells[2] AS InsurerName, cells[3] AS InsurerCountry
  FROM data_rows WHERE file_name = 'Insurer Country.xlsx' AND sheet = 'Sheet1' AND row_no > 1
),
branch_map AS (
  SELECT cells[1] AS Branch, cells[2] AS InsurerCountry
  FROM data_rows WHERE file_name = 'Branch Country.xlsx' AND sheet = 'Sheet1' AND row_no > 1
),
transtype_map AS (
  SELECT cells[1] AS TransType, cells[2] AS Description, cells[3] AS AdjustmentOrFullIncome, cells[4] AS TransRef
  FROM data_rows WHERE file_name = 'Transaction Type.xlsx' AND sheet = 'Sheet1' AND row_no > 1
),
baseline_map AS (
  SELECT cells[1] AS ClientID, trim(cells[1]) AS ClientKey, cells[2] AS Account, cells[3] AS Industry,
         cells[4] AS Tier, cells[5] AS Segments
  FROM data_rows WHERE file_name = 'Client Baseline.xlsx' AND sheet = 'Baseline' AND row_no > 1
),
good_rates AS (SELECT CCYYEAR, Rate FROM fx_rates WHERE Rate IS NOT NULL)
"""

BILLING_SELECT = """
  AccountHandler, BrokerageUsd, BusinessType, ClientId, ClientName, DataSource, Department, DunsNumber,
  ExpiryDate, FinalDate, Globs, GlobsSplitPc, InceptionDate, InsurerCountry, InsurerMapping, InsurerName,
  InvoiceDate, InvoicePolicyNumber, Lloyds, PartyId, PolicyDescription, PremiumUsd, ReinsuranceDescription,
  RevenueCountry, SubProductClass, SystemId, SystemProductId, TransactionType
"""

INDIA_SILVER_CTE = r"""
india_silver AS (
  SELECT i.rm_name AS AccountHandler,
         coalesce(i.brokerage, 0) * coalesce(r.Rate, 0) AS BrokerageUsd,
         'Null' AS BusinessType, 'IN-' || i.cust_code AS ClientId, i.cust_name AS ClientName,
         'India' AS DataSource, i.department AS Department, 'UNKNOWN_IN' AS DunsNumber,
         i.expiry_date AS ExpiryDate, i.entry_date AS FinalDate, p.Globs, p.GlobsSplitPc,
         i.start_date AS InceptionDate, 'India' AS InsurerCountry, m.InsurerMapping,
         upper(trim(i.insurer)) AS InsurerName, i.entry_date AS InvoiceDate, i.policy_no AS InvoicePolicyNumber,
         m.Lloyds, 'IN-' || i.cust_code AS PartyId, 'NuLL' AS PolicyDescription,
         coalesce(i.brok_prem, 0) * coalesce(r.Rate, 0) AS PremiumUsd, 'Null' AS ReinsuranceDescription,
         'India' AS RevenueCountry, p.SubProductClass, 'IN-' || i.cust_code AS SystemId,
         upper(trim(i.policy_type)) AS SystemProductId, i.biz_type AS TransactionType
  FROM india_billing i
  LEFT JOIN (SELECT * FROM product_map WHERE Feed = 'India') p ON p.KeyNorm = upper(trim(i.policy_type))
  LEFT JOIN insurer_map m ON m.InsurerKey = upper(trim(i.insurer))
  LEFT JOIN fx_rates r ON r.CCYYEAR = 'INR-' || CAST(year(i.entry_date) AS VARCHAR)
  WHERE i.department <> 'EB'
)"""

VIETNAM_SILVER_CTE = r"""
vietnam_silver AS (
  SELECT v.manager_id AS AccountHandler, coalesce(v.total_brokerage_usd, 0) AS BrokerageUsd,
         'UNKNOWN_VN' AS BusinessType, 'VN-' || v.client_id AS ClientId, v.client_name AS ClientName,
         'Vietnam' AS DataSource, v.policy_type AS Department, 'UNKNOWN_VN' AS DunsNumber,
         v.expiry_date AS ExpiryDate, v.inception_date AS FinalDate, p.Globs, p.GlobsSplitPc,
         v.inception_date AS InceptionDate, c.InsurerCountry, m.InsurerMapping,
         upper(trim(v.insurer_name)) AS InsurerName, v.issue_date AS InvoiceDate,
         v.policy_number AS InvoicePolicyNumber, m.Lloyds, 'VN-' || v.client_id AS PartyId,
         CASE WHEN v.client_type = 'Reinsurance' THEN 'Reinsurance' ELSE 'null' END AS PolicyDescription,
         coalesce(v.premium_usd, 0) AS PremiumUsd,
         CASE WHEN v.client_type = 'Reinsurance' THEN 'Reinsurance' ELSE 'null' END AS ReinsuranceDescription,
         'Vietnam' AS RevenueCountry, p.SubProductClass, 'VN-' || v.client_id AS SystemId,
         upper(trim(v.policy_type_name)) AS SystemProductId, v.new_renew AS TransactionType
  FROM vietnam_billing v
  LEFT JOIN (SELECT * FROM product_map WHERE Feed = 'Vietnam') p ON p.KeyNorm = upper(trim(v.policy_type_name))
  LEFT JOIN insurer_map m ON m.InsurerKey = upper(trim(v.insurer_name))
  LEFT JOIN insurer_country_map c ON c.IdKey = upper(trim(v.insurer_id))
  WHERE v.business_line = 'CRB'
)"""

JAPAN_SILVER_CTE = r"""
japan_dates AS (
  SELECT *,
    coalesce(CASE WHEN regexp_full_match(revenue_date, '[0-9]{8}') THEN TRY_CAST(try_strptime(revenue_date, '%Y%m%d') AS DATE) END,
             CASE WHEN regexp_full_match(revenue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(revenue_date, '%Y-%m-%d') AS DATE) END) AS d_inv,
    coalesce(CASE WHEN regexp_full_match(policy_start, '[0-9]{8}') THEN TRY_CAST(try_strptime(policy_start, '%Y%m%d') AS DATE) END,
             CASE WHEN regexp_full_match(policy_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(policy_start, '%Y-%m-%d') AS DATE) END) AS d_start,
    coalesce(CASE WHEN regexp_full_match(policy_end, '[0-9]{8}') THEN TRY_CAST(try_strptime(policy_end, '%Y%m%d') AS DATE) END,
             CASE WHEN regexp_full_match(policy_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(policy_end, '%Y-%m-%d') AS DATE) END) AS d_end
  FROM japan_billing
),
japan_silver AS (
  SELECT j.ae_name AS AccountHandler, j.commission_jpy * coalesce(r.Rate, 0) AS BrokerageUsd,
         'UNKNOWN' AS BusinessType, j.client_name AS ClientId, j.client_name AS ClientName,
         'Japan' AS DataSource, 'null' AS Department, 'UNKNOWN-JP' AS DunsNumber,
         j.d_end AS ExpiryDate, j.d_start AS FinalDate, p.Globs, p.GlobsSplitPc, j.d_start AS InceptionDate,
         'JAPAN' AS InsurerCountry, m.InsurerMapping, j.insurer_name AS InsurerName, j.d_inv AS InvoiceDate,
         j.policy_no AS InvoicePolicyNumber, m.Lloyds, 'UNKNOWN-JP' AS PartyId, 'null' AS PolicyDescription,
         j.premium_jpy * coalesce(r.Rate, 0) AS PremiumUsd, 'null' AS ReinsuranceDescription,
         'Japan' AS RevenueCountry, p.SubProductClass, j.client_name AS SystemId,
         j.insurance_class AS SystemProductId,
         CASE WHEN j.recurring = 'R' THEN 'RENEWAL' WHEN j.recurring = 'N' THEN 'NEW' ELSE j.recurring END AS TransactionType
  FROM japan_dates j
  LEFT JOIN (SELECT * FROM product_map WHERE Feed = 'Japan') p ON p.KeyNorm = upper(trim(j.insurance_class))
  LEFT JOIN insurer_map m ON m.InsurerKey = upper(trim(j.insurer_name))
  LEFT JOIN fx_rates r ON r.CCYYEAR = 'JPY-' || CAST(year(j.d_start) AS VARCHAR)
)"""

SPECIALTY_SILVER_CTE = r"""
spec_asia AS (
  SELECT *, 'asia' AS stream FROM specialty_billing
  WHERE NOT (contains(source_name, '12046') OR contains(source_name, '12047'))
    AND legal_entity NOT IN ('Specialty Re Brokers Indonesia', 'Specialty Brokers Taiwan Ltd')
),
spec_london AS (
  SELECT *, 'london' AS stream FROM specialty_billing
  WHERE (contains(source_name, '12046') OR contains(source_name, '12047')) AND uw_country IS NOT NULL
    AND NOT coalesce(contains(source_name, '12046') AND uw_country IN ('China', 'Hong Kong', 'India', 'Japan',
        'Malaysia', 'New Zealand', 'Philippines', 'Republic of Korea', 'Singapore', 'Taiwan', 'Thailand'), false)
    AND NOT coalesce(contains(source_name, '12047') AND uw_country NOT IN ('Bahrain', 'Cyprus', 'Georgia', 'Jordan',
        'Kazakhstan', 'Kuwait', 'Oman', 'Qatar', 'Turkey', 'United Arab Emirates'), false)
),
spec_rows AS (SELECT * FROM spec_asia UNION ALL SELECT * FROM spec_london),
spec_keyed AS (
  SELECT *, CASE WHEN stream = 'asia' THEN upper(trim(business_unit || '+' || team || '+' || class_of_business))
                 ELSE upper(trim(class_of_business)) END AS pkey
  FROM spec_rows
),
specialty_silver AS (
  SELECT s.account_handler AS AccountHandler, s.gross_bkge_usd_plan AS BrokerageUsd, s.business_type AS BusinessType,
         coalesce(s.party_id, s.insured_id) AS ClientId, s.insured AS ClientName, 'Specialty' AS DataSource,
         s.team AS Department, s.duns_number AS DunsNumber, CAST(s.expiry_date AS DATE) AS ExpiryDate,
         CASE WHEN s.trans_ref = 'INVOICE DATE' THEN CAST(s.created_date AS DATE) ELSE CAST(s.inception_date AS DATE) END AS FinalDate,
         p.Globs, p.GlobsSplitPc, CAST(s.inception_date AS DATE) AS InceptionDate, s.uw_country AS InsurerCountry,
         m.InsurerMapping, s.uw AS InsurerName, CAST(s.created_date AS DATE) AS InvoiceDate,
         s.policy_ref AS InvoicePolicyNumber, m.Lloyds, s.party_id AS PartyId,
         CASE WHEN s.business_type = 'Reinsurance' THEN 'Reinsurance' ELSE 'null' END AS PolicyDescription,
         s.gross_prem_non_tty_usd_plan AS PremiumUsd, 'null' AS ReinsuranceDescription,
         CASE WHEN s.stream = 'london' THEN 'London Placements'
              WHEN (s.business_unit || '+' || s.team) IN ('Retail+Commercial', 'Retail+Construction')
                   OR contains(s.business_unit || '+' || s.team, 'Retail+Client Service Team') THEN 'Singapore'
              WHEN contains(s.legal_entity, 'Hong Kong') THEN 'Hong Kong'
              WHEN contains(s.legal_entity, 'Philippines') THEN 'Philippines'
              ELSE 'Regional Specialism' END AS RevenueCountry,
         p.SubProductClass, s.insured_id AS SystemId, s.class_of_business AS SystemProductId,
         s.revenue_type AS TransactionType
  FROM spec_keyed s
  LEFT JOIN (SELECT * FROM product_map WHERE Feed = 'Specialty') p ON p.KeyNorm = s.pkey
  LEFT JOIN insurer_map m ON m.InsurerKey = upper(trim(s.uw))
  LEFT JOIN (SELECT upper(trim(TransType)) AS tk FROM transtype_map WHERE TransType IS NOT NULL) t
         ON t.tk = upper(trim(s.revenue_type))
)"""

MULTI_COUNTRY_PREPARED_CTE = r"""
mc_base AS (
  SELECT * REPLACE (coalesce(effective_date, invoice_date) AS effective_date,
                    coalesce(expiry_date, CAST(invoice_date + INTERVAL 12 MONTH AS DATE)) AS expiry_date),
    CASE WHEN contains(upper(source_name), 'CHINA') THEN 'China'
         WHEN contains(upper(source_name), 'HONGKONG') THEN 'Hong Kong'
         WHEN contains(upper(source_name), 'INDONESIA') THEN 'Indonesia'
         WHEN contains(upper(source_name), 'TAIWAN') THEN 'Taiwan'
         WHEN contains(upper(source_name), 'KOREA') THEN 'Korea'
         WHEN contains(upper(source_name), 'PHILIPPINES') THEN 'Philippines'
         WHEN contains(upper(source_name), 'AUSTRALIA') THEN 'Australia'
         WHEN contains(upper(source_name), 'NEW ZEALAND') THEN 'New Zealand' END AS RevenueCountry,
    CASE WHEN contains(upper(source_name), 'CHINA') THEN 'CNY'
         WHEN contains(upper(source_name), 'HONGKONG') THEN 'HKD'
         WHEN contains(upper(source_name), 'INDONESIA') THEN 'IDR'
         WHEN contains(upper(source_name), 'TAIWAN') THEN 'TWD'
         WHEN contains(upper(source_name), 'KOREA') THEN 'KRW'
         WHEN contains(upper(source_name), 'PHILIPPINES') THEN 'PHP'
         WHEN contains(upper(source_name), 'AUSTRALIA') THEN 'AUD'
         WHEN contains(upper(source_name), 'NEW ZEALAND') THEN 'NZD' END AS Currency
  FROM premium_report
  WHERE NOT coalesce(contains(upper(source_name), 'AUSTRALIA') AND contains(upper(line_of_business), 'ACCIDENT'), false)
    AND NOT coalesce(line_of_business = 'Employee Benefits', false)
),
mc_prepared AS (
  SELECT b.* REPLACE (coalesce(br.InsurerCountry, b.insurer_country) AS insurer_country)
  FROM mc_base b
  LEFT JOIN branch_map br ON b.RevenueCountry = 'Hong Kong' AND br.Branch = b.ins_branch
)"""

MULTI_COUNTRY_SILVER_CTE = MULTI_COUNTRY_PREPARED_CTE + r""",
mc_silver AS (
  SELECT x.account_handler AS AccountHandler, coalesce(x.brokerage, 0) * coalesce(r.Rate, 0) AS BrokerageUsd,
         'Unknown' AS BusinessType, coalesce(x.party_id, x.company || x.branch || x.client_number) AS ClientId,
         x.client_name AS ClientName, 'Multi-country' AS DataSource, x.policy_dept AS Department,
         x.duns_number AS DunsNumber, x.expiry_date AS ExpiryDate, x.invoice_date AS FinalDate,
         p.Globs, p.GlobsSplitPc, x.effective_date AS InceptionDate, x.insurer_country AS InsurerCountry,
         m.InsurerMapping, upper(trim(x.insurer_name)) AS InsurerName, x.invoice_date AS InvoiceDate,
         x.invoice_no AS InvoicePolicyNumber, m.Lloyds, x.party_id AS PartyId,
         x.policy_description AS PolicyDescription, coalesce(x.premium, 0) * coalesce(r.Rate, 0) AS PremiumUsd,
         CASE WHEN contains(coalesce(upper(trim(x.risk_description)), 'Unknown'), 'REINSURANCE')
              THEN 'Reinsurance:Refer to Policy Description' || coalesce(x.policy_description, '')
              ELSE 'null' END AS ReinsuranceDescription,
         x.RevenueCountry, p.SubProductClass, x.company || x.branch || x.client_number AS SystemId,
         coalesce(upper(trim(x.risk_description)), 'Unknown') AS SystemProductId,
         x.transaction_type AS TransactionType
  FROM mc_prepared x
  LEFT JOIN (SELECT * FROM product_map WHERE Feed = 'Multi-country') p ON p.KeyNorm = upper(trim(x.risk_description))
  LEFT JOIN insurer_map m ON m.InsurerKey = upper(trim(x.insurer_name))
  LEFT JOIN fx_rates r ON r.CCYYEAR = x.Currency || '-' || CAST(year(x.invoice_date) AS VARCHAR)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join([MAPPING_CTES, *ctes])


INSURER_MAPPING_LOAD_SQL = _with() + "SELECT * FROM insurer_map"
PRODUCT_MAPPING_LOAD_SQL = _with() + "SELECT * FROM product_map"
FX_RATE_TABLE_SQL = _with() + "SELECT * FROM fx_rates"
INSURER_COUNTRY_LOAD_SQL = _with() + "SELECT * FROM insurer_country_map"
BRANCH_COUNTRY_LOAD_SQL = _with() + "SELECT * FROM branch_map"
TRANSACTION_TYPE_LOAD_SQL = _with() + "SELECT * FROM transtype_map"
CLIENT_BASELINE_LOAD_SQL = _with() + "SELECT * FROM baseline_map"
INDIA_BILLING_SILVER_SQL = _with(INDIA_SILVER_CTE) + "SELECT * FROM india_silver"
VIETNAM_BILLING_SILVER_SQL = _with(VIETNAM_SILVER_CTE) + "SELECT * FROM vietnam_silver"
JAPAN_BILLING_SILVER_SQL = _with(JAPAN_SILVER_CTE) + "SELECT * FROM japan_silver"
SPECIALTY_BILLING_SILVER_SQL = _with(SPECIALTY_SILVER_CTE) + "SELECT * FROM specialty_silver"
MULTI_COUNTRY_PREPARED_SQL = _with(MULTI_COUNTRY_PREPARED_CTE) + "SELECT * FROM mc_prepared"
MULTI_COUNTRY_BILLING_SILVER_SQL = _with(MULTI_COUNTRY_SILVER_CTE) + "SELECT * FROM mc_silver"
SPECIALTY_ASIA_ROWS_SQL = _with(SPECIALTY_SILVER_CTE) + "SELECT * EXCLUDE (stream) FROM spec_asia"
SPECIALTY_LONDON_ROWS_SQL = _with(SPECIALTY_SILVER_CTE) + "SELECT * EXCLUDE (stream) FROM spec_london"

ALL_SILVER_CTES = (INDIA_SILVER_CTE, VIETNAM_SILVER_CTE, JAPAN_SILVER_CTE, SPECIALTY_SILVER_CTE,
                   MULTI_COUNTRY_SILVER_CTE)

CONSOLIDATED_CTE = r"""
silver_union AS (
  SELECT """ + BILLING_SELECT + """ FROM india_silver
  UNION ALL SELECT """ + BILLING_SELECT + """ FROM vietnam_silver
  UNION ALL SELECT """ + BILLING_SELECT + """ FROM japan_silver
  UNION ALL SELECT """ + BILLING_SELECT + """ FROM specialty_silver
  UNION ALL SELECT """ + BILLING_SELECT + r""" FROM mc_silver
),
consolidated AS (
  SELECT u.AccountHandler, round(u.BrokerageUsd) AS BrokerageUsd, u.BusinessType, trim(u.ClientId) AS ClientId,
         u.ClientName, u.DataSource, u.Department, u.DunsNumber, u.ExpiryDate, u.FinalDate, u.Globs, u.GlobsSplitPc,
         u.InceptionDate, u.InsurerCountry, u.InsurerMapping, u.InsurerName, u.InvoiceDate, u.InvoicePolicyNumber,
         u.Lloyds, u.PartyId, round(u.PremiumUsd) AS PremiumUsd, u.ReinsuranceDescription, u.RevenueCountry,
         u.SubProductClass, u.SystemId, u.SystemProductId, u.TransactionType,
         b.Account AS BaselineAccount, b.Industry, b.Tier, b.Segments,
         CASE WHEN u.InsurerMapping IN ('HARBOR GROUP', 'MERIDIAN GROUP', 'NORTHGATE GROUP', 'BLUEWATER GROUP',
              'CRESCENT GROUP', 'SUMMIT GROUP', 'LOTUS GROUP', 'EVERGREEN GROUP', 'AMBER GROUP')
              THEN 'Strategic' ELSE 'Non Strategic' END AS PartnerFlag,
         CASE WHEN round(u.BrokerageUsd) > 1000000 THEN 'US$ 1m plus'
              WHEN round(u.BrokerageUsd) > 500000 THEN 'US$ 500k to US$ 1m'
              WHEN round(u.BrokerageUsd) > 100000 THEN 'US$ 100k to US$ 500k'
              WHEN round(u.BrokerageUsd) > 50000 THEN 'US$ 50k to US$ 100k'
              WHEN round(u.BrokerageUsd) > 25000 THEN 'US$ 25k to US$ 50k'
              ELSE 'US$ 0k to US$ 25k' END AS BrokerageBand
  FROM silver_union u
  LEFT JOIN baseline_map b ON b.ClientKey = trim(u.ClientId)
)"""

CONSOLIDATED_BILLING_SQL = _with(*ALL_SILVER_CTES, CONSOLIDATED_CTE) + "SELECT * FROM consolidated"


def with_consolidated(select: str) -> str:
    """A reference query over the consolidated billing rows (CTE ``consolidated``)."""
    return _with(*ALL_SILVER_CTES, CONSOLIDATED_CTE) + select
