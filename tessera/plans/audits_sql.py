"""DuckDB reference SQL for the warehouse audits, over the raw tables as views."""

POLICY_KEY_UNIQUENESS_SQL = """
WITH t AS (
  SELECT count(*) AS total,
    count(DISTINCT PolicyId) AS d1, count(*) FILTER (WHERE PolicyId IS NULL) AS n1,
    count(DISTINCT PolicyKey) AS d2, count(*) FILTER (WHERE PolicyKey IS NULL) AS n2,
    count(DISTINCT (PolicyKey, DataSourceInstanceId)) FILTER (WHERE PolicyKey IS NOT NULL AND DataSourceInstanceId IS NOT NULL) AS d3,
    count(*) FILTER (WHERE PolicyKey IS NULL OR DataSourceInstanceId IS NULL) AS n3
  FROM policy),
k AS (
  SELECT 'PolicyId' AS KeyName, total, d1 AS d, n1 AS n FROM t
  UNION ALL SELECT 'PolicyKey', total, d2, n2 FROM t
  UNION ALL SELECT 'PolicyKey+DataSourceInstanceId', total, d3, n3 FROM t)
SELECT KeyName, total AS TotalRows, d AS DistinctKeys, n AS NullKeys,
       round(total / nullif(d, 0), 4) AS RowsPerKey,
       CASE WHEN d = total AND n = 0 THEN 'UNIQUE' ELSE 'NOT UNIQUE' END AS Verdict
FROM k
"""

POLICIES_PER_SOURCE_SQL = """
SELECT p.DataSourceInstanceId, d.DataSourceInstanceName, p.PolicyRows, p.DistinctPolicyKeys,
       round(100.0 * p.PolicyRows / sum(p.PolicyRows) OVER (), 2) AS Share
FROM (SELECT DataSourceInstanceId, count(*) AS PolicyRows, count(DISTINCT PolicyKey) AS DistinctPolicyKeys
      FROM policy GROUP BY 1) p
LEFT JOIN data_source d USING (DataSourceInstanceId)
"""

POLICY_DUPLICATES_WITHIN_SOURCE_SQL = """
SELECT DataSourceInstanceId, count(*) AS DuplicateKeys, sum(n) AS DuplicateRows, max(n) AS MaxRowsPerKey
FROM (SELECT DataSourceInstanceId, PolicyKey, count(*) AS n FROM policy WHERE PolicyKey IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) > 1)
GROUP BY 1
"""


def _fk_sql(child: str, ckey: str, parent: str, pkey: str) -> str:
    return f"""
SELECT count(*) AS Total,
  count(*) FILTER (WHERE c.{ckey} IS NOT NULL AND c.{ckey} <> -1 AND p.k IS NOT NULL) AS Matched,
  count(*) FILTER (WHERE c.{ckey} IS NULL OR c.{ckey} = -1) AS Unknown,
  count(*) FILTER (WHERE c.{ckey} IS NOT NULL AND c.{ckey} <> -1 AND p.k IS NULL) AS Orphaned,
  round(100.0 * count(*) FILTER (WHERE c.{ckey} IS NOT NULL AND c.{ckey} <> -1 AND p.k IS NOT NULL)
        / nullif(count(*), 0), 2) AS Pct
FROM {child} c LEFT JOIN (SELECT DISTINCT {pkey} AS k FROM {parent}) p ON p.k = c.{ckey}
"""


INVOICE_TRANSACTION_INTEGRITY_SQL = _fk_sql("invoice", "TransactionId", "txn_header", "TransactionId")
TRANSACTION_POLICY_INTEGRITY_SQL = _fk_sql("txn_header", "PolicyId", "policy", "PolicyId")
PRODUCT_KEY_INTEGRITY_SQL = _fk_sql("txn_header", "ProductId", "product", "ProductId")

TRANSACTIONS_WITH_INVOICES_SQL = """
SELECT count(*) AS Total, count(*) FILTER (WHERE TransactionId IN (SELECT TransactionId FROM invoice WHERE TransactionId IS NOT NULL)) AS WithInvoice,
       count(*) - count(*) FILTER (WHERE TransactionId IN (SELECT TransactionId FROM invoice WHERE TransactionId IS NOT NULL)) AS WithoutInvoice,
       round(100.0 * count(*) FILTER (WHERE TransactionId IN (SELECT TransactionId FROM invoice WHERE TransactionId IS NOT NULL)) / nullif(count(*), 0), 2) AS Pct
FROM txn_header
"""

POLICIES_WITHOUT_TRANSACTIONS_SQL = """
SELECT count(*) AS Policies,
       count(*) FILTER (WHERE PolicyId IN (SELECT PolicyId FROM txn_header WHERE PolicyId IS NOT NULL)) AS WithTransactions,
       count(*) - count(*) FILTER (WHERE PolicyId IN (SELECT PolicyId FROM txn_header WHERE PolicyId IS NOT NULL)) AS WithoutTransactions
FROM policy
"""

HEADERS_WITHOUT_DETAILS_SQL = """
SELECT count(*) AS Headers,
       count(*) FILTER (WHERE TransactionId IN (SELECT TransactionId FROM txn_detail WHERE TransactionId IS NOT NULL)) AS WithDetails,
       count(*) - count(*) FILTER (WHERE TransactionId IN (SELECT TransactionId FROM txn_detail WHERE TransactionId IS NOT NULL)) AS WithoutDetails
FROM txn_header
"""


def _fanout_sql(child: str, key: str) -> str:
    return f"""
SELECT CASE WHEN n = 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 10 THEN '6-10' WHEN n <= 50 THEN '11-50' ELSE '50+' END AS Bucket,
       count(*) AS Keys, sum(n) AS Rows
FROM (SELECT {key}, count(*) AS n FROM {child} WHERE {key} IS NOT NULL GROUP BY 1)
GROUP BY 1
"""


INVOICES_PER_TRANSACTION_SQL = _fanout_sql("invoice", "TransactionId")
DETAILS_PER_HEADER_SQL = _fanout_sql("txn_detail", "TransactionId")

INVOICE_PRODUCT_REACHABILITY_SQL = """
WITH j AS (
  SELECT i.TransactionId, h.TransactionId AS hid, h.ProductId, p.ProductId AS pid
  FROM invoice i
  LEFT JOIN txn_header h ON h.TransactionId = i.TransactionId
  LEFT JOIN (SELECT DISTINCT ProductId FROM product) p ON p.ProductId = h.ProductId
)
SELECT count(*) AS Total, count(hid) AS WithTransaction,
       count(*) FILTER (WHERE hid IS NOT NULL AND ProductId IS NOT NULL AND ProductId <> -1) AS WithProduct,
       count(*) FILTER (WHERE hid IS NOT NULL AND ProductId IS NOT NULL AND ProductId <> -1 AND pid IS NOT NULL) AS WithKnownProduct,
       round(100.0 * count(*) FILTER (WHERE hid IS NOT NULL AND ProductId IS NOT NULL AND ProductId <> -1 AND pid IS NOT NULL)
             / nullif(count(*), 0), 2) AS Pct
FROM j
"""

INVOICE_DIMENSION_REACHABILITY_SQL = """
WITH j AS (
  SELECT h.* FROM invoice i LEFT JOIN txn_header h ON h.TransactionId = i.TransactionId
), a AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE PolicyId IS NOT NULL AND PolicyId <> -1) AS u1,
    count(*) FILTER (WHERE ProductId IS NOT NULL AND ProductId <> -1) AS u2,
    count(*) FILTER (WHERE GlobalProductClass IS NOT NULL AND GlobalProductClass <> '-1') AS u3,
    count(*) FILTER (WHERE GlobalFinancialGeographyId IS NOT NULL AND GlobalFinancialGeographyId <> -1) AS u4,
    count(*) FILTER (WHERE GlobalFinancialSegmentId IS NOT NULL AND GlobalFinancialSegmentId <> -1) AS u5
  FROM j)
SELECT 'PolicyId' AS Attribute, total AS Total, u1 AS Usable, round(100.0 * u1 / nullif(total, 0), 2) AS Pct FROM a
UNION ALL SELECT 'ProductId', total, u2, round(100.0 * u2 / nullif(total, 0), 2) FROM a
UNION ALL SELECT 'GlobalProductClass', total, u3, round(100.0 * u3 / nullif(total, 0), 2) FROM a
UNION ALL SELECT 'GlobalFinancialGeographyId', total, u4, round(100.0 * u4 / nullif(total, 0), 2) FROM a
UNION ALL SELECT 'GlobalFinancialSegmentId', total, u5, round(100.0 * u5 / nullif(total, 0), 2) FROM a
"""

TABLE_GRAIN_COUNTS_SQL = """
SELECT 'txn_header' AS TableName, 'TransactionId' AS KeyName, count(*) AS Rows, count(DISTINCT TransactionId) AS DistinctKeys,
       count(*) FILTER (WHERE TransactionId IS NULL) AS NullKeys FROM txn_header
UNION ALL SELECT 'txn_detail', 'TransactionId', count(*), count(DISTINCT TransactionId), count(*) FILTER (WHERE TransactionId IS NULL) FROM txn_detail
UNION ALL SELECT 'invoice', 'TransactionId', count(*), count(DISTINCT TransactionId), count(*) FILTER (WHERE TransactionId IS NULL) FROM invoice
UNION ALL SELECT 'policy', 'PolicyId', count(*), count(DISTINCT PolicyId), count(*) FILTER (WHERE PolicyId IS NULL) FROM policy
"""

ORPHAN_DETAILS_SQL = """
SELECT count(*) FILTER (WHERE d.TransactionId IS NOT NULL AND h.TransactionId IS NULL) AS OrphanRows,
       count(DISTINCT d.TransactionId) FILTER (WHERE d.TransactionId IS NOT NULL AND h.TransactionId IS NULL) AS OrphanKeys,
       count(*) FILTER (WHERE d.TransactionId IS NULL) AS NullKeyRows,
       CAST(sum(d.Amount) FILTER (WHERE d.TransactionId IS NOT NULL AND h.TransactionId IS NULL) AS DECIMAL(38,4)) AS OrphanAmount
FROM txn_detail d LEFT JOIN (SELECT DISTINCT TransactionId FROM txn_header) h ON h.TransactionId = d.TransactionId
"""

DETAIL_QUALITY_REPORT_SQL = """
WITH h AS (SELECT DISTINCT TransactionId FROM txn_header)
SELECT 'row_count' AS "Check", CAST(count(*) AS DECIMAL(38,4)) AS Value FROM txn_detail
UNION ALL SELECT 'null_keys', CAST(count(*) AS DECIMAL(38,4)) FROM txn_detail WHERE TransactionId IS NULL
UNION ALL SELECT 'orphan_keys', CAST(count(*) AS DECIMAL(38,4)) FROM txn_detail d
  WHERE d.TransactionId IS NOT NULL AND d.TransactionId NOT IN (SELECT TransactionId FROM h)
UNION ALL SELECT 'duplicate_keys', CAST(count(*) AS DECIMAL(38,4)) FROM
  (SELECT TransactionDetailId FROM txn_detail GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'amount_sum', CAST(sum(Amount) AS DECIMAL(38,4)) FROM txn_detail
"""

TRANSACTION_SUMMARY_BY_POLICY_SQL = """
WITH d AS (SELECT TransactionId, count(*) AS n, sum(Amount) AS amt FROM txn_detail
           WHERE TransactionId IS NOT NULL GROUP BY 1)
SELECT h.PolicyId, count(*) AS Transactions, CAST(coalesce(sum(d.n), 0) AS BIGINT) AS DetailRows,
       CAST(sum(d.amt) AS DECIMAL(38,4)) AS AmountSum,
       min(h.TransactionDate) AS FirstTransactionDate, max(h.TransactionDate) AS LastTransactionDate
FROM txn_header h LEFT JOIN d ON d.TransactionId = h.TransactionId
WHERE h.PolicyId IS NOT NULL
GROUP BY 1
"""

PRODUCT_OVERVIEW_SQL = """
SELECT count(*) AS Rows, count(DISTINCT ProductId) AS ProductIds, count(DISTINCT ProductKey) AS ProductKeys,
       count(DISTINCT GlobalProductClass) AS Classes, count(DISTINCT GlobalProductLine) AS Lines,
       count(DISTINCT GlobalProductId) AS GlobalProducts, count(DISTINCT DataSourceInstanceId) AS Sources
FROM product
"""

TOP_PRODUCT_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Products DESC, GlobalProductClass ASC NULLS FIRST, GlobalProductLine ASC NULLS FIRST) AS INTEGER) AS Rank,
       GlobalProductClass, GlobalProductLine, Products
FROM (SELECT GlobalProductClass, GlobalProductLine, count(*) AS Products FROM product GROUP BY 1, 2)
QUALIFY Rank <= 30
"""

PRODUCT_ATTRIBUTE_COVERAGE_SQL = """
WITH a AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE GlobalProductClassId IS NOT NULL AND GlobalProductClassId <> -1) AS u1,
  count(*) FILTER (WHERE GlobalProductLineId IS NOT NULL AND GlobalProductLineId <> -1) AS u2,
  count(*) FILTER (WHERE GlobalProductId IS NOT NULL AND GlobalProductId <> -1) AS u3,
  count(*) FILTER (WHERE GlobalProductClass IS NOT NULL AND GlobalProductClass <> '-1') AS u4,
  count(*) FILTER (WHERE GlobalProductLine IS NOT NULL AND GlobalProductLine <> '-1') AS u5 FROM product)
SELECT 'GlobalProductClassId' AS Attribute, total AS Total, u1 AS Usable, round(100.0 * u1 / nullif(total, 0), 2) AS Pct FROM a
UNION ALL SELECT 'GlobalProductLineId', total, u2, round(100.0 * u2 / nullif(total, 0), 2) FROM a
UNION ALL SELECT 'GlobalProductId', total, u3, round(100.0 * u3 / nullif(total, 0), 2) FROM a
UNION ALL SELECT 'GlobalProductClass', total, u4, round(100.0 * u4 / nullif(total, 0), 2) FROM a
UNION ALL SELECT 'GlobalProductLine', total, u5, round(100.0 * u5 / nullif(total, 0), 2) FROM a
"""

INVOICE_KEY_COUNTS_SQL = """
SELECT count(*) AS Rows, count(DISTINCT TransactionId) AS Transactions, count(DISTINCT PartyId) AS Parties,
       count(DISTINCT CustomerNumber) AS Customers, count(DISTINCT DocumentNumber) AS Documents,
       count(DISTINCT DataSourceInstanceId) AS Sources
FROM invoice
"""

INVOICE_DOCUMENT_TYPES_SQL = """
SELECT DocumentType, count(*) AS Rows, count(DISTINCT DocumentNumber) AS Documents FROM invoice GROUP BY 1
"""

INVOICE_PARTY_ROLES_SQL = """
SELECT GlobalPartyRole, count(*) AS Rows, count(DISTINCT PartyId) AS Parties FROM invoice GROUP BY 1
"""

INVOICE_AMOUNT_TOTALS_SQL = """
SELECT count(*) AS Rows, CAST(sum(DocumentAmount) AS DECIMAL(38,4)) AS DocumentAmountSum,
       CAST(sum(CorporateAmount) AS DECIMAL(38,4)) AS CorporateAmountSum,
       min(DocumentAmount) AS MinDocumentAmount, max(DocumentAmount) AS MaxDocumentAmount,
       count(*) FILTER (WHERE DocumentAmount < 0) AS NegativeRows, count(*) FILTER (WHERE DocumentAmount = 0) AS ZeroRows,
       count(*) FILTER (WHERE DocumentAmount IS NULL) AS NullRows
FROM invoice
"""

INVOICE_DATE_RANGES_SQL = """
SELECT 'DocumentDate' AS ColumnName, min(DocumentDate) AS MinDate, max(DocumentDate) AS MaxDate,
       count(DISTINCT DocumentDate) AS DistinctDates, count(*) FILTER (WHERE DocumentDate IS NULL) AS NullRows FROM invoice
UNION ALL SELECT 'DocumentDueDate', min(DocumentDueDate), max(DocumentDueDate), count(DISTINCT DocumentDueDate),
       count(*) FILTER (WHERE DocumentDueDate IS NULL) FROM invoice
"""

INVOICE_COMPOSITE_KEY_MATCH_SQL = """
WITH h AS (SELECT TransactionId, DataSourceInstanceId, count(*) AS hn FROM txn_header GROUP BY 1, 2),
j AS (SELECT i.*, h.hn FROM invoice i LEFT JOIN h
      ON h.TransactionId = i.TransactionId AND h.DataSourceInstanceId = i.DataSourceInstanceId)
SELECT count(*) AS Total, count(hn) AS Matched, count(*) - count(hn) AS Orphaned,
       CAST(coalesce(sum(hn), 0) AS BIGINT) AS JoinedRows, round(100.0 * count(hn) / nullif(count(*), 0), 2) AS Pct
FROM j
"""

INVOICE_DUE_HORIZON_SQL = """
SELECT Currency,
  CASE WHEN DocumentDueDate IS NULL THEN NULL
       WHEN DocumentDueDate - DATE '2025-12-31' < 0 THEN 'Overdue'
       WHEN DocumentDueDate - DATE '2025-12-31' <= 30 THEN 'Next 30 Days'
       WHEN DocumentDueDate - DATE '2025-12-31' <= 60 THEN 'Next 60 Days'
       WHEN DocumentDueDate - DATE '2025-12-31' <= 90 THEN 'Next 90 Days'
       ELSE 'Beyond 90 Days' END AS Horizon,
  count(*) AS Rows, CAST(sum(DocumentAmount) AS DECIMAL(38,4)) AS Amount
FROM invoice GROUP BY 1, 2
"""

DETAIL_LOAD_LATENCY_SQL = """
SELECT CASE WHEN lag IS NULL THEN NULL WHEN lag < 0 THEN 'before posting' WHEN lag <= 0 THEN 'same day'
            WHEN lag <= 7 THEN '1-7 days' WHEN lag <= 30 THEN '8-30 days' WHEN lag <= 90 THEN '31-90 days'
            ELSE 'over 90 days' END AS LoadLag,
       count(*) AS Rows, CAST(sum(Amount) AS DECIMAL(38,4)) AS Amount, CAST(max(lag) AS INTEGER) AS MaxLagDays
FROM (SELECT *, CAST(LoadedAt AS DATE) - PostingDate AS lag FROM txn_detail)
GROUP BY 1
"""

INVOICE_INTEGRITY_BY_SOURCE_SQL = """
SELECT i.DataSourceInstanceId, count(*) AS Invoices,
       count(*) FILTER (WHERE i.TransactionId IS NULL OR i.TransactionId = -1) AS Unknown,
       count(*) FILTER (WHERE i.TransactionId IS NOT NULL AND i.TransactionId <> -1 AND h.TransactionId IS NULL) AS Orphaned
FROM invoice i LEFT JOIN (SELECT DISTINCT TransactionId FROM txn_header) h ON h.TransactionId = i.TransactionId
GROUP BY 1
"""

TRANSACTIONS_PER_POLICY_SQL = _fanout_sql("txn_header", "PolicyId")

POLICY_KEY_VARIANTS_SQL = """
SELECT DataSourceInstanceId, upper(trim(PolicyKey)) AS NormalizedKey, count(DISTINCT PolicyKey) AS Spellings,
       count(*) AS Rows
FROM policy WHERE PolicyKey IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT PolicyKey) > 1
"""

FANOUT_HEAVY_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS TableName, '{column}' AS ColumnName, CAST({column} AS VARCHAR) AS KeyValue, count(*) AS Rows,
               count(*) / (SELECT count(*) FROM {table}) AS Share
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) / (SELECT count(*) FROM {table}) > 0.001"""
    for table, column in [("txn_detail", "TransactionId"), ("invoice", "TransactionId"), ("txn_header", "PolicyId"),
                          ("txn_header", "ProductId"), ("premium_report", "client_number")])
