"""DuckDB reference SQL for the registry profiles and the raw-feed checks.

The profiles are stated over the registry's declared schema (table → columns with their
Spark types); each constant is built from that declaration once, at import.
"""

_S, _D, _F, _L, _I, _T, _M, _A = ("string", "date", "double", "bigint", "int", "timestamp_ntz", "decimal(19,4)",
                                  "array<string>")

# Declared schema of the registry tables: column name and Spark type, in table order.
REGISTRY_SCHEMA = {
    "premium_report": [("source_name", _S), ("company", _S), ("branch", _S), ("invoice_no", _S), ("policy_dept", _S),
                       ("ins_branch", _S), ("insurer_name", _S), ("insurer_country", _S), ("client_number", _S),
                       ("client_name", _S), ("risk_description", _S), ("line_of_business", _S),
                       ("account_handler", _S), ("transaction_type", _S), ("policy_description", _S),
                       ("party_id", _S), ("duns_number", _S), ("invoice_date", _D), ("effective_date", _D),
                       ("expiry_date", _D), ("premium", _F), ("brokerage", _F)],
    "india_billing": [("cust_code", _S), ("cust_name", _S), ("rm_name", _S), ("insurer", _S), ("policy_type", _S),
                      ("department", _S), ("policy_no", _S), ("biz_type", _S), ("entry_date", _D), ("start_date", _D),
                      ("expiry_date", _D), ("brok_prem", _F), ("brokerage", _F)],
    "vietnam_billing": [("client_id", _S), ("client_name", _S), ("client_type", _S), ("policy_number", _S),
                        ("policy_type", _S), ("policy_type_name", _S), ("new_renew", _S), ("insurer_id", _S),
                        ("insurer_name", _S), ("manager_id", _S), ("business_line", _S), ("issue_date", _D),
                        ("inception_date", _D), ("expiry_date", _D), ("premium_usd", _F),
                        ("total_brokerage_usd", _F)],
    "japan_billing": [("invoice_no", _S), ("client_name", _S), ("insurer_name", _S), ("insurance_class", _S),
                      ("team_name", _S), ("ae_name", _S), ("policy_no", _S), ("recurring", _S), ("category6", _S),
                      ("policy_start", _S), ("policy_end", _S), ("revenue_date", _S), ("premium_jpy", _L),
                      ("commission_jpy", _L)],
    "specialty_billing": [("source_name", _S), ("legal_entity", _S), ("business_unit", _S), ("department", _S),
                          ("team", _S), ("policy_ref", _S), ("business_type", _S), ("account_handler", _S),
                          ("trans_ref", _S), ("trans_type", _S), ("insured", _S), ("insured_id", _S), ("uw", _S),
                          ("uw_country", _S), ("class_of_business", _S), ("party_id", _S), ("duns_number", _S),
                          ("revenue_type", _S), ("inception_date", _T), ("expiry_date", _T), ("created_date", _T),
                          ("gross_bkge_usd_plan", _F), ("gross_prem_non_tty_usd_plan", _F)],
    "map_sheets": [("file_name", _S), ("sheet", _S), ("row_no", _L), ("cells", _A)],
    "data_source": [("DataSourceInstanceId", _L), ("DataSourceInstanceName", _S)],
    "product": [("ProductId", _L), ("ProductKey", _S), ("GlobalProductClassId", _L), ("GlobalProductLineId", _L),
                ("GlobalProductId", _L), ("GlobalProductClass", _S), ("GlobalProductLine", _S),
                ("DataSourceInstanceId", _L)],
    "policy": [("PolicyId", _L), ("PolicyKey", _S), ("DataSourceInstanceId", _L)],
    "txn_header": [("TransactionId", _L), ("PolicyId", _L), ("ProductId", _L), ("GlobalProductClass", _S),
                   ("GlobalFinancialGeographyId", _L), ("GlobalFinancialSegmentId", _L), ("DataSourceInstanceId", _L),
                   ("TransactionDate", _D)],
    "txn_detail": [("TransactionDetailId", _L), ("TransactionId", _L), ("LineNumber", _I), ("AmountType", _S),
                   ("Currency", _S), ("Amount", _M), ("CorporateAmount", _M), ("PostingDate", _D), ("LoadedAt", _T)],
    "invoice": [("TransactionId", _L), ("PartyId", _L), ("CustomerNumber", _S), ("DocumentNumber", _S),
                ("DataSourceInstanceId", _L), ("DocumentType", _S), ("GlobalPartyRole", _S), ("Currency", _S),
                ("DocumentAmount", _M), ("CorporateAmount", _M), ("DocumentDate", _D), ("DocumentDueDate", _D)],
}
FEED_TABLES = ["india_billing", "vietnam_billing", "japan_billing", "specialty_billing", "premium_report"]
NUMERIC = {_L, _I, _F, _M}
KEY_KINDS = {_S: "text", _L: "number", _I: "number", _D: "date"}


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


# Distinct values (x) of every column that can be a key, with the rows (k) that hold each.
COLUMN_VALUES_SQL = _union([
    f"SELECT '{t}' AS t, '{c}' AS c, '{KEY_KINDS[kind]}' AS kind, CAST({_q(c)} AS VARCHAR) AS x, count(*) AS k FROM {t} WHERE {_q(c)} IS NOT NULL GROUP BY {_q(c)}"
    for t, cols in REGISTRY_SCHEMA.items() for c, kind in cols if kind in KEY_KINDS])

TABLE_OVERVIEW_SQL = _union([f"SELECT '{t}' AS TableName, count(*) AS Rows, CAST({len(cols)} AS INTEGER) AS Columns "
                             f"FROM {t}" for t, cols in REGISTRY_SCHEMA.items()])

NULL_PROFILE_SQL = _union([
    f"SELECT '{t}' AS TableName, '{c}' AS ColumnName, '{typ}' AS DataType, "
    f"round(100.0 * count(*) FILTER (WHERE {_q(c)} IS NULL) / count(*), 1) AS NullPct FROM {t} HAVING count(*) > 0"
    for t, cols in REGISTRY_SCHEMA.items() for c, typ in cols])

CARDINALITY_PROFILE_SQL = "SELECT *, CASE WHEN Ratio > 0.95 THEN 'UNIQUE KEY' WHEN Ratio > 0.5 THEN 'HIGH' " \
    "WHEN DistinctValues > 20 THEN 'MEDIUM' WHEN DistinctValues > 1 THEN 'LOW' ELSE 'CONSTANT' END AS Category " \
    "FROM (SELECT *, DistinctValues / Rows AS Ratio FROM (" + _union([
        f"SELECT '{t}' AS TableName, '{c}' AS ColumnName, count(*) AS Rows, count(DISTINCT {_q(c)}) AS DistinctValues "
        f"FROM {t} HAVING count(*) > 0"
        for t, cols in REGISTRY_SCHEMA.items() for c, _ in cols]) + "))"

DATE_PROFILE_SQL = _union([
    f"SELECT '{t}' AS TableName, '{c}' AS ColumnName, CAST(min({_q(c)}) AS TIMESTAMP) AS MinValue, "
    f"CAST(max({_q(c)}) AS TIMESTAMP) AS MaxValue, count(DISTINCT {_q(c)}) AS DistinctValues, "
    f"count(*) FILTER (WHERE {_q(c)} IS NULL) AS NullRows FROM {t}"
    for t, cols in REGISTRY_SCHEMA.items() for c, typ in cols if typ in (_D, _T)])

NUMERIC_PROFILE_SQL = _union([
    f"SELECT '{t}' AS TableName, '{c}' AS ColumnName, count({_q(c)}) AS Count, avg(CAST({_q(c)} AS DOUBLE)) AS Mean, "
    f"CASE WHEN count({_q(c)}) >= 2 THEN stddev_samp(CAST({_q(c)} AS DOUBLE)) END AS StdDev, "
    f"CAST(min({_q(c)}) AS DOUBLE) AS Min, CAST(max({_q(c)}) AS DOUBLE) AS Max FROM {t}"
    for t, cols in REGISTRY_SCHEMA.items() for c, typ in cols if typ in NUMERIC])

VALUE_DISTRIBUTIONS_SQL = _union([
    f"SELECT '{t}' AS TableName, '{c}' AS ColumnName, {_q(c)} AS Value, count(*) AS Rows FROM {t} "
    f"WHERE (SELECT count(DISTINCT {_q(c)}) FROM {t}) BETWEEN 2 AND 25 GROUP BY {_q(c)}"
    for t, cols in REGISTRY_SCHEMA.items() for c, typ in cols if typ == _S])

NULL_TOKEN_CENSUS_SQL = _union([
    f"SELECT '{t}' AS TableName, '{c}' AS ColumnName, count(*) AS Rows, "
    f"count(*) FILTER (WHERE {_q(c)} IS NULL) AS Nulls, count(*) FILTER (WHERE trim({_q(c)}) = '') AS Empty, "
    f"count(*) FILTER (WHERE lower(trim({_q(c)})) = 'null') AS NullWord FROM {t}"
    for t in FEED_TABLES for c, typ in REGISTRY_SCHEMA[t] if typ == _S])

PREMIUM_REPORT_SANITIZED_NAMES_SQL = "SELECT * FROM premium_report"
