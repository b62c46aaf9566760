"""Billing feeds and integrity audits against rows worked out by hand.

All rows are made up for the tests: repeated mapping keys, padded keys, nulls, −1 ids and misspelt constants.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tessera.plans import audits, billing, bronze, feeds

DAY, LEAP, LATER = dt.date(2023, 3, 1), dt.date(2024, 2, 29), dt.date(2023, 9, 30)

# Sheet -> rows below its header. Keys repeat, are padded or differ in case.
SHEETS = {
    ("Insurer Mapping.xlsx", "Insurer"): [["Acme ", "HARBOR GROUP", "L1", "Y"], ["acme", "OTHER", None, "N"], ["Solo", "SOLO GROUP", "L2", None]],
    ("Product Mapping.xlsx", "India"): [[" fire", "Property", "G1", "S1"]],
    ("Product Mapping.xlsx", "Vietnam"): [["Fire", "VnProperty", "G2", None]],
    ("Product Mapping.xlsx", "Japan"): [["火災", "#N/A", "G3", "S3"]],
    ("Product Mapping.xlsx", "Specialty"): [["Retail+Commercial+Marine", "AsiaMarine", "G4", "S4"], ["Marine", "LondonMarine", "G5", "S5"]],
    ("Product Mapping.xlsx", "Multi-country"): [["Fire Reinsurance", "Fac", "G6", "S6"]],
    ("FX Rates.xlsx", "Rates"): [["Currency Code", "2023", "2024"], ["INR", " 0.5 ", None], ["JPY", "0.01", "0.02"], ["HKD", "0.25", "0.25"]],
    ("Insurer Country.xlsx", "Sheet1"): [["vi001", "Acme", "Laos"]],
    ("Branch Country.xlsx", "Sheet1"): [["HK2", "Macau"], ["HK2", None]],
    ("Transaction Type.xlsx", "Sheet1"): [["Fee", "a", "b", "c"], ["FEE ", "d", "e", "f"]],
    ("Client Baseline.xlsx", "Baseline"): [[" IN-7", "Seven", "Steel", "T1", "Big"], ["IN-7 ", "Seven again", None, "T2", None]],
}

# Feed -> raw rows; columns not named are null.
RAW = {
    "india_billing": [
        {"cust_code": "7", "department": "eb", "insurer": " ACME", "policy_type": "FIRE ", "entry_date": DAY, "brok_prem": 5.0, "brokerage": None},
        {"cust_code": "8", "department": "", "insurer": "Acme\t", "policy_type": None, "entry_date": LEAP, "brok_prem": 5.0, "brokerage": 60000.0},
        {"cust_code": "9", "department": "EB", "insurer": "Solo"},
        {"cust_code": "10", "department": None, "insurer": "Solo"},
    ],
    "vietnam_billing": [
        {"client_id": "1", "business_line": "CRB", "insurer_id": "VI001 ", "insurer_name": "solo", "policy_type_name": "fire",
         "client_type": "Reinsurance", "premium_usd": None, "total_brokerage_usd": 25000.5, "issue_date": DAY, "inception_date": LATER},
        {"client_id": None, "business_line": "CRB", "client_type": "reinsurance"},
        {"client_id": "3", "business_line": "CRB "}, {"client_id": "4", "business_line": "crb"}, {"client_id": "5", "business_line": None},
    ],
    "japan_billing": [
        {"client_name": "東", "insurer_name": "Solo ", "insurance_class": "火災", "recurring": "R", "policy_start": "20230301",
         "policy_end": "2023-02-30", "revenue_date": "2023-09-30", "premium_jpy": 1000, "commission_jpy": None},
        {"client_name": "西", "recurring": "r", "policy_start": "未定", "revenue_date": "20230930x", "premium_jpy": 1000, "commission_jpy": 1},
    ],
    "specialty_billing": [
        {"source_name": "Asia.xlsx", "legal_entity": "Hong Kong Ltd", "business_unit": "Retail", "team": "Commercial", "class_of_business": "Marine",
         "uw": "solo", "revenue_type": "fee", "trans_ref": "INVOICE DATE", "party_id": None, "insured_id": "I1", "business_type": "Reinsurance",
         "inception_date": dt.datetime(2023, 3, 1, 23), "created_date": dt.datetime(2023, 9, 30, 1), "gross_bkge_usd_plan": 2.5},
        {"source_name": "London 12046.xlsx", "uw_country": "Qatar", "class_of_business": "marine", "trans_ref": "invoice date", "party_id": "P1",
         "insured_id": "I2", "inception_date": dt.datetime(2023, 3, 1, 23), "created_date": dt.datetime(2023, 9, 30, 1)},
        {"source_name": "London 12046.xlsx", "uw_country": "Japan", "insured_id": "dropped"},
        {"source_name": "Asia.xlsx", "legal_entity": None, "insured_id": "dropped"},
    ],
    "premium_report": [
        {"source_name": "Premium Report HongKong 2023.xlsx", "company": "C", "branch": "B", "client_number": "1", "ins_branch": "HK2",
         "insurer_country": "Old", "risk_description": "fire reinsurance ", "invoice_date": LEAP, "premium": 8.0, "brokerage": None},
        {"source_name": "Premium Report NZ 2023.xlsx", "company": "C", "branch": None, "client_number": "2", "ins_branch": "HK2",
         "insurer_country": "Old", "party_id": "P2", "invoice_date": DAY, "premium": 8.0},
        {"source_name": "Premium Report Australia 2023.xlsx", "line_of_business": "accident", "client_number": "dropped"},
    ],
}


@pytest.fixture(scope="module")
def folder(spark, odd, tmp_path_factory):
    """A source folder that holds the rows above under the real tables' schemas."""
    root = tmp_path_factory.mktemp("billing")
    cells = []
    for (file, sheet), rows in SHEETS.items():
        lines = [["header"] * 5, *rows, [None] * 5]
        cells += [{"file_name": file, "sheet": sheet, "row_no": n, "cells": line} for n, line in enumerate(lines, 1)]
    for name, rows in {**RAW, "map_sheets": cells}.items():
        schema = spark.read.parquet(f"{odd}/{name}.parquet").schema
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def listed(df, columns):
    return sorted((tuple(r) for r in df.select(*columns.split()).collect()), key=str)


def test_india_rows(spark, folder):
    got = listed(feeds.india_billing_silver(spark, folder), "ClientId InsurerName InsurerMapping SubProductClass PremiumUsd BrokerageUsd")
    assert got == [("IN-7", "ACME", "HARBOR GROUP", "Property", 2.5, 0.0), ("IN-7", "ACME", "OTHER", "Property", 2.5, 0.0),
                   ("IN-8", "ACME\t", None, None, 0.0, 0.0)]


def test_vietnam_rows(spark, folder):
    got = listed(feeds.vietnam_billing_silver(spark, folder),
                 "ClientId InsurerCountry InsurerMapping Globs PolicyDescription PremiumUsd BrokerageUsd InvoiceDate FinalDate")
    assert got == [("VN-1", "Laos", "SOLO GROUP", "G2", "Reinsurance", 0.0, 25000.5, DAY, LATER),
                   (None, None, None, None, "null", 0.0, 0.0, None, None)]


def test_japan_rows(spark, folder):
    got = listed(feeds.japan_billing_silver(spark, folder),
                 "ClientId InsurerName InsurerMapping SubProductClass TransactionType InceptionDate ExpiryDate InvoiceDate PremiumUsd BrokerageUsd")
    assert got == [("東", "Solo ", "SOLO GROUP", "OTHERS", "RENEWAL", DAY, None, LATER, 10.0, None),
                   ("西", None, None, None, "r", None, None, None, 0.0, 0.0)]


def test_specialty_rows(spark, folder):
    got = listed(feeds.specialty_billing_silver(spark, folder),
                 "ClientId SystemId SubProductClass RevenueCountry FinalDate PolicyDescription PremiumUsd BrokerageUsd")
    asia = ("I1", "I1", "AsiaMarine", "Singapore", LATER, "Reinsurance", None, 2.5)
    assert got == [asia, asia, ("P1", "I2", "LondonMarine", "London Placements", DAY, "null", None, None)]


def test_specialty_cleansed(spark, folder):
    found = bronze.specialty_billing_cleansed(spark, folder)
    assert "duns_number" not in found.columns and "account_handler" not in found.columns
    got = listed(found, "insured_id uw revenue_type gross_bkge_usd_plan")
    assert got == [("DROPPED", "", "", 0.0), ("DROPPED", "", "", 0.0), ("I1", "SOLO", "FEE", 2.5), ("I2", "", "", 0.0)]


def test_multi_country_rows(spark, folder):
    got = listed(feeds.multi_country_billing_silver(spark, folder),
                 "ClientId SystemId RevenueCountry InsurerCountry SystemProductId ReinsuranceDescription ExpiryDate PremiumUsd BrokerageUsd")
    hong_kong = ("FIRE REINSURANCE", "Reinsurance:Refer to Policy Description", dt.date(2025, 2, 28), 2.0, 0.0)
    assert got == [("CB1", "CB1", "Hong Kong", "Macau", *hong_kong), ("CB1", "CB1", "Hong Kong", "Old", *hong_kong),
                   ("P2", None, None, "Old", "Unknown", "null", dt.date(2024, 3, 1), 0.0, 0.0)]


def test_consolidated_rows(spark, folder):
    rows = billing.consolidated_billing(spark, folder).filter("DataSource IN ('India', 'Vietnam')")
    got = listed(rows, "ClientId BaselineAccount Tier PartnerFlag PremiumUsd BrokerageUsd BrokerageBand")
    low = "US$ 0k to US$ 25k"
    assert got == sorted([
        *(("IN-7", account, tier, flag, 3.0, 0.0, low) for flag in ("Strategic", "Non Strategic")
          for account, tier in (("Seven", "T1"), ("Seven again", "T2"))),
        ("IN-8", None, None, "Non Strategic", 0.0, 0.0, low),
        ("VN-1", None, None, "Non Strategic", 0.0, 25001.0, "US$ 25k to US$ 50k"),
        (None, None, None, "Non Strategic", 0.0, 0.0, low)], key=str)


@pytest.fixture(scope="module")
def warehouse(spark, odd, tmp_path_factory):
    """Two known transactions, an unknown id, an orphan and nulls; transaction 1 has seven detail lines."""
    root = tmp_path_factory.mktemp("warehouse")
    tables = {
        "txn_header": [{"TransactionId": 1, "ProductId": 5, "PolicyId": 10}, {"TransactionId": 2, "ProductId": -1, "PolicyId": 11},
                       {"TransactionId": 3, "ProductId": 6, "PolicyId": None}, {"TransactionId": -1, "ProductId": 5, "PolicyId": -1}],
        "txn_detail": [*({"TransactionId": 1, "Amount": 1} for _ in range(7)), {"TransactionId": 2, "Amount": None},
                       {"TransactionId": 8, "Amount": 3}, {"TransactionId": 8, "Amount": None}, {"TransactionId": None, "Amount": 9}],
        "invoice": [{"TransactionId": i} for i in (1, 1, 2, 3, -1, None, 9)],
        "product": [{"ProductId": 5}, {"ProductId": -1}],
        "policy": [{"PolicyId": 10, "PolicyKey": "a"}, {"PolicyId": 12, "PolicyKey": "a "}, {"PolicyId": 13, "PolicyKey": None}],
    }
    for name, rows in tables.items():
        schema = spark.read.parquet(f"{odd}/{name}.parquet").schema
        amounts = [tuple(Decimal(v) if c == "Amount" and v is not None else v for c in schema.names for v in [r.get(c)]) for r in rows]
        spark.createDataFrame(amounts, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize(("audit", "want"), [
    (audits.invoice_transaction_integrity, [(7, 4, 2, 1, 57.14)]),
    (audits.transactions_with_invoices, [(4, 4, 0, 100.0)]),
    (audits.invoices_per_transaction, [("1", 4, 4), ("2-5", 1, 2)]),
    (audits.invoice_product_reachability, [(7, 5, 4, 3, 42.86)]),
    (audits.transaction_policy_integrity, [(4, 1, 2, 1, 25.0)]),
    (audits.orphan_details, [(2, 1, 1, Decimal(3))]),
    (audits.headers_without_details, [(4, 2, 2)]),
    (audits.details_per_header, [("1", 1, 1), ("2-5", 1, 2), ("6-10", 1, 7)]),
    (audits.policy_key_uniqueness, [("PolicyId", 3, 3, 0, 1.0, "UNIQUE"), ("PolicyKey", 3, 2, 1, 1.5, "NOT UNIQUE"),
                                    ("PolicyKey+DataSourceInstanceId", 3, 0, 3, None, "NOT UNIQUE")]),
])
def test_audits_of_a_few_rows(spark, warehouse, audit, want):
    assert sorted(tuple(r) for r in audit(spark, warehouse).collect()) == want
