"""Jobs that write: reruns give the same tables, splits lose nothing, the backlog appends once."""

import glob
import logging
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from tessera.plans.billing import BillingInputs
from tessera.plans import billing, feeds, star
from tessera.sources.tables import MissingTableError, TableSource, export_csv, read_csv_export
from tests.conftest import rows_of_spark


def test_run_feed_reports_and_reruns(spark, odd, tmp_path):
    target = str(tmp_path / "india_silver")
    first = feeds.run_feed(spark, odd, "India", target)
    table1 = rows_of_spark(spark.read.parquet(target))
    second = feeds.run_feed(spark, odd, "India", target)
    assert first == second
    assert first["read"] >= first["kept"] and first["written"] >= first["kept"]
    assert rows_of_spark(spark.read.parquet(target)) == table1
    assert sum(table1.values()) == first["written"]


def test_missing_source_table_fails(spark, tmp_path):
    with pytest.raises(MissingTableError):
        feeds.india_billing_silver(spark, str(tmp_path))


def test_missing_department_column_skips_filter(spark, caplog):
    df = spark.createDataFrame([("a",)], "x string")
    with caplog.at_level(logging.WARNING):
        assert feeds.filter_if_present(df, "department", lambda c: c != "EB").count() == 1
    assert "department" in caplog.text


def test_consolidated_split_holds_every_row_once(spark, odd, tmp_path):
    hist, cur = str(tmp_path / "historic"), str(tmp_path / "current")
    billing.run_consolidated_billing(spark, odd, hist, cur)
    h, c = spark.read.parquet(hist), spark.read.parquet(cur)
    all_rows = billing.consolidated_billing(spark, odd)
    assert rows_of_spark(h.unionByName(c)) == rows_of_spark(all_rows)
    assert h.filter(~F.col("InvoiceDate").between("2010-01-01", "2019-12-31")).count() == 0
    assert c.filter(F.col("InvoiceDate").between("2010-01-01", "2019-12-31")).count() == 0
    historic_rows = rows_of_spark(h)
    billing.run_consolidated_billing(spark, odd, hist, cur)
    assert rows_of_spark(spark.read.parquet(hist)) == historic_rows


def test_backlog_appends_once(spark, odd, tmp_path):
    sheets = str(tmp_path / "map_sheets")
    spark.read.parquet(f"{odd}/map_sheets.parquet").write.parquet(sheets)
    before = spark.read.parquet(sheets).count()
    appended = billing.run_mapping_backlog(spark, odd, str(tmp_path / "backlog1"), sheets)
    assert appended > 0
    assert spark.read.parquet(sheets).count() == before + appended
    # keys of one sheet that differ only by case or outer spaces are appended once
    backlog = spark.read.parquet(str(tmp_path / "backlog1"))
    sheet = F.when(F.col("Mapping") == "product", F.col("Feed")).otherwise(F.col("Mapping"))
    assert backlog.select(sheet, F.upper(F.trim("Key"))).distinct().count() == appended
    again = billing.run_mapping_backlog(spark, odd, str(tmp_path / "backlog2"), sheets)
    assert again == 0
    dupes = spark.read.parquet(sheets).groupBy("file_name", "sheet", "row_no").count().filter("count > 1")
    assert dupes.count() == 0


def test_star_tables_written(spark, odd, tmp_path):
    report = {(r["TableName"], r["KeyColumn"]): r.asDict() for r in star.run_star(spark, odd, str(tmp_path)).collect()}
    dim = spark.read.parquet(str(tmp_path / "client_dimension"))
    fact = spark.read.parquet(str(tmp_path / "billing_fact"))
    keys = sorted(r[0] for r in dim.select("ClientKey").collect())
    assert keys == list(range(1, len(keys) + 1))
    assert fact.filter(F.col("ClientKey").isNotNull()).join(dim, "ClientKey", "left_anti").count() == 0
    assert spark.read.parquet(str(tmp_path / "policy_party_bridge")).count() > 0
    details = spark.read.parquet(str(tmp_path / "transaction_fact"))
    assert sorted(report) == [("billing_fact", "ClientKey"), ("client_dimension", "ClientKey"), ("policy_dimension", "PolicyKey"),
                              ("product_dimension", "ProductKey"), ("transaction_fact", "PolicyKey"), ("transaction_fact", "ProductKey")]
    assert all(r["OrphanKeys"] == 0 and (r["RepeatedKeys"] == 0) == ("dimension" in r["TableName"]) for r in report.values())
    checks = report["transaction_fact", "PolicyKey"]
    assert checks["Rows"] == spark.read.parquet(f"{odd}/txn_detail.parquet").count()
    assert checks["UnknownKeys"] == details.filter("PolicyKey = -1").count() > 0
    assert report["billing_fact", "ClientKey"]["NullKeys"] == fact.filter("ClientKey IS NULL").count()


def test_billing_fact_keeps_repeated_rows_and_rows_without_a_client(spark):
    schema = ", ".join(f"{c} {dict(feeds.BILLING_SCHEMA)[c]}" for c in star.STAR_COLUMNS)
    day = date(2024, 5, 6)

    def row(client, invoiced):
        return tuple({"ClientId": client, "InvoiceDate": invoiced, "DataSource": "India"}.get(c) for c in star.STAR_COLUMNS)

    rows = spark.createDataFrame([row("b", day), row("b", day), row("a", None), row(None, day)], schema)
    baseline = spark.createDataFrame([("b", "x", None, None, None), (None, "y", None, None, None)],
                                     "ClientKey string, Account string, Industry string, Tier string, Segments string")
    fact = star.build_billing_fact(rows, star.build_client_dimension(rows, baseline))
    found = [tuple(r) for r in fact.select("ClientKey", "InvoiceDateKey").collect()]
    assert sorted(found, key=str) == [(1, None), (2, 20240506), (2, 20240506), (None, 20240506)]


def test_star_fails_on_repeated_keys_and_lost_amounts(spark, odd, tmp_path, monkeypatch):
    right = star.build_transaction_fact
    monkeypatch.setattr(star, "build_transaction_fact", lambda *a: right(*a).filter("TransactionDetailId % 2 = 0"))
    with pytest.raises(ValueError, match="differ"):
        star.run_star(spark, odd, str(tmp_path / "lost"))
    monkeypatch.setattr(star, "surrogate_dimension", lambda t, ident, key: t.select(ident, F.lit(1).cast("bigint").alias(key)))
    with pytest.raises(ValueError, match="policy_dimension"):
        star.run_star(spark, odd, str(tmp_path / "repeated"))
    assert not (tmp_path / "repeated" / "billing_fact").exists()


def test_key_report_tells_keys_apart(spark):
    # made-up keys: one repeated, one null, one unknown, one that the dimension lacks
    fact = spark.createDataFrame([(1,), (1,), (None,), (-1,), (9,)], "k long")
    dimension = spark.createDataFrame([(1,), (2,), (2,)], "k long")
    assert tuple(star.key_report(fact, "f", "k", dimension)) == ("f", "k", 5, 1, 1, 1, None)
    assert tuple(star.key_report(dimension, "d", "k")) == ("d", "k", 3, 0, 0, 0, 1)
    assert tuple(star.key_report(dimension.limit(0), "d", "k")) == ("d", "k", 0, 0, 0, 0, 0)


def test_csv_export_format(spark, tmp_path):
    # Invented rows with a comma, a quote, a line break, an empty string and a null.
    df = spark.createDataFrame([("a,b", 'say "hi"', "line\nbreak", "", None)], "p string, q string, r string, "
                               "s string, t string")
    target = str(tmp_path / "csv")
    export_csv(df, target)
    export_csv(df, target)
    parts = glob.glob(os.path.join(target, "part-*"))
    text = b"".join(open(p, "rb").read() for p in parts)
    assert text.startswith(b"p,q,r,s,t\r\n")
    assert b'"a,b","say ""hi""","line\nbreak","",\r\n' in text
    back = read_csv_export(spark, target, df.schema).collect()
    assert [tuple(r) for r in back] == [("a,b", 'say "hi"', "line\nbreak", "", None)]


def test_table_source_optional(spark, tmp_path):
    assert TableSource(spark, str(tmp_path)).table("nothing", required=False) is None


def test_transtype_samples_one_per_unmapped_type(spark, odd):
    from tessera.plans.billing import BillingInputs, mapping_backlog_rows, unmapped_transtype_samples
    inputs = BillingInputs(spark, odd)
    samples = unmapped_transtype_samples(inputs)
    types = sorted(r[0] for r in samples.select("revenue_type").collect())
    backlog = sorted(r["Key"] for r in mapping_backlog_rows(inputs).filter("Mapping = 'transtype'").collect())
    assert types == backlog


def test_unmapped_products_try_other_sheets(spark, odd):
    found = billing.product_lookup_cascade(spark, odd)
    rows = found.collect()
    backlog = {(r["Feed"], r["Key"]) for r in billing.mapping_backlog(spark, odd).filter("Mapping = 'product'").collect()}
    assert {(r["Feed"], r["Key"]) for r in rows} == backlog and all(r["BillingRows"] > 0 for r in rows)
    sheets = {}
    for r in BillingInputs(spark, odd).maps.product.collect():
        sheets.setdefault((r["Feed"], r["KeyNorm"]), set()).add((r["SubProductClass"], r["Globs"], r["GlobsSplitPc"]))
    order = ["India", "Vietnam", "Japan", "Specialty", "Multi-country"]
    for feed, key in backlog:
        mine = [r for r in rows if (r["Feed"], r["Key"]) == (feed, key)]
        hit = next((f for f in [feed, *order] if (f, mine[0]["CleanKey"]) in sheets), None)
        assert {r["MatchedFeed"] for r in mine} == {hit}
        assert {(r["SubProductClass"], r["Globs"], r["GlobsSplitPc"]) for r in mine} == sheets.get((hit, mine[0]["CleanKey"]), {(None,) * 3})


def test_posting_weeks_and_their_change(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal
    from tessera.plans import audits
    # made-up postings: Mondays 2025-12-22 and 2025-12-29, a gap, and missing values
    days = [("2025-12-23", "USD", 1, 5), ("2025-12-31", "USD", 2, 7), ("2026-01-01", "USD", 2, None), ("2026-01-15", "USD", 3, 1),
            ("2025-12-24", None, 1, 2), (None, "USD", None, 4)]
    rows = [(d and dt.date.fromisoformat(d), c, t, a and Decimal(a)) for d, c, t, a in days]
    spark.createDataFrame(rows, "PostingDate date, Currency string, TransactionId long, Amount decimal(19,4)").write.parquet(str(tmp_path / "txn_detail.parquet"))
    got = {(str(r[0]), r[1]): tuple(r)[2:] for r in audits.weekly_posting_summary(spark, str(tmp_path)).collect()}
    assert got == {("2025-12-22", "USD"): (2025, 52, 1, 1, 5, None), ("2025-12-29", "USD"): (2025, 53, 2, 1, 7, 2),
                   ("2026-01-12", "USD"): (2026, 3, 1, 1, 1, None), ("2025-12-22", None): (2025, 52, 1, 1, 2, None),
                   ("None", "USD"): (None, None, 1, 0, 4, None)}


def test_transaction_fact_keys(spark):
    # made-up rows: a known transaction, one with unknown ids, one without a header, and a null id
    headers = spark.createDataFrame([(1, 30, 7, "2024-02-05", 4), (2, -1, 99, None, -1)],
                                    "TransactionId long, PolicyId long, ProductId long, TransactionDate string, DataSourceInstanceId long")
    headers = headers.withColumn("TransactionDate", F.col("TransactionDate").cast("date"))
    details = spark.createDataFrame([(100, 1), (101, 1), (102, 2), (103, 3), (104, None)], "TransactionDetailId long, TransactionId long")
    details = details.withColumns({"AmountType": F.lit("P"), "Currency": F.lit("USD"), "Amount": F.lit(1), "CorporateAmount": F.lit(2)})
    policies = spark.createDataFrame([(10, 1), (30, 2)], "PolicyId long, PolicyKey long")
    products = spark.createDataFrame([(7, 1)], "ProductId long, ProductKey long")
    got = {r[0]: tuple(r)[2:6] for r in star.build_transaction_fact(details, headers, policies, products).collect()}
    known, unknown = (2, 1, 20240205, 4), (-1, -1, None, -1)
    assert got == {100: known, 101: known, 102: unknown, 103: unknown, 104: unknown}


def test_policy_terms_match_plain_counts(spark, odd):
    import numpy as np
    from tessera.plans import quality
    got = {r["Feed"]: r for r in quality.policy_term_profile(spark, odd).collect()}
    assert list(got) == ["India", "Vietnam", "Japan", "Specialty", "Multi-country"]
    rows = spark.read.parquet(f"{odd}/india_billing.parquet").select("start_date", "expiry_date").collect()
    days = [(r[1] - r[0]).days for r in rows if r[0] and r[1]]
    good, india = [d for d in days if d >= 0], got["India"]
    assert (india["Rows"], india["MissingStart"], india["EndBeforeStart"]) == (
        len(rows), sum(r[0] is None for r in rows), len(days) - len(good))
    assert (india["MinDays"], india["MedianDays"], india["MaxDays"]) == (min(good), np.median(good), max(good))
