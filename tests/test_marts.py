"""Mart jobs on small made-up extracts (all names and values are invented for the tests)."""

import datetime as dt

from tessera.operators.numbering import record_id, surrogate_key
from tessera.plans import marts
from pyspark.sql import functions as F


def test_dim_date_default_range(spark):
    cal = marts.dim_date(spark, as_of="2026-01-07")
    assert cal.columns == marts.DIM_DATE_COLUMNS
    rows = {r["Date"]: r for r in cal.collect()}
    assert len(rows) == 395
    r = rows[dt.date(2025, 12, 29)]
    assert (r["DateKey"], r["WeekNumber"], r["FiscalYearLabel"], r["Quarter"], r["MonthName"]) == \
        (20251229, 53, "FY26", "Q4", "December")
    assert rows[dt.date(2026, 1, 5)]["IsWTD"] and not rows[dt.date(2026, 1, 4)]["IsWTD"]
    assert rows[dt.date(2025, 7, 1)]["IsYTD"] and not rows[dt.date(2025, 6, 30)]["IsYTD"]


def test_dim_clients_keeps_raw_spellings(spark):
    quotes = spark.createDataFrame([("Acme", "'1-5 "), ("ACME ", "'6-10"), ("", "x"), (None, None)],
                                   "Insured string, NumberOfEmployees string")
    sales = spark.createDataFrame(
        [("ACME", " 1 ", "High St ", "Town", "nsw", "2000 ", "G1", "Trade", 10.5)],
        "`Insured Name` string, `Street No_` string, `Street Name` string, `City/Suburb` string, State string, "
        "Postcode string, GNAF string, Occupation_ string, Revenue double")
    out = marts.dim_clients(quotes, sales).orderBy("ClientKey").collect()
    assert [r["InsuredName"] for r in out] == ["ACME", "ACME"]
    assert [r["ClientKey"] for r in out] == [1, 2]
    assert {r["EmployeeRange"] for r in out} == {"1-5", "6-10"}
    assert out[0]["State"] == "NSW" and out[0]["StreetNumber"] == "1"


def test_fact_issues_and_change_orders_blank_keys(spark):
    issues = spark.createDataFrame(
        [("  ", dt.date(2025, 1, 1), None, "Open", "d", "r"), ("T1", dt.date(2025, 1, 1), None, " Open ", "d", "r"),
         ("T2", dt.date(2025, 1, 1), dt.date(2025, 1, 11), "Closed", "d", "r")],
        "`Ticket Number` string, Date date, `Date Fixed` date, Status string, Description string, Reporter string")
    got = {r["TicketNumber"]: (r["IsOpen"], r["DaysOpen"]) for r in marts.fact_issues(issues, "2025-01-31").collect()}
    assert got == {"T1": (True, 30), "T2": (False, 10)}
    changes = spark.createDataFrame(
        [("  ", "x", None, None), (None, "y", "Completed", 5.0), ("CR1", "z", "Cancelled", None)],
        "`Change Request Number` string, `Change Request` string, Status string, `Approved Cost` double")
    for c in ["Requirements and Acceptance Criteria", "Approved date", "Target Release Date to UAT",
              "Release Date _Actual Release to Prod_", "Cost Type", "% Completion | Time and Materials", "Due date"]:
        changes = changes.withColumn(c, F.lit(None).cast("string"))
    got = {r["ChangeRequestNumber"]: (r["IsOpen"], float(r["ApprovedCost"]))
           for r in marts.fact_change_orders(changes).collect()}
    assert got == {"": (True, 0.0), "CR1": (False, 0.0)}


def test_fact_sales_and_quotes(spark):
    sales = spark.createDataFrame(
        [("P1", dt.date(2025, 1, 1), "New", "INV1", " Policy ", 1.0, 2.0, None),
         ("P1", dt.date(2025, 1, 1), "New", "INV1", "Motor", None, 2.0, 0.5)],
        "`Policy Number` string, `Transaction Date` date, `Transaction Type` string, "
        "`Invoice Number / Closing Reference` string, `Risk Class` string, `Base Premium` double, TOTAL double, "
        "Commission double")
    out = marts.fact_sales(sales).collect()
    assert len(out) == 1 and out[0]["ProductClass"] == "Motor" and float(out[0]["BasePremium"]) == 0.0
    quotes = spark.createDataFrame(
        [("A", "Q2", "Yes", "$1,000"), ("A", "Q1", None, " $2, 500.50"), ("A", "Q3", "No", None)],
        "QuoteType string, QuoteReference string, TestData string, BasePremium string")
    for c in ["CreationDate", "LastModifiedDate", "PolicyNumber", "QuoteStatus", "TotalPremium"]:
        quotes = quotes.withColumn(c, F.lit(None).cast("string"))
    got = [(r["QuoteReference"], float(r["BasePremium"])) for r in marts.fact_quotes(quotes).collect()]
    assert got == [("Q1", 2500.5), ("Q3", 0.0)]


def test_fact_project_tasks(spark):
    rows = [("Design", "Mon 01/06/25", "Fri 01/10/25", None, "01/08/25", "5 days?", "Yes", "0.5", None),
            ("Build", "NA", "", "Thu 02/06/25", None, "2 wks", "No", None, None),
            ("  ", None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "`Task Name` string, Start string, Finish string, `Actual Finish` string, "
                                     "`Baseline Deliverable Finish` string, Duration string, Critical string, "
                                     "`% Complete` string, Predecessors string")
    for c in ["Baseline Deliverable Start", "Task Mode", "Resource Names", "Notes"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = {r["TaskName"]: r for r in marts.fact_project_tasks(df, "2025-01-06").collect()}
    d = got["Design"]
    assert (d["Start"], d["EffectiveFinish"], d["Duration"], d["ActualDuration"]) == \
        (dt.date(2025, 1, 6), dt.date(2025, 1, 10), 5.0, 4.0)
    assert (d["IsCritical"], d["IsDelayed"], d["MilestoneHorizon"], d["DaysUntilFinish"]) == \
        (True, True, "Next 30 Days", 4)
    b = got["Build"]
    assert (b["Start"], b["EffectiveFinish"], b["Duration"], b["IsDelayed"]) == (None, dt.date(2025, 2, 6), None, None)
    assert set(got) == {"Design", "Build"}


def test_surrogate_key_gapless_under_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    for parts in (1, 3, 17):
        keys = surrogate_key(df.repartition(parts), "k", [F.col("v")], partitions=parts).collect()
        assert sorted(r["k"] for r in keys) == list(range(1, 5001))
        assert all(r["k"] == r["v"] + 1 for r in keys)


def test_record_id_hot_group_split_over_partitions(spark):
    rows = [("hot", i) for i in range(3000)] + [("a", i) for i in range(5)] + [("b", 1), ("b", 1)]
    df = spark.createDataFrame(rows, "g string, o int")
    out = record_id(df, "rid", "g", [F.col("o")], partitions=7).collect()
    by = {}
    for r in out:
        by.setdefault(r["g"], []).append((r["o"], r["rid"]))
    assert sorted(x[1] for x in by["hot"]) == list(range(1, 3001))
    assert all(o + 1 == rid for o, rid in by["hot"])
    assert sorted(x[1] for x in by["b"]) == [1, 2]
