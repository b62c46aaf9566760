"""Edge cases of the column functions and small operators, on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions import columns as C
from tessera.operators import audit, shape
from tessera.operators.profile import cardinality_profile


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_cleanse_string(spark):
    assert one(spark, C.cleanse_string, " a\tb  c ") == "AB C"
    assert one(spark, C.cleanse_string, None) == ""


def test_strip_to_null(spark):
    assert one(spark, C.strip_to_null, "'1-5 ") == "1-5"
    assert one(spark, C.strip_to_null, "'") is None


def test_safe_number(spark):
    assert one(spark, C.safe_number, "abc") == 0.0
    assert one(spark, C.safe_number, None) is None
    assert one(spark, C.safe_number, "1,200") == 1200.0
    assert one(spark, C.safe_number, "NaN") == 0.0


def test_parse_money(spark):
    assert one(spark, C.parse_money, "$1, 234.50") == 1234.5
    assert one(spark, C.parse_money, "") == 0.0
    assert one(spark, C.parse_money, None) == 0.0


def test_parse_dates(spark):
    assert one(spark, C.parse_date, "20240105") == dt.date(2024, 1, 5)
    assert one(spark, C.parse_date, "2024-01-05") == dt.date(2024, 1, 5)
    assert one(spark, C.parse_date, "junk") is None
    assert one(spark, C.parse_date, "20240230") is None
    assert one(spark, C.parse_date, "2024") is None
    assert one(spark, C.parse_schedule_date, "Thu 12/04/25") == dt.date(2025, 12, 4)
    assert one(spark, C.parse_schedule_date, "NA") is None


def test_week_and_fiscal(spark):
    weeks = [one(spark, C.week_of_year, d, "date") for d in (dt.date(2025, 12, 29), dt.date(2026, 1, 1),
                                                              dt.date(2026, 1, 5))]
    assert weeks == [53, 1, 2]

    def label(c):
        return C.fiscal_label(C.fiscal_year(c))

    assert one(spark, label, dt.date(2025, 6, 30), "date") == "FY25"
    assert one(spark, label, dt.date(2025, 7, 1), "date") == "FY26"


def test_due_horizon(spark):
    got = [one(spark, C.due_horizon, d, "int") for d in (-1, 0, 30, 31, 91, None)]
    assert got == ["Overdue", "Next 30 Days", "Next 30 Days", "Next 60 Days", "Beyond 90 Days", None]


def test_compose_key_null_part(spark):
    df = spark.createDataFrame([("a", None), ("a", "b")], "x string, y string")
    assert [r[0] for r in df.select(C.compose_key(["x", "y"], "+")).collect()] == [None, "a+b"]


def test_default_term_dates_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date")
    assert df.select(F.add_months("d", 12)).first()[0] == dt.date(2025, 2, 28)


def test_cardinality_categories(spark):
    rows = [(None, i % 100 if i < 95 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "empty string, v int")
    got = {r["ColumnName"]: r["Category"] for r in cardinality_profile(df, "t").collect()}
    assert got == {"empty": "CONSTANT", "v": "HIGH"}


def test_fk_integrity_counts_child_once(spark):
    child = spark.createDataFrame([(1,)], "k bigint")
    parent = spark.createDataFrame([(1,), (1,)], "k bigint")
    r = audit.fk_integrity(child, "k", parent, "k").first()
    assert (r["Total"], r["Matched"], r["Unknown"], r["Orphaned"]) == (1, 1, 0, 0)


def test_fanout_boundaries(spark):
    rows = [(1,)] * 50 + [(2,)] * 51 + [(3,)] + [(None,)]
    got = {r["Bucket"]: (r["Keys"], r["Rows"]) for r in audit.fanout_histogram(
        spark.createDataFrame(rows, "k bigint"), "k").collect()}
    assert got == {"11-50": (1, 50), "50+": (1, 51), "1": (1, 1)}


def test_first_per_key_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(1000)] + [("cold", 5, "x"), (None, 1, "n")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = {r["k"]: r["v"] for r in shape.first_per_key(df, ["k"], [F.col("o")]).collect()}
    assert got == {"hot": "v0", "cold": "x", None: "n"}


def test_sanitize_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, `a b` int")
    try:
        shape.sanitize_names(df)
        raised = False
    except ValueError:
        raised = True
    assert raised
    ok = spark.createDataFrame([(1,)], "`Brok Prem.` int")
    assert shape.sanitize_names(ok).columns == ["Brok_Prem_"]


def test_split_rows_loses_nothing(spark):
    df = spark.createDataFrame([(dt.date(2015, 1, 1),), (dt.date(2021, 1, 1),), (None,)], "d date")
    yes, no = shape.split_rows(df, F.col("d").between(F.lit("2010-01-01").cast("date"),
                                                      F.lit("2019-12-31").cast("date")))
    assert yes.count() == 1 and no.count() == 2


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([("USD", 1.0, None)], "ccy string, `2018` double, `2019` double")
    rows = shape.unpivot(df, ["ccy"]).collect()
    assert sorted((r["Name"], r["Value"]) for r in rows) == [("2018", 1.0), ("2019", None)]
