"""Generic operators on rows built here (names and values are invented for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions import columns as C
from tessera.operators import audit
from tessera.operators.lookups import LookupStage, cascade_lookup, split_join, unmapped_keys
from tessera.plans import marts, star


def test_summaries_and_counts(spark):
    df = spark.createDataFrame([(1.004, "a"), (2.0, "a"), (None, None)], "x double, k string")
    s = audit.summarize(df, ["x"]).first()
    assert (s["Rows"], s["xSum"], s["xMin"], s["xMax"]) == (3, 3.0, 1.004, 2.0)
    d = audit.distinct_counts(df, ["k", "x"]).first()
    assert (d["Rows"], d["k"], d["x"]) == (3, 1, 2)
    c = audit.conditional_counts(df, {"big": F.col("x") > 1.5, "null_k": F.col("k").isNull()}).first()
    assert (c["big"], c["null_k"]) == (1, 1)


def test_cascade_lookup_tries_next_stage(spark):
    rows = spark.createDataFrame([("A",), ("B",), ("C",), (None,)], "cid string")
    first = spark.createDataFrame([("A", "acct-a")], "k string, acct string")
    second = spark.createDataFrame([("A", "other"), ("B", "acct-b")], "k string, acct string")
    out = cascade_lookup(rows, [LookupStage(first, F.col("cid"), "k", ["acct"]),
                                LookupStage(second, F.col("cid"), "k", ["acct"])])
    assert sorted((r["cid"] or "", r["acct"] or "") for r in out.collect()) == \
        [("", ""), ("A", "acct-a"), ("B", "acct-b"), ("C", "")]


def test_split_join_and_unmapped(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    right = spark.createDataFrame([("a", "x")], "k string, w string")
    matched, unmatched = split_join(left, right, "k")
    assert matched.count() == 1 and unmatched.count() == 2
    keys = unmapped_keys(left, "k", right, "k", "Insurer")
    assert [tuple(r) for r in keys.collect()] == [("b",)]


def test_term_dates_and_elapsed(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29), None, None), (dt.date(2024, 1, 1), dt.date(2024, 1, 5), None)],
                               "inv date, s date, e date")
    start, end = C.default_term_dates("inv", "s", "e")
    got = [(r[0], r[1]) for r in df.select(start, end).collect()]
    assert got == [(dt.date(2024, 2, 29), dt.date(2025, 2, 28)), (dt.date(2024, 1, 5), dt.date(2025, 1, 1))]
    e = df.select(C.elapsed_days("inv", "e", F.lit(True), "2024-03-10")).collect()
    assert [r[0] for r in e] == [10, 69]


def test_date_range_inclusive(spark):
    days = marts.date_range(spark, "2024-02-27", "2024-03-01").collect()
    assert [r["Date"] for r in days] == [dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29),
                                        dt.date(2024, 3, 1)]


def test_generic_star_builders(spark):
    people = spark.createDataFrame([("p2", "Bo"), ("p1", "Al"), ("p1", "Al again"), (None, "x")],
                                   "pid string, name string")
    extra = spark.createDataFrame([("p1", "SG")], "pid string, country string")
    dim = star.build_dimension([people, extra], "pid", "PersonKey").orderBy("PersonKey").collect()
    assert [(r["PersonKey"], r["pid"], r["name"], r["country"]) for r in dim] == \
        [(1, "p1", "Al", "SG"), (2, "p2", "Bo", None)]
    dim_df = spark.createDataFrame([(1, "p1"), (2, "p2")], "PersonKey bigint, pid string")
    facts = spark.createDataFrame([("p2", dt.date(2024, 3, 5), 10.0), ("zz", None, 1.0)],
                                  "pid string, d date, amt double")
    out = star.build_fact(facts, {"pid": (dim_df, "pid", "PersonKey")}, {"d": "DateKey"}).collect()
    assert sorted((r["PersonKey"], r["DateKey"], r["amt"]) for r in out if r["PersonKey"]) == [(2, 20240305, 10.0)]
    assert any(r["PersonKey"] is None and r["DateKey"] is None for r in out)
    policies = spark.createDataFrame([(7, "X")], "PolicyKey bigint, pol string")
    links = spark.createDataFrame([("X", "p1", "Client"), ("X", "p1", "Client"), ("X", "p9", "Client")],
                                  "pol string, pid string, role string")
    bridge = star.build_bridge(links, (policies, "pol", "PolicyKey"), (dim_df, "pid", "PersonKey"), "role")
    assert [tuple(r) for r in bridge.collect()] == [(7, 1, "Client")]


def test_monthly_aggregate(spark):
    from tessera.plans.reports import monthly_aggregate
    df = spark.createDataFrame([(dt.date(2024, 1, 31), "a", 1.0), (dt.date(2024, 1, 2), "a", 2.0),
                                (None, "a", 4.0)], "d date, k string, v double")
    got = {(r["Month"], r["k"]): (r["Rows"], r["v"]) for r in monthly_aggregate(df, "d", ["k"], ["v"]).collect()}
    assert got == {(dt.date(2024, 1, 1), "a"): (2, 3.0), (None, "a"): (1, 4.0)}


def test_hot_key_join_equals_plain_join(spark):
    from tessera.operators.lookups import hot_key_join
    from tests.conftest import rows_of_spark
    # One key holds half the rows; another key repeats on the other side; nulls on both.
    big = spark.createDataFrame([("hot", i) for i in range(500)] + [(f"k{i}", i) for i in range(400)] +
                                [(None, -1), ("dup", 7), ("missing", 8)], "k string, v int")
    other = spark.createDataFrame([("hot", "H"), ("dup", "D1"), ("dup", "D2"), (None, "N")] +
                                  [(f"k{i}", f"K{i}") for i in range(0, 400, 2)], "ok string, w string")
    for how in ("left", "inner"):
        got = hot_key_join(big, other, "k", "ok", how)
        want = rows_of_spark(big.join(other, big["k"] == other["ok"], how).select("k", "v", "ok", "w"))
        assert rows_of_spark(got.select("k", "v", "ok", "w")) == want
        for hot in (["hot", "missing"], []):
            assert rows_of_spark(hot_key_join(big, other, "k", "ok", how, hot=hot).select("k", "v", "ok", "w")) == want


def test_heavy_keys_are_complete_and_exact(spark):
    from tessera.operators.skew import heavy_keys, heavy_values
    # invented keys: three heavy ones among very many light ones, an empty text and nulls
    rows = spark.range(60_000).selectExpr(
        "CASE WHEN id % 10 = 0 THEN 7 WHEN id % 1000 = 1 THEN -1 WHEN id % 3 = 1 THEN NULL ELSE id + 100 END AS k",
        "CASE WHEN id % 2500 < 3 THEN '' WHEN id % 2500 < 5 THEN 'Rare ' ELSE uuid() END AS t")
    got = {(r["ColumnName"], r["KeyValue"]): (r["Rows"], round(r["Share"], 6)) for r in heavy_keys(rows, ["k", "t"], 0.0009).collect()}
    assert got == {("k", "7"): (6000, 0.1), ("k", "-1"): (60, 0.001), ("t", ""): (72, 0.0012)}
    assert heavy_values(rows, "k", 0.01) == [7]
    assert heavy_keys(rows.limit(0), ["k"]).count() == 0 and heavy_values(rows.limit(0), "k") == []


def test_lookup_large_mapping_path_matches_broadcast_path(spark):
    from tessera.functions.columns import norm_key
    from tessera.operators.lookups import lookup
    from tests.conftest import rows_of_spark
    # Invented feed rows: one product key dominates, one key is mapped twice, one is unmapped.
    rows = spark.createDataFrame([(" aviation ",)] * 300 + [("fire",), ("Marine",), (None,), ("unknown",)], "p string")
    ref = spark.createDataFrame([("AVIATION", "Specialty"), ("FIRE", "Property"), ("FIRE", "Property (old)"),
                                 ("MARINE", "Marine")], "KeyNorm string, Globs string")
    small = lookup(rows, ref, norm_key("p"), "KeyNorm", ["Globs"], small=True).select("p", "Globs")
    large = lookup(rows, ref, norm_key("p"), "KeyNorm", ["Globs"], small=False).select("p", "Globs")
    assert rows_of_spark(small) == rows_of_spark(large)
    assert small.count() == 305


def test_convert_currency_policies(spark):
    from tessera.operators.lookups import convert_currency
    rows = spark.createDataFrame([("INR-2020", 100.0), ("INR-2099", 100.0), ("INR-2020", None)], "k string, amt double")
    rates = spark.createDataFrame([("INR-2020", 0.5)], "CCYYEAR string, Rate double")
    zero = [r["usd"] for r in convert_currency(rows, rates, F.col("k"), {"usd": "amt"}).collect()]
    keep = [r["usd"] for r in convert_currency(rows, rates, F.col("k"), {"usd": "amt"},
                                               null_amount_as_zero=False).collect()]
    assert sorted(zero) == [0.0, 0.0, 50.0]
    assert sorted(keep, key=lambda v: -1 if v is None else v) == [None, 0.0, 50.0]


def test_large_mappings_also_work_on_a_stream(spark, sf001, tmp_path):
    from tessera.plans.feeds import conform_feed, multi_country_spec
    from tessera.plans.mappings import Mappings
    from tests.conftest import rows_of_spark
    report, sheets = f"{sf001}/premium_report.parquet", spark.read.parquet(f"{sf001}/map_sheets.parquet")
    batch = spark.read.parquet(report)
    stream = spark.readStream.schema(batch.schema).parquet(f"{sf001}/premium_report*.parquet")
    few = Mappings(sheets, max_broadcast_rows=10)
    query = (conform_feed(multi_country_spec(), stream, few).writeStream.format("parquet").trigger(availableNow=True)
             .option("checkpointLocation", str(tmp_path / "progress")).start(str(tmp_path / "out")))
    query.awaitTermination()
    want = conform_feed(multi_country_spec(), batch, Mappings(sheets))
    assert rows_of_spark(spark.read.parquet(str(tmp_path / "out"))) == rows_of_spark(want)


def test_cells_with_error_text_or_wide_spaces(spark):
    from tessera.plans.mappings import product_mapping
    sheet = [("Product Mapping.xlsx", "India", 1, ["Policy Type", "a", "b", "c"]),
             ("Product Mapping.xlsx", "India", 2, ["\u3000Fire\u00a0", "#N/A", "#N/A\t", None])]
    row = product_mapping(spark.createDataFrame(sheet, "file_name string, sheet string, row_no long, cells array<string>")).first()
    assert (row["ProductKey"], row["SubProductClass"], row["Globs"], row["GlobsSplitPc"]) == ("Fire", "OTHERS", "#N/A", None)


def test_long_chain_resolves_in_few_rounds(spark, caplog):
    import logging
    from tessera.operators.graph import linked_components
    chain = spark.range(1000).selectExpr("(id * 7919) % 1001 AS left", "((id + 1) * 7919) % 1001 AS right")
    with caplog.at_level(logging.INFO, logger="tessera.operators.graph"):
        assert {r["component"] for r in linked_components(chain).collect()} == {0}
    assert len(caplog.records) < 20


def test_empty_csv_export_has_a_header(spark, tmp_path):
    from tessera.sources.tables import export_csv
    export_csv(spark.createDataFrame([], "a string, b int"), str(tmp_path / "out"))
    assert [r[0] for r in spark.read.text(str(tmp_path / "out")).collect()] == ["a,b"]
