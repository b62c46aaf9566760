"""Reshaping operators on rows built here, including nulls and awkward column names."""

from pyspark.sql import functions as F

from tessera.functions import columns as C
from tessera.operators import lookups, shape


def test_project_and_rename(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a.b` int, c int, `契約者名` int")
    assert shape.project(df, keep=["c"], keep_rest=True, drop=["a.b"]).columns == ["c", "契約者名"]
    renamed = shape.rename(df, {"契約者名": "ClientName", "a.b": "c"})
    assert renamed.columns == ["c", "ClientName"]
    assert renamed.first()["c"] == 1


def test_cast_and_replace_errors(spark):
    df = spark.createDataFrame([("2.5", "x"), ("abc", "#N/A"), (None, "7")], "amt string, n string")
    cast = shape.cast_columns(df, {"amt": "double", "n": "bigint"}).collect()
    assert [(r["amt"], r["n"]) for r in cast] == [(2.5, None), (None, None), (None, 7)]
    rounded = shape.cast_columns(spark.createDataFrame([(2.5,), (-2.5,)], "v double"), {"v": "bigint"}).collect()
    assert [r["v"] for r in rounded] == [3, -3]
    replaced = shape.replace_errors(df, {"n": "string", "amt": "double"}, None).collect()
    assert [r["n"] for r in replaced] == ["x", None, "7"]
    assert [r["amt"] for r in replaced] == [2.5, None, None]
    others = shape.replace_errors(df.select("n"), {"n": "string"}, "OTHERS").collect()
    assert [r["n"] for r in others] == ["x", "OTHERS", "7"]


def test_cleanse_options(spark):
    df = spark.createDataFrame([(" a ", None, None), (None, None, None), ("b", 1.0, None)],
                               "s string, d double, e string")
    out = shape.cleanse(df, drop_null_rows=True, drop_null_columns=True, null_to_blank=True, null_to_zero=True,
                        trim=True, upper=True)
    assert out.columns == ["s", "d"]
    assert [tuple(r) for r in out.collect()] == [("A", 0.0), ("B", 1.0)]


def test_fill_derive_conform(spark):
    df = spark.createDataFrame([(None, 2)], "`Brok Prem.` double, n int")
    filled = shape.fill_nulls(df, {"Brok Prem.": 0.0})
    derived = shape.derive(filled, [("x", F.col("n") * 2), ("x", F.col("x") + 1)])
    out = shape.conform(derived, [("Amount", C.col("Brok Prem."), "double"), ("X", F.col("x"), "string")])
    assert [tuple(r) for r in out.collect()] == [(0.0, "5")]


def test_filters_with_nulls(spark):
    df = spark.createDataFrame([("EB",), ("eb",), ("",), (None,)], "d string")
    assert shape.filter_values(df, "d", ["EB"], exclude=True).count() == 2
    assert shape.filter_values(df, "d", ["EB"], exclude=True, keep_nulls=True).count() == 3
    assert shape.drop_blank(df, "d").count() == 2
    scoped = shape.exclude_scoped(df, [(F.col("d") == "EB", F.lit(True)), (F.col("d").isNull(), F.lit(None))])
    assert sorted("-" if r[0] is None else r[0] for r in scoped.collect()) == ["", "-", "eb"]


def test_unions_distinct_topk(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2)], "v string, k int")
    c = spark.createDataFrame([(3,)], "k int")
    assert sorted((r["k"], r["v"]) for r in shape.union_by_name([a, b, c]).collect()) == \
        [(1, "x"), (2, "y"), (3, None)]
    assert shape.union_all([a, a]).count() == 2
    assert shape.distinct_rows(shape.union_all([a, a])).count() == 1
    df = spark.range(100).select((F.col("id") % 7).alias("g"), F.col("id"))
    top = shape.top_k(df, [F.col("id").desc()], 3).collect()
    assert [(r["Rank"], r["id"]) for r in top] == [(1, 99), (2, 98), (3, 97)]
    assert shape.head(df, 5).count() == 5
    assert [r["id"] for r in shape.sort(df, [F.col("id").asc()]).limit(2).collect()] == [0, 1]


def test_joins(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    right = spark.createDataFrame([("a", "x"), ("a", "y"), ("c", "z")], "k string, w string")
    assert lookups.left_join(left, right, "k", ["w"]).count() == 4
    assert sorted(r["k"] or "-" for r in lookups.anti_join(left, right, "k").collect()) == ["-", "b"]
    flagged = {r["k"]: r["has_partner"] for r in lookups.flag_exists(left, right, "k", "k").collect()}
    assert flagged == {"a": True, "b": False, None: False}


def test_text_helpers(spark):
    df = spark.createDataFrame([(" a\tb\u0007 ", "R"), (None, "X")], "t string, r string")
    out = df.select(C.clean_text("t", null_as_empty=True, upper=True).alias("c"),
                    C.decode_values("r", {"R": "RENEWAL"}, keep_unmatched=True).alias("d"),
                    C.decode_values("r", {"R": "RENEWAL"}).alias("e"),
                    C.first_non_null("t", "r").alias("f")).collect()
    assert [tuple(r) for r in out] == [("AB", "RENEWAL", "RENEWAL", " a\tb\u0007 "), ("", "X", None, "X")]
