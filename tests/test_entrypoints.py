"""Sheet helpers, table appends, writing jobs and the command line (invented rows)."""

from tessera.__main__ import main
from tessera.plans import classifier
from tessera.sources import sheets
from tessera.sources.tables import append_table

SCHEMA = "file_name string, sheet string, row_no bigint, cells array<string>"


def test_promote_headers_and_skip(spark):
    rows = spark.createDataFrame([("f", "s", 1, ["Title", None]), ("f", "s", 2, ["Code", None, "Extra"]),
                                  ("f", "s", 3, ["A", "1", "x"]), ("f", "s", 4, [None, None, None])], SCHEMA)
    skipped = sheets.skip_rows(rows, 1)
    assert sheets.header_names(skipped) == ["Code", "Column2", "Extra"]
    out = sheets.promote_headers(skipped).collect()
    assert [tuple(r) for r in out] == [("A", "1", "x")]


def test_append_table_pads_columns(spark, tmp_path):
    target = str(tmp_path / "t")
    spark.createDataFrame([("a", "b")], "k string, v string").write.parquet(target)
    append_table(spark.createDataFrame([("c",)], "k string"), target, ["k", "v"])
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [("a", "b"), ("c", None)]


def test_classifier_writes_predictions_and_accuracy(spark, sf001, tmp_path):
    acc = classifier.run_unmapped_product_classifier(spark, sf001, str(tmp_path / "p"), str(tmp_path / "m"))
    assert spark.read.parquet(str(tmp_path / "m")).first()["HoldoutAccuracy"] == acc
    assert spark.read.parquet(str(tmp_path / "p")).columns == ["ProductKey", "PredictedGlobs", "Confidence"]


def test_command_line_runs_jobs(spark, odd, tmp_path, capsys):
    assert main(["feed", "--feed", "Japan", "--source", odd, "--target", str(tmp_path / "jp")]) == 0
    assert '"written"' in capsys.readouterr().out
    assert main(["fx_rate_table", "--source", odd, "--target", str(tmp_path / "fx")]) == 0
    assert spark.read.parquet(str(tmp_path / "fx")).count() > 0
    assert main(["billing", "--source", odd, "--target", str(tmp_path / "b")]) == 0
    total = sum(spark.read.parquet(str(tmp_path / "b" / p)).count() for p in ("historic", "current"))
    from tessera.plans.billing import consolidated_billing
    assert total == consolidated_billing(spark, odd).count()


def test_simple_writing_jobs(spark, odd, tmp_path):
    from tessera.plans import audits, bronze, reports
    audits.run_transaction_summary(spark, odd, str(tmp_path / "ts"))
    reports.run_monthly_premium_summary(spark, odd, str(tmp_path / "ms"))
    bronze.run_india_billing_bronze(spark, odd, str(tmp_path / "ib"))
    assert spark.read.parquet(str(tmp_path / "ts")).count() == audits.transaction_summary_by_policy(spark, odd).count()
    assert spark.read.parquet(str(tmp_path / "ms")).count() == reports.monthly_premium_summary(spark, odd).count()
    ib = spark.read.parquet(str(tmp_path / "ib"))
    assert ib.count() == spark.read.parquet(f"{odd}/india_billing.parquet").count()
    assert ib.filter("cust_code IS NULL OR brok_prem IS NULL").count() == 0


def test_table_source_reads_plain_table_folders(spark, odd, tmp_path):
    from tessera.plans import audits
    for t in ("txn_detail", "txn_header"):
        spark.read.parquet(f"{odd}/{t}.parquet").write.parquet(str(tmp_path / t))
    got = audits.orphan_details(spark, str(tmp_path)).first()
    want = audits.orphan_details(spark, odd).first()
    assert tuple(got) == tuple(want)
