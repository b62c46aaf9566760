"""Physical plan checks: no Python evaluation in the core jobs, projections reach the
scans, lookups over small mappings broadcast, and no unpartitioned window runs over a
large table."""

import re

import pytest

from tessera.operators.profile import cardinality_profiles
from tessera.plans import audits, billing, discovery, feeds, profiling, star

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF",
                "MapInArrow")

JOBS = [audits.orphan_details, audits.details_per_header, audits.transaction_summary_by_policy,
        audits.invoice_dimension_reachability, billing.consolidated_billing, billing.mapping_backlog,
        feeds.multi_country_billing_silver, profiling.cardinality_profile, profiling.null_profile,
        star.policy_party_bridge]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_core_jobs(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in text]


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(audits.orphan_details(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert "struct<TransactionId:bigint,Amount:decimal(19,4)>" in schemas
    assert all("LoadedAt" not in s for s in schemas)


@pytest.mark.parametrize("job", [cardinality_profiles, discovery.column_values], ids=lambda j: j.__name__)
def test_a_task_holds_distinct_values_of_few_columns(spark, tmp_path, job):
    names = list("abcdefg")
    spark.range(50).selectExpr(*[f"id % {i + 2} AS {c}" for i, c in enumerate(names)]).write.parquet(f"{tmp_path}/wide")
    found = job({"wide": spark.read.parquet(f"{tmp_path}/wide")})
    read = [re.findall(r"(\w+):", s) for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan_text(found))]
    assert sorted(c for r in read for c in r) == names
    assert max(len(r) for r in read) <= 2
    if job is cardinality_profiles:
        assert {r["ColumnName"]: (r["Rows"], r["DistinctValues"]) for r in found.collect()} == {
            c: (50, i + 2) for i, c in enumerate(names)}
    else:
        assert {(r["column"]["name"], r["value"]) for r in found.collect()} == {
            (c, str(v)) for i, c in enumerate(names) for v in range(i + 2)}


def test_feed_filters_reach_the_scan(spark, sf001):
    text = plan_text(feeds.india_billing_silver(spark, sf001))
    assert "PushedFilters: [IsNotNull(department), Not(EqualTo(department,EB))]" in text
    assert "EqualTo(file_name," in text


def test_small_mappings_are_broadcast(spark, sf001):
    text = plan_text(feeds.multi_country_billing_silver(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in text


@pytest.mark.parametrize("job", [billing.consolidated_billing, audits.transaction_summary_by_policy,
                                 feeds.specialty_billing_silver])
def test_no_unpartitioned_window(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "Window" not in text or "SinglePartition" not in text


def test_hot_clients_are_spread_in_billing_fact(spark, sf001):
    text = plan_text(star.billing_fact(spark, sf001))
    assert "__salt" in text and "__copy" in text


def test_billing_fact_keeps_only_the_columns_of_the_star(spark, sf001):
    kept = re.findall(r"Scan ExistingRDD\[([^\]]*)\]", plan_text(star.billing_fact(spark, sf001)))
    columns = {re.sub("#.*", "", c) for scan in kept for c in scan.split(",") if "BrokerageUsd#" in scan}
    assert columns == set(star.STAR_COLUMNS)
