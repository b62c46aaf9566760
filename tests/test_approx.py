"""Approximate quantiles within their rank tolerance, and the sample preview, checked by
brute force against the full data."""

import math

import pytest

from tessera.plans import audits, bronze, reports
from tests.conftest import duck


def _rank_ok(values_sorted, got, p, tolerance):
    """``got`` is a value whose ascending rank is within ``tolerance`` ranks of ceil(p·n)."""
    n = len(values_sorted)
    target = max(1, math.ceil(p * n))
    ranks = [i + 1 for i, v in enumerate(values_sorted) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tolerance


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fanout_quantiles(spark, request, which):
    base = request.getfixturevalue(which)
    counts = sorted(r[0] for r in duck(base).execute(
        "SELECT count(*) FROM txn_detail WHERE TransactionId IS NOT NULL GROUP BY TransactionId").fetchall())
    r = audits.approx_fanout_quantiles(spark, base).first()
    assert (r["Keys"], r["Rows"], r["Max"]) == (len(counts), sum(counts), max(counts))
    tol = 0.01 * len(counts)
    for p, got in [(0.5, r["P50"]), (0.9, r["P90"]), (0.99, r["P99"])]:
        assert _rank_ok(counts, got, p, tol), (p, got)


def test_premium_percentiles(spark, sf001):
    from tessera.plans.billing import consolidated_billing
    rows = consolidated_billing(spark, sf001).select("RevenueCountry", "PremiumUsd").collect()
    groups = {}
    for country, v in rows:
        if v is not None:
            groups.setdefault(country, []).append(v)
    out = {r["RevenueCountry"]: r for r in reports.approx_premium_percentiles(spark, sf001).collect()}
    assert set(out) == set(groups)
    for country, values in groups.items():
        values.sort()
        r = out[country]
        assert r["Rows"] == len(values)
        for p, got in [(0.5, r["P50"]), (0.9, r["P90"]), (0.99, r["P99"])]:
            assert _rank_ok(values, got, p, 0.01 * len(values)), (country, p, got)


def test_sample_preview_rows_are_real(spark, odd):
    from collections import Counter
    table = spark.read.parquet(f"{odd}/premium_report.parquet")
    sample = bronze.table_sample_preview(spark, odd).collect()
    assert len(sample) == min(5, table.count())
    all_rows = Counter(tuple(r) for r in table.collect())
    for row, n in Counter(tuple(r) for r in sample).items():
        assert all_rows[row] >= n
