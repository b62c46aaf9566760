"""Registry profiles against DuckDB computed column by column (a brute-force check)."""

import os

import pytest

from tessera.plans import profiling
from tessera.sources.tables import MissingTableError
from tests.conftest import TABLES, duck, rows_of_spark


def _columns(con, table):
    return [(r[0], r[1]) for r in con.execute(f"DESCRIBE {table}").fetchall()]


def _q(name):
    return '"' + name.replace('"', '""') + '"'


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_null_profile(spark, sf001, con):
    got = {(r["TableName"], r["ColumnName"]): r["NullPct"] for r in profiling.null_profile(spark, sf001).collect()}
    for t in TABLES:
        rows = con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
        for c, _ in _columns(con, t):
            nulls = con.execute(f"SELECT count(*) FROM {t} WHERE {_q(c)} IS NULL").fetchone()[0]
            assert got[(t, c)] == round(100.0 * nulls / rows + 1e-12, 1), (t, c)


def test_cardinality_exact_and_approx(spark, sf001, con):
    exact = {(r["TableName"], r["ColumnName"]): r for r in profiling.cardinality_profile(spark, sf001).collect()}
    approx = {(r["TableName"], r["ColumnName"]): r for r in profiling.approx_cardinality_profile(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for t in TABLES:
        for c, _ in _columns(con, t):
            d = con.execute(f"SELECT count(DISTINCT {_q(c)}) FROM {t}").fetchone()[0]
            assert exact[(t, c)]["DistinctValues"] == d, (t, c)
            est = approx[(t, c)]["DistinctValues"]
            assert abs(est - d) <= 0.05 * d, (t, c, est, d)
            assert approx[(t, c)]["Rows"] == exact[(t, c)]["Rows"]


def test_date_and_numeric_profiles(spark, sf001, con):
    dates = {(r["TableName"], r["ColumnName"]): r for r in profiling.date_profile(spark, sf001).collect()}
    nums = {(r["TableName"], r["ColumnName"]): r for r in profiling.numeric_profile(spark, sf001).collect()}
    for t in TABLES:
        for c, typ in _columns(con, t):
            if typ in ("DATE", "TIMESTAMP"):
                mn, mx, d, n = con.execute(f"SELECT min({_q(c)}), max({_q(c)}), count(DISTINCT {_q(c)}), "
                                           f"count(*) FILTER (WHERE {_q(c)} IS NULL) FROM {t}").fetchone()
                r = dates.pop((t, c))
                assert (r["DistinctValues"], r["NullRows"]) == (d, n)
                assert str(r["MinValue"])[:10] == str(mn)[:10] and str(r["MaxValue"])[:10] == str(mx)[:10]
            if typ in ("INTEGER", "BIGINT", "DOUBLE") or typ.startswith("DECIMAL"):
                cnt, mean, sd = con.execute(f"SELECT count({_q(c)}), avg({_q(c)}::DOUBLE), "
                                            f"stddev_samp({_q(c)}::DOUBLE) FROM {t}").fetchone()
                r = nums.pop((t, c))
                assert r["Count"] == cnt
                assert mean is None or abs(r["Mean"] - mean) <= 1e-6 * max(1.0, abs(mean))
                assert sd is None or abs(r["StdDev"] - sd) <= 1e-6 * max(1.0, abs(sd))
    assert not dates and not nums


def test_value_distributions_law(spark, sf001, con):
    out = profiling.value_distributions(spark, sf001)
    sums = {}
    for r in out.collect():
        sums[(r["TableName"], r["ColumnName"])] = sums.get((r["TableName"], r["ColumnName"]), 0) + r["Rows"]
    for (t, c), total in sums.items():
        assert total == con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
        d = con.execute(f"SELECT count(DISTINCT {_q(c)}) FROM {t}").fetchone()[0]
        assert 2 <= d <= 25
    for t in TABLES:
        for c, typ in _columns(con, t):
            if typ == "VARCHAR":
                d = con.execute(f"SELECT count(DISTINCT {_q(c)}) FROM {t}").fetchone()[0]
                assert ((t, c) in sums) == (2 <= d <= 25), (t, c)


def test_overview_and_shared_columns(spark, sf001, con):
    over = {r["TableName"]: (r["Rows"], r["Columns"]) for r in profiling.table_overview(spark, sf001).collect()}
    for t in TABLES:
        assert over[t] == (con.execute(f"SELECT count(*) FROM {t}").fetchone()[0], len(_columns(con, t)))
    shared = {r["ColumnName"]: list(r["Tables"]) for r in profiling.shared_columns(spark, sf001).collect()}
    assert "DataSourceInstanceId" in shared and len(shared["DataSourceInstanceId"]) >= 5
    assert all(len(v) >= 2 and v == sorted(v) for v in shared.values())


def test_missing_table_reports_minus_one(spark, sf001, tmp_path):
    for t in TABLES[:2]:
        os.symlink(os.path.join(sf001, f"{t}.parquet"), tmp_path / f"{t}.parquet")
    over = {r["TableName"]: r["Rows"] for r in profiling.table_overview(spark, str(tmp_path)).collect()}
    assert over[TABLES[0]] > 0 and over[TABLES[5]] == -1
    with pytest.raises(MissingTableError):  # a profile without the table would look complete
        profiling.null_profile(spark, str(tmp_path))


def test_unreadable_table_reports_minus_one(spark, tmp_path):
    (tmp_path / "invoice.parquet").write_text("made up for the test: not a Parquet file")
    over = {r["TableName"]: (r["Rows"], r["Columns"]) for r in profiling.table_overview(spark, str(tmp_path)).collect()}
    assert over["invoice"] == (-1, -1)


def test_value_distributions_of_empty_tables(spark, sf001, tmp_path):
    for t in TABLES:
        spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).limit(0).write.parquet(str(tmp_path / f"{t}.parquet"))
    found = profiling.value_distributions(spark, str(tmp_path))
    assert found.columns == ["TableName", "ColumnName", "Value", "Rows"] and found.count() == 0


@pytest.mark.parametrize("name", ["table_overview", "null_profile", "cardinality_profile", "date_profile",
                                  "numeric_profile", "value_distributions"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiles_match_reference_sql(spark, request, which, name):
    from tessera.plans import profiling_sql
    from tests.conftest import assert_same_rows
    base = request.getfixturevalue(which)
    assert_same_rows(getattr(profiling, name)(spark, base), duck(base), getattr(profiling_sql, name.upper() + "_SQL"),
                     digits=6)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_null_token_census_and_names(spark, request, which):
    from tessera.plans import bronze, profiling_sql, quality
    from tests.conftest import assert_same_rows
    base = request.getfixturevalue(which)
    assert_same_rows(quality.null_token_census(spark, base), duck(base), profiling_sql.NULL_TOKEN_CENSUS_SQL)
    assert_same_rows(bronze.premium_report_sanitized_names(spark, base), duck(base),
                     profiling_sql.PREMIUM_REPORT_SANITIZED_NAMES_SQL)
