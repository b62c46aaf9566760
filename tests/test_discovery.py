"""Key discovery against all column pairs and sets, and profiles refreshed batch by batch."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tessera.plans import discovery, refresh
from tests.conftest import TABLES, assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_contained_column_is_found(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(discovery.foreign_key_candidates(spark, base), duck(base), discovery.FOREIGN_KEY_CANDIDATES_SQL)


def test_samples_settle_only_what_they_can(spark, monkeypatch):
    monkeypatch.setattr(discovery, "SAMPLE", 500)
    # invented ids: 'a' lies in 'big' but for 4% of its values, 'b' but for 8%
    ids = spark.range(20_000).selectExpr("id AS big")
    parts = spark.range(4_000).selectExpr("CASE WHEN id % 25 = 0 THEN -id - 1 ELSE id * 3 END AS a", "CASE WHEN id % 25 < 2 THEN -id - 1 ELSE id END AS b")
    got = {(r["ColumnName"], r["ParentColumn"]): (r["FoundValues"], r["Share"], r["ParentUnique"])
           for r in discovery.contained_columns({"t": ids, "u": parts}).collect()}
    assert got == {("a", "big"): (3840, 0.96, True)}


def smallest_keys(con, table):
    """Every column set of up to three columns, counted one by one."""
    kinds = ("VARCHAR", "BIGINT", "INTEGER", "SMALLINT", "DATE")
    names = [r[0] for r in con.sql(f"DESCRIBE {table}").fetchall() if r[1] in kinds]
    con.execute(f"CREATE OR REPLACE TEMP TABLE different AS SELECT DISTINCT * FROM {table}")
    total = con.sql("SELECT count(*) FROM different").fetchall()[0][0]
    names = [n for n in names if total and con.sql(f'SELECT count("{n}") FROM different').fetchall()[0][0] == total]
    keys = []
    for size in (1, 2, 3):
        for chosen in combinations(names, size):
            listed = ", ".join(f'"{n}"' for n in chosen)
            if not any(set(k) <= set(chosen) for k in keys) and con.sql(
                    f"SELECT count(*) FROM (SELECT DISTINCT {listed} FROM different)").fetchall()[0][0] == total:
                keys.append(chosen)
    return {(table, ", ".join(k), len(k), total) for k in keys}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_smallest_keys_equal_counting_every_set(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    want = set().union(*(smallest_keys(con, t) for t in TABLES))
    assert want and {tuple(r) for r in discovery.minimal_keys(spark, base).collect()} == want


def test_keys_that_a_sample_cannot_rule_out(spark, monkeypatch):
    monkeypatch.setattr(discovery, "SAMPLE_ROWS", 50)
    # invented rows: 'a' with 'b' is a key, 'c' repeats once, 'd' has a null; one row is there twice
    rows = spark.range(5_000).selectExpr("id % 100 AS a", "id div 100 AS b", "greatest(id, 1) AS c", "nullif(id, 7) AS d", "id / 2 AS e")
    keys, total = discovery.unique_sets(rows.unionByName(rows.limit(1)))
    assert total == 5_000 and set(keys) == {("a", "b"), ("a", "c"), }
    assert discovery.unique_sets(rows.limit(0)) == ([], 0)
    assert discovery.unique_sets(rows.select("e")) == ([], 0)


def summary(profile):
    return {r["ColumnName"]: (r["Rows"], r["NullRows"], r["LastLoadedDay"]) for r in profile.collect()}, {r["ColumnName"]: r["DistinctValues"] for r in profile.collect()}


def test_many_refreshes_equal_one(spark, sf001, tmp_path, monkeypatch):
    detail = spark.read.parquet(f"{sf001}/txn_detail.parquet")
    exact, distinct = summary(refresh.refresh_profile(detail, str(tmp_path / "once")))
    con = duck(sf001)
    rows = con.sql(refresh.PROFILE_REFRESH_SQL).fetchall()
    assert exact == {r[0]: (r[1], r[2], r[4]) for r in rows}
    days = [r[0] for r in detail.select(F.to_date("LoadedAt")).distinct().orderBy(F.to_date("LoadedAt")).collect()]
    for until in (days[1], days[len(days) // 2], None):
        again, estimated = summary(refresh.refresh_profile(detail, str(tmp_path / "often"), before=until and str(until)))
    assert again == exact
    for name, _, _, count, _ in rows:
        assert abs(distinct[name] - count) <= 0.05 * count and abs(estimated[name] - count) <= 0.05 * count
    monkeypatch.setattr(refresh, "summarize_batches", lambda *_: pytest.fail("stored batches are not read again"))
    assert summary(refresh.refresh_profile(detail, str(tmp_path / "often"))) == (again, estimated)


def test_refresh_of_an_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "a long, LoadedAt timestamp_ntz")
    assert refresh.refresh_profile(none, str(tmp_path / "state")).count() == 0
