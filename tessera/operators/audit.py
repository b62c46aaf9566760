"""Key and relationship audits (uniqueness, referential integrity, fan-out, coverage).

Every audit that relates a child table to a parent first reduces the child to one row
per key with its row count (and any sums it needs). Partial aggregation collapses a hot
key on each map task, so a key holding a third of all rows costs no more than any other
in the shuffle, and the join that follows is between key sets, not row sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import col, pct, usable

FANOUT_BUCKETS = ["1", "2-5", "6-10", "11-50", "50+"]


def child_key_counts(child: DataFrame, key: str, sums: dict[str, str] | None = None) -> DataFrame:
    """One row per child key: ``__n`` rows and optional exact sums (nulls ignored)."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for out, src in (sums or {}).items():
        aggs.append(F.sum(col(src)).alias(out))
    return child.groupBy(col(key).alias("__key")).agg(*aggs)


def parent_keys(parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-null parent keys, flagged as present."""
    return (parent.select(col(key).alias("__key")).filter(F.col("__key").isNotNull())
                  .distinct().withColumn("__present", F.lit(True)))


def key_uniqueness(df: DataFrame, candidates: dict[str, Sequence[str]]) -> DataFrame:
    """Rows, distinct keys, null keys, rows per key and a verdict per candidate key.

    A composite key counts as distinct only when every part is non-null; a null part
    fails the verdict.
    """
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, parts in enumerate(candidates.values()):
        cols = [col(p) for p in parts]
        aggs.append(F.count_distinct(*cols).alias(f"__d{i}"))
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | c.isNull()
        aggs.append(F.count_if(any_null).alias(f"__n{i}"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("KeyName"), F.col(f"__d{i}").alias("DistinctKeys"),
                     F.col(f"__n{i}").alias("NullKeys"))
            for i, name in enumerate(candidates)]
    out = one.select(F.col("__total").alias("TotalRows"), F.inline(F.array(*rows)))
    return out.select(
        "KeyName", "TotalRows", "DistinctKeys", "NullKeys",
        F.round(F.try_divide(F.col("TotalRows").cast("double"), F.col("DistinctKeys").cast("double")), 4)
         .alias("RowsPerKey"),
        F.when((F.col("DistinctKeys") == F.col("TotalRows")) & (F.col("NullKeys") == 0), F.lit("UNIQUE"))
         .otherwise(F.lit("NOT UNIQUE")).alias("Verdict"))


def group_counts(df: DataFrame, by: Sequence[str], distinct: dict[str, str] | None = None,
                 rows_name: str = "Rows") -> DataFrame:
    """Row count and distinct non-null counts per group; null forms a group."""
    aggs = [F.count(F.lit(1)).alias(rows_name)]
    for out, c in (distinct or {}).items():
        aggs.append(F.count_distinct(col(c)).alias(out))
    return df.groupBy(*[col(b) for b in by]).agg(*aggs)


def duplicate_keys(df: DataFrame, key: str, within: Sequence[str]) -> DataFrame:
    """Per scope, keys on two or more rows: how many, their rows and the largest count."""
    per_key = (df.filter(col(key).isNotNull())
                 .groupBy(*[col(w) for w in within], col(key)).agg(F.count(F.lit(1)).alias("__n"))
                 .filter(F.col("__n") > 1))
    return per_key.groupBy(*[col(w) for w in within]).agg(
        F.count(F.lit(1)).alias("DuplicateKeys"), F.sum("__n").alias("DuplicateRows"),
        F.max("__n").alias("MaxRowsPerKey"))


def fk_integrity(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                 sentinel: int | None = -1) -> DataFrame:
    """Total, matched, unknown, orphaned and match percentage of a foreign key.

    Each child row counts once. With a sentinel, null and sentinel keys are unknown
    rather than orphans. Law: Matched + Unknown + Orphaned = Total.
    """
    counts = child_key_counts(child, child_key)
    joined = counts.join(parent_keys(parent, parent_key), "__key", "left")
    unknown = F.col("__key").isNull()
    if sentinel is not None:
        unknown = unknown | (F.col("__key") == F.lit(sentinel))
    matched = ~unknown & F.coalesce(F.col("__present"), F.lit(False))
    agg = joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("Total"),
        F.coalesce(F.sum(F.when(matched, F.col("__n"))), F.lit(0)).alias("Matched"),
        F.coalesce(F.sum(F.when(unknown, F.col("__n"))), F.lit(0)).alias("Unknown"))
    return agg.select(
        F.col("Total").cast("bigint"), F.col("Matched").cast("bigint"), F.col("Unknown").cast("bigint"),
        (F.col("Total") - F.col("Matched") - F.col("Unknown")).cast("bigint").alias("Orphaned"),
        pct(F.col("Matched"), F.col("Total")).alias("Pct"))


def parent_coverage(parent: DataFrame, parent_key: str, child: DataFrame, child_key: str,
                    names: tuple[str, str, str] = ("Total", "WithChildren", "WithoutChildren"),
                    with_pct: bool = False) -> DataFrame:
    """Parent rows with and without at least one child; child repeats do not multiply."""
    keys = (child.select(col(child_key).alias("__key")).filter(F.col("__key").isNotNull())
                 .distinct().withColumn("__has", F.lit(True)))
    joined = parent.select(col(parent_key).alias("__key")).join(keys, "__key", "left")
    total, withc, without = names
    agg = joined.agg(F.count(F.lit(1)).alias(total), F.count_if(F.col("__has").isNotNull()).alias(withc))
    cols = [F.col(total), F.col(withc), (F.col(total) - F.col(withc)).alias(without)]
    if with_pct:
        cols.append(pct(F.col(withc), F.col(total)).alias("Pct"))
    return agg.select(*cols)


def fanout_bucket(n: Column) -> Column:
    return (F.when(n == 1, "1").when(n <= 5, "2-5").when(n <= 10, "6-10").when(n <= 50, "11-50")
             .otherwise("50+"))


def fanout_histogram(child: DataFrame, key: str) -> DataFrame:
    """Children per non-null key in buckets 1, 2-5, 6-10, 11-50 and 50+.

    Law: the Rows column sums to the child rows with a non-null key.
    """
    counts = child_key_counts(child.filter(col(key).isNotNull()), key)
    return (counts.groupBy(fanout_bucket(F.col("__n")).alias("Bucket"))
                  .agg(F.count(F.lit(1)).alias("Keys"), F.sum("__n").cast("bigint").alias("Rows")))


def attribute_coverage(df: DataFrame, attributes: Sequence[str], sentinel: int = -1) -> DataFrame:
    """Share of rows whose attribute is usable (not null, not the sentinel) per attribute."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(usable(a, sentinel)).alias(f"__u{i}") for i, a in enumerate(attributes)]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("Attribute"), F.col(f"__u{i}").alias("Usable")) for i, a in enumerate(attributes)]
    out = one.select(F.col("__total").alias("Total"), F.inline(F.array(*rows)))
    return out.select("Attribute", "Total", "Usable", pct(F.col("Usable"), F.col("Total")).alias("Pct"))


def quality_report(child: DataFrame, key: str, parent: DataFrame, parent_key: str, id_col: str,
                   amount_col: str) -> DataFrame:
    """Row count, null keys, orphan keys, duplicate ids and amount sum as (Check, Value).

    Two aggregations: the child grouped by key (rows, nulls, orphans, amount) and the ids
    grouped to find repeats; both use partial aggregation before their shuffle.
    """
    counts = child_key_counts(child, key, {"__amt": amount_col})
    joined = counts.join(parent_keys(parent, parent_key), "__key", "left")
    main = joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("__key").isNull(), F.col("__n"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("__key").isNotNull() & F.col("__present").isNull(), F.col("__n"))),
                   F.lit(0)).alias("orphan_keys"),
        F.sum("__amt").alias("amount_sum"))
    dups = (child.groupBy(col(id_col)).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
                 .agg(F.count(F.lit(1)).alias("duplicate_keys")))
    main_checks = ["row_count", "null_keys", "orphan_keys", "amount_sum"]
    main_rows = main.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("Check"), F.col(c).cast("decimal(38,4)").alias("Value")) for c in main_checks])))
    dup_rows = dups.select(F.lit("duplicate_keys").alias("Check"),
                           F.col("duplicate_keys").cast("decimal(38,4)").alias("Value"))
    return main_rows.unionByName(dup_rows)


def summarize(df: DataFrame, measures: Sequence[str], digits: int = 2) -> DataFrame:
    """Whole-table row count and, per measure, rounded sum, minimum and maximum."""
    aggs = [F.count(F.lit(1)).alias("Rows")]
    for m in measures:
        aggs += [F.round(F.sum(col(m)), digits).alias(f"{m}Sum"), F.min(col(m)).alias(f"{m}Min"),
                 F.max(col(m)).alias(f"{m}Max")]
    return df.agg(*aggs)


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Several exact distinct non-null counts in one aggregation, plus the row count."""
    return df.agg(F.count(F.lit(1)).alias("Rows"), *[F.count_distinct(col(c)).alias(c) for c in cols])


def conditional_counts(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Rows meeting each named condition (unknown counts as not met), in one pass."""
    return df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in conditions.items()])
