"""Projection, cleansing, filtering and reshaping operators.

Every operator is one ``select``/``filter``/``unionByName`` over built-in expressions, so
a chain of them compiles into a single whole-stage-codegen pipeline with the filters and
projections pushed to the scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from tessera.functions.columns import SHEET_ERROR_TOKENS, cleanse_string, col


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            keep_rest: bool = False) -> DataFrame:
    """Select ``keep`` in order (optionally followed by all other columns), minus ``drop``."""
    cols = list(keep or [])
    if keep_rest or keep is None:
        cols += [c for c in df.columns if c not in cols]
    return df.select(*[col(c) for c in cols if c not in set(drop)])


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Bulk rename; an existing column that the new name would collide with is dropped first."""
    targets = set(mapping.values())
    sources = set(mapping)
    out = df.select(*[col(c) for c in df.columns if not (c in targets and c not in sources)])
    return out.withColumnsRenamed(dict(mapping))


def sanitized_name(name: str) -> str:
    """White space, '.', '-', '(' and ')' become '_'; case and other characters are kept."""
    return re.sub(r"[\s.\-()]", "_", name)


def bronze_style_name(name: str) -> str:
    """The bronze tables' own style: parentheses, line feeds and a trailing dot become '_'."""
    return re.sub(r"\.$", "_", re.sub(r"[()\n]", "_", name))


def sanitize_names(df: DataFrame, rule: Callable[[str], str] = sanitized_name) -> DataFrame:
    """Rename every column to a storage-safe name; fail if two new names would collide."""
    new = [rule(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        key = n.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {old!r} both become {n!r}")
        seen[key] = old
    return df.toDF(*new)


def cast_columns(df: DataFrame, types: Mapping[str, str | DataType], round_integers: bool = True) -> DataFrame:
    """Cast listed columns; a value that does not convert becomes null. Values bound for an
    integer type are rounded (half away from zero) first, because a plain cast truncates."""
    exprs = {}
    for name, t in types.items():
        c = col(name)
        tname = t if isinstance(t, str) else t.simpleString()
        if round_integers and tname in ("int", "bigint", "smallint", "tinyint"):
            c = F.round(c.try_cast("double"))
        exprs[name] = c.try_cast(t)
    return df.withColumns(exprs)


def replace_errors(df: DataFrame, types: Mapping[str, str], value=None) -> DataFrame:
    """Cells whose value does not convert (or is a sheet error token) become ``value``.

    True nulls stay null.
    """
    exprs = {}
    for name, t in types.items():
        c = col(name)
        failed = c.isNotNull() & (c.try_cast(t).isNull() | c.cast("string").isin(*SHEET_ERROR_TOKENS))
        exprs[name] = F.when(failed, F.lit(value).cast(t)).otherwise(c.try_cast(t))
    return df.withColumns(exprs)


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column; works with dotted and spaced names."""
    return df.withColumns({n: F.coalesce(col(n), F.lit(v)) for n, v in values.items()})


def derive(df: DataFrame, formulas: Sequence[tuple[str, Column]]) -> DataFrame:
    """Formulas in order; each sees earlier results and may overwrite a column."""
    for name, expr in formulas:
        df = df.withColumn(name, expr)
    return df


def cleanse(df: DataFrame, cols: Sequence[str] | None = None, drop_null_rows: bool = False,
            drop_null_columns: bool = False, null_to_blank: bool = False, null_to_zero: bool = False,
            trim: bool = False, upper: bool = False) -> DataFrame:
    """Cleanse macro: optional all-null row and column removal, null fills, trim, upper."""
    names = list(cols or df.columns)
    if drop_null_rows:
        df = df.dropna(how="all")
    if drop_null_columns:
        counts = df.agg(*[F.count(col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
        empty = {c for i, c in enumerate(df.columns) if counts[f"c{i}"] == 0}
        df = df.select(*[col(c) for c in df.columns if c not in empty])
        names = [n for n in names if n not in empty]
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    exprs = {}
    for n in names:
        c = col(n)
        if isinstance(types[n], StringType):
            if trim:
                c = F.trim(c)
            if upper:
                c = F.upper(c)
            if null_to_blank:
                c = F.coalesce(c, F.lit(""))
        elif isinstance(types[n], NumericType) and null_to_zero:
            c = F.coalesce(c, F.lit(0).cast(types[n]))
        exprs[n] = c
    return df.withColumns(exprs)


def cleanse_table(df: DataFrame) -> DataFrame:
    """Type-driven cleansing: numeric null → 0; text null → '', trimmed, tab/CR/LF
    deleted, white space runs collapsed, upper case. Dates and other types unchanged."""
    exprs = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, StringType):
            c = cleanse_string(c)
        elif isinstance(f.dataType, NumericType):
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        exprs.append(c.alias(f.name))
    return df.select(*exprs)


def conform(df: DataFrame, mapping: Sequence[tuple[str, Column, str]]) -> DataFrame:
    """Cast, alias and order columns to a fixed schema of (name, expression, type)."""
    return df.select(*[expr.cast(t).alias(name) for name, expr, t in mapping])


def filter_values(df: DataFrame, column: str, values: Sequence, exclude: bool = False,
                  keep_nulls: bool = False) -> DataFrame:
    """``=``/``IN`` or ``!=``/``NOT IN`` with explicit null handling."""
    c = col(column)
    cond = c.isin(*values)
    if exclude:
        cond = ~cond
    if keep_nulls:
        cond = cond | c.isNull()
    return df.filter(cond)


def exclude_scoped(df: DataFrame, rules: Sequence[tuple[Column, Column]]) -> DataFrame:
    """Drop rows where a rule's scope and condition both hold; unknown never drops."""
    for scope, cond in rules:
        df = df.filter(~F.coalesce(scope & cond, F.lit(False)))
    return df


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose key is null or ''."""
    c = col(column)
    return df.filter(c.isNotNull() & (c != ""))


def split_rows(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Both outputs of a filter; unknown goes to the second, so no row is lost."""
    p = F.coalesce(predicate, F.lit(False))
    return df.filter(p), df.filter(~p)


def unpivot(df: DataFrame, keys: Sequence[str], values: Sequence[str] | None = None,
            name: str = "Name", value: str = "Value") -> DataFrame:
    """Columns to (Name, Value) rows, nulls kept; unlisted columns are included."""
    vals = list(values) if values is not None else [c for c in df.columns if c not in keys]
    return df.unpivot([col(k) for k in keys], [col(v) for v in vals], name, value)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union keeping duplicates, null-padding missing columns."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def union_same(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by name of frames that share one schema, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Positional union; the first input names the columns."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """SELECT DISTINCT over the chosen columns."""
    return (df.select(*[col(c) for c in cols]) if cols else df).distinct()


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first under ``order``.

    ``order`` holds value expressions compared ascending with nulls first; put
    ``c.isNull()`` before ``c`` for nulls last, or negate a number for descending.

    A min over a struct that leads with the ordering columns keeps the aggregation partial,
    so a key holding a third of all rows is reduced on every map task instead of being
    sorted in one window partition.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                        *[col(c).alias(c) for c in others])
    picked = df.groupBy(*[col(k) for k in keys]).agg(F.min(ordering).alias("__pick"))
    return picked.select(*[col(k) for k in keys], *[F.col("__pick")[c].alias(c) for c in others]) \
        .select(*[col(c) for c in df.columns])


def sort(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Global sort."""
    return df.orderBy(*keys)


def head(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows as a sample."""
    return df.limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str | None = "Rank") -> DataFrame:
    """The first ``k`` rows under a total ``order``, ranked 1..k.

    Spark plans ``orderBy().limit()`` as a per-partition top-k merged once, so only ``k``
    rows per partition move.
    """
    top = df.orderBy(*order).limit(k)
    if rank:
        top = top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top
