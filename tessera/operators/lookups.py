"""Joins against mapping tables and between warehouse tables.

Mapping tables are small, but some (the client baseline) grow with the data. A mapping is
broadcast only after its row count is proven below a limit — from the size of the sheet it
comes from, or by :func:`bounded` counting at most ``limit + 1`` rows. Otherwise the join
shuffles, with every key of the large side spread over several partitions by
:func:`hot_key_join`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import col

# Partitions over which one key of a large table is spread.
SALTS = 16

# Largest mapping (in rows) that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_small: bool | None = None) -> bool:
    """Whether ``df`` provably holds at most ``max_rows`` rows, reading no more than one row beyond."""
    return known_small if known_small is not None else df.limit(max_rows + 1).count() <= max_rows


def bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_small: bool | None = None) -> DataFrame:
    """Broadcast ``df`` when it provably holds at most ``max_rows`` rows, else leave it.

    ``known_small`` passes in a bound proven elsewhere (for example from the row count of
    the sheet a mapping comes from). Otherwise the check reads at most ``max_rows + 1``
    rows, so it stays cheap for large inputs.
    """
    return F.broadcast(df) if is_small(df, max_rows, known_small) else df


def lookup(df: DataFrame, ref: DataFrame, key: Column, ref_key: str, cols: Sequence[str],
           prefix: str = "", max_rows: int = BROADCAST_MAX_ROWS, small: bool | None = None) -> DataFrame:
    """Left join on a normalised key.

    ``key`` is an expression over ``df``; ``ref_key`` names the already-normalised key
    column of ``ref``. Each matching mapping row gives its own output row, and a null or
    unmatched key gives null attributes.
    """
    tag = f"__lk_{prefix or 'ref'}_{ref_key}"
    right = ref.select(F.col(ref_key).alias(tag), *[F.col(c).alias(prefix + c) for c in cols])
    return mapping_join(df, right, key, tag, is_small(right, max_rows, small))


def lookup_multiplier(df: DataFrame, ref: DataFrame, key: Column, ref_key: str,
                      max_rows: int = BROADCAST_MAX_ROWS, small: bool | None = None) -> DataFrame:
    """Repeat each row once per matching mapping row, adding no column (at least once)."""
    tag = "__mult_key"
    right = ref.select(F.col(ref_key).alias(tag)).filter(F.col(tag).isNotNull())
    return mapping_join(df, right, key, tag, is_small(right, max_rows, small)).drop(tag)


def split_join(left: DataFrame, right: DataFrame, on: Sequence[str] | Column,
               how_cols: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Join tool with two outputs: inner-joined rows and left rows without a partner."""
    matched = left.join(right, on, "inner")
    if how_cols:
        matched = matched.select(*[col(c) for c in how_cols])
    unmatched = left.join(right, on, "left_anti")
    return matched, unmatched


def left_join(left: DataFrame, right: DataFrame, on, cols: Sequence[str] | None = None) -> DataFrame:
    """Left join on exact single or composite keys, optionally keeping some right columns."""
    if cols is not None:
        keys = [on] if isinstance(on, str) else list(on)
        right = right.select(*keys, *cols)
    return left.join(right, on, "left")


def anti_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` with no partner in ``right``."""
    return left.join(right, on, "left_anti")


def flag_exists(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                name: str = "has_partner") -> DataFrame:
    """Mark rows that have a partner without multiplying them.

    The right side is reduced to its distinct keys first, so the join is one-to-one on
    the right and the partial aggregation absorbs hot keys before the shuffle.
    """
    keys = (right.select(F.col(right_key).alias("__fk")).filter(F.col("__fk").isNotNull())
                 .distinct().withColumn(name, F.lit(True)))
    joined = left.join(keys, F.col(left_key) == F.col("__fk"), "left").drop("__fk")
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def override_lookup(df: DataFrame, ref: DataFrame, df_key: str, ref_key: str, value_col: str,
                    target: str, scope: Column, max_rows: int = BROADCAST_MAX_ROWS,
                    small: bool | None = None) -> DataFrame:
    """Inside ``scope`` each mapping row with an exactly equal key replaces ``target``.

    A null mapped value keeps the original; rows outside the scope or without a match
    keep theirs, once. Rows outside the scope join on a null key, so that duplicate
    mapping keys only multiply the rows they apply to.
    """
    right = ref.select(F.col(ref_key).alias("__ov_key"), F.col(value_col).alias("__ov_val"))
    joined = mapping_join(df, right, F.when(scope, col(df_key)), "__ov_key", is_small(right, max_rows, small))
    return (joined.withColumn(target, F.coalesce(F.col("__ov_val"), col(target)))
                  .drop("__ov_key", "__ov_val"))


@dataclass
class LookupStage:
    """One stage of a cascade: a mapping, its key column and the attributes it adds."""

    ref: DataFrame
    key: Column
    ref_key: str
    cols: Sequence[str]


def cascade_lookup(df: DataFrame, stages: Sequence[LookupStage]) -> DataFrame:
    """Rows unmatched by one lookup try the next.

    A row keeps the first stage that matches; every stage's attributes land in the same
    columns. Matched rows of all stages and the final leftovers form the output.
    """
    out_cols = list(stages[0].cols)
    marker = "__matched"
    current = df.withColumn(marker, F.lit(False))
    for i, st in enumerate(stages):
        tag = f"__cs{i}"
        right = st.ref.select(F.col(st.ref_key).alias(tag), F.lit(True).alias(f"{tag}_hit"),
                              *[F.col(c).alias(f"{tag}_{o}") for c, o in zip(st.cols, out_cols)])
        joined = mapping_join(current, right, F.when(~F.col(marker), st.key), tag, is_small(right))
        hit = F.coalesce(F.col(f"{tag}_hit"), F.lit(False))
        for o in out_cols:
            prev = F.col(o) if o in current.columns else F.lit(None).cast("string")
            joined = joined.withColumn(o, F.when(hit, F.col(f"{tag}_{o}")).otherwise(prev))
        current = joined.withColumn(marker, F.col(marker) | hit).drop(
            tag, f"{tag}_hit", *[f"{tag}_{o}" for o in out_cols])
    return current.drop(marker)


def convert_currency(df: DataFrame, rates: DataFrame, rate_key: Column, amounts: dict[str, str],
                     null_amount_as_zero: bool = True, rate_col: str = "Rate", small: bool | None = None) -> DataFrame:
    """Join the rate for ``rate_key`` (CCY-YEAR) and multiply each amount by it.

    A missing rate counts as 0. A null amount counts as 0 when ``null_amount_as_zero``,
    else stays null. ``amounts`` maps each output column to its input amount column.
    """
    out = lookup(df, rates, rate_key, "CCYYEAR", [rate_col], prefix="__fx_", small=small)
    return out.withColumns(converted_amounts(amounts, F.col(f"__fx_{rate_col}"), null_amount_as_zero))


def converted_amounts(amounts: dict[str, str], rate: Column, null_amount_as_zero: bool = True) -> dict[str, Column]:
    """USD expressions: amount × rate, a missing rate counting as 0."""
    out = {}
    for target, source in amounts.items():
        amount = col(source).cast("double")
        if null_amount_as_zero:
            amount = F.coalesce(amount, F.lit(0.0))
        out[target] = amount * F.coalesce(rate, F.lit(0.0))
    return out


def unmapped_keys(keys: DataFrame, key_col: str, ref: DataFrame, ref_key: str,
                  out_name: str | None = None) -> DataFrame:
    """Distinct non-null keys that no mapping row covers, named like the mapping key."""
    distinct_keys = keys.select(F.col(key_col).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    known = ref.select(F.col(ref_key).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    return distinct_keys.join(known, "__k", "left_anti").withColumnRenamed("__k", out_name or ref_key)



def hot_key_join(big: DataFrame, other: DataFrame, big_key: str, other_key: str, how: str = "left",
                 salts: int = SALTS, hot: Sequence | None = None) -> DataFrame:
    """Equi-join a large table to another large one when a few keys may hold much of the data.

    The rows of a hot key of ``big`` are spread over ``salts`` partitions by a hash of the whole row, and its
    partners in ``other`` are repeated once per salt. ``hot`` lists the hot keys, as
    :func:`tessera.operators.skew.heavy_values` finds them, so that other rows are not repeated. Without it every
    key is spread and every partner repeated, which needs no pass over the data and so works on a stream.
    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"hot_key_join does not support {how} joins")
    salt = F.pmod(F.xxhash64(*[col(c) for c in big.columns]), F.lit(salts)).cast("int")
    copies = F.sequence(F.lit(0), F.lit(salts - 1))
    if hot is not None:
        # null keys have no partner, so they can be spread without repeating any
        salt = F.when(col(big_key).isin(*hot) | col(big_key).isNull(), salt).otherwise(0)
        copies = F.when(col(other_key).isin(*hot), copies).otherwise(F.array(F.lit(0)))
    spread = big.withColumn("__salt", salt)
    repeated = other.filter(col(other_key).isNotNull()).withColumn("__copy", F.explode(copies))
    joined = spread.join(repeated, (spread[big_key] == repeated[other_key]) & (F.col("__salt") == F.col("__copy")), how)
    return joined.drop("__salt", "__copy")


def mapping_join(df: DataFrame, ref: DataFrame, key: Column, ref_key: str, small: bool) -> DataFrame:
    """Left join of rows to a mapping: broadcast when it is proven small, else a spread shuffle join.

    Both give the same rows, in a batch and on a stream.
    """
    if small:
        return df.join(F.broadcast(ref), key == F.col(ref_key), "left")
    return hot_key_join(df.withColumn("__key", key), ref, "__key", ref_key).drop("__key")
