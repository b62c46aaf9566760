"""Profiles of every table in a registry: overview, nulls, cardinality, dates, numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import profile
from tessera.sources.tables import TableSource

# The tables of the billing and warehouse registry, by short name.
REGISTRY = ["premium_report", "india_billing", "vietnam_billing", "japan_billing", "specialty_billing", "map_sheets",
            "data_source", "product", "policy", "txn_header", "txn_detail", "invoice"]


def registry(spark: SparkSession, source_dir: str, required: bool = False) -> dict[str, DataFrame | None]:
    source = TableSource(spark, source_dir)
    return {name: source.table(name, required=required) for name in REGISTRY}


def _readable(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Every registry table; a missing one is an error, since its profile would be missing too."""
    return registry(spark, source_dir, required=True)


def table_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of every registry table, largest first (−1 when unreadable)."""
    return profile.table_overview(registry(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null share of every column of every non-empty registry table."""
    return profile.union_profiles([profile.null_profile(df, n) for n, df in _readable(spark, source_dir).items()])


def cardinality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct-value ratio and category of every column of every registry table."""
    return profile.cardinality_profiles(_readable(spark, source_dir))


def approx_cardinality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cardinality profile from HyperLogLog++ distinct estimates (about 1.2% standard error)."""
    return profile.cardinality_profiles(_readable(spark, source_dir), approx=True)


def date_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Range, distinct count and nulls of every date and timestamp column."""
    return profile.union_profiles([profile.date_profile(df, n) for n, df in _readable(spark, source_dir).items()])


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric column."""
    return profile.union_profiles([profile.numeric_profile(df, n) for n, df in _readable(spark, source_dir).items()])


def value_distributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value frequencies of every low-cardinality (2–25 values) text column."""
    return profile.union_profiles([profile.value_distributions(df, n)
                                   for n, df in _readable(spark, source_dir).items()],
                                  "TableName string, ColumnName string, Value string, Rows bigint")


def shared_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column names found in two or more registry tables, as candidate join keys."""
    return profile.shared_columns(_readable(spark, source_dir))
