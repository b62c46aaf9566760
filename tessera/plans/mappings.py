"""Mapping workbooks → typed lookup tables.

Each loader reads one sheet of the ``map_sheets`` rows and returns one row per data row,
repeated keys kept: a duplicated key multiplies billing rows in lookups, and
:func:`tessera.plans.quality.mapping_key_duplicates` reports it rather than hiding it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import SHEET_ERROR_TOKENS, clean_text, norm_key, parse_number
from tessera.operators.lookups import BROADCAST_MAX_ROWS
from tessera.sources.sheets import cells_as_columns, data_rows, sheet_rows, unpivot_cells
from tessera.sources.tables import TableSource

INSURER_FILE = ("Insurer Mapping.xlsx", "Insurer")
PRODUCT_FILE = "Product Mapping.xlsx"
RATES_FILE = ("FX Rates.xlsx", "Rates")
INSURER_COUNTRY_FILE = ("Insurer Country.xlsx", "Sheet1")
BRANCH_FILE = ("Branch Country.xlsx", "Sheet1")
TRANSACTION_TYPE_FILE = ("Transaction Type.xlsx", "Sheet1")
CLIENT_BASELINE_FILE = ("Client Baseline.xlsx", "Baseline")


def insurer_mapping(sheets: DataFrame) -> DataFrame:
    """Insurer name → mapped insurer group and Lloyd's markers; InsurerKey is the lookup key."""
    rows = data_rows(sheet_rows(sheets, *INSURER_FILE))
    out = cells_as_columns(rows, ["Insurer", "InsurerMapping", "Lloyds", "LloydsFlag"])
    return out.select("Insurer", norm_key("Insurer").alias("InsurerKey"),
                      "InsurerMapping", "Lloyds", "LloydsFlag")


def product_mapping(sheets: DataFrame) -> DataFrame:
    """All product sheets in one table tagged by feed (the sheet name).

    Cells holding a spreadsheet error become 'OTHERS'; other cells lose control characters
    and surrounding white space; nulls stay null. KeyNorm is the lookup key.
    """
    rows = data_rows(sheet_rows(sheets, PRODUCT_FILE))

    def cell(i: int) -> F.Column:
        given = F.get(F.col("cells"), i)
        return F.when(given.isin(*SHEET_ERROR_TOKENS), F.lit("OTHERS")).otherwise(clean_text(given))

    out = rows.select(F.col("sheet").alias("Feed"), cell(0).alias("ProductKey"),
                      cell(1).alias("SubProductClass"), cell(2).alias("Globs"),
                      cell(3).alias("GlobsSplitPc"))
    return out.select("Feed", "ProductKey", norm_key("ProductKey").alias("KeyNorm"),
                      "SubProductClass", "Globs", "GlobsSplitPc")


def fx_rates(sheets: DataFrame) -> DataFrame:
    """Wide yearly rate sheet (title row, then header) → one rate per currency and year.

    Rates are USD per local unit. An empty or non-numeric cell gives a null rate; the row
    is kept so that the gap stays visible.
    """
    long = unpivot_cells(sheet_rows(sheets, *RATES_FILE), header_row=2)
    out = long.filter(F.col("key").isNotNull()).select(
        F.upper(F.trim("key")).alias("Currency"),
        F.trim("name").try_cast("int").alias("Year"),
        parse_number("value").alias("Rate"))
    return out.select(F.concat(F.col("Currency"), F.lit("-"), F.col("Year").cast("string")).alias("CCYYEAR"),
                      "Currency", "Year", "Rate")


def insurer_country(sheets: DataFrame) -> DataFrame:
    """Insurer id → insurer country; IdKey is the lookup key."""
    rows = data_rows(sheet_rows(sheets, *INSURER_COUNTRY_FILE))
    out = cells_as_columns(rows, ["InsurerID", "InsurerName", "InsurerCountry"])
    return out.select("InsurerID", norm_key("InsurerID").alias("IdKey"), "InsurerName", "InsurerCountry")


def branch_country(sheets: DataFrame) -> DataFrame:
    """Insurer branch code → insurer country, matched exactly (no trimming or case change)."""
    rows = data_rows(sheet_rows(sheets, *BRANCH_FILE))
    return cells_as_columns(rows, ["Branch", "InsurerCountry"])


def transaction_types(sheets: DataFrame) -> DataFrame:
    """Specialty transaction-type sheet, unchanged."""
    rows = data_rows(sheet_rows(sheets, *TRANSACTION_TYPE_FILE))
    return cells_as_columns(rows, ["TransType", "Description", "AdjustmentOrFullIncome", "TransRef"])


def client_baseline(sheets: DataFrame) -> DataFrame:
    """Client baseline: account, industry, tier and segment per client id (ClientKey trimmed)."""
    rows = data_rows(sheet_rows(sheets, *CLIENT_BASELINE_FILE))
    out = cells_as_columns(rows, ["ClientID", "Account", "Industry", "Tier", "Segments"])
    return out.select("ClientID", F.trim("ClientID").alias("ClientKey"),
                      "Account", "Industry", "Tier", "Segments")


class Mappings:
    """All lookup tables derived from one ``map_sheets`` input, built once per job.

    A mapping never has more rows than the sheet it is read from, so one small
    aggregation of sheet row counts proves which mappings may be broadcast.
    """

    def __init__(self, sheets: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS):
        self.sheets = sheets
        self.max_broadcast_rows = max_broadcast_rows

    @cached_property
    def sheet_sizes(self) -> dict[tuple[str, str], int]:
        rows = self.sheets.groupBy("file_name", "sheet").agg(F.count(F.lit(1)).alias("n")).collect()
        return {(r["file_name"], r["sheet"]): r["n"] for r in rows}

    def fits(self, file_name: str, sheet: str | None = None) -> bool:
        """Whether every row of the file (or of one sheet) fits the broadcast bound."""
        total = sum(n for (f, s), n in self.sheet_sizes.items() if f == file_name and (sheet is None or s == sheet))
        return total <= self.max_broadcast_rows

    @property
    def small(self) -> dict[str, bool]:
        return {
            "insurer": self.fits(*INSURER_FILE), "product": self.fits(PRODUCT_FILE),
            "rates": self.fits(*RATES_FILE), "insurer_country": self.fits(*INSURER_COUNTRY_FILE),
            "branch": self.fits(*BRANCH_FILE), "transaction_type": self.fits(*TRANSACTION_TYPE_FILE),
            "client_baseline": self.fits(*CLIENT_BASELINE_FILE),
        }

    @classmethod
    def from_source(cls, source: TableSource) -> Mappings:
        return cls(source.table("map_sheets"))

    @cached_property
    def insurer(self) -> DataFrame:
        return insurer_mapping(self.sheets)

    @cached_property
    def product(self) -> DataFrame:
        return product_mapping(self.sheets)

    def product_for(self, feed: str) -> DataFrame:
        return self.product.filter(F.col("Feed") == F.lit(feed))

    def raw_product_keys(self, feed: str) -> DataFrame:
        """N() of the key cell as written in a feed's product sheet, before cleaning.

        Cleaning removes control characters, so a key written with a trailing tab is kept
        here in the form that a feed's lookup key takes.
        """
        rows = data_rows(sheet_rows(self.sheets, PRODUCT_FILE, feed))
        return rows.select(norm_key(F.get(F.col("cells"), 0)).alias("KeyNorm"))

    @cached_property
    def rates(self) -> DataFrame:
        return fx_rates(self.sheets)

    @cached_property
    def insurer_country(self) -> DataFrame:
        return insurer_country(self.sheets)

    @cached_property
    def branch(self) -> DataFrame:
        return branch_country(self.sheets)

    @cached_property
    def transaction_type(self) -> DataFrame:
        return transaction_types(self.sheets)

    @cached_property
    def client_baseline(self) -> DataFrame:
        return client_baseline(self.sheets)


# Jobs over a source folder: each reads map_sheets and returns the loaded mapping.

def insurer_mapping_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insurer mapping sheet as a typed lookup table."""
    return insurer_mapping(TableSource(spark, source_dir)["map_sheets"])


def product_mapping_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five product mapping sheets as one cleaned lookup table tagged by feed."""
    return product_mapping(TableSource(spark, source_dir)["map_sheets"])


def fx_rate_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide yearly exchange-rate sheet reshaped to one rate per currency and year."""
    return fx_rates(TableSource(spark, source_dir)["map_sheets"])


def insurer_country_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insurer-id to insurer-country sheet."""
    return insurer_country(TableSource(spark, source_dir)["map_sheets"])


def branch_country_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insurer-branch to insurer-country sheet."""
    return branch_country(TableSource(spark, source_dir)["map_sheets"])


def transaction_type_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Specialty transaction-type sheet."""
    return transaction_types(TableSource(spark, source_dir)["map_sheets"])


def client_baseline_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client baseline sheet used to enrich consolidated billing."""
    return client_baseline(TableSource(spark, source_dir)["map_sheets"])
