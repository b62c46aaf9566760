"""Help with what the mapping workbooks lack: likely insurers for unmapped names, and earlier exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.similarity import similar_names
from tessera.plans.billing import BillingInputs, mapping_backlog_rows
from tessera.plans.feeds_sql import _with
from tessera.plans.mappings import Mappings
from tessera.plans.quality import missing_fx_rates
from tessera.plans.reports_sql import MAPPING_BACKLOG_SQL, MISSING_FX_RATES_SQL
from tessera.session import checkpoint_root
from tessera.sources.tables import TableSource

MAPPING_SUGGESTIONS_SQL = _with() + rf""",
backlog AS ({MAPPING_BACKLOG_SQL}),
names AS (
  SELECT DISTINCT 'key' AS side, Key AS name FROM backlog WHERE Mapping = 'insurer'
  UNION ALL SELECT DISTINCT 'mapped', InsurerKey FROM insurer_map WHERE InsurerKey IS NOT NULL),
plain AS (SELECT side, name, trim(regexp_replace(upper(name), '[^\p{{L}}\p{{Nd}}]+', ' ', 'g')) AS c FROM names),
pieces AS (
  SELECT side, name, list_distinct(CASE WHEN length(c) > 2 THEN list_transform(range(1, length(c) - 1), lambda i: substr(c, i, 3))
                                        WHEN length(c) > 0 THEN [c] ELSE [] END) AS p FROM plain),
pairs AS (
  SELECT k.name AS Key, m.name AS InsurerKey, len(list_intersect(k.p, m.p)) AS shared, len(k.p) + len(m.p) AS total
  FROM pieces k JOIN pieces m ON k.side = 'key' AND m.side = 'mapped'),
alike AS (SELECT Key, InsurerKey, shared / (total - shared) AS Similarity FROM pairs WHERE shared > 0 AND shared / (total - shared) >= 0.5)
SELECT n.name AS Key, s.InsurerKey, s.Similarity,
       CASE WHEN s.InsurerKey IS NOT NULL THEN coalesce(
         (SELECT list_sort(list(DISTINCT i.InsurerMapping)) FROM insurer_map i
          WHERE i.InsurerKey = s.InsurerKey AND i.InsurerMapping IS NOT NULL), []) END AS InsurerMappings
FROM names n LEFT JOIN alike s ON s.Key = n.name WHERE n.side = 'key'"""

FX_RATE_AS_OF_SQL = _with() + f""",
missing AS ({MISSING_FX_RATES_SQL}),
wanted AS (
  SELECT Currency, Year FROM fx_rates WHERE Currency IS NOT NULL AND Year IS NOT NULL
  UNION SELECT regexp_extract(CCYYEAR, '^(.*)-(.*)$', 1), CAST(regexp_extract(CCYYEAR, '^(.*)-(.*)$', 2) AS INT)
  FROM missing WHERE CCYYEAR IS NOT NULL),
known AS (SELECT Currency, Year, min(Rate) AS Rate FROM fx_rates WHERE Rate IS NOT NULL GROUP BY ALL)
SELECT w.Currency, w.Year, k.Rate, k.Year AS RateYear, coalesce(k.Year < w.Year, false) AS IsCarried
FROM wanted w ASOF LEFT JOIN known k ON w.Currency = k.Currency AND w.Year >= k.Year"""


def suggest_insurers(keys: DataFrame, insurers: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every name of ``keys`` (column ``Key``) with each mapped insurer key of similar name, or with nulls."""
    known = insurers.filter(F.col("InsurerKey").isNotNull())
    pairs = similar_names(keys.select("Key"), known.select("InsurerKey"), threshold)
    groups = known.groupBy("InsurerKey").agg(F.array_sort(F.collect_set("InsurerMapping")).alias("InsurerMappings"))
    found = pairs.select(F.col("left").alias("Key"), F.col("right").alias("InsurerKey"), F.col("similarity").alias("Similarity"))
    return keys.select("Key").join(found.join(groups, "InsurerKey"), "Key", "left").select("Key", "InsurerKey", "Similarity", "InsurerMappings")


def mapping_suggestions(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """Mapped insurers of similar name for every insurer key that no mapping covers."""
    inputs = BillingInputs(spark, source_dir)
    checkpoint_root(spark)
    # the keys are read several times, and finding them reads all feeds
    keys = mapping_backlog_rows(inputs).filter("Mapping = 'insurer'").select("Key").distinct().checkpoint(eager=True)
    return suggest_insurers(keys, inputs.maps.insurer, threshold)


def carry_rates(wanted: DataFrame, rates: DataFrame) -> DataFrame:
    """Rate of each wanted (Currency, Year), or that of the currency's latest earlier year with one.

    Of several rates for a year the smallest counts. The few years of a currency share a window.
    """
    known = (rates.filter("Currency IS NOT NULL AND Year IS NOT NULL").groupBy("Currency", "Year").agg(F.min("Rate").alias("own")))
    years = wanted.select("Currency", "Year").withColumn("asked", F.lit(True)).join(known, ["Currency", "Year"], "full")
    so_far = Window.partitionBy("Currency").orderBy("Year").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last(F.when(F.col("own").isNotNull(), F.struct("own", "Year")), ignorenulls=True).over(so_far)
    return (years.withColumn("last", last).filter("asked")
            .select("Currency", "Year", F.col("last.own").alias("Rate"), F.col("last.Year").alias("RateYear"),
                    F.coalesce(F.col("last.Year") < F.col("Year"), F.lit(False)).alias("IsCarried")))


def fx_rate_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exchange rate for every currency-year that billing needs, falling back to the latest earlier year."""
    rates = Mappings.from_source(TableSource(spark, source_dir)).rates
    missing = missing_fx_rates(spark, source_dir).filter("CCYYEAR IS NOT NULL").select(
        F.regexp_extract("CCYYEAR", "^(.*)-(.*)$", 1).alias("Currency"),
        F.regexp_extract("CCYYEAR", "^(.*)-(.*)$", 2).try_cast("int").alias("Year"))
    wanted = rates.select("Currency", "Year").unionByName(missing).filter("Currency IS NOT NULL AND Year IS NOT NULL").distinct()
    return carry_rates(wanted, rates)
