"""Policy terms over time: policies in force, premium earned by month, subtotals, and who handled a client.

Every job turns billing rows into dates or changes on dates first. Running sums then go over days of a
calendar, never over billing rows, so their windows stay small however much is billed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.billing import BillingInputs, consolidated_billing
from tessera.plans.feeds_sql import with_consolidated

POLICIES_IN_FORCE_SQL = with_consolidated("""
, terms AS (
  SELECT DISTINCT DataSource, InvoicePolicyNumber AS p, InceptionDate AS s, ExpiryDate AS e FROM consolidated
  WHERE InvoicePolicyNumber IS NOT NULL AND ExpiryDate > InceptionDate),
spans AS (SELECT DataSource, min(s) AS first, max(e) AS last FROM terms GROUP BY 1),
days AS (SELECT DataSource, CAST(unnest(generate_series(first, last - 1, INTERVAL 1 DAY)) AS DATE) AS Day FROM spans)
SELECT d.DataSource, d.Day, count(DISTINCT t.p) AS Policies
FROM days d LEFT JOIN terms t ON t.DataSource = d.DataSource AND t.s <= d.Day AND d.Day < t.e GROUP BY 1, 2""")

# Parts of cents are added up as whole numbers: twice the amount plus the divisor, over twice the divisor.
EARNED_PREMIUM_BY_MONTH_SQL = with_consolidated("""
, billed AS (
  SELECT DataSource, InvoiceDate, InceptionDate AS s, ExpiryDate AS e, CAST(coalesce(PremiumUsd, 0) AS HUGEINT) * 100 AS cents,
         coalesce(ExpiryDate > InceptionDate, false) AS spread FROM consolidated),
months AS (
  SELECT *, CAST(unnest(generate_series(date_trunc('month', s), e - 1, INTERVAL 1 MONTH)) AS DATE) AS Month FROM billed WHERE spread),
parts AS (
  SELECT Month, DataSource, sign(cents) * (
      (2 * abs(cents) * (least(CAST(Month + INTERVAL 1 MONTH AS DATE), e) - s) + (e - s)) // (2 * (e - s))
    - (2 * abs(cents) * (greatest(Month, s) - s) + (e - s)) // (2 * (e - s))) AS part FROM months
  UNION ALL SELECT CAST(date_trunc('month', InvoiceDate) AS DATE), DataSource, cents FROM billed WHERE NOT spread)
SELECT Month, DataSource, count(*) AS Rows, CAST(sum(part) AS DECIMAL(38, 2)) / 100 AS EarnedPremiumUsd FROM parts GROUP BY 1, 2""")

PREMIUM_SUBTOTALS_SQL = with_consolidated("""
, billed AS (SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS Month, * FROM consolidated)
SELECT Month, RevenueCountry, Globs, grouping(Month) = 1 AS AllMonths, grouping(RevenueCountry) = 1 AS AllCountries,
       grouping(Globs) = 1 AS AllProducts, count(*) AS Rows, sum(PremiumUsd) AS PremiumUsd, sum(BrokerageUsd) AS BrokerageUsd
FROM billed GROUP BY CUBE (Month, RevenueCountry, Globs)""")

CLIENT_HANDLER_HISTORY_SQL = with_consolidated("""
, pairs AS (
  SELECT ClientId, InvoiceDate AS d, ClientName AS n, AccountHandler AS h, count(*) AS c FROM consolidated
  WHERE ClientId IS NOT NULL AND InvoiceDate IS NOT NULL GROUP BY ALL),
days AS (
  SELECT ClientId, d, n, h, sum(c) OVER (PARTITION BY ClientId, d) AS r FROM pairs
  QUALIFY row_number() OVER (PARTITION BY ClientId, d ORDER BY c DESC, n NULLS LAST, h NULLS LAST) = 1),
marked AS (
  SELECT *, CASE WHEN n IS DISTINCT FROM lag(n) OVER w OR h IS DISTINCT FROM lag(h) OVER w OR lag(d) OVER w IS NULL THEN 1 ELSE 0 END AS new
  FROM days WINDOW w AS (PARTITION BY ClientId ORDER BY d)),
runs AS (SELECT *, sum(new) OVER (PARTITION BY ClientId ORDER BY d) AS run FROM marked)
SELECT ClientId, n AS ClientName, h AS AccountHandler, min(d) AS ValidFrom,
       lead(min(d)) OVER (PARTITION BY ClientId ORDER BY min(d)) - 1 AS ValidTo, CAST(sum(r) AS BIGINT) AS Rows
FROM runs GROUP BY ClientId, run, n, h""")


def count_in_force(terms: DataFrame, group: str, member: str, start: str, end: str, day: str = "Day", name: str = "Policies") -> DataFrame:
    """Members of each group that are in force per day, from the group's first covered day to its last.

    A row covers the days from ``start`` to the day before ``end``; rows without both, or whose end is not
    later, cover none. Overlapping rows of a member count once: they are joined into unbroken spells, each of
    which adds one on its first day and takes it away after its last.
    """
    rows = (terms.select(F.col(group).alias("g"), F.col(member).alias("m"), F.col(start).alias("s"), F.col(end).alias("e"))
            .filter("m IS NOT NULL AND e > s").groupBy("g", "m", "s").agg(F.max("e").alias("e")))
    own = Window.partitionBy("g", "m").orderBy("s")
    before = F.max("e").over(own.rowsBetween(Window.unboundedPreceding, -1))
    begins = rows.withColumn("new", F.coalesce((F.col("s") > before).cast("int"), F.lit(0)))
    spells = (begins.withColumn("spell", F.sum("new").over(own)).groupBy("g", "m", "spell")
              .agg(F.min("s").alias("s"), F.max("e").alias("e")))
    changes = (spells.select("g", F.inline(F.array(F.struct(F.col("s").alias("d"), F.lit(1).alias("change")),
                                                   F.struct(F.col("e").alias("d"), F.lit(-1).alias("change")))))
               .groupBy("g", "d").agg(F.sum("change").alias("change")))
    days = Window.partitionBy("g").orderBy("d")
    levels = changes.select("g", "d", F.sum("change").over(days).alias("n"), F.lead("d").over(days).alias("next")).filter("next IS NOT NULL")
    return levels.select(F.col("g").alias(group), F.explode(F.sequence("d", F.date_sub("next", 1))).alias(day), F.col("n").alias(name))


def policies_in_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies in force on every day, per billing feed."""
    # mappings change neither policy numbers nor dates, and rows they repeat count once
    rows = BillingInputs(spark, source_dir).all_silver(lookups=())
    return count_in_force(rows, "DataSource", "InvoicePolicyNumber", "InceptionDate", "ExpiryDate")


def earned_by_month(billing: DataFrame) -> DataFrame:
    """Billed premium spread over the months of each policy's term by days, in whole cents.

    What is earned before a date is rounded, and a month's part is the difference between two such amounts,
    so the parts of a row add up to its premium. Rows without a term belong to the month of their invoice.
    """
    spread = F.coalesce(F.col("ExpiryDate") > F.col("InceptionDate"), F.lit(False))
    cents = (F.coalesce(F.col("PremiumUsd"), F.lit(0)).cast("decimal(20,2)") * 100).cast("decimal(22,0)")
    rows = billing.select("DataSource", "InvoiceDate", F.col("InceptionDate").alias("s"), F.col("ExpiryDate").alias("e"),
                          F.abs(cents).alias("cents"), F.signum(cents).cast("int").alias("sign"), spread.alias("spread"))
    months = F.sequence(F.trunc("s", "month"), F.trunc(F.date_sub("e", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    placed = rows.withColumn("Month", F.explode(F.when(F.col("spread"), months).otherwise(F.array(F.trunc("InvoiceDate", "month")))))
    term = F.datediff("e", "s").cast("decimal(8,0)")

    def before(day) -> F.Column:
        twice = F.col("cents") * (2 * F.datediff(day, "s")).cast("decimal(9,0)") + term
        return (twice - twice % (2 * term)) / (2 * term)

    part = F.when(F.col("spread"), before(F.least(F.add_months("Month", 1), "e")) - before(F.greatest("Month", "s"))).otherwise(F.col("cents"))
    return (placed.groupBy("Month", "DataSource")
            .agg(F.count(F.lit(1)).alias("Rows"), F.sum(part.cast("decimal(24,0)") * F.col("sign")).alias("cents"))
            .select("Month", "DataSource", "Rows", (F.col("cents").cast("decimal(34,0)") * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(38,2)")
                    .alias("EarnedPremiumUsd")))


def earned_premium_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed premium earned in each month of the policy terms, per billing feed."""
    return earned_by_month(consolidated_billing(spark, source_dir))


def premium_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium and brokerage per month, country and product group, with subtotals for all combinations.

    ``AllMonths``, ``AllCountries`` and ``AllProducts`` tell a subtotal from rows whose value is unknown.
    """
    rows = consolidated_billing(spark, source_dir).withColumn("Month", F.trunc("InvoiceDate", "month"))
    flags = {"AllMonths": "Month", "AllCountries": "RevenueCountry", "AllProducts": "Globs"}
    return (rows.cube(*flags.values())
            .agg(*[(F.grouping(c) == 1).alias(name) for name, c in flags.items()], F.count(F.lit(1)).alias("Rows"),
                 F.sum("PremiumUsd").alias("PremiumUsd"), F.sum("BrokerageUsd").alias("BrokerageUsd")))


def attribute_history(rows: DataFrame, key: str, date: str, attributes: list[str]) -> DataFrame:
    """Periods in which a key's attributes stay the same: ``ValidFrom``, ``ValidTo`` (null for the last), ``Rows``.

    On a date with several sets of attributes the one on most rows counts, then the smallest, nulls last.
    """
    sets = (rows.filter(F.col(key).isNotNull() & F.col(date).isNotNull()).groupBy(key, date, *attributes).agg(F.count(F.lit(1)).alias("n")))
    order = F.struct((-F.col("n")).alias("n"), *[e for a in attributes for e in (F.col(a).isNull().alias(f"no_{a}"), F.col(a))])
    days = sets.groupBy(key, date).agg(F.min(order).alias("top"), F.sum("n").alias("n"))
    of_key = Window.partitionBy(key).orderBy(date)
    values = F.struct(*[F.col("top")[a].alias(a) for a in attributes])
    marked = days.select(key, date, values.alias("values"), "n").withColumn("new", (~F.col("values").eqNullSafe(F.lag("values").over(of_key))).cast("int"))
    runs = (marked.withColumn("run", F.sum("new").over(of_key)).groupBy(key, "run", "values")
            .agg(F.min(date).alias("ValidFrom"), F.sum("n").alias("Rows")))
    following = F.lead("ValidFrom").over(Window.partitionBy(key).orderBy("ValidFrom"))
    return runs.withColumn("ValidTo", F.date_sub(following, 1)).select(key, "values.*", "ValidFrom", "ValidTo", "Rows")


def client_handler_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Under which name and account handler each client was billed over time."""
    return attribute_history(consolidated_billing(spark, source_dir), "ClientId", "InvoiceDate", ["ClientName", "AccountHandler"])
