"""Feed rules on invented rows: London country lists, bands and currency null policy."""

import pyspark.sql.functions as F

from tessera.functions.columns import band
from tessera.operators.lookups import converted_amounts
from tessera.plans import billing, feeds



def _rows(spark, rows):
    return spark.createDataFrame(rows, "source_name string, legal_entity string, uw_country string")


def test_london_lists_default_and_swapped(spark):
    rows = _rows(spark, [("London 12046.xlsx", "E", "Japan"), ("London 12047.xlsx", "E", "Japan"),
                         ("London 12047.xlsx", "E", "Qatar"), ("London 12046.xlsx", "E", None),
                         ("London 12046.xlsx", "E", "Qatar"), ("Asia.xlsx", "E", "Japan")])
    kept = {(r[0][-10:-5], r[2]) for r in feeds.specialty_london(rows).collect()}
    assert kept == {("12047", "Qatar"), ("12046", "Qatar")}
    swapped = feeds.specialty_london(rows, excluded_12046=feeds.LONDON_12047_ALLOWED,
                                     allowed_12047=feeds.LONDON_12046_EXCLUDED)
    assert {(r[0][-10:-5], r[2]) for r in swapped.collect()} == {("12046", "Japan"), ("12047", "Japan")}


def test_asia_excludes_entities_and_null(spark):
    rows = _rows(spark, [("Asia.xlsx", "Specialty Brokers Taiwan Ltd", "x"), ("Asia.xlsx", None, "x"),
                         ("Asia.xlsx", "Other", "x"), ("London 12046.xlsx", "Other", "x")])
    assert [r[1] for r in feeds.specialty_asia(rows).collect()] == ["Other"]


def test_brokerage_band_boundaries(spark):
    df = spark.createDataFrame([(25000.0,), (25001.0,), (-5.0,), (None,), (1000001.0,)], "b double")
    got = [r[0] for r in df.select(band("b", billing.BROKERAGE_BOUNDS, billing.BROKERAGE_LABELS,
                                        billing.LOWEST_BAND)).collect()]
    assert got == ["US$ 0k to US$ 25k", "US$ 25k to US$ 50k", "US$ 0k to US$ 25k", "US$ 0k to US$ 25k",
                   "US$ 1m plus"]


def test_currency_null_policy(spark):
    df = spark.createDataFrame([(100.0, None), (None, 0.5)], "amt double, rate double")
    zero = df.select(converted_amounts({"usd": "amt"}, F.col("rate"), True)["usd"]).collect()
    keep = df.select(converted_amounts({"usd": "amt"}, F.col("rate"), False)["usd"]).collect()
    assert [r[0] for r in zero] == [0.0, 0.0]
    assert [r[0] for r in keep] == [0.0, None]


def test_multi_country_filters_keep_null_lines(spark):
    df = spark.createDataFrame([("Premium Report AUSTRALIA 2023.xlsx", "Personal accident"),
                                ("Premium Report CHINA 2023.xlsx", "Accident"),
                                ("Premium Report AUSTRALIA 2023.xlsx", None),
                                ("Premium Report KOREA 2023.xlsx", "Employee Benefits"),
                                ("Premium Report KOREA 2023.xlsx", "employee benefits")],
                               "source_name string, line_of_business string")
    kept = [(r[0].split()[2], r[1]) for r in feeds.multi_country_filter(df).collect()]
    assert kept == [("CHINA", "Accident"), ("AUSTRALIA", None), ("KOREA", "employee benefits")]
