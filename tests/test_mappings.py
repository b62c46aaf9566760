"""Mapping loads on hand-built sheet rows (invented values), including odd cells."""

from tessera.plans import mappings

SCHEMA = "file_name string, sheet string, row_no bigint, cells array<string>"


def test_fx_rates_short_rows_and_bad_cells(spark):
    rows = [("FX Rates.xlsx", "Rates", 1, ["Average rates", None, None]),
            ("FX Rates.xlsx", "Rates", 2, ["Currency Code", "2018", "2019", "2020"]),
            ("FX Rates.xlsx", "Rates", 3, [" inr ", " 0.5 ", "4.1e-05", "n/a"]),
            ("FX Rates.xlsx", "Rates", 4, ["JPY", "5d"]),
            ("FX Rates.xlsx", "Rates", 5, [None, "1", "1", "1"]),
            ("FX Rates.xlsx", "Rates", 6, [None, None, None, None])]
    got = {(r["CCYYEAR"]): r["Rate"] for r in mappings.fx_rates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"INR-2018": 0.5, "INR-2019": 4.1e-05, "INR-2020": None,
                   "JPY-2018": None, "JPY-2019": None, "JPY-2020": None}


def test_product_mapping_errors_and_cleaning(spark):
    rows = [("Product Mapping.xlsx", "India", 1, ["Policy Type", "L2", "GLoBs", "Split"]),
            ("Product Mapping.xlsx", "India", 2, [" fire\t", "#REF!", None, "P&C"]),
            ("Product Mapping.xlsx", "India", 3, [None, None, None, None]),
            ("Other.xlsx", "India", 2, ["x", "y", "z", "w"])]
    out = mappings.product_mapping(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in out] == [("India", "fire", "FIRE", "OTHERS", None, "P&C")]


def test_insurer_mapping_keeps_tabs_in_key(spark):
    rows = [("Insurer Mapping.xlsx", "Insurer", 1, ["Insurer", "MAPPED_INSURER", "L", "LL"]),
            ("Insurer Mapping.xlsx", "Insurer", 2, [" acme re\t ", "ACME GROUP", None, "Y"]),
            ("Insurer Mapping.xlsx", "Insurer", 3, [None, "ORPHAN", None, None])]
    got = [(r["InsurerKey"], r["InsurerMapping"]) for r in
           mappings.insurer_mapping(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted([("ACME RE\t", "ACME GROUP"), (None, "ORPHAN")], key=str)
