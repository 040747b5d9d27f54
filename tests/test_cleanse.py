"""Row-level cleansing rules on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from starwright.functions import cleanse
from starwright.plans import silver

D = datetime.date


def test_amount_and_price_repair_each_from_the_raw_values(spark):
    # (amount, qty, price) -> (new amount, new price)
    cases = [
        ((50, 2, 25), (50, 25)), ((None, 2, 25), (50, 25)), ((-50, 2, 25), (50, 25)), ((60, 2, 25), (50, 25)),
        ((50, 2, None), (50, 25)), ((50, 2, -25), (50, 25)), ((60, 2, -25), (50, 30)), ((50, 2, 0), (0, 25)),
        ((None, 2, -25), (50, None)), ((7, 2, None), (7, 3)), ((-7, 2, None), (None, -3)),
        ((50, 0, None), (50, None)), ((50, 0, 25), (0, 25)), ((50, None, 25), (50, 25)),
    ]
    df = spark.createDataFrame([c[0] for c in cases], "a BIGINT, q BIGINT, p BIGINT")
    out = df.select(cleanse.repair_amount("a", "q", "p").alias("a2"), cleanse.derive_price("a", "q", "p").alias("p2"))
    assert [tuple(r) for r in out.collect()] == [c[1] for c in cases]


def test_integer_dates(spark):
    cases = [(20240229, D(2024, 2, 29)), (0, None), (-2024010, None), (1234, None), (2024011, None),
             (202401011, None), (None, None), (20230229, None), (20600101, D(2060, 1, 1)),
             (18991231, D(1899, 12, 31))]
    df = spark.createDataFrame([(c[0],) for c in cases], "d INT")
    got = [r[0] for r in df.select(cleanse.int_to_date("d")).collect()]
    assert got == [c[1] for c in cases]


def test_codes_decode_trimmed_and_upper_cased(spark):
    vals = ["S", " s", "m ", "Single", "X", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "v STRING")
    got = [r[0] for r in df.select(cleanse.decode_codes("v", silver.MARITAL_STATUS_LABELS, "N/A")).collect()]
    assert got == ["SINGLE", "SINGLE", "MARRIED", "N/A", "N/A", "N/A", "N/A"]


def test_country_normalisation_passes_unknown_names_through(spark):
    vals = ["de", " France ", " ", None, "usa ", "Deutschland", "US"]
    df = spark.createDataFrame([(v,) for v in vals], "v STRING")
    got = [r[0] for r in df.select(cleanse.normalize_values("v", silver.COUNTRY_ALIASES, "n/a")).collect()]
    assert got == ["Germany", "France", "n/a", "n/a", "United States", "Deutschland", "United States"]


def test_prefix_strip_any_case(spark):
    vals = ["NASCU1", "nasCU2", "CU3", "NAS", "NaS9"]
    df = spark.createDataFrame([(v,) for v in vals], "v STRING")
    got = [r[0] for r in df.select(cleanse.strip_prefix("v", "NAS")).collect()]
    assert got == ["CU1", "CU2", "CU3", "", "9"]


def test_capitalize_only_first_character(spark):
    df = spark.createDataFrame([("N/A",), ("SINGLE",), (None,), ("a b",)], "v STRING")
    assert [r[0] for r in df.select(cleanse.capitalize("v")).collect()] == ["N/a", "Single", "", "A b"]


def test_trim_only_spaces(spark):
    # Tabs and a non-breaking space are not padding.
    df = spark.createDataFrame([("  x  ",), ("\tx",), ("x ",), (None,)], "v STRING")
    assert [r[0] for r in df.select(cleanse.trim_spaces("v")).collect()] == ["x", "\tx", "x ", None]


def test_future_dates_cleared(spark):
    as_of = D(2026, 1, 1)
    df = spark.createDataFrame([(D(2026, 1, 2),), (as_of,), (D(1910, 1, 1),), (None,)], "d DATE")
    got = [r[0] for r in df.select(cleanse.null_future_dates("d", as_of)).collect()]
    assert got == [None, as_of, D(1910, 1, 1), None]


def test_whole_years(spark):
    df = spark.createDataFrame([(D(1980, 1, 1),), (D(1980, 1, 2),), (D(2016, 2, 29),), (D(2026, 1, 1),)], "b DATE")
    got = [r[0] for r in df.select(cleanse.whole_years_between("b", F.lit(D(2026, 1, 1)))).collect()]
    assert got == [46, 45, 9, 0]


def test_fold_key_ignores_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("cs1 ",), (" CS1",), ("Cs1",)], "v STRING")
    assert [r[0] for r in df.select(cleanse.fold_key("v")).collect()] == ["CS1", " CS1", "CS1"]
