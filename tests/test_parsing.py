"""Lenient cell parsing and file-name dates on hand-built rows, under both ANSI settings."""

import datetime as dt

import pytest

from feedline.functions.calendar import iso_week, iso_year, week_monday
from feedline.functions.parsing import date_from_file_name, date_text_of, distributor_of_file, lenient_integer


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


CELLS = [
    ("12.0", 12), ("12.7", 12), ("-12.7", -12), (" 7 ", 7), ("abc", None), ("3000000000", None),
    ("1e3", 1000), ("+5", 5), (".5", 0), ("1,234", None), ("N/A", None), ("", None), ("   ", None),
    ("\t7\u00a0", 7), ("\u2003\n-8", -8), ("7\u00a07", None), (None, None), ("2147483647", 2147483647), ("-2147483648", -2147483648), ("2147483648", None),
]


def test_lenient_int(spark, ansi):
    df = spark.createDataFrame([(c,) for c, _ in CELLS], "s string")
    got = [r[0] for r in df.select(lenient_integer("s", "int")).collect()]
    assert got == [e for _, e in CELLS]


def test_lenient_bigint_keeps_product_codes_exact(spark, ansi):
    rows = [("9300000000000001",), ("8.0298E+15",), (" 6205547299538167",), ("9007199254740993",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(lenient_integer("s", "bigint")).collect()]
    assert got == [9300000000000001, 8029800000000000, 6205547299538167, 9007199254740993]


NAMES = [
    ("A_B_20260519.csv", "20260519", dt.date(2026, 5, 19), "A_B"),
    ("A_20260230.csv", "20260230", None, "A"),
    ("A_final.csv", "final", None, "A"),
    ("A_20260519 (1).csv", "20260519 (1)", None, "A"),
    ("IDNDST00000_2026123.csv", "2026123", None, "IDNDST00000"),
    ("NOUNDERSCORE", "NOUNDERSCORE", None, None),
]


def test_date_from_file_name(spark, ansi):
    df = spark.createDataFrame([(n,) for n, *_ in NAMES], "f string")
    got = df.select(date_text_of("f"), date_from_file_name("f"), distributor_of_file("f")).collect()
    assert [tuple(r) for r in got] == [(t, d, s) for _, t, d, s in NAMES]


def test_iso_weeks_across_year_end(spark):
    days = [dt.date(2026, 12, 27), dt.date(2026, 12, 28), dt.date(2027, 1, 1), dt.date(2027, 1, 3),
            dt.date(2027, 1, 4)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [tuple(r) for r in df.select(iso_year("d"), iso_week("d"), week_monday("d")).collect()]
    assert got == [(2026, 52, dt.date(2026, 12, 21)), (2026, 53, dt.date(2026, 12, 28)),
                   (2026, 53, dt.date(2026, 12, 28)), (2026, 53, dt.date(2026, 12, 28)),
                   (2027, 1, dt.date(2027, 1, 4))]


def test_value_widens_to_64_bits(spark):
    from feedline.functions.text import units_value
    df = spark.createDataFrame([(2000, 2_000_000), (None, 5)], "Sale_units int, Price int")
    assert [r[0] for r in df.select(units_value()).collect()] == [4_000_000_000, None]


def test_localized_price_rounds_half_even(spark):
    from feedline.plans.quality import localized_prices
    products = spark.createDataFrame([("b", 1, 5), ("b", 2, 7), ("b", 3, 1)], "brand string, ean_code long, base_price int")
    markets = spark.createDataFrame([("AAA", "AAC", 0.5, 1.0)],
                                    "market_code3 string, local_currency string, fx_rate double, price_factor double")
    got = sorted(tuple(r) for r in localized_prices(products, markets).select("ean_code", "list_price").collect())
    assert got == [(1, 2), (2, 4), (3, 1)]
