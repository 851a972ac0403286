"""Raw measure and air-date spellings."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airtime.functions import dates, measures

MEASURE_CASES = [
    ("$1,234.50", Decimal("1234.5")), ("-$5", Decimal("-5")), ("1e3", Decimal("1000")),
    (".5", Decimal("0.5")), (" 12 ", Decimal("12")), ("1.234,56", Decimal("1.2346")),
    ("n/a", Decimal("0")), ("(5)", Decimal("0")), ("5%", Decimal("0")), ("1 000", Decimal("0")),
    ("NaN", Decimal("0")), ("0x10", Decimal("0")), ("Infinity", Decimal("0")),
    ("1e20", Decimal("0")), ("", Decimal("0")), (None, Decimal("0")), ("1d", Decimal("0")),
    ("6.171e+02", Decimal("617.1")), ("-0.00005", Decimal("-0.0001")), ("+5", Decimal("5")),
    ("$", Decimal("0")), ("1.00005", Decimal("1.0001")),
]


def test_measures(spark):
    df = spark.createDataFrame([(r,) for r, _ in MEASURE_CASES], "raw string")
    got = {r["raw"]: r["v"] for r in df.select(
        "raw", measures.measure_value(F.col("raw")).alias("v")).collect()}
    for raw, expected in MEASURE_CASES:
        assert got[raw] == expected, raw


def test_junk_measures(spark):
    cases = [("n/a", True), ("", False), (None, False), (" ", False), ("12", False),
             ("1e20", True), ("$1,000", False), ("(5)", True)]
    df = spark.createDataFrame(cases, "raw string, junk boolean")
    for r in df.select("raw", "junk", measures.measure_is_junk(F.col("raw")).alias("got")).collect():
        assert r["got"] == r["junk"], r["raw"]


DATE_CASES = [
    ("1/7/2024", dt.date(2024, 1, 7)), ("01-07-2024", dt.date(2024, 1, 7)),
    ("1/7-2024", dt.date(2024, 1, 7)), ("2024-1-7", dt.date(2024, 1, 7)),
    ("2/30/2024", dt.date(2024, 3, 1)), ("13/1/2024", dt.date(2025, 1, 1)),
    ("0/0/2024", dt.date(2023, 11, 30)), (None, None), ("", None),
    ("Jan 7, 2024", dt.date(2024, 1, 7)), ("January 7, 2024", dt.date(2024, 1, 7)),
    ("2024/01/07", dt.date(2024, 1, 7)), ("2024/02/30", None), ("1/7/24", None),
    ("soon", None), (" ", None), (" 1/7/2024 ", dt.date(2024, 1, 7)), ("TBD", None),
    ("#REF!", None), ("week 3", None), ("13/31/2025", dt.date(2026, 1, 31)),
]


def test_air_dates(spark):
    df = spark.createDataFrame([(r,) for r, _ in DATE_CASES], "raw string")
    got = {r["raw"]: r["d"] for r in df.select("raw", dates.air_date(F.col("raw")).alias("d")).collect()}
    for raw, expected in DATE_CASES:
        assert got[raw] == expected, raw


@pytest.mark.parametrize("day,order,name", [(dt.date(2024, 1, 7), 0, "Sunday"),
                                            (dt.date(2024, 1, 13), 6, "Saturday")])
def test_weekday(spark, day, order, name):
    df = spark.createDataFrame([(day,)], "d date")
    row = df.select(dates.day_order(F.col("d")).alias("o"), dates.day_name(F.col("d")).alias("n")).first()
    assert (row["o"], row["n"]) == (order, name)
