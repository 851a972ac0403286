"""Measure and date parsing checked against plain-Python versions of the
same rules on generated text."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airtime.functions import dates, measures

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_measure(text):
    if text is None:
        return Decimal(0)
    s = text.replace("$", "").replace(",", "").strip(" \t\n\r\f\v")
    if not NUMBER.fullmatch(s):
        return Decimal(0)
    try:
        value = Decimal(s).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal(0)
    return value if abs(value) < Decimal(10) ** 14 else Decimal(0)


def python_date(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    m = re.fullmatch(r"([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})", t)
    ymd = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", t)
    if m or ymd:
        if m:
            month, day, year = (int(x) for x in m.groups())
        else:
            year, month, day = (int(x) for x in ymd.groups())
        if year < 1:
            return None
        total = (month - 1)
        y, mo = year + total // 12, total % 12 + 1
        try:
            return dt.date(y, mo, 1) + dt.timedelta(days=day - 1)
        except (ValueError, OverflowError):
            return None
    for fmt in ("%Y/%m/%d", "%b %d, %Y", "%B %d, %Y"):
        try:
            if fmt == "%Y/%m/%d" and not re.fullmatch(r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", t):
                continue
            if fmt != "%Y/%m/%d" and not re.fullmatch(r"[A-Za-z]+ [0-9]{1,2}, [0-9]{4}", t):
                continue
            return dt.datetime.strptime(t, fmt).date()
        except ValueError:
            pass
    return None


measure_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.,$-+eE ", max_size=12),
    st.decimals(min_value=-10 ** 15, max_value=10 ** 15, allow_nan=False, places=6).map(str),
    st.builds(lambda a, b: f"${a:,}.{b}", st.integers(0, 10 ** 7), st.integers(0, 999)),
)
date_text = st.one_of(
    st.none(),
    st.builds(lambda m, d, y, s1, s2, pad: f"{pad}{m}{s1}{d}{s2}{y}{pad}",
              st.integers(0, 19), st.integers(0, 45), st.integers(1990, 2030),
              st.sampled_from("/-"), st.sampled_from("/-"), st.sampled_from(["", " ", "  "])),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(1990, 2030), st.integers(0, 14),
              st.integers(0, 40)),
    st.builds(lambda y, m, d: f"{y}/{m:02d}/{d:02d}", st.integers(1990, 2030), st.integers(1, 13),
              st.integers(1, 31)),
    st.text(alphabet="0123456789/- ", max_size=11),
)


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(measure_text, min_size=1, max_size=40))
def test_measure_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw string")
    got = {r["i"]: r["v"] for r in df.select("i", measures.measure_value(F.col("raw")).alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_measure(t), t


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(date_text, min_size=1, max_size=40))
def test_date_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw string")
    got = {r["i"]: r["d"] for r in df.select("i", dates.air_date(F.col("raw")).alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_date(t), t
