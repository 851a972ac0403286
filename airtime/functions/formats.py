"""Fixed US text formats for exported reports.

Rounding is half away from zero on decimal values, so callers pass exact
decimal sums and ratios; thousands are grouped with ','."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _signed(rounded: Column, digits: int, prefix: str = "", suffix: str = "") -> Column:
    body = F.format_number(F.abs(rounded), digits)
    sign = F.when(rounded < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(rounded.isNotNull(), F.concat(sign, F.lit(prefix), body, F.lit(suffix)))


def dollars(c: Column, digits: int = 0) -> Column:
    """'$1,901', '-$5' (digits=0) or '$0.13' (digits=2)."""
    return _signed(F.round(c, digits), digits, prefix="$")


def multiple(c: Column) -> Column:
    """Return on spend as '2.00x'."""
    return _signed(F.round(c, 2), 2, suffix="x")


def grouped(c: Column) -> Column:
    """Grouped number with up to three decimals and no trailing zeros:
    '1,234.568', '50,000'."""
    text = _signed(F.round(c, 3), 3)
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def percent(fraction_times_100: Column) -> Column:
    """A percentage with one decimal, given the value already times 100."""
    return _signed(F.round(fraction_times_100, 1), 1, suffix="%")
