"""Raw measure text -> exact decimal.

Spreadsheet exports write money and counts as ``$1,234.50``, ``1.2e3``,
`` 12 ``, ``(25.00)``, ``n/a`` and so on.  A measure keeps four decimals so
totals never depend on the order rows are summed in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(18,4)"

# After removing '$' and ',' and trimming: optional sign, digits with an
# optional point (at least one digit) and an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# White space trimmed from both ends of raw text: blank, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_ws(c: Column) -> Column:
    """Trim white space of any kind (not only blanks) from both ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def _stripped(c: Column) -> Column:
    """Measure text without any '$' or ',' and trimmed."""
    return trim_ws(F.translate(c, "$,", ""))


def measure_value(c: Column) -> Column:
    """The decimal(18,4) value of a raw measure; junk, blank and NULL are 0.

    Valid numbers round half away from zero to four decimals; magnitudes of
    10^14 and more do not fit and also become 0."""
    s = _stripped(c)
    parsed = F.when(s.rlike(NUMBER_PATTERN), s.try_cast(MEASURE_TYPE))
    return F.coalesce(parsed, F.lit(0).cast(MEASURE_TYPE))


def measure_is_valid(c: Column) -> Column:
    """True when the text is a number that ``measure_value`` keeps."""
    s = _stripped(c)
    return F.coalesce(s.rlike(NUMBER_PATTERN) & s.try_cast(MEASURE_TYPE).isNotNull(),
                      F.lit(False))


def measure_is_junk(c: Column) -> Column:
    """Non-blank text that is not a valid number (so it silently became 0)."""
    return F.coalesce(trim_ws(c) != "", F.lit(False)) & ~measure_is_valid(c)
