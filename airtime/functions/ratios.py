"""Efficiency ratios of summed measures.

Every denominator is floored at 1 rather than guarded against zero: spend
500 with no conversions costs 500 per conversion, and a denominator of 0.5
also counts as 1.  Sums are cast to double before dividing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def floored_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator.cast("double") / F.greatest(denominator.cast("double"), F.lit(1.0))


def ratio_columns(prefix: str = "") -> dict[str, Column]:
    """cpm, cpc (cost per conversion), cpr, roas and resp_conv_rate over the
    columns ``{prefix}spend`` and so on."""
    def c(name: str) -> Column:
        return F.col(prefix + name)
    return {
        "cpm": floored_ratio(c("spend"), c("impressions")) * 1000,
        "cpc": floored_ratio(c("spend"), c("conversions")),
        "cpr": floored_ratio(c("spend"), c("responses")),
        "roas": floored_ratio(c("revenue"), c("spend")),
        "resp_conv_rate": floored_ratio(c("conversions"), c("responses")),
    }


def with_ratios(df: DataFrame) -> DataFrame:
    """Add the five ratios to a frame of summed measures."""
    return df.withColumns(ratio_columns())
