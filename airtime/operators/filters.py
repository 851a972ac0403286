"""Row filters shared by the jobs: one tenant, a date range, known
dimension values.  Each is a plain predicate, so it reaches the Parquet scan
whenever the filtered column is read as stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime import catalog


def is_known(c):
    """A dimension value a breakdown keeps: not NULL, not empty and not
    exactly 'Unknown' (case and spaces matter)."""
    return F.coalesce(~c.isin(*catalog.UNKNOWN_VALUES), F.lit(False))


def filter_client(spots: DataFrame, client: str) -> DataFrame:
    """Keep one tenant (exact match)."""
    return spots.where(F.col("client_id") == F.lit(client))


def filter_dates(spots: DataFrame, start=None, end=None) -> DataFrame:
    """Keep an inclusive date range; any bound drops undated rows."""
    if start is not None:
        spots = spots.where(F.col("air_date") >= F.lit(start).cast("date"))
    if end is not None:
        spots = spots.where(F.col("air_date") <= F.lit(end).cast("date"))
    return spots


def drop_unknown(spots: DataFrame, dims: list[str]) -> DataFrame:
    """Drop rows whose listed dimensions are NULL, empty or exactly
    'Unknown'; other spellings such as 'unknown' stay."""
    return spots.where(reduce(lambda a, b: a & b, [is_known(F.col(d)) for d in dims]))
