"""Breakdowns over time: running totals by day, from which any period's report
can be read, and months compared with earlier ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime import catalog
from airtime.functions import dates
from airtime.operators.filters import is_known
from airtime.operators.rollups import KNOWN_DIMENSIONS, weekday_name

KEYS = ["station", "creative", "daypart", "day_order"]
GRAINS = {grain: [key for key in keys if key != "day_name"] for grain, keys in catalog.GRAIN_KEYS.items() if grain != "daily"}
SUMS = [*catalog.MEASURES, "spot_count"]
EXACT = "decimal(28,4)"
#: A tenant with more spots than this is spread over the tasks; a task gets about as many spots.
TASK_SPOTS = 250_000


def by_tenant(spots: DataFrame, work: Callable[[DataFrame], DataFrame], split_by: list[str],
              task_spots: int = TASK_SPOTS) -> DataFrame:
    """``work``, which groups within tenants, done on all ``spots``; the result is
    gathered by ``split_by`` for writing.

    A spot falls into a group of every grain, so shuffling groups moves several
    rows a spot, at each step again.  Instead the spots of a tenant are brought
    to one task, where all steps follow without a shuffle.  Tenants too large for
    a task are shuffled by group."""
    sizes = spots.groupBy("client_id").count()
    total, large = sizes.agg(F.sum("count"), F.collect_list(F.when(F.col("count") > task_spots, F.col("client_id")))).first()
    is_large = F.coalesce(F.col("client_id").isin(large), F.lit(False))
    tasks = max((total or 0) // task_spots + 1, spots.sparkSession.sparkContext.defaultParallelism)
    found = work(spots.where(~is_large).repartition(tasks, "client_id"))
    return found.unionByName(work(spots.where(is_large)).hint("rebalance", *[F.col(name) for name in split_by])) if large else found


def sums_by_time(spots: DataFrame, time: str) -> DataFrame:
    """Exact sums of every grain but the daily one, per tenant, key and value
    of the date column ``time``.  Spots without an air date don't count, nor do
    unknown dimensions in their own grains."""
    rows = spots.where(F.col("air_date").isNotNull()).withColumn("day_order", dates.day_order(F.col("air_date")))
    types = dict(rows.dtypes)

    def place(grain: str, keys: list[str]) -> Column:
        known = F.lit(True)
        for dimension in KNOWN_DIMENSIONS.get(grain, []):
            known = known & is_known(F.col(dimension))
        return F.when(known, F.struct(F.lit(grain).alias("grain"), *[
            (F.col(key) if key in keys else F.lit(None).cast(types[key])).alias(key) for key in KEYS]))

    places = F.explode(F.array(*[place(grain, keys) for grain, keys in GRAINS.items()])).alias("place")
    return rows.select("client_id", time, *catalog.MEASURES, places).where("place is not null").select(
        "client_id", "place.*", time, *catalog.MEASURES).groupBy("client_id", "grain", *KEYS, time).agg(
        *[F.sum(name).cast(EXACT).alias(name) for name in catalog.MEASURES], F.count("*").alias("spot_count"))


def running_totals(spots: DataFrame) -> DataFrame:
    """Per tenant, grain, key and day with a spot: exact totals from the key's
    first day up to that day.  A window holds one key's days, never its spots."""
    past = Window.partitionBy("client_id", "grain", *KEYS).orderBy("air_date").rowsBetween(Window.unboundedPreceding, 0)
    return sums_by_time(spots, "air_date").select(
        "client_id", "grain", *KEYS, "air_date", *[F.sum(name).over(past).cast(EXACT).alias(name) for name in catalog.MEASURES],
        F.sum("spot_count").over(past).alias("spot_count"))


def period_rollups(totals: DataFrame, start=None, end=None) -> DataFrame:
    """The totals and breakdowns of any period (inclusive dates) from
    :func:`running_totals`: each key's last row in the period less its last row
    before it.  No spot is read."""
    if end is not None:
        totals = totals.where(F.col("air_date") <= F.lit(end).cast("date"))
    before = F.lit(False) if start is None else F.col("air_date") < F.lit(start).cast("date")

    def last(condition: Column) -> Column:
        return F.max_by(F.struct(*SUMS), F.when(condition, F.col("air_date")))

    found = totals.groupBy("client_id", "grain", *KEYS).agg(
        F.max(F.struct("air_date", F.struct(*SUMS).alias("sums")))["sums"].alias("until"), last(before).alias("earlier"))
    less = lambda name: F.col("until")[name] - F.when(F.col("earlier").isNotNull(), F.col("earlier")[name]).otherwise(0)
    return found.withColumn("spots", less("spot_count")).where("spots > 0").select(
        "client_id", "grain", *KEYS, weekday_name(F.col("day_order")).alias("day_name"),
        *[less(name).cast("double").alias(name) for name in catalog.MEASURES],
        F.when(F.col("grain") != "total", F.col("spots")).alias("spot_count"))


def month_comparison(spots: DataFrame) -> DataFrame:
    """Per tenant, month, grain and key with a spot: its sums beside those of
    the month before and of the same month a year earlier, NULL where the key
    had no spots then.  ``spots`` has the first day of the month in ``month``.

    Each month's sums are sent to the months they are compared with, and one
    grouping puts them side by side."""
    months = sums_by_time(spots, "month")
    sides = {"": 0, "previous_": 1, "year_ago_": 12}
    sent = months.select("client_id", "grain", *KEYS, F.explode(F.array(*[
        F.struct(F.lit(prefix).alias("side"), F.add_months("month", later).alias("month"), *SUMS)
        for prefix, later in sides.items()])).alias("sent")).select("client_id", "grain", *KEYS, "sent.*")
    found = sent.groupBy("client_id", "month", "grain", *KEYS).agg(*[
        F.max(F.when(F.col("side") == prefix, F.col(name))).alias(prefix + name) for prefix in sides for name in SUMS])
    return found.where(F.col("spot_count").isNotNull()).select(
        "client_id", "month", "grain", *KEYS, *[F.col(prefix + name).cast("bigint" if name == "spot_count" else "double")
                                                .alias(prefix + name) for prefix in sides for name in SUMS])
