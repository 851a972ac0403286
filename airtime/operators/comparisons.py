"""Comparisons over time and between tenants: how creatives wear out with
age, how a tenant's stations do beside what others get there, and how each
station does by daypart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime import catalog
from airtime.functions.ratios import ratio_columns, with_ratios
from airtime.operators.filters import drop_unknown


def creative_wearout(spots: DataFrame) -> DataFrame:
    """Sums and ratios per tenant, known creative and week since the creative
    first aired (week 1 is its first seven days); undated spots are left out.

    Spots are summed per day first, so finding the first day sorts at most
    one row per creative and day."""
    sums = [F.sum(m).alias(m) for m in catalog.MEASURES]
    days = drop_unknown(spots, ["creative"]).where(F.col("air_date").isNotNull()).groupBy(
        "client_id", "creative", "air_date").agg(*sums, F.count(F.lit(1)).alias("spot_count"))
    first = F.min("air_date").over(Window.partitionBy("client_id", "creative"))
    week = F.floor(F.date_diff("air_date", "first_air_date") / 7).cast("int") + 1
    weeks = days.withColumn("first_air_date", first).withColumn("week_no", week).groupBy(
        "client_id", "creative", "week_no", "first_air_date").agg(
        *[F.sum(m).cast("double").alias(m) for m in catalog.MEASURES], F.sum("spot_count").alias("spot_count"))
    return with_ratios(weeks)


def station_benchmarks(stations: DataFrame) -> DataFrame:
    """Each tenant's ratios on a station beside those of all other tenants
    there together; NULL where there are no others.

    ``stations`` has exact sums per tenant and station.  It is read twice, so
    it should be stored.  A tenant's peers are the station's total less its
    own sums, which needs no pairing of tenants."""
    totals = stations.groupBy("station").agg(
        *[F.sum(m).alias(f"all_{m}") for m in catalog.MEASURES], (F.count(F.lit(1)) - 1).alias("peers"))
    rows = stations.join(totals, "station").withColumns(
        {f"peer_{m}": F.col(f"all_{m}") - F.col(m) for m in catalog.MEASURES})
    own = [ratio.alias(name) for name, ratio in ratio_columns().items()]
    peer = [F.when(F.col("peers") > 0, ratio).alias(f"peer_{name}") for name, ratio in ratio_columns("peer_").items()]
    return rows.select("client_id", "station", F.col("spend").cast("double").alias("spend"), *own, "peers", *peer)


def station_daypart_grid(pairs: DataFrame) -> DataFrame:
    """One row per tenant and station with a cell for every daypart that the
    tenant has on any station, in code point order; a cell without spots
    holds only its daypart.

    ``pairs`` is the channel by daypart report.  It is read twice, so it
    should be stored."""
    values = [c for c in pairs.columns if c not in ("client_id", "station", "daypart")]
    columns = pairs.groupBy("client_id").agg(F.sort_array(F.collect_set("daypart")).alias("dayparts"))
    stations = pairs.groupBy("client_id", "station").agg(
        F.map_from_entries(F.collect_list(F.struct("daypart", F.struct(*values)))).alias("aired"))

    def cell(daypart: Column) -> Column:
        found = F.try_element_at("aired", daypart)
        return F.struct(daypart.alias("daypart"), *[found[v].alias(v) for v in values])

    return stations.join(columns, "client_id").select(
        "client_id", "station", F.transform("dayparts", cell).alias("cells"))
