"""Rollups of clean spots: tenant totals and the seven breakdown grains.

All grains group by ``client_id`` too.  Sums are exact decimals, output as
double; ``spot_count`` counts rows, repeats included.  A dimension that is
NULL, empty or exactly 'Unknown' keeps its rows out of that dimension's
breakdowns but never out of the totals or the other grains.

Each aggregate is a hash aggregation with a partial (map-side) step, so a
tenant holding a large share of the spots is combined inside every map
task before the shuffle and never gathers on one reducer."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime import catalog
from airtime.functions import dates
from airtime.functions.ratios import floored_ratio, with_ratios
from airtime.operators.filters import drop_unknown, filter_dates, is_known

# Grain -> dimensions whose unknown values drop a row from that grain.
KNOWN_DIMENSIONS = {
    "channel": ["station"],
    "creative": ["creative"],
    "daypart": ["daypart"],
    "channel_daypart": ["station", "daypart"],
    "channel_creative": ["station", "creative"],
}
ROLLUP_GROUP_COLUMNS = ["client_id", "station", "creative", "daypart", "day_order", "air_date"]
# Weekday names by day_order (Sunday = 0), attached after aggregating so no
# per-row date formatting is needed.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _sums(decimal: bool = False) -> list[Column]:
    if decimal:
        return [F.sum(m).alias(m) for m in catalog.MEASURES]
    return [F.sum(m).cast("double").alias(m) for m in catalog.MEASURES]


def _spot_count() -> Column:
    return F.count(F.lit(1)).cast("bigint").alias("spot_count")


def with_weekday(spots: DataFrame) -> DataFrame:
    """Add day_order (Sunday = 0) and day_name from air_date."""
    return spots.withColumns({"day_order": dates.day_order(F.col("air_date")),
                              "day_name": dates.day_name(F.col("air_date"))})


def grain_rows(spots: DataFrame, grain: str) -> DataFrame:
    """The spots a grain counts: known dimensions, or a date for the
    weekday and daily grains."""
    if grain in KNOWN_DIMENSIONS:
        return drop_unknown(spots, KNOWN_DIMENSIONS[grain])
    if grain in ("weekday", "daily"):
        return spots.where(F.col("air_date").isNotNull())
    return spots


def breakdown(spots: DataFrame, grain: str, ratios: bool = True,
              decimal_sums: bool = False) -> DataFrame:
    """Sums and spot count per tenant and grain key, with the five ratios
    unless ``ratios`` is False."""
    keys = [k for k in catalog.GRAIN_KEYS[grain] if k != "day_name"]
    rows = grain_rows(spots, grain)
    if grain == "weekday":
        rows = rows.withColumn("day_order", dates.day_order(F.col("air_date")))
    out = rows.groupBy("client_id", *keys).agg(*_sums(decimal_sums), _spot_count())
    if grain == "weekday":
        out = out.select("client_id", "day_order", weekday_name(F.col("day_order")).alias("day_name"),
                         *[c for c in out.columns if c not in ("client_id", "day_order")])
    if ratios and grain != "daily":
        out = with_ratios(out)
    return out


def channel_report(spots: DataFrame) -> DataFrame:
    return breakdown(spots, "channel")


def creative_report(spots: DataFrame) -> DataFrame:
    return breakdown(spots, "creative")


def daypart_report(spots: DataFrame) -> DataFrame:
    return breakdown(spots, "daypart")


def weekday_report(spots: DataFrame) -> DataFrame:
    return breakdown(spots, "weekday")


def channel_daypart_report(spots: DataFrame) -> DataFrame:
    return breakdown(spots, "channel_daypart")


def channel_creative_report(spots: DataFrame) -> DataFrame:
    return breakdown(spots, "channel_creative")


def daily_totals(spots: DataFrame) -> DataFrame:
    """Per tenant and air date: sums and spot count; days without spots get
    no row."""
    return breakdown(spots, "daily", ratios=False)


def kpi_totals(spots: DataFrame) -> DataFrame:
    """Per tenant: the five totals over all its rows, whatever their
    dimensions or dates."""
    return spots.groupBy("client_id").agg(
        *[F.sum(m).cast("double").alias(f"total_{m}") for m in catalog.MEASURES])


def date_bounds(spots: DataFrame) -> DataFrame:
    """Per tenant: earliest and latest air date (NULL when none is dated)."""
    return spots.groupBy("client_id").agg(F.min("air_date").alias("earliest_date"),
                                          F.max("air_date").alias("latest_date"))


def weekday_name(order):
    """English weekday name of a day_order column."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(order.between(0, 6), F.get(names, order))


def _grouping_id(grain: str) -> int:
    """Spark's grouping_id for a grain: bit set for each rolled-up column,
    the first group-by column being the most significant bit."""
    kept = {"client_id", *catalog.GRAIN_KEYS[grain]} - {"day_name"}
    n = len(ROLLUP_GROUP_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(ROLLUP_GROUP_COLUMNS) if c not in kept)


def all_rollups(spots: DataFrame, start=None, end=None, date_scope: str = "daily",
                exact: bool = False) -> DataFrame:
    """All eight grains in one long table from a single scan and a single
    shuffle (GROUPING SETS).

    With ``date_scope='all'`` the date range filters the spots first; with
    ``'daily'`` only daily rows are limited, which is the same as filtering
    those rows after the aggregate because their key is the date itself.
    Unknown-dimension groups are dropped per grain after aggregating, and
    ``grain`` comes from grouping_id so a real NULL key is never mistaken
    for a rolled-up column.  ``exact`` keeps the sums as decimals."""
    if date_scope not in ("daily", "all"):
        raise ValueError("date_scope must be 'daily' or 'all'")
    if date_scope == "all":
        spots = filter_dates(spots, start, end)
    rows = spots.withColumn("day_order", dates.day_order(F.col("air_date")))
    sets = [[F.col(c) for c in ["client_id", *catalog.GRAIN_KEYS[g]] if c != "day_name"]
            for g in catalog.GRAIN_KEYS]
    agg = rows.groupingSets(sets, *[F.col(c) for c in ROLLUP_GROUP_COLUMNS]).agg(
        *_sums(decimal=exact), _spot_count(), F.min("air_date").alias("earliest_date"),
        F.max("air_date").alias("latest_date"), F.grouping_id().alias("gid"))
    grain = None
    for g in catalog.GRAIN_KEYS:
        cond = F.col("gid") == _grouping_id(g)
        grain = F.when(cond, F.lit(g)) if grain is None else grain.when(cond, F.lit(g))
    agg = agg.withColumns({"grain": grain, "day_name": weekday_name(F.col("day_order"))})
    keep = F.lit(False)
    for g in catalog.GRAIN_KEYS:
        cond = F.lit(True)
        for d in KNOWN_DIMENSIONS.get(g, []):
            cond = cond & is_known(F.col(d))
        if g in ("weekday", "daily"):
            cond = cond & F.col("air_date" if g == "daily" else "day_order").isNotNull()
        if g == "daily" and date_scope == "daily":
            if start is not None:
                cond = cond & (F.col("air_date") >= F.lit(start).cast("date"))
            if end is not None:
                cond = cond & (F.col("air_date") <= F.lit(end).cast("date"))
        keep = keep | ((F.col("grain") == g) & cond)
    is_total = F.col("grain") == "total"
    return agg.where(keep).select(
        "client_id", "grain", "station", "creative", "daypart", "day_order", "day_name",
        "air_date", *catalog.MEASURES,
        F.when(~is_total, F.col("spot_count")).alias("spot_count"),
        F.when(is_total, F.col("earliest_date")).alias("earliest_date"),
        F.when(is_total, F.col("latest_date")).alias("latest_date"))


def kpi_ratios(totals: DataFrame, m: float = 1.0) -> DataFrame:
    """Tenant headline figures after the spend multiplier ``m``: spend,
    conversions and revenue are scaled, then roas, avg_cpp (spend per
    conversion) and cpr are taken from the scaled values."""
    scaled = totals.select(
        "client_id",
        (F.col("total_spend") * m).alias("total_spend"),
        F.col("total_impressions").cast("double").alias("total_impressions"),
        F.col("total_responses").cast("double").alias("total_responses"),
        (F.col("total_conversions") * m).alias("total_conversions"),
        (F.col("total_revenue") * m).alias("total_revenue"))
    return scaled.withColumns({
        "roas": floored_ratio(F.col("total_revenue"), F.col("total_spend")),
        "avg_cpp": floored_ratio(F.col("total_spend"), F.col("total_conversions")),
        "cpr": floored_ratio(F.col("total_spend"), F.col("total_responses")),
    })


def long_breakdowns(rollups: DataFrame) -> DataFrame:
    """The six breakdown grains of a rollup table, with their ratios."""
    rows = rollups.where(F.col("grain").isin(*catalog.BREAKDOWN_GRAINS))
    return with_ratios(rows.select("client_id", "grain", *catalog.BREAKDOWN_KEY_COLUMNS,
                                   *catalog.MEASURES, "spot_count"))


def scaled_breakdowns(rollups: DataFrame, m: float = 1.0) -> DataFrame:
    """Breakdown rows with spend, conversions and revenue times ``m``; the
    ratios keep their unscaled values."""
    rows = long_breakdowns(rollups)
    return rows.withColumns({c: F.col(c) * m for c in ("spend", "conversions", "revenue")})


def period_summary(spots: DataFrame, start=None, end=None) -> DataFrame:
    """Per tenant over an optional inclusive period: totals, the actual date
    span and tenant-level ratios."""
    rows = filter_dates(spots, start, end)
    out = rows.groupBy("client_id").agg(
        *[F.sum(m).cast("double").alias(f"total_{m}") for m in catalog.MEASURES],
        F.min("air_date").alias("earliest_date"), F.max("air_date").alias("latest_date"))
    return out.withColumns({
        "roas": floored_ratio(F.col("total_revenue"), F.col("total_spend")),
        "avg_cpp": floored_ratio(F.col("total_spend"), F.col("total_conversions")),
        "cpr": floored_ratio(F.col("total_spend"), F.col("total_responses")),
    })


def report_flags(spots: DataFrame) -> DataFrame:
    """Per tenant: whether its report has more than one creative, and whether
    its daily series is empty because no spot is dated."""
    creatives = spots.groupBy("client_id", "creative").agg(F.count("air_date").alias("dated_spots"))
    return creatives.groupBy("client_id").agg(
        (F.count_if(is_known(F.col("creative"))) > 1).alias("multiple_creatives"),
        (F.sum("dated_spots") == 0).alias("no_daily_rows"))


def unattributed_share(spots: DataFrame) -> DataFrame:
    """Per tenant and dimension: spend and spots a breakdown leaves out
    because the dimension is unknown (or the date missing)."""
    excluded = {
        "station": ~is_known(F.col("station")),
        "creative": ~is_known(F.col("creative")),
        "daypart": ~is_known(F.col("daypart")),
        "air_date": F.col("air_date").isNull(),
    }
    aggs = [F.sum("spend").alias("total_spend")]
    for name, cond in excluded.items():
        aggs.append(F.sum(F.when(cond, F.col("spend")).otherwise(F.lit(0))).alias(f"x_spend_{name}"))
        aggs.append(F.count_if(cond).alias(f"x_spots_{name}"))
    per_tenant = spots.groupBy("client_id").agg(*aggs)
    stacked = per_tenant.select("client_id", "total_spend", F.inline(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(f"x_spend_{name}").alias("excluded_spend"),
                 F.col(f"x_spots_{name}").alias("excluded_spots")) for name in excluded])))
    return stacked.select(
        "client_id", "dimension", F.col("excluded_spend").cast("double").alias("excluded_spend"),
        F.col("excluded_spots").cast("bigint").alias("excluded_spots"),
        F.col("total_spend").cast("double").alias("total_spend"),
        F.when(F.col("total_spend") != 0,
               F.col("excluded_spend").cast("double") / F.col("total_spend").cast("double")
               ).alias("spend_share"))


def daily_as_spots(daily: DataFrame) -> DataFrame:
    """Daily totals recast as spot-shaped rows whose dimensions read 'All';
    the spot count is not carried."""
    return daily.select("client_id", "air_date", F.lit("All").alias("station"),
                        F.lit("All").alias("creative"), F.lit("All").alias("daypart"),
                        *[F.col(m).cast("double").alias(m) for m in catalog.MEASURES])


def tenant_freshness(tenants: DataFrame, spots: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per tenant (from the tenant list, the spots or the payloads): spot
    rows, the latest spot arrival and air date, and the latest stored
    payload, to find reports that have gone stale.  Each input is read once
    and aggregated per tenant before the rows are combined."""
    spot_stats = spots.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("spot_rows"), F.max("ingested_at").alias("latest_spot_arrival"),
        F.max("air_date").alias("latest_air_date"))
    payload_stats = payloads.groupBy("client_id").agg(F.max("fetched_at").alias("latest_payload_fetch"))
    rows = (spot_stats.unionByName(payload_stats, allowMissingColumns=True)
            .unionByName(tenants.select("client_id"), allowMissingColumns=True))
    return rows.groupBy("client_id").agg(
        F.coalesce(F.sum("spot_rows"), F.lit(0)).cast("bigint").alias("spot_rows"),
        *[F.max(c).alias(c) for c in ("latest_spot_arrival", "latest_air_date", "latest_payload_fetch")])
