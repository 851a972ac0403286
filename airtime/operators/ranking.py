"""Ordering, top-k, maxima and heat scores of the breakdown rows a report
shows.

Positions are explicit ``row_number`` columns with every tie broken by the
key columns (strings by code point), so results never depend on arrival
order.  Windows are partitioned by tenant and grain and run over rollup
rows, whose count per tenant is bounded by the number of distinct stations,
creatives and dayparts rather than by the number of spots.  Per-group
maxima are partial aggregations joined back on (tenant, grain)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime import catalog
from airtime.functions import formats
from airtime.operators.rollups import long_breakdowns



def key_order() -> list:
    """Tie-break order: the key columns ascending, strings by code point."""
    return [F.col(c).asc_nulls_first() for c in catalog.BREAKDOWN_KEY_COLUMNS]


def top_by(df: DataFrame, partition: list[str], order: list, n: int | None,
           position: str = "position") -> DataFrame:
    """Number rows within each partition by ``order``; keep positions up to
    ``n`` (all when None).  Spark runs the cut as a per-task group limit
    before the shuffle."""
    w = Window.partitionBy(*partition).orderBy(*order)
    out = df.withColumn(position, F.row_number().over(w).cast("int"))
    return out if n is None else out.where(F.col(position) <= n)


def top_creatives(creatives: DataFrame, n: int = catalog.TOP_CREATIVES) -> DataFrame:
    """Each tenant's ``n`` highest-spend creatives, ties by creative name."""
    return top_by(creatives, ["client_id"],
                  [F.col("spend").desc(), F.col("creative").asc()], n)


def hidden_creative_share(creatives: DataFrame, n: int = catalog.TOP_CREATIVES) -> DataFrame:
    """Per tenant: how many creatives and how much spend fall outside the top
    ``n`` a creative heat map shows: the tenant's total less its top ``n``,
    in exact decimals.  No task ranks all creatives of a tenant."""
    spend = F.sum(F.col("spend").cast("decimal(28,4)"))
    totals = creatives.groupBy("client_id").agg(F.count(F.lit(1)).alias("creatives"), spend.alias("total"))
    shown = top_creatives(creatives, n).groupBy("client_id").agg(F.count(F.lit(1)).alias("shown"),
                                                                 spend.alias("shown_spend"))
    out = totals.join(shown, "client_id").select(
        "client_id", "creatives", (F.col("creatives") - F.col("shown")).alias("hidden_creatives"),
        F.col("total").cast("double").alias("total_spend"),
        (F.col("total") - F.col("shown_spend")).cast("double").alias("hidden_spend"))
    return out.withColumn("hidden_spend_share", F.when(
        F.col("total_spend") != 0, F.col("hidden_spend") / F.col("total_spend")))


def shown_rows(rollups: DataFrame, n: int = catalog.TOP_CREATIVES) -> DataFrame:
    """The breakdown rows a report shows: every row of the channel, daypart,
    weekday and pair grains, and the top ``n`` creatives by spend."""
    rows = long_breakdowns(rollups)
    creative = rows.where(F.col("grain") == "creative")
    others = rows.where(F.col("grain") != "creative")
    top = top_by(creative, ["client_id"], [F.col("spend").desc(), F.col("creative").asc()], n,
                 position="_pos").drop("_pos")
    return others.unionByName(top)


def _metric_value(metric: str):
    return F.col(catalog.METRIC_COLUMNS[metric]).cast("double")


def metric_max(shown: DataFrame) -> DataFrame:
    """Per tenant, grain and catalog metric: the largest shown value, floored
    at 0."""
    per_group = shown.groupBy("client_id", "grain").agg(
        *[F.max(_metric_value(m)).alias(m) for m in catalog.METRIC_CATALOG])
    return per_group.select("client_id", "grain", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"),
                 F.greatest(F.lit(0.0), F.coalesce(F.col(m), F.lit(0.0))).alias("max_value"))
        for m in catalog.METRIC_CATALOG])))


def with_heat(shown: DataFrame) -> DataFrame:
    """Add heat in [0, 1] for conversions, revenue and cpc to every shown
    row: ``p = min(1, value / max(1, group max))``; conversions and revenue
    score p and cpc scores 1 - p.  The group maxima are a partial
    aggregation joined back on (tenant, grain)."""
    maxima = shown.groupBy("client_id", "grain").agg(
        *[F.greatest(F.lit(0.0), F.max(_metric_value(m))).alias(f"max_{m}")
          for m in catalog.HEAT_METRICS])
    joined = shown.join(maxima, ["client_id", "grain"])

    def p(metric: str):
        return F.least(F.lit(1.0), _metric_value(metric) /
                       F.greatest(F.lit(1.0), F.col(f"max_{metric}")))

    def clamp(c):
        return F.least(F.lit(1.0), F.greatest(F.lit(0.0), c))

    return joined.withColumns({
        "conversions_heat": clamp(p("conversions")),
        "revenue_heat": clamp(p("revenue")),
        "cpc_heat": clamp(1 - p("cpc")),
    }).drop(*[f"max_{m}" for m in catalog.HEAT_METRICS])


def heat_scores(shown: DataFrame) -> DataFrame:
    """Heat scores of every shown breakdown row, keyed by tenant, grain and
    key columns."""
    return with_heat(shown).select("client_id", "grain", *catalog.BREAKDOWN_KEY_COLUMNS,
                                   "conversions_heat", "revenue_heat", "cpc_heat")


def rank_by_metric(shown: DataFrame, metric: str = "spend", ascending: bool = False) -> DataFrame:
    """Position of each shown row within its tenant and grain by one catalog
    metric (NULL as 0), ties by the key columns ascending."""
    if metric not in catalog.METRIC_COLUMNS:
        raise ValueError(f"unknown metric {metric!r}")
    value = F.coalesce(_metric_value(metric), F.lit(0.0))
    rows = shown.withColumn("metric_value", value)
    direction = F.col("metric_value").asc() if ascending else F.col("metric_value").desc()
    ranked = top_by(rows, ["client_id", "grain"], [direction, *key_order()], None)
    return ranked.select("client_id", "grain", *catalog.BREAKDOWN_KEY_COLUMNS,
                         "metric_value", "position")


def calendar_order(rollups: DataFrame) -> DataFrame:
    """Weekday rows numbered Sunday to Saturday and daily rows oldest to
    newest, per tenant."""
    rows = rollups.where(F.col("grain").isin("weekday", "daily")).select(
        "client_id", "grain",
        F.when(F.col("grain") == "weekday", F.col("day_order")).alias("day_order"),
        F.when(F.col("grain") == "daily", F.col("air_date")).alias("air_date"))
    return top_by(rows, ["client_id", "grain"],
                  [F.col("day_order").asc_nulls_last(), F.col("air_date").asc_nulls_last()], None)


def channel_roas_ranking(channels: DataFrame) -> DataFrame:
    """Each tenant's stations ranked by return on ad spend, ties by name."""
    return top_by(channels, ["client_id"], [F.col("roas").desc(), F.col("station").asc()], None)


def roas_bands(breakdowns: DataFrame) -> DataFrame:
    """Return-on-spend band of every breakdown row and its place in the band."""
    r = F.col("roas")
    band = (F.when(r < 0.5, "very_low").when(r < 0.8, "low").when(r < 1.2, "neutral")
            .when(r < 2.0, "good").otherwise("excellent"))
    out = breakdowns.select("client_id", "grain", *catalog.BREAKDOWN_KEY_COLUMNS, "roas",
                            band.alias("band"))
    position = (F.when(F.col("band") == "low", (r - 0.5) / 0.3)
                .when(F.col("band") == "good", (r - 1.2) / 0.8))
    return out.withColumn("band_position", position)


def rounded_ratio(num: str, den: str, digits: int, scale: int = 1) -> Column:
    """``scale * num / max(den, 1)`` to ``digits`` decimals, half away from
    zero on the exact value: sums with four decimals are divided as whole
    numbers, with half the divisor added first."""
    whole = lambda c: (c * 10000).cast("decimal(24,0)")
    top = F.abs(whole(F.col(num))) * F.lit(2 * scale * 10 ** digits).cast("decimal(8,0)")
    bottom = whole(F.greatest(F.col(den), F.lit(1)))
    # Less its remainder, the sum divides exactly, and decimals hold every result.
    rounded = ((top + bottom - (top + bottom) % (bottom * 2)) / (bottom * 2)).cast("decimal(32,0)") / F.lit(10 ** digits)
    return (F.when(F.col(num) < 0, -rounded).otherwise(rounded)).cast(f"decimal(34,{digits})")


def format_report(exact: DataFrame) -> DataFrame:
    """Export text for breakdown rows whose sums are exact decimals: dollars,
    cost ratios, ROAS, grouped counts and a percentage."""
    return exact.select(
        "client_id", "grain", *catalog.BREAKDOWN_KEY_COLUMNS,
        formats.dollars(F.col("spend")).alias("spend_text"),
        formats.dollars(F.col("revenue")).alias("revenue_text"),
        formats.dollars(rounded_ratio("spend", "impressions", 2, 1000), 2).alias("cpm_text"),
        formats.dollars(rounded_ratio("spend", "conversions", 2), 2).alias("cpc_text"),
        formats.dollars(rounded_ratio("spend", "responses", 2), 2).alias("cpr_text"),
        formats.multiple(rounded_ratio("revenue", "spend", 2)).alias("roas_text"),
        formats.grouped(F.col("impressions")).alias("impressions_text"),
        formats.grouped(F.col("responses")).alias("responses_text"),
        formats.grouped(F.col("conversions")).alias("conversions_text"),
        formats.grouped(F.col("spot_count").cast("decimal(20,0)")).alias("spot_count_text"),
        formats.percent(rounded_ratio("conversions", "responses", 1, 100)).alias("resp_conv_rate_text"))
