"""Report rollup jobs over clean spots: totals, breakdowns, all grains,
and the derived ranking, scoring and formatting reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime import catalog
from airtime.operators import comparisons, ranking, rollups
from airtime.plans.spots import clean_spot_table
from airtime.session import materialize, run_folder
from airtime.sources import tables

RATIO_COLUMNS = ["spend", "impressions", "responses", "conversions", "revenue", "spot_count",
                 *catalog.RATIOS]


def kpi_totals(spark: SparkSession, base: str) -> DataFrame:
    return rollups.kpi_totals(clean_spot_table(spark, base))


def date_bounds(spark: SparkSession, base: str) -> DataFrame:
    return rollups.date_bounds(clean_spot_table(spark, base))


def channel_report(spark: SparkSession, base: str) -> DataFrame:
    return rollups.channel_report(clean_spot_table(spark, base))


def creative_report(spark: SparkSession, base: str) -> DataFrame:
    return rollups.creative_report(clean_spot_table(spark, base))


def daypart_report(spark: SparkSession, base: str) -> DataFrame:
    return rollups.daypart_report(clean_spot_table(spark, base))


def weekday_report(spark: SparkSession, base: str) -> DataFrame:
    return rollups.weekday_report(clean_spot_table(spark, base))


def channel_daypart_report(spark: SparkSession, base: str) -> DataFrame:
    return rollups.channel_daypart_report(clean_spot_table(spark, base))


def channel_creative_report(spark: SparkSession, base: str) -> DataFrame:
    return rollups.channel_creative_report(clean_spot_table(spark, base))


def daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return rollups.daily_totals(clean_spot_table(spark, base))


def all_rollups(spark: SparkSession, base: str, start=None, end=None,
                date_scope: str = "daily") -> DataFrame:
    return rollups.all_rollups(clean_spot_table(spark, base), start, end, date_scope)


def period_summary(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    return rollups.period_summary(clean_spot_table(spark, base), start, end)


def report_flags(spark: SparkSession, base: str) -> DataFrame:
    return rollups.report_flags(clean_spot_table(spark, base))


def unattributed_share(spark: SparkSession, base: str) -> DataFrame:
    return rollups.unattributed_share(clean_spot_table(spark, base))


def daily_as_spots(spark: SparkSession, base: str) -> DataFrame:
    return rollups.daily_as_spots(daily_totals(spark, base))


def kpi_ratios(spark: SparkSession, base: str, m: float = 1.0) -> DataFrame:
    return rollups.kpi_ratios(kpi_totals(spark, base), m)


def scaled_breakdowns(spark: SparkSession, base: str, m: float = 1.0) -> DataFrame:
    return rollups.scaled_breakdowns(all_rollups(spark, base), m)


def _shown(spark: SparkSession, base: str) -> DataFrame:
    """The rows that reports show.  Creatives are cut apart from the other
    rows, so the rollups are stored first and the spots are read once."""
    return ranking.shown_rows(materialize(all_rollups(spark, base)))


def metric_max(spark: SparkSession, base: str) -> DataFrame:
    return ranking.metric_max(_shown(spark, base))


def heat_scores(spark: SparkSession, base: str) -> DataFrame:
    return ranking.heat_scores(_shown(spark, base))


def rank_by_metric(spark: SparkSession, base: str, metric: str = "spend",
                   ascending: bool = False) -> DataFrame:
    return ranking.rank_by_metric(_shown(spark, base), metric, ascending)


def calendar_order(spark: SparkSession, base: str) -> DataFrame:
    return ranking.calendar_order(all_rollups(spark, base))


def top_creatives(spark: SparkSession, base: str, n: int = catalog.TOP_CREATIVES) -> DataFrame:
    ranked = ranking.top_creatives(creative_report(spark, base), n)
    return ranked.select("client_id", "creative", "position", *RATIO_COLUMNS)


def hidden_creative_share(spark: SparkSession, base: str,
                          n: int = catalog.TOP_CREATIVES) -> DataFrame:
    """Per tenant, the creatives and spend a creative heat map leaves out."""
    return ranking.hidden_creative_share(materialize(creative_report(spark, base)), n)


def tenant_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant, how recent its spots and stored payloads are."""
    return rollups.tenant_freshness(tables.tenants(spark, base), clean_spot_table(spark, base),
                                    tables.report_payloads(spark, base))


def creative_wearout(spark: SparkSession, base: str) -> DataFrame:
    """How each creative does by weeks since it first aired."""
    return comparisons.creative_wearout(clean_spot_table(spark, base))


def station_benchmarks(spark: SparkSession, base: str) -> DataFrame:
    """Each tenant's stations beside what other tenants get there."""
    spots = clean_spot_table(spark, base)
    return comparisons.station_benchmarks(materialize(
        rollups.breakdown(spots, "channel", ratios=False, decimal_sums=True)))


def station_daypart_grid(spark: SparkSession, base: str) -> DataFrame:
    """The channel by daypart report with one row per station."""
    return comparisons.station_daypart_grid(materialize(channel_daypart_report(spark, base)))


def roas_bands(spark: SparkSession, base: str) -> DataFrame:
    return ranking.roas_bands(rollups.long_breakdowns(all_rollups(spark, base)))


def channel_roas_ranking(spark: SparkSession, base: str) -> DataFrame:
    ranked = ranking.channel_roas_ranking(channel_report(spark, base))
    return ranked.select("client_id", "station", "position", *RATIO_COLUMNS)


def format_report(spark: SparkSession, base: str) -> DataFrame:
    """Export text of every breakdown row.  The rows are stored once; CSV
    exports, a folder per tenant, are written from them.  Returns the stored
    rows."""
    exact = rollups.all_rollups(clean_spot_table(spark, base), exact=True)
    formatted = materialize(ranking.format_report(exact.where(F.col("grain").isin(*catalog.BREAKDOWN_GRAINS))))
    # Station and creative names keep their spaces exactly as delivered.
    (formatted.hint("rebalance", F.col("client_id")).withColumn("by_client_id", F.col("client_id"))
     .write.partitionBy("by_client_id")
     .options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .csv(f"{run_folder(spark, 'report_exports')}/csv"))
    return formatted
