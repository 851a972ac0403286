"""Scheduled jobs: rewriting and incrementally refreshing the stored
rollup views, and the nightly refresh of everything a report reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime import catalog
from airtime.operators import (cleaning, config_store, documents, layouts, reports, rollups, stored_views,
                               uploads, views)
from airtime.session import materialize, run_folder
from airtime.sources import storage, tables

# Window of arrivals that ``incremental_rollup_refresh`` applies when none
# is given: spots ingested during December 2025.
DEFAULT_REFRESH_FROM = "2025-12-01T00:00:00Z"
DEFAULT_REFRESH_TO = "2026-01-01T00:00:00Z"


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def publish_views(spark: SparkSession, table: DataFrame, views_dir: str) -> DataFrame:
    """Publish rollup views split by tenant and grain as a new version that
    replaces the previous one; returns the published rows."""
    path = storage.write_version(table, views_dir, partition_by=["client_id", "grain"])
    return storage.read_back(spark, path, table)


def refresh_rollup_views(spark: SparkSession, base: str, views_dir: str | None = None) -> DataFrame:
    """Clean all raw spots and rewrite every tenant's rollup views as a new
    version of ``views_dir`` (a new folder when not given), replacing the
    previous version for readers."""
    table = rollups.all_rollups(cleaning.clean_spots(tables.spot_logs(spark, base)))
    return publish_views(spark, table, views_dir or run_folder(spark, "rollup_views"))


def write_slices(table: DataFrame, views_dir: str) -> str:
    """Store views split into slices of tenants, so that the number of files
    doesn't grow with the tenants; returns the new version's folder."""
    return storage.write_version(table.withColumn("slice", stored_views.slice_number()), views_dir, partition_by=["slice"])


def incremental_rollup_refresh(spark: SparkSession, base: str, t1: str = DEFAULT_REFRESH_FROM,
                               t2: str = DEFAULT_REFRESH_TO) -> DataFrame:
    """Store the exact views as of ``t1``, then refresh only the groups
    touched by spots ingested in ``(t1, t2]`` from those views and the new
    spots alone, merge them into the views by key and publish the result;
    returns the refreshed rows."""
    spots = cleaning.clean_spots(tables.spot_logs(spark, base))
    arrived = F.col("ingested_at")
    views_dir = run_folder(spark, "rollup_views_exact")
    exact_t1 = rollups.all_rollups(spots.where(arrived <= F.lit(t1).cast("timestamp")), exact=True)
    stored = storage.read_back(spark, write_slices(exact_t1, views_dir), exact_t1)
    new = spots.where((arrived > F.lit(t1).cast("timestamp")) &
                      (arrived <= F.lit(t2).cast("timestamp")))
    touched = views.refresh_touched(stored, new)
    changed = storage.read_back(spark, storage.write_version(touched, run_folder(spark, "rollup_view_changes")),
                    touched)
    write_slices(views.merge_views(stored, changed), views_dir)
    return views.as_reported(changed)


def quarter_starts(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """The quarter starts (UTC) from the first at or after ``first`` to the
    first at or after ``last``."""
    found, year, month = [], first.year, 1
    while not found or found[-1] < last:
        moment = dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
        if moment >= first:
            found.append(moment)
        year, month = (year + 1, 1) if month == 10 else (year, month + 3)
    return found


def refresh_stored_views(spark: SparkSession, base: str, store: str | None = None,
                         moments: list[dt.datetime] | None = None) -> DataFrame:
    """Bring the views kept in ``store`` (a new one when not given) up to each
    of ``moments``, by default every quarter start in the spots' arrivals;
    returns what each run changed.  Runs that are already done are skipped."""
    store = store or run_folder(spark, "stored_views")
    if moments is None:
        arrived = F.unix_micros("ingested_at")
        bounds = tables.spot_logs(spark, base).agg(F.min(arrived), F.max(arrived)).first()
        moments = [] if bounds[0] is None else quarter_starts(*[EPOCH + dt.timedelta(microseconds=at) for at in bounds])
    spots = cleaning.clean_spots(tables.spot_logs(spark, base))
    for moment in sorted(moments):
        stored_views.refresh(spark, spots, store, (moment - EPOCH) // dt.timedelta(microseconds=1))
    return stored_views.records(spark, store).drop("changes").withColumn("stored_spend", F.col("stored_spend").cast("double"))


def nightly_report_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The scheduled refresh: clean the spot log and ingest uploads, rewrite
    the rollup views from both, apply layout changes and then resets, and
    publish every tenant's report document and configured report.  Each
    step reads the table the previous one wrote, so no lineage is carried
    across steps.  Returns the published configured reports."""
    delivered = cleaning.clean_spots(tables.spot_logs(spark, base))
    clean_path = storage.write_version(delivered, run_folder(spark, "clean_spots"), partition_by=["client_id"])
    uploaded = uploads.ingest_spot_uploads(tables.spot_uploads(spark, base))
    upload_path = storage.write_version(uploaded, run_folder(spark, "upload_spots"), partition_by=["client_id"])
    shape = ["client_id", "air_date", "station", "creative", "daypart", *catalog.MEASURES]
    spots = (storage.read_back(spark, clean_path, delivered).select(*shape)
             .unionByName(storage.read_back(spark, upload_path, uploaded).select(*shape)))
    views_table = rollups.all_rollups(spots)
    rollup_table = storage.read_back(spark, write_slices(views_table, run_folder(spark, "rollup_views")), views_table)
    configs = config_store.reset_configs(
        config_store.merge_configs(tables.dashboard_configs(spark, base),
                                   tables.config_changes(spark, base)),
        tables.config_resets(spark, base))
    config_path = storage.write_version(configs, run_folder(spark, "dashboard_configs"))
    configs = spark.read.parquet(config_path)
    docs = documents.report_documents(rollup_table)
    docs.write.partitionBy("client_id").text(run_folder(spark, "report_documents"))
    entries = materialize(layouts.visible_module_entries(
        layouts.resolve_layouts(tables.tenants(spark, base), configs)))
    report = reports.configured_report(rollup_table, entries)
    path = storage.write_version(report, run_folder(spark, "configured_reports"),
                                 partition_by=["client_id"])
    return storage.read_back(spark, path, report)
