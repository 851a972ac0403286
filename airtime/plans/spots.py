"""Jobs over raw spot logs: cleaning, parsing audits, versions, extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from airtime.operators import attribution, cleaning, extracts, filters, names, periods
from airtime.session import run_folder
from airtime.sources import storage, tables


def clean_spot_table(spark: SparkSession, base: str) -> DataFrame:
    """Typed spots of the whole spot log (lazy; nothing written)."""
    return cleaning.clean_spots(tables.spot_logs(spark, base))


def clean_spot_logs(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Clean every raw spot row and publish the clean spot table split by
    tenant as a new version of ``table_dir`` (a new folder when not given),
    fully rewritten on each run; returns the written table."""
    out = table_dir or run_folder(spark, "clean_spots")
    spots = clean_spot_table(spark, base).select(*cleaning.CLEAN_SPOT_COLUMNS)
    return storage.read_back(spark, storage.write_version(spots, out, partition_by=["client_id"]), spots)


def clean_measures(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw measure spelling with its parsed value."""
    return cleaning.measure_spellings(tables.spot_logs(spark, base))


def normalize_dates(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw air-date spelling with its parsed date."""
    return cleaning.date_spellings(tables.spot_logs(spark, base))


def add_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Every parsed air date with its weekday number and name."""
    return cleaning.air_weekdays(tables.spot_logs(spark, base))


def spot_quality_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant, the raw rows that cleaning loses detail on."""
    return cleaning.spot_quality_audit(tables.spot_logs(spark, base))


def repeated_spot_report(spark: SparkSession, base: str) -> DataFrame:
    """Spot ids delivered more than once, with copies and versions."""
    return cleaning.repeated_spots(tables.spot_logs(spark, base))


def upsert_spot_versions(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Merge the delivered spot rows into the current-spots table kept in
    ``table_dir`` (latest version per spot id), publish the result as its
    new version, and return it.  The merge is an idempotent maximum, so
    re-running a batch leaves the table unchanged.  Without ``table_dir`` a
    new, empty table is started."""
    table_dir = table_dir or run_folder(spark, "current_spots")
    batch = cleaning.keyed_clean_spots(tables.spot_logs(spark, base))
    merged = cleaning.merge_spot_versions(storage.read_latest(spark, table_dir), batch)
    path = storage.write_version(merged, table_dir)
    return cleaning.current_spots(spark.read.parquet(path))


def monthly_billing_check(spark: SparkSession, base: str) -> DataFrame:
    """What each tenant owes per station and month when every spot counts
    once at its corrected cost, beside the spend its reports show."""
    return cleaning.monthly_billing(clean_spot_table(spark, base), upsert_spot_versions(spark, base))


def late_arrival_report(spark: SparkSession, base: str, days: int = 14) -> DataFrame:
    """Per tenant, the spots that arrived more than ``days`` days after airing."""
    return cleaning.late_arrival_report(clean_spot_table(spark, base), days)


def largest_tenant(spots: DataFrame) -> str:
    """The tenant with the most spot rows (ties by client_id)."""
    row = (spots.groupBy("client_id").count()
           .orderBy(F.col("count").desc(), F.col("client_id")).first())
    return row["client_id"]


def spot_extract(spark: SparkSession, base: str, client: str | None = None, start=None,
                 end=None, limit: int = 10000) -> DataFrame:
    """One tenant's clean spots for an optional date range, oldest first,
    capped at ``limit`` rows.  Without ``client`` the tenant with the most
    rows is extracted."""
    spots = clean_spot_table(spark, base)
    if client is None:
        client = largest_tenant(tables.spot_logs(spark, base))
    return cleaning.spot_extract(spots, client, start, end, limit)


def spot_extract_all_tenants(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Every tenant's clean spots for an optional date range, oldest first and
    numbered, published split by tenant; returns the written table."""
    rows = extracts.numbered_by_tenant(filters.filter_dates(clean_spot_table(spark, base), start, end))
    path = storage.write_version(rows, run_folder(spark, "spot_extracts"), partition_by=["client_id"])
    return storage.read_back(spark, path, rows)


def store_typed_spots(spark: SparkSession, base: str, table_dir: str) -> str:
    """Clean all raw spots once into a table split by tenant and month of air
    date, so that a report over few months of a tenant opens only their files;
    returns the new version's folder."""
    spots = clean_spot_table(spark, base).withColumn("month", F.trunc("air_date", "month"))
    return storage.write_version(spots, table_dir, partition_by=["client_id", "month"])


def typed_spots(spark: SparkSession, path: str, client: str | None = None, start=None, end=None) -> DataFrame:
    """Stored typed spots of one tenant or all, in an optional date range.  The
    filters on folders leave the files of other tenants and months unopened."""
    names = spark.read.parquet(path).schema
    folders = {"by_client_id": StringType(), "by_month": DateType()}
    rows = spark.read.schema(StructType([StructField(f.name, folders.get(f.name, f.dataType)) for f in names])).parquet(path)
    if client is not None:
        rows = filters.filter_client(rows, client)
        if client:  # An empty name has no folder of its own.
            rows = rows.where(F.col("by_client_id") == client)
    if start is not None:
        rows = rows.where(F.col("by_month") >= F.trunc(F.lit(start).cast("date"), "month"))
    if end is not None:
        rows = rows.where(F.col("by_month") <= F.lit(end).cast("date"))
    return filters.filter_dates(rows, start, end).select(*cleaning.CLEAN_SPOT_COLUMNS, "month")


def month_comparison(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Each tenant's totals and breakdowns by month, beside the month before and
    the same month a year earlier, from the typed spot table that it stores."""
    path = store_typed_spots(spark, base, table_dir or run_folder(spark, "typed_spots"))
    return periods.by_tenant(typed_spots(spark, path), periods.month_comparison, ["client_id"])


def period_ready_views(spark: SparkSession, base: str) -> DataFrame:
    """Running totals by day of every tenant and breakdown key, published split
    by tenant and grain; ``periods.period_rollups`` reads any period from them."""
    split_by = ["client_id", "grain"]
    totals = periods.by_tenant(clean_spot_table(spark, base), periods.running_totals, split_by)
    path = storage.write_version(totals, run_folder(spark, "period_views"), split_by, gathered=True)
    return storage.read_back(spark, path, totals)


def spot_row_documents(spark: SparkSession, base: str, n: int = 100_000) -> DataFrame:
    """Each tenant's spots as a JSON document in parts of at most ``n``
    characters, published split by tenant; returns the written parts."""
    parts = extracts.row_documents(extracts.numbered_by_tenant(clean_spot_table(spark, base)), n)
    path = storage.write_version(parts, run_folder(spark, "spot_documents"), partition_by=["client_id"])
    return storage.read_back(spark, path, parts)


def name_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Stations, creatives and dayparts that reports split over several spellings."""
    return names.name_corrections(clean_spot_table(spark, base))


def response_drivers(spark: SparkSession, base: str) -> DataFrame:
    """What each station, creative and daypart contributes to responses by itself,
    so that a creative isn't praised for the good stations it ran on."""
    return attribution.response_drivers(clean_spot_table(spark, base))


def upload_spot_versions(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Merge delivered spots and the rows of uploaded sheets into the
    current-spots table in ``table_dir`` (a new one when not given) and return
    it.  Sheet rows that name no spot are set aside in a table of their own."""
    table_dir = table_dir or run_folder(spark, "current_spots")
    sheets = tables.read_table(spark, base, tables.SPOT_SHEET_ROWS)
    storage.write_version(sheets.where("spot_id is null"), f"{table_dir}/set_aside")
    versions = cleaning.spot_versions(tables.spot_logs(spark, base), "delivered", "ingested_at").unionByName(
        cleaning.spot_versions(sheets.where("spot_id is not null"), "uploaded", "uploaded_at"))
    current = storage.read_latest(spark, f"{table_dir}/spots")
    merged = cleaning.latest_versions(versions if current is None else current.unionByName(versions))
    path = storage.write_version(merged, f"{table_dir}/spots")
    return spark.read.parquet(path).select("spot_id", *cleaning.VERSION_COLUMNS)
