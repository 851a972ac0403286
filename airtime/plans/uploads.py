"""Jobs over uploaded spreadsheet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtime.operators import rollups, uploads
from airtime.session import run_folder
from airtime.sources import storage, tables
from airtime.sources.uploads import read_spot_csv_rows as split_rows


def read_spot_csv_rows(spark: SparkSession, base: str) -> DataFrame:
    return split_rows(tables.spot_uploads(spark, base))


def ingest_spot_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Typed spots from every upload, published as a spot table split by
    tenant; returns the written table."""
    spots = uploads.ingest_spot_uploads(tables.spot_uploads(spark, base))
    path = storage.write_version(spots, run_folder(spark, "upload_spots"),
                                 partition_by=["client_id"])
    return storage.read_back(spark, path, spots)


def upload_record_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per-upload validation report, published beside the ingested spots."""
    report = uploads.upload_record_audit(tables.spot_uploads(spark, base))
    path = storage.write_version(report, run_folder(spark, "upload_audit"))
    return spark.read.parquet(path).select(*report.columns)


def upload_rollups(spark: SparkSession, base: str) -> DataFrame:
    return rollups.all_rollups(uploads.upload_spots(tables.spot_uploads(spark, base)))
