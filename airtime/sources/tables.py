"""Access to the raw input tables, one Parquet dataset per table name.

Only the columns a job selects are read (Parquet column pruning) and its
filters reach the scan.  The raw text tables whose parsing dominates the
work are spread over at least one partition per core."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtime.session import spread, tune

SPOT_LOGS = "spot_logs"
SPOT_UPLOADS = "spot_uploads"
REPORT_PAYLOADS = "report_payloads"
TENANTS = "tenants"
DASHBOARD_CONFIGS = "dashboard_configs"
CONFIG_CHANGES = "config_changes"
CONFIG_RESETS = "config_resets"
SPOT_SHEET_ROWS = "spot_sheet_rows"

RAW_SPOT_COLUMNS = ["spot_id", "client_id", "spot_date", "station", "creative", "daypart",
                    "cost", "impressions", "responses", "sale", "action_revenue", "ingested_at"]
CONFIG_COLUMNS = ["id", "client_id", "layout_json", "updated_at", "created_at"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` stored under the folder ``base``."""
    tune(spark)
    return spark.read.parquet(table_path(base, name))


def spot_logs(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, SPOT_LOGS).select(*RAW_SPOT_COLUMNS))


def dashboard_configs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, DASHBOARD_CONFIGS).select(*CONFIG_COLUMNS)


def config_changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CONFIG_CHANGES).select(
        "seq", "client_id", "layout_json", "changed_at", "role")


def config_resets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CONFIG_RESETS).select("client_id", "requested_at", "requested_by")


def tenants(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TENANTS).select("client_id", "client_name", "onboarded_at")


def spot_uploads(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, SPOT_UPLOADS).select(
        "upload_id", "client_id", "file_name", "uploaded_at", "csv_text"))


def report_payloads(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, REPORT_PAYLOADS).select(
        "payload_id", "client_id", "fetched_at", "body"))
