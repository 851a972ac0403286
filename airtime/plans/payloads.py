"""Jobs over stored backend report payloads and report documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators import documents, reconciliation
from airtime.plans.reports import latest_payload_rollups
from airtime.plans.rollups import all_rollups
from airtime.plans.spots import clean_spot_table
from airtime.session import materialize, run_folder
from airtime.sources import payloads, tables


def load_report_payloads(spark: SparkSession, base: str) -> DataFrame:
    return payloads.load_report_payloads(tables.report_payloads(spark, base))


def weekday_from_daily(spark: SparkSession, base: str) -> DataFrame:
    parsed = payloads.parse_payloads(tables.report_payloads(spark, base))
    return payloads.weekday_from_daily(parsed)


def payload_audit(spark: SparkSession, base: str) -> DataFrame:
    return payloads.payload_audit(tables.report_payloads(spark, base))


def tenant_report_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each tenant's report document, published as one text file per tenant;
    returns the documents."""
    docs = documents.report_documents(all_rollups(spark, base))
    out = run_folder(spark, "report_documents")
    docs.write.partitionBy("client_id").text(out)
    written = spark.read.text(out)
    return written.select(F.get_json_object("value", "$.client_id").alias("client_id"), F.col("value").alias("document"))


def payload_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """What each tenant was last served beside what its spots gave at that time."""
    table = tables.report_payloads(spark, base)
    served = materialize(latest_payload_rollups(table))
    latest = materialize(table.select("payload_id", "fetched_at").join(
        served.select("client_id", "payload_id").distinct(), "payload_id"))
    rebuilt = reconciliation.rebuilt_rollups(clean_spot_table(spark, base), latest)
    return reconciliation.reconcile(served, rebuilt, latest)
