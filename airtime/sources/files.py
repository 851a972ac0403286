"""Reading spot logs and report payloads delivered as files, and saved
configs from a relational store.

Spot CSV files are read with Spark's CSV reader (RFC 4180 quoting, header
row).  Single-line files split across tasks; ``multiline=True`` allows line
breaks inside quoted cells, at the cost of reading each file in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.sources.uploads import CSV_HEADER
from airtime.sources.tables import CONFIG_COLUMNS

# Raw spot_logs column for each header field of a spot export.
HEADER_COLUMNS = {"Date": "spot_date", "Station": "station", "Creative": "creative",
                  "Daypart": "daypart", "Cost": "cost", "Impressions": "impressions",
                  "Responses": "responses", "sale": "sale", "Action_Revenue": "action_revenue"}


def read_spot_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Spot export files as raw text rows named like spot_logs columns.

    Every cell stays text (no inference); rows whose cells are all empty or
    white space are dropped.  Extra leading columns such as ``spot_id`` and
    ``client_id`` are kept when the files carry them."""
    raw = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
           .option("multiLine", str(multiline).lower()).option("inferSchema", "false")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("mode", "PERMISSIVE").csv(path))
    renamed = raw.select(*[F.col(f"`{c}`").alias(HEADER_COLUMNS.get(c, c)) for c in raw.columns])
    filled = [F.coalesce(F.trim(F.col(f"`{c}`")) != "", F.lit(False)) for c in renamed.columns]
    return renamed.where(reduce(lambda a, b: a | b, filled))


def read_report_json(spark: SparkSession, path: str, client_id: str | None = None) -> DataFrame:
    """Report payload files (one JSON document per file) as payload rows
    ``(payload_id, client_id, fetched_at, body)`` ready for
    ``load_report_payloads``.  Each file keeps its text whole; the payload id
    is a stable hash of the file path and the client id comes from the
    document's own ``client_id`` unless given."""
    files = spark.read.text(path, wholetext=True).withColumn("file", F.input_file_name())
    client = F.lit(client_id) if client_id else F.get_json_object("value", "$.client_id")
    return files.select(F.xxhash64("file").alias("payload_id"), client.alias("client_id"),
                        F.current_timestamp().alias("fetched_at"), F.col("value").alias("body"))


def read_config_table(spark: SparkSession, url: str, table: str,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """Saved report configs read from a relational store over JDBC."""
    return spark.read.jdbc(url, table, properties=properties or {}).select(*CONFIG_COLUMNS)


__all__ = ["read_spot_csv", "read_report_json", "read_config_table", "CSV_HEADER"]
