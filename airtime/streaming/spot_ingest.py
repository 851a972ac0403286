"""Continuous cleaning of arriving spot log rows into the clean spot table.

Rows are cleaned per row (no state) and appended through the Parquet file
sink, whose commit log makes each input file land exactly once across
stops, restarts and task retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators.cleaning import CLEAN_SPOT_COLUMNS, clean_spots
from airtime.sources.tables import SPOT_LOGS
from airtime.streaming.common import table_stream


#: Files that a tenant gets from a micro-batch at most.
FILES_PER_TENANT = 8


def start_spot_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True):
    """Start the stream; with ``available_now`` it stops once every file
    present at start has been processed."""
    clean = clean_spots(table_stream(spark, source_dir, SPOT_LOGS))
    clean = clean.repartition("client_id", F.pmod(F.xxhash64("spot_id"), F.lit(FILES_PER_TENANT)))
    # Files keep client_id: a folder name can't tell an empty one from a missing one.
    writer = (clean.withColumn("by_client_id", F.col("client_id")).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).partitionBy("by_client_id"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_dir)


def read_clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed rows of the stream's output."""
    return spark.read.parquet(out_dir).select(*CLEAN_SPOT_COLUMNS)
