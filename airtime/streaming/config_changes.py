"""Layout change requests applied continuously to the config snapshot.

The winner per tenant (latest changed_at, then larger seq) is a streaming
``max`` aggregate, so arrival order and repeated rows do not matter; each
micro-batch appends the tenants whose winner changed to an update log, and
the snapshot is the starting configs with the latest winners applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators.config_store import accepted_changes, apply_winners
from airtime.sources.tables import CONFIG_CHANGES
from airtime.streaming.common import (appending_batches, latest_by_key, read_updates,
                                      table_stream)


def start_config_changes(spark: SparkSession, source_dir: str, updates_dir: str,
                         checkpoint_dir: str, available_now: bool = True):
    changes = table_stream(spark, source_dir, CONFIG_CHANGES)
    winners = (accepted_changes(changes).groupBy("client_id")
               .agg(F.max(F.struct("changed_at", "seq", "layout_json")).alias("w"))
               .select("client_id", F.col("w.changed_at").alias("changed_at"),
                       F.col("w.seq").alias("seq"), F.col("w.layout_json").alias("layout_json")))
    writer = (winners.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(appending_batches(updates_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_config_snapshot(spark: SparkSession, configs: DataFrame, updates_dir: str) -> DataFrame:
    """The maintained snapshot: ``configs`` with every tenant's latest
    winning change applied."""
    schema = "client_id string, changed_at timestamp, seq bigint, layout_json string"
    winners = latest_by_key(read_updates(spark, updates_dir, schema), ["client_id"])
    return apply_winners(configs, winners)
