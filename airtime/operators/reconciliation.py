"""Served report figures set beside those rebuilt from spots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime import catalog
from airtime.operators.rollups import all_rollups

KEYS = ["client_id", "grain", "station", "creative", "daypart", "day_order", "air_date"]
FIGURES = [*catalog.MEASURES, "spot_count"]


def rebuilt_rollups(spots: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """All rollups of each tenant in ``cutoffs`` over the spots that had
    arrived by its ``fetched_at``."""
    known = spots.join(cutoffs.select("client_id", "fetched_at"), "client_id")
    return all_rollups(known.where(F.col("ingested_at") <= F.col("fetched_at")))


def reconcile(served: DataFrame, rebuilt: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row per key found in either rollup table, with the figures of both.

    Grouping both tables together matches missing keys with each other, keeps
    rows that one side lacks and sums served rows that repeat a key, all in
    one shuffle.  ``payloads`` names each tenant's payload."""
    sides = {"served": served, "rebuilt": rebuilt}
    both = None
    for side, rows in sides.items():
        own = rows.select(*KEYS, F.lit(side).alias("side"), *FIGURES)
        both = own if both is None else both.unionByName(own)
    found = both.groupBy(*KEYS).agg(*[
        F.sum(F.when(F.col("side") == side, F.when(F.col("grain") != "total", F.col(name)) if name == "spot_count"
                     else F.col(name))).alias(f"{side}_{name}") for name in FIGURES for side in sides])
    return found.join(payloads.select("client_id", "payload_id"), "client_id").select(
        "client_id", "payload_id", *KEYS[1:], *[f"{side}_{name}" for name in FIGURES for side in sides])
