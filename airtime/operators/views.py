"""Maintaining the stored rollup views incrementally.

When spots arrive, only the rollup rows whose group received a new spot
change.  Sums, counts, minima and maxima are all mergeable, so
``refresh_touched`` adds the rollups of the new spots alone to the stored
rows of the same groups: the work grows with the new spots and the size of
the views, never with the history of a busy tenant.  Views are kept with
exact decimal sums so repeated refreshes never drift.  ``merge_views``
then replaces the touched rows in the views by key.  ``touched_rollups``
is the recompute-from-history form of the same result."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime import catalog
from airtime.operators.rollups import all_rollups

VIEW_KEYS = ["client_id", "grain", "station", "creative", "daypart", "day_order", "air_date"]


def _null_safe_keys(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in VIEW_KEYS])


def touched_rollups(spots: DataFrame, t1, t2) -> DataFrame:
    """Rollup rows as of ``t2`` for the groups a spot ingested in
    ``(t1, t2]`` falls in: its tenant's total row, and each breakdown or
    daily row whose key it has under that grain's rules."""
    until_t2 = spots.where(F.col("ingested_at") <= F.lit(t2).cast("timestamp"))
    new = until_t2.where(F.col("ingested_at") > F.lit(t1).cast("timestamp"))
    keys = all_rollups(new).select(*VIEW_KEYS).alias("k")
    tenants = new.select("client_id").distinct()
    history = until_t2.join(tenants, "client_id", "left_semi")
    fresh = all_rollups(history).alias("r")
    return fresh.join(keys, _null_safe_keys(fresh, keys), "left_semi")


def refresh_touched(exact_views: DataFrame, new_spots: DataFrame) -> DataFrame:
    """Rollup rows (exact decimal sums) of every group a new spot falls in,
    from the stored exact views and the new spots only."""
    delta = all_rollups(new_spots, exact=True)
    d = delta.alias("d")
    v = exact_views.alias("v")
    old = v.join(d, _null_safe_keys(v, d), "left_semi").select(*delta.columns)
    both = delta.unionByName(old)
    merged = both.groupBy(*VIEW_KEYS).agg(
        F.first("day_name", ignorenulls=True).alias("day_name"),
        *[F.sum(m).alias(m) for m in catalog.MEASURES],
        F.sum("spot_count").alias("spot_count"),
        F.min("earliest_date").alias("earliest_date"),
        F.max("latest_date").alias("latest_date"))
    return merged.select(*delta.columns)


def as_reported(exact: DataFrame) -> DataFrame:
    """A rollup table with exact sums in its published form (double sums)."""
    return exact.select(*[F.col(c).cast("double").alias(c) if c in catalog.MEASURES else F.col(c)
                          for c in exact.columns])


def merge_views(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored views with every row that has a key in ``changes`` replaced."""
    v = views.alias("v")
    c = changes.alias("c")
    kept = v.join(c, _null_safe_keys(v, c), "left_anti")
    return kept.unionByName(changes.select(*views.columns))
