"""Streaming jobs and incremental maintenance: results equal the batch jobs,
and a restart neither loses nor repeats rows."""

import os
import shutil

from pyspark.sql import functions as F

from airtime.operators import cleaning, rollups, views
from airtime.sources import tables


def _copy_table(src_dir, dst_dir, name):
    os.makedirs(dst_dir, exist_ok=True)
    shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst_dir, f"{name}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_versions_order_free(spark, sf001):
    raw = tables.spot_logs(spark, sf001)
    keyed = cleaning.keyed_clean_spots(raw)
    whole = cleaning.merge_spot_versions(None, keyed)
    cut = F.col("ingested_at") < F.lit("2025-01-01").cast("timestamp")
    late_first = cleaning.merge_spot_versions(
        cleaning.merge_spot_versions(None, keyed.where(~cut)), keyed.where(cut))
    replay = cleaning.merge_spot_versions(whole, keyed)
    assert _rows(cleaning.current_spots(whole)) == _rows(cleaning.current_spots(late_first)) == \
        _rows(cleaning.current_spots(replay))
    assert whole.count() == raw.select("spot_id").distinct().count()


def test_incremental_merge_equals_full(spark, sf001):
    spots = cleaning.clean_spots(tables.spot_logs(spark, sf001))
    t1, t2 = "2025-06-01 00:00:00", "2025-09-01 00:00:00"
    at_t1 = rollups.all_rollups(spots.where(F.col("ingested_at") <= F.lit(t1).cast("timestamp")))
    at_t2 = rollups.all_rollups(spots.where(F.col("ingested_at") <= F.lit(t2).cast("timestamp")))
    changed = views.touched_rollups(spots, t1, t2)
    merged = views.merge_views(at_t1, changed)
    assert _rows(merged) == _rows(at_t2.select(*merged.columns))
    assert changed.count() < at_t2.count()
    arrived = F.col("ingested_at")
    exact_t1 = rollups.all_rollups(spots.where(arrived <= F.lit(t1).cast("timestamp")), exact=True)
    new = spots.where((arrived > F.lit(t1).cast("timestamp")) & (arrived <= F.lit(t2).cast("timestamp")))
    touched = views.refresh_touched(exact_t1, new)
    assert _rows(views.as_reported(touched)) == _rows(changed.select(*touched.columns))
    exact_t2 = views.merge_views(exact_t1, touched)
    assert _rows(views.as_reported(exact_t2)) == _rows(at_t2.select(*exact_t2.columns))


def test_upsert_job_builds_on_its_table(spark, sf001, scratch):
    from airtime.plans import spots as spot_jobs
    table_dir = os.path.join(scratch, "current")
    first = spot_jobs.upsert_spot_versions(spark, sf001, table_dir=table_dir)
    again = spot_jobs.upsert_spot_versions(spark, sf001, table_dir=table_dir)
    assert _rows(first) == _rows(again)
    assert len([d for d in os.listdir(table_dir) if d.startswith("version=")]) == 2
