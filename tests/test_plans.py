"""Physical plans: one scan and one shuffle for all rollup grains, filters
reaching the scan, pruned columns and no Python in the plans."""

import pytest

from airtime.cli import JOBS
from airtime.operators import cleaning, rollups
from airtime.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_rollups_single_scan_and_shuffle(spark, sf001):
    df = rollups.all_rollups(cleaning.clean_spots(tables.spot_logs(spark, sf001)))
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_extract_filters_reach_scan(spark, sf001):
    spots = cleaning.clean_spots(tables.read_table(spark, sf001, tables.SPOT_LOGS))
    df = cleaning.spot_extract(spots, "velmora-labs", limit=10)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(client_id), EqualTo(client_id,velmora-labs)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_channel_report_prunes_columns(spark, sf001):
    df = rollups.channel_report(cleaning.clean_spots(tables.read_table(spark, sf001, tables.SPOT_LOGS)))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "spot_date" not in scan and "ingested_at" not in scan


@pytest.mark.parametrize("job", ["heat_scores", "upload_rollups",
                                 "load_report_payloads", "upsert_spot_versions"])
def test_no_python_in_plans(spark, sf001, job):
    plan = _plan(JOBS[job](spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


@pytest.mark.parametrize("job", ["report_flags", "tenant_freshness"])
def test_jobs_read_the_spots_once(spark, sf001, job):
    assert _plan(JOBS[job](spark, sf001)).count("spot_logs.parquet") == 1


@pytest.mark.parametrize("job", ["metric_max", "rank_by_metric", "heat_scores"])
def test_rankings_read_stored_rollups(spark, sf001, job):
    assert "spot_logs.parquet" not in _plan(JOBS[job](spark, sf001))


def test_top_creatives_limit_before_shuffle(spark, sf001):
    plan = _plan(JOBS["top_creatives"](spark, sf001))
    assert "WindowGroupLimit" in plan
