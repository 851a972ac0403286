"""Tenant layouts: defaults, backfilling, visibility, metric and KPI
selection, and configuration audits.  Layout texts are invented for the
test."""

import datetime as dt
import json

import pytest

from airtime import catalog
from airtime.operators import config_store

LAYOUT = {"modules": [
    {"id": "dailyChart", "visible": True, "enabledDailyMetrics": ["revenue"]},
    {"id": "kpis", "visible": True, "enabledKpis": ["cpr", "bogus", "totalSpend"]},
    {"id": "channelHeatmap", "visible": True, "heatmapEnabled": False,
     "enabledMetrics": ["roas", "revenue", "spend"]},
    {"id": "creativeHeatmap", "visible": True, "enabledMetrics": []},
    {"id": "daypartHeatmap"}]}
T0 = dt.datetime(2024, 1, 1)


def _changes(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, client_id string, layout_json string, "
                                       "changed_at timestamp, role string")


def test_config_changes(spark):
    configs = spark.createDataFrame(
        [("id-a", "a", '{"modules": []}', T0, T0)],
        "id string, client_id string, layout_json string, updated_at timestamp, created_at timestamp")
    t1, t2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    rows = [(1, "a", '{"v": 1}', t1, "admin"), (2, "a", '{"v": 2}', t1, "admin"),
            (2, "a", '{"v": 2}', t1, "admin"), (3, "a", '{"v": 3}', t2, "editor"),
            (4, "b", '{"v": 4}', t1, "admin"), (5, "c", "{bad", t1, "admin"), (6, "", "{}", t1, "admin")]
    changes = _changes(spark, rows)
    snap = {r["client_id"]: r for r in config_store.merge_configs(configs, changes).collect()}
    assert snap["a"]["layout_json"] == '{"v": 2}' and snap["a"]["id"] == "id-a"
    assert snap["a"]["created_at"] == T0 and snap["a"]["updated_at"] == t1
    import hashlib
    assert snap["b"]["id"] == hashlib.md5(b"b").hexdigest() and snap["b"]["created_at"] == t1
    assert set(snap) == {"a", "b"}
    again = config_store.merge_configs(config_store.merge_configs(configs, changes), changes)
    assert sorted(again.collect()) == sorted(config_store.merge_configs(configs, changes).collect())
    shuffled = config_store.merge_configs(configs, _changes(spark, list(reversed(rows))))
    assert sorted(shuffled.collect()) == sorted(config_store.merge_configs(configs, changes).collect())
    rejected = {r["seq"]: r["reason"] for r in config_store.rejected_changes(changes).collect()}
    assert rejected == {3: "not_admin", 5: "missing_layout", 6: "missing_client"}
    early = {r["client_id"] for r in config_store.layouts_as_of(configs, changes, "2024-01-15").collect()}
    assert early == {"a"}
    resets = spark.createDataFrame([("a", T0), ("a", T0), ("zz", T0)], "client_id string, requested_at timestamp")
    assert config_store.reset_configs(configs, resets).count() == 0
