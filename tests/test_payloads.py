"""Stored report payloads and report documents.  Payload bodies are
invented for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from airtime import catalog
from airtime.operators import cleaning, documents, rollups
from airtime.sources import payloads
from tests.test_golden import GOLDEN, TS
from tests.conftest import SPOT_LOG_DDL

BODY = {"data": {
    "kpis": {"total_spend": 30, "total_revenue": None,
             "earliest_date": "2024-01-07", "latest_date": "2024-01-14"},
    "byChannel": [{"Station": "NEWS", "spend": 20, "spot_count": 3},
                  {"Station": "Unknown", "spend": 10, "spot_count": 2}],
    "daily": [{"Date": "2024-01-07", "spend": 10, "spot_count": 2},
              {"Date": "1/14/2024", "spend": 20, "spot_count": 3}]}}


def _table(spark, bodies):
    rows = [(i + 1, "acme", dt.datetime(2024, 2, 1 + i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id bigint, client_id string, fetched_at timestamp, body string")


def test_load(spark):
    empty_week = dict(BODY, data=dict(BODY["data"], byDayOfWeek=[]))
    no_kpis = {"data": {"byChannel": []}}
    table = _table(spark, [json.dumps(BODY), json.dumps(empty_week), json.dumps(no_kpis), '{"data": {"kp'])
    rows = payloads.load_report_payloads(table).collect()
    first = [r for r in rows if r["payload_id"] == 1]
    by_grain = {}
    for r in first:
        by_grain.setdefault(r["grain"], []).append(r)
    assert set(by_grain) == {"total", "channel", "daily", "weekday"}
    total = by_grain["total"][0]
    assert total["spend"] == 30 and total["revenue"] == 0 and total["spot_count"] is None
    assert total["earliest_date"] == dt.date(2024, 1, 7)
    assert {r["station"] for r in by_grain["channel"]} == {"NEWS", "Unknown"}
    week = by_grain["weekday"]
    assert [(w["day_order"], w["day_name"], w["spend"], w["spot_count"]) for w in week] == [
        (0, "Sunday", 30.0, 5)]
    second = [r for r in rows if r["payload_id"] == 2]
    assert not [r for r in second if r["grain"] == "weekday"]
    assert not [r for r in rows if r["payload_id"] in (3, 4)]


def test_audit(spark):
    table = _table(spark, [json.dumps(BODY), '{"data": {"kp', json.dumps({"data": {}})])
    audit = {r["payload_id"]: r for r in payloads.payload_audit(table).collect()}
    assert audit[1]["valid_json"] and audit[1]["has_kpis"] and audit[1]["weekday_from_daily"]
    assert audit[1]["missing_arrays"] == ["byCreative", "byDaypart", "byDayOfWeek", "channelByDaypart",
                                          "channelByCreative"]
    assert audit[1]["incomplete_elements"] == 4
    assert not audit[2]["valid_json"] and audit[2]["missing_arrays"] is None
    assert audit[3]["valid_json"] and not audit[3]["has_kpis"]


def test_documents_round_trip(spark):
    raw = spark.createDataFrame([(*r, TS) for r in GOLDEN], SPOT_LOG_DDL)
    table = rollups.all_rollups(cleaning.clean_spots(raw)).cache()
    docs = documents.report_documents(table)
    doc = json.loads(docs.where("client_id = 'acme'").first()["document"])
    assert doc["client_id"] == "acme" and doc["data"]["kpis"]["total_spend"] == 1900.5
    assert [d["day_order"] for d in doc["data"]["byDayOfWeek"]] == [0, 1, 2, 6]
    assert [d["Date"] for d in doc["data"]["daily"]] == sorted(d["Date"] for d in doc["data"]["daily"])
    back = payloads.load_report_payloads(docs.select(
        F.lit(1).cast("bigint").alias("payload_id"), "client_id",
        F.current_timestamp().alias("fetched_at"), F.col("document").alias("body")))
    cols = [c for c in catalog.ROLLUP_COLUMNS if c != "spot_count"]
    assert sorted(back.select(*cols).collect()) == sorted(table.select(*cols).collect())
    assert sorted(back.where("grain <> 'total'").select("spot_count").collect()) == \
        sorted(table.where("grain <> 'total'").select("spot_count").collect())


def test_malformed_elements_stay_local(spark):
    # Made-up payload with a text measure and a non-object entry in one array.
    body = {"data": {"kpis": {"total_spend": "12", "total_revenue": 4},
                     "byChannel": [{"Station": "A", "spend": "x", "revenue": 2},
                                   {"Station": "B", "spend": 3}, 7]}}
    rows = payloads.load_report_payloads(_table(spark, [json.dumps(body)])).collect()
    channel = sorted((r["station"] or "", r["spend"], r["revenue"]) for r in rows if r["grain"] == "channel")
    assert channel == [("", 0.0, 0.0), ("A", 0.0, 2.0), ("B", 3.0, 0.0)]
    total = [r for r in rows if r["grain"] == "total"][0]
    assert (total["spend"], total["revenue"]) == (0.0, 4.0)
