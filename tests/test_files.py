"""Spot CSV files and report JSON files read from a folder.  File contents
are invented for the test."""

import json
import os

from pyspark.sql import functions as F

from airtime.operators import cleaning, rollups
from airtime.sources import files, payloads


def test_read_spot_csv(spark, scratch):
    path = os.path.join(scratch, "spots")
    os.makedirs(path)
    text = ("spot_id,client_id,Date,Station,Creative,Daypart,Cost,Impressions,Responses,sale,Action_Revenue\n"
            '1,acme,1/7/2024,NEWS,"Hero, long",Prime,"$1,000.00","50,000",40,10,"$3,000"\n'
            " , , ,,,,,,,,\n"
            '2,acme,1/8/2024,"SP""ORT",Promo , Daytime,$500,n/a,10,0,0\n')
    with open(os.path.join(path, "a.csv"), "w") as f:
        f.write(text)
    rows = files.read_spot_csv(spark, path).orderBy("spot_id").collect()
    assert len(rows) == 2
    assert rows[0]["creative"] == "Hero, long" and rows[0]["cost"] == "$1,000.00"
    assert rows[1]["station"] == 'SP"ORT' and rows[1]["creative"] == "Promo " and rows[1]["daypart"] == " Daytime"
    raw = files.read_spot_csv(spark, path).withColumn("ingested_at", F.current_timestamp())
    spots = cleaning.clean_spots(raw.withColumn("spot_id", raw["spot_id"].cast("bigint")))
    total = rollups.kpi_totals(spots).first()
    assert total["total_spend"] == 1500 and total["total_impressions"] == 50000


def test_read_report_json(spark, scratch):
    path = os.path.join(scratch, "payloads")
    os.makedirs(path)
    body = {"client_id": "acme", "data": {"kpis": {"total_spend": 5},
                                          "byChannel": [{"Station": "NEWS", "spend": 5}]}}
    with open(os.path.join(path, "p1.json"), "w") as f:
        f.write(json.dumps(body, indent=2))
    table = files.read_report_json(spark, path)
    rows = payloads.load_report_payloads(table).collect()
    assert {(r["client_id"], r["grain"], r["spend"]) for r in rows} == {
        ("acme", "total", 5.0), ("acme", "channel", 5.0)}
