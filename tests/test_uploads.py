"""Uploaded CSV exports: record splitting, cells, audits and rollups.  The
file contents are invented for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from airtime.operators import rollups, uploads
from airtime.sources.uploads import read_spot_csv_rows

HEADER = "Date,Station,Creative,Daypart,Cost,Impressions,Responses,sale,Action_Revenue"
TS = dt.datetime(2024, 3, 1)
FILE_A = "\r\n".join([
    HEADER,
    '1/7/2024,NEWS,"Hero, long",Prime,"$1,000.00","50,000",40,10,"$3,000"',
    "",
    " , ,,",
    '1/8/2024,"SP""ORT","multi\nline",Daytime,$500,n/a,10,0,0',
    "1/9/2024,TINY",
    "soon,X,Y,Z,1,2,3,4,5,extra,more",
]) + "\r\n"
FILE_B = HEADER + "\n" + "2024-01-10,NEWS,Hero,Prime,1e3,1,1,1,1\n"


@pytest.fixture(scope="module")
def upload_table(spark):
    rows = [(1, "acme", "a.csv", TS, FILE_A), (2, "acme", "b.csv", TS, FILE_B),
            (3, "acme", "a2.csv", TS, FILE_A), (4, "zeta", "z.csv", TS, FILE_A)]
    return spark.createDataFrame(
        rows, "upload_id bigint, client_id string, file_name string, uploaded_at timestamp, csv_text string")


def test_records(upload_table):
    rows = read_spot_csv_rows(upload_table).where("upload_id = 1").orderBy("record_no").collect()
    assert [r["record_no"] for r in rows] == [1, 2, 3, 4]
    assert rows[0]["creative"] == "Hero, long" and rows[0]["cost"] == "$1,000.00"
    assert rows[1]["station"] == 'SP"ORT' and rows[1]["creative"] == "multi\nline"
    assert rows[2]["station"] == "TINY" and rows[2]["creative"] is None and rows[2]["action_revenue"] is None
    assert rows[3]["date_text"] == "soon" and rows[3]["action_revenue"] == "5"


def test_ingest(upload_table):
    spots = {r["record_no"]: r for r in
             uploads.ingest_spot_uploads(upload_table).where("upload_id = 1").collect()}
    assert spots[1]["air_date"] == dt.date(2024, 1, 7) and spots[1]["spend"] == Decimal("1000")
    assert spots[2]["impressions"] == Decimal("0") and spots[4]["air_date"] is None
    assert uploads.ingest_spot_uploads(upload_table).count() == 13


def test_audit(upload_table):
    audit = {r["upload_id"]: r for r in uploads.upload_record_audit(upload_table).collect()}
    a = audit[1]
    assert (a["data_records"], a["blank_records"], a["short_records"], a["long_records"],
            a["bad_dates"], a["junk_measures"]) == (4, 1, 1, 1, 1, 1)
    assert a["repeat_of"] is None and audit[3]["repeat_of"] == 1
    assert audit[4]["repeat_of"] is None and audit[2]["data_records"] == 1


def test_upload_rollups(upload_table):
    table = rollups.all_rollups(uploads.upload_spots(upload_table))
    total = table.where("client_id = 'acme' AND grain = 'total'").first()
    assert total["spend"] == 1000 * 2 + 500 * 2 + 1 * 2 + 1000
    channel = {r["station"]: r["spot_count"] for r in
               table.where("client_id = 'acme' AND grain = 'channel'").collect()}
    assert channel == {"NEWS": 3, 'SP"ORT': 2, "TINY": 2, "X": 2}
