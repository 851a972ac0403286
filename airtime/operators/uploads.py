"""Typed spots and audits from uploaded spreadsheet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime import catalog
from airtime.functions import dates, measures
from airtime.sources.uploads import CELL_COLUMNS, read_spot_csv_rows, upload_records

UPLOAD_MEASURE_CELLS = {"spend": "cost", "impressions": "impressions", "responses": "responses",
                        "conversions": "sale", "revenue": "action_revenue"}


def ingest_spot_uploads(uploads: DataFrame) -> DataFrame:
    """One typed spot per kept record of every upload."""
    rows = read_spot_csv_rows(uploads)
    return rows.select(
        "upload_id", "record_no", "client_id",
        dates.air_date(F.col("date_text")).alias("air_date"),
        "station", "creative", "daypart",
        *[measures.measure_value(F.col(cell)).alias(m) for m, cell in UPLOAD_MEASURE_CELLS.items()])


def upload_record_audit(uploads: DataFrame) -> DataFrame:
    """Per upload: kept, blank, short and long records, bad dates, junk
    measures, and the earliest earlier upload with identical text.

    Repeats are found by a SHA-256 digest of the text: the digest, not the
    text, is shuffled, and the earliest upload per (tenant, digest) is a
    partial aggregation joined back, so a file uploaded very many times does not gather on one
    task."""
    records = upload_records(uploads)
    parsed = records.withColumn(
        "c", F.from_csv(F.col("record"), ", ".join(f"{c} string" for c in CELL_COLUMNS),
                        {"escape": '"', "quote": '"', "mode": "PERMISSIVE"}))
    kept = ~F.col("blank")
    bad_date = (F.coalesce(measures.trim_ws(F.col("c.date_text")) != "", F.lit(False)) &
                dates.air_date(F.col("c.date_text")).isNull())
    junk = F.lit(False)
    for cell in UPLOAD_MEASURE_CELLS.values():
        junk = junk | measures.measure_is_junk(F.col("c")[cell])
    counts = parsed.groupBy("upload_id").agg(
        F.count_if(kept).alias("data_records"),
        F.count_if(F.col("blank")).alias("blank_records"),
        F.count_if(kept & (F.col("cells") < 9)).alias("short_records"),
        F.count_if(kept & (F.col("cells") > 9)).alias("long_records"),
        F.count_if(kept & bad_date).alias("bad_dates"),
        F.count_if(kept & junk).alias("junk_measures"))
    digests = uploads.select("upload_id", "client_id",
                             F.sha2(F.col("csv_text"), 256).alias("digest"))
    first = digests.groupBy("client_id", "digest").agg(F.min("upload_id").alias("first_id"))
    repeats = digests.join(first, ["client_id", "digest"]).select(
        "upload_id", "client_id",
        F.when(F.col("first_id") < F.col("upload_id"), F.col("first_id")).alias("repeat_of"))
    out = repeats.join(counts, "upload_id", "left")
    return out.select("upload_id", "client_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in
                        ["data_records", "blank_records", "short_records", "long_records",
                         "bad_dates", "junk_measures"]],
                      F.col("repeat_of").cast("bigint").alias("repeat_of"))


def upload_spots(uploads: DataFrame) -> DataFrame:
    """Upload rows in the clean-spot shape the rollups read."""
    return ingest_spot_uploads(uploads).select(
        "client_id", "air_date", "station", "creative", "daypart", *catalog.MEASURES)
