"""Uploaded spreadsheet exports: one CSV document per row, split into
records and cells inside each task.

Each upload is one row, so splitting is a per-row projection (no
shuffle); the records of one file never cross tasks.  Records end at LF,
CR or CRLF outside quotes; quoted cells may hold commas, line breaks and
doubled quotes.  The cells of each record are read with Spark's CSV
parser (``from_csv``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.measures import trim_ws

# Header of a spot export, and the column each cell becomes.
CSV_HEADER = ["Date", "Station", "Creative", "Daypart", "Cost", "Impressions", "Responses",
              "sale", "Action_Revenue"]
CELL_COLUMNS = ["date_text", "station", "creative", "daypart", "cost", "impressions",
                "responses", "sale", "action_revenue"]
CELL_SCHEMA = ", ".join(f"{c} string" for c in CELL_COLUMNS)
CSV_OPTIONS = {"escape": '"', "quote": '"', "mode": "PERMISSIVE"}

# One record: quoted segments (which may span lines) and unquoted runs.
RECORD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^"\r\n]++)++'
# One cell after a separating comma: a quoted cell or an unquoted run.
CELL_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'


def split_records(text: Column) -> Column:
    """All non-empty records of a CSV document, header included."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def raw_cells(record: Column) -> Column:
    """The cells of a record as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL_PATTERN), 1)


def unquote(cell: Column) -> Column:
    """A cell's text: outer quotes removed and doubled quotes undone."""
    quoted = (F.length(cell) >= 2) & cell.startswith('"') & cell.endswith('"')
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def cell_count(record: Column) -> Column:
    """Number of cells: commas outside quotes plus one."""
    return F.size(raw_cells(record))


def is_blank_record(record: Column) -> Column:
    """Every cell empty or white space once unquoted."""
    return F.forall(raw_cells(record), lambda c: trim_ws(unquote(c)) == "")


def upload_records(uploads: DataFrame) -> DataFrame:
    """Every data record of every upload (header excluded), blank ones
    included, with its index in the file and its cell count."""
    records = uploads.select(
        "upload_id", "client_id", "csv_text",
        F.posexplode(F.slice(split_records(F.col("csv_text")), 2, 2147483646))
        .alias("record_index", "record"))
    return records.withColumns({"cells": cell_count(F.col("record")),
                                "blank": is_blank_record(F.col("record"))})


def read_spot_csv_rows(uploads: DataFrame) -> DataFrame:
    """Kept data records as nine raw text cells: blank records dropped,
    short records padded with NULL, cells past the ninth ignored, empty
    cells NULL, other cells verbatim.  record_no counts kept records from 1
    within each upload."""
    kept = uploads.select(
        "upload_id", "client_id",
        F.filter(F.slice(split_records(F.col("csv_text")), 2, 2147483646),
                 lambda r: ~is_blank_record(r)).alias("records"))
    rows = kept.select("upload_id", "client_id", F.posexplode("records").alias("pos", "record"))
    parsed = rows.select(
        "upload_id", (F.col("pos") + 1).cast("int").alias("record_no"), "client_id",
        F.from_csv(F.col("record"), CELL_SCHEMA, CSV_OPTIONS).alias("c"))
    return parsed.select("upload_id", "record_no", "client_id",
                         *[F.col("c")[c].alias(c) for c in CELL_COLUMNS])
