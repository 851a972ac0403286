"""Upload splitting checked against Python's csv module on generated
RFC 4180 documents (cells quoted whole, any line ending).  The documents
are generated for the test."""

import csv
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airtime.sources.uploads import CSV_HEADER, read_spot_csv_rows

CELL_TEXT = st.text(alphabet='ab 1,."\n\r$', max_size=6)
LINE_ENDS = st.sampled_from(["\n", "\r\n", "\r"])


def _render(cell: str) -> str:
    if any(ch in cell for ch in ',"\n\r') or (cell and cell.strip() == ""):
        return '"' + cell.replace('"', '""') + '"'
    return cell


def _document(records, line_end):
    lines = [",".join(CSV_HEADER)] + [",".join(_render(c) for c in rec) for rec in records]
    return line_end.join(lines) + line_end


def _expected(text):
    rows = list(csv.reader(io.StringIO(text, newline="")))[1:]
    kept = [r for r in rows if r and not all(c.strip() == "" for c in r)]
    return [tuple((c if c != "" else None) for c in (r + [None] * 9)[:9]) for r in kept]


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.lists(st.lists(CELL_TEXT, min_size=1, max_size=11), max_size=6),
                          LINE_ENDS), min_size=1, max_size=4))
def test_split_matches_csv_module(spark, docs):
    rows = [(i + 1, "t", "f.csv", dt.datetime(2024, 1, 1), _document(records, end))
            for i, (records, end) in enumerate(docs)]
    uploads = spark.createDataFrame(
        rows, "upload_id bigint, client_id string, file_name string, uploaded_at timestamp, csv_text string")
    got = {}
    for r in read_spot_csv_rows(uploads).collect():
        got.setdefault(r["upload_id"], []).append((r["record_no"], tuple(r)[3:]))
    for upload_id, _, _, _, text in rows:
        mine = [cells for _, cells in sorted(got.get(upload_id, []))]
        assert mine == _expected(text), text
