"""Jobs that keep tables from run to run, and complete extracts.  The rows are
made up for the tests."""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airtime.operators import cleaning, config_store, extracts, names, periods, reconciliation, rollups, stored_views, views
from airtime.plans import imports, refresh
from airtime.plans import spots as spot_plans
from airtime.sources import storage
from tests.conftest import SPOT_LOG_DDL

UTC = dt.timezone.utc


def raw_spot(i, client="acme", date="1/7/2024", station="NEWS", creative="Hero", day=1, cost="10"):
    return (i, client, date, station, creative, "Prime", cost, "100", "5", "1", "20", dt.datetime(2024, 2, day, tzinfo=UTC))


@pytest.fixture(scope="module")
def raw(spark):
    rows = [raw_spot(i, ("acme", "beta", "")[i % 3], f"{i % 12 + 1}/{i % 28 + 1}/{2023 + i % 2}" if i % 9 else "TBD",
                     ("NEWS", "SPORT", "Unknown", None)[i % 4], f"c{i % 5}", i % 28 + 1, f"{i}.25") for i in range(300)]
    return spark.createDataFrame(rows + rows[:20], SPOT_LOG_DDL).repartition(5)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_spots(raw)


def exactly(df, *columns):
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def test_every_tenant_is_numbered_in_order(spark, clean):
    found = extracts.numbered_by_tenant(clean).collect()
    assert len(found) == 320
    for client in ("acme", "beta", ""):
        own = sorted((row for row in found if row.client_id == client), key=lambda row: row.row_no)
        assert [row.row_no for row in own] == list(range(1, len(own) + 1))
        key = lambda row: (row.air_date is None, row.air_date or dt.date.min, row.spot_id, row.ingested_at)
        assert own == sorted(own, key=key)
        first = cleaning.spot_extract(clean, client, limit=20).collect()
        assert [row.spot_id for row in first] == [row.spot_id for row in own[:20]]
    assert extracts.numbered_by_tenant(clean.limit(0)).count() == 0


def test_any_period_comes_from_running_totals(clean):
    totals = periods.running_totals(clean)
    for start, end in ((None, None), ("2023-03-05", "2023-09-20"), ("2024-02-01", None), (None, "2023-06-30"), ("2030-01-01", None)):
        dated = clean.where("air_date is not null")
        expected = rollups.all_rollups(dated, start, end, "all").where("grain <> 'daily'")
        columns = ["client_id", "grain", *periods.KEYS, "day_name", *periods.SUMS]
        assert exactly(periods.period_rollups(totals, start, end), *columns) == exactly(expected, *columns)


def test_months_are_compared_with_earlier_ones(spark):
    rows = [raw_spot(1, date="1/5/2024", cost="10"), raw_spot(2, date="1/9/2024", cost="5"), raw_spot(3, date="2/1/2024", cost="7"),
            raw_spot(4, date="4/1/2024", cost="1"), raw_spot(5, date="1/1/2025", cost="2"), raw_spot(6, date="TBD")]
    spots = cleaning.clean_spots(spark.createDataFrame(rows, SPOT_LOG_DDL)).withColumn("month", F.trunc("air_date", "month"))
    found = periods.month_comparison(spots).where("grain = 'channel'").orderBy("month").collect()
    assert [(r.month.isoformat()[:7], r.spend, r.spot_count, r.previous_spend, r.year_ago_spend, r.year_ago_spot_count) for r in found] == [
        ("2024-01", 15.0, 2, None, None, None), ("2024-02", 7.0, 1, 15.0, None, None), ("2024-04", 1.0, 1, None, None, None),
        ("2025-01", 2.0, 1, None, 15.0, 2)]


@pytest.mark.parametrize("work", [periods.running_totals, periods.month_comparison])
def test_tenants_are_grouped_where_their_spots_are(clean, work, capsys):
    spots = clean.withColumn("month", F.trunc("air_date", "month"))
    for task_spots, shuffles in ((1000, 1), (106, None)):
        found = periods.by_tenant(spots, work, ["client_id"], task_spots)
        found.explain()
        assert shuffles in (None, capsys.readouterr().out.count("Exchange hashpartitioning"))
        assert exactly(found) == exactly(work(spots)) != Counter()


def test_one_month_is_read_alone(spark, raw, clean, scratch):
    raw.write.parquet(scratch + "/spot_logs.parquet")
    path = spot_plans.store_typed_spots(spark, scratch, scratch + "/typed")
    assert exactly(spot_plans.typed_spots(spark, path), *cleaning.CLEAN_SPOT_COLUMNS) == exactly(clean)
    for client, month in (("acme", "2023-01"), ("", "2023-03")):
        one = spot_plans.typed_spots(spark, path, client, f"{month}-02", f"{month}-31")
        expected = clean.where((F.col("client_id") == client) & F.col("air_date").between(f"{month}-02", f"{month}-31"))
        assert exactly(one, *cleaning.CLEAN_SPOT_COLUMNS) == exactly(expected) != Counter()
    files = one.withColumn("file", F.input_file_name()).select("file").distinct().collect()
    assert all("by_month=2023-03-01" in row.file for row in files)


def test_stored_views_equal_a_rebuild_after_every_run(spark, clean, scratch):
    moments = [int(dt.datetime(2024, 2, day, tzinfo=UTC).timestamp() * 1e6) for day in (1, 9, 10, 28)]
    columns = [*views.VIEW_KEYS, *stored_views.FACTS]
    for moment in moments:
        stored_views.refresh(spark, clean, scratch, moment)
        everything = rollups.all_rollups(clean.where(F.unix_micros("ingested_at") <= moment), exact=True)
        stored = stored_views.read_views(spark, scratch)
        assert exactly(stored, *columns) == exactly(everything, *columns)
        last = stored_views.records(spark, scratch).where(F.unix_micros("run_at") == moment).collect()
        sizes = {row.grain: row["count"] for row in everything.groupBy("grain").count().collect()}
        assert {row.grain: row.stored_rows for row in last} == sizes
    before = exactly(stored_views.records(spark, scratch))
    stored_views.refresh(spark, clean, scratch, moments[-1])
    assert exactly(stored_views.records(spark, scratch)) == before


def test_stored_rows_are_not_shuffled(spark, clean, scratch, capsys):
    moment = int(dt.datetime(2024, 2, 9, tzinfo=UTC).timestamp() * 1e6)
    stored_views.refresh(spark, clean, scratch, moment)
    new = spark.createDataFrame(rollups.all_rollups(clean, exact=True).collect(), rollups.all_rollups(clean, exact=True).schema)
    capsys.readouterr()
    stored_views.changed_rows(new, stored_views.read_views(spark, scratch)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_view_files_do_not_grow_with_tenants(spark, scratch):
    rows = spark.range(300).selectExpr("cast(id as string) as client_id", "id as n")
    path = Path(refresh.write_slices(rows, scratch))
    assert len(list(path.glob("by_slice=*"))) <= stored_views.SLICES
    assert exactly(storage.read_back(spark, str(path), rows)) == exactly(rows)


def test_an_interrupted_refresh_is_repeated(spark, clean, scratch, monkeypatch):
    moment = int(dt.datetime(2024, 2, 20, tzinfo=UTC).timestamp() * 1e6)
    write = storage.write_version

    def stop_before_record(df, folder, *rest, **options):
        if folder.endswith("/runs"):
            raise InterruptedError
        return write(df, folder, *rest, **options)

    monkeypatch.setattr(storage, "write_version", stop_before_record)
    with pytest.raises(InterruptedError):
        stored_views.refresh(spark, clean, scratch, moment)
    monkeypatch.undo()
    assert stored_views.read_views(spark, scratch) is None
    stored_views.refresh(spark, clean, scratch, moment)
    total = stored_views.read_views(spark, scratch).where("grain = 'total'").agg(F.sum("spend")).first()[0]
    assert total == clean.where("ingested_at <= '2024-02-20'").agg(F.sum("spend")).first()[0]


def deliver(inbox, client, number, kind, text):
    path = Path(inbox, f"client={client}", f"{number}.{kind}")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_files_load_once_however_often_the_import_runs(spark, scratch):
    header = "Date,Station,Creative,Daypart,Cost,Impressions,Responses,sale,Action_Revenue\r\n"
    files = [("007", 1, "csv", header + '1/2/2024,"A, B",Hero,Prime,"$1,000.50",1,1,1,1\r\n,,,,,,,,\r\n1/3/2024,N,H,P,2\r\n'),
             ("a%2Fb%20%C3%A9", 2, "csv", header), ("007", 3, "json", '{"data": {"kpis": {"total_spend": 12.5}}}'),
             ("007", 4, "json", '{"data": {"kp'), ("", 5, "csv", header + "1/2/2024,N,H,P,3,,,,")]
    expected = {("spots", 1, "007", 2, 1002.5), ("spots", 2, "a/b é", 0, None), ("report", 3, "007", 1, 12.5),
                ("report", 4, "007", 0, None), ("spots", 5, "", 1, 3.0)}
    for file in files:
        deliver(scratch + "/all", *file)
    Path(scratch, "all", "notes.txt").write_text("no data")
    ledger = lambda inbox, store: {tuple(row) for row in imports.import_delivered_files(spark, scratch + inbox, scratch + store).collect()}
    assert ledger("/all", "/whole") == expected == ledger("/all", "/whole")
    assert len(imports.finished_runs(spark, scratch + "/whole")) == 1
    for file in files:
        deliver(scratch + "/some", *file)
        ledger("/some", "/parts")
    assert ledger("/some", "/parts") == expected
    for table in ("spots", "rollups"):
        assert exactly(imports.imported(spark, scratch + "/parts", table)) == exactly(imports.imported(spark, scratch + "/whole", table))


def test_figures_missing_on_one_side_are_kept(spark):
    spots = cleaning.clean_spots(spark.createDataFrame(
        [raw_spot(1, day=1), raw_spot(2, day=2, station="SPORT"), raw_spot(3, day=9)], SPOT_LOG_DDL))
    payloads = spark.createDataFrame([("acme", 7, dt.datetime(2024, 2, 2, tzinfo=UTC)), ("beta", 8, dt.datetime(2024, 2, 2, tzinfo=UTC))],
                                     "client_id string, payload_id bigint, fetched_at timestamp")
    served = spark.createDataFrame([("acme", "channel", "NEWS", 4.0), ("acme", "channel", "NEWS", 5.0), ("acme", "channel", "OLD", 1.0),
                                    ("beta", "total", None, 3.0)], "client_id string, grain string, station string, spend double").withColumns(
        {name: F.lit(None).cast(kind) for name, kind in (("creative", "string"), ("daypart", "string"), ("day_order", "int"), ("air_date", "date"))}
        | {name: F.lit(1.0) for name in ("impressions", "responses", "conversions", "revenue")} | {"spot_count": F.lit(2).cast("bigint")})
    found = reconciliation.reconcile(served, reconciliation.rebuilt_rollups(spots, payloads), payloads).collect()
    rows = {(r.client_id, r.grain, r.station): (r.payload_id, r.served_spend, r.rebuilt_spend, r.served_spot_count, r.rebuilt_spot_count)
            for r in found if r.grain in ("total", "channel")}
    assert rows == {("acme", "channel", "NEWS"): (7, 9.0, 10.0, 4, 1), ("acme", "channel", "OLD"): (7, 1.0, None, 2, None),
                    ("acme", "channel", "SPORT"): (7, None, 10.0, None, 1), ("acme", "total", None): (7, None, 20.0, None, None),
                    ("beta", "total", None): (8, 3.0, None, None, None)}


def test_empty_and_missing_names_stay_apart(spark, scratch):
    rows = spark.createDataFrame([("", 1), (None, 2), ("007", 3)], "client_id string, n int")
    path = storage.write_version(rows, scratch, partition_by=["client_id"])
    assert exactly(storage.read_back(spark, path, rows)) == exactly(rows)


def test_very_large_ratios_are_written_in_full(spark):
    from airtime.operators.ranking import format_report
    big = Decimal("99000000000000")
    exact = spark.createDataFrame([("acme", "channel", "N", big, 0, 3, 0, big, 1)],
                                  "client_id string, grain string, station string, spend decimal(28,4), impressions int, responses int,"
                                  " conversions int, revenue decimal(28,4), spot_count bigint").withColumns(
        {name: F.lit(None).cast("string") for name in ("creative", "daypart", "day_order")}
        | {name: F.col(name).cast("decimal(28,4)") for name in ("impressions", "responses", "conversions")})
    row = format_report(exact).first()
    assert (row.cpm_text, row.cpc_text, row.cpr_text) == (
        "$99,000,000,000,000,000.00", "$99,000,000,000,000.00", "$33,000,000,000,000.00")


def test_row_documents_hold_every_spot_in_order(clean):
    numbered = extracts.numbered_by_tenant(clean)
    expected = {}
    for row in sorted(numbered.collect(), key=lambda row: row.row_no):
        expected.setdefault(row.client_id, []).append(
            {"Date": row.air_date and row.air_date.isoformat(), "Station": row.station, "Creative": row.creative, "Daypart": row.daypart,
             "Cost": row.spend, "Impressions": row.impressions, "Responses": row.responses, "sale": row.conversions,
             "Action_Revenue": row.revenue})
    for characters, block_rows in ((100_000, 2000), (100_000, 7), (50, 10)):
        parts = extracts.row_documents(numbered, characters, block_rows).collect()
        assert all(0 < len(part.text) <= characters for part in parts)
        for client, rows in expected.items():
            own = sorted((part.part_no, part.text) for part in parts if part.client_id == client)
            assert [number for number, _ in own] == list(range(1, len(own) + 1))
            assert json.loads("".join(text for _, text in own), parse_float=Decimal) == rows


def test_spellings_of_one_name_are_found(spark):
    stations = ["NEWS", "NEWS", "news", " News\u00a0", "N EWS", "Caf\u00e9", "cafe\u0301", "Cafe", None, "", "a  b", "a\tb"]
    spots = cleaning.clean_spots(spark.createDataFrame(
        [raw_spot(i, station=name, creative="one") for i, name in enumerate(stations)], SPOT_LOG_DDL))
    found = {r.spelling: (r.use_spelling, r.spots, r.spend) for r in names.name_corrections(spots).collect()}
    assert found == {"NEWS": ("NEWS", 2, 20.0), "news": ("NEWS", 1, 10.0), " News\u00a0": ("NEWS", 1, 10.0),
                     "Caf\u00e9": ("Caf\u00e9", 1, 10.0), "cafe\u0301": ("Caf\u00e9", 1, 10.0), "a  b": ("a\tb", 1, 10.0), "a\tb": ("a\tb", 1, 10.0)}


def test_each_moment_meets_the_layout_of_its_time(spark):
    day = lambda number: dt.datetime(2024, 3, number, tzinfo=UTC)
    moments = spark.createDataFrame([(client, day(n), n) for client in ("acme", "beta", "new") for n in (1, 3, 5, 7, 9)],
                                    "client_id string, at timestamp, n int")
    configs = spark.createDataFrame([("1", "acme", "saved", day(2), day(2)), ("2", "beta", "old", day(1), day(1))],
                                    "id string, client_id string, layout_json string, updated_at timestamp, created_at timestamp")
    changes = spark.createDataFrame(
        [(1, "acme", '{"a": 5}', day(5), "admin"), (2, "acme", '{"a": 6}', day(5), "admin"), (3, "acme", '{"a": 7}', day(7), "editor"),
         (4, "new", '{"n": 4}', day(4), "admin")], "seq bigint, client_id string, layout_json string, changed_at timestamp, role string")
    resets = spark.createDataFrame([("acme", day(8)), ("beta", day(3)), ("new", day(2))], "client_id string, requested_at timestamp")
    found = {(r.client_id, r.n): r.layout_json for r in config_store.layouts_in_force(moments, configs, changes, resets).collect()}
    assert found == {("acme", 1): None, ("acme", 3): "saved", ("acme", 5): '{"a": 6}', ("acme", 7): '{"a": 6}', ("acme", 9): None,
                     ("beta", 1): "old", ("beta", 3): None, ("beta", 5): None, ("beta", 7): None, ("beta", 9): None,
                     ("new", 1): None, ("new", 3): None, ("new", 5): '{"n": 4}', ("new", 7): '{"n": 4}', ("new", 9): '{"n": 4}'}
