"""Eight hand-made spot rows (invented for the test) covering the floored
denominators, unknown dimensions, a missing date, dirty numbers and a second
tenant, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airtime.operators import cleaning, comparisons, ranking, rollups
from tests.conftest import SPOT_LOG_DDL

TS = dt.datetime(2024, 2, 1, 12, 0)
GOLDEN = [
    (1, "acme", "1/7/2024", "NEWS", "Hero", "Prime", "$1,000.00", "50,000", "40", "10", "$3,000"),
    (2, "acme", "1/8/2024", "NEWS", "Promo", "Daytime", "$500", "25,000", "10", "0", "0"),
    (3, "acme", "1/8/2024", "SPORT", "Hero", "Prime", "250.50", "10000", "5", "2.5", "125.25"),
    (4, "acme", "1/9/2024", "Unknown", "Hero", "Prime", "100", "1000", "1", "1", "50"),
    (5, "acme", "1/14/2024", "FREE", "Unknown", "Overnight", "0", "0", "0", "2", "80"),
    (6, "acme", "", "SPORT", "Promo", "", "49.50", "n/a", "", "", ""),
    (7, "acme", "1/13/2024", "TINY", "Promo", "Overnight", "0.50", "0", "0", "0.5", "3"),
    (8, "other", "1/7/2024", "NEWS", "Hero", "Prime", "999", "999", "9", "9", "999"),
]


@pytest.fixture(scope="module")
def spots(spark):
    raw = spark.createDataFrame([(*r, TS) for r in GOLDEN], SPOT_LOG_DDL)
    return cleaning.clean_spots(raw).cache()


def _by(df, key):
    return {r[key]: r for r in df.where(F.col("client_id") == "acme").collect()}


def test_totals(spots):
    t = _by(rollups.kpi_totals(spots), "client_id")["acme"]
    assert (t["total_spend"], t["total_impressions"], t["total_responses"],
            t["total_conversions"], t["total_revenue"]) == (1900.5, 86000, 56, 16, 3258.25)
    k = _by(rollups.kpi_ratios(rollups.kpi_totals(spots)), "client_id")["acme"]
    assert k["avg_cpp"] == pytest.approx(118.78125)
    assert k["cpr"] == pytest.approx(33.9375)
    assert k["roas"] == pytest.approx(1.7144, abs=1e-4)


CHANNELS = {
    "NEWS": (1500, 75000, 50, 10, 3000, 2, 20, 150, 30, 2, 0.2),
    "SPORT": (300, 10000, 5, 2.5, 125.25, 2, 30, 120, 60, 0.4175, 0.5),
    "TINY": (0.5, 0, 0, 0.5, 3, 1, 500, 0.5, 0.5, 3, 0.5),
    "FREE": (0, 0, 0, 2, 80, 1, 0, 0, 0, 80, 2),
}
COLUMNS = ["spend", "impressions", "responses", "conversions", "revenue", "spot_count",
           "cpm", "cpc", "cpr", "roas", "resp_conv_rate"]


def test_channel_report(spots):
    rows = _by(rollups.channel_report(spots), "station")
    assert set(rows) == set(CHANNELS)
    for station, expected in CHANNELS.items():
        for col, value in zip(COLUMNS, expected):
            assert rows[station][col] == pytest.approx(value, abs=1e-4), (station, col)


def test_other_grains(spots):
    creative = _by(rollups.creative_report(spots), "creative")
    assert set(creative) == {"Hero", "Promo"}
    assert creative["Hero"]["cpc"] == pytest.approx(100.037, abs=1e-3)
    assert creative["Promo"]["roas"] == pytest.approx(0.0055, abs=1e-4)
    daypart = _by(rollups.daypart_report(spots), "daypart")
    assert set(daypart) == {"Prime", "Daytime", "Overnight"}
    assert daypart["Overnight"]["cpc"] == pytest.approx(0.2)
    weekday = _by(rollups.weekday_report(spots), "day_order")
    assert {k: v["spend"] for k, v in weekday.items()} == {0: 1000, 1: 750.5, 2: 100, 6: 0.5}
    assert weekday[0]["day_name"] == "Sunday"
    pairs = rollups.channel_daypart_report(spots).where("client_id = 'acme'").collect()
    assert {(r["station"], r["daypart"]): r["spend"] for r in pairs} == {
        ("NEWS", "Prime"): 1000, ("NEWS", "Daytime"): 500, ("SPORT", "Prime"): 250.5,
        ("TINY", "Overnight"): 0.5, ("FREE", "Overnight"): 0}
    pairs = rollups.channel_creative_report(spots).where("client_id = 'acme'").collect()
    assert {(r["station"], r["creative"]): r["spend"] for r in pairs} == {
        ("NEWS", "Hero"): 1000, ("NEWS", "Promo"): 500, ("SPORT", "Hero"): 250.5,
        ("SPORT", "Promo"): 49.5, ("TINY", "Promo"): 0.5}
    daily = _by(rollups.daily_totals(spots), "air_date")
    assert {d.day: r["spend"] for d, r in daily.items()} == {7: 1000, 8: 750.5, 9: 100, 13: 0.5, 14: 0}


def test_all_rollups_matches_separate_reports(spots):
    table = rollups.all_rollups(spots).cache()
    for grain, report in [("channel", rollups.channel_report), ("creative", rollups.creative_report),
                          ("daypart", rollups.daypart_report), ("weekday", rollups.weekday_report),
                          ("channel_daypart", rollups.channel_daypart_report),
                          ("channel_creative", rollups.channel_creative_report),
                          ("daily", rollups.daily_totals)]:
        keys = ["client_id", *[k for k in rollups.catalog.GRAIN_KEYS[grain]]]
        cols = keys + rollups.catalog.MEASURES + ["spot_count"]
        left = sorted(table.where(F.col("grain") == grain).select(*cols).collect())
        right = sorted(report(spots).select(*cols).collect())
        assert left == right, grain
    total = table.where("grain = 'total' AND client_id = 'acme'").first()
    assert total["spend"] == 1900.5 and total["spot_count"] is None
    assert (total["earliest_date"], total["latest_date"]) == (dt.date(2024, 1, 7), dt.date(2024, 1, 14))


def test_date_scope(spots):
    daily = rollups.all_rollups(spots, "2024-01-08", "2024-01-09", "daily")
    acme = daily.where("client_id = 'acme'")
    assert acme.where("grain = 'daily'").count() == 2
    assert acme.where("grain = 'total'").first()["spend"] == 1900.5
    scoped = rollups.all_rollups(spots, "2024-01-08", "2024-01-09", "all")
    assert scoped.where("client_id = 'acme' AND grain = 'total'").first()["spend"] == 850.5


def test_multiplier(spots):
    k = _by(rollups.kpi_ratios(rollups.kpi_totals(spots), 2), "client_id")["acme"]
    assert k["total_spend"] == 3801 and k["cpr"] == pytest.approx(67.875)
    scaled = rollups.scaled_breakdowns(rollups.all_rollups(spots), 2)
    news = scaled.where("client_id = 'acme' AND grain = 'channel' AND station = 'NEWS'").first()
    assert news["spend"] == 3000 and news["cpr"] == 30 and news["impressions"] == 75000


def test_heat_scores(spots):
    shown = ranking.shown_rows(rollups.all_rollups(spots))
    heat = ranking.heat_scores(shown).where("client_id = 'acme' AND grain = 'channel'")
    got = {r["station"]: (r["conversions_heat"], r["revenue_heat"], r["cpc_heat"]) for r in heat.collect()}
    expected = {"NEWS": (1, 1, 0), "SPORT": (0.25, 0.04175, 0.2), "TINY": (0.05, 0.001, 0.99667),
                "FREE": (0.2, 0.02667, 1)}
    for station, values in expected.items():
        assert got[station] == pytest.approx(values, abs=1e-5), station


def test_roas_bands(spark):
    df = spark.createDataFrame([(r,) for r in [0.49, 0.5, 0.8, 1.2, 2.0, 0.65]], "roas double")
    df = df.select(F.lit("t").alias("client_id"), F.lit("channel").alias("grain"),
                   F.lit("s").alias("station"), F.lit(None).cast("string").alias("creative"),
                   F.lit(None).cast("string").alias("daypart"), F.lit(None).cast("int").alias("day_order"),
                   "roas")
    got = {r["roas"]: (r["band"], r["band_position"]) for r in ranking.roas_bands(df).collect()}
    assert got[0.49][0] == "very_low" and got[0.5][0] == "low" and got[0.8][0] == "neutral"
    assert got[1.2] == ("good", 0.0) and got[2.0] == ("excellent", None)
    assert got[0.65][1] == pytest.approx(0.5)


def test_formats(spots, spark):
    exact = rollups.all_rollups(spots, exact=True).where(F.col("grain").isin("channel"))
    rows = {r["station"]: r for r in ranking.format_report(exact).where("client_id='acme'").collect()}
    assert rows["NEWS"]["spend_text"] == "$1,500"
    assert rows["NEWS"]["roas_text"] == "2.00x"
    assert rows["NEWS"]["impressions_text"] == "75,000"
    assert rows["SPORT"]["resp_conv_rate_text"] == "50.0%"
    assert rows["TINY"]["cpc_text"] == "$0.50"
    from airtime.functions import formats
    df = spark.createDataFrame([("1900.5", "-5", "0.125", "1234.5678", "0.25")],
                               "a string, b string, c string, d string, e string")
    d = "decimal(18,4)"
    r = df.select(formats.dollars(F.col("a").cast(d)).alias("a"),
                  formats.dollars(F.col("b").cast(d)).alias("b"),
                  formats.dollars(F.col("c").cast(d), 2).alias("c"),
                  formats.grouped(F.col("d").cast(d)).alias("d"),
                  formats.percent(F.col("e").cast(d) * 100).alias("e")).first()
    assert tuple(r) == ("$1,901", "-$5", "$0.13", "1,234.568", "25.0%")


def test_top_creatives_and_ranking(spots):
    top = ranking.top_creatives(rollups.creative_report(spots), 1).where("client_id = 'acme'").collect()
    assert [(r["creative"], r["position"]) for r in top] == [("Hero", 1)]
    ranked = ranking.channel_roas_ranking(rollups.channel_report(spots)).where("client_id = 'acme'")
    assert [r["station"] for r in ranked.orderBy("position").collect()] == ["FREE", "TINY", "NEWS", "SPORT"]


def test_hidden_creative_share(spots):
    share = ranking.hidden_creative_share(rollups.creative_report(spots), 1)
    row = share.where("client_id = 'acme'").first()
    assert (row["creatives"], row["hidden_creatives"], row["hidden_spend"]) == (2, 1, 550.0)
    assert row["hidden_spend_share"] == pytest.approx(550 / 1900.5)
    other = share.where("client_id = 'other'").first()
    assert other["hidden_creatives"] == 0 and other["hidden_spend"] == 0


def test_late_arrivals(spots):
    report = cleaning.late_arrival_report(spots, days=20).where("client_id = 'acme'").first()
    assert (report["dated_spots"], report["late_spots"], report["max_lag_days"]) == (6, 4, 25)
    assert report["late_spend"] == pytest.approx(1000 + 500 + 250.5 + 100)


def test_tenant_freshness(spark, spots):
    tenants = spark.createDataFrame([("acme",), ("idle",)], "client_id string")
    payloads = spark.createDataFrame([(1, "other", dt.datetime(2024, 3, 1), "{}")],
                                     "payload_id bigint, client_id string, fetched_at timestamp, body string")
    rows = {r["client_id"]: r for r in rollups.tenant_freshness(tenants, spots, payloads).collect()}
    assert set(rows) == {"acme", "idle", "other"}
    assert rows["acme"]["spot_rows"] == 7 and rows["acme"]["latest_air_date"] == dt.date(2024, 1, 14)
    assert rows["acme"]["latest_payload_fetch"] is None
    assert rows["idle"]["spot_rows"] == 0 and rows["idle"]["latest_spot_arrival"] is None
    assert rows["other"]["latest_payload_fetch"] == dt.datetime(2024, 3, 1)


def test_creative_wearout(spots):
    rows = {(r["creative"], r["week_no"]): r for r in comparisons.creative_wearout(spots).collect()
            if r["client_id"] == "acme"}
    assert set(rows) == {("Hero", 1), ("Promo", 1)}
    assert rows["Hero", 1]["spend"] == 1350.5 and rows["Hero", 1]["spot_count"] == 3
    later = comparisons.creative_wearout(spots.withColumn("creative", F.lit("one")))
    weeks = {r["week_no"]: r["spot_count"] for r in later.collect() if r["client_id"] == "acme"}
    assert weeks == {1: 5, 2: 1}


def test_station_benchmarks(spots):
    stations = rollups.breakdown(spots, "channel", ratios=False, decimal_sums=True)
    rows = {(r["client_id"], r["station"]): r for r in comparisons.station_benchmarks(stations).collect()}
    acme, other = rows["acme", "NEWS"], rows["other", "NEWS"]
    for ratio in ("cpm", "cpc", "cpr", "roas", "resp_conv_rate"):
        assert acme[f"peer_{ratio}"] == other[ratio] and other[f"peer_{ratio}"] == acme[ratio]
    assert rows["acme", "SPORT"]["peers"] == 0 and rows["acme", "SPORT"]["peer_cpm"] is None
