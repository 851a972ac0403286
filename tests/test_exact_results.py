"""Hand-worked rows for exact rounding, versions, JSON checks and stored types."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airtime.functions.layout_json import is_json_object
from airtime.operators import cleaning, ranking
from airtime.sources import storage
from tests.conftest import SPOT_LOG_DDL

KEYS = "client_id string, grain string, station string, creative string, daypart string, day_order int, day_name string"
SUMS = ", ".join(f"{name} decimal(28,4)" for name in ("spend", "impressions", "responses", "conversions", "revenue"))


def test_ratios_round_the_exact_value(spark):
    sums = [Decimal(x) for x in ("392.76", "25814", "8", "1000", "-196.38")]
    row = spark.createDataFrame([("a", "channel", "S\nT", None, None, None, None, *sums, 1)],
                                f"{KEYS}, {SUMS}, spot_count bigint")
    text = ranking.format_report(row).first()
    assert (text.cpm_text, text.cpr_text, text.roas_text) == ("$15.21", "$49.10", "-0.50x")
    assert text.station == "S\nT" and text.resp_conv_rate_text == "12,500.0%"


def test_versions_differ_by_a_microsecond(spark):
    spot = (1, "a", "2024-01-07", "S", "C", "D", "1", "1", "1", "1", "1")
    raw = spark.createDataFrame([(*spot, "2024-01-08 00:00:00.000001"), (*spot, "2024-01-08 00:00:00.000002")],
                                SPOT_LOG_DDL.replace("ingested_at timestamp", "ingested_at string"))
    raw = raw.withColumn("ingested_at", F.col("ingested_at").cast("timestamp"))
    assert raw.select(cleaning.row_digest(raw)).distinct().count() == 2


@pytest.mark.parametrize("text,valid", [
    ('{"modules": []}', True), ("{}", True), (' {"a": {"b": [1, "x"]}} ', True), ('{"modules":[]} xyz', False),
    ("{'modules':[]}", False), ("{},{}", False), ("[]", False), ('{"a":', False), ("", False), (None, False),
    ('{"a": 1}<html>', False)])
def test_only_whole_objects_are_json(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(is_json_object(F.col("t"))).first()[0] is valid


def test_numeric_tenant_names_stay_text(spark, scratch):
    rows = spark.range(2000).select(F.when(F.col("id") % 2 == 0, "007").otherwise("12").alias("client_id"), "id")
    path = storage.write_version(rows.repartition(16), scratch, partition_by=["client_id"])
    back = storage.read_back(spark, path, rows)
    assert {row[0] for row in back.select("client_id").distinct().collect()} == {"007", "12"}
    assert back.count() == 2000 and len(back.inputFiles()) <= 4
