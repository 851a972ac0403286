"""Report views that are kept from run to run.

A store has a table of changes: for each run the new version of every view row
that the run's spots touched.  The newest version of a row counts; rows that no
spot touched stay where they were written.  A run reads the new spots and the
slices of tenants that they fall in.

The table is bucketed by tenant, so that stored rows are read where they are
needed.  Only the rollups of new spots are shuffled, however large the views are.

A run is finished once its record is written, which comes last.  It holds the
run's moment, the name of its changes and the size of each grain's views.
Changes without a record are never read, so a run that was cut off can simply
be repeated."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime import catalog
from airtime.operators.rollups import all_rollups, weekday_name
from airtime.operators.views import VIEW_KEYS
from airtime.sources import storage

SLICES = 64
EXACT = "decimal(28,4)"
SUMMED = [*catalog.MEASURES, "spot_count"]
STORED = [*SUMMED, "earliest_date", "latest_date"]
FACTS = ["day_name", *STORED]
CHANGES = {"client_id": "string", "grain": "string", "station": "string", "creative": "string", "daypart": "string",
           "day_order": "int", "air_date": "date", **{name: EXACT for name in catalog.MEASURES}, "spot_count": "bigint",
           "earliest_date": "date", "latest_date": "date", "replaced": "boolean", "spend_before": EXACT, "slice": "int",
           "moment": "bigint", "changes": "string"}
RECORD = ("run_at timestamp, grain string, new_spots bigint, added_rows bigint, replaced_rows bigint, stored_rows bigint, "
          "stored_spend decimal(38,4), changes string")


def slice_number() -> Column:
    """The slice of a row's tenant, which is also its bucket."""
    return F.pmod(F.hash("client_id"), F.lit(SLICES)).cast("int")


def records(spark: SparkSession, store: str) -> DataFrame:
    """One row per finished run and grain."""
    runs = [path for path in storage.subfolders(spark, f"{store}/runs") if storage.is_complete(spark, path)]
    return spark.read.schema(RECORD).parquet(*runs) if runs else spark.createDataFrame([], RECORD)


def change_names(spark: SparkSession, store: str) -> list[str]:
    """The names of the changes that finished runs made."""
    return [row.changes for row in records(spark, store).select("changes").distinct().collect() if row.changes]


def change_table(spark: SparkSession, store: str) -> str:
    """The name under which the session knows the store's table of changes."""
    path = storage.qualified(spark, f"{store}/changes")
    name = "stored_views_" + hashlib.sha256(path.encode()).hexdigest()[:24]
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"{column} {kind}" for column, kind in CHANGES.items())
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (moment, changes) "
                  f"CLUSTERED BY (client_id) INTO {SLICES} BUCKETS LOCATION '{place}'")
    if storage.is_folder(spark, path):
        spark.catalog.recoverPartitions(name)
    return name


def read_views(spark: SparkSession, store: str, slices: list[int] | None = None) -> DataFrame | None:
    """The stored views (exact sums), of some slices if given; None before the
    first run with spots."""
    finished = change_names(spark, store)
    if not finished:
        return None
    rows = spark.table(change_table(spark, store)).where(F.col("changes").isin(finished))
    rows = rows if slices is None else rows.where(F.col("slice").isin(slices))
    newest = rows.groupBy(*VIEW_KEYS).agg(*[F.max_by(name, "moment").alias(name) for name in STORED])
    return newest.select(*VIEW_KEYS, weekday_name(F.col("day_order")).alias("day_name"), *STORED)


def changed_rows(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """View rows that the rollups ``new`` touch, with ``old`` rows of the same
    keys added in, and what was stored for them before."""
    columns = [*VIEW_KEYS, *STORED]
    rows = new.select(*columns, F.lit(False).alias("stored")).repartition(SLICES, "client_id")
    if old is not None:
        rows = rows.unionByName(old.select(*columns, F.lit(True).alias("stored")))
    merged = rows.groupBy(*VIEW_KEYS).agg(
        *[F.sum(name).cast(CHANGES[name]).alias(name) for name in SUMMED],
        F.min("earliest_date").alias("earliest_date"), F.max("latest_date").alias("latest_date"),
        F.bool_or("stored").alias("replaced"), F.bool_and("stored").alias("untouched"),
        F.coalesce(F.sum(F.when(F.col("stored"), F.col("spend"))), F.lit(0)).cast(EXACT).alias("spend_before"))
    return merged.where("not untouched").drop("untouched")


def refresh(spark: SparkSession, spots: DataFrame, store: str, moment: int) -> None:
    """Bring the views in ``store`` up to ``moment`` (microseconds since 1970)
    with the ``spots`` that arrived since the last run.  A moment that is not
    after the last run's changes nothing."""
    runs = records(spark, store).withColumn("moment", F.unix_micros("run_at"))
    before = {row.grain: row for row in runs.orderBy("run_at").collect()}
    last = max((row.moment for row in before.values()), default=None)
    if last is not None and moment <= last:
        return
    time = lambda micros: F.timestamp_micros(F.lit(micros))
    new = spots.where(F.col("ingested_at") <= time(moment))
    new = new if last is None else new.where(F.col("ingested_at") > time(last))
    number = slice_number()
    touched = {row.slice: row.n for row in new.groupBy(number.alias("slice")).agg(F.count("*").alias("n")).collect()}
    changes, changed = None, {}
    if touched:
        rows = changed_rows(all_rollups(new, exact=True), read_views(spark, store, sorted(touched)))
        changes, table = uuid.uuid4().hex, change_table(spark, store)
        rows.withColumns({"slice": number, "moment": F.lit(moment).cast("bigint"), "changes": F.lit(changes)}).select(
            *CHANGES).write.insertInto(table)
        changed = {row.grain: row for row in spark.table(table).where(F.col("changes") == changes).groupBy("grain").agg(
            F.count_if(~F.col("replaced")).alias("added"), F.count_if("replaced").alias("replaced"),
            F.sum(F.col("spend") - F.col("spend_before")).alias("spend")).collect()}
    found = []
    for grain in catalog.GRAIN_KEYS:
        own, old = changed.get(grain), before.get(grain)
        added, replaced, spend = (own.added, own.replaced, own.spend) if own else (0, 0, 0)
        found.append((moment, grain, sum(touched.values()), added, replaced, added + (old.stored_rows if old else 0),
                      spend + (old.stored_spend if old else 0), changes))
    record = spark.createDataFrame([(*row[:6], str(row[6]), row[7]) for row in found],
                                   RECORD.replace("run_at timestamp", "run_at bigint").replace("decimal(38,4)", "string"))
    storage.write_version(record.withColumns({
        "run_at": F.timestamp_micros("run_at"), "stored_spend": F.col("stored_spend").cast("decimal(38,4)")}).coalesce(1),
        f"{store}/runs")
