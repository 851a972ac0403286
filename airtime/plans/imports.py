"""Import of delivered files: spot exports (CSV) and report payloads (JSON).

An inbox holds ``client=<name>/<id>.csv`` and ``client=<name>/<id>.json`` files
in any folders below it, with the client's name URL-encoded.  A store keeps what was
imported, one folder per run.  A run's ledger is written last, and only runs
with a finished ledger count, so an import that was cut off leaves nothing
behind and its files are read by the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators.uploads import ingest_spot_uploads
from airtime.session import tune
from airtime.sources import storage
from airtime.sources.payloads import load_report_payloads

NAME = r"/client=([^/]*)/([0-9]+)\.(csv|json)$"
KINDS = {"csv": "spots", "json": "report"}
LEDGER = "kind string, source_id bigint, client_id string, loaded_rows bigint, spend double, file string"


def named_files(files: DataFrame) -> DataFrame:
    """Files whose names say what they hold: ``file``, ``kind``, ``source_id``
    and ``client_id``, besides their other columns.  Others are left out."""
    part = lambda group: F.regexp_extract("path", NAME, group)
    kinds = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    return files.where(F.col("path").rlike(NAME)).select(
        F.col("path").alias("file"), kinds[part(3)].alias("kind"), part(2).cast("bigint").alias("source_id"),
        F.url_decode(part(1)).alias("client_id"), *[name for name in files.columns if name != "path"])


def read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return named_files(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths))


def finished_runs(spark: SparkSession, store: str) -> list[str]:
    """The folders of all runs whose ledger is complete, oldest first."""
    return [run for run in storage.subfolders(spark, store) if storage.is_complete(spark, f"{run}/ledger")]


def imported(spark: SparkSession, store: str, table: str, schema: str | None = None) -> DataFrame | None:
    """All rows of ``table`` (``spots``, ``rollups`` or ``ledger``) that finished
    runs imported, or None before the first."""
    runs = finished_runs(spark, store)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[f"{run}/{table}" for run in runs]) if runs else None


def import_delivered_files(spark: SparkSession, inbox: str, store: str) -> DataFrame:
    """Load the files of ``inbox`` that no earlier run has loaded into the typed
    tables of ``store``, and return the ledger of all files ever loaded.

    Known files are recognised by their path and not opened.  A file's text is
    parsed in one task."""
    tune(spark)
    listed = read_files(spark, [inbox]).select("file", "kind", "source_id", "client_id")
    known = imported(spark, store, "ledger", LEDGER)
    new = listed if known is None else listed.join(known.select("file"), "file", "left_anti")
    # Spark's own listing of the inbox holds these names on the driver too.
    paths = [row.file for row in new.select("file").collect()]
    if paths:
        run = f"{store.rstrip('/')}/{storage.new_version_name()}"
        files = read_files(spark, paths).withColumn("text", F.col("content").cast("string"))
        uploads = files.where("kind = 'spots'").select(F.col("source_id").alias("upload_id"), "client_id",
                                                       F.col("text").alias("csv_text"))
        ingest_spot_uploads(uploads).write.parquet(f"{run}/spots")
        reports = files.where("kind = 'report'").select(F.col("source_id").alias("payload_id"), "client_id",
                                                        F.col("modificationTime").alias("fetched_at"), F.col("text").alias("body"))
        load_report_payloads(reports).write.parquet(f"{run}/rollups")

        spots = spark.read.parquet(f"{run}/spots").select(
            F.lit("spots").alias("kind"), F.col("upload_id").alias("source_id"), "client_id", "spend")
        rollups = spark.read.parquet(f"{run}/rollups").select(
            F.lit("report").alias("kind"), F.col("payload_id").alias("source_id"), "client_id",
            F.when(F.col("grain") == "total", F.col("spend")).alias("spend"))
        keys = ["kind", "source_id", "client_id"]
        loaded = None
        for rows in (spots, rollups):
            own = rows.groupBy(*keys).agg(F.count("*").alias("loaded_rows"), F.sum("spend").cast("double").alias("spend"))
            loaded = own if loaded is None else loaded.unionByName(own)
        files.select("file", *keys).join(loaded, keys, "left").select(
            *keys, F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"), "spend", "file").write.parquet(
                f"{run}/ledger")
    ledger = imported(spark, store, "ledger", LEDGER)
    ledger = spark.createDataFrame([], LEDGER) if ledger is None else ledger
    return ledger.select("kind", "source_id", "client_id", "loaded_rows", "spend")
