"""Turning raw spot log rows into typed spots, and auditing what cleaning
loses.

Raw spot rows arrive with every measure as text, air dates in many
spellings and repeated deliveries.  Cleaning is a per-row projection (no
shuffle); the audits aggregate with map-side partial aggregation, so a
tenant or spot id holding a large share of the rows stays spread over
many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime import catalog
from airtime.functions import dates, measures
from airtime.operators.filters import filter_client, filter_dates, is_known

CLEAN_SPOT_COLUMNS = ["spot_id", "client_id", "air_date", "station", "creative", "daypart",
                      *catalog.MEASURES, "ingested_at"]
RAW_TEXT_COLUMNS = ["spot_date", "station", "creative", "daypart", "cost", "impressions",
                    "responses", "sale", "action_revenue"]
RAW_MEASURES = [catalog.RAW_MEASURE_COLUMNS[m] for m in catalog.MEASURES]


def clean_spots(raw: DataFrame, carry: dict | None = None) -> DataFrame:
    """One typed spot per raw row; nothing is de-duplicated or trimmed.

    air_date parses ``spot_date``; spend, impressions, responses,
    conversions and revenue parse cost, impressions, responses, sale and
    action_revenue and are never NULL.  ``carry`` adds extra named columns
    computed from the raw row."""
    cols = [F.col("spot_id").cast("bigint").alias("spot_id"), F.col("client_id"),
            dates.air_date(F.col("spot_date")).alias("air_date"),
            F.col("station"), F.col("creative"), F.col("daypart")]
    cols += [measures.measure_value(F.col(catalog.RAW_MEASURE_COLUMNS[m])).alias(m)
             for m in catalog.MEASURES]
    cols.append(F.col("ingested_at"))
    cols += [expr.alias(name) for name, expr in (carry or {}).items()]
    return raw.select(*cols)


def measure_spellings(raw: DataFrame) -> DataFrame:
    """One row per distinct raw measure text (NULL included) across the five
    measure columns, with its parsed value."""
    texts = raw.select(F.explode(F.array(*[F.col(c) for c in RAW_MEASURES])).alias("raw"))
    return texts.distinct().select("raw", measures.measure_value(F.col("raw")).alias("value"))


def date_spellings(raw: DataFrame) -> DataFrame:
    """One row per distinct raw air-date text (NULL included) with its date."""
    return (raw.select(F.col("spot_date").alias("raw")).distinct()
            .select("raw", dates.air_date(F.col("raw")).alias("air_date")))


def air_weekdays(raw: DataFrame) -> DataFrame:
    """One row per distinct parsed air date with its weekday number and name."""
    d = (raw.select(F.col("spot_date")).distinct()
         .select(dates.air_date(F.col("spot_date")).alias("air_date"))
         .where(F.col("air_date").isNotNull()).distinct())
    return d.select("air_date", dates.day_order(F.col("air_date")).alias("day_order"),
                    dates.day_name(F.col("air_date")).alias("day_name"))


def row_digest(raw: DataFrame):
    """SHA-256 of a row's JSON encoding: identical rows share it, and NULL
    and empty text stay different.  Grouping by the digest instead of all
    columns shuffles 32 bytes per distinct row rather than the whole row.
    Times count to the microsecond, which their JSON text would drop."""
    exact = [F.unix_micros(name).alias(name) if kind == "timestamp" else F.col(name) for name, kind in raw.dtypes]
    return F.sha2(F.to_json(F.struct(*exact),
                            {"ignoreNullFields": "true"}), 256)


def spot_quality_audit(raw: DataFrame) -> DataFrame:
    """Per tenant: rows, missing and unparseable dates, unknown dimensions,
    rows with junk measure text, and exact repeats.

    Each row's flags are computed where it is read; identical rows are then
    collapsed by their digest with a count (so repeats are measured
    exactly), and the tenant totals are summed.  Both steps are partial
    aggregations, so copies collapse before any shuffle."""
    flags = {
        "no_date": F.coalesce(measures.trim_ws(F.col("spot_date")) == "", F.lit(True)),
        "unknown_station": ~is_known(F.col("station")),
        "unknown_creative": ~is_known(F.col("creative")),
        "unknown_daypart": ~is_known(F.col("daypart")),
        "junk_measures": F.lit(False),
    }
    junk = F.lit(False)
    for c in RAW_MEASURES:
        junk = junk | measures.measure_is_junk(F.col(c))
    flags["junk_measures"] = junk
    flags["bad_date"] = ~flags["no_date"] & dates.air_date(F.col("spot_date")).isNull()
    flagged = raw.select("client_id", row_digest(raw).alias("digest"),
                         *[expr.alias(name) for name, expr in flags.items()])
    distinct_rows = flagged.groupBy("client_id", "digest").agg(
        F.count(F.lit(1)).alias("copies"), *[F.max(name).alias(name) for name in flags])
    per_row = distinct_rows.select(
        "client_id", "copies",
        *[F.when(F.col(name), F.col("copies")).otherwise(0).alias(name) for name in flags])
    out = per_row.groupBy("client_id").agg(
        F.sum("copies").alias("rows"),
        *[F.sum(name).alias(name) for name in flags],
        F.count(F.lit(1)).alias("distinct_rows"))
    return out.select(
        "client_id", F.col("rows").cast("bigint").alias("rows"),
        *[F.col(n).cast("bigint").alias(n) for n in
          ["no_date", "bad_date", "unknown_station", "unknown_creative", "unknown_daypart",
           "junk_measures"]],
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"))


def repeated_spots(raw: DataFrame) -> DataFrame:
    """Spot ids delivered more than once: copies, distinct versions and the
    first and last arrival time."""
    versions = raw.select("spot_id", "ingested_at", row_digest(raw).alias("digest")) \
        .groupBy("spot_id", "digest").agg(F.count(F.lit(1)).alias("n"),
                                          F.min("ingested_at").alias("ingested_at"))
    out = versions.groupBy("spot_id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))
    return out.where(F.col("copies") > 1)


def version_key(raw: DataFrame):
    """Ordering of delivered versions of one spot: latest arrival first, then
    the raw texts compared by code point with NULL lowest."""
    return F.struct(F.col("ingested_at"), *[F.col(c) for c in RAW_TEXT_COLUMNS])


def keyed_clean_spots(raw: DataFrame) -> DataFrame:
    """Clean spots carrying their version key, the form the current-spots
    table is stored in so later batches can be merged into it."""
    return clean_spots(raw, carry={"_version": version_key(raw)})


def merge_spot_versions(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of keyed clean spots into the current-spots table: one
    row per spot id, the version with the greatest key.

    Taking a maximum is associative, commutative and idempotent, so merging
    the same batch twice, or batches in any order or split, gives the same
    table.  ``max`` runs as a partial aggregation, so a spot id delivered
    very many times does not gather on one task before the shuffle."""
    rows = batch if current is None else current.unionByName(batch)
    payload = [c for c in CLEAN_SPOT_COLUMNS if c != "spot_id"]
    best = rows.groupBy("spot_id").agg(
        F.max(F.struct(F.col("_version"), *[F.col(c) for c in payload])).alias("best"))
    return best.select("spot_id", *[F.col("best")[c].alias(c) for c in payload],
                       F.col("best")["_version"].alias("_version"))


def current_spots(merged: DataFrame) -> DataFrame:
    """The current-spots table without its internal version key."""
    return merged.select(*CLEAN_SPOT_COLUMNS)


def arrival_lag_days(spots: DataFrame):
    """Whole days from air date to arrival, the arrival day taken in UTC so
    the result does not depend on the session time zone."""
    arrival_day = F.floor(F.unix_seconds(F.col("ingested_at")) / 86400)
    air_day = F.datediff(F.col("air_date"), F.lit("1970-01-01").cast("date"))
    return (arrival_day - air_day).cast("int")


def late_arrival_report(spots: DataFrame, days: int = 14) -> DataFrame:
    """Per tenant: dated spots, spots arriving more than ``days`` days after
    their air date, the largest lag and the late share.  Late rows change
    views long after their day, so this sizes how far back a refresh must
    look."""
    dated = spots.where(F.col("air_date").isNotNull()).withColumn("lag", arrival_lag_days(spots))
    out = dated.groupBy("client_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("dated_spots"),
        F.count_if(F.col("lag") > days).cast("bigint").alias("late_spots"),
        F.max("lag").alias("max_lag_days"),
        F.sum(F.when(F.col("lag") > days, F.col("spend")).otherwise(F.lit(0))).cast("double")
        .alias("late_spend"))
    return out.withColumn("late_share", F.col("late_spots") / F.col("dated_spots"))


def spot_extract(spots: DataFrame, client: str, start=None, end=None,
                 limit: int = 10000) -> DataFrame:
    """One tenant's clean spots in an optional inclusive date range, oldest
    first (undated last), then by spot_id and arrival, numbered and cut at
    ``limit`` rows.  The tenant and date filters reach the scan; the cut
    is a top-k (``TakeOrderedAndProject``), never a full sort."""
    rows = filter_dates(filter_client(spots, client), start, end)
    order = [F.col("air_date").asc_nulls_last(), F.col("spot_id").asc(), F.col("ingested_at").asc()]
    # Rows still tied but not identical are ordered by their other columns,
    # so the numbering never depends on how rows were partitioned.
    order += [F.col(c).asc_nulls_first() for c in CLEAN_SPOT_COLUMNS
              if c not in ("air_date", "spot_id", "ingested_at")]
    top = rows.orderBy(*order).limit(limit)
    numbered = top.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("row_no", *CLEAN_SPOT_COLUMNS)


def monthly_billing(spots: DataFrame, current: DataFrame) -> DataFrame:
    """Per tenant, station and month of air date: spend and rows of the
    ``current`` spots (each spot once, in its latest version), which are
    billed, beside those of all delivered ``spots``, which reports show."""
    keys = ["client_id", "station", "month"]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("client_id", "station", F.trunc("air_date", "month").alias("month")).agg(
            F.sum("spend").alias(f"{name}_spend"), F.count(F.lit(1)).alias(f"{name}_spots"))

    both = side(current, "billed").unionByName(side(spots, "reported"), allowMissingColumns=True)
    return both.groupBy(*keys).agg(*[
        F.coalesce(F.sum(f"{name}_{what}"), F.lit(0)).cast(kind).alias(f"{name}_{what}")
        for name in ("billed", "reported") for what, kind in (("spend", "double"), ("spots", "bigint"))])


VERSION_COLUMNS = ["client_id", "air_date", "station", "creative", "daypart", *catalog.MEASURES, "source", "version_at"]


def spot_versions(raw: DataFrame, source: str, time: str) -> DataFrame:
    """Typed versions of spots from delivered or uploaded raw rows.  ``_version``
    orders them: by time, uploaded before delivered, then by the raw texts."""
    key = F.struct(F.col(time).alias("version_at"), F.lit(source == "uploaded").alias("uploaded"),
                   *[F.col(name) for name in [*RAW_TEXT_COLUMNS, "client_id"]])
    typed = clean_spots(raw.withColumn("ingested_at", F.col(time)), carry={"source": F.lit(source), "_version": key})
    return typed.withColumnRenamed("ingested_at", "version_at")


def latest_versions(versions: DataFrame) -> DataFrame:
    """The greatest version of each spot, whole.  Merging rows again, in any
    order or batches, gives the same table."""
    best = versions.groupBy("spot_id").agg(F.max(F.struct("_version", *VERSION_COLUMNS)).alias("best"))
    return best.select("spot_id", *[F.col("best")[name].alias(name) for name in [*VERSION_COLUMNS, "_version"]])
